"""File listings and the file manifest of table specs.

A listing is a frame `(path, length, modified_at)`, one row per file, as
Spark's `binaryFile` source reports it (`list_files`). The manifest matches
a listing against the globs of every table spec in a single pass: each
spec's globs become one anchored regular expression, every path is tested
against all specs at once, and the matches are exploded. No join, and the
only shuffle is the de-duplication of repeated listing rows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.paths import basename, suffix
from landfall.functions.timefmt import whole_seconds
from landfall.session import empty_frame
from landfall.spec import TableSpec


def list_files(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """List every file under the given folders, recursively, without reading
    contents: path, length, modified_at. Spark's file index skips names
    starting with '_' or '.' (commit markers and hidden files); a listing
    that must include them comes from the storage's own inventory instead,
    in the same three columns."""
    reader = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("ignoreMissingFiles", "true")
    )
    df = reader.load(list(roots))
    return df.select(
        F.regexp_replace(F.col("path"), r"^file:(?!//)", "").alias("path"),
        F.col("length"),
        F.col("modificationTime").alias("modified_at"),
    )


def read_text_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Whole text files as documents: path, modified_at, body (UTF-8)."""
    df = spark.read.format("binaryFile").load(list(paths))
    return df.select(
        "path", F.col("modificationTime").alias("modified_at"), F.make_valid_utf8(F.col("content").cast("string")).alias("body")
    )


def read_binary_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Whole binary files: path, modified_at, content."""
    df = spark.read.format("binaryFile").load(list(paths))
    return df.select("path", F.col("modificationTime").alias("modified_at"), "content")


def open_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The contents of listed files: path (as `list_files` names it),
    modified_at, content. The names go through the driver, as they do in
    Spark's own file index; contents do not."""
    paths = [r["path"] for r in files.select("path").distinct().collect()]
    if not paths:
        return empty_frame(spark, "path string, modified_at timestamp, content binary")
    # Names may hold characters that a glob would read as patterns.
    literal = [re.sub(r"([\\\[\]{}*?])", r"\\\1", f"file:{p}" if p.startswith("/") else p) for p in paths]
    return read_binary_files(spark, literal).withColumn("path", F.regexp_replace("path", r"^file:(?!//)", ""))


def distinct_listing(listing: DataFrame) -> DataFrame:
    """One row per path. Repeated listing rows of a path are copies of the
    same file, so any one of them stands for it."""
    return listing.groupBy("path").agg(
        F.max("length").alias("length"), F.max("modified_at").alias("modified_at")
    )


def _spec_match(path: Column, specs: Sequence[TableSpec]) -> Column:
    """Array of the positions of the specs whose globs match the path."""
    hits = [F.when(path.rlike(s.pattern), F.lit(s.position)) for s in specs if s.paths]
    if not hits:
        return F.array().cast("array<int>")
    return F.filter(F.array(*hits), lambda x: x.isNotNull())


def manifest(listing: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Files each spec's globs match, each file once per spec.

    Columns: spec (position of the spec), table_name, path, file_name, size,
    modified_at (full precision), mtime (whole seconds, UTC), suffix.
    """
    names = F.element_at(
        F.array(*[F.lit(s.name) for s in specs]) if specs else F.array().cast("array<string>"),
        F.col("spec") + 1,
    )
    matched = distinct_listing(listing).select("*", F.explode(_spec_match(F.col("path"), specs)).alias("spec"))
    return matched.select(
        "spec",
        names.alias("table_name"),
        "path",
        basename(F.col("path")).alias("file_name"),
        F.col("length").alias("size"),
        "modified_at",
        whole_seconds(F.col("modified_at")).alias("mtime"),
        suffix(F.col("path")).alias("suffix"),
    )
