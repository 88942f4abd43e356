"""Incremental state: bookmarks, changed files and their advance.

A bookmark records, per (table, file basename), the file mtime (whole
seconds, UTC) up to which the table holds that file's rows. A sync reads a
file only when it has no bookmark or its mtime is strictly after it; equal
means unchanged, so a rewrite within the same second is not seen (see
`bookmark_drift`). Files sharing a basename share a bookmark.

After the table rows are committed, each changed file its reader accepted
moves its bookmark to the greatest of the old value and the mtimes of all
such files sharing the basename. The new state is written as a new version
folder; a run that stops before that leaves the old state in force, so the
next run re-reads the same files (at-least-once delivery).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import storage
from landfall.plans.landing import Landing
from landfall.spec import ROUTABLE_SUFFIXES, TableSpec


def routable_files(land: Landing, specs: Sequence[TableSpec] | None = None) -> DataFrame:
    """Manifest rows of the given (default: valid) specs with routable suffixes."""
    specs = land.valid_specs if specs is None else specs
    positions = [s.position for s in specs]
    m = land.manifest.filter(F.col("spec").isin(*positions) if positions else F.lit(False))
    return m.filter(F.col("suffix").isin(*ROUTABLE_SUFFIXES))


def with_bookmarks(files: DataFrame, bookmarks: DataFrame) -> DataFrame:
    """Attach the applicable bookmark (same table_name and basename)."""
    return files.join(bookmarks, ["table_name", "file_name"], "left")


def changed_files(land: Landing, specs: Sequence[TableSpec] | None = None, bookmarks: DataFrame | None = None) -> DataFrame:
    """Files a sync must read: no bookmark, or mtime strictly after it.

    Columns: table_name, path, mtime, bookmark, plus spec, file_name,
    modified_at and suffix for the readers.
    """
    b = land.bookmarks if bookmarks is None else bookmarks
    j = with_bookmarks(routable_files(land, specs), b)
    return j.filter(F.col("bookmark").isNull() | (F.col("mtime") > F.col("bookmark")))


def advance(old: DataFrame, changed: DataFrame, rejected: DataFrame) -> DataFrame:
    """New bookmark state: old bookmarks plus each accepted changed file's
    mtime, the greatest value per (table_name, file_name)."""
    accepted = changed.join(rejected.select("path").distinct(), "path", "left_anti")
    moves = accepted.select("table_name", "file_name", F.col("mtime").alias("bookmark"))
    return (
        old.select("table_name", "file_name", "bookmark")
        .unionByName(moves)
        .groupBy("table_name", "file_name")
        .agg(F.max("bookmark").alias("bookmark"))
    )


class StateStore:
    """Bookmark state kept as numbered version folders of Parquet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        """Finished versions, oldest first; a folder without the writer's success mark was left by a stopped run."""
        found = [n for n in storage.list_children(self.spark, self.root, True) if n.startswith("v=")]
        return sorted(int(n.split("=", 1)[1]) for n in found if storage.exists(self.spark, f"{self.root}/{n}/_SUCCESS"))

    def latest(self) -> DataFrame | None:
        v = self.versions()
        if not v:
            return None
        return self.spark.read.parquet(f"{self.root}/v={v[-1]:06d}")

    def commit(self, state: DataFrame) -> int:
        """Write a new version; call only after the table rows are committed."""
        folders = storage.list_children(self.spark, self.root, True)
        n = 1 + max((int(f.split("=", 1)[1]) for f in folders if f.startswith("v=")), default=0)
        state.select("table_name", "file_name", "bookmark").write.mode("errorifexists").parquet(f"{self.root}/v={n:06d}")
        return n
