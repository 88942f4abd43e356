"""Bookmark and listing reports: parse, changed files, drift, stale entries,
basename collisions and repeated listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.timefmt import parse_iso_instant
from landfall.plans.catalog import MANIFEST_CTES
from landfall.plans.landing import Landing
from landfall.plans.state import changed_files as _changed
from landfall.plans.state import routable_files, with_bookmarks


def bookmark_parse(spark: SparkSession, root: str) -> DataFrame:
    """Stored bookmark texts as UTC instants (zoneless text is UTC)."""
    b = Landing(spark, root).table("bookmarks")
    return b.select("table_name", "file_name", parse_iso_instant(F.col("replication_key_value")).alias("bookmark"))


def changed_files(spark: SparkSession, root: str) -> DataFrame:
    """Matched, routable files of valid specs with no bookmark or an mtime
    strictly after it: table_name, path, mtime, bookmark."""
    return _changed(Landing(spark, root)).select("table_name", "path", "mtime", "bookmark")


def bookmark_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Each bookmarked routable file of a valid spec, classified by how its
    current mtime relates to its bookmark; 'same_second' marks a rewrite in
    the bookmarked second, which a sync does not see."""
    land = Landing(spark, root)
    j = with_bookmarks(routable_files(land), land.bookmarks).filter(F.col("bookmark").isNotNull())
    status = (
        F.when(F.col("mtime") > F.col("bookmark"), F.lit("changed"))
        .when(F.col("mtime") < F.col("bookmark"), F.lit("older_than_bookmark"))
        .when(F.col("modified_at") > F.col("bookmark"), F.lit("same_second"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select("table_name", "path", "modified_at", "bookmark", status.alias("status"))


def stale_bookmarks(spark: SparkSession, root: str) -> DataFrame:
    """Bookmarks of valid tables naming a basename none of the table's
    matched files has: the trace of deleted inputs."""
    land = Landing(spark, root)
    names = sorted({s.name for s in land.valid_specs})
    positions = [s.position for s in land.valid_specs]
    matched = land.manifest.filter(F.col("spec").isin(*positions)).select("table_name", "file_name").distinct()
    b = land.bookmarks.filter(F.col("table_name").isin(*names))
    return b.join(matched, ["table_name", "file_name"], "left_anti").select("table_name", "file_name", "bookmark")


def basename_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Basenames held by two or more paths of one table, which therefore
    share one bookmark: table_name, file_name, n_paths, newest_mtime, paths."""
    m = Landing(spark, root).manifest
    g = m.groupBy("table_name", "file_name").agg(
        F.countDistinct("path").alias("n_paths"),
        F.max("mtime").alias("newest_mtime"),
        F.array_sort(F.collect_set("path")).alias("paths"),
    )
    return g.filter(F.col("n_paths") >= 2)


def duplicate_listings(spark: SparkSession, root: str) -> DataFrame:
    """Paths the listing returns more than once, and whether the copies
    agree on length and mtime."""
    listing = Landing(spark, root).listing
    g = listing.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_listed"),
        (F.countDistinct("length", "modified_at") == 1).alias("agree"),
        F.count("length").alias("_nl"),
    )
    return g.filter(F.col("n_listed") >= 2).select("path", "n_listed", "agree")


# DuckDB SQL: ISO-8601 bookmark text to UTC instants, zoneless as UTC.
BOOKMARK_PARSE_SQL = r"""
SELECT table_name, file_name,
  CASE WHEN regexp_full_match(trim(replication_key_value),
                              '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?')
       THEN CASE WHEN regexp_matches(trim(replication_key_value), '(Z|[+-]\d{2}(:?\d{2})?)$')
                 THEN try_cast(trim(replication_key_value) AS TIMESTAMPTZ)
                 ELSE try_cast(trim(replication_key_value) || '+00:00' AS TIMESTAMPTZ) END
  END AS bookmark
FROM bookmarks
"""

_PARSED_BOOKMARKS = ", bm AS (SELECT table_name, file_name, max(bookmark) AS bookmark FROM (" + BOOKMARK_PARSE_SQL + ") GROUP BY ALL)"

# DuckDB SQL: routable files of valid specs with no bookmark or a later mtime.
CHANGED_FILES_SQL = MANIFEST_CTES + _PARSED_BOOKMARKS + """
SELECT DISTINCT r.table_name, r.path, r.mtime, b.bookmark
FROM routable r LEFT JOIN bm b ON b.table_name = r.table_name AND b.file_name = r.file_name
WHERE b.bookmark IS NULL OR r.mtime > b.bookmark
"""

# DuckDB SQL: bookmarked routable files classified by mtime against bookmark.
BOOKMARK_DRIFT_SQL = MANIFEST_CTES + _PARSED_BOOKMARKS + """
SELECT DISTINCT r.table_name, r.path, r.modified_at, b.bookmark,
  CASE WHEN r.mtime > b.bookmark THEN 'changed' WHEN r.mtime < b.bookmark THEN 'older_than_bookmark'
       WHEN r.modified_at > b.bookmark THEN 'same_second' ELSE 'unchanged' END AS status
FROM routable r JOIN bm b ON b.table_name = r.table_name AND b.file_name = r.file_name
"""

# DuckDB SQL: bookmarks of valid tables naming no matched file's basename.
STALE_BOOKMARKS_SQL = MANIFEST_CTES + _PARSED_BOOKMARKS + """
SELECT b.table_name, b.file_name, b.bookmark FROM bm b
WHERE b.table_name IN (SELECT table_name FROM valid)
  AND NOT EXISTS (SELECT 1 FROM manifest m JOIN valid v ON v.spec = m.spec
                  WHERE m.table_name = b.table_name AND m.file_name = b.file_name)
"""

# DuckDB SQL: paths listed more than once and whether the copies agree.
DUPLICATE_LISTINGS_SQL = """
SELECT path, count(*) AS n_listed, count(DISTINCT (length, modified_at)) = 1 AS agree
FROM drop_files GROUP BY path HAVING count(*) >= 2
"""
