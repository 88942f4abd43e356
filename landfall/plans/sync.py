"""Incremental sync of configured tables.

One run of `sync_table`:

1. selects the spec's matched, routable files that changed since their
   bookmark (or all of them for a full refresh);
2. routes each file to its reader and shapes the rows by the spec;
3. writes the table rows, then the rejected files (quarantine);
4. only then writes the new bookmark state as a new version.

All of it is one lazy plan per write; the driver only handles the spec and
the folder names.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.shaping import shape
from landfall.plans.ingest import Ingested, read_files
from landfall.plans.landing import Landing
from landfall.plans.state import StateStore, advance, changed_files, routable_files
from landfall.session import empty_frame
from landfall.spec import TableSpec

# Declared types of exposed columns for the configured tables; other
# columns come from schema inference (see landfall.plans.catalog).
DECLARED_TYPES: dict[str, dict[str, str]] = {
    "places": {"id": "bigint", "name": "string", "category": "string"},
    "places_raw": {"id": "bigint", "name": "string"},
    "trails": {"name": "string"},
    "depots": {"fid": "bigint", "layer": "string", "name": "string", "kind": "string"},
    "parcels": {"code": "string", "zone": "bigint"},
}


HELPER_COLUMNS = ("_item", "_ordinal", "_version", "_ts")


def _shape_with_helpers(spec: TableSpec, frame: DataFrame, types: Mapping[str, str], osm: bool) -> DataFrame:
    """Shape one reader's rows, keeping item, ordinal, version and ts as
    helper columns for merges and per-file reports."""
    cols = frame.columns
    f = frame.select(
        "*",
        F.col("item").alias("_item"),
        (F.col("ordinal") if "ordinal" in cols else F.lit(None).cast("bigint")).alias("_ordinal"),
        (F.col("version") if "version" in cols else F.lit(None).cast("int")).alias("_version"),
        (F.col("ts") if "ts" in cols else F.lit(None).cast("timestamp")).alias("_ts"),
    )
    return shape(f, spec, types, osm=osm, keep=HELPER_COLUMNS)


def table_rows(spec: TableSpec, ing: Ingested, types: Mapping[str, str] | None = None) -> DataFrame:
    """Shaped rows of all readers for one spec, with helper columns
    `_item`, `_ordinal`, `_version`, `_ts` (see shaped_rows)."""
    types = dict(DECLARED_TYPES.get(spec.name, {})) if types is None else dict(types)
    out = None
    for reader, frame in ing.frames.items():
        s = _shape_with_helpers(spec, frame, types, reader == "osm")
        out = s if out is None else out.unionByName(s, allowMissingColumns=True)
    if out is None:
        out = _empty_rows(ing, spec, types)
    osm_cols = [c for c in ("id", "type", "members") if c in out.columns]
    exposed = [c for c in spec.exposed(osm=bool(osm_cols)) if c in out.columns]
    order = [*exposed, *osm_cols, "geometry", "features", "metadata", "_sdc_last_modified", "_sdc_filename"]
    return out.select(*order, *HELPER_COLUMNS)


def _empty_rows(ing: Ingested, spec: TableSpec, types: Mapping[str, str]) -> DataFrame:
    """A table with no selected files: the right columns and no rows."""
    spark = ing.rejected.sparkSession
    cols = [f"`{c}` {types.get(c, 'string')}" for c in spec.exposed()]
    cols += [
        "geometry string",
        "features map<string,string>",
        "metadata struct<source:string,driver:string,layer:string>",
        "_sdc_last_modified timestamp",
        "_sdc_filename string",
        "_item string",
        "_ordinal bigint",
        "_version int",
        "_ts timestamp",
    ]
    return empty_frame(spark, ", ".join(cols))


@dataclass
class SyncRun:
    """What one run wrote: the table folder, quarantine folder, state
    version, and frames over them."""

    table_path: str
    quarantine_path: str
    state_version: int | None
    rows: DataFrame
    quarantine: DataFrame
    state: DataFrame | None
    files: DataFrame


def sync_table(
    land: Landing,
    spec: TableSpec,
    out_root: str,
    *,
    bookmarks: DataFrame | None = None,
    full_refresh: bool = False,
    types: Mapping[str, str] | None = None,
    state: StateStore | None = None,
    commit_state: bool = True,
    extra_columns: Sequence = (),
    files: DataFrame | None = None,
    table_path: str | None = None,
    ingested: Ingested | None = None,
) -> SyncRun:
    """Run one sync of a table (see module docstring).

    `files` overrides the selection (a subset of changed files, for runs in
    batches); `table_path` overrides where rows are appended; `ingested`
    supplies rows already read for these files (shared by several tables).
    """
    spark = land.spark
    store = state or StateStore(spark, f"{out_root}/state")
    if bookmarks is None:
        bookmarks = store.latest()  # else the landing zone's, on the first run
    if files is not None:
        pass
    elif full_refresh:
        files = routable_files(land, [spec]).withColumn("bookmark", F.lit(None).cast("timestamp"))
    else:
        files = changed_files(land, [spec], bookmarks)
    ing = ingested if ingested is not None else read_files(land, files)
    rows = table_rows(spec, ing, types)
    if extra_columns:
        rows = rows.select(*extra_columns, "*")
    table_path = table_path or f"{out_root}/tables/{spec.name}"
    # Each run has its own list: a file rejected before may be mended now.
    quarantine_path = f"{out_root}/quarantine/{spec.name}/run={uuid.uuid4().hex[:12]}"
    rows.write.mode("append").parquet(table_path)
    ing.rejected.select("path", "format", "reason").write.mode("append").parquet(quarantine_path)
    version = None
    new_state = None
    if commit_state:
        old = bookmarks if bookmarks is not None else land.bookmarks
        quarantined = spark.read.parquet(quarantine_path)
        if full_refresh:
            # A full refresh resets the bookmarks of the files it loaded.
            loaded = files.select("table_name", "file_name").distinct()
            old = old.join(loaded, ["table_name", "file_name"], "left_anti")
        new_state = advance(old, files, quarantined)
        version = store.commit(new_state)
        new_state = store.latest()
    return SyncRun(
        table_path,
        quarantine_path,
        version,
        spark.read.parquet(table_path),
        spark.read.parquet(quarantine_path),
        new_state,
        files,
    )
