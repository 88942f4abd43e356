"""Multi-step sync runs: all tables at once, restart after an interrupted
run, and key merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.history import HistoryTable
from landfall.operators.merge import KeyedTable
from landfall.plans.ingest import read_files, readers_per_spec
from landfall.plans.jobs import PLACES_COLUMNS, empty_bookmarks, places_from_empty_state, run_sync
from landfall.plans.landing import PLACES_SCHEMA, Landing, requires_table
from landfall.plans.state import StateStore, advance, changed_files
from landfall.plans.sync import sync_table
from landfall.session import run_folder


# ------------------------------------------------------------ all tables


def sync_all(land: Landing, out_root: str, bookmarks: DataFrame | None = None):
    """Sync every valid spec from its own files and bookmarks, then write
    one new state for all of them. Returns (per-file report, state)."""
    old = land.bookmarks if bookmarks is None else bookmarks
    reports, selected, rejected = [], [], []
    # Read every changed file of every table once; each table then takes
    # its own files' rows from the shared, persisted reader frames.
    all_files = changed_files(land, land.valid_specs, old).persist()
    needed = readers_per_spec(all_files)
    shared = read_files(land, all_files, set().union(*needed.values()) if needed else set()).persist()
    for spec in land.valid_specs:
        spec_files = all_files.filter(F.col("spec") == spec.position)
        ing = shared.restrict(spec_files, needed.get(spec.position, set()))
        run = sync_table(
            land, spec, out_root, bookmarks=old, commit_state=False, files=spec_files, ingested=ing
        )
        files = run.files.select("table_name", "path", "file_name", "mtime")
        counts = run.rows.groupBy(F.col("metadata.source").alias("path")).agg(F.count(F.lit(1)).alias("n_rows"))
        q = run.quarantine.select("path").distinct().withColumn("quarantined", F.lit(True))
        rep = files.join(counts, "path", "left").join(q, "path", "left").select(
            "table_name",
            F.col("path").alias("source"),
            F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce(F.col("quarantined"), F.lit(False)).alias("quarantined"),
            F.when(F.col("quarantined").isNull(), F.col("mtime")).alias("new_bookmark"),
        )
        reports.append(rep)
        selected.append(run.files.select("table_name", "path", "file_name", "mtime"))
        rejected.append(run.quarantine.select("path"))
    spark = land.spark
    if not reports:
        empty = spark.createDataFrame(
            [], "table_name string, source string, n_rows bigint, quarantined boolean, new_bookmark timestamp"
        )
        return empty, old
    report, files, rej = reports[0], selected[0], rejected[0]
    for a, b, c in zip(reports[1:], selected[1:], rejected[1:]):
        report, files, rej = report.unionByName(a), files.unionByName(b), rej.unionByName(c)
    # A reader rejects a file whatever table reads it, so rejection by path holds for every table.
    store = StateStore(spark, f"{out_root}/state")
    store.commit(advance(old, files, rej))
    shared.unpersist()
    all_files.unpersist()
    return report, store.latest()


def sync_all_tables(spark: SparkSession, root: str) -> DataFrame:
    """The whole sync: every valid table from its own files and bookmarks,
    reporting per file the rows written, rejection and new bookmark."""
    report, _ = sync_all(Landing(spark, root), run_folder(spark, "sync-all"))
    return report


def bookmark_advance(spark: SparkSession, root: str) -> DataFrame:
    """New bookmark state after syncing every valid table (written as a new
    version after all table rows are committed)."""
    _, state = sync_all(Landing(spark, root), run_folder(spark, "sync-all"))
    return state.select("table_name", "file_name", "bookmark")


# ------------------------------------------------------------ restart


def _batches_by_mtime(files: DataFrame, n: int) -> list[DataFrame]:
    """Split files into n batches by mtime; files sharing a basename stay in
    one batch, since they share a bookmark. Boundaries come from an
    approximate quantile, so no global sort is needed."""
    from pyspark.sql import Window

    g = files.withColumn(
        "_key", F.unix_micros(F.max("mtime").over(Window.partitionBy("table_name", "file_name"))).cast("double")
    )
    cuts = g.approxQuantile("_key", [i / n for i in range(1, n)], 0.0) if n > 1 else []
    bounds = [float("-inf"), *cuts, float("inf")]
    out = []
    for i in range(n):
        lo, hi = bounds[i], bounds[i + 1]
        cond = (F.col("_key") > lo) & (F.col("_key") <= hi) if i else (F.col("_key") <= hi)
        out.append(g.filter(cond).drop("_key"))
    return out


def interrupted_then_resumed(land: Landing, table: str, out_root: str, batches: int = 3, stop_in: int = 2) -> DataFrame:
    """Run a sync in batches, stop after writing batch `stop_in` but before
    saving its bookmarks, then run again from the saved state. Returns every
    row both runs wrote to the table."""
    spark = land.spark
    spec = land.spec(table)
    store = StateStore(spark, f"{out_root}/state")
    table_path = f"{out_root}/tables/{spec.name}"
    start = land.bookmarks
    state = start
    for i, batch in enumerate(_batches_by_mtime(changed_files(land, [spec], start), batches), start=1):
        last = i == stop_in
        run = sync_table(land, spec, out_root, bookmarks=state, files=batch, commit_state=not last, state=store)
        if last:
            break
        state = run.state
    resumed = store.latest()
    sync_table(land, spec, out_root, bookmarks=resumed if resumed is not None else start, state=store)
    return spark.read.parquet(table_path)


@requires_table("places", PLACES_SCHEMA)
def restart_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """'places' sync interrupted after writing a batch, then resumed from
    its saved state: every row both runs wrote."""
    rows = interrupted_then_resumed(Landing(spark, root), "places", run_folder(spark, "restart-places"))
    return rows.select(*PLACES_COLUMNS)


# ------------------------------------------------------------ merges


@requires_table(
    "places",
    "id bigint, name string, category string, geometry string, source string, ordinal bigint, _sdc_last_modified timestamp",
)
def merge_places_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Upsert 'places' by id: the newest row per id (mtime, source, ordinal)."""
    run = places_from_empty_state(spark, root)
    rows = run.rows.filter(F.col("id").isNotNull()).select(
        "id", "name", "category", "geometry", F.col("metadata.source").alias("source"),
        F.col("_ordinal").alias("ordinal"), "_sdc_last_modified",
    )
    keyed = KeyedTable(spark, f"{run.table_path}_keyed", ["id"], ["_sdc_last_modified", "source", "ordinal"])
    return keyed.upsert(rows)


@requires_table(
    "places",
    "id bigint, version int, name string, category string, geometry string, valid_from timestamp, valid_to timestamp",
)
def places_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each place over all files: its name, category and
    geometry, and from when until when they held."""
    run = places_from_empty_state(spark, root)
    rows = run.rows.where("id is not null").withColumn("source", F.col("metadata.source")).withColumnRenamed("_ordinal", "ordinal")
    order, values = ["_sdc_last_modified", "source", "ordinal"], ["name", "category", "geometry"]
    table = HistoryTable(spark, f"{run.table_path}_history", ["id"], order, values)
    table.upsert(rows.select("id", *order, *values))
    return table.history()


@requires_table("osm", "type string, id string, source string, version int, geometry string, name string")
def merge_osm_by_type_id(spark: SparkSession, root: str) -> DataFrame:
    """Upsert OSM elements by (type, id), newest copy first by file mtime,
    source, element version and element timestamp."""
    run = run_sync(spark, root, "osm", bookmarks=empty_bookmarks(spark))
    rows = run.rows.select(
        "type", "id", F.col("metadata.source").alias("source"), F.col("_version").alias("version"), "geometry", "name",
        "_sdc_last_modified", F.col("_ts").alias("ts"),
    )
    keyed = KeyedTable(spark, f"{run.table_path}_keyed", ["type", "id"], ["_sdc_last_modified", "source", "version", "ts"])
    return keyed.upsert(rows).select("type", "id", "source", "version", "geometry", "name")


@requires_table("parcels", "code string, zone bigint, area_ha double, geometry string, source string, record int")
def merge_parcels_by_code(spark: SparkSession, root: str) -> DataFrame:
    """Upsert 'parcels' by CODE: the newest record per code."""
    run = run_sync(spark, root, "parcels", bookmarks=empty_bookmarks(spark))
    rows = run.rows.filter(F.col("code").isNotNull() & (F.col("code") != "")).select(
        "code", "zone", F.try_element_at("features", F.lit("area_ha")).try_cast("double").alias("area_ha"), "geometry",
        F.col("metadata.source").alias("source"), F.col("_item").cast("int").alias("record"), "_sdc_last_modified",
    )
    keyed = KeyedTable(spark, f"{run.table_path}_keyed", ["code"], ["_sdc_last_modified", "source", "record"])
    return keyed.upsert(rows).select("code", "zone", "area_ha", "geometry", "source", "record")
