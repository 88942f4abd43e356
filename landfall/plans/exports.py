"""Exports of synced tables: table maps, seeded masking and batch files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.timefmt import iso_utc_text
from landfall.operators.maps import ALIAS, ELSE, FILTER, apply_maps
from landfall.operators.masking import mask
from landfall.operators.sinks import write_batches
from landfall.plans.jobs import PLACES_COLUMNS, empty_bookmarks, places_from_empty_state, run_sync
from landfall.plans.landing import META, PLACES_SCHEMA, Landing, requires_table
from landfall.session import run_folder

# Keep cafes of 'places' under the name 'cafes', label them, drop the bag,
# and drop every other table.
CAFES_MAP = {
    "places": {
        ALIAS: "cafes",
        FILTER: "lower(trim(category)) = 'cafe'",
        "label": "name || ' #' || cast(id as string)",
        "features": None,
    },
    ELSE: None,
}
MASK_SEED = "k7"
ROW_SCHEMA = (
    "id bigint, name string, category string, geometry string, features map<string,string>, "
    "metadata struct<source:string,driver:string,layer:string>, _sdc_last_modified timestamp, _sdc_filename string"
)


def _all_tables_lazily(spark: SparkSession, root: str) -> dict:
    """Every valid table of a first sync, each computed only if asked for."""
    land = Landing(spark, root)

    def make(name):
        return lambda: run_sync(spark, root, name, bookmarks=empty_bookmarks(spark)).rows

    return {s.name: make(s.name) for s in land.valid_specs}


def cafes(spark: SparkSession, root: str) -> DataFrame:
    return apply_maps(_all_tables_lazily(spark, root), CAFES_MAP)["cafes"]


@requires_table("places", "id bigint, name string, category string, label string, geometry string, _sdc_filename string")
def table_maps(spark: SparkSession, root: str) -> DataFrame:
    """The 'cafes' table produced by the table-map config (see CAFES_MAP)."""
    t = cafes(spark, root)
    out = run_folder(spark, "maps")
    t.select("id", "name", "category", "label", "geometry", "_sdc_filename").write.parquet(f"{out}/cafes")
    return spark.read.parquet(f"{out}/cafes")


@requires_table("places", "id bigint, name_masked string, source string")
def seeded_masking(spark: SparkSession, root: str) -> DataFrame:
    """'places' rows with names masked by a seeded SHA-256 digest."""
    rows = places_from_empty_state(spark, root).rows
    return rows.select("id", mask(F.col("name"), MASK_SEED).alias("name_masked"), F.col("metadata.source").alias("source"))


@requires_table("places", PLACES_SCHEMA)
def batch_sink(spark: SparkSession, root: str) -> DataFrame:
    """'places' rows written as gzip JSON Lines (at most 10,000 records per
    file) under root/prefix, read back from the written files."""
    rows = places_from_empty_state(spark, root).rows.select(*PLACES_COLUMNS)
    written = write_batches(rows, run_folder(spark, "batches"), "places/jsonl", "jsonl", "gzip", 10_000)
    return spark.read.schema(ROW_SCHEMA).json(written.files)


@requires_table("places", "id bigint, name_masked string, category string, geometry string, _sdc_filename string")
def masked_places_export(spark: SparkSession, root: str) -> DataFrame:
    """Cafes with masked names, written as Parquet batch files and read back."""
    t = cafes(spark, root).select(
        "id", mask(F.col("name"), MASK_SEED).alias("name_masked"), "category", "geometry", "_sdc_filename"
    )
    written = write_batches(t, run_folder(spark, "export"), "cafes/parquet", "parquet")
    return spark.read.parquet(*written.files) if written.files else t.limit(0)


@requires_table(
    "parcels",
    f"code string, zone bigint, geometry string, features map<string,string>, {META}, "
    "_sdc_last_modified string, _sdc_filename string",
)
def parcels_to_jsonl(spark: SparkSession, root: str) -> DataFrame:
    """Sync 'parcels' (bookmarks honoured) and load it as JSON Lines, one
    object per record; bookmarks advance after the files are complete."""
    land = Landing(spark, root)
    from landfall.plans.sync import sync_table

    out = run_folder(spark, "parcels-jsonl")
    run = sync_table(land, land.spec("parcels"), out, commit_state=False)
    lines = run.rows.select(
        "code", "zone", "geometry", "features", "metadata",
        iso_utc_text(F.col("_sdc_last_modified")).alias("_sdc_last_modified"), "_sdc_filename",
    )
    written = write_batches(lines, out, "load/parcels", "jsonl")
    from landfall.plans.state import StateStore, advance

    StateStore(spark, f"{out}/state").commit(
        advance(land.bookmarks.filter(F.col("table_name") == "parcels"), run.files, run.quarantine)
    )
    schema = (
        "code string, zone bigint, geometry string, features map<string,string>, "
        "metadata struct<source:string,driver:string,layer:string>, _sdc_last_modified string, _sdc_filename string"
    )
    return spark.read.schema(schema).json(written.files)


@requires_table("places", PLACES_SCHEMA)
def flattened_places(spark: SparkSession, root: str, max_depth: int = 2) -> DataFrame:
    """'places' rows with `metadata` and the property bag flattened into
    parent__child columns (nested objects to `max_depth` levels)."""
    from landfall.operators.flatten import flatten

    rows = places_from_empty_state(spark, root).rows.select(*PLACES_COLUMNS)
    return flatten(rows, max_depth)
