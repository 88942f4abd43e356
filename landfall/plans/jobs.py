"""Sync jobs of the configured tables, as functions of (spark, landing folder).

Each job runs one incremental sync (`landfall.plans.sync.sync_table`) into a
fresh run folder under the session's checkpoint folder and returns the rows
committed to the table, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.plans.landing import PLACES_SCHEMA, ROW_TAIL, Landing, requires_table
from landfall.plans.sync import SyncRun, sync_table
from landfall.session import run_folder

PLACES_COLUMNS = ("id", "name", "category", "geometry", "features", "metadata", "_sdc_last_modified", "_sdc_filename")


def run_sync(spark: SparkSession, root: str, table: str, **kw) -> SyncRun:
    land = Landing(spark, root)
    return sync_table(land, land.spec(table), run_folder(spark, f"sync-{table}"), **kw)


@requires_table("places", PLACES_SCHEMA)
def sync_geojson_places(spark: SparkSession, root: str) -> DataFrame:
    """Incremental sync of 'places': changed GeoJSON files, shaped by the
    spec (name, category, id exposed; Note and Rating skipped), WKT geometry,
    lineage; bad files quarantined; bookmarks advanced after the write."""
    return run_sync(spark, root, "places").rows.select(*PLACES_COLUMNS)


@requires_table("places_raw", f"name string, id bigint, {ROW_TAIL}")
def sync_places_raw_geojson(spark: SparkSession, root: str) -> DataFrame:
    """Incremental sync of 'places_raw': geometry kept as GeoJSON text."""
    cols = ("name", "id", "geometry", "features", "metadata", "_sdc_last_modified", "_sdc_filename")
    return run_sync(spark, root, "places_raw").rows.select(*cols)


@requires_table("trails", f"name string, {ROW_TAIL}")
def sync_gpx_trails(spark: SparkSession, root: str) -> DataFrame:
    """Incremental sync of 'trails': waypoints then track segments per file."""
    cols = ("name", "geometry", "features", "metadata", "_sdc_last_modified", "_sdc_filename")
    return run_sync(spark, root, "trails").rows.select(*cols)


@requires_table(
    "osm",
    "name string, highway string, amenity string, id string, type string, "
    f"members array<struct<type:string,ref:bigint,role:string>>, {ROW_TAIL}",
)
def sync_osm_extract(spark: SparkSession, root: str) -> DataFrame:
    """Incremental sync of 'osm': nodes, assembled ways and relations of
    changed extracts, with name, highway and amenity tags exposed."""
    cols = (
        "name", "highway", "amenity", "id", "type", "members", "geometry", "features",
        "metadata", "_sdc_last_modified", "_sdc_filename",
    )
    return run_sync(spark, root, "osm").rows.select(*cols)


@requires_table("depots", f"fid bigint, layer string, name string, kind string, {ROW_TAIL}")
def sync_gpkg_depots(spark: SparkSession, root: str) -> DataFrame:
    """Incremental sync of 'depots': decodable rows of all layers."""
    cols = ("fid", "layer", "name", "kind", "geometry", "features", "metadata", "_sdc_last_modified", "_sdc_filename")
    return run_sync(spark, root, "depots").rows.select(*cols)


@requires_table("parcels", f"code string, zone bigint, {ROW_TAIL}")
def sync_shapefile_parcels(spark: SparkSession, root: str) -> DataFrame:
    """Incremental sync of 'parcels': live Shapefile records in stored metres."""
    cols = ("code", "zone", "geometry", "features", "metadata", "_sdc_last_modified", "_sdc_filename")
    return run_sync(spark, root, "parcels").rows.select(*cols)


# ------------------------------------------------------------ empty state


def empty_bookmarks(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "table_name string, file_name string, bookmark timestamp")


def places_from_empty_state(spark: SparkSession, root: str) -> SyncRun:
    """The 'places' sync as a first run, with no bookmarks."""
    return run_sync(spark, root, "places", bookmarks=empty_bookmarks(spark))
