"""Reader outputs over a whole landing zone, one function per view.

These expose each reader on its own: every GeoJSON feature, every GPX
waypoint and segment, every OSM element, every GeoPackage row and every
Shapefile record, plus the property-shaping steps and lineage columns as
separate views, so each step can be inspected and tested by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import variants as V
from landfall.operators.properties import drop_keys, lower_keys, skip_fields
from landfall.operators.shaping import lineage
from landfall.plans.ingest import read_files
from landfall.plans.landing import Landing, requires_table
from landfall.plans.state import routable_files
from landfall.sources import geojson, geopackage, gpx, osm, shapefile


def _geojson(land: Landing) -> DataFrame:
    return geojson.features(geojson.parse_documents(land.table("geojson_docs")))


def geojson_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per GeoJSON feature: source, ordinal, feature_id, WKT
    geometry, props (the property object as JSON, keys as in the file) and
    n_props."""
    f = _geojson(Landing(spark, root))
    return f.select(
        "source",
        "ordinal",
        "feature_id",
        geojson.geometry_wkt(F.col("geom")).alias("geometry"),
        F.to_json(F.col("props")).alias("props"),
        F.size(F.col("props")).cast("int").alias("n_props"),
    )


def geometry_to_wkt(spark: SparkSession, root: str) -> DataFrame:
    """WKT of every non-null GeoJSON feature geometry, with its type."""
    f = _geojson(Landing(spark, root))
    f = f.filter(F.col("geom").isNotNull() & ~F.is_variant_null(F.col("geom")))
    return f.select(
        "source",
        "ordinal",
        F.try_variant_get(F.col("geom"), "$.type", "string").alias("geometry_type"),
        geojson.geometry_wkt(F.col("geom")).alias("wkt"),
    )


def geometry_to_geojson(spark: SparkSession, root: str) -> DataFrame:
    """Geometries as GeoJSON text: GeoJSON features pass their geometry
    object through; decodable GeoPackage rows become GeoJSON objects."""
    land = Landing(spark, root)
    f = _geojson(land).filter(F.col("geom").isNotNull() & ~F.is_variant_null(F.col("geom")))
    a = f.select(
        "source", F.lit(None).cast("string").alias("layer"), F.col("ordinal").alias("item"), F.to_json("geom").alias("geojson")
    )
    g = geopackage.features(land.table("gpkg_rows"))
    b = g.select("source", "layer", F.col("fid").alias("item"), "geojson")
    return a.unionByName(b)


def gpx_waypoints(spark: SparkSession, root: str) -> DataFrame:
    """One Point row per GPX waypoint with name, elevation and time text."""
    p = gpx.parse_documents(Landing(spark, root).table("gpx_docs"))
    return gpx.waypoints(p).select("source", "ordinal", "geometry", "name", "elevation", "time")


def gpx_track_segments(spark: SparkSession, root: str) -> DataFrame:
    """One LineString row per GPX track segment."""
    p = gpx.parse_documents(Landing(spark, root).table("gpx_docs"))
    return gpx.track_segments(p).select(
        "source", "track_index", "segment_index", "name", "geometry", "elevations", "n_points"
    )


def osm_node_features(spark: SparkSession, root: str) -> DataFrame:
    """One Point feature per OSM node row, untagged ones included."""
    n = Landing(spark, root).table("osm_nodes")
    return osm.node_features(n).select("source", "id", "type", "geometry", "tags")


def osm_way_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each OSM way as a LineString of its nodes located in its own extract."""
    land = Landing(spark, root)
    w = osm.way_lines(land.table("osm_ways"), land.table("osm_nodes"))
    return w.select("source", "id", "type", "geometry", "tags", "n_refs", "n_located")


def osm_relation_rows(spark: SparkSession, root: str) -> DataFrame:
    """OSM relations with ordered, unresolved members and no geometry."""
    r = osm.relation_rows(Landing(spark, root).table("osm_relations"))
    return r.select("source", "id", "type", "geometry", "members", "tags")


def geopackage_features(spark: SparkSession, root: str) -> DataFrame:
    """Decodable GeoPackage rows with WKT geometry and text properties."""
    g = geopackage.features(Landing(spark, root).table("gpkg_rows"))
    return g.select("source", "layer", "fid", "geometry", "props")


def gpkg_blob_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every GeoPackage row with its blob status and, when kept, geometry."""
    d = geopackage.decode_blobs(Landing(spark, root).table("gpkg_rows"))
    return d.select(
        "source", "layer", "fid", "status", "byte_order", "envelope_code", "wkb_offset", F.col("wkt").alias("geometry")
    )


def shapefile_features(spark: SparkSession, root: str) -> DataFrame:
    """Live Shapefile records with polygon WKT and typed DBF attributes."""
    r = shapefile.records(Landing(spark, root).table("shp_files"))
    bag = F.col("bag")

    def get(k: str):
        return F.try_element_at(bag, F.lit(k))

    return r.select(
        "source",
        "record",
        F.col("wkt").alias("geometry"),
        V.as_text(get("code")).alias("code"),
        V.as_whole_number(get("zone")).alias("zone"),
        V.as_number(get("area_ha")).alias("area_ha"),
        V.as_boolean(get("active")).alias("active"),
        F.try_variant_get(get("surveyed"), "$", "date").alias("surveyed"),
        V.as_text(get("owner")).alias("owner"),
    )


def mixed_frames(land: Landing, table: str = "everything") -> dict[str, DataFrame]:
    """Reader frames of one spec's routed files (all matched, no bookmarks)."""
    files = routable_files(land, [land.spec(table)])
    return read_files(land, files).frames


def mixed_rows(land: Landing, table: str = "everything") -> DataFrame:
    """Routed features of one spec: source, modified_at, driver, layer, item, geometry."""
    out = None
    for _, frame in mixed_frames(land, table).items():
        f = frame.select("source", "modified_at", "driver", "layer", "item", F.col("wkt").alias("geometry"))
        out = f if out is None else out.unionByName(f)
    if out is None:
        return land.spark.createDataFrame(
            [], "source string, modified_at timestamp, driver string, layer string, item string, geometry string"
        )
    return out


@requires_table("everything", "source string, driver string, layer string, item string, geometry string", valid=False)
def mixed_format_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Route the 'everything' spec's files by suffix to their readers and
    union the features: source, driver, layer, item, geometry."""
    return mixed_rows(Landing(spark, root)).select("source", "driver", "layer", "item", "geometry")


@requires_table(
    "everything",
    "source string, item string, metadata struct<source:string,driver:string,layer:string>, "
    "_sdc_last_modified timestamp, _sdc_filename string",
    valid=False,
)
def lineage_columns(spark: SparkSession, root: str) -> DataFrame:
    """Lineage of every routed feature: metadata, file mtime, file name."""
    r = mixed_rows(Landing(spark, root))
    return r.select(
        "source", "item", *lineage(F.col("source"), F.col("driver"), F.col("layer"), F.col("modified_at"))
    )


def _lowered(land: Landing) -> DataFrame:
    f = _geojson(land)
    return f.select("source", "ordinal", lower_keys(F.col("props")).alias("bag"))


def _bag_rows(df: DataFrame) -> DataFrame:
    e = df.select("source", "ordinal", F.explode(F.col("bag")).alias("key", "v"))
    return e.select("source", "ordinal", "key", F.to_json(F.col("v")).alias("value"))


def lower_case_keys(spark: SparkSession, root: str) -> DataFrame:
    """One row per (feature, lower-cased top-level key); the later of two
    colliding keys wins. Values as JSON text."""
    return _bag_rows(_lowered(Landing(spark, root)))


@requires_table("places", "source string, ordinal bigint, key string, value string", valid=False)
def skip_fields_view(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased bags minus the 'places' spec's skip list (any case)."""
    land = Landing(spark, root)
    skip = land.spec("places").skip
    b = _lowered(land).select("source", "ordinal", skip_fields(F.col("bag"), skip).alias("bag"))
    return _bag_rows(b)


@requires_table(
    "places",
    "source string, ordinal bigint, id bigint, name string, category string, features map<string,string>",
    valid=False,
)
def expose_fields(spark: SparkSession, root: str) -> DataFrame:
    """Exposed 'places' columns (name, category, id) moved out of the
    skipped bag into typed columns; the rest stays in `features`."""
    land = Landing(spark, root)
    spec = land.spec("places")
    b = _lowered(land).select("source", "ordinal", skip_fields(F.col("bag"), spec.skip).alias("bag"))
    exposed = spec.exposed()
    types = {"id": "bigint"}
    cols = [V.typed(F.try_element_at(F.col("bag"), F.lit(f)), types.get(f, "string")).alias(f) for f in exposed]
    rest = V.json_bag(drop_keys(F.col("bag"), exposed))
    return b.select("source", "ordinal", *cols, rest.alias("features")).select(
        "source", "ordinal", "id", "name", "category", "features"
    )
