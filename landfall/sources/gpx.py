"""GPX 1.1 reader: waypoints and track segments.

Each document `(path, modified_at, body)` is parsed once with `from_xml`
into a fixed schema; waypoints (`wpt`) and track segments (`trk/trkseg`)
are then exploded in document order. Routes are not read, and neither are
descriptions, links or track-point times; elevation is a property, never a
third ordinate. A body that is not well-formed XML is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import geometry as G
from landfall.functions.numbers import coord_text
from landfall.functions.timefmt import iso_offset_text

GPX_SCHEMA = (
    "wpt array<struct<_lat double, _lon double, ele double, time string, name string>>, "
    "trk array<struct<name string, trkseg array<struct<trkpt array<struct<_lat double, _lon double, ele double>>>>>>, "
    "_corrupt_record string"
)
_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}

OK = "ok"
INVALID_XML = "invalid_xml"


def parse_documents(docs: DataFrame) -> DataFrame:
    """Adds `gpx` (parsed struct) and `status` ('ok' or 'invalid_xml')."""
    parsed = docs.withColumn("gpx", F.from_xml(F.col("body"), GPX_SCHEMA, _OPTIONS))
    bad = F.col("gpx").isNull() | F.col("gpx._corrupt_record").isNotNull()
    return parsed.withColumn("status", F.when(bad, F.lit(INVALID_XML)).otherwise(F.lit(OK)))


def rejected_documents(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("status") != OK).select(
        "path", F.lit("gpx").alias("format"), F.col("status").alias("reason")
    )


def waypoints(parsed: DataFrame) -> DataFrame:
    """One row per waypoint: source, modified_at, ordinal, geometry (WKT),
    geojson, name, elevation, time (ISO text keeping its offset)."""
    w = parsed.filter(F.col("status") == OK).select(
        F.col("path").alias("source"), "modified_at", F.posexplode(F.col("gpx.wpt")).alias("ordinal", "w")
    )
    lon, lat = F.col("w._lon"), F.col("w._lat")
    coords = G.point_coords(lon, lat)
    return w.select(
        "source",
        "modified_at",
        F.col("ordinal").cast("int").alias("ordinal"),
        F.when(lon.isNotNull() & lat.isNotNull(), F.concat(F.lit("POINT ("), coord_text(lon), F.lit(" "), coord_text(lat), F.lit(")"))).alias(
            "geometry"
        ),
        F.when(lon.isNotNull() & lat.isNotNull(), G.coords_geojson(F.lit("Point"), coords)).alias("geojson"),
        F.col("w.name").alias("name"),
        F.col("w.ele").alias("elevation"),
        iso_offset_text(F.col("w.time")).alias("time"),
    )


def track_segments(parsed: DataFrame) -> DataFrame:
    """One row per track segment: source, modified_at, track_index,
    segment_index, name, geometry (LINESTRING, null below two points),
    geojson, elevations (per point, nulls kept) and n_points."""
    t = parsed.filter(F.col("status") == OK).select(
        F.col("path").alias("source"), "modified_at", F.posexplode(F.col("gpx.trk")).alias("track_index", "t")
    )
    s = t.select(
        "source",
        "modified_at",
        "track_index",
        F.col("t.name").alias("name"),
        F.posexplode(F.coalesce(F.col("t.trkseg"), F.array())).alias("segment_index", "seg"),
    )
    pts = F.coalesce(F.col("seg.trkpt"), F.array().cast("array<struct<_lat:double,_lon:double,ele:double>>"))
    vertices = F.transform(pts, lambda p: F.array(p["_lon"], p["_lat"]))
    coords = G.line_coords(vertices)
    enough = F.size(pts) >= 2
    return s.select(
        "source",
        "modified_at",
        F.col("track_index").cast("int").alias("track_index"),
        F.col("segment_index").cast("int").alias("segment_index"),
        "name",
        F.when(enough, G.coords_wkt(F.lit("LineString"), coords)).alias("geometry"),
        F.when(enough, G.coords_geojson(F.lit("LineString"), coords)).alias("geojson"),
        F.transform(pts, lambda p: p["ele"]).alias("elevations"),
        F.size(pts).alias("n_points"),
    )


def reader_frame(parsed: DataFrame) -> DataFrame:
    """Waypoints then segments in the common reader frame; the bag holds
    name, elevation and time for waypoints, name, segment_index and
    elevations for segments (absent values as JSON null)."""
    null = F.parse_json(F.lit("null"))

    def var(c):
        return F.coalesce(c.cast("variant"), null)

    w = waypoints(parsed).select(
        "source",
        "modified_at",
        F.lit("gpx_waypoint").alias("driver"),
        F.lit(None).cast("string").alias("layer"),
        F.col("ordinal").cast("string").alias("item"),
        F.lit(0).alias("part"),
        F.col("ordinal").cast("bigint").alias("pos"),
        F.col("geometry").alias("wkt"),
        "geojson",
        F.create_map(
            F.lit("name"), var(F.col("name")), F.lit("elevation"), var(F.col("elevation")), F.lit("time"), var(F.col("time"))
        ).alias("bag"),
    )
    s = track_segments(parsed).select(
        "source",
        "modified_at",
        F.lit("gpx_track").alias("driver"),
        F.lit(None).cast("string").alias("layer"),
        F.concat_ws(".", F.col("track_index").cast("string"), F.col("segment_index").cast("string")).alias("item"),
        F.lit(1).alias("part"),
        (F.col("track_index").cast("bigint") * F.lit(1 << 32) + F.col("segment_index")).alias("pos"),
        F.col("geometry").alias("wkt"),
        "geojson",
        F.create_map(
            F.lit("name"),
            var(F.col("name")),
            F.lit("segment_index"),
            var(F.col("segment_index")),
            F.lit("elevations"),
            F.coalesce(F.to_variant_object(F.col("elevations")), null),
        ).alias("bag"),
    )
    return w.unionByName(s)
