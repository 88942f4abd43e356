"""WKT and GeoJSON text of every geometry type, from hand-written GeoJSON."""

import json

import pytest
from pyspark.sql import functions as F

from landfall.sources import geojson

CASES = [
    ({"type": "Point", "coordinates": [1, 2]}, "POINT (1 2)"),
    ({"type": "Point", "coordinates": [1.5, -2.25, 3]}, "POINT Z (1.5 -2.25 3)"),
    ({"type": "Point", "coordinates": []}, "POINT EMPTY"),
    ({"type": "LineString", "coordinates": [[0, 0], [1, 1], [0, 0]]}, "LINESTRING (0 0, 1 1, 0 0)"),
    ({"type": "LineString", "coordinates": []}, "LINESTRING EMPTY"),
    (
        {"type": "Polygon", "coordinates": [[[0, 0], [4, 0], [4, 4], [0, 0]], [[1, 1], [2, 1], [2, 2], [1, 1]]]},
        "POLYGON ((0 0, 4 0, 4 4, 0 0), (1 1, 2 1, 2 2, 1 1))",
    ),
    ({"type": "MultiPoint", "coordinates": [[1, 2], [3, 4]]}, "MULTIPOINT ((1 2), (3 4))"),
    (
        {"type": "MultiLineString", "coordinates": [[[1, 2], [3, 4]], [[5, 6], [7, 8]]]},
        "MULTILINESTRING ((1 2, 3 4), (5 6, 7 8))",
    ),
    (
        {"type": "MultiPolygon", "coordinates": [[[[0, 0], [1, 0], [0, 1], [0, 0]]], [[[5, 5], [6, 5], [5, 6], [5, 5]]]]},
        "MULTIPOLYGON (((0 0, 1 0, 0 1, 0 0)), ((5 5, 6 5, 5 6, 5 5)))",
    ),
    (
        {"type": "GeometryCollection", "geometries": [{"type": "Point", "coordinates": [1, 2]},
                                                      {"type": "LineString", "coordinates": [[1, 2], [3, 4]]}]},
        "GEOMETRYCOLLECTION (POINT (1 2), LINESTRING (1 2, 3 4))",
    ),
    (
        {"type": "GeometryCollection", "geometries": [
            {"type": "GeometryCollection", "geometries": [{"type": "Point", "coordinates": [9, 9]}]}]},
        "GEOMETRYCOLLECTION (GEOMETRYCOLLECTION (POINT (9 9)))",
    ),
    ({"type": "GeometryCollection", "geometries": []}, "GEOMETRYCOLLECTION EMPTY"),
    # very small and very large values print without exponent
    ({"type": "Point", "coordinates": [1e-07, 12345678.5]}, "POINT (0.0000001 12345678.5)"),
]


@pytest.mark.parametrize("geom,wkt", CASES)
def test_wkt(spark, geom, wkt):
    body = json.dumps({"type": "Feature", "geometry": geom, "properties": {}})
    docs = spark.createDataFrame([("a.geojson", body)], "path string, body string").withColumn(
        "modified_at", F.current_timestamp()
    )
    out = geojson.read_features(docs).collect()
    assert out[0]["wkt"] == wkt
    assert json.loads(out[0]["geojson"]) == geom


def test_null_and_absent_geometry(spark):
    docs = spark.createDataFrame(
        [("a", '{"type":"FeatureCollection","features":[{"type":"Feature","geometry":null},{"type":"Feature"}]}')],
        "path string, body string",
    ).withColumn("modified_at", F.current_timestamp())
    rows = geojson.read_features(docs).orderBy("ordinal").collect()
    assert [r["wkt"] for r in rows] == [None, None]
    assert [r["ordinal"] for r in rows] == [0, 1]
