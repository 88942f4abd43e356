"""GeoJSON documents: collections, bare features, rejections and property keys."""

from pyspark.sql import functions as F

from landfall.operators.properties import lower_keys, skip_fields
from landfall.sources import geojson

# Made-up documents for the test: a collection, a bare feature, a bare
# geometry, an empty collection, a truncated file and a non-object.
DOCS = [
    ("c.geojson", '{"type":"FeatureCollection","features":[{"type":"Feature","id":7,"geometry":{"type":"Point","coordinates":[1,2]},'
                  '"properties":{"Name":"A","name":"b","NOTE":"x","n":1.0}},{"type":"Feature","geometry":null,"properties":null}]}'),
    ("f.json", '{"type":"Feature","geometry":{"type":"Point","coordinates":[3,4]},"properties":{"k":[1,"x"]}}'),
    ("g.GeoJSON", '{"type":"Point","coordinates":[1,2]}'),
    ("e.geojson", '{"type":"FeatureCollection","features":[]}'),
    ("t.geojson", '{"type":"FeatureCollection","features":[{"type":"Feat'),
    ("a.geojson", "[1, 2]"),
]


def _docs(spark):
    return spark.createDataFrame(DOCS, "path string, body string").withColumn("modified_at", F.current_timestamp())


def test_status(spark):
    p = geojson.parse_documents(_docs(spark))
    got = {r["path"]: r["status"] for r in p.collect()}
    assert got == {
        "c.geojson": "ok",
        "f.json": "ok",
        "g.GeoJSON": "no_geometry",
        "e.geojson": "ok",
        "t.geojson": "invalid_json",
        "a.geojson": "no_geometry",
    }


def test_features(spark):
    f = geojson.features(geojson.parse_documents(_docs(spark)))
    rows = sorted((r["source"], r["ordinal"], r["feature_id"], r["props"] is not None) for r in f.collect())
    assert rows == [("c.geojson", 0, "7", True), ("c.geojson", 1, None, True), ("f.json", 0, None, True)]


def test_lower_keys_later_wins_and_skip_any_case(spark):
    f = geojson.features(geojson.parse_documents(_docs(spark))).filter("source = 'c.geojson' and ordinal = 0")
    bag = f.select(lower_keys(F.col("props")).alias("b")).select(
        F.transform_values("b", lambda k, v: F.to_json(v)).alias("b")
    ).collect()[0]["b"]
    assert bag == {"name": '"b"', "note": '"x"', "n": "1"}
    skipped = f.select(skip_fields(lower_keys(F.col("props")), ["Note"]).alias("b")).collect()[0]["b"]
    assert sorted(skipped) == ["n", "name"]


def test_collections_nest_to_any_depth(spark):
    def nested(depth, *members):
        return '{"type":"GeometryCollection","geometries":[%s]}' % ",".join([nested(depth - 1, *members)] if depth else members)

    point, high, odd = '{"type":"Point","coordinates":[1,2]}', '{"type":"Point","coordinates":[1,2,3]}', '{"type":"Circle"}'
    cases = {
        nested(5, point, odd, point): "GEOMETRYCOLLECTION (" * 6 + "POINT (1 2), POINT (1 2)" + ")" * 6,
        nested(1, high): "GEOMETRYCOLLECTION Z (GEOMETRYCOLLECTION Z (POINT Z (1 2 3)))",
        nested(1): "GEOMETRYCOLLECTION (GEOMETRYCOLLECTION EMPTY)",
        '{"type":"GeometryCollection"}': "GEOMETRYCOLLECTION EMPTY",
        point: "POINT (1 2)",
        odd: None,
    }
    rows = spark.createDataFrame([(g,) for g in cases], "g string").withColumn("w", geojson.geometry_wkt(F.parse_json("g")))
    assert {r["g"]: r["w"] for r in rows.collect()} == cases


def test_invalid_json_is_rejected(spark):
    # Deliberately faulty documents, made up for the test.
    good = '{"type":"Feature","geometry":{"type":"Point","coordinates":[3,4]},"properties":{"k":1}}'
    bodies = {good: "ok", f" {good}\n": "ok", good + " rest": "invalid_json", good + "}": "invalid_json", good + good: "invalid_json",
              good.replace('"', "'"): "invalid_json", good.replace(":1}", ":NaN}"): "invalid_json", "": "invalid_json", "null": "no_geometry", "7": "no_geometry"}
    docs = spark.createDataFrame([(b, b) for b in bodies], "path string, body string").withColumn("modified_at", F.current_timestamp())
    assert {r["path"]: r["status"] for r in geojson.parse_documents(docs).collect()} == bodies
