"""Readers over real files in a folder, and flattening."""

import json

from pyspark.sql import functions as F

from landfall.operators.flatten import flatten
from landfall.sources import geojson, osm
from landfall.sources.files import list_files, read_text_files

# Made-up OSM extract for the test: two nodes, a way using both and one
# missing node, and a relation with a way member.
OSM = """<?xml version="1.0" encoding="UTF-8"?>
<osm version="0.6">
 <node id="1" lat="45.5" lon="9.25" version="2" changeset="5" timestamp="2026-03-01T00:00:00Z" uid="7" user="u">
  <tag k="name" v=" Café "/>
 </node>
 <node id="2" lat="45.75" lon="9.5" version="1" changeset="5" timestamp="2026-03-01T00:00:00Z" uid="7" user="u"/>
 <way id="10" version="1" changeset="5" timestamp="2026-03-01T00:00:00Z" uid="7" user="u">
  <nd ref="1"/><nd ref="3"/><nd ref="2"/>
  <tag k="highway" v="path"/>
 </way>
 <relation id="20" version="1" changeset="5" timestamp="2026-03-01T00:00:00Z" uid="7" user="u">
  <member type="way" ref="10" role="outer"/>
  <tag k="type" v="route"/>
 </relation>
</osm>
"""


def test_listing_and_text_files(spark, tmp_path):
    d = tmp_path / "landing" / "day=1"
    d.mkdir(parents=True)
    (d / "a.geojson").write_text(json.dumps({"type": "FeatureCollection", "features": [
        {"type": "Feature", "geometry": {"type": "Point", "coordinates": [1, 2]}, "properties": {"A": 1}}]}))
    (d / "_SUCCESS_1").write_text("")
    listed = {r["path"].rsplit("/", 1)[-1] for r in list_files(spark, [str(tmp_path / "landing")]).collect()}
    # Spark's file index leaves out names starting with '_'.
    assert listed == {"a.geojson"}
    docs = read_text_files(spark, [str(d / "a.geojson")])
    rows = geojson.read_features(docs).collect()
    assert rows[0]["wkt"] == "POINT (1 2)"


def test_flatten(spark):
    df = spark.createDataFrame(
        [(1, {"tags": '{"wifi":true,"seats":{"in":3,"out":4}}', "n": "5"}, ("s", "geojson", None))],
        "id int, features map<string,string>, metadata struct<source:string,driver:string,layer:string>",
    )
    out = flatten(df, max_depth=2)
    assert sorted(out.columns) == sorted(
        ["id", "features__n", "features__tags__seats", "features__tags__wifi", "metadata__source", "metadata__driver", "metadata__layer"]
    )
    r = out.collect()[0]
    assert json.loads(r["features__tags__seats"]) == {"in": 3, "out": 4} and r["features__tags__wifi"] == "true"
    deep = flatten(df, max_depth=3).collect()[0]
    assert deep["features__tags__seats__in"] == "3"
