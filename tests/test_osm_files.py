"""OSM XML and PBF files, and the sync of a folder of files."""

import json
import os
import xml.etree.ElementTree as ET

import pyarrow as pa
import pyarrow.compute
import pytest
from pyspark.sql import functions as F
from landfall.plans.osm_archive import osm_pbf_scan, osm_xml_scan
from landfall.tables import table


def plain_elements(path, body):
    """The rows of one document, read with a tree in memory."""
    root = ET.fromstring(body)
    at = {n.get("id"): (float(n.get("lon")), float(n.get("lat"))) for n in root.iter("node")}
    for e in [*root.iter("node"), *root.iter("way"), *root.iter("relation")]:
        tags = {t.get("k"): t.get("v") for t in e.iter("tag")}
        members, line = None, None
        if e.tag == "node":
            line = [at[e.get("id")]]
        if e.tag == "way":
            line = [at[n.get("ref")] for n in e.iter("nd") if n.get("ref") in at]
            line = line if len(line) > 1 else None
        if e.tag == "relation":
            members = tuple((m.get("type")[0], int(m.get("ref")), m.get("role")) for m in e.iter("member"))
        yield path, e.tag, e.get("id"), line and tuple(line), members, tuple(sorted(tags.items()))


def points(wkt):
    return wkt and tuple(tuple(map(float, p.split())) for p in wkt[wkt.index("(") + 1 : -1].split(", "))


def as_plain(r):
    return r["source"], r["type"], r["id"], points(r["geometry"]), r["members"] and tuple(map(tuple, r["members"])) if r["members"] else (() if r["type"] == "relation" else None), tuple(sorted(r["tags"].items()))


def test_xml_scan_matches_plain_reading(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    want, broken = [], 0
    for r in table(spark, root, "osm_xml_docs").collect():
        try:
            want += plain_elements(r["path"], r["body"])
        except ET.ParseError:
            broken += 1
    assert sorted(map(repr, want)) == sorted(repr(as_plain(r)) for r in osm_xml_scan(spark, root).collect())
    assert broken


def test_pbf_scan_of_given_files(spark, data_dir):
    rows = osm_pbf_scan(spark, os.path.join(data_dir, "sf0.001"))
    kinds = {r["type"]: r for r in rows.groupBy("type").agg(F.count("*").alias("n"), F.count("geometry").alias("shapes"), F.count("members").alias("members")).collect()}
    assert kinds["node"]["n"] == kinds["node"]["shapes"] and kinds["relation"]["n"] == kinds["relation"]["members"]
    assert 0 < kinds["way"]["shapes"] <= kinds["way"]["n"] and not kinds["relation"]["shapes"]


@pytest.fixture
def folder(tmp_path):
    """A made-up folder: names with spaces and brackets, one broken file, one without a reader."""
    feature = {"type": "Feature", "geometry": {"type": "Point", "coordinates": [1, 2]}, "properties": {"Name": "x"}}
    files = {
        "a b/[1] {x}.geojson": json.dumps({"type": "FeatureCollection", "features": [feature] * 3}),
        "a b/two.OSM": '<osm><node id="1" lat="1" lon="2"/><node id="2" lat="1" lon="2"/></osm>',
        "bad.gpx": "<gpx><wpt lat='1' lon='2'>",
        "note.txt": "nothing",
    }
    for name, body in files.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body, encoding="utf-8")
        os.utime(path, (1_770_000_000, 1_770_000_000))
    return tmp_path
