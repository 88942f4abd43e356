"""GPX waypoints and track segments from hand-written documents."""

from pyspark.sql import functions as F

from landfall.sources import gpx

# Made-up GPX for the test: waypoints around a track, a route that must be
# ignored, segments of two, one and zero points, and a truncated file.
DOC = """<?xml version="1.0" encoding="UTF-8"?>
<gpx version="1.1" creator="t" xmlns="http://www.topografix.com/GPX/1/1">
<wpt lat="46.5" lon="11.25"><ele>867.8</ele><time>2026-04-29T14:46:14Z</time><name>Øter &amp; Ve</name><desc>a
b</desc></wpt>
<trk><name>Loop</name>
<trkseg><trkpt lat="1" lon="2"><ele>10</ele></trkpt><trkpt lat="3" lon="4"></trkpt><trkpt lat="5" lon="6"><ele>12.5</ele></trkpt></trkseg>
<trkseg><trkpt lat="7" lon="8"><ele>1</ele></trkpt></trkseg>
<trkseg></trkseg>
</trk>
<rte><rtept lat="9" lon="9"/></rte>
<wpt lat="47" lon="12"><time>2026-05-17T21:07:29+02:00</time></wpt>
</gpx>"""


def _parsed(spark):
    docs = spark.createDataFrame([("a.gpx", DOC), ("b.gpx", DOC[:150])], "path string, body string")
    return gpx.parse_documents(docs.withColumn("modified_at", F.current_timestamp()))


def test_waypoints(spark):
    w = gpx.waypoints(_parsed(spark)).orderBy("ordinal").collect()
    assert [(r["ordinal"], r["geometry"], r["name"], r["elevation"], r["time"]) for r in w] == [
        (0, "POINT (11.25 46.5)", "Øter & Ve", 867.8, "2026-04-29T14:46:14+00:00"),
        (1, "POINT (12 47)", None, None, "2026-05-17T21:07:29+02:00"),
    ]


def test_segments(spark):
    s = gpx.track_segments(_parsed(spark)).orderBy("segment_index").collect()
    got = [(r["track_index"], r["segment_index"], r["name"], r["geometry"], r["elevations"], r["n_points"]) for r in s]
    assert got == [
        (0, 0, "Loop", "LINESTRING (2 1, 4 3, 6 5)", [10.0, None, 12.5], 3),
        (0, 1, "Loop", None, [1.0], 1),
        (0, 2, "Loop", None, [], 0),
    ]


def test_truncated_rejected(spark):
    rej = gpx.rejected_documents(_parsed(spark)).collect()
    assert [(r["path"], r["reason"]) for r in rej] == [("b.gpx", "invalid_xml")]
