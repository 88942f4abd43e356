"""Glob matching, bookmark parsing and changed-file selection."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from landfall.functions.paths import glob_to_regex
from landfall.functions.timefmt import iso_utc_text, parse_iso_instant, utc_date, whole_seconds

GLOBS = [
    ("s3://b/places/**/*.geojson", "s3://b/places/a.geojson", True),
    ("s3://b/places/**/*.geojson", "s3://b/places/x/y/a.geojson", True),
    ("s3://b/places/**/*.geojson", "s3://b/places/a.GeoJSON", False),
    ("s3://b/places/*.geojson", "s3://b/places/x/a.geojson", False),
    ("s3://b/p/day=*/**/*.json", "s3://b/p/day=1/q/cafes [copy 5] 1.json", True),
    ("s3://b/p/?.gpx", "s3://b/p/ab.gpx", False),
    ("s3://b/**/*", "s3://b/osm/misc/_SUCCESS_1", True),
]


@pytest.mark.parametrize("glob,path,hit", GLOBS)
def test_glob(glob, path, hit):
    assert bool(re.match(glob_to_regex(glob), path)) == hit


UTC = dt.timezone.utc


def test_bookmark_parse(spark):
    rows = [
        ("2026-06-06T05:28:58+02:00",),
        ("2026-06-06T03:28:58Z",),
        ("2026-06-06T03:28:58",),
        ("2026-06-06T03:28:58.250Z",),
        ("2026-06-06",),
        ("not a time",),
    ]
    df = spark.createDataFrame(rows, "v string").select(F.unix_micros(parse_iso_instant(F.col("v"))).alias("us"))
    got = [r["us"] for r in df.collect()]
    base = int(dt.datetime(2026, 6, 6, 3, 28, 58, tzinfo=UTC).timestamp()) * 1_000_000
    assert got == [base, base, base, base + 250_000, None, None]


def test_time_helpers_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(1_780_000_000_123_456,)], "us bigint").select(F.timestamp_micros("us").alias("t"))
        r = df.select(
            F.unix_micros(whole_seconds(F.col("t"))).alias("s"), utc_date(F.col("t")).alias("d"), iso_utc_text(F.col("t")).alias("i")
        ).collect()[0]
        expect = dt.datetime.fromtimestamp(1_780_000_000, tz=UTC)
        assert r["s"] == 1_780_000_000_000_000
        assert r["d"] == expect.date()
        assert r["i"] == expect.strftime("%Y-%m-%dT%H:%M:%S+00:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
