"""Laws of the sync jobs: incremental reruns, restarts, merges and refreshes."""

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from landfall.operators.merge import KeyedTable, newest_by_key
from landfall.plans import jobs, refresh, runs
from landfall.plans.landing import Landing
from landfall.plans.sync import sync_table

COLS = list(jobs.PLACES_COLUMNS)


def _rows(df):
    return Counter(tuple(str(r[c]) for c in COLS) for r in df.select(*COLS).collect())


def test_rerun_reads_nothing(spark, sf001):
    land = Landing(spark, sf001)
    out = tempfile.mkdtemp(prefix="sync-")
    first = sync_table(land, land.spec("places"), out)
    assert first.rows.count() > 0
    again = sync_table(land, land.spec("places"), out + "/again", bookmarks=first.state)
    assert again.rows.count() == 0


def test_restart_equals_one_run(spark, sf001):
    once = _rows(jobs.sync_geojson_places(spark, sf001))
    restarted = _rows(runs.restart_after_stop(spark, sf001))
    assert set(restarted) == set(once)
    assert all(restarted[k] >= n for k, n in once.items())


def test_full_refresh_equals_first_run(spark, sf001):
    refreshed = refresh.full_refresh_sync(spark, sf001)
    assert {r["version"] for r in refreshed.select("version").distinct().collect()} == {1}
    assert _rows(refreshed) == _rows(jobs.places_from_empty_state(spark, sf001).rows)


def test_merge_run_by_run_equals_one_merge(spark):
    rows = [(k % 5, f"s{k % 3}", k, f"v{k}") for k in range(40)]
    df = spark.createDataFrame(rows, "id int, source string, ordinal int, value string")
    one = {tuple(r) for r in newest_by_key(df, ["id"], ["source", "ordinal"]).collect()}
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="keyed-"), ["id"], ["source", "ordinal"])
    for part in range(4):
        cur = table.upsert(df.filter(F.col("ordinal") % 4 == part))
    assert {tuple(r) for r in cur.select("id", "source", "ordinal", "value").collect()} == one


def test_mended_file_loads_once_and_other_tables_keep_their_bookmarks(spark, tmp_path):
    # A landing zone made up for this test: one broken file, mended before the second run.
    from datetime import datetime

    when, later = datetime(2026, 3, 1), datetime(2026, 3, 2)
    good = '{"type":"Feature","geometry":{"type":"Point","coordinates":[1,2]},"properties":{"ID":1}}'

    def landing(name, body, at):
        root = str(tmp_path / name)
        tables = {
            "drop_files": ([("s3://b/places/a.geojson", 10, at)], "path string, length long, modified_at timestamp"),
            "geojson_docs": ([("s3://b/places/a.geojson", at, body)], "path string, modified_at timestamp, body string"),
            "bookmarks": ([("other", "x.gpx", "2026-01-01T00:00:00Z")], "table_name string, file_name string, replication_key_value string"),
            "table_specs": (
                [("places", ["s3://b/places/*.geojson"], ["ID"], [], [], None)],
                "table_name string, paths array<string>, primary_keys array<string>, expose_fields array<string>, skip_fields array<string>, geometry_format string",
            ),
        }
        for table, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{root}/{table}.parquet")
        return Landing(spark, root)

    out = str(tmp_path / "out")
    broken = landing("broken", good[:40], when)
    first = sync_table(broken, broken.spec("places"), out)
    assert first.quarantine.count() == 1 and first.rows.count() == 0
    mended = landing("mended", good, later)
    second = sync_table(mended, mended.spec("places"), out)
    third = sync_table(mended, mended.spec("places"), out)
    assert second.quarantine.count() == 0 and third.rows.count() == 1
    assert {r.table_name for r in third.state.collect()} == {"other", "places"}
