"""Versions of a table come into force in one step."""

import os

from landfall import storage
from landfall.plans.refresh import STOPS, VersionedTable, full_refresh_stopped


def write(spark, table, load, n, with_bookmarks=True):
    folder = f"{table.root}/{load.folder}"
    spark.range(n).write.parquet(f"{folder}/rows")
    if with_bookmarks:
        spark.range(n + 1).write.parquet(f"{folder}/bookmarks")


def test_only_recorded_loads_are_read(spark, tmp_path):
    table = VersionedTable(spark, f"file:{tmp_path}/t")
    assert table.version == 0 and table.rows() is None and table.bookmarks().count() == 0
    first, stopped, second = table.new_load(), table.new_load(), table.new_load()
    write(spark, table, first, 3)
    assert table.activate(first) == 1
    write(spark, table, stopped, 9, with_bookmarks=False)
    # A record whose writer stopped half-way counts for nothing.
    storage.write_text(spark, f"{table.records}/000000001", '{"version": 2, "lo')
    assert (table.version, table.rows().count(), table.bookmarks().count()) == (1, 3, 4)
    write(spark, table, second, 5)
    assert table.activate(second) == 2
    assert (table.version, table.rows().count(), table.bookmarks().count()) == (2, 5, 6)
    assert {p.rsplit("/", 1)[1] for p in table.retired()} == {first.folder, stopped.folder}


def test_readers_find_one_whole_version(spark, data_dir):
    found = {r["stopped_at"]: r for r in full_refresh_stopped(spark, os.path.join(data_dir, "sf0.001")).collect()}
    assert tuple(found) == STOPS
    old, new = found["writing"], found["finished"]
    assert [found[s]["version"] for s in STOPS] == [1, 1, 2, 2]
    assert found["written"][2:4] == old[2:4] and found["activated"][2:4] == new[2:4] and old["n_rows"] < new["n_rows"]
    assert {r["n_rows_after"] for r in found.values()} == {new["n_rows"]}
