"""The history of keyed rows against plain Python, in whatever order they arrive."""

import random

from landfall.operators.history import HistoryTable

SCHEMA = "id long, seen long, source string, name string, kind string"


def brute_force(rows):
    out = []
    for key in {r[0] for r in rows}:
        own = sorted(r for r in set(rows) if r[0] == key)
        starts = [r for i, r in enumerate(own) if not i or r[3:] != own[i - 1][3:]]
        ends = [r[1] for r in starts[1:]] + [None]
        out += [(key, v, *r[3:], r[1], end) for v, (r, end) in enumerate(zip(starts, ends), 1)]
    return sorted(out, key=lambda r: r[:2])


def test_history_does_not_depend_on_arrival(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i % 4, rng.randrange(9), f"f{i}", rng.choice(["a", "b", None]), rng.choice(["x", None])) for i in range(60)]
    # One row is read again by a later run, as after a stop.
    in_order, shuffled = sorted(rows, key=lambda r: r[1:3]), rng.sample(rows, len(rows))
    for name, arrivals in (("once", [rows]), ("in-order", [in_order[:20], in_order[19:40], in_order[40:]]), ("late", [shuffled[:30], shuffled[29:]])):
        table = HistoryTable(spark, f"file:{tmp_path}/{name}", ["id"], ["seen", "source"], ["name", "kind"])
        assert table.history() is None
        for part in arrivals:
            table.upsert(spark.createDataFrame(part, SCHEMA))
        assert sorted((tuple(r) for r in table.history().collect()), key=lambda r: r[:2]) == brute_force(rows)


def test_a_stopped_write_is_not_read(spark, tmp_path):
    table = HistoryTable(spark, f"file:{tmp_path}/t", ["id"], ["seen", "source"], ["name", "kind"])
    table.upsert(spark.createDataFrame([(1, 1, "f", "a", "x")], SCHEMA))
    (tmp_path / "t" / "v=000002").mkdir()
    assert table.versions() == [1]
    table.upsert(spark.createDataFrame([(1, 2, "f", "b", "x")], SCHEMA))
    assert table.versions() == [1, 3] and table.history().count() == 2
