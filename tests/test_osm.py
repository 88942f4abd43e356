"""OSM way assembly and relation closure against brute-force versions."""

import os
from collections import defaultdict

from pyspark.sql import functions as F

from landfall.plans import osm_reports
from landfall.sources import osm
from landfall.streaming import osm_stream


def test_way_lines_match_brute_force(spark, sf001):
    nodes = spark.read.parquet(os.path.join(sf001, "osm_nodes.parquet"))
    ways = spark.read.parquet(os.path.join(sf001, "osm_ways.parquet"))
    best = {}
    for r in nodes.collect():
        k = (r["source"], r["node_id"])
        order = (r["version"] if r["version"] is not None else -1, r["ts"] or 0)
        if k not in best or order > best[k][0]:
            best[k] = (order, (r["lon"], r["lat"]))
    expected = defaultdict(int)
    for w in ways.collect():
        pts = [best[(w["source"], ref)][1] for ref in (w["nd_refs"] or []) if (w["source"], ref) in best]
        expected[(w["source"], str(w["way_id"]), len(pts), tuple(round(c, 7) for p in pts for c in p) if len(pts) >= 2 else None)] += 1
    got = defaultdict(int)
    for r in osm.way_lines(ways, nodes).collect():
        g = r["geometry"]
        coords = None
        if g is not None:
            body = g[len("LINESTRING ("):-1]
            coords = tuple(round(float(c), 7) for v in body.split(", ") for c in v.split(" "))
        got[(r["source"], r["id"], r["n_located"], coords)] += 1
    assert got == expected


def test_small_relation_graph(spark, tmp_path):
    # Made-up relations: 1 -> 2 -> 3 -> 2 (cycle), 4 -> 5 (leaf), 1 also has a way and a missing relation.
    rows = [
        (1, [("r", 2, ""), ("w", 10, "outer"), ("r", 99, "")]),
        (2, [("r", 3, "")]),
        (3, [("r", 2, ""), ("n", 7, "")]),
        (4, [("r", 5, "")]),
        (5, [("n", 8, "")]),
    ]
    rels = spark.createDataFrame(
        [(i, m, None, 1, None, None, None, "x.osm") for i, m in rows],
        "relation_id bigint, members array<struct<type:string,ref:bigint,role:string>>, "
        "tags array<struct<k:string,v:string>>, version int, changeset bigint, ts timestamp, uid bigint, source string",
    )
    for name in ("osm_nodes", "osm_ways"):
        spark.createDataFrame([], "node_id bigint, source string").write.parquet(str(tmp_path / f"{name}.parquet"))
    rels.write.parquet(str(tmp_path / "osm_relations.parquet"))
    c = osm_reports.relation_member_closure(spark, str(tmp_path))
    got = {(r["relation_id"], r["type"], r["ref"]): r["depth"] for r in c.collect()}
    assert got[(1, "r", 2)] == 1 and got[(1, "r", 3)] == 2 and got[(1, "n", 7)] == 3 and got[(1, "r", 99)] == 1
    assert (1, "r", 1) not in got and got[(2, "r", 2)] == 2
    d = {r["relation_id"]: (r["n_parents"], r["in_cycle"], r["height"]) for r in osm_reports.relation_nesting_depth(spark, str(tmp_path)).collect()}
    assert d == {1: (0, False, None), 2: (2, True, None), 3: (1, True, None), 4: (0, False, 1), 5: (1, False, 0)}


def test_unresolved_ways_skip_the_join(spark, sf001):
    nodes = spark.read.parquet(os.path.join(sf001, "osm_nodes.parquet"))
    ways = spark.read.parquet(os.path.join(sf001, "osm_ways.parquet"))
    rels = spark.read.parquet(os.path.join(sf001, "osm_relations.parquet"))
    e = osm.elements(nodes, ways, rels, resolve_ways=False)
    w = e.filter("type = 'way'")
    assert w.count() == ways.count() and w.filter("geometry is not null").count() == 0
    plan = w._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def test_stream_holds_no_batch_in_memory(spark, tmp_path, monkeypatch):
    nodes = spark.createDataFrame([(i, float(i), 1.0, None, 1, None, "a.osm") for i in (1, 2)], osm_stream.NODE)
    ways = spark.createDataFrame([(7, [1, 2], None, 1, None, "a.osm")], osm_stream.WAY)
    relations = spark.createDataFrame([], osm_stream.RELATION)
    given = osm_stream.envelope(nodes, ways, relations)

    def refuse(*_):
        raise AssertionError("a batch was kept in memory")

    monkeypatch.setattr(type(given), "persist", refuse)
    for part in ("way", "node"):
        given.where(F.col("kind") == part).write.parquet(f"{tmp_path}/in/{part}")
        stream = spark.readStream.schema(given.schema).option("recursiveFileLookup", "true").parquet(f"{tmp_path}/in")
        found = osm_stream.run(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    rows = {(r["type"], r["id"], r["geometry"], r["n_located"]) for r in found.collect()}
    assert rows == {("node", "1", "POINT (1 1)", None), ("node", "2", "POINT (1 2)", None), ("way", "7", "LINESTRING (1 1, 1 2)", 2)}
