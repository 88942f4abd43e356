"""Rings and polygons of made-up OSM relations."""

import re

import pytest

from landfall.operators.areas import relation_areas

# Node ids by square: corners in order. Squares lie within one another: 1 holds 2, 2 holds 3; 4 stands apart.
SQUARES = {1: (0, 10), 2: (2, 8), 3: (4, 6), 4: (20, 21)}
NODES = [(10 * s + i, x, y) for s, (lo, hi) in SQUARES.items() for i, (x, y) in enumerate([(lo, lo), (hi, lo), (hi, hi), (lo, hi)])]
WAYS = {
    1: [10, 11, 12], 2: [10, 13, 12],  # two halves of square 1, one of them backwards
    3: [20, 21, 22, 23, 20],  # closed
    4: [30, 31], 5: [32, 31], 6: [32, 33, 30],
    7: [40, 41, 42, 43, 40],
    8: [40, 999, 41],  # a node is missing
    9: [10, 12],
}


def relation(spark, *members, kind="multipolygon"):
    nodes = spark.createDataFrame([(n, float(x), float(y), 1, None, "f") for n, x, y in NODES], "node_id long, lon double, lat double, version int, ts timestamp, source string")
    ways = spark.createDataFrame([(w, refs, 1, None, "f") for w, refs in WAYS.items()], "way_id long, nd_refs array<long>, version int, ts timestamp, source string")
    rows = [("k", 5, [(t, r, role) for t, r, role in members], [("type", kind)], "f")]
    relations = spark.createDataFrame(rows, "_row string, relation_id long, members array<struct<type:string,ref:long,role:string>>, tags array<struct<k:string,v:string>>, source string")
    return [tuple(r)[2:] for r in relation_areas(nodes, ways, relations).collect()]


def test_island_in_a_hole_and_second_part(spark):
    found = relation(spark, ("w", 4, "outer"), ("w", 2, "outer"), ("n", 10, "label"), ("w", 3, "inner"), ("w", 6, ""), ("w", 1, None), ("w", 5, "outer"), ("w", 7, "outer"), ("r", 5, ""))
    ((complete, n_outer, n_inner, area, wkt),) = found
    assert (complete, n_outer, n_inner, area) == (True, 3, 1, 100 - 36 + 4 + 1)
    # The hole belongs to the great square, not to the island within it.
    assert wkt.startswith("MULTIPOLYGON (((")
    polygons = re.findall(r"\(\((.*?)\)\)", wkt.removeprefix("MULTIPOLYGON ("))
    assert len(polygons) == 3
    assert all(("), (" in p) == ("10 10" in p) for p in polygons)


@pytest.mark.parametrize(
    "members",
    [
        [("w", 1, "outer")],  # open
        [("w", 3, "inner")],  # no outer way
        [("w", 7, "outer"), ("w", 8, "outer")],
        [("w", 7, "outer"), ("w", 77, "outer")],  # a way is missing
        [("w", 1, "outer"), ("w", 2, "outer"), ("w", 9, "outer")],  # three ends meet
        [],
    ],
)
def test_incomplete_relations(spark, members):
    assert relation(spark, *members) == [(False, None, None, None, None)]


def test_other_relations_have_no_area(spark):
    assert relation(spark, ("w", 7, "outer"), kind="route") == []
    assert relation(spark, ("w", 7, "outer"), kind="boundary")[0][:4] == (True, 1, 0, 1.0)
