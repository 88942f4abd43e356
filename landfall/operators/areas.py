"""Areas of OSM relations: way pieces joined into rings, rings nested into polygons.

The pieces of a ring may be stored in any order and direction. They belong
together where their end nodes are equal; if every end node joins two ends,
the pieces form closed rings. Nodes are joined to ways and ways to relations
by shuffles; one task then puts the rings of a relation together. A relation
holds at most 32,000 members and a way at most 2,000 nodes in OpenStreetMap,
and its geometry is one value in any case.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.properties import tag_map
from landfall.sources.osm import node_positions

AREA_TYPES = ("multipolygon", "boundary")
#: Relations whose geometry texts a task holds at once.
BATCH_ROWS = 100

Piece = tuple[list[int], np.ndarray]


def joined_rings(pieces: list[Piece]) -> list[np.ndarray] | None:
    """Closed rings made of all pieces (node ids, points), or null if an end node does not join exactly two ends."""
    ends: dict[int, list[int]] = defaultdict(list)
    for i, (nodes, _) in enumerate(pieces):
        ends[nodes[0]].append(i)
        ends[nodes[-1]].append(i)
    if any(len(at) != 2 for at in ends.values()):
        return None
    rings, used = [], [False] * len(pieces)
    for first in range(len(pieces)):
        if used[first]:
            continue
        parts, piece, node = [], first, pieces[first][0][0]
        while not used[piece]:
            used[piece] = True
            nodes, points = pieces[piece]
            forward = nodes[0] == node
            node = nodes[-1] if forward else nodes[0]
            points = points if forward else points[::-1]
            parts.append(points[1:] if parts else points)
            a, b = ends[node]
            piece = b if a == piece else a
        rings.append(np.concatenate(parts))
    return rings


def ring_area(ring: np.ndarray) -> float:
    """Planar area. Coordinates count from the first point, which keeps small rings exact."""
    x, y = (ring - ring[0]).T
    return abs(float(x[:-1] @ y[1:] - x[1:] @ y[:-1])) / 2


def _crossings(ring: np.ndarray, y: float) -> np.ndarray:
    """Where a ring crosses the horizontal line at y, in order."""
    a, b = ring[:-1], ring[1:]
    crosses = (a[:, 1] > y) != (b[:, 1] > y)
    a, b = a[crosses], b[crosses]
    return np.sort(a[:, 0] + (y - a[:, 1]) * (b[:, 0] - a[:, 0]) / (b[:, 1] - a[:, 1]))


def inner_point(ring: np.ndarray) -> tuple[float, float]:
    """A point within a ring, away from its corners; a corner if the ring encloses nothing."""
    ys = np.unique(ring[:, 1])
    if len(ys) < 2:
        return tuple(ring[0].tolist())
    gap = int(np.diff(ys).argmax())
    y = float(ys[gap] + ys[gap + 1]) / 2
    xs = _crossings(ring, y)
    widths = xs[1::2] - xs[::2]
    widest = 2 * int(widths.argmax())
    return float(xs[widest] + xs[widest + 1]) / 2, y


def contains(ring: np.ndarray, point: tuple[float, float]) -> bool:
    return bool((_crossings(ring, point[1]) > point[0]).sum() % 2)


def _ring_text(ring: np.ndarray) -> str:
    return "(" + ", ".join(" ".join(np.format_float_positional(v, trim="-") for v in p) for p in ring.tolist()) + ")"


def area_of(outer: list[np.ndarray], inner: list[np.ndarray]) -> tuple[float, str]:
    """Area and WKT of rings; each hole goes to the smallest outer ring around it, or to the first if there is none."""
    order = sorted(range(len(outer)), key=lambda i: ring_area(outer[i]))
    holes: dict[int, list[np.ndarray]] = defaultdict(list)
    for ring in inner:
        point, least = inner_point(ring), ring_area(ring)
        # A smaller outer ring around the point is an island within the hole.
        holes[next((i for i in order if ring_area(outer[i]) >= least and contains(outer[i], point)), 0)].append(ring)
    polygons = ["(" + ", ".join(map(_ring_text, [ring, *holes[i]])) + ")" for i, ring in enumerate(outer)]
    area = sum(map(ring_area, outer)) - sum(map(ring_area, inner))
    return area, f"POLYGON {polygons[0]}" if len(polygons) == 1 else f"MULTIPOLYGON ({', '.join(polygons)})"


def _areas(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("source", "id", "complete", "n_outer", "n_inner", "area", "geometry")
    schema = pa.schema(list(zip(names, (pa.string(), pa.string(), pa.bool_(), pa.int32(), pa.int32(), pa.float64(), pa.string()), strict=True)))
    for batch in (b.slice(lo, BATCH_ROWS) for b in batches for lo in range(0, len(b), BATCH_ROWS)):
        rows = []
        for source, relation, ways in zip(batch["source"], batch["id"], batch["ways"], strict=True):
            pieces: dict[bool, list[Piece]] = {True: [], False: []}
            whole = True
            for way in ways:
                points = way["points"]
                if not way["whole"].as_py() or not len(points):
                    whole = False
                    break
                flat = points.values
                pieces[way["inner"].as_py()].append((flat.field("node_id").to_pylist(), np.column_stack([flat.field(c).to_numpy(zero_copy_only=False) for c in ("lon", "lat")])))
            rings = [joined_rings(pieces[k]) if whole else None for k in (False, True)]
            row = (source.as_py(), relation.as_py())
            if rings[0] and rings[1] is not None:
                rows.append((*row, True, len(rings[0]), len(rings[1]), *area_of(*rings)))
            else:
                rows.append((*row, False, None, None, None, None))
        yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema)


def relation_areas(nodes: DataFrame, ways: DataFrame, relations: DataFrame) -> DataFrame:
    """The area that each multipolygon or boundary relation describes.

    Way members are looked up in the relation's own file (the newest copy of
    a way or node counts); role 'inner' makes holes, any other outer rings.
    `complete` is false, and ring counts, area and geometry are null, if there
    is no outer way, a way or node is missing, or pieces do not close. Relation
    rows must carry a `_row` key.
    """
    areas = relations.where(F.try_element_at(tag_map(F.col("tags")), F.lit("type")).isin(*AREA_TYPES))
    areas = areas.select("_row", "source", F.col("relation_id").cast("string").alias("id"), "members")
    members = areas.select("_row", "source", F.posexplode("members").alias("member", "m")).where(F.col("m.type") == "w")
    members = members.select("_row", "source", "member", F.col("m.ref").alias("way_id"), F.coalesce(F.col("m.role") == "inner", F.lit(False)).alias("inner"))

    newest = F.max_by("nd_refs", F.struct("version", "ts")).alias("nd_refs")
    used = ways.join(members.select("source", "way_id").distinct(), ["source", "way_id"], "left_semi").groupBy("source", "way_id").agg(newest)
    refs = used.select("source", "way_id", F.size("nd_refs").alias("n_refs"), F.posexplode("nd_refs").alias("pos", "node_id"))
    found = refs.join(node_positions(nodes), ["source", "node_id"]).groupBy("source", "way_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "node_id", "lon", "lat"))).alias("points"), F.first("n_refs").alias("n_refs")
    )
    lines = found.select("source", "way_id", "points", (F.size("points") == F.col("n_refs")).alias("whole"))
    way = F.struct("member", "inner", F.coalesce("whole", F.lit(False)).alias("whole"), "points")
    pieces = members.join(lines, ["source", "way_id"], "left").groupBy("_row").agg(F.array_sort(F.collect_list(way)).alias("ways"))
    gathered = areas.select("_row", "source", "id").join(pieces, "_row", "left").select("source", "id", "ways")
    return gathered.where("ways is not null").mapInArrow(_areas, "source string, id string, complete boolean, n_outer int, n_inner int, area double, geometry string").unionByName(
        gathered.where("ways is null").select("source", "id", F.lit(False).alias("complete")), allowMissingColumns=True
    )
