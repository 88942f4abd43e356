"""OpenStreetMap elements as features: nodes, assembled ways, relations.

The inputs are decoded element rows, one frame per element type, each row
naming the extract file it came from (`source`):

    nodes      node_id, lat, lon, tags array<struct<k,v>>, version, ts, source
    ways       way_id, nd_refs array<bigint>, tags, version, ts, source
    relations  relation_id, members array<struct<type,ref,role>>, tags, version, ts, source

Way assembly is the one large shuffle. References are exploded with their
position and joined to node positions on (source, node id): a way only sees
nodes of its own extract. Node positions are first reduced to one per
(source, node id), highest version then latest timestamp, by a partial
aggregate, so the join's build side is already partitioned on the join key.
Located vertices are regrouped per way row and sorted by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import geometry as G
from landfall.functions.numbers import coord_text
from landfall.operators.properties import tag_map

MEMBERS_TYPE = "array<struct<type:string,ref:bigint,role:string>>"


def node_positions(nodes: DataFrame) -> DataFrame:
    """One position per (source, node_id): highest version, then latest ts."""
    return nodes.groupBy("source", "node_id").agg(
        F.max_by(F.struct("lon", "lat"), F.struct("version", "ts")).alias("pos")
    ).select("source", "node_id", F.col("pos.lon").alias("lon"), F.col("pos.lat").alias("lat"))


def node_features(nodes: DataFrame) -> DataFrame:
    """One Point row per node row, untagged and repeated rows included."""
    lon, lat = F.col("lon"), F.col("lat")
    return nodes.select(
        "source",
        F.col("node_id").cast("string").alias("id"),
        F.lit("node").alias("type"),
        F.concat(F.lit("POINT ("), coord_text(lon), F.lit(" "), coord_text(lat), F.lit(")")).alias("geometry"),
        G.coords_geojson(F.lit("Point"), G.point_coords(lon, lat)).alias("geojson"),
        tag_map(F.col("tags")).alias("tags"),
        F.lit(None).cast(MEMBERS_TYPE).alias("members"),
        F.col("node_id").alias("element_id"),
        "version",
        "ts",
    )


def way_lines(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """One LineString row per way row, built from the referenced nodes of the
    same source in reference order (repeats kept, unlocated ones skipped,
    null below two located vertices).

    Way rows are told apart by a `_row` column. Readers supply one that is
    stable across task retries (the landing scan, the PBF decoder and the
    streaming state do); without it, one is assigned here, which is only
    stable when `ways` comes straight from a file scan, with no shuffle
    before it.
    """
    w = ways if "_row" in ways.columns else ways.withColumn("_row", F.monotonically_increasing_id())
    refs = w.select("_row", "source", F.posexplode(F.col("nd_refs")).alias("_pos", "node_id"))
    located = refs.join(node_positions(nodes), ["source", "node_id"], "inner")
    lines = located.groupBy("_row").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_pos"), F.col("lon"), F.col("lat")))).alias("_pts")
    )
    vertices = F.transform(F.col("_pts"), lambda p: F.array(p["lon"], p["lat"]))
    coords = G.line_coords(vertices)
    n_located = F.coalesce(F.size(F.col("_pts")), F.lit(0))
    enough = n_located >= 2
    return w.join(lines, "_row", "left").select(
        "source",
        F.col("way_id").cast("string").alias("id"),
        F.lit("way").alias("type"),
        F.when(enough, G.coords_wkt(F.lit("LineString"), coords)).alias("geometry"),
        F.when(enough, G.coords_geojson(F.lit("LineString"), coords)).alias("geojson"),
        tag_map(F.col("tags")).alias("tags"),
        F.lit(None).cast(MEMBERS_TYPE).alias("members"),
        F.coalesce(F.size(F.col("nd_refs")), F.lit(0)).cast("int").alias("n_refs"),
        n_located.cast("int").alias("n_located"),
        F.col("way_id").alias("element_id"),
        "version",
        "ts",
        "_row",
    )


def relation_rows(relations: DataFrame) -> DataFrame:
    """One row per relation row: ordered, unresolved members; no geometry."""
    members = F.transform(
        F.col("members"),
        lambda m: F.struct(m["type"].alias("type"), m["ref"].cast("bigint").alias("ref"), m["role"].alias("role")),
    )
    return relations.select(
        "source",
        F.col("relation_id").cast("string").alias("id"),
        F.lit("relation").alias("type"),
        F.lit(None).cast("string").alias("geometry"),
        F.lit(None).cast("string").alias("geojson"),
        F.when(F.col("members").isNotNull(), members).cast(MEMBERS_TYPE).alias("members"),
        tag_map(F.col("tags")).alias("tags"),
        F.col("relation_id").alias("element_id"),
        "version",
        "ts",
    )


def unresolved_ways(ways: DataFrame) -> DataFrame:
    """Way rows without assembly: null geometry, no join with the nodes."""
    return ways.select(
        "source",
        F.col("way_id").cast("string").alias("id"),
        F.lit("way").alias("type"),
        F.lit(None).cast("string").alias("geometry"),
        F.lit(None).cast("string").alias("geojson"),
        tag_map(F.col("tags")).alias("tags"),
        F.lit(None).cast(MEMBERS_TYPE).alias("members"),
        F.coalesce(F.size(F.col("nd_refs")), F.lit(0)).cast("int").alias("n_refs"),
        F.lit(None).cast("int").alias("n_located"),
        F.col("way_id").alias("element_id"),
        "version",
        "ts",
    )


def elements(nodes: DataFrame, ways: DataFrame, relations: DataFrame, resolve_ways: bool = True) -> DataFrame:
    """All three element kinds as one frame: source, id, type, geometry,
    geojson, tags, members, n_located (ways only), element_id, version, ts.
    With `resolve_ways=False` ways keep a null geometry and the node join
    (the one large shuffle) is skipped."""
    cols = ["source", "id", "type", "geometry", "geojson", "tags", "members", "element_id", "version", "ts"]
    n = node_features(nodes).select(*cols, F.lit(None).cast("int").alias("n_located"))
    w = (way_lines(ways, nodes) if resolve_ways else unresolved_ways(ways)).select(*cols, "n_located")
    r = relation_rows(relations).select(*cols, F.lit(None).cast("int").alias("n_located"))
    return n.unionByName(w).unionByName(r)


def reader_frame(elems: DataFrame, files: DataFrame) -> DataFrame:
    """Elements of the listed files in the common reader frame (bag = tags,
    driver null). `files` carries path and modified_at."""
    f = files.select(F.col("path").alias("source"), "modified_at")
    return elems.join(f, "source").select(
        "source",
        "modified_at",
        F.lit(None).cast("string").alias("driver"),
        F.lit(None).cast("string").alias("layer"),
        F.concat(F.col("type"), F.lit("/"), F.col("id")).alias("item"),
        "id",
        "type",
        "members",
        F.col("geometry").alias("wkt"),
        "geojson",
        F.col("tags").alias("bag"),
        "version",
        "ts",
        "n_located",
    )
