"""Stream OSM element rows into features, updating ways as nodes arrive.

The input is one streaming frame of element envelopes
`(kind, source, node, way, relation)` where exactly one of the three
structs is set (the union of three element streams). Each micro-batch:

* appends its nodes and ways to state tables (ways get a stable row id);
* emits node and relation features for its rows;
* re-assembles every way of each source that received nodes or ways in
  this batch, against all nodes of that source seen so far, and writes
  them as a new version of those way rows.

The final ways are the latest version of each way row, so a way's geometry
reflects every node of its source whatever the arrival order. Output
folders are named by batch id, so a replayed batch overwrites its own
output (exactly once with the checkpoint).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import storage
from landfall.sources import osm

NODE = "node_id bigint, lat double, lon double, tags array<struct<k:string,v:string>>, version int, ts timestamp, source string"
WAY = "way_id bigint, nd_refs array<bigint>, tags array<struct<k:string,v:string>>, version int, ts timestamp, source string"
RELATION = (
    "relation_id bigint, members array<struct<type:string,ref:bigint,role:string>>, "
    "tags array<struct<k:string,v:string>>, version int, ts timestamp, source string"
)
OUT_COLUMNS = ("source", "type", "id", "geometry", "n_located")


def envelope(nodes: DataFrame, ways: DataFrame, relations: DataFrame) -> DataFrame:
    """Union three element frames (static or streaming) into envelopes."""
    n = nodes.select(*[c.split(" ")[0] for c in NODE.split(", ")])
    w = ways.select(*[c.split(" ")[0] for c in WAY.split(", ")])
    r = relations.select("relation_id", "members", "tags", "version", "ts", "source")

    null_n = F.lit(None).cast(_struct(NODE))
    null_w = F.lit(None).cast(_struct(WAY))
    null_r = F.lit(None).cast(_struct(RELATION))
    return (
        n.select(F.lit("node").alias("kind"), "source", F.struct(*n.columns).alias("node"), null_w.alias("way"), null_r.alias("relation"))
        .unionByName(w.select(F.lit("way").alias("kind"), "source", null_n.alias("node"), F.struct(*w.columns).alias("way"), null_r.alias("relation")))
        .unionByName(r.select(F.lit("relation").alias("kind"), "source", null_n.alias("node"), null_w.alias("way"), F.struct(*r.columns).alias("relation")))
    )


def _struct(fields: str) -> str:
    parts = []
    depth, cur = 0, ""
    for ch in fields:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur.strip())
            cur = ""
        else:
            cur += ch
    parts.append(cur.strip())
    return "struct<" + ",".join(p.replace(" ", ":", 1) for p in parts) + ">"


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if storage.list_files_recursive(spark, path) else None


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def start(elements: DataFrame, out_root: str, checkpoint: str):
    """Start the stream with an available-now trigger; returns the query."""

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        nodes_b = df.filter(F.col("kind") == "node").select("node.*")
        ways_b = df.filter(F.col("kind") == "way").select("way.*").withColumn(
            "_row", F.concat(F.lit(f"{batch_id}:"), F.monotonically_increasing_id().cast("string"))
        )
        rels_b = df.filter(F.col("kind") == "relation").select("relation.*")
        # What follows reads the written state: a batch held in memory takes several times the bytes of its files.
        nodes_b = _written(nodes_b, f"{out_root}/state/nodes/batch={batch_id}")
        ways_b = _written(ways_b, f"{out_root}/state/ways/batch={batch_id}")
        nf = osm.node_features(nodes_b).select("source", "type", "id", "geometry", F.lit(None).cast("int").alias("n_located"))
        nf.write.mode("overwrite").parquet(f"{out_root}/out/nodes/batch={batch_id}")
        rf = osm.relation_rows(rels_b).select("source", "type", "id", "geometry", F.lit(None).cast("int").alias("n_located"))
        rf.write.mode("overwrite").parquet(f"{out_root}/out/relations/batch={batch_id}")
        touched = nodes_b.select("source").union(ways_b.select("source")).distinct()
        all_nodes = _read(spark, f"{out_root}/state/nodes")
        all_ways = _read(spark, f"{out_root}/state/ways")
        if all_ways is not None:
            ways_t = all_ways.drop("batch").join(touched, "source", "left_semi")
            nodes_t = (all_nodes.drop("batch") if all_nodes is not None else nodes_b.limit(0)).join(touched, "source", "left_semi")
            lines = osm.way_lines(ways_t, nodes_t).select("_row", *OUT_COLUMNS)
            lines.withColumn("version", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out_root}/out/ways/batch={batch_id}")

    return (
        elements.writeStream.foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def result(spark: SparkSession, out_root: str) -> DataFrame:
    """Current features: nodes, relations and the latest version of each way row."""
    parts = []
    for kind in ("nodes", "relations"):
        d = _read(spark, f"{out_root}/out/{kind}")
        if d is not None:
            parts.append(d.select(*OUT_COLUMNS))
    w = _read(spark, f"{out_root}/out/ways")
    if w is not None:
        latest = w.groupBy("_row").agg(F.max_by(F.struct(*OUT_COLUMNS), F.col("version")).alias("w"))
        parts.append(latest.select("w.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run(elements: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    q = start(elements, out_root, checkpoint)
    q.awaitTermination()
    return result(elements.sparkSession, out_root)
