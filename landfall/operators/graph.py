"""Reachability over membership edges, as iterative joins.

Breadth-first expansion: level d+1 is level d's expandable targets joined
to the edge table, minus everything already reached (an anti-join, so
cycles end and each target keeps its shortest depth). The loop runs on the
driver over levels, never over data; each level is checkpointed to the
session's checkpoint folder so the plan does not grow with the depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.session import checkpoint_root


def closure(edges: DataFrame, expandable: DataFrame) -> DataFrame:
    """Everything reachable from each source node.

    edges: (src, type, ref) distinct membership edges.
    expandable: (type, ref, node) maps a target to the node it expands into
    (targets absent from it are reached but not expanded).
    Returns (src, type, ref, depth), depth = fewest hops (1 = direct).
    """
    checkpoint_root(edges.sparkSession)
    reach = edges.select("src", "type", "ref", F.lit(1).alias("depth")).checkpoint()
    frontier = reach
    level = 1
    while True:
        nxt = (
            frontier.join(expandable, ["type", "ref"])
            .select("src", F.col("node").alias("via"))
            .distinct()
            .join(edges.withColumnRenamed("src", "via"), "via")
            .select("src", "type", "ref")
            .distinct()
            .join(reach, ["src", "type", "ref"], "left_anti")
            .select("src", "type", "ref", F.lit(level + 1).alias("depth"))
            .checkpoint()
        )
        if nxt.isEmpty():
            break
        reach = reach.unionByName(nxt).checkpoint()
        frontier = nxt
        level += 1
    return reach
