"""Connected components of a link table, however large a component is.

Each task first merges the links it holds by union-find, which leaves one
link per node. Links then move to smaller ids in rounds of joins and minima
until every node points at the smallest id of its component. Nothing is
gathered in one task or on the driver but one checksum per round.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.session import checkpoint_root


def _forest(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over the links of one batch: each node with its smallest known relative."""
    for links in batches:
        parent: dict[int, int] = {}

        def root(x: int, parent: dict[int, int] = parent) -> int:
            top = x
            while parent.setdefault(top, top) != top:
                top = parent[top]
            while parent[x] != top:
                parent[x], x = top, parent[x]
            return top

        for a, b in zip(links["a"].tolist(), links["b"].tolist(), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        rows = [(x, root(x)) for x in list(parent)]
        yield pd.DataFrame([r for r in rows if r[0] != r[1]], columns=["a", "b"], dtype="int64")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a long, b long) that is not its component's smallest id.

    Rows with a null end or two equal ends link nothing.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b")
    star, before = links.mapInPandas(_forest, "a long, b long").distinct().checkpoint(), None
    while True:
        state = star.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return star.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        # Every node's smallest neighbour, itself included, becomes the neighbour of its larger ones ...
        both = star.union(star.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        star = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # ... and then of its smaller ones and itself.
        least = star.groupBy("a").agg(F.min("b").alias("least"))
        star = star.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        star = star.where("a <> b").distinct().checkpoint()
