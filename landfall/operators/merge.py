"""Merge by primary key: keep the newest row per key.

`newest_by_key` is one hash aggregate: per key, `max_by` of the row over an
ordering struct (e.g. mtime, source, position). It combines map-side
before the shuffle, so a key holding a third of all rows is reduced in
every task first instead of being sorted in one. Because the maximum is
associative, merging run by run gives the same table as one merge over
all rows; `KeyedTable.upsert` relies on that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import storage


def newest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest `order` tuple."""
    values = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*values), F.struct(*order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in values])


class KeyedTable:
    """A table kept as numbered version folders, merged by key on upsert."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str]):
        self.spark, self.path, self.keys, self.order = spark, path.rstrip("/"), list(keys), list(order)

    def _folders(self) -> dict[int, str]:
        names = storage.list_children(self.spark, self.path, True)
        return {int(n.split("=", 1)[1]): f"{self.path}/{n}" for n in names if n.startswith("v=")}

    def versions(self) -> list[int]:
        """Finished versions, oldest first; a folder without the writer's success mark was left by a stopped run."""
        return sorted(v for v, folder in self._folders().items() if storage.exists(self.spark, f"{folder}/_SUCCESS"))

    def current(self) -> DataFrame | None:
        v = self.versions()
        return self.spark.read.parquet(f"{self.path}/v={v[-1]:06d}") if v else None

    def merged(self, rows: DataFrame) -> DataFrame:
        """What the table keeps of its current rows and the incoming ones together."""
        return newest_by_key(rows, self.keys, self.order)

    def upsert(self, incoming: DataFrame) -> DataFrame:
        """Merge incoming rows into the current version, write a new version
        and return it."""
        cur = self.current()
        both = incoming if cur is None else cur.unionByName(incoming, allowMissingColumns=True)
        path = f"{self.path}/v={1 + max(self._folders(), default=0):06d}"
        self.merged(both).write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)
