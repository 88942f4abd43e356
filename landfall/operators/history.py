"""History of keyed rows: what each key was, from when and until when.

Rows of one key are put in order, and a row whose values differ from those of
the row before it starts a version, which holds until the next one starts.
A history table also keeps the rows that only confirm a version. A row that
arrives late can therefore split a version in two, or join two into one, and the
table comes out the same in whatever order its rows arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from landfall.operators.merge import KeyedTable, newest_by_key


def with_versions(rows: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Adds version (from 1), valid_from and valid_to to the rows that start a version; they are null on all others.

    Times are those of the first column of `order`, whose columns together
    must tell the rows of a key apart; valid_to is null for a key's last
    version. Values are compared with nulls equal. A key's rows are sorted in
    one task, which spills them if they are many.
    """
    forwards = W.partitionBy(*keys).orderBy(*order)
    backwards = W.partitionBy(*keys).orderBy(*(F.col(c).desc() for c in order))
    value = F.struct(*values)
    before = F.lag(value).over(forwards)
    starts = rows.withColumn("_starts", before.isNull() | ~before.eqNullSafe(value))
    # Seen backwards, the next version's start is the last one met.
    following = F.last(F.when(F.col("_starts"), F.col(order[0])), ignorenulls=True).over(backwards.rowsBetween(W.unboundedPreceding, -1))
    return starts.select(
        *rows.columns,
        F.when(F.col("_starts"), F.count_if("_starts").over(forwards.rowsBetween(W.unboundedPreceding, 0))).cast("int").alias("version"),
        F.when(F.col("_starts"), F.col(order[0])).alias("valid_from"),
        F.when(F.col("_starts"), following).alias("valid_to"),
    )


class HistoryTable(KeyedTable):
    """A keyed table that keeps all versions of each key. A row that is read again, equal in keys and order, counts once."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str], values: Sequence[str]):
        super().__init__(spark, path, keys, order)
        self.values = list(values)

    def merged(self, rows: DataFrame) -> DataFrame:
        columns = [*self.keys, *self.order, *self.values]
        once = newest_by_key(rows.select(columns), [*self.keys, *self.order], self.values)
        return with_versions(once, self.keys, self.order, self.values)

    def history(self) -> DataFrame | None:
        """One row per version of each key."""
        rows = self.current()
        return None if rows is None else rows.where("version is not null").select(*self.keys, "version", *self.values, "valid_from", "valid_to")
