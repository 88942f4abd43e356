"""Table maps: per-table projections, filters, aliases and drops.

A map config is a dict from table name to a table map, plus an optional
'__else__' entry for tables not named. A table map is a dict of column
name -> Spark SQL expression (a new or replaced column) or None (drop the
column), with two special keys: '__alias__' renames the table and
'__filter__' keeps rows where the expression is true. A table map of None
drops the table; '__else__': None drops every unnamed table.

Tables are given as zero-argument functions, so a dropped table is never
computed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ELSE = "__else__"
ALIAS = "__alias__"
FILTER = "__filter__"


def apply_table_map(df: DataFrame, tmap: Mapping[str, Any]) -> DataFrame:
    out = df
    if tmap.get(FILTER):
        out = out.filter(F.coalesce(F.expr(tmap[FILTER]), F.lit(False)))
    for col, expr in tmap.items():
        if col in (ALIAS, FILTER):
            continue
        out = out.drop(col) if expr is None else out.withColumn(col, F.expr(expr))
    return out


def apply_maps(tables: Mapping[str, Callable[[], DataFrame]], config: Mapping[str, Any]) -> dict[str, DataFrame]:
    """Apply a map config to named tables; returns the tables that remain,
    under their (possibly aliased) names."""
    out: dict[str, DataFrame] = {}
    for name, make in tables.items():
        tmap = config.get(name, config.get(ELSE, {}))
        if tmap is None:
            continue
        out[tmap.get(ALIAS, name)] = apply_table_map(make(), tmap)
    return out
