"""Flattening: nested values into `parent__child` columns, to a depth.

Struct columns are expanded from the schema. Property bags are open, so
their key paths are found first by one aggregate over all rows (explode the
bag, then object values level by level, and collect the distinct paths:
as many as the data has distinct keys, not rows). Each path becomes a column
holding the value as JSON text; objects below the depth limit stay JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SEP = "__"


def _bag_paths(df: DataFrame, bag: str, max_depth: int) -> list[tuple[str, ...]]:
    level = df.select(F.explode(F.col(bag)).alias("k", "v")).select(
        F.array(F.col("k")).alias("path"), F.try_parse_json(F.col("v")).alias("v")
    )
    frames = [level.select("path")]
    for _ in range(1, max_depth):
        objects = level.filter(F.schema_of_variant(F.col("v")).startswith("OBJECT"))
        level = objects.select(
            "path", F.explode(F.try_variant_get(F.col("v"), "$", "map<string,variant>")).alias("k", "v")
        ).select(F.concat(F.col("path"), F.array(F.col("k"))).alias("path"), "v")
        frames.append(level.select("path"))
    allp = frames[0]
    for f in frames[1:]:
        allp = allp.unionByName(f)
    paths = sorted(tuple(r["path"]) for r in allp.distinct().collect())
    # Keep only the deepest paths: a parent whose children are listed is expanded.
    return [p for p in paths if not any(q[: len(p)] == p and len(q) > len(p) for q in paths)]


def _json_path(parts: tuple[str, ...]) -> str:
    return "$" + "".join("['" + p.replace("'", "\\'") + "']" for p in parts)


def flatten(df: DataFrame, max_depth: int = 2, bags: tuple[str, ...] = ("features",)) -> DataFrame:
    """Expand struct columns and JSON-text bags into `parent__child` columns."""
    cols: list[Column] = []
    for field in df.schema.fields:
        name = field.name
        if isinstance(field.dataType, StructType):
            cols += [F.col(name)[f.name].alias(f"{name}{SEP}{f.name}") for f in field.dataType.fields]
        elif name in bags:
            for path in _bag_paths(df, name, max_depth):
                top = F.try_parse_json(F.try_element_at(F.col(name), F.lit(path[0])))
                v = top if len(path) == 1 else F.try_variant_get(top, _json_path(path[1:]), "variant")
                cols.append(F.when(v.isNotNull(), F.to_json(v)).alias(f"{name}{SEP}{SEP.join(path)}"))
        else:
            cols.append(F.col(name))
    return df.select(*cols)
