"""Property-bag values held as VARIANT: kinds, JSON text and typed reads.

A JSON null inside a bag is a variant null, not a SQL null, so every test
here separates "absent" (SQL null) from "present but null" (variant null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.memo import expression_cache


@expression_cache
def kind(v: Column) -> Column:
    """JSON kind of a value: 'array', 'boolean', 'integer' (whole-valued
    number), 'number', 'object', 'string', or null for absent or JSON null."""
    t = F.schema_of_variant(v)
    as_double = F.try_variant_get(v, "$", "double")
    is_number = t.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")
    whole = F.coalesce(as_double == F.floor(as_double), F.lit(False))
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "STRING", F.lit("string"))
        .when(is_number & whole, F.lit("integer"))
        .when(is_number, F.lit("number"))
        .otherwise(F.lit("string"))
    )


def json_text(v: Column) -> Column:
    """The value as JSON text ('null' for a JSON null, SQL null when absent)."""
    return F.when(v.isNotNull(), F.to_json(v))


def as_whole_number(v: Column) -> Column:
    """A whole-valued number as bigint, else null."""
    d = F.try_variant_get(v, "$", "double")
    return F.when(kind(v) == "integer", F.coalesce(F.try_variant_get(v, "$", "bigint"), d.try_cast("bigint")))


def as_text(v: Column) -> Column:
    """A string value as itself, any other value as its JSON text, null when
    absent or JSON null."""
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
        .when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )


def as_number(v: Column) -> Column:
    return F.when(kind(v).isin("integer", "number"), F.try_variant_get(v, "$", "double"))


def as_boolean(v: Column) -> Column:
    return F.when(kind(v) == "boolean", F.try_variant_get(v, "$", "boolean"))


@expression_cache
def typed(v: Column, data_type: str) -> Column:
    """Read a bag value as a column of an inferred type (see catalog inference)."""
    if data_type == "bigint":
        return as_whole_number(v)
    if data_type == "double":
        return as_number(v)
    if data_type == "boolean":
        return as_boolean(v)
    if data_type == "variant":
        return v
    return as_text(v)


@expression_cache
def json_bag(bag: Column) -> Column:
    """map<string,variant> -> map<string,string> of JSON texts."""
    return F.transform_values(bag, lambda k, v: F.to_json(v))
