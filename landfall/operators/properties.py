"""Property-bag shaping: lower-case keys, skip fields, expose fields.

All three are column expressions over a `map<string, V>` bag, so they run
inside the scan's stage with no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions import variants as V
from landfall.functions.memo import expression_cache


def _last_wins(entries: Column) -> Column:
    """Keep, per key, the entry that comes last; entries are (k, v) structs.

    The entries are tagged with their position, sorted by (key, position)
    and an entry is kept when the next one has another key, which costs
    O(n log n) per bag rather than comparing every pair.
    """
    tagged = F.transform(entries, lambda e, i: F.struct(e["k"].alias("k"), i.alias("i"), e["v"].alias("v")))
    ordered = F.array_sort(
        tagged,
        lambda a, b: F.when(a["k"] < b["k"], F.lit(-1))
        .when(a["k"] > b["k"], F.lit(1))
        .otherwise(a["i"] - b["i"]),
    )
    n = F.size(ordered)
    keep = F.filter(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda j: (n > 0) & ((j == n) | (F.try_element_at(ordered, j)["k"] != F.try_element_at(ordered, j + 1)["k"])),
    )
    return F.map_from_entries(
        F.transform(
            keep,
            lambda j: F.struct(F.element_at(ordered, j)["k"].alias("key"), F.element_at(ordered, j)["v"].alias("value")),
        )
    )


@expression_cache
def lower_keys(bag: Column) -> Column:
    """Lower-case the top-level keys; when two keys collide the later one wins.

    Bags whose lower-cased keys are already distinct (nearly all) take a
    direct `transform_keys`; only bags with a collision pay for the sort.
    """
    distinct = F.size(F.array_distinct(F.transform(F.map_keys(bag), F.lower))) == F.size(bag)
    entries = F.transform(F.map_entries(bag), lambda e: F.struct(F.lower(e["key"]).alias("k"), e["value"].alias("v")))
    return F.when(distinct, F.transform_keys(bag, lambda k, v: F.lower(k))).otherwise(_last_wins(entries))


@expression_cache
def tag_map(tags: Column) -> Column:
    """OSM tag list `array<struct<k,v>>` -> map, last repeated key wins, empty when null."""
    entries = F.coalesce(tags, F.array().cast("array<struct<k:string,v:string>>"))
    distinct = F.size(F.array_distinct(F.transform(entries, lambda e: e["k"]))) == F.size(entries)
    direct = F.map_from_arrays(F.transform(entries, lambda e: e["k"]), F.transform(entries, lambda e: e["v"]))
    return F.coalesce(F.when(distinct, direct).otherwise(_last_wins(entries)), F.create_map().cast("map<string,string>"))


def skip_fields(bag: Column, skip: Sequence[str]) -> Column:
    """Remove keys named in a skip list, compared case-insensitively."""
    names = sorted({s.lower() for s in skip})
    if not names:
        return bag
    return F.map_filter(bag, lambda k, v: ~F.lower(k).isin(names))


def drop_keys(bag: Column, keys: Sequence[str]) -> Column:
    """Remove exact keys."""
    keys = list(dict.fromkeys(keys))
    if not keys:
        return bag
    return F.map_filter(bag, lambda k, v: ~k.isin(keys))


def exposed_columns(bag: Column, fields: Sequence[str], types: dict[str, str]) -> list[Column]:
    """Typed columns for the exposed fields of a variant bag."""
    return [V.typed(F.try_element_at(bag, F.lit(f)), types.get(f, "string")).alias(f) for f in fields]
