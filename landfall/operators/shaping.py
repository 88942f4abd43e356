"""Turn reader rows into table rows: exposed columns, geometry, bag, lineage.

Every reader yields the same internal frame:

    source string, modified_at timestamp, driver string, layer string,
    item string, wkt string, geojson string, bag map<string, V>

where V is VARIANT for formats whose properties are typed (GeoJSON, GPX,
GeoPackage, Shapefile) and STRING for OSM tags. `shape` applies a table
spec to that frame: lower-case keys (not for OSM), drop skipped keys
(case-insensitive, before exposing, so skip beats expose), move exposed keys
into typed columns, write the geometry in the spec's format and add the
lineage columns. It is a single projection; no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions import variants as V
from landfall.functions.paths import basename
from landfall.functions.timefmt import whole_seconds
from landfall.operators.properties import drop_keys, lower_keys, skip_fields
from landfall.spec import TableSpec

METADATA_TYPE = "struct<source:string,driver:string,layer:string>"
LINEAGE_COLUMNS = ("metadata", "_sdc_last_modified", "_sdc_filename")


def lineage(source: Column, driver: Column, layer: Column, modified_at: Column) -> list[Column]:
    """metadata struct, file mtime in whole seconds, and file basename."""
    return [
        F.struct(source.alias("source"), driver.cast("string").alias("driver"), layer.cast("string").alias("layer")).alias(
            "metadata"
        ),
        whole_seconds(modified_at).alias("_sdc_last_modified"),
        basename(source).alias("_sdc_filename"),
    ]


def with_lineage(frame: DataFrame) -> DataFrame:
    """Add the lineage columns to a reader frame."""
    return frame.select(
        "*", *lineage(F.col("source"), F.col("driver"), F.col("layer"), F.col("modified_at"))
    )


def shape(
    frame: DataFrame,
    spec: TableSpec,
    types: Mapping[str, str] | None = None,
    *,
    osm: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Apply a spec to a reader frame (see module docstring).

    `types` gives the type of each exposed column ('bigint', 'double',
    'boolean', 'string'); unlisted columns are text. OSM bags are tag maps:
    exposing takes the tag whose key is exactly the lower-case name, and
    `frame` must also carry `id`, `type` and `members`. Columns named in
    `keep` are passed through.
    """
    types = dict(types or {})
    exposed = spec.exposed(osm)
    # The shaped bag is read by every exposed column and by `features`, so
    # it is computed once, as a column of its own.
    if osm:
        frame = frame.withColumn("_bag", skip_fields(F.col("bag"), spec.skip))
    else:
        frame = frame.withColumn("_bag", skip_fields(lower_keys(F.col("bag")), spec.skip))
    bag = F.col("_bag")
    if osm:
        cols = [F.try_element_at(bag, F.lit(f)).alias(f) for f in exposed]
        features = drop_keys(bag, exposed)
        core = [F.col("id"), F.col("type"), F.col("members")]
    else:
        cols = [V.typed(F.try_element_at(bag, F.lit(f)), types.get(f, "string")).alias(f) for f in exposed]
        features = V.json_bag(drop_keys(bag, exposed))
        core = []
    geometry = F.col("geojson") if spec.format == "geojson" else F.col("wkt")
    return frame.select(
        *cols,
        *core,
        geometry.alias("geometry"),
        features.alias("features"),
        *lineage(F.col("source"), F.col("driver"), F.col("layer"), F.col("modified_at")),
        *keep,
    )
