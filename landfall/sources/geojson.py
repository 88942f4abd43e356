"""GeoJSON reader: documents -> one row per feature.

Input is a frame of documents `(path, modified_at, body)`, one row per file
(see `landfall.sources.files.read_text_files` for real storage). A
FeatureCollection gives one row per element of its `features` array; a
document without `features` but with a `geometry` key is a bare Feature and
gives one row. Documents that are not JSON, and documents with neither key
(bare geometries), are rejected with a reason and give no rows.

Each body is parsed once by `from_json` into a fixed schema: properties
become `map<string,variant>` (file key order and JSON kinds kept) and the
geometry stays a VARIANT so it can be written as WKT or passed on as GeoJSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions import geometry as G
from landfall.functions.memo import expression_cache

_FEATURE = "id string, geometry variant, properties map<string,variant>"
DOCUMENT_SCHEMA = f"type string, {_FEATURE}, features array<struct<type string, {_FEATURE}>>"
_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

OK = "ok"
INVALID_JSON = "invalid_json"
NO_GEOMETRY = "no_geometry"


def parse_documents(docs: DataFrame) -> DataFrame:
    """Parse each body once: adds `doc` (parsed struct) and `status`.

    `status` is 'ok', 'invalid_json' or 'no_geometry'. A body that the
    fixed schema cannot hold is re-checked as plain JSON so that valid JSON
    of another shape counts as 'no_geometry' rather than 'invalid_json'.
    The parser stops at the end of a value, so bodies are wrapped in another
    one with a last key: text after the document then hides or breaks it.
    """
    wrapped = F.concat(F.lit('{"doc":'), F.col("body"), F.lit(',"end":0}'))
    parsed = docs.withColumn("_json", F.from_json(wrapped, f"doc struct<{DOCUMENT_SCHEMA}>, end int, _corrupt_record string", _OPTIONS))
    parsed = parsed.select("*", F.col("_json.doc").alias("doc"), (F.col("_json._corrupt_record").isNotNull() | F.col("_json.end").isNull()).alias("_corrupt")).drop("_json")
    corrupt = F.col("_corrupt")
    invalid = F.col("body").isNull() | (corrupt & F.try_variant_get(F.try_parse_json(wrapped), "$.end", "int").isNull())
    has_features = F.col("doc.features").isNotNull()
    has_geometry_key = F.col("doc.geometry").isNotNull()
    status = (
        F.when(invalid, F.lit(INVALID_JSON))
        .when(corrupt | ~(has_features | has_geometry_key), F.lit(NO_GEOMETRY))
        .otherwise(F.lit(OK))
    )
    return parsed.withColumn("status", status).drop("_corrupt")


def rejected_documents(parsed: DataFrame) -> DataFrame:
    """Files the reader rejects: path, format, reason."""
    return parsed.filter(F.col("status") != OK).select(
        "path", F.lit("geojson").alias("format"), F.col("status").alias("reason")
    )


def features(parsed: DataFrame) -> DataFrame:
    """One row per feature of every accepted document.

    Columns: source, modified_at, ordinal (0-based position in `features`,
    0 for a bare Feature), feature_id (feature-level id as text), geom
    (VARIANT; SQL null when absent, variant null when JSON null) and props
    (`map<string,variant>` in file order, empty when null or absent).
    """
    bare = F.array(
        F.struct(
            F.col("doc.type").alias("type"),
            F.col("doc.id").alias("id"),
            F.col("doc.geometry").alias("geometry"),
            F.col("doc.properties").alias("properties"),
        )
    )
    feats = F.when(F.col("doc.features").isNotNull(), F.col("doc.features")).otherwise(bare)
    exploded = parsed.filter(F.col("status") == OK).select(
        F.col("path").alias("source"), "modified_at", F.posexplode(feats).alias("ordinal", "f")
    )
    return exploded.select(
        "source",
        "modified_at",
        F.col("ordinal").cast("bigint").alias("ordinal"),
        F.col("f.id").alias("feature_id"),
        F.col("f.geometry").alias("geom"),
        F.coalesce(F.col("f.properties"), F.create_map().cast("map<string,variant>")).alias("props"),
    )


@expression_cache
def geometry_wkt(geom: Column) -> Column:
    """WKT of a feature geometry; null when null or absent."""
    return F.when(geom.isNotNull() & ~F.is_variant_null(geom), G.geojson_wkt(geom))


@expression_cache
def geometry_json(geom: Column) -> Column:
    """The geometry object as JSON text; null when null or absent."""
    return F.when(geom.isNotNull() & ~F.is_variant_null(geom), F.to_json(geom))


def read_features(docs: DataFrame) -> DataFrame:
    """Convenience: documents -> features with `wkt` and `geojson` columns."""
    f = features(parse_documents(docs))
    return f.withColumn("wkt", geometry_wkt(F.col("geom"))).withColumn("geojson", geometry_json(F.col("geom")))
