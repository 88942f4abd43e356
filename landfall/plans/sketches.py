"""Approximate summaries: distinct place ids per landing day and GPX
elevation quantiles. Both are single aggregates with mergeable sketches
(HyperLogLog++ and Greenwald-Khanna), so they combine map-side and scale
with the data rather than with one group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import variants as V
from landfall.functions.timefmt import utc_date
from landfall.operators.properties import lower_keys, skip_fields
from landfall.plans.landing import Landing, requires_table
from landfall.plans.ingest import geojson_docs
from landfall.sources import geojson, gpx

QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


@requires_table("places", "day date, n_features bigint, approx_distinct_ids double", valid=False)
def approx_distinct_place_ids(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC landing day of the 'places' files: exact feature count and an
    estimate (1% relative standard deviation) of distinct place ids."""
    land = Landing(spark, root)
    spec = land.spec("places")
    files = land.files_of(spec)
    f = geojson.features(geojson_docs(land, files))
    bag = skip_fields(lower_keys(F.col("props")), spec.skip)
    ids = V.as_whole_number(F.try_element_at(bag, F.lit("id")))
    g = f.select(utc_date(F.col("modified_at")).alias("day"), ids.alias("id")).groupBy("day")
    return g.agg(
        F.count(F.lit(1)).alias("n_features"), F.approx_count_distinct("id", 0.01).cast("double").alias("approx_distinct_ids")
    )


def approx_track_elevation_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Elevation quantiles over all GPX track points (rank error at most
    1/accuracy of the point count)."""
    s = gpx.track_segments(gpx.parse_documents(Landing(spark, root).table("gpx_docs")))
    e = s.select(F.explode("elevations").alias("ele")).filter(F.col("ele").isNotNull())
    q = e.agg(F.percentile_approx("ele", list(QUANTILES), accuracy).alias("v"))
    return q.select(F.posexplode("v").alias("i", "elevation")).select(
        F.element_at(F.array(*[F.lit(x) for x in QUANTILES]), F.col("i") + 1).alias("q"), "elevation"
    )
