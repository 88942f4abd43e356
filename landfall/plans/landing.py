"""The inputs of one landing zone, read once per job.

A landing zone is a folder of tables: the file listing (`drop_files`), the
content of each format's files (`geojson_docs`, `gpx_docs`, `shp_files`),
the decoded OSM elements (`osm_nodes`, `osm_ways`, `osm_relations`), the
GeoPackage layer rows (`gpkg_rows`), the bookmarks of the previous sync
(`bookmarks`) and the table specs (`table_specs`). `Landing` loads them
lazily and derives the shared pieces every job needs: specs, the manifest,
the catalog and the parsed bookmarks.
"""

from __future__ import annotations

import functools
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.timefmt import parse_iso_instant
from landfall.session import empty_frame, spread
from landfall.sources.files import manifest
from landfall.sources.geopackage import attribute_bag, decode_blobs
from landfall.spec import ROUTABLE_SUFFIXES, TableSpec, find, specs_from_frame
from landfall.tables import table


# Tables whose rows carry heavy per-row work (parsing, decoding, assembly).
CONTENT_TABLES = frozenset(
    {"geojson_docs", "gpx_docs", "shp_files", "gpkg_rows", "osm_nodes", "osm_ways", "osm_relations"}
)


class Landing:
    """Lazily loaded tables and derived frames of one landing zone."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        """A landing table; content tables are spread over the session's
        parallelism when stored in fewer splits (see `landfall.session.spread`)."""
        df = table(self.spark, self.root, name)
        if name == "osm_ways":
            # Way rows need an identity for line assembly; it is taken on the
            # scan itself, where rows come in file order, so it is the same on
            # every retry (after a shuffle the order would not be).
            df = df.withColumn("_row", F.monotonically_increasing_id())
        return spread(df) if name in CONTENT_TABLES else df

    def opened(self, files: DataFrame) -> Landing:
        """The landing zone with the contents of the given files at hand;
        here they are tables already."""
        return self

    #: Decodes the geometry blobs of layer_rows; tables of rows hold points, lines and polygons.
    decode_geometries = staticmethod(decode_blobs)

    def layer_rows(self) -> DataFrame:
        """GeoPackage layer rows with their attributes in one column, `bag`."""
        return attribute_bag(self.table("gpkg_rows"))

    def undecoded(self) -> DataFrame:
        """Files that opening them showed to be broken: path, format, reason."""
        return empty_frame(self.spark, "path string, format string, reason string")

    @cached_property
    def specs(self) -> list[TableSpec]:
        return specs_from_frame(self.table("table_specs"))

    def spec(self, name: str) -> TableSpec:
        """The spec of a table: the valid one of that name if there is one."""
        for s in self.valid_specs:
            if s.name == name:
                return s
        return find(self.specs, name)

    def has_table(self, name: str, valid: bool = True) -> bool:
        return any(s.name == name for s in (self.valid_specs if valid else self.specs))

    @property
    def listing(self) -> DataFrame:
        return self.table("drop_files")

    @property
    def manifest(self) -> DataFrame:
        """Matched files of every spec (see `landfall.sources.files.manifest`)."""
        return manifest(self.listing, self.specs)

    def files_of(self, spec: TableSpec, routable: bool = True) -> DataFrame:
        m = self.manifest.filter(F.col("spec") == spec.position)
        return m.filter(F.col("suffix").isin(*ROUTABLE_SUFFIXES)) if routable else m

    @cached_property
    def file_counts(self) -> dict[int, int]:
        """Distinct matched files per spec position (a small aggregate)."""
        rows = self.manifest.groupBy("spec").agg(F.countDistinct("path").alias("n")).collect()
        return {r["spec"]: r["n"] for r in rows}

    def invalid_reason(self, spec: TableSpec) -> str | None:
        return spec.invalid_reason(self.specs, self.file_counts.get(spec.position, 0))

    @cached_property
    def valid_specs(self) -> list[TableSpec]:
        return [s for s in self.specs if self.invalid_reason(s) is None]

    @property
    def bookmarks(self) -> DataFrame:
        """Parsed bookmarks: table_name, file_name, bookmark (UTC instant)."""
        b = self.table("bookmarks")
        return b.groupBy("table_name", "file_name").agg(
            F.max(parse_iso_instant(F.col("replication_key_value"))).alias("bookmark")
        )


def requires_table(name: str, schema: str, valid: bool = True):
    """Decorate a job of (spark, root) that works on one configured table:
    when the landing zone has no (valid) spec of that name, the job returns
    an empty result with its columns instead of failing, as a full sync
    skips invalid specs."""

    def wrap(fn):
        @functools.wraps(fn)
        def run(spark: SparkSession, root: str, *args, **kwargs):
            if not Landing(spark, root).has_table(name, valid):
                return empty_frame(spark, schema)
            return fn(spark, root, *args, **kwargs)

        return run

    return wrap


META = "metadata struct<source:string,driver:string,layer:string>"
ROW_TAIL = f"geometry string, features map<string,string>, {META}, _sdc_last_modified timestamp, _sdc_filename string"
PLACES_SCHEMA = f"id bigint, name string, category string, {ROW_TAIL}"
