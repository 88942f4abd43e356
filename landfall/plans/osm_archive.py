"""OSM files as they are published: scans of XML and PBF files, and their sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.areas import relation_areas
from landfall.plans.file_landing import FileLanding, OsmElements
from landfall.plans.sync import sync_table
from landfall.session import run_folder
from landfall.sources import osm
from landfall.spec import TableSpec
from landfall.tables import table

ARCHIVE = TableSpec(paths=("**",), table_name="osm", expose_fields=("name", "highway", "amenity"), skip_fields=("note",))


def _scan(elements: OsmElements, job: str) -> DataFrame:
    """All elements as rows, once the rejected files are reported."""
    elements.rejected.write.parquet(f"{run_folder(elements.rejected.sparkSession, job)}/quarantine")
    rows = osm.elements(elements.nodes, elements.ways, elements.relations)
    return rows.select("source", "type", "id", "geometry", "members", "tags")


def osm_xml_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every node, way and relation of the OSM XML files, ways as lines through the nodes of their own file."""
    return _scan(OsmElements(table(spark, root, "osm_xml_docs"), None), "osm-xml")


def osm_pbf_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every node, way and relation of the OSM PBF files, in the rows of the XML scan."""
    return _scan(OsmElements(None, table(spark, root, "pbf_files")), "osm-pbf")


def osm_relation_areas(spark: SparkSession, root: str) -> DataFrame:
    """Polygons of the boundary and multipolygon relations in OSM XML and PBF files."""
    found = OsmElements(table(spark, root, "osm_xml_docs"), table(spark, root, "pbf_files"))
    return relation_areas(found.nodes, found.ways, found.relations)


def sync_osm_archive(spark: SparkSession, root: str) -> DataFrame:
    """Load OSM XML and PBF files into one table, set broken ones aside and save bookmarks of the others."""
    docs, files = table(spark, root, "osm_xml_docs"), table(spark, root, "pbf_files")
    stored = docs.select("path", "modified_at", F.col("body").cast("binary").alias("content")).union(files.select("path", "modified_at", "content"))
    listing = stored.select("path", F.octet_length("content").cast("long").alias("length"), "modified_at")
    land = FileLanding(spark, ARCHIVE, listing, lambda some: stored.join(some.select("path"), "path", "left_semi"))
    rows = sync_table(land, ARCHIVE, run_folder(spark, "sync-osm-archive")).rows
    return rows.select(
        "name", "highway", "amenity", "id", "type", "members", "geometry", "features", "metadata", "_sdc_last_modified", "_sdc_filename"
    )
