"""Sync of GeoPackage files kept in a table of file contents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.plans.file_landing import FileLanding
from landfall.plans.ingest import read_opened
from landfall.plans.state import changed_files
from landfall.plans.sync import sync_table
from landfall.session import run_folder
from landfall.spec import TableSpec

ARCHIVE = TableSpec(paths=("**/*.gpkg",), table_name="geopackages")


def sync_geopackages(files: DataFrame, spec: TableSpec = ARCHIVE) -> DataFrame:
    """Load all layers of GeoPackage files (path, modified_at, content) into one table and return its rows.

    Rows without a geometry are dropped. How many rows each layer of each file
    has by status is written beside the table, as `dropped`.
    """
    spark = files.sparkSession
    folder = run_folder(spark, "sync-geopackages")
    listing = files.select("path", F.octet_length("content").cast("long").alias("length"), "modified_at")
    land = FileLanding(spark, spec, listing, lambda some: files.join(some.select("path"), "path", "left_semi"))
    changed = changed_files(land, [spec])
    opened = land.opened(changed)
    dropped = opened.decode_geometries(opened.layer_rows()).where("status <> 'ok'").groupBy("source", "layer", "status").agg(F.count("*").alias("n_rows"))
    dropped.write.parquet(f"{folder}/dropped")
    return sync_table(land, spec, folder, files=changed, ingested=read_opened(opened, changed)).rows
