"""Stream GeoJSON documents into a table as they arrive.

The input is a streaming frame of documents `(path, modified_at, body)`,
e.g. `spark.readStream.parquet(folder)` over a landing folder, or a
`binaryFile` stream decoded to text. Each micro-batch keeps the documents
the table spec matches (a stream-static semi-join with the manifest),
parses them, shapes the features and appends them under a folder named for
the batch id; rejected files go to a quarantine folder the same way. A
replayed batch overwrites its own folder, and the checkpoint records which
input files are done, so every feature lands exactly once across stops and
restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall import storage
from landfall.operators.shaping import shape
from landfall.plans.ingest import geojson_frame
from landfall.plans.sync import DECLARED_TYPES
from landfall.sources import geojson
from landfall.spec import TableSpec


def start(docs: DataFrame, matched: DataFrame, spec: TableSpec, out_root: str, checkpoint: str):
    """Start the stream with an available-now trigger; returns the query."""
    paths = matched.select("path").distinct()
    types = DECLARED_TYPES.get(spec.name, {})

    def batch(df: DataFrame, batch_id: int) -> None:
        parsed = geojson.parse_documents(df.join(paths, "path", "left_semi"))
        rows = shape(geojson_frame(parsed), spec, types)
        rows.write.mode("overwrite").parquet(f"{out_root}/tables/{spec.name}/batch={batch_id}")
        geojson.rejected_documents(parsed).write.mode("overwrite").parquet(f"{out_root}/quarantine/batch={batch_id}")

    return (
        docs.writeStream.foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run(docs: DataFrame, matched: DataFrame, spec: TableSpec, out_root: str, checkpoint: str) -> DataFrame:
    """Process everything available, then return the table's rows."""
    q = start(docs, matched, spec, out_root, checkpoint)
    q.awaitTermination()
    spark = docs.sparkSession
    path = f"{out_root}/tables/{spec.name}"
    if not storage.list_files_recursive(spark, path):
        raise RuntimeError("stream wrote no batches")
    return spark.read.parquet(path).drop("batch")
