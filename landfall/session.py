"""Where jobs write: a run folder under the cluster's shared checkpoint folder.

Jobs that write tables, state or checkpoints put them under
`spark.checkpoint.dir`, the shared folder every executor can reach. When a
local session has no such setting, a fresh folder is made and set, so tests
and single-machine runs work without configuration; a cluster session must
name one.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
#: File contents that a Python worker gets at once; a larger file comes alone.
FILE_BATCH_BYTES = 2 << 20


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set for local sessions that lack one."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="landfall-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/landfall/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def small_file_batches(spark: SparkSession) -> Iterator[None]:
    """Hand whole files to Python a few at a time in the jobs that run within.

    By default a batch holds up to 64 MB, of which a worker keeps several copies.
    """
    before = spark.conf.get(BATCH_BYTES_CONF)
    spark.conf.set(BATCH_BYTES_CONF, str(FILE_BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES_CONF, before)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """No rows of a schema. Unlike createDataFrame it starts no Python workers on the executors."""
    return spark.range(0).select(F.from_json(F.lit("{}"), schema).alias("row")).select("row.*")


def spread(df, min_partitions: int | None = None):
    """Spread a frame over at least the session's parallelism.

    Readers do heavy per-row work (parsing, geometry text); an input held in
    a few large splits, such as one small Parquet file, would leave most
    cores idle. Only the partition count is inspected, so a large input with
    many splits is left alone and pays no shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
