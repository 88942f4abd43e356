"""Batch sinks: write a table as files under root/prefix and list them.

JSON Lines keep null fields (written as null, not dropped); Parquet keeps
the schema. `max_records` caps the records of each file. The written files
are listed from storage after the job commits, so the list holds exactly
the committed files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from landfall import storage


@dataclass
class Written:
    folder: str
    files: list[str]


def write_batches(
    df: DataFrame,
    root: str,
    prefix: str,
    fmt: str = "jsonl",
    compression: str | None = None,
    max_records: int | None = None,
) -> Written:
    """Write `df` under `root/prefix` as JSON Lines or Parquet batch files."""
    folder = f"{root.rstrip('/')}/{prefix.strip('/')}"
    w = df.write.mode("errorifexists")
    if max_records:
        w = w.option("maxRecordsPerFile", int(max_records))
    if compression:
        w = w.option("compression", compression)
    if fmt in ("jsonl", "json"):
        w.option("ignoreNullFields", "false").option("encoding", "UTF-8").json(folder)
    elif fmt == "parquet":
        w.parquet(folder)
    else:
        raise ValueError(f"unknown batch format {fmt!r}")
    return Written(folder, storage.list_files_recursive(df.sparkSession, folder))
