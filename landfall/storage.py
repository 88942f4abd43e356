"""Small file-system helpers over Hadoop's FileSystem (any scheme Spark reads).

Used for metadata only: listing the files a write produced and the state
versions present, and small records of them. Data never passes through here.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str, dirs: bool) -> list[str]:
    """Names of the folders (or files) directly under a path; [] when absent."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if bool(s.isDirectory()) == dirs)


def list_files_recursive(spark: SparkSession, path: str) -> list[str]:
    """Full paths of every data file under a folder (hidden files skipped)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        f = it.next().getPath()
        name = f.getName()
        if not (name.startswith("_") or name.startswith(".")):
            out.append(f.toString())
    return sorted(out)


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file, such as a record of which data is in force."""
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new text file; fails if the path exists."""
    p, fs = _fs(spark, path)
    stream = fs.create(p, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
