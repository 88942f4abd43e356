"""Masking, table maps and batch sinks."""

import hashlib
import tempfile

from pyspark.sql import functions as F

from landfall.operators.maps import ALIAS, ELSE, FILTER, apply_maps
from landfall.operators.masking import mask
from landfall.operators.sinks import write_batches


def test_mask_laws(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([("Ana",), ("Ana",), ("Bo",), (None,)], "name string")
    a = [r[0] for r in df.select(mask(F.col("name"), "k7")).collect()]
    b = [r[0] for r in df.select(mask(F.col("name"), "k8")).collect()]
    assert a[0] == a[1] == hashlib.sha256(b"k7:Ana").hexdigest()
    assert a[3] is None and b[3] is None
    assert all(x != y for x, y in zip(a[:3], b[:3]))
    assert not any("Ana" in x for x in a[:3])


def test_table_maps(spark):
    places = spark.createDataFrame(
        [(1, "A", "Cafe "), (2, None, "cafe"), (3, "C", "school"), (4, "D", None)], "id bigint, name string, category string"
    ).withColumn("features", F.create_map(F.lit("k"), F.lit("v")))
    made = []

    def other():
        made.append("other")
        return places

    conf = {"places": {ALIAS: "cafes", FILTER: "lower(trim(category)) = 'cafe'", "label": "name || ' #' || cast(id as string)",
                       "features": None}, ELSE: None}
    out = apply_maps({"places": lambda: places, "other": other}, conf)
    assert list(out) == ["cafes"] and made == []
    rows = sorted(tuple(r) for r in out["cafes"].select("id", "label").collect())
    assert rows == [(1, "A #1"), (2, None)]
    assert "features" not in out["cafes"].columns


def test_batch_sink_caps_records(spark):
    df = spark.range(0, 2500).select(F.col("id"), F.when(F.col("id") % 2 == 0, F.lit(None)).otherwise(F.lit("x")).alias("v"))
    w = write_batches(df.repartition(1), tempfile.mkdtemp(prefix="sink-"), "t/jsonl", "jsonl", "gzip", 1000)
    assert len(w.files) == 3 and all(f.endswith(".json.gz") and "/t/jsonl/" in f for f in w.files)
    back = spark.read.schema("id bigint, v string").json(w.files)
    assert back.count() == 2500 and back.filter(F.col("v").isNull()).count() == 1250
    raw = spark.read.text(w.files).filter(F.col("value").contains('"v":null')).count()
    assert raw == 1250
