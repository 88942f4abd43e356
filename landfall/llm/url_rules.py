"""Allow and block rules for web addresses, applied by a sorted range join.

A rule names a host, which stands for its subdomains too, and the start of a
path. Hosts are written with their labels reversed, so that all subdomains
of a host follow it directly in sorted order: a rule is then an interval of
keys, and the intervals of rules with one path are nested or apart. Keys of
rules and addresses are sorted together. Where a rule's interval begins the
rule becomes the active one, and where it ends the rule around it does, as
on a stack; an address falls under the rule that is active at its key.

The sorted keys are dealt to tasks by range, with ties split too, so neither
a frequent host nor a frequent address gathers in one task. Each task begins
with the rule that the tasks before it left active.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from landfall.session import checkpoint_root

#: (host, start of path, verdict)
WEB_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Verdict for an address that no rule fits.
NO_RULE = "allow"


def web_rules(spark: SparkSession) -> DataFrame:
    """The standard rules as a table (host, path, verdict)."""
    return spark.createDataFrame(WEB_RULES, "host string, path string, verdict string")


def _reversed_host(host: str):
    """example.com as com.example. with a last dot, so that no host is the start of another's label."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def judged_addresses(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """page_id, host, path, rule and verdict for each row of `pages` (page_id, url).

    The host reaches from the first `://` to the next `/`, `?`, `#` or the
    end, with A-Z lower-cased; the path from there to the next `?`, `#` or
    the end. An address that is null or has no `://` has neither. Among the
    fitting `rules` (host, path, verdict) the longest counts, at equal length
    the one with the longer host; without one the rule is null and the
    verdict `allow`. Of rules with the same host and path, `block` wins.
    Repeated rows are judged one by one; further columns are not read.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    rest = F.expr("substring(url, instr(url, '://') + 3)")
    parts = pages.select("page_id", F.when(F.instr("url", "://") > 0, rest).otherwise("").alias("rest"))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    parts = parts.select("page_id", F.translate(F.regexp_extract("rest", r"^([^/?#]*)", 1), upper, lower).alias("host"), F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"))

    rules = rules.where("host is not null and path is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    rules = rules.select("path", _reversed_host("host").alias("key"), F.struct(F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"), F.concat("host", "path").alias("rule"), "verdict").alias("rule"))
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()]

    # The rule around each rule: that of the longest host which its own host lies under.
    labels = F.transform(F.sequence(F.lit(1), F.size(F.split("key", r"\.")) - 2), lambda n: F.concat(F.array_join(F.slice(F.split("key", r"\."), 1, n), "."), F.lit(".")))
    inner = rules.where(F.size(F.split("key", r"\.")) > 2).select("path", "key", F.explode(labels).alias("around"))
    around = inner.join(rules.select("path", F.col("key").alias("around"), F.col("rule").alias("outer")), ["path", "around"]).groupBy("path", "key").agg(F.max("outer").alias("outer"))
    bounds = rules.join(around, ["path", "key"], "left").select(
        "path", F.explode(F.array(F.struct("key", F.lit(1).alias("side"), F.col("rule").alias("active")), F.struct(F.concat("key", F.lit("\U0010FFFF")).alias("key"), F.lit(0).alias("side"), F.col("outer").alias("active")))).alias("b")
    )
    none = F.lit(None)
    bounds = bounds.select("path", "b.key", "b.side", F.struct(F.col("b.active")).alias("event"), none.cast("long").alias("row"))

    # One key for each length that a rule's path has: only rules with that very start of the path can fit there.
    rows = parts.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    starts = F.array(*(F.when(F.length("path") >= n, F.expr(f"left(path, {n})")) for n in lengths)) if lengths else F.array().cast("array<string>")
    keys = rows.where("host <> ''").select("row", _reversed_host("host").alias("key"), F.explode(F.array_compact(starts)).alias("path"))
    keys = keys.join(rules.select("path").distinct(), "path", "left_semi")
    events = bounds.unionByName(keys.select("path", "key", F.lit(2).alias("side"), none.cast(bounds.schema["event"].dataType).alias("event"), "row"))
    parts_wanted = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = ["path", "key", "side", "row"]
    events = events.repartitionByRange(parts_wanted, *order).withColumn("task", F.spark_partition_id()).checkpoint()

    last = events.where("event is not null").groupBy("task").agg(F.max_by("event", F.struct("path", "key", "side")).alias("event"))
    tasks = spark.range(parts_wanted).select(F.col("id").cast("int").alias("task")).join(last, "task", "left")
    carried = tasks.select("task", F.last("event", True).over(W.orderBy("task").rowsBetween(W.unboundedPreceding, -1)).alias("before"))
    active = F.last("event", True).over(W.partitionBy("task").orderBy(*order).rowsBetween(W.unboundedPreceding, 0))
    swept = events.withColumn("active", active).where("side = 2").join(F.broadcast(carried), "task")
    found = swept.select("row", F.coalesce("active", "before")["active"].alias("rule")).where("rule is not null").groupBy("row").agg(F.max("rule").alias("found"))
    return rows.join(found, "row", "left").select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(NO_RULE)).alias("verdict"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's host and path with the rule and verdict they fall under."""
    return judged_addresses(spark.read.parquet(f"{sf_dir}/pages.parquet"), web_rules(spark))
