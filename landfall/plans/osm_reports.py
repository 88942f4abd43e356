"""OSM data-quality reports: dangling references, overlapping copies, id
collisions, tag statistics and relation nesting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.graph import closure
from landfall.plans.landing import Landing


def _tables(spark: SparkSession, root: str):
    land = Landing(spark, root)
    return land.table("osm_nodes"), land.table("osm_ways"), land.table("osm_relations")


def dangling_way_refs(spark: SparkSession, root: str) -> DataFrame:
    """Way node references that do not resolve in the way's own extract,
    and whether any other extract has that node."""
    nodes, ways, _ = _tables(spark, root)
    refs = ways.select("source", "way_id", F.posexplode("nd_refs").alias("position", "ref")).distinct()
    local = nodes.select("source", F.col("node_id").alias("ref")).distinct()
    dangling = refs.join(local, ["source", "ref"], "left_anti")
    anywhere = nodes.select(F.col("node_id").alias("ref")).distinct().withColumn("found_elsewhere", F.lit(True))
    return dangling.join(anywhere, "ref", "left").select(
        "source",
        "way_id",
        F.col("position").cast("int").alias("position"),
        "ref",
        F.coalesce(F.col("found_elsewhere"), F.lit(False)).alias("found_elsewhere"),
    )


def _element_ids(nodes: DataFrame, ways: DataFrame, rels: DataFrame) -> DataFrame:
    """(kind, ref) of every element present: kind 'n', 'w' or 'r'."""
    return (
        nodes.select(F.lit("n").alias("kind"), F.col("node_id").alias("ref"))
        .unionByName(ways.select(F.lit("w").alias("kind"), F.col("way_id").alias("ref")))
        .unionByName(rels.select(F.lit("r").alias("kind"), F.col("relation_id").alias("ref")))
        .distinct()
    )


def dangling_relation_members(spark: SparkSession, root: str) -> DataFrame:
    """Relation members whose target element is missing from all extracts."""
    nodes, ways, rels = _tables(spark, root)
    m = rels.select("source", "relation_id", F.posexplode("members").alias("position", "m")).distinct()
    m = m.select(
        "source",
        "relation_id",
        F.col("position").cast("int").alias("position"),
        F.col("m.type").alias("type"),
        F.col("m.ref").alias("ref"),
        F.col("m.role").alias("role"),
        F.lower(F.trim(F.col("m.type"))).alias("kind"),
    )
    return m.join(_element_ids(nodes, ways, rels), ["kind", "ref"], "left_anti").select(
        "source", "relation_id", "position", "type", "ref", "role"
    )


def _all_elements(nodes: DataFrame, ways: DataFrame, rels: DataFrame) -> DataFrame:
    cols = ["type", "id", "version", "ts", "source"]
    return (
        nodes.select(F.lit("node").alias("type"), F.col("node_id").alias("id"), "version", "ts", "source")
        .unionByName(ways.select(F.lit("way").alias("type"), F.col("way_id").alias("id"), "version", "ts", "source"))
        .unionByName(
            rels.select(F.lit("relation").alias("type"), F.col("relation_id").alias("id"), "version", "ts", "source")
        )
        .select(*cols)
    )


def osm_latest_elements(spark: SparkSession, root: str) -> DataFrame:
    """One current copy per (type, id): highest version, then latest ts,
    then greatest source; with copy and source counts."""
    e = _all_elements(*_tables(spark, root))
    key = F.struct("version", "ts", "source")
    g = e.groupBy("type", "id").agg(
        F.max(key).alias("best"), F.count(F.lit(1)).alias("n_copies"), F.countDistinct("source").alias("n_sources")
    )
    return g.select(
        "type", "id", F.col("best.version").alias("version"), F.col("best.ts").alias("ts"), F.col("best.source").alias("source"),
        "n_copies", "n_sources",
    )


def osm_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Numeric ids used by more than one element type."""
    e = _all_elements(*_tables(spark, root))
    g = e.groupBy("id").agg(F.array_sort(F.collect_set("type")).alias("types"), F.count(F.lit(1)).alias("n_rows"))
    return g.filter(F.size("types") >= 2)


def _tags(nodes: DataFrame, ways: DataFrame, rels: DataFrame) -> DataFrame:
    def ex(df: DataFrame, t: str) -> DataFrame:
        return df.select(F.lit(t).alias("element_type"), "source", F.explode("tags").alias("tag")).select(
            "element_type", "source", F.col("tag.k").alias("k"), F.col("tag.v").alias("v")
        )

    return ex(nodes, "node").unionByName(ex(ways, "way")).unionByName(ex(rels, "relation"))


def osm_tag_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Tag (key, value) counts per element type, exactly as given."""
    t = _tags(*_tables(spark, root))
    return t.groupBy("element_type", "k", "v").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("source").alias("n_sources"))


def approx_tag_value_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Per tag key: exact tag count and an estimate (HyperLogLog++, 1%
    relative standard deviation) of its distinct values."""
    t = _tags(*_tables(spark, root))
    return t.groupBy("k").agg(
        F.count(F.lit(1)).alias("n_tags"), F.approx_count_distinct("v", 0.01).cast("double").alias("approx_distinct_values")
    )


def _relation_edges(rels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct direct members per relation id, and the expandable targets
    (relation members naming an existing relation)."""
    m = rels.select(F.col("relation_id").alias("src"), F.explode("members").alias("m"))
    edges = m.select("src", F.col("m.type").alias("type"), F.col("m.ref").alias("ref")).distinct()
    ids = rels.select(F.col("relation_id").alias("ref")).distinct()
    expandable = (
        edges.filter(F.lower(F.trim(F.col("type"))) == "r")
        .select("type", "ref")
        .distinct()
        .join(ids, "ref")
        .withColumn("node", F.col("ref"))
    )
    return edges, expandable


def relation_member_closure(spark: SparkSession, root: str) -> DataFrame:
    """Every element each relation reaches through nested relation members,
    with the fewest hops to it."""
    _, _, rels = _tables(spark, root)
    edges, expandable = _relation_edges(rels)
    c = closure(edges, expandable)
    return c.select(F.col("src").alias("relation_id"), "type", "ref", F.col("depth").cast("int").alias("depth"))


def relation_nesting_depth(spark: SparkSession, root: str) -> DataFrame:
    """Per relation: parents, whether it lies on a cycle, and its nesting
    height (null when it reaches a cycle)."""
    _, _, rels = _tables(spark, root)
    edges, expandable = _relation_edges(rels)
    child = edges.join(expandable.select("type", "ref"), ["type", "ref"]).select("src", F.col("ref").alias("dst")).distinct()
    ids = rels.select(F.col("relation_id").alias("src")).distinct()
    reach = closure(
        child.select("src", F.lit("r").alias("type"), F.col("dst").alias("ref")),
        child.select(F.lit("r").alias("type"), F.col("dst").alias("ref"), F.col("dst").alias("node")).distinct(),
    ).select("src", F.col("ref").alias("dst"))
    cyclic = reach.filter(F.col("src") == F.col("dst")).select("src").distinct().withColumn("in_cycle", F.lit(True))
    reaches_cycle = (
        reach.join(cyclic.select(F.col("src").alias("dst")), "dst", "left_semi").select("src")
        .unionByName(cyclic.select("src"))
        .distinct()
        .withColumn("blocked", F.lit(True))
    )
    # Heights by peeling: a relation's height is known once all its children's are.
    n_children = child.groupBy("src").agg(F.count(F.lit(1)).alias("nc"))
    base = ids.join(reaches_cycle, "src", "left").join(n_children, "src", "left")
    known = base.filter(F.col("blocked").isNull() & F.col("nc").isNull()).select("src", F.lit(0).alias("height")).checkpoint()
    level = 0
    while True:
        cand = (
            child.join(known.select(F.col("src").alias("dst"), "height"), "dst", "left")
            .groupBy("src")
            .agg(F.count(F.lit(1)).alias("nc"), F.count("height").alias("nk"), F.max("height").alias("mh"))
            .filter(F.col("nc") == F.col("nk"))
            .join(known, "src", "left_anti")
            .select("src", (F.col("mh") + 1).alias("height"))
            .checkpoint()
        )
        if cand.isEmpty():
            break
        known = known.unionByName(cand).checkpoint()
        level += 1
    parents = child.groupBy(F.col("dst").alias("src")).agg(F.countDistinct("src").alias("n_parents"))
    return (
        ids.join(parents, "src", "left")
        .join(cyclic, "src", "left")
        .join(known, "src", "left")
        .select(
            F.col("src").alias("relation_id"),
            F.coalesce(F.col("n_parents"), F.lit(0)).cast("bigint").alias("n_parents"),
            F.coalesce(F.col("in_cycle"), F.lit(False)).alias("in_cycle"),
            F.col("height").cast("int").alias("height"),
        )
    )


# DuckDB SQL: tag (key, value) counts per element type.
OSM_TAG_FREQUENCY_SQL = """
WITH t AS (
  SELECT 'node' AS element_type, source, unnest(tags) AS tag FROM osm_nodes
  UNION ALL SELECT 'way', source, unnest(tags) FROM osm_ways
  UNION ALL SELECT 'relation', source, unnest(tags) FROM osm_relations
)
SELECT element_type, tag.k AS k, tag.v AS v, count(*) AS n, count(DISTINCT source) AS n_sources
FROM t GROUP BY ALL
"""

# DuckDB SQL: ids used by more than one element type.
OSM_ID_COLLISIONS_SQL = """
WITH e AS (
  SELECT node_id AS id, 'node' AS type FROM osm_nodes
  UNION ALL SELECT way_id, 'way' FROM osm_ways
  UNION ALL SELECT relation_id, 'relation' FROM osm_relations
)
SELECT id, list_sort(list_distinct(list(type))) AS types, count(*) AS n_rows
FROM e GROUP BY id HAVING count(DISTINCT type) >= 2
"""

# DuckDB SQL: the current copy of every element and its copy counts.
OSM_LATEST_ELEMENTS_SQL = """
WITH e AS (
  SELECT 'node' AS type, node_id AS id, version, ts, source FROM osm_nodes
  UNION ALL SELECT 'way', way_id, version, ts, source FROM osm_ways
  UNION ALL SELECT 'relation', relation_id, version, ts, source FROM osm_relations
), r AS (
  SELECT *, row_number() OVER (PARTITION BY type, id ORDER BY version DESC NULLS LAST, ts DESC NULLS LAST, source DESC) AS rn,
         count(*) OVER (PARTITION BY type, id) AS n_copies,
         count(DISTINCT source) OVER (PARTITION BY type, id) AS n_sources
  FROM e
)
SELECT type, id, version, ts, source, n_copies, n_sources FROM r WHERE rn = 1
"""

# DuckDB SQL: way references with no node of that id in the same source.
DANGLING_WAY_REFS_SQL = """
WITH refs AS (
  SELECT DISTINCT source, way_id, (generate_subscripts(nd_refs, 1) - 1)::INT AS position, unnest(nd_refs) AS ref
  FROM osm_ways
)
SELECT r.source, r.way_id, r.position, r.ref,
       EXISTS (SELECT 1 FROM osm_nodes n WHERE n.node_id = r.ref) AS found_elsewhere
FROM refs r
WHERE NOT EXISTS (SELECT 1 FROM osm_nodes n WHERE n.node_id = r.ref AND n.source = r.source)
"""

# DuckDB SQL: relation members whose target is missing everywhere.
DANGLING_RELATION_MEMBERS_SQL = """
WITH m AS (
  SELECT DISTINCT source, relation_id, (generate_subscripts(members, 1) - 1)::INT AS position, unnest(members) AS m
  FROM osm_relations
), ids AS (
  SELECT 'n' AS kind, node_id AS ref FROM osm_nodes
  UNION SELECT 'w', way_id FROM osm_ways
  UNION SELECT 'r', relation_id FROM osm_relations
)
SELECT source, relation_id, position, m.type AS type, m.ref AS ref, m.role AS role
FROM m WHERE NOT EXISTS (SELECT 1 FROM ids WHERE ids.kind = lower(trim(m.type)) AND ids.ref = m.ref)
"""
