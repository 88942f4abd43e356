"""Near-duplicate documents by word shingles: SuperMinHash, bands, exact check, components.

Two documents are linked when the sets of their distinct five-word shingles
have a Jaccard similarity of at least 75 %. Documents with equal sets form a
class, and only the smallest id of a class takes part in the search.

A SuperMinHash signature gives each shingle a random permutation of the
registers and keeps, per register, the smallest permutation rank plus random
fraction. Ranks are dealt one at a time for all shingles of a block of
texts, and a text is left alone as soon as no later rank could lower any of
its registers: long texts stop after one or two ranks.

Documents that agree in a band of registers share a bucket. Each member is
first compared with a few centres, the documents with the most company in
their buckets, since those are the originals which all copies resemble most.
That connects a large group of copies without expanding it to pairs. Members
that are then still apart from the largest component of a bucket are compared
with all the others there, so no link is lost. A small bitmap per document
gives a lower bound of how many shingles two sets do not share, and only pairs
that may still be similar enough have their full sets compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.components import connected_components
from landfall.llm.words import mix, shingle_sets, text_blocks, words_of
from landfall.session import run_folder

REGISTERS = 128
BAND = 4
SIMILARITY_PERCENT = 75
#: A linked pair differs in 1/8 of all 128 signature bits on average; this many are 5 standard deviations more.
MOST_BITS = 35
#: Each set's bitmap has so many bits; bit i is set if an odd number of its shingles fall on i.
PARITY_BITS = 512
#: A bucket is compared in parts of about so many members.
PART_MEMBERS = 1024

_COMPARED = ["id", "component", "n_shingles", "bits_a", "bits_b", "parity"]

_STEP = np.uint64(0x9E3779B97F4A7C15)


def super_minhash(sets: list[np.ndarray], registers: int = REGISTERS) -> np.ndarray:
    """One signature per set of 64-bit elements: rank in the top 8 bits, random fraction in the 24 below. Empty sets keep the largest value."""
    sizes = np.array([len(s) for s in sets], np.int64)
    items = np.concatenate([*sets, np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(len(sets)), sizes)
    low = np.full((len(sets), registers), 0xFFFFFFFF, np.uint32)
    order: np.ndarray | None = None
    for rank in range(registers):
        random = mix(items + np.uint64((rank + 1) * int(_STEP) % (1 << 64)))
        pick = rank + (((random & np.uint64(0xFFFFFFFF)) * np.uint64(registers - rank)) >> np.uint64(32)).astype(np.int64)
        value = (random >> np.uint64(40)).astype(np.uint32) | np.uint32(rank << 24)
        if rank == 0:
            at = pick
        else:
            rows = np.arange(len(items))
            at = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, rank]
        np.minimum.at(low.reshape(-1), owner * registers + at, value)
        going = (low.max(axis=1) >= (rank + 1) << 24)[owner]
        if not going.any():
            break
        items, owner = items[going], owner[going]
        if rank == 0:
            order = np.tile(np.arange(registers, dtype=np.uint8), (len(items), 1))
            order[np.arange(len(items)), pick[going]] = 0
        else:
            order = order[going]
    return low


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to id, set size, two sums that name the set, signature bits and band hashes."""
    for block in text_blocks(batches, "text"):
        sets = shingle_sets(words_of(block.column("text")))
        low = super_minhash(sets)
        bands = np.zeros((len(sets), REGISTERS // BAND), np.uint64) + np.arange(REGISTERS // BAND, dtype=np.uint64)
        for j in range(BAND):
            bands = mix(bands * _STEP + low[:, j::BAND])
        bits = np.packbits((low & 1).astype(bool), axis=1).view(np.int64)
        names = np.array([[s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)] for s in sets], np.uint64).reshape(-1, 2).view(np.int64)
        buckets = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, bands.shape[1], dtype=np.int32), bands.view(np.int64).reshape(-1))
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), *(pa.array(c) for c in (names[:, 0], names[:, 1], bits[:, 0], bits[:, 1])), buckets],
            ["doc_id", "n_shingles", "set_a", "set_b", "bits_a", "bits_b", "buckets"],
        )


def parity_bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One bitmap per set, in 64-bit words. Shared elements cancel out, so two bitmaps differ in no more bits than their sets differ in elements."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    place = (np.concatenate([*sets, np.zeros(0, np.uint64)]) % np.uint64(PARITY_BITS)).astype(np.int64)
    odd = np.bincount(owner * PARITY_BITS + place, minlength=len(sets) * PARITY_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64).reshape(len(sets), -1)


def _shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to (id, set size, distinct shingles, their bitmap)."""
    for block in text_blocks(batches, "text"):
        sets = shingle_sets(words_of(block.column("text")))
        ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
        shingles = pa.ListArray.from_arrays(ends, np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64))
        parity = parity_bitmaps(sets)
        parity = pa.ListArray.from_arrays(np.arange(0, parity.size + 1, parity.shape[1], dtype=np.int32), parity.reshape(-1))
        yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), shingles, parity], ["id", "n_shingles", "shingles", "parity"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id, kept and duplicates_of_set for each row of `docs` (doc_id long, text string).

    component_id is the smallest id that links lead to, the row's own
    included; kept marks the row with that id. Null or wordless texts have no
    shingles and no links. A row without an id links with nothing, has no
    component and is kept. Rows that share an id count as one document in
    links, and each is returned. Further columns of `docs` are not read.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")

    def table(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signatures = table(
        docs.mapInArrow(_signatures, "doc_id long, n_shingles long, set_a long, set_b long, bits_a long, bits_b long, buckets array<long>"),
        "signatures",
    )
    linkable = signatures.where("doc_id is not null and n_shingles > 0")
    name = ["n_shingles", "set_a", "set_b"]
    classes = table(linkable.groupBy(name).agg(F.min("doc_id").alias("id")), "classes")
    members = linkable.join(classes.select(F.col("id").alias("doc_id"), *name), ["doc_id", *name], "left_semi").select(F.col("doc_id").alias("id"), F.explode("buckets").alias("bucket"))
    company = members.groupBy("bucket").agg(F.count("*").alias("company")).where("company > 1")
    members = table(members.join(company, "bucket"), "shared")
    weights = members.groupBy("id").agg(F.sum("company").alias("weight"))
    members = table(members.drop("company").join(weights, "id"), "members")
    texts = docs.join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = table(texts.mapInArrow(_shingles, "id long, n_shingles long, shingles array<long>, parity array<long>"), "sets")
    bits = linkable.select(F.col("doc_id").alias("id"), "n_shingles", "bits_a", "bits_b")
    compared = sets.select("id", "n_shingles", "parity").join(bits, ["id", "n_shingles"]).distinct()

    links = _links(members, compared, sets, table)
    found = classes.join(connected_components(links).withColumnRenamed("node", "id"), "id", "left")
    found = found.select(*name, F.coalesce("component", "id").alias("component_id"))
    return (
        signatures.withColumn("key", F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("n_shingles")))
        .join(found.withColumnRenamed("n_shingles", "key"), ["key", "set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _links(members: DataFrame, compared: DataFrame, sets: DataFrame, table) -> DataFrame:
    """Confirmed links (a, b) that connect all documents which links through shared buckets connect.

    `members` (id, bucket, weight) has a row per bucket of a document and is
    kept narrow; what pairs are compared by joins it for unsettled buckets only.

    Members first meet the heaviest centre among all their buckets, then the
    heaviest one of each bucket. Where a bucket still holds several
    components, every member outside its largest one meets all the others.
    """
    centres = members.groupBy("bucket").agg(F.max(F.struct("weight", F.col("id").alias("other"))).alias("centre"))
    pairs = members.join(centres, "bucket").groupBy("id").agg(F.max("centre")["other"].alias("other")).where("other <> id")
    links = table(_confirmed(pairs, sets), "links-0")

    left = table(_unsettled(members, links).join(compared, "id"), "left-1")
    centres = left.groupBy("bucket").agg(F.max(F.struct("weight", *_COMPARED)).alias("c"))
    links = links.union(table(_confirmed(_candidates(left.join(centres, "bucket")), sets), "links-1"))

    left = table(_unsettled(left, links), "left-2")
    left = left.join(_largest_components(left), "bucket")
    # Large buckets are dealt out in parts, and the members outside the largest component visit each part.
    visitors = left.where("component <> largest").select("bucket", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.struct(*_COMPARED).alias("c"))
    met = left.withColumn("part", F.pmod(F.xxhash64("id"), "parts")).join(visitors, ["bucket", "part"]).where((F.col("component") == F.col("largest")) | (F.col("id") < F.col("c.id")))
    return links.union(table(_confirmed(_candidates(met), sets), "links-2"))


def _largest_components(members: DataFrame) -> DataFrame:
    """For each bucket its largest component and its number of parts.

    Of equally large components the highest is taken, so that every
    evaluation names the same one.
    """
    sizes = members.groupBy("bucket", "component").count()
    return sizes.groupBy("bucket").agg(F.max(F.struct("count", "component"))["component"].alias("largest"), F.ceil(F.sum("count") / PART_MEMBERS).alias("parts"))


def _unsettled(members: DataFrame, links: DataFrame) -> DataFrame:
    """The members of buckets that hold several components, with their component so far."""
    labels = connected_components(links).withColumnRenamed("node", "id")
    members = members.drop("component").join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = members.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("bucket")
    return members.join(mixed, "bucket", "left_semi")


def _candidates(met: DataFrame) -> DataFrame:
    """The distinct pairs (id, other) of a member and the one it met, `c`, that are not yet connected and may be similar enough."""
    differing = F.bit_count(F.col("bits_a").bitwiseXOR(F.col("c.bits_a"))) + F.bit_count(F.col("bits_b").bitwiseXOR(F.col("c.bits_b")))
    sizes = 100 * F.least("n_shingles", "c.n_shingles") >= SIMILARITY_PERCENT * F.greatest("n_shingles", "c.n_shingles")
    unshared = sum((F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("c.parity")[i])) for i in range(PARITY_BITS // 64)), F.lit(0))
    near = (100 + SIMILARITY_PERCENT) * unshared <= (100 - SIMILARITY_PERCENT) * (F.col("n_shingles") + F.col("c.n_shingles"))
    met = met.where((F.col("component") != F.col("c.component")) & sizes & (differing <= MOST_BITS) & near)
    return met.select(F.greatest("id", "c.id").alias("id"), F.least("id", "c.id").alias("other")).distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (id, other) whose full shingle sets are similar enough, as (a, b)."""
    sets = sets.select("id", "shingles")
    one = pairs.join(sets, "id").withColumnRenamed("shingles", "x")
    two = one.join(sets.select(F.col("id").alias("other"), F.col("shingles").alias("y")), "other")
    common = two.select(F.col("id").alias("a"), F.col("other").alias("b"), F.size(F.array_intersect("x", "y")).cast("long").alias("n"), (F.size("x").cast("long") + F.size("y")).alias("total"))
    return common.where(100 * F.col("n") >= SIMILARITY_PERCENT * (F.col("total") - F.col("n"))).select("a", "b")


def near_duplicate_groups(spark, sf_dir: str) -> DataFrame:
    """Each document with its shingle count, its group of near copies and whether it is the one to keep."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs` less all near copies but the one with the smallest id in each group.

    Of rows equal in doc_id and text one stays. Rows that share an id but
    not the text stay or go together. Rows without an id, or without words, stay.
    """
    found = near_duplicates(docs)
    rest = docs.join(found.where(~F.col("kept")).select("doc_id").distinct(), "doc_id", "left_anti")
    repeated = found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return rest.select(docs.columns)
    once = rest.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return rest.join(repeated, "doc_id", "left_anti").select(docs.columns).union(once.select(docs.columns))
