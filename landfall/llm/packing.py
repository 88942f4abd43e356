"""Documents packed into token sequences of fixed size, planned from a histogram of lengths.

Best fit looks at lengths only, so it is planned over the number of
documents of each length: at most one row per possible length reaches the
driver, whatever the size of the corpus. The plan says which ranks within a
length go to which sequences and offsets, and each document finds its slot
by its length and its rank.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from landfall.llm.tokens import default_vocabulary, read_vocabulary, shared_encoder
from landfall.llm.words import text_blocks
from landfall.session import run_folder

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
#: Ranks are counted in parts of a length of about this many rows.
PART_ROWS = 100_000

PLAN = "length long, rank_from long, rank_to long, sequence_from long, per_sequence long, offset_from long"


def best_fit_plan(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest first, over {length: number of pieces}; rows as in PLAN.

    Piece number r of a length, rank_from <= r < rank_to, goes to sequence
    sequence_from + (r - rank_from) // per_sequence, where it is number
    (r - rank_from) % per_sequence from offset_from on. A best-fit choice
    repeats while the sequence still has room for the length, and for every
    sequence with the same room, so ranges are placed at once.
    """
    rooms: list[int] = []  # the different numbers of free tokens, sorted
    open_at: dict[int, list[tuple[int, int]]] = {}  # per room: ranges of sequences (first, number)
    plan, sequences = [], 0

    def release(room: int, first: int, number: int) -> None:
        if room and number:
            if room not in open_at:
                insort(rooms, room)
            open_at.setdefault(room, []).append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            i = bisect_left(rooms, length)
            if i < len(rooms):
                room = rooms[i]
                first, number = open_at[room].pop()
                if not open_at[room]:
                    del open_at[room], rooms[i]
            else:
                room, first, number = size, sequences, -(-left // (size // length))
                sequences += number
            per = min(room // length, left)
            used = min(number, left // per)
            plan.append((length, rank, rank + used * per, first, per, size - room))
            release(room - per * length, first, used)
            release(room, first + used, number - used)
            rank, left = rank + used * per, left - used * per
    return plan


def _piece_bounds(tokens: int, size: int) -> list[int]:
    """Where the pieces of a document begin: all are full but the first."""
    return [0, *range(tokens % size or size, tokens, size)]


def _encoded(batches: Iterable[pa.RecordBatch], path: str, vocabulary, size: int, ids: bool) -> Iterator[pa.RecordBatch]:
    encoder = shared_encoder(path, vocabulary)
    end = np.full(1, END_TOKEN, np.uint32)
    for block in text_blocks(batches, "text"):
        tokens = encoder.encode(block.column("text"))
        at, rows, parts = [], [], []
        for i, (lo, hi) in enumerate(zip(tokens.first[:-1].tolist(), tokens.first[1:].tolist(), strict=True)):
            own = np.concatenate((tokens.ids[lo:hi], end)).astype("<u4")
            starts = _piece_bounds(len(own), size)
            for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(own)], strict=True)):
                at.append(i)
                rows.append((piece, a, b - a, zlib.crc32(own[a:b])))
                if ids:
                    parts.append(own[a:b].view(np.int32))
        columns = [block.column("doc_id").take(pa.array(at, pa.int64())), *map(pa.array, np.array(rows, np.int64).reshape(-1, 4).T)]
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        if ids:
            ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
            columns.append(pa.ListArray.from_arrays(ends, np.concatenate([*parts, np.zeros(0, np.int32)])))
            names.append("ids")
        columns[1] = columns[1].cast(pa.int32())
        yield pa.RecordBatch.from_arrays(columns, names)


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, ids: bool = False) -> DataFrame:
    """The token pieces of each row of `docs` (doc_id long, text): piece, start, length, ids_crc32, and the ids if asked.

    Each text, null as an empty one, is followed by token 0.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(lambda batches: _encoded(batches, tokenizer, vocabulary, size, ids), schema)


def packed_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """token_pieces of `docs` (doc_id, text) with the sequence_id and offset of each.

    Sequences hold `size` tokens at most and are filled from offset 0
    without gaps. Rows that repeat, and rows without an id, are packed like
    any other; further columns are not read. No rows give no rows.
    """
    spark = docs.sparkSession
    path = f"{run_folder(spark, 'packing')}/pieces"
    token_pieces(docs, tokenizer, size).write.parquet(path)
    pieces = spark.read.parquet(path)
    counts = dict(pieces.groupBy("length").count().collect())  # as many rows as there are lengths
    plan = spark.createDataFrame(best_fit_plan(counts, size), PLAN)

    parts = 1 + max(counts.values(), default=0) // PART_ROWS
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = pieces.groupBy("length", "part").count()
    before = before.select("length", "part", (F.sum("count").over(W.partitionBy("length").orderBy("part")) - F.col("count")).alias("before"))
    rank = F.row_number().over(W.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    ranked = pieces.withColumn("rank", rank).join(before, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before"))
    # The plan has a few rows per length; the sequence size bounds it.
    slots = F.broadcast(plan)
    number = F.col("rank") - F.col("rank_from")
    return ranked.join(slots, (ranked["length"] == slots["length"]) & (F.col("rank") >= F.col("rank_from")) & (F.col("rank") < F.col("rank_to"))).select(
        "doc_id", "piece", "start", ranked["length"], "ids_crc32",
        (F.col("sequence_from") + F.floor(number / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("offset_from") + number % F.col("per_sequence") * ranked["length"]).alias("offset"),
    )


def token_sequences(docs: DataFrame, packed: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """(sequence_id, ids) of `packed`, the result of packed_documents for the same `docs`, whose ids must not repeat."""
    pieces = token_pieces(docs, tokenizer, size, ids=True).select("doc_id", "piece", "ids").join(packed, ["doc_id", "piece"])
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("ids"))


def packed_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2,048 tokens."""
    return packed_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_vocabulary())
