"""Texts scored by a smoothed word-pair model with back-off, learned from the same corpus.

The model is an automaton. Each word seen in training is a state; a word
pair is an arc from its first word's state, weighted with its smoothed
probability, and leads to the state of its second word. Where a state has
no arc for the next word, its failure arc leads to the root at the cost of
its back-off weight, and the root has an arc for every word. A text's score
adds up the weights along one pass from its start to its end token.

The model grows with the corpus and never stands in one place. Documents
are dealt to blocks; each block asks for the counts of just the words and
pairs that it holds, shards of the hash space add up the counts of all
blocks, and every block gets back the part of the automaton that its own
texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.words import mix, text_blocks, words_of

BLOCK_BYTES = 8_000_000
#: A shard adds up about so many bytes' worth of words.
SHARD_BYTES = 8_000_000
#: Share of a state's probability that its own pairs can have; rare states have less: PAIR_SHARE * c / (c + RARE).
PAIR_SHARE = 0.5
RARE = 3
FOLDS = 7
HELD_OUT = 2

_END, _START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
_PAIR = np.uint64(0x9E3779B97F4A7C15)
REQUEST = "kind int, shard int, block int, grams array<long>, n binary"


@dataclass
class Block:
    """The words and word pairs of some texts: sorted distinct ones, and for each token its word's, its pair's and its state's place."""

    words: np.ndarray
    pairs: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    state: np.ndarray
    first: np.ndarray


def _block(texts: pa.Array) -> Block:
    found = words_of(texts)
    n = len(texts)
    first = found.first + np.arange(n + 1)
    tokens = np.full(first[-1], _END)
    inside = np.ones(len(tokens), bool)
    inside[first[1:] - 1] = False
    tokens[inside] = found.hash
    states = np.r_[_START, tokens[:-1]][: len(tokens)]
    states[first[:-1]] = _START
    words, word = np.unique(np.r_[tokens, np.full(n, _START)], return_inverse=True)
    pairs, pair = np.unique(mix(states * _PAIR + tokens), return_inverse=True)
    state = np.r_[0, word[: len(tokens) - 1]]
    state[first[:-1]] = word[len(tokens) :]
    return Block(words, pairs, word[: len(tokens)], pair, state, first)


def _texts(table: pa.Table | pa.RecordBatch) -> pa.Array:
    texts = table.column("text")
    return pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts


def _lists(parts: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, parts)], dtype=np.int32), np.concatenate([*parts, np.zeros(0, np.int64)]).astype(np.int64, copy=False))


def _packed(parts: list[np.ndarray]) -> pa.Array:
    """Each list of counts as bytes, in the smallest integers that hold it: a digit for their size, then the counts."""
    out = []
    for part in parts:
        size = next(k for k in (1, 2, 4, 8) if not len(part) or k == 8 or part.max() < 1 << 8 * k)
        out.append(b"%d" % size + part.astype(f"<u{size}").tobytes())
    return pa.array(out, pa.binary())


def _unpacked(counts: pa.ChunkedArray) -> np.ndarray:
    """The counts of all lists in a row."""
    parts = [np.frombuffer(b, f"<u{b[:1].decode()}", offset=1) for b in counts.to_pylist()]
    return np.concatenate([*parts, np.zeros(0, np.int64)]).astype(np.int64)


def _requests(grams: np.ndarray, n: np.ndarray, kind: int, block: int, bits: int) -> pa.Table:
    """A block's words or pairs with their number in its training texts, cut by the shard that counts them."""
    cuts = np.searchsorted(grams, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else []
    some = [(s, g, c) for s, (g, c) in enumerate(zip(np.split(grams, cuts), np.split(n, cuts), strict=True)) if len(g)]
    return pa.table({
        "kind": pa.array([kind] * len(some), pa.int32()), "shard": pa.array([s for s, _, _ in some], pa.int32()), "block": pa.array([block] * len(some), pa.int32()),
        "grams": _lists([g.view(np.int64) for _, g, _ in some]), "n": _packed([c for _, _, c in some]),
    })


def _trained(train: pa.Array | pa.ChunkedArray, first: np.ndarray) -> np.ndarray:
    """For each token 1 if its text is for training."""
    return np.repeat(train.to_numpy(zero_copy_only=False) if isinstance(train, pa.Array) else train.to_numpy(), np.diff(first)).astype(np.int64)


def _counts(place: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(place, weights, size).astype(np.int64)


def _asked(docs: pa.Table, bits: int) -> pa.Table:
    b, block = _block(_texts(docs)), docs.column("block")[0].as_py()
    train = _trained(docs.column("train"), b.first)
    # A start counts as a state once for each training text, but is no word.
    starts = b.first[:-1]
    words = _counts(b.word, train, len(b.words)) + _counts(b.state[starts], train[starts], len(b.words))
    return pa.concat_tables([_requests(b.words, words, 0, block, bits), _requests(b.pairs, _counts(b.pair, train, len(b.pairs)), 1, block, bits)])


def _summed(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct grams, their sums, each asked gram's place among them, and where each request begins."""
    lists = requests.column("grams").combine_chunks()
    grams, place = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    total = _counts(place, _unpacked(requests.column("n")), len(grams))
    return grams, total, place, np.cumsum(np.r_[0, lists.value_lengths().to_numpy()])


def _answered(requests: pa.Table) -> pa.Table:
    _, total, place, first = _summed(requests)
    answer = total[place]
    return requests.select(["kind", "shard", "block"]).append_column("n", _packed([answer[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]))


def _scored(docs: pa.Table, answers: pa.Table, tokens: int, types: int) -> pa.Table:
    names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"]
    if not docs.num_rows:
        return pa.table(dict(zip(names, [pa.array([], t) for t in (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64())], strict=True)))
    b = _block(_texts(docs))
    answers = answers.sort_by([("kind", "ascending"), ("shard", "ascending")])
    n = _unpacked(answers.column("n"))
    words, pairs = n[: len(b.words)], n[len(b.words) :]
    root = np.log10((words + 1) / (tokens + types + 1))
    # Arc of a pair if training has it, else the failure arc and then the root's.
    seen = words[b.state]
    share = PAIR_SHARE * seen / (seen + RARE)
    word = root[b.word]
    arc = np.log10(share * pairs[b.pair] / np.maximum(seen, 1) + (1 - share) * 10.0**word)
    start = b.first[:-1]
    return pa.table({
        "doc_id": docs.column("doc_id"), "held_out": pa.array(~docs.column("train").to_numpy()), "n_tokens": np.diff(b.first),
        "n_known": np.add.reduceat((words[b.word] > 0).astype(np.int64), start), "base_score": np.add.reduceat(word, start), "score": np.add.reduceat(arc, start),
    })


def _vocabulary(batches: Iterable[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Word counts of the training texts alone, as requests that nobody waits for."""
    for docs in text_blocks(batches, "text", BLOCK_BYTES):
        found = words_of(docs.column("text"))
        words, n = np.unique(np.r_[found.hash, np.full(docs.num_rows, _END)], return_counts=True)
        yield from _requests(words, n.astype(np.int64), 0, 0, bits).to_batches()


def _sizes(requests: pa.Table) -> pa.Table:
    grams, total, _, _ = _summed(requests)
    return pa.table({"types": [len(grams)], "tokens": [int(total.sum())]})


def text_scores(docs: DataFrame) -> DataFrame:
    """Base and model log10 probability of each row of `docs` (doc_id long, text), learned from all but the held-out rows.

    Held out are rows whose crc32(doc_id as text) leaves 2 when divided by 7;
    a row without an id is for training. Tokens are words with A-Z in lower
    case and one end token per text; null texts count as empty. The base
    gives each token (c + 1) / (N + V + 1) from its count c and the number of
    tokens N and distinct tokens V in training, and the model backs off to
    it; any word unseen in training counts as one and the same. Repeated
    rows count and are scored each; further columns are not read.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(fold != HELD_OUT, F.lit(True)).alias("train"))
    size = docs.agg(F.sum(F.octet_length("text").cast("long") + 8)).first()[0] or 0
    bits = max(0, (size // SHARD_BYTES).bit_length())
    sizes = docs.where("train").select("text").mapInArrow(lambda batches: _vocabulary(batches, bits), REQUEST).groupBy("shard").applyInArrow(_sizes, "types long, tokens long")
    types, tokens = (int(x or 0) for x in sizes.agg(F.sum("types"), F.sum("tokens")).first())

    blocks = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + size // BLOCK_BYTES)).cast("int"))
    asked = blocks.groupBy("block").applyInArrow(lambda table: _asked(table, bits), REQUEST)
    answers = asked.groupBy("kind", "shard").applyInArrow(_answered, "kind int, shard int, block int, n binary")
    scores = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda texts, counts: _scored(texts, counts, tokens, types), "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scores.withColumn("train_tokens", F.lit(tokens).cast("long"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's log10 probability under a model of the corpus, with a held-out seventh."""
    return text_scores(spark.read.parquet(f"{sf_dir}/documents.parquet"))
