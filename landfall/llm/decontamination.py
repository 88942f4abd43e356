"""Benchmark items that leaked into documents, copied or edited.

Every three-word sequence of an item is a seed, because nobody knows which
ones an edit leaves intact. Where a document holds a seed, also with one word
added before its last, the words around it are compared with the item. Common
phrases end there: a stretch with too few of the item's words cannot reach the
limit. The others are aligned with the item by Smith-Waterman, and the score
tells a copy from chance.

The items travel to the documents in blocks of bounded size; the documents
never move.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.words import Words, text_blocks, text_buffer, window_hashes, words_of

SEED_WORDS = 3
#: A match counts 1, a changed, added or missing word -1; a leak reaches this share of the item's words.
LEAK_SCORE = 0.5
#: A leak scores at least so much, or repeats the whole item if that is shorter: fewer words in a row are a common phrase.
LEAK_WORDS = 8
#: Characters of item texts that travel at once.
BLOCK_CHARACTERS = 32_000_000
_CELLS = 1 << 21
#: Bits that tell which words an item can hold.
_SIGN_BITS = 512


@dataclass
class Grams:
    """Sorted distinct word sequences to look for; `maybe` tells by the low bits of one whether it can be there."""

    sorted: np.ndarray
    maybe: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray) -> Grams:
        maybe = np.zeros(1 << 20, bool)
        maybe[grams & np.uint64(0xFFFFF)] = True
        return cls(np.unique(grams), maybe)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of `hashes` that hold one of the sequences, and which."""
        at = np.flatnonzero(self.maybe[hashes & np.uint64(0xFFFFF)])
        which = np.searchsorted(self.sorted, hashes[at])
        same = self.sorted[np.minimum(which, len(self.sorted) - 1)] == hashes[at]
        return at[same], which[same]


def _pieces(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Cut a sequence so that the sizes in each piece add up to `most` at most; a larger entry is a piece of its own."""
    ends = np.cumsum(sizes)
    lo = 0
    while lo < len(ends):
        hi = max(lo + 1, int(np.searchsorted(ends, most + (ends[lo - 1] if lo else 0), side="right")))
        yield slice(lo, hi)
        lo = hi


def alignment_scores(windows: list[np.ndarray], items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The best Smith-Waterman score of each window of words against its item, and the word of the window where it ends."""
    width, height = max(map(len, windows)), max(map(len, items))
    w, t = np.zeros((len(windows), width), np.uint64), np.ones((len(items), height), np.uint64)
    for i, (a, b) in enumerate(zip(windows, items, strict=True)):
        w[i, : len(a)], t[i, : len(b)] = a, b
    score = np.zeros((len(windows), width + 1), np.int32)
    best, end = np.zeros(len(windows), np.int32), np.zeros(len(windows), np.int64)
    slope = np.arange(width, dtype=np.int32)
    for j in range(height):
        step = np.maximum(score[:, :-1] + np.where(w == t[:, j : j + 1], 1, -1), score[:, 1:] - 1)
        # Added words cost one each: the best of all cells to the left, less the distance.
        score[:, 1:] = np.maximum(np.maximum.accumulate(step + slope, axis=1) - slope, 0)
        top = score[:, 1:].argmax(axis=1)
        value = score[np.arange(len(windows)), top + 1]
        better = value > best
        best[better], end[better] = value[better], top[better]
    return best, end


@dataclass
class Items:
    """Benchmark items as word hashes, with their lengths, least scores and word bits; their seeds, and for each seed the items and places that hold it."""

    ids: list
    words: list[np.ndarray]
    length: np.ndarray
    least: np.ndarray
    signs: np.ndarray
    seeds: Grams
    item: np.ndarray
    place: np.ndarray
    first: np.ndarray


def _seeded(ids: list, words: list[np.ndarray], least: float) -> Items:
    length = np.array([len(w) for w in words])
    n = length - SEED_WORDS + 1
    grams = np.concatenate([window_hashes(w, SEED_WORDS) for w in words])
    order = np.argsort(grams, kind="stable")
    seeds = Grams.of(grams)
    item, place = np.repeat(np.arange(len(n)), n), np.arange(len(grams)) - np.repeat(np.cumsum(n) - n, n)
    signs = np.zeros((len(words), _SIGN_BITS // 8), np.uint8)
    byte, bit = _sign(np.concatenate(words))
    np.bitwise_or.at(signs, (np.repeat(np.arange(len(length)), length), byte), np.uint8(1) << bit)
    first = np.append(np.searchsorted(grams[order], seeds.sorted), len(grams))
    return Items(ids, words, length, np.maximum(np.ceil(least * length).astype(np.int64), np.minimum(length, LEAK_WORDS)), signs, seeds, item[order], place[order], first)


def _sign(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low = (hashes % np.uint64(_SIGN_BITS)).astype(np.int64)
    return low >> 3, (low & 7).astype(np.uint8)


def _possible(words: Words, items: Items, item: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Which stretches hold, within the length of a copy, as many of their item's words as its least score.

    The bits may take a foreign word for one of the item's but never miss one, so no copy is lost.
    """
    width = hi - lo
    first = np.cumsum(width) - width
    at = np.arange(width.sum())
    byte, bit = _sign(words.hash[at + np.repeat(lo - first, width)])
    total = np.r_[0, np.cumsum(items.signs[np.repeat(item, width), byte] >> bit & 1, dtype=np.int64)]
    # A copy has at most as many added words as its score may fall short of the item's length.
    longest = 2 * items.length[item] - items.least[item]
    end = np.minimum(at + np.repeat(longest, width), np.repeat(first + width, width))
    return np.maximum.reduceat(total[end] - total[at], first) >= items.least[item]


def _candidates(words: Words, items: Items) -> Iterator[tuple[int, int, int, int]]:
    """(text, item, from word, to word) for each stretch of a text around seeds of an item that can hold a copy of it."""
    found = []
    for added in (0, 1):
        at, which = items.seeds.find(window_hashes(words.hash, SEED_WORDS, added))
        inside = at + SEED_WORDS + added <= words.first[np.searchsorted(words.first, at, side="right")]
        found.append((at[inside], which[inside]))
    every, seed = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(every, kind="stable")
    every, seed = every[order], seed[order]
    for piece in _pieces(items.first[seed + 1] - items.first[seed], _CELLS):
        at, which = every[piece], seed[piece]
        n = items.first[which + 1] - items.first[which]
        entry = np.arange(n.sum()) + np.repeat(items.first[which] - np.cumsum(n) + n, n)
        at = np.repeat(at, n)
        text, item, begin = np.searchsorted(words.first, at, side="right") - 1, items.item[entry], at - items.place[entry]
        order = np.lexsort((begin, item, text))
        text, item, begin = text[order], item[order], begin[order]
        slack = (items.length - items.least)[item]
        starts = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (np.diff(begin) > slack[1:])])
        last = np.append(starts[1:], len(text)) - 1
        text, item, slack = text[starts], item[starts], slack[starts]
        lo = np.maximum(begin[starts] - slack, words.first[text])
        hi = np.minimum(begin[last] + items.length[item] + slack, words.first[text + 1])
        for some in _pieces(hi - lo, _CELLS):
            keep = np.flatnonzero(_possible(words, items, item[some], lo[some], hi[some])) + some.start
            yield from zip(text[keep].tolist(), item[keep].tolist(), lo[keep].tolist(), hi[keep].tolist(), strict=True)


def _leaks(batches: Iterable[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    items: Items = shared.value
    for block in text_blocks(batches, "text"):
        texts = block.column("text")
        words = words_of(texts, lower=False)
        data, offsets = text_buffer(texts)
        found = sorted(_candidates(words, items), key=lambda c: c[3] - c[2])
        rows: dict[tuple[int, int], tuple[int, int, int]] = {}
        while found:
            # Windows of like width share a matrix of bounded size; a wider one has its own.
            share = max(1, _CELLS // (found[-1][3] - found[-1][2] + 1))
            some, found = found[-share:], found[:-share]
            scores, ends = alignment_scores([words.hash[a:b] for _, _, a, b in some], [items.words[k] for _, k, _, _ in some])
            for (i, k, a, _), score, end in zip(some, scores.tolist(), ends.tolist(), strict=True):
                if score >= items.least[k] and score > rows.get((i, k), (0,))[0]:
                    # The same alignment backwards from its end finds where it begins.
                    _, back = alignment_scores([words.hash[a : a + end + 1][::-1]], [items.words[k][::-1]])
                    rows[i, k] = score, a + end - int(back[0]), a + end
        out = [(i, k, *r) for (i, k), r in sorted(rows.items())]

        def characters(i: int, byte: int, data: np.ndarray = data, offsets: np.ndarray = offsets) -> int:
            return int(np.count_nonzero((data[offsets[i] : byte] & 0xC0) != 0x80))

        yield pa.RecordBatch.from_arrays(
            [
                block.column("doc_id").take(pa.array([r[0] for r in out], pa.int64())),
                pa.array([items.ids[r[1]] for r in out], pa.int64()),
                pa.array([r[2] / len(items.words[r[1]]) for r in out], pa.float64()),
                pa.array([characters(r[0], words.start[r[3]]) for r in out], pa.int64()),
                pa.array([characters(r[0], words.end[r[4]]) for r in out], pa.int64()),
            ],
            ["doc_id", "item_id", "score", "start", "end"],
        )


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAK_SCORE) -> DataFrame:
    """doc_id, item_id, score, start and end for each benchmark item that a document repeats.

    `docs` has doc_id (long) and text, `benchmark` item_id (long) and text;
    further columns are not read. score is the alignment's score as a share
    of the item's words, 1.0 for an exact copy; start and end are the
    characters of the best copy. Case does not count. Items of up to eight
    words leak only as a whole. Null and empty texts leak nothing. Items
    under three words are in too many clean texts to tell a leak; they are
    not searched, and a warning names them. Repeated documents and items are
    compared one by one.
    """
    spark = docs.sparkSession
    # The one letter whose lower case has two characters would shift the places.
    lower = F.lower(F.replace(F.col("text").cast("string"), F.lit("\u0130"), F.lit("I"))).alias("text")
    docs = docs.select(F.col("doc_id").cast("long"), lower).where("text <> ''")
    benchmark = benchmark.select(F.col("item_id").cast("long"), lower).where("text <> ''")
    characters = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + characters // BLOCK_CHARACTERS
    result = spark.createDataFrame([], "doc_id long, item_id long, score double, start long, end long")
    for b in range(blocks):
        block = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        words = words_of(pa.array([r.text for r in block], pa.string()), lower=False)
        own = [words.hash[a:z] for a, z in zip(words.first[:-1], words.first[1:], strict=True)]
        use = [i for i, w in enumerate(own) if len(w) >= SEED_WORDS]
        if len(use) < len(own):
            short = [block[i].item_id for i, w in enumerate(own) if len(w) < SEED_WORDS]
            warnings.warn(f"{len(short)} benchmark items under {SEED_WORDS} words are not searched: {short}", stacklevel=2)
        if not use:
            continue
        items = spark.sparkContext.broadcast(_seeded([block[i].item_id for i in use], [own[i] for i in use], least))
        result = result.union(docs.mapInArrow(lambda batches, i=items: _leaks(batches, i), result.schema))
    return result


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document repeats, with its place and score."""
    return benchmark_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAK_SCORE) -> DataFrame:
    """The rows of `docs` that repeat no item of `benchmark`. A row without an id cannot be told apart and stays."""
    leaks = benchmark_leaks(docs, benchmark, least).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
