"""Groups of spelling variants: words that one letter sets apart, led by the most frequent.

A letter inserted, deleted or replaced moves a word's letter counts by two at
most. The words of each length are therefore dealt to the boxes of a k-d tree
over letter counts, and a word looks only into boxes that one edit can reach:
those of its own length, one letter shorter and one longer. Within a box a
finer tree narrows the search further, and the order of the letters decides.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.session import run_folder

#: A word is a run of Latin letters, A-Z read as a-z.
WORD = "[A-Za-zÀ-ÿ]+"
LEAST_LETTERS, LEAST_COUNT = 5, 3
#: A word is a form of a near one that is at least so many times as frequent.
TIMES = 2
#: Words in a box of the trees that deal out the work, words sampled to place their splits, and words in a box of the finer trees.
BOX_WORDS, SAMPLE_WORDS, FEW_WORDS = 4096, 200_000, 48

_LETTERS = 26 + 64
_CELLS = 1 << 22

# ------------------------------------------------------------ letters


def _codes(words: list[str], length: int) -> np.ndarray:
    """The code points of words of one length, a row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length).astype(np.int32)


def _counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each row. Counts stop at 255, which brings no two rows further apart."""
    letter = np.where(codes < 0xC0, codes - ord("a"), codes - 0xC0 + 26)
    flat = np.bincount((np.arange(len(codes))[:, None] * _LETTERS + letter).reshape(-1), minlength=len(codes) * _LETTERS)
    return np.minimum(flat, 255).astype(np.int16).reshape(len(codes), _LETTERS)


def _one_edit(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which rows of `some` and `others` one edit sets apart; their lengths differ by one at most."""
    if some.shape[1] > others.shape[1]:
        return _one_edit(others, some).T
    n = some.shape[1]
    if n == others.shape[1]:
        return (some[:, None] != others[None]).sum(axis=2) == 1
    before = np.logical_and.accumulate(some[:, None] == others[None, :, :n], axis=2).sum(axis=2)
    after = np.logical_and.accumulate((some[:, None] == others[None, :, 1:])[:, :, ::-1], axis=2).sum(axis=2)
    return before + after >= n


# ------------------------------------------------------------ trees


@dataclass(frozen=True)
class Split:
    """Rows with up to `most` of a letter lie below, the others above."""

    letter: int
    most: int
    below: Split | int
    above: Split | int


def _tree(counts: np.ndarray, few: int, boxes: list[np.ndarray], rows: np.ndarray | None = None) -> Split | int:
    """A k-d tree with about `few` rows in a box; `boxes` receives the rows of each."""
    rows = np.arange(len(counts)) if rows is None else rows
    if len(rows) > few:
        own = counts[rows]
        # The letter and count that halve the rows best.
        best = (len(rows), 0, 0)
        for most in range(int(own.max())):
            share = (own <= most).sum(axis=0)
            letter = int(np.abs(2 * share - len(rows)).argmin())
            best = min(best, (abs(2 * int(share[letter]) - len(rows)), letter, most))
            if most > 8:
                break
        if best[0] < len(rows):
            _, letter, most = best
            below = own[:, letter] <= most
            return Split(letter, most, _tree(counts, few, boxes, rows[below]), _tree(counts, few, boxes, rows[~below]))
    boxes.append(rows)
    return len(boxes) - 1


def _reached(tree: Split | int, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
    """(box, rows) for the boxes that rows reach by adding up to `more` letters and removing up to `fewer`."""
    every = np.arange(len(counts))
    none = np.zeros(len(counts), np.int16)
    open_nodes = [(tree, every, none, none, {}, {})]
    while open_nodes:
        node, rows, added, removed, least, most = open_nodes.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows
            continue
        own = counts[rows, node.letter]
        # What this letter already called for in a wider box counts once.
        had = np.maximum(least.get(node.letter, 0) - own, 0)
        up = added + np.maximum(node.most + 1 - own, 0) - had
        keep = up <= more
        open_nodes.append((node.above, rows[keep], up[keep], removed[keep], least | {node.letter: node.most + 1}, most))
        had = np.maximum(own - most.get(node.letter, 1 << 14), 0)
        down = removed + np.maximum(own - node.most, 0) - had
        keep = down <= fewer
        open_nodes.append((node.below, rows[keep], added[keep], down[keep], least, most | {node.letter: node.most}))


# ------------------------------------------------------------ Spark steps


def _by_length(words: list[str]) -> dict[int, list[int]]:
    out: dict[int, list[int]] = defaultdict(list)
    for i, word in enumerate(words):
        out[len(word)].append(i)
    return out


def _visits(trees: dict[int, Split | int]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each word with the boxes it lives in (home) or looks into."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["word"].to_pylist()
            for length, rows in _by_length(words).items():
                at = np.array(rows)
                counts = _counts(_codes([words[i] for i in rows], length))
                for other, more, fewer, home in ((length, 0, 0, True), (length, 1, 1, False), (length + 1, 1, 0, False), (length - 1, 0, 1, False)):
                    if other not in trees:
                        continue
                    for box, some in _reached(trees[other], counts, more, fewer):
                        part = batch.take(pa.array(at[some]))
                        same = np.ones(len(some), np.int64)
                        yield pa.RecordBatch.from_pydict({"length": same * other, "box": same * box, "home": same == home, "word": part["word"], "n": part["n"]})

    return run


def _near(group: pa.Table) -> pa.Table:
    """For each visitor of one box the number of near words that live in it, and the leading one."""
    home = group.filter(group["home"])
    words, n = home["word"].to_pylist(), home["n"].to_numpy()
    visitors = group.filter(pa.compute.invert(group["home"]))["word"].to_pylist()
    found = []
    if words:
        length = len(words[0])
        # In order of rank, so that the first near word found leads.
        rank = sorted(range(len(words)), key=lambda i: (-n[i], words[i]))
        words, n = [words[i] for i in rank], n[rank]
        codes = _codes(words, length)
        boxes: list[np.ndarray] = []
        tree = _tree(_counts(codes), FEW_WORDS, boxes)
        for own, rows in _by_length(visitors).items():
            theirs = _codes([visitors[i] for i in rows], own)
            total, leader = np.zeros(len(rows), np.int64), np.full(len(rows), len(words))
            for box, some in _reached(tree, _counts(theirs), int(own <= length), int(own >= length)):
                inside = boxes[box]
                size = max(1, _CELLS // (len(inside) * length))
                for part in (some[lo : lo + size] for lo in range(0, len(some), size)):
                    near = _one_edit(theirs[part], codes[inside])
                    total[part] += near.sum(axis=1)
                    leader[part] = np.minimum(leader[part], np.where(near, inside, len(words)).min(axis=1))
            found += [(visitors[rows[i]], int(total[i]), words[leader[i]], int(n[leader[i]])) for i in np.flatnonzero(total).tolist()]
    names = ("word", "n_near", "lead", "lead_n")
    return pa.Table.from_pylist([dict(zip(names, f, strict=True)) for f in found], pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("lead", pa.string()), ("lead_n", pa.int64())]))


def word_counts(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): how often each word of at least so many letters occurs in all texts, if often enough."""
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = documents.select(F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def spelling_variants(documents: DataFrame, box_words: int = BOX_WORDS) -> DataFrame:
    """Every word of `documents` (text) with its near words, the form it is a variant of, and the root that forms lead to.

    Words are near if exactly one inserted, deleted or replaced letter sets
    them apart. A word's form is the most frequent near word (of equals the
    first in code-point order), if that is at least TIMES as frequent; else
    null. root is the word itself if it has no form. n_near counts near words,
    form_n is the form's count. Null and empty texts have no words; texts and
    words may have any length. Further columns are not read. An empty table
    gives no rows. The trees are fitted to a sample of SAMPLE_WORDS words; the
    sample decides only how the work is dealt out, never what is found.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "spelling")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counted = kept(word_counts(documents), "words")
    total = counted.count()
    share = min(1.0, SAMPLE_WORDS / max(total, 1))
    sample = [r[0] for r in counted.select("word").where(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < share * (1 << 20)).collect()]
    # A length that the sample misses has few words: one box holds them.
    lengths = [r[0] for r in counted.select(F.length("word")).distinct().collect()]
    trees: dict[int, Split | int] = dict.fromkeys(lengths, 0)
    for length, rows in _by_length(sample).items():
        trees[length] = _tree(_counts(_codes([sample[i] for i in rows], length)), max(8, int(box_words * share)), [])

    visits = counted.mapInArrow(_visits(trees), "length long, box long, home boolean, word string, n long")
    near = visits.groupBy("length", "box").applyInArrow(_near, "word string, n_near long, lead string, lead_n long")
    leading = F.min_by(F.struct("lead", "lead_n"), F.struct(-F.col("lead_n"), F.col("lead")))
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), leading.alias("lead"))
    is_form = F.col("lead.lead_n") >= TIMES * F.col("n")
    forms = counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("lead.lead")).alias("form"), F.when(is_form, F.col("lead.lead_n")).alias("form_n")
    )
    forms = kept(forms, "forms")

    # Each round doubles the number of forms that a step to the root spans. Counts grow along the way, so it ends.
    step = kept(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots-0")
    done = 0
    while True:
        further = step.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = kept(step.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots-{done + 1}")
        step, done = joined.select("word", "root"), done + 1
        if not joined.where("moved").limit(1).count():
            break
    return forms.join(step, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
