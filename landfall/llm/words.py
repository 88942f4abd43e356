"""Words and word shingles of many texts at once, as numpy arrays.

A block of texts is one UTF-8 buffer with offsets, as Arrow holds it. Words
are runs of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return; no byte of a longer UTF-8 character is one of these.
Every word gets a 64-bit hash, so later steps work on integers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.ones(1, np.uint64)
_INVERSES = np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_blocks(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about max_bytes of text at most.

    A longer text forms a block of its own, so memory follows the longest
    text, never the number of rows. Null texts become empty ones.
    """
    for batch in batches:
        i = batch.schema.get_field_index(column)
        batch = batch.set_column(i, column, pc.fill_null(batch.column(i), ""))
        ends = np.cumsum(pc.binary_length(batch.column(i)).to_numpy(zero_copy_only=False), dtype=np.int64)
        lo = 0
        while lo < batch.num_rows:
            done = ends[lo - 1] if lo else 0
            hi = max(lo + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(lo, hi - lo)
            lo = hi


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an array of texts without nulls, and each text's offsets in them."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


@dataclass
class Words:
    """start, end: byte spans of all words; hash: theirs; first: for each text the number of words before it (one entry more at the end)."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def words_of(texts: pa.Array, lower: bool = True) -> Words:
    """All words of an array of texts, A-Z lower-cased before hashing if asked."""
    data, offsets = text_buffer(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    space = _SPACE[data]
    before, after = np.empty_like(space), np.empty_like(space)
    before[0], before[1:] = True, space[:-1]
    after[-1], after[:-1] = True, space[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    after[offsets[1:][offsets[1:] > offsets[:-1]] - 1] = True
    start, end = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
    return Words(start, end, _hashes(_LOWER[data] if lower else data, start, end), np.searchsorted(start, offsets))


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A polynomial hash of each span, from sums over the buffer in pieces cut between words."""
    global _POWERS, _INVERSES
    out = np.empty(len(start), np.uint64)
    lo = 0
    while lo < len(start):
        at = start[lo]
        hi = max(lo + 1, int(np.searchsorted(end, at + BLOCK_BYTES, side="right")))
        n = int(end[hi - 1] - at)
        if n >= len(_POWERS):
            size = max(n + 1, BLOCK_BYTES + 1)
            _POWERS = np.cumprod(np.r_[np.uint64(1), np.full(size, _BASE, np.uint64)])
            _INVERSES = np.cumprod(np.r_[np.uint64(1), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)])
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data[at : at + n].astype(np.uint64) + np.uint64(1)) * _POWERS[:n], out=sums[1:])
        s, e = start[lo:hi] - at, end[lo:hi] - at
        out[lo:hi] = mix((sums[e] - sums[s]) * _INVERSES[s])
        lo = hi
    return out


def window_hashes(hashes: np.ndarray, size: int, added: int = 0) -> np.ndarray:
    """For each position the hash of the `size` words from there on, without `added` words before the last; positions too near the end are left out."""
    n = max(0, len(hashes) - size - added + 1)
    total = np.zeros(n, np.uint64)
    for j in range(size):
        k = j + added if j == size - 1 else j
        total = total * np.uint64(_BASE) + hashes[k : k + n]
    return mix(total)


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's sorted distinct word shingles; a shorter text has its whole word sequence as its only one, a text without words none."""
    every = window_hashes(words.hash, size)
    sets = []
    for lo, hi in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        n = hi - lo
        if n >= size:
            sets.append(np.unique(every[lo : hi - size + 1]))
        else:
            sets.append(window_hashes(words.hash[lo:hi], n) ^ np.uint64(n) if n else every[:0])
    return sets
