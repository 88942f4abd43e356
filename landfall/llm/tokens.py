"""Byte-level BPE token ids of many texts, each distinct word of a block encoded once.

The vocabulary comes from a tokenizer file of the `tokenizers` library. Its
split never joins two words: a space goes with the word that follows it, and
other white space stands alone. So a block of texts is cut into such pieces,
its distinct pieces are encoded in one call, and the ids are put back in
place. Texts with white space or separators outside the usual six characters
are rare and are encoded one by one, as are texts that hold one of the file's
added tokens, such as <|endoftext|>: the library gives these their own ids.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import tiktoken
from pyspark import Broadcast

from landfall.llm.words import _SPACE, _hashes, text_buffer

#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ODD_SPACE = tuple(map(chr, (0x1C, 0x1D, 0x1E, 0x1F, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200C), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
_ODD_BYTES = np.zeros(256, bool)
_ODD_BYTES[[0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3]] = True


@dataclass(frozen=True)
class Vocabulary:
    """Ids of the tokens that merges build, by their bytes, and of the added ones, which a text is cut at first."""

    merged: dict[bytes, int]
    added: dict[str, int]


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a byte-level BPE tokenizer file, from any file system that Arrow reads."""
    files, name = pa.fs.FileSystem.from_uri(path) if "://" in path else (pa.fs.LocalFileSystem(), path)
    with files.open_input_stream(name) as stream:
        file = json.loads(stream.read())
    model, added = file["model"], file.get("added_tokens", [])
    if any(t[rule] for t in added for rule in ("single_word", "lstrip", "rstrip")):
        raise ValueError(f"added tokens in {path} that depend on what surrounds them are not supported")
    # The file writes each byte as a character: printable ones as themselves, the others from U+0100 on.
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    if any(model["vocab"]["".join(m)] != 256 + i for i, m in enumerate(merges)):
        raise ValueError(f"the ids in {path} do not follow the order of its merges")
    merged = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if i < 256 + len(merges)}
    return Vocabulary(merged, {t["content"]: t["id"] for t in added})


@dataclass
class Tokens:
    """ids of all texts in a row; first: the number of ids before each text (one entry more at the end)."""

    ids: np.ndarray
    first: np.ndarray


class Encoder:
    """Encodes blocks of texts with the vocabulary of a tokenizer file; `sizes` holds each token's number of bytes."""

    def __init__(self, vocabulary: Vocabulary):
        self.model = tiktoken.Encoding("landfall", pat_str=SPLIT, mergeable_ranks=vocabulary.merged, special_tokens=vocabulary.added)
        self.added = list(vocabulary.added)
        tokens = vocabulary.merged | {t.encode(): i for t, i in vocabulary.added.items()}
        self.sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        self.sizes[list(tokens.values())] = [len(t) for t in tokens]

    def encode_piece(self, text: str) -> np.ndarray:
        """Ids of a text without regard to added tokens."""
        return np.array(self.model.encode_ordinary(text), np.uint32)

    def encode(self, texts: pa.Array) -> Tokens:
        """The token ids of an array of texts without nulls; nothing is put before or after a text."""
        data, offsets = text_buffer(texts)
        if not len(data):
            return Tokens(np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64))
        start = _pieces(data, offsets)
        end = np.r_[start[1:], len(data)]
        _, at, which = np.unique(_hashes(data, start, end), return_index=True, return_inverse=True)
        ids, begins, sizes = self._distinct(data, start[at], end[at])
        n = sizes[which]
        ends = np.cumsum(n)
        flat = ids[np.arange(ends[-1]) + np.repeat(begins[which] - (ends - n), n)]
        return self._with_odd(texts, data, offsets, Tokens(flat, np.r_[0, ends][np.searchsorted(start, offsets)]))

    def _distinct(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces' ids in a row, where each piece's begin, and how many it has.

        Words stand in one text, a line feed before those without a space of
        their own; the tokens' sizes tell where a word ends. White space is
        encoded by itself.
        """
        word = ~_SPACE[data[end - 1]]
        bare = data[start] != 32
        sizes = np.where(word, end - start + bare, 0)
        stops = np.cumsum(sizes)
        source = np.arange(stops[-1]) + np.repeat(start - bare - (stops - sizes), sizes)
        joined = data[np.maximum(source, 0)]
        joined[(stops - sizes)[word & bare]] = 10
        ids = self.encode_piece(joined.tobytes().decode())
        done = np.r_[0, np.cumsum(self.sizes[ids])]
        begins = np.searchsorted(done, stops - sizes + (word & bare))
        counts = np.searchsorted(done, stops) - begins
        parts, total = [ids], len(ids)
        for i in np.flatnonzero(~word).tolist():
            parts.append(self.encode_piece(data[start[i] : end[i]].tobytes().decode()))
            begins[i], counts[i] = total, len(parts[-1])
            total += len(parts[-1])
        return np.concatenate(parts), begins, counts

    def _with_odd(self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray, tokens: Tokens) -> Tokens:
        """The tokens, with those of texts that hold unusual white space or added tokens taken from the whole text."""
        marks = np.r_[0, np.cumsum(_ODD_BYTES[data])]
        unusual = marks[offsets[1:]] > marks[offsets[:-1]]
        for token in self.added:
            unusual |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        odd: dict[int, np.ndarray] = {}
        for i in np.flatnonzero(unusual).tolist():
            text = texts[i].as_py()
            if any(c in text for c in (*_ODD_SPACE, *self.added)):
                odd[i] = np.array(self.model.encode(text, allowed_special="all"), np.uint32)
        if not odd:
            return tokens
        parts = [odd.get(i, tokens.ids[tokens.first[i] : tokens.first[i + 1]]) for i in range(len(texts))]
        return Tokens(np.concatenate(parts), np.cumsum([0, *map(len, parts)]))


def _pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces start: at a word or the one space that goes with it, and where other white space begins."""
    space = _SPACE[data]
    before, after = np.r_[True, space[:-1]], np.r_[space[1:], True]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    before[begins], after[offsets[1:][offsets[1:] > offsets[:-1]] - 1] = False, True
    cut = space & (~before | ~after)
    word = ~space & before
    word[1:] &= data[:-1] != 32
    cut |= word
    cut[begins] = True
    return np.flatnonzero(cut)


_BUILT: dict[str, Encoder] = {}


def shared_encoder(path: str, vocabulary: Broadcast) -> Encoder:
    """The encoder of a file's broadcast vocabulary, built once in a Python worker."""
    if path not in _BUILT:
        _BUILT.clear()
        _BUILT[path] = Encoder(vocabulary.value)
    return _BUILT[path]


def default_vocabulary() -> str:
    """The 50,257-token byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
