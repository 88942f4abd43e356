"""Tokens per section of a document, from one encoding of the whole text.

Encoding sections one by one would count other tokens than training sees,
since tokens form across their borders. The whole text is encoded instead,
each token's place follows from its bytes, and the places are joined to the
sections as intervals. A token that reaches over a border belongs to one
section, by a named rule.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.tokens import default_vocabulary, read_vocabulary, shared_encoder
from landfall.llm.words import text_blocks, text_buffer

RULES = ("first", "most", "last")


def tokens_per_section(token_ends: np.ndarray, starts: np.ndarray, rule: str = "most") -> np.ndarray:
    """How many of the tokens that end at `token_ends` (from 0 without gaps) belong to each section.

    Sections lie side by side, begin at `starts`, the first at 0, and none is
    empty. A token belongs to the section of its first byte, of its last
    one, or to the one that has most of it, the earlier one if two have the
    same.
    """
    begins = np.r_[0, token_ends[:-1]][: len(token_ends)]
    first = np.searchsorted(starts, begins, side="right") - 1
    last = np.searchsorted(starts, token_ends - 1, side="right") - 1
    own = last if rule == "last" else first
    if rule == "most":
        own = own.copy()
        for i in np.flatnonzero(first != last).tolist():
            borders = np.r_[begins[i], starts[first[i] + 1 : last[i] + 1], token_ends[i]]
            own[i] = first[i] + int(np.diff(borders).argmax())
    return np.bincount(own, minlength=len(starts))


def _counted(batches: Iterable[pa.RecordBatch], path: str, vocabulary, separator: bytes, rule: str) -> Iterator[pa.RecordBatch]:
    encoder = shared_encoder(path, vocabulary)
    for block in text_blocks(batches, "text"):
        tokens = encoder.encode(block.column("text"))
        data, offsets = text_buffer(block.column("text"))
        ends = np.r_[0, np.cumsum(encoder.sizes[tokens.ids])]
        at, parts = [], []
        for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
            lines = data[a:b].tobytes().split(separator)
            starts = np.cumsum([0, *(len(x) + len(separator) for x in lines[:-1])])
            if not lines[-1]:  # nothing follows the last separator
                starts = starts[:-1]
            if not len(starts):
                continue
            characters = np.r_[0, np.cumsum((data[a:b] & 0xC0) != 0x80)][np.r_[starts, b - a]]
            n = tokens_per_section(ends[tokens.first[i] + 1 : tokens.first[i + 1] + 1] - a, starts, rule)
            parts.append(np.stack([np.arange(len(starts)), characters[:-1], characters[1:], n]))
            at.append(np.full(len(starts), i))
        rows = np.concatenate([*parts, np.zeros((4, 0), np.int64)], axis=1)
        own = np.concatenate([*at, np.zeros(0, np.int64)])
        yield pa.RecordBatch.from_arrays([block.column("doc_id").take(pa.array(own)), *map(pa.array, rows)], ["doc_id", "section", "start", "end", "n_tokens"])


def section_tokens(docs: DataFrame, tokenizer: str, separator: str = "\n", rule: str = "most") -> DataFrame:
    """section, start, end and n_tokens for each section of each row of `docs` (doc_id long, text).

    A section reaches up to and including the next `separator`; start and
    end are characters. The counts of a text add up to its number of tokens.
    Null and empty texts have no sections; repeated rows are counted one by
    one; further columns are not read.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text <> ''")
    return docs.mapInArrow(lambda batches: _counted(batches, tokenizer, vocabulary, separator.encode(), rule), "doc_id long, section long, start long, end long, n_tokens long")


def line_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many tokens each line of every document has."""
    return section_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_vocabulary())
