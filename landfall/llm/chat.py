"""Conversations brought into a legal order of turns at least cost, and rendered.

A chat model reads an optional system message, then user and assistant in
turn. Where a conversation breaks that order, a turn can be merged into the
one before, given another role, or preceded by an empty message; dynamic
programming over the last message's role picks the cheapest repair.

A turn's effect is a small table: the least cost from each role before it to
each role after it. Such tables combine in any grouping, so a long
conversation is cut into stretches of turns that tasks treat on their own:
first their tables, then the roles at their borders, then the repair within
each. No task holds a whole conversation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.session import run_folder

ROLES = ("", "system", "user", "assistant")
#: What may follow the start, a system, a user and an assistant message.
NEXT = ((1, 2), (2,), (3,), (2,))
MERGE, RELABEL, NAME, INSERT = 1, 3, 2, 4
#: More for a role that makes a turn the system message.
INSTRUCT = 2
STRETCH_TURNS = 1000
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"

_NEVER = 10**12


def _steps() -> tuple[np.ndarray, dict]:
    """cost[given role, role before, role after] of one turn, and what is done: (action, role of the empty message or 0)."""
    cost, what = np.full((4, 4, 4), _NEVER, np.int64), {}
    for given in range(4):
        for before in range(4):
            for after in (1, 2, 3):
                label = 0 if given == after else (RELABEL if given else NAME) + (INSTRUCT if after == 1 else 0)
                options = [(0, "new", 0)] if after in NEXT[before] else []
                options += [(MERGE, "merge", 0)] if before == after else []
                options += [(INSERT, "new", empty) for empty in NEXT[before] if after in NEXT[empty]]
                if options:
                    least = min(options)
                    cost[given, before, after], what[given, before, after] = label + least[0], least[1:]
    return cost, what


COST, WHAT = _steps()


def _then(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least costs over two stretches, one after the other."""
    return np.minimum((a[:, :, None] + b[None, :, :]).min(axis=1), _NEVER)


def _runs(batches: Iterable[pa.RecordBatch], key: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Rows that are equal in their first `key` columns, from sorted batches."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for k, run in groupby(rows, lambda row: row[:key]):
        yield k, list(run)


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    some: list[tuple] = []
    for row in rows:
        some.append(row)
        if len(some) == size:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in some], schema)
            some = []
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in some], schema)


def _code(role: str | None) -> int:
    role = (role or "").strip().lower()
    return ROLES.index(role) if role in ROLES else 0


def _tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for key, turns in _runs(batches, 2):
            total = COST[_code(turns[0][3])]
            for turn in turns[1:]:
                total = _then(total, COST[_code(turn[3])])
            yield *key, total.reshape(-1).tolist()

    yield from _batches(rows(), pa.schema([("conv_id", pa.int64()), ("stretch", pa.int64()), ("costs", pa.list_(pa.int64()))]))


def _borders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for (conversation,), stretches in _runs(batches, 1):
            tables = [np.array(s[2]).reshape(4, 4) for s in stretches]
            reached = [np.array([0, _NEVER, _NEVER, _NEVER])]
            for table in tables:
                reached.append((reached[-1][:, None] + table).min(axis=0))
            after = int(reached[-1].argmin())
            found = []
            for i in range(len(tables) - 1, -1, -1):
                before = int((reached[i] + tables[i][:, after]).argmin())
                found.append((conversation, stretches[i][1], before, after, i == len(tables) - 1))
                after = before
            yield from found

    yield from _batches(rows(), pa.schema([("conv_id", pa.int64()), ("stretch", pa.int64()), ("before", pa.int32()), ("after", pa.int32()), ("is_last", pa.bool_())]))


def repaired_roles(given: list[int], before: int, after: int) -> list[int]:
    """The roles of some turns at least cost, from the role before them to that of the last."""
    reached = [np.full(4, _NEVER)]
    reached[0][before] = 0
    for role in given:
        reached.append((reached[-1][:, None] + COST[role]).min(axis=0))
    roles = [after]
    for i in range(len(given) - 1, 0, -1):
        roles.append(int((reached[i] + COST[given[i]][:, roles[-1]]).argmin()))
    return roles[::-1]


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for _, turns in _runs(batches, 2):
            *_, before, after, is_last = turns[0]
            given = [_code(t[3]) for t in turns]
            for i, (turn, role, new) in enumerate(zip(turns, given, repaired_roles(given, before, after), strict=True)):
                action, empty = WHAT[role, before, new]
                text = turn[4] or ""
                if action == "merge":
                    piece = "\n" + text
                else:
                    piece = (CLOSE if before else "") + (f"{OPEN}{ROLES[empty]}\n{CLOSE}" if empty else "") + f"{OPEN}{ROLES[new]}\n{text}"
                if is_last and i == len(turns) - 1:
                    piece += CLOSE
                yield turn[0], turn[2], turn[3], ROLES[new], action == "merge", ROLES[empty] or None, piece
                before = new

    yield from _batches(rows(), pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("given_role", pa.string()), ("role", pa.string()), ("merged", pa.bool_()), ("inserted_role", pa.string()), ("rendered", pa.string())]))


def _placed(conversations: DataFrame, stretch_turns: int) -> DataFrame:
    """conv_id, stretch, turn, role, text and place: the rows numbered in their order, with gaps, and cut into stretches by that number.

    Turn numbers may be missing or repeated, and any number of rows may lack
    a conv_id, so only a count of rows bounds a stretch. The numbers are
    written out, because another evaluation could cut elsewhere.
    """
    spark = conversations.sparkSession
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    order = ["conv_id", F.col("turn").asc_nulls_last(), F.lower(F.trim("role")).asc_nulls_last(), "role"]
    # The beginning of the text is enough to deal out the rows and keeps the sampled keys small.
    turns = turns.repartitionByRange(*order, F.substring("text", 1, 50)).sortWithinPartitions(*order, "text")
    folder = run_folder(spark, "chat")
    turns.withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{folder}/turns")
    return spark.read.parquet(f"{folder}/turns").select("conv_id", F.floor(F.col("place") / stretch_turns).alias("stretch"), "turn", "role", "text", "place")


def formatted_turns(conversations: DataFrame, stretch_turns: int = STRETCH_TURNS) -> DataFrame:
    """Each row of `conversations` (conv_id, turn, role, text) with its repaired role and its piece of the rendered chat.

    Pieces in order of turn make up the chat. `merged` marks a turn that
    continues the message before, inserted_role names an empty message put
    before the turn. Turns are ordered by number, those without one last,
    ties by role and text; repeated rows are turns of their own. Roles are
    read without regard to case; null and unknown ones are assigned. A null
    text counts as empty, and rows without a conv_id form one conversation.
    Further columns are not read.
    """
    turns = _placed(conversations, stretch_turns)
    order = ["conv_id", "stretch", "place"]
    sorted_roles = turns.select("conv_id", "stretch", "turn", "role", "place").repartition("conv_id", "stretch").sortWithinPartitions(*order).drop("place")
    tables = sorted_roles.mapInArrow(_tables, "conv_id long, stretch long, costs array<long>")
    borders = tables.repartition("conv_id").sortWithinPartitions("conv_id", "stretch").mapInArrow(_borders, "conv_id long, stretch long, before int, after int, is_last boolean")
    borders = borders.select(F.col("conv_id").alias("c"), F.col("stretch").alias("s"), "before", "after", "is_last")
    joined = turns.join(borders, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("stretch") == F.col("s"))).drop("c", "s")
    joined = joined.repartition("conv_id", "stretch").sortWithinPartitions(*order).drop("place")
    return joined.mapInArrow(_repaired, "conv_id long, turn long, given_role string, role string, merged boolean, inserted_role string, rendered string")


def chat_turns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All conversations in legal order, turn by turn, ready for a chat model."""
    return formatted_turns(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
