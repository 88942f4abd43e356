"""Faults in the structure of conversations, and the cheapest edits that mend them.

A sound conversation alternates between user and assistant, ends with an
assistant, and may open with one system message. Turns can be kept, given
another role, deleted, or joined by an inserted empty one, each at a price.
The turns are aligned with the alternating roles of every length that could
still be cheapest (Wagner and Fischer's edit distance, with Ukkonen's bands
set by the cheapest alignment so far), and the edits traced back are compared.

Long conversations are cut into stretches of a few turns. A stretch is aligned
from every role it may follow to every role it may end with, and the stretches
of a conversation are then joined at least cost. Texts are never gathered by
conversation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.session import run_folder

RENAME, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
STRETCH_TURNS = 16
SPACE = " \t\n\x0b\f\r"

#: What stands before a turn: nothing, the system message, a user, an assistant.
STATES = "-sua"
NEVER = 10**9
ROLES = {"u": "user", "a": "assistant"}

# ------------------------------------------------------------ alignment


def _targets(before: str, n: int) -> Iterator[tuple[str, str]]:
    """(roles, state after them) of every legal continuation of up to n roles."""
    first = "a" if before == "u" else "u"
    turns = (first + ("u" if first == "a" else "a")) * (n // 2 + 1)
    yield "", before
    for length in range(1, n + 1):
        yield turns[:length], turns[length - 1]
        if before == "-":
            roles = "s" + turns[: length - 1]
            yield roles, roles[-1]


def _shift(n: int) -> int:
    """The least price of n more deletions than insertions."""
    return DELETE * n if n > 0 else -INSERT * n


def _aligned(turns: tuple[str, ...], roles: str, limit: int) -> tuple[int, str] | None:
    """The least price and, among equal ones, the first edits in ASCII order that turn `turns` into `roles`, unless it exceeds `limit`.

    A turn is its role's initial and its state: whole, unfinished (.) or to
    be deleted (x). Nothing is inserted after the last turn: what follows a
    stretch belongs to the next one.
    """
    n, m = len(turns), len(roles)
    cost: dict[tuple[int, int], int] = {(n, m): 0}
    moves: dict[tuple[int, int], str] = {}
    for i in range(n - 1, -1, -1):
        initial, fault = turns[i][0], turns[i][1:]
        for j in range(m, -1, -1):
            if _shift(i - j) + _shift((n - i) - (m - j)) > limit:
                continue
            options = [(DELETE + cost.get((i + 1, j), NEVER), "D")]
            if j < m:
                if roles[j] != "s":
                    options.append((INSERT + cost.get((i, j + 1), NEVER), "I"))
                if fault != "x":
                    left = cost.get((i + 1, j + 1), NEVER) + (UNFINISHED if fault == "." else 0)
                    if initial == roles[j]:
                        options.append((left, "K"))
                    if roles[j] != "s":
                        options.append((RENAME + left, "R"))
            cost[i, j], moves[i, j] = min(options)
    total = cost.get((0, 0), NEVER)
    if total > limit:
        return None
    i, j, edits = 0, 0, []
    while i < n:
        edit = moves[i, j]
        edits.append(edit)
        i, j = i + (edit != "I"), j + (edit != "D")
    return total, "".join(edits)


@lru_cache(maxsize=50_000)
def stretch_edits(turns: tuple[str, ...]) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """For each state before and after some turns the least price and its edits."""
    costs, edits = [NEVER] * 16, [""] * 16
    for b, before in enumerate(STATES):
        # Each turn can call for one inserted before it. Lengths near the given one come first: they set tight limits.
        for roles, after in sorted(_targets(before, 2 * len(turns)), key=lambda t: abs(len(t[0]) - len(turns))):
            at = 4 * b + STATES.index(after)
            limit = min(costs[at], DELETE * len(turns) + INSERT * len(roles))
            if _shift(len(turns) - len(roles)) > limit:
                continue
            found = _aligned(turns, roles, limit)
            if found and found < (costs[at], edits[at] if costs[at] < NEVER else "~"):
                costs[at], edits[at] = found
    return tuple(costs), tuple(edits)


def joined_edits(stretches: list[tuple[tuple[int, ...], tuple[str, ...]]]) -> tuple[int, list[tuple[str, str]], str]:
    """The least price over the stretches of a conversation, (state before, edits) for each of them, and what is inserted at the end.

    Edits of one stretch never begin with one another, so that comparing
    those of the first stretch that differs orders the whole.
    """
    ends = {"-": (0, ""), "s": (2 * INSERT, "II"), "u": (INSERT, "I"), "a": (0, "")}
    left = [ends[s][0] for s in STATES] if stretches else [0] * 4
    choices = []
    for costs, edits in reversed(stretches):
        best = [min((costs[4 * b + a] + left[a], edits[4 * b + a], a) for a in range(4)) for b in range(4)]
        left = [x[0] for x in best]
        choices.append(best)
    state, path = 0, []
    for best in reversed(choices):
        path.append((STATES[state], best[state][1]))
        state = best[state][2]
    return left[0], path, ends[STATES[state]][1]


# ------------------------------------------------------------ Spark steps


_STRETCH = pa.schema([
    ("conv_id", pa.int64()), ("stretch", pa.int64()), ("costs", pa.list_(pa.int64())), ("edits", pa.list_(pa.string())), ("first", pa.string()), ("last", pa.string()),
    ("illegal", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), ("turns", pa.int64()),
])
_REPORT = pa.schema([
    ("conv_id", pa.int64()), ("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()),
    ("audit", pa.string()), ("stretches", pa.list_(pa.struct([("stretch", pa.int64()), ("before", pa.string()), ("edits", pa.string())]))),
])
_TURNS = pa.schema([
    ("conv_id", pa.int64()), ("place", pa.int64()), ("part", pa.int32()), ("turn", pa.int64()), ("given_role", pa.string()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string()),
])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _written(rows: Iterable[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    some: list[tuple] = []
    for row in rows:
        some.append(row)
        if len(some) == size:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in some], schema)
            some = []
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in some], schema)


def _unlawful(before: str | None, after: str) -> bool:
    return before is not None and before + after not in ("su", "ua", "au")


def _tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each stretch from its turns in order (conv_id, stretch, turn, initial, fault)."""

    def rows() -> Iterator[tuple]:
        for key, group in groupby(_rows(batches), lambda r: r[:2]):
            turns = list(group)
            initials, faults = [t[3] for t in turns], [t[4] for t in turns]
            marks = {"blank": "x", "duplicate": "x", "truncated": "."}
            costs, edits = stretch_edits(tuple((i if i in "sua" and i else "?") + marks.get(f, "") for i, f in zip(initials, faults, strict=True)))
            numbers = [t[2] for t in turns if t[2] is not None]
            illegal = sum(map(_unlawful, initials, initials[1:]))
            counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
            yield *key, costs, edits, initials[0], initials[-1], illegal, *counts, min(numbers, default=None), max(numbers, default=None), len(set(numbers))

    return _written(rows(), _STRETCH)


def _reports(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation from its stretches in order."""

    def rows() -> Iterator[tuple]:
        for (conversation,), group in groupby(_rows(batches), lambda r: r[:1]):
            ids, tables, low, high, distinct, last = [], [], None, None, 0, None
            counts = [0, 0, 0, 0]
            for _, stretch, costs, edits, first, final, illegal, blank, duplicate, truncated, least, most, turns in group:
                ids.append(stretch)
                tables.append((costs, edits))
                counts = [a + b for a, b in zip(counts, (blank, duplicate, truncated, illegal + _unlawful(last, first)), strict=True)]
                last = final
                if turns:
                    # Turns are in order: two stretches share one number at most.
                    distinct += turns - (least == high)
                    low, high = least if low is None else low, most
            cost, path, end = joined_edits(tables)
            path[-1] = (path[-1][0], path[-1][1] + end)
            gaps = high - low + 1 - distinct if distinct else 0
            stretches = [{"stretch": s, "before": b, "edits": e} for s, (b, e) in zip(ids, path, strict=True)]
            yield conversation, gaps, *counts, cost, "".join(e for _, e in path), stretches

    return _written(rows(), _REPORT, 100)


def _edited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out the edits of each stretch on its turns in order (conv_id, stretch, place, turn, role, text, before, edits)."""

    def rows() -> Iterator[tuple]:
        for _, group in groupby(_rows(batches), lambda r: r[:2]):
            part, turn = 0, next(group)
            state, edits = turn[6:]
            for edit in edits:
                conversation, _, place, number, given, text, *_ = turn or spent
                due = "a" if state == "u" else "u"
                part += 1
                if edit == "I":
                    yield conversation, place, part, None, None, ROLES[due], "", "insert"
                    state = due
                    continue
                if edit == "D":
                    yield conversation, place, part, number, given, None, text, "delete"
                elif edit == "R":
                    yield conversation, place, part, number, given, ROLES[due], text, "rename"
                    state = due
                else:
                    yield conversation, place, part, number, given, given, text, "keep"
                    state = given[0]
                spent, turn = turn, next(group, None)
                part = part if turn is None else 0

    return _written(rows(), _TURNS)


@dataclass(frozen=True)
class Repair:
    """report: one row for each conversation; turns: every edit, in order of place and part."""

    report: DataFrame
    turns: DataFrame


def _schema(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.int32(): "int", pa.string(): "string", pa.list_(pa.int64()): "array<long>", pa.list_(pa.string()): "array<string>"}
    return ", ".join(f"{f.name} {names.get(f.type, 'array<struct<stretch:long,before:string,edits:string>>')}" for f in schema)


def _fault(text: Column, is_first: Column) -> Column:
    core = F.rtrim(text, F.lit(SPACE))
    return F.when(core == "", "blank").when(~is_first, "duplicate").when(~F.substring(core, -1, 1).isin(".", "!", "?"), "truncated")


def repaired_conversations(conversations: DataFrame, stretch_turns: int = STRETCH_TURNS) -> Repair:
    """Report the faults of each conversation in `conversations` (conv_id, turn, role, text) and mend them at least cost.

    A turn without text but white space is blank, one whose role and text
    occurred before in its conversation a duplicate, one that does not end
    with . ! or ? truncated; the first of these counts. Blank and duplicate
    turns are deleted. `gaps` counts missing turn numbers, `illegal`
    neighbours in an order that no sound conversation has. `audit` has an
    initial for each edit: Keep, Rename, Delete, Insert; of equally cheap ones
    the first in ASCII order.

    Turns are ordered by number, those without one first, equal ones by role
    and text. A null role or text is read as one space. Roles are told apart
    by their initials; a role other than system, user and assistant can only
    be renamed or deleted. Rows without a conv_id form one conversation.
    Further columns are not read. Conversations without rows have no report.
    """
    spark = conversations.sparkSession
    folder = run_folder(spark, "turns")
    space = F.lit(" ")
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    order = ["conv_id", "turn", "role"]
    rows = rows.repartitionByRange(*order, F.substring("text", 1, 50)).sortWithinPartitions(*order, "text")
    # The places are written out, because another evaluation could number the rows anew.
    rows.withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed").withColumn("stretch", F.floor(F.col("place") / stretch_turns))

    same = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    firsts = placed.groupBy("conv_id", same.alias("same")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    marked = placed.join(firsts, "place", "left").select("conv_id", "stretch", "place", "turn", F.substring("role", 1, 1).alias("initial"), _fault(F.col("text"), F.col("is_first").isNotNull()).alias("fault"))
    marked = marked.repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "stretch", "place").drop("place")
    tables = marked.mapInArrow(_tables, _schema(_STRETCH))
    reports = tables.repartition("conv_id").sortWithinPartitions("conv_id", "stretch").mapInArrow(_reports, _schema(_REPORT))
    reports.write.parquet(f"{folder}/reports")
    reports = spark.read.parquet(f"{folder}/reports")

    pieces = reports.select(F.col("conv_id").alias("c"), F.explode("stretches").alias("s")).select("c", F.col("s.stretch").alias("at"), "s.before", "s.edits")
    joined = placed.join(pieces, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("stretch") == F.col("at")))
    joined = joined.select("conv_id", "stretch", "place", "turn", "role", "text", "before", "edits").repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "stretch", "place")
    return Repair(reports.drop("stretches"), joined.mapInArrow(_edited, _schema(_TURNS)))
