"""Quality rules for documents, run as a short-circuit cascade.

A rule rejects a document by a condition over a few features of its text.
How long each rule takes and how much it rejects is measured on a small
sample; the cascade then asks the rule with the most rejections per second
first, and a document that fails one rule is not measured for the next. The
order changes only the cost, never which documents pass.
"""

from __future__ import annotations

import time
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 8
SAMPLE_ROWS = 2000
WORDS = r"array_remove(split(text, '[\\x20\\x09-\\x0D]+'), '')"

_WINDOW = ", ".join(f"get(hashes, i + {j})" for j in range(WINDOW_WORDS))
_WINDOWS = f"transform(if(size(words) > {WINDOW_WORDS}, sequence(0, size(words) - {WINDOW_WORDS}), array()), i -> xxhash64({_WINDOW}))"
#: Positions of windows that are equal to another one (neighbours once sorted), then the words that these windows cover.
_COVERED = f"""aggregate(sort_array(transform(array(sort_array(transform(windows, (x, i) -> struct(x, i)))), a ->
    transform(filter(sequence(0, size(a) - 1), k -> get(a, k).x <=> get(a, k - 1).x or get(a, k).x <=> get(a, k + 1).x), k -> get(a, k).i))[0]),
    named_struct('n', 0L, 'last', -{WINDOW_WORDS}), (s, p) -> named_struct('n', s.n + least({WINDOW_WORDS}, p - s.last), 'last', p), s -> s.n)"""

#: Features of a document as SQL over its text and its array of words.
FEATURES = {
    "n_words": "cast(size(words) as bigint)",
    "word_chars": "cast(char_length(array_join(words, '')) as bigint)",
    "n_symbols": "cast(regexp_count(text, '[#*$%&|<>]') as bigint)",
    "n_lines": r"cast(size(filter(split(text, '\n'), x -> x rlike '[^\\x20\\x09-\\x0D]')) as bigint)",
    "n_dup_lines": r"""transform(array(filter(split(text, '\n'), x -> x rlike '[^\\x20\\x09-\\x0D]')), x -> cast(size(x) - size(array_distinct(x)) as bigint))[0]""",
    "n_repeat_words": f"""transform(array(transform(words, w -> xxhash64(w))), hashes -> transform(array({_WINDOWS}), windows ->
        if(size(windows) = size(array_distinct(windows)), 0L, {_COVERED}))[0])[0]""",
    "n_stutters": "cast(size(filter(sequence(1, greatest(1, size(words) - 1)), i -> get(words, i) = get(words, i - 1))) as bigint)",
    "n_capitals": "cast(regexp_count(text, '[A-ZÀ-ÖØ-Þ]{2}') as bigint)",
    "n_shouts": "cast(regexp_count(text, '!!') as bigint)",
}


@dataclass(frozen=True)
class Rule:
    """name, and the condition that rejects a document: SQL with {feature} for each feature it needs."""

    name: str
    rejects: str


RULES = (
    Rule("few_words", "{n_words} < 20"),
    Rule("repeated_words", "100 * {n_repeat_words} > 30 * {n_words}"),
    Rule("stutters", "100 * {n_stutters} > 30 * {n_words}"),
    Rule("symbols", "10 * {n_symbols} > {n_words}"),
    Rule("repeated_lines", "100 * {n_dup_lines} > 60 * {n_lines}"),
    Rule("word_length", "{word_chars} < 2 * {n_words} or {word_chars} > 15 * {n_words}"),
    Rule("capitals", "4 * {n_capitals} > {word_chars}"),
    Rule("shouting", "10 * {n_shouts} > {n_words}"),
)


def with_features(docs: DataFrame, names: Iterable[str]) -> DataFrame:
    """docs (with text and words) plus the named features as columns."""
    return docs.select("*", *(F.expr(FEATURES[n]).alias(n) for n in names))


def cascade_order(docs: DataFrame, rules: Iterable[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejected documents per second, measured on the first sample_rows documents.

    Each rule is asked by a query that ends at a limit, which Spark answers
    from as few partitions as hold that many rows; only the answers leave the tasks.
    """
    rules = list(rules)
    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def rejected(rule: Rule) -> int:
        failed = F.expr(f"transform(array({WORDS}), words -> {failed_rule_sql([rule])})[0]").isNotNull()
        return sum(row[0] for row in texts.select(failed).limit(sample_rows).collect())

    gain = {}
    for rule in rules[:1] + rules:  # the first rule is asked twice, as its first answer also pays for opening the files
        began = time.perf_counter()
        gain[rule] = rejected(rule) / (time.perf_counter() - began)
    return sorted(rules, key=gain.get, reverse=True)


def failed_rule_sql(rules: Iterable[Rule], known: Iterable[str] = ()) -> str:
    """SQL over text and words for the first of the rules that rejects a document, else null. Features in `known` are columns already."""
    features = {k: k if k in known else f"({v})" for k, v in FEATURES.items()}
    return "case " + " ".join(f"when {r.rejects.format_map(features)} then '{r.name}'" for r in rules) + " end"


def passing_documents(docs: DataFrame, rules: Iterable[Rule] = RULES) -> DataFrame:
    """The rows of `docs` (text string, any further columns) that no rule rejects. A null text counts as empty."""
    order = cascade_order(docs, rules)
    row = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # The words are bound inside the condition: a filter on a column of words would split the text anew for each use.
    failed = F.expr(f"transform(array({WORDS}), words -> {failed_rule_sql(order)})[0]")
    return row.where(failed.isNull()).select("row.*")


def document_quality(docs: DataFrame, rules: Iterable[Rule] = RULES) -> DataFrame:
    """Word, symbol and repetition counts of each row of `docs` (doc_id, text), and whether it is kept.

    n_repeat_words counts the words inside eight-word windows that occur
    twice or more in the text, n_dup_lines the lines with a word that equal
    an earlier line. base_failed marks texts under 20 words or with over 30 %
    repeated words. A null text counts as empty; repeated rows are judged
    one by one; further columns are not read.
    """
    order = cascade_order(docs, rules)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("words", F.expr(WORDS))
    judged = with_features(texts, counts).withColumn("failed_rule", F.expr(failed_rule_sql(order, counts)))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", *counts, failed.alias("base_failed"), (~failed & F.col("failed_rule").isNull()).alias("kept"))


def quality_report(spark, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return document_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))
