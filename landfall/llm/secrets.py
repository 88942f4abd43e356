"""Credentials in documents: known forms by pattern, others by the entropy of their characters.

Known forms are assignments to names such as `password`, access key ids and
long hexadecimal strings. Any other unbroken string of key characters is a
candidate: a window slides over it, the Shannon entropy of the window
follows from the counts of the one character that leaves and the one that
enters, and the string is a secret when its best window reaches the limit of
its character class. Identifiers on the allow list never count.

All positions are in characters (code points), ends exclusive.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Runs cannot be extended, so a least length in the pattern finds the same spans as a later check would.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
#: Letters only, as in random keys but also in names like `getDocumentBuilder`; the changes of case tell them apart.
MIXED_CASE = "[A-Za-z_=/+-]+"
#: Character classes, most special first: pattern of the whole string and least entropy in bits of its best window.
CLASSES = (
    ("[0-9]+|[a-z_=/+-]+|[A-Z_=/+-]+", 99.0),
    (MIXED_CASE, 3.6),
    ("[0-9a-f-]+|[0-9A-F-]+", 3.2),
    ("[0-9a-z_-]+|[0-9A-Z_-]+", 3.6),
    (".*", 3.8),
)
#: Strings that look random but are no secrets: UUIDs, paths, and stand-ins used in documentation.
ALLOWED = (
    "(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    "/?([a-z0-9_-]+/){2,}[A-Za-z0-9_-]*",
    "(?i).*(example|sample|placeholder|xxxx|0123456789|123456789).*",
)


def _text(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _spans(found: str, pattern: str, kind: int, keep: str) -> str:
    """SQL for the spans of all matches, taken from the lengths of the matches and of the text between them."""
    gaps = f"split(text, {_text(pattern)}, -1)"
    step = f"""(s, i) -> named_struct('at', s.at + char_length(get(gaps, i)) + char_length(get({found}, i)), 'spans',
        if({keep}, s.spans || array(named_struct('start', s.at + char_length(get(gaps, i)), 'kind', {kind},
            'end', s.at + char_length(get(gaps, i)) + char_length(get({found}, i)))), s.spans))"""
    none = "cast(array() as array<struct<start: int, kind: int, end: int>>)"
    return f"""if(size({found}) = 0, {none}, transform(array({gaps}), gaps ->
        aggregate(sequence(0, size({found}) - 1), named_struct('at', 0, 'spans', {none}), {step}, s -> s.spans))[0])"""


def _gain(count: str) -> str:
    """How much c * log2(c) grows when a count reaches c."""
    return f"({count} * log2({count}) - greatest({count} - 1, 0) * log2(greatest({count} - 1, 1)))"


def best_window_entropy(string: str, window: int = WINDOW) -> str:
    """SQL for the highest Shannon entropy, in bits, of any window of a string's characters."""
    leaves = f"(1 + size(slice(c, i - {window} + 1, {window - 1})) - size(array_remove(slice(c, i - {window} + 1, {window - 1}), get(c, i - {window} - 1))))"
    there = f"slice(c, greatest(i - {window} + 1, 1), least({window}, i) - 1)"
    enters = f"(1 + size({there}) - size(array_remove({there}, get(c, i - 1))))"
    # sum: of c * log2(c) over the counts c of the characters in the window that ends at i
    total = f"s.sum + {_gain(enters)} - if(i > {window}, {_gain(leaves)}, 0D)"
    return f"""transform(array(split({string}, '')), c -> aggregate(sequence(1, size(c)), named_struct('sum', 0D, 'least', 1e9D),
        (s, i) -> transform(array({total}), t -> named_struct('sum', t, 'least', if(i >= least({window}, size(c)), least(s.least, t), s.least)))[0],
        s -> log2(least({window}, size(c))) - s.least / least({window}, size(c))))[0]"""


def _random_case(string: str) -> str:
    """SQL: whether the case changes at a quarter of a string's characters or more, and no more than half of them are in lower-case runs as words have."""
    changes = f"size(regexp_extract_all({string}, '(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]', 0))"
    return f"(4 * {changes} >= char_length({string}) - 1 and 2 * char_length(regexp_replace({string}, '[a-z]{{3,}}', '')) >= char_length({string}))"


def _suspicious(allowed: Iterable[str]) -> str:
    """SQL: whether string x is random enough for its character class and not on the allow list."""
    limit = "case " + " ".join(f"when x rlike {_text(f'^({p})$')} then {least}D" for p, least in CLASSES) + " end"
    allow = "".join(f" and not x rlike {_text(f'^({p})$')}" for p in allowed)
    return f"({limit} < 99D{allow} and (not x rlike {_text(f'^({MIXED_CASE})$')} or {_random_case('x')}) and {best_window_entropy('x')} >= {limit})"


def secret_spans(text: Column, docs: DataFrame, allowed: Iterable[str] = ALLOWED) -> DataFrame:
    """docs plus `text` (never null) and `spans`, the secrets in it: array of (start, kind, end) by start, kind a position in KINDS.

    Patterns are matched from the left without overlap within a kind. A
    high-entropy string that overlaps a pattern's span is not listed again.
    """
    found = docs.withColumn("text", F.coalesce(text.cast("string"), F.lit("")))
    found = found.withColumns({f"found_{k}": F.expr(f"regexp_extract_all(text, {_text(p)}, 0)") for k, p in zip(KINDS, (ASSIGN, ACCESS, HEX, CANDIDATE), strict=True)})
    spans = [
        f"transform(array(if(size(found_assign) = 0, array(), regexp_extract_all(text, {_text(ASSIGN)}, 2))), v -> {_spans('found_assign', ASSIGN, 0, 'char_length(get(v, i)) >= 8')})[0]",
        _spans("found_access", ACCESS, 1, "true"),
        _spans("found_hex", HEX, 2, "true"),
    ]
    found = found.withColumn("known", F.expr(f"concat({', '.join(spans)})"))
    found = found.withColumn("random", F.expr(f"transform(found_entropy, x -> {_suspicious(allowed)})"))
    more = _spans("found_entropy", CANDIDATE, 3, "get(random, i)")
    more = f"if(exists(random, x -> x), filter({more}, x -> not exists(known, k -> k.start < x.end and x.start < k.end)), array())"
    return found.withColumn("spans", F.expr(f"sort_array(concat(known, {more}))")).drop(*(f"found_{k}" for k in KINDS), "known", "random")


def _listed(condition: str) -> Column:
    kinds = "array(" + ", ".join(f"'{k}'" for k in KINDS) + ")"
    return F.expr(f"array_join(transform(filter(spans, x -> {condition}), x -> concat_ws(':', get({kinds}, x.kind), x.start, x.end)), ',')")


def document_secrets(docs: DataFrame) -> DataFrame:
    """For each row of `docs` (doc_id, text) its number of secrets by known form, a digest of these and the list of all spans.

    Spans are written kind:start:end and joined by commas in order of start.
    A null text counts as empty; further columns are not read.
    """
    found = secret_spans(F.col("text"), docs.select("doc_id", "text"))
    counts = [F.expr(f"cast(size(filter(spans, x -> x.kind = {i})) as bigint)").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts[:3], F.sha2(_listed("x.kind < 3"), 256).alias("base_sha256"), _listed("true").alias("spans"), counts[3])


def redacted_documents(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The rows of `docs` with `mark` in place of every secret in text; the other columns stay, n_chars follows the text.

    Overlapping spans are replaced once. A text without secrets, or null, stays as it is.
    """
    found = secret_spans(F.col("docs.text"), docs.select(F.struct("*").alias("docs")))
    clean = f"""aggregate(spans, named_struct('at', 0, 'parts', cast(array() as array<string>)), (s, x) -> named_struct('at', greatest(s.at, x.end), 'parts',
        case when x.start < s.at then s.parts else s.parts || array(substring(text, s.at + 1, x.start - s.at), {_text(mark)}) end),
        s -> array_join(s.parts, '') || substring(text, s.at + 1))"""
    found = found.withColumn("clean", F.expr(f"if(size(spans) = 0, docs.text, {clean})"))
    new = {"text": F.col("clean"), "n_chars": F.when(F.expr("size(spans) = 0"), F.col("docs.n_chars")).otherwise(F.char_length("clean").cast("long")) if "n_chars" in docs.columns else None}
    return found.select(*(F.coalesce(new[c]).alias(c) if c in new else F.col(f"docs.`{c}`") for c in docs.columns))


def secret_report(spark, sf_dir: str) -> DataFrame:
    """The secrets found in every document."""
    return document_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
