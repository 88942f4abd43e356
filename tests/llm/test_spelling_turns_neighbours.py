"""Spelling variants, conversation repair and nearest neighbours against plain Python on small made-up rows."""

import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from landfall.llm.spelling import spelling_variants
from landfall.llm.turn_alignment import repaired_conversations

# ------------------------------------------------------------ spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("box_words", [4096, 8])
def test_spelling_variants_match_brute_force(spark, box_words):
    # Deliberately misspelled words, made up for the test.
    rng = random.Random(3)
    base = ["letter", "better", "bitter", "Straße", "naïveté", "aaaaaa", "z" * 3000]
    words = []
    for word in base:
        words += [word] * rng.randrange(20, 60)
        for _ in range(12):
            i = rng.randrange(len(word))
            words += [rng.choice([word[:i] + word[i + 1 :], word[:i] + "e" + word[i:], word[:i] + "x" + word[i + 1 :]])] * rng.randrange(2, 12)
    rng.shuffle(words)
    texts = [" ".join(words[i::7]) + ", 7" for i in range(7)] + ["", None, "12 _"]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in counts if v != w and one_edit(w, v)] for w in counts}
    lead = {w: min(vs, key=lambda v: (-counts[v], v)) if vs else None for w, vs in near.items()}
    form = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in lead.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    docs = spark.createDataFrame(rows, "doc_id long, text string, word string, n int")
    got = {tuple(r) for r in spelling_variants(docs, box_words).collect()}
    assert got == {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert spelling_variants(docs.limit(0)).count() == 0


# ------------------------------------------------------------ conversations


def cheapest(turns):
    """Search every state after every turn; up to three turns may be inserted anywhere."""
    seen, faults = set(), []
    for turn in turns:
        core = turn[1].strip(" \t\n\x0b\f\r")
        faults.append("blank" if not core else "duplicate" if turn in seen else None if core[-1] in ".!?" else "truncated")
        seen.add(turn)
    names = {"u": "user", "a": "assistant"}

    def inserted(best):
        for _ in range(3):
            for state, (cost, audit, out) in list(best.items()):
                due = "a" if state == "u" else "u"
                best[due] = min(best.get(due, (10**9,)), (cost + 5, audit + "I", (*out, (names[due], ""))))
        return best

    best = inserted({"": (0, "", ())})
    for (role, text), fault in zip(turns, faults, strict=True):
        options = []
        for state, (cost, audit, out) in best.items():
            options.append((state, (cost + 2, audit + "D", out)))
            if fault not in ("blank", "duplicate"):
                due, more = "a" if state == "u" else "u", 5 if fault else 0
                options.append((due, (cost + more + 1, audit + "R", (*out, (names[due], text)))))
                if role[:1] == due or (role[:1] == "s" and not state):
                    options.append((role[:1], (cost + more, audit + "K", (*out, (role, text)))))
        best = inserted({s: min(v for t, v in options if t == s) for s, _ in options})
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns))
    return *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, *min(best[s] for s in ("", "a") if s in best)


@pytest.mark.parametrize("stretch", [16, 3])
def test_repair_matches_search(spark, stretch):
    # Deliberately damaged chat turns, made up for the test.
    rng = random.Random(5)
    rows = []
    for conversation in [None, *range(60)]:
        for turn in range(rng.randrange(1, 9) if conversation != 7 else 90):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None])
            text = rng.choice(["Yes.", "No!", "and", " ", "", None, f"Line {turn}.\n", f"Long {turn} " * 300 + "?"])
            rows.append((conversation, rng.choice([turn, turn, turn + 1, None]), role, text, "clash"))
    groups = {}
    for conversation, turn, role, text, _ in rows:
        groups.setdefault(conversation, []).append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    repair = repaired_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(3), stretch)
    reports = {r["conv_id"]: r for r in repair.report.collect()}
    turns = {}
    for r in sorted(repair.turns.where("edit <> 'delete'").collect(), key=lambda r: (r["place"], r["part"])):
        turns.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert reports.keys() == groups.keys()
    for conversation, given in groups.items():
        given.sort()
        numbers = {t for known, t, *_ in given if known}
        *counts, cost, audit, out = cheapest([t[2:] for t in given])
        r = reports[conversation]
        assert [r[c] for c in ("blank", "duplicate", "truncated", "illegal", "cost", "audit")] == [*counts, cost, audit]
        assert r["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert turns.get(conversation, []) == list(out)


def test_repair_of_nothing(spark):
    none = repaired_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert none.report.count() == none.turns.count() == 0


# ------------------------------------------------------------ neighbours
