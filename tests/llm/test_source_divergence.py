"""Source divergence against values written out term by term. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from slotpulse.llm import source_divergence

DOCS = "doc_id long, text string, lang string, source string, term string, item string, value long"  # with columns that clash with the operator's own names


def _brute_force(rows, top=200):
    docs = defaultdict(list)
    for text, lang, source in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        docs[lang or "", source or ""].append(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered))
    out = []
    for lang in {lang for lang, _ in docs}:
        groups = {s: Counter(t for d in found for t in d) for (l, s), found in docs.items() if l == lang}
        holders = Counter(t for (l, _), found in docs.items() if l == lang for d in found for t in set(d))
        kept = [t for t, n in holders.items() if n >= 3]

        def frequencies(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        p = {s: frequencies(count) for s, count in groups.items()}
        q = frequencies(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in groups if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (x[0], x[1].encode()))[:limit]
                out += [(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


def _found(spark, rows, **options):
    docs = spark.createDataFrame([(1, *row, "x", "y", 3) for row in rows], DOCS).repartition(3)
    return sorted(map(tuple, source_divergence.divergence(docs, **options).collect()))


def _rows():
    rng = random.Random(6)
    words = ["Ant", "bee", "Çat", "çat", "dog", "EEL", "fox", "gnu", "hen", "ibis", "jay", *(f"x{chr(97 + n)}" for n in range(20))]
    rows = [("".join(rng.choice(words[: 5 + 3 * k]) + rng.choice([" ", "7", "_", "\n", "\x00"]) for _ in range(rng.choice([0, 4, 60]))), rng.choice("ab"), f"s{k}") for k in range(8) for _ in range(9)]
    rows += rows[:5] + [(None, None, None), ("ant ant bee", None, "s1"), ("ant", "", "s2"), ("ant", "", "\U0001f600"), ("ant", "", "￮"), (None, "a", "silent"), ("rare", "c", "s1"), ("", "c", None)]
    return rows


def test_values_match_those_written_out(spark):
    assert _found(spark, _rows()) == _brute_force(_rows())
    assert _found(spark, _rows(), top_terms=2) == _brute_force(_rows(), top=2)


def test_small_blocks_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_SUMS", 50)
    assert _found(spark, _rows()) == _brute_force(_rows())


@pytest.mark.parametrize("rows", [[], [("one two", "a", "s")], [("one", "a", "s"), ("two", "a", "t")]])
def test_hardly_any_rows(spark, rows):
    assert _found(spark, rows) == _brute_force(rows)
