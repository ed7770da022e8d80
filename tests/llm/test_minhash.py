"""One-permutation MinHash near duplicates against brute force. All texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np

from slotpulse.llm import minhash

DOCS = "doc_id long, text string, n long, component long, key string"  # with columns that clash with the operator's own names


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, 7, 8, "x") for i, t in rows], DOCS).repartition(3)


def _set(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 4]) for i in range(max(len(words) - 3, min(len(words), 1))))


def _brute_force(rows) -> dict:
    """Smallest reachable id by comparing every two documents."""
    sets = [(i, _set(text)) for i, text in rows]
    component = {i: i for i, _ in rows}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    for a, x in sets:
        for b, y in sets:
            if a < b and x and y and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((root(a), root(b)))
                component[high] = low
    return {i: (len(s), root(i), root(i) == i) for i, s in sets}


def _found(df) -> dict:
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_components_match_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{n}" for n in range(300)]
    rows = []
    for _ in range(40):
        base = [rng.choice(words) for _ in range(rng.choice([3, 8, 30, 120, 900]))]
        for _ in range(rng.randint(1, 8)):  # copies with more and more edits, which also link in chains
            rows.append((len(rows), " ".join(base)))
            for _ in range(rng.randint(0, max(1, len(base) // 60))):
                base[rng.randrange(len(base))] = rng.choice(words)
    rng.shuffle(rows)
    rows += [(900, None), (901, ""), (902, " \n\t "), (903, "One"), (904, "oNE "), (905, "É one"), (906, "é one"), (907, "a b c d"), (908, "A\tb\x0bc  d")]
    assert _found(minhash.near_duplicates(_docs(spark, rows))) == _brute_force(rows)


def test_many_members_that_only_link_to_one(spark):
    """Versions with separate edits resemble the original, but not each other."""
    rng = random.Random(9)
    base = [f"w{n}" for n in range(400)]
    rows = [(500, " ".join(base))]
    for i in range(60):
        copy = list(base)
        for n in rng.sample(range(0, 400, 8), 10):
            copy[n] = f"x{i}"
        rows.append((i, " ".join(copy)))
    assert _found(minhash.near_duplicates(_docs(spark, rows))) == _brute_force(rows)


def test_large_groups_need_few_comparisons(spark, monkeypatch):
    """Copies of two related texts, many of which differ too much to be linked with any other."""
    compared = []
    confirm = minhash._confirm

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return confirm(pairs, sets, percent)

    monkeypatch.setattr(minhash, "_confirm", counted)
    rng = random.Random(3)
    base = [f"w{n}" for n in range(200)]
    other = [w if n % 40 else f"v{n}" for n, w in enumerate(base)]
    rows = [(300, " ".join(base)), (301, " ".join(other))]
    for i in range(300):
        copy = list(rng.choice([base, other]))
        for n in rng.sample(range(200), rng.randint(2, 12)):
            copy[n] = f"x{rng.randrange(3000)}"
        rows.append((i, " ".join(copy)))
    assert _found(minhash.near_duplicates(_docs(spark, rows))) == _brute_force(rows)
    assert sum(compared) < 5 * len(rows)


def test_repeated_ids_with_texts_of_different_length(spark):
    long, short = " ".join(f"w{n}" for n in range(100)), " ".join(f"v{n}" for n in range(30))
    rows = [(1, long), (1, short), (2, f"{long} x"), (3, f"{short} x")]
    found = minhash.near_duplicates(_docs(spark, rows)).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (1, 1), (2, 1), (3, 1)]


def test_odd_rows(spark):
    rows = [(1, "a b c d e"), (1, "p q r s t"), (2, "p q r s t"), (3, "a b c d e"), (None, "a b c d e"), (None, None), (4, "a b c d e"), (4, "a b c d e")]
    found = sorted(map(tuple, minhash.near_duplicates(_docs(spark, rows)).collect()), key=str)
    want = [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), (None, 2, None, True), (None, 0, None, True), (4, 2, 1, False), (4, 2, 1, False)]
    assert found == sorted(want, key=str)
    assert minhash.near_duplicates(_docs(spark, []).limit(0)).collect() == []


def test_signatures_agree_as_often_as_sets_do():
    rng = np.random.default_rng(2)
    for size in (10, 2000):
        hashes = rng.integers(0, 2**64, size * 11 // 10, np.uint64)
        a, b = np.unique(hashes[:size]), np.unique(hashes[-size:])
        similarity = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        assert abs(np.mean(minhash.signature(a) == minhash.signature(b)) - similarity) < 0.1
