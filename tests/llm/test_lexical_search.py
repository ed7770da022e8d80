"""Ranked lexical search against scores written out term by term. All texts are made up."""

from __future__ import annotations

import math
import random
import re

import numpy as np

from slotpulse.llm import lexical_search

DOCS = "doc_id long, text string, item_id long, rank int, score string"  # with columns that clash with the operator's own names


def _terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def _brute_force(docs, items, top=10):
    held = [(i, _terms(t)) for i, t in docs]
    held = [(i, t) for i, t in held if t]
    n_docs, n_all = len(held), sum(len(t) for _, t in held)
    rows = []
    for item, text in items:
        scores = []
        for doc, words in held:
            m, score = 100 - 75 + 75 * len(words) * n_docs // n_all, 0
            for term in _terms(text):
                df, tf = sum(term in t for _, t in held), words.count(term)
                if tf:
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return rows


def _found(spark, docs, items):
    docs = spark.createDataFrame([(i, t, 1, 2, "x") for i, t in docs], DOCS).repartition(3)
    return sorted(map(tuple, lexical_search.search(docs, spark.createDataFrame(items, "item_id long, text string")).collect()), key=str)


def test_ranks_match_scores_written_out(spark):
    rng = random.Random(4)
    words = ["Ant", "bee", "cat9", "dög", "EEL", "fox", "gnu", "hen", "ibis", "jay"]
    docs = [(i, "".join(rng.choice(words) + rng.choice([" ", "-", "_", "\n", "\x7f"]) for _ in range(rng.choice([0, 1, 5, 40])))) for i in range(150)]
    docs += [(i + 200, text) for i, text in docs[:40]] + [(500, None), (501, "fox " * 3000), (7, "fox gnu"), (None, "fox ibis"), (502, "ÉÉ éé")]
    items = [(1, "fox gnu fox"), (2, "Eel, ibis; jay? dög"), (3, None), (4, "..."), (5, "unknown"), (6, "éé"), (6, "bee"), (None, "ant"), (7, " ".join(words))]
    assert _found(spark, docs, items) == sorted(_brute_force(docs, items), key=str)
    assert _found(spark, [], items) == [] and _found(spark, docs, []) == []


def test_balls_are_pruned_without_loss():
    """Documents of separate topics, of which each query needs one."""
    rng = np.random.default_rng(1)
    topics, each = 20, 60
    rows = [np.sort(rng.choice(np.arange(t * 30, t * 30 + 30), 10, replace=False)) for t in range(topics) for _ in range(each)]
    weights = rng.integers(900, 1000, (len(rows), 10))
    queries = [(np.arange(t * 30, t * 30 + 30), np.full(30, 5)) for t in range(topics)]
    ids = rng.permutation(len(rows))
    tree = lexical_search.BallTree(ids.copy(), np.full(len(rows), 10), np.concatenate(rows), weights.ravel().copy(), queries, 600, leaf_docs=30)
    visited = 0
    for t, (held, weight) in enumerate(queries):
        best, leaves = tree.search(t, held, weight, [], 10)
        visited += leaves
        own = range(t * each, t * each + each)
        assert best == sorted((-5 * int(weights[i].sum()), int(ids[i])) for i in own)[:10]
    assert visited < topics * len(tree.leaves) / 4
