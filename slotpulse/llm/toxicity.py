"""Toxicity categories by a chain of linear classifiers over words.

Categories are predicted one after the other. Each logistic model sees a
document's words and the scores of the categories before it. For training,
those earlier scores come from models that have not seen the row (out of fold),
so later models learn how far to trust them. Training uses a bounded sample of
labelled rows; every document is scored by all its words.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotpulse.llm.common import utf8

BUCKETS = 1 << 20  # of hashed words
FOLDS = 3
KEPT_WORDS = 1500  # most telling word buckets of one model
LEAST_TELLING = 12.0  # chi-square of a word and the label, below which chance explains it
PLAIN = bytes.maketrans((string.punctuation + string.ascii_uppercase).encode(), b" " * len(string.punctuation) + string.ascii_lowercase.encode())


def word_buckets(text: bytes) -> np.ndarray:
    """The distinct hashed words of a text, sorted."""
    return np.unique(np.array([zlib.crc32(w) % BUCKETS for w in set(text.translate(PLAIN).split())], np.int32))


class Linear:
    """Logistic regression over word buckets and earlier scores."""

    def __init__(self, rows: np.ndarray, words: np.ndarray, earlier: np.ndarray, y: np.ndarray, steps: int = 200):
        count = np.bincount(words, minlength=BUCKETS).astype(float)
        hits = np.bincount(words, y[rows], BUCKETS)
        expected = count * (y.mean() if len(y) else 0.0)
        telling = np.where(count >= 3, (hits - expected) ** 2 / np.maximum(expected, 1e-9), 0)
        kept = np.argsort(-telling, kind="stable")[:KEPT_WORDS]
        kept = np.sort(kept[telling[kept] >= LEAST_TELLING])
        place = np.full(BUCKETS, -1)
        place[kept] = np.arange(len(kept))
        at = place[words]
        rows, at = rows[at >= 0], at[at >= 0]
        # Full-batch steps with a step length per weight (Adam), and a small L2 penalty.
        weights = np.zeros(len(kept) + earlier.shape[1] + 1)
        speed, size = np.zeros_like(weights), np.zeros_like(weights)
        for step in range(1, steps + 1):
            z = np.bincount(rows, weights[at], len(y)) + earlier @ weights[len(kept) : -1] + weights[-1]
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) / len(y)
            slope = np.concatenate([np.bincount(at, error[rows], len(kept)), error @ earlier, [error.sum()]]) + 1e-5 * weights
            speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
            weights -= 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
        self.words = np.zeros(BUCKETS, np.float32)
        self.words[kept] = weights[: len(kept)]
        self.earlier, self.bias = weights[len(kept) : -1], weights[-1]

    def predict(self, rows: np.ndarray, words: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        z = np.bincount(rows, self.words[words], len(earlier)) + earlier @ self.earlier + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _flat(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(np.arange(len(documents)), [len(d) for d in documents]), np.concatenate([*documents, np.zeros(0, np.int32)])


def fit_chain(documents: list[np.ndarray], labels: np.ndarray) -> list[Linear]:
    """One model for each column of ``labels``, in their order."""
    rows, words = _flat(documents)
    fold = np.array([zlib.crc32(d.tobytes()) % FOLDS for d in documents], np.int64)  # copies share a fold
    earlier, chain = np.zeros((len(documents), 0)), []
    for y in labels.T.astype(float):
        chain.append(Linear(rows, words, earlier, y))
        unseen = np.zeros(len(y))
        for k in range(FOLDS):
            own = fold == k
            inside = own[rows]
            places = np.cumsum(~own) - 1
            model = Linear(places[rows[~inside]], words[~inside], earlier[~own], y[~own])
            unseen[own] = model.predict((np.cumsum(own) - 1)[rows[inside]], words[inside], earlier[own])
        earlier = np.column_stack([earlier, unseen])
    return chain


def train(labelled: DataFrame, categories: list[str], text_column: str = "text", max_rows: int = 10_000) -> list[Linear]:
    """A chain over the 0/1 columns ``categories``, from at most ``max_rows`` rows chosen by a hash of the text.

    Rows with a null label are left out; without any row, every probability is 0.5. Of each sampled row only hashed words are gathered.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pa.array([word_buckets(x.as_py()).tobytes() for x in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([words, batch.column("labels")], ["words", "labels"])

    rows = labelled.dropna(subset=categories).select(utf8(text_column).alias("text"), F.array(*[F.col(c).cast("int") for c in categories]).alias("labels"))
    share = min(1.0, max_rows / max(rows.count(), 1))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)).limit(2 * max_rows)
    sample = chosen.mapInArrow(run, "words binary, labels array<int>").collect()
    return fit_chain([np.frombuffer(bytes(r.words), np.int32) for r in sample], np.array([r.labels for r in sample]).reshape(len(sample), len(categories)))


def predict(docs: DataFrame, chain: list[Linear], categories: list[str], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and the probability of each category. Null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, words = _flat([word_buckets(x.as_py()) for x in batch.column("text")])
            scores = np.zeros((batch.num_rows, 0))
            for model in shared.value:
                scores = np.column_stack([scores, model.predict(rows, words, scores)])
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(s) for s in scores.T)], ["id", *categories])

    source = docs.select(F.col(id_column).cast("long").alias("id"), utf8(text_column).alias("text"))
    return source.mapInArrow(run, "id long, " + ", ".join(f"{c} double" for c in categories)).withColumnRenamed("id", id_column)
