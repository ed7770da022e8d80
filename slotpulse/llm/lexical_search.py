"""Ranked lexical search by exact inner products over sparse ball trees.

A document is a sparse vector with the saturated, length-normalised weight of
each term; a query holds a rarity weight for each of its terms. Their inner
product is the score, in whole numbers throughout.

Each task arranges its documents in ball trees. A ball with centroid c and
radius r holds no document with a score above ``q.c + |q| r``, where |q| counts
only terms that occur in the ball. That bound is computed in floating point and
rounded up by more than the possible error. A
query visits the balls by descending bound and stops when the bound falls below
its tenth best score so far; documents in the leaves it reaches are scored
exactly. The tasks' best documents then meet, a handful for each query.

The queries are a bounded set handled in blocks; only the terms that occur in
a block enter the vectors.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotpulse.llm.common import slices, staged, utf8

SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
TERM_BYTES = bytes.maketrans(SEPARATORS + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" " * len(SEPARATORS) + b"abcdefghijklmnopqrstuvwxyz")
BLOCK_BYTES = 1 << 20  # query text handled at once
CHUNK_BYTES = 4 << 20
TREE_DOCS = 8192
TREE_TERMS = 2_000_000  # entries of one tree's vectors, about
LEAF_DOCS = 256
ROUNDING = 1e-9  # far above the relative error of sums of a few million doubles


def terms(text: bytes) -> list[bytes]:
    """The letters-and-digits runs of a text, with A-Z lower-cased; other characters count as letters."""
    return text.translate(TERM_BYTES).split()


def _vectors(vocabulary: dict[bytes, int]):
    """Each text's number of terms, and the occurrences of those in the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", CHUNK_BYTES):
            lengths, held, counts = [], [], []
            for text in batch.column("text"):
                found = terms(text.as_py())
                count = Counter(map(vocabulary.get, found))
                count.pop(None, None)
                lengths.append(len(found))
                held.append(list(count))
                counts.append(list(count.values()))
            columns = [pa.array(lengths, pa.int64()), pa.array(held, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *columns], ["doc", "n", "terms", "counts"])

    return run


class BallTree:
    """Balls over sparse vectors, and each query's highest possible score in every ball.

    ``docs`` has an id for each vector, ``sizes`` its number of entries;
    ``terms`` and ``weights`` hold the entries of all vectors end to end.
    ``queries`` is ``(terms, weights)`` of each query.
    """

    def __init__(self, docs: np.ndarray, sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray, queries: list[tuple[np.ndarray, np.ndarray]], n_terms: int, leaf_docs: int = LEAF_DOCS):
        self.docs, self.sizes, self.terms, self.weights = docs, sizes, terms, weights
        self.n_terms, self.leaf_docs = n_terms, leaf_docs
        self.query_terms = np.concatenate([q[0] for q in queries])
        self.query_weights = np.concatenate([q[1] for q in queries]).astype(np.float64)
        self.query_starts = np.cumsum([0, *(len(q[0]) for q in queries)])[:-1]
        self.bounds: list[np.ndarray] = []
        self.children: list[tuple[int, int] | None] = []
        self.leaves: dict[int, tuple[np.ndarray, ...]] = {}
        self._grow(0, len(docs), 0, len(terms))

    def _grow(self, low: int, high: int, first: int, last: int) -> int:
        """Add the ball of the vectors ``low`` to ``high`` and those inside it; their entries are ``first`` to ``last``."""
        sizes, terms, weights = self.sizes[low:high], self.terms[first:last], self.weights[first:last].astype(np.float64)
        starts = np.cumsum(sizes) - sizes
        norms = np.add.reduceat(weights**2, starts)

        def distances(point: np.ndarray) -> np.ndarray:
            """Squared distance of each vector, rounded up."""
            own = point @ point
            return np.maximum(norms + own - 2 * np.add.reduceat(weights * point[terms], starts), 0) + ROUNDING * (norms + own)

        centroid = np.bincount(terms, weights, self.n_terms) / len(sizes)
        far = distances(centroid)
        at_terms = centroid[self.query_terms]
        products = np.add.reduceat(self.query_weights * at_terms, self.query_starts)
        norms_here = np.sqrt(np.add.reduceat(np.where(at_terms > 0, self.query_weights, 0) ** 2, self.query_starts))
        node = len(self.bounds)
        self.bounds.append((products + norms_here * math.sqrt(far.max())) * (1 + ROUNDING) + 1)
        self.children.append(None)
        if len(sizes) <= self.leaf_docs:
            by_term = np.argsort(terms, kind="stable")
            self.leaves[node] = (self.docs[low:high], terms[by_term], np.repeat(np.arange(len(sizes)), sizes)[by_term], self.weights[first:last][by_term])
            return node

        def from_vector(i: int) -> np.ndarray:
            own = slice(starts[i], starts[i] + sizes[i])
            return distances(np.bincount(terms[own], weights[own], self.n_terms))

        one = from_vector(int(far.argmax()))
        left = one < from_vector(int(one.argmax()))
        if not left.any() or left.all():  # equal vectors
            left = np.arange(len(sizes)) < len(sizes) // 2
        entries = np.repeat(left, sizes)
        for values, chosen, a, b in ((self.docs, left, low, high), (self.sizes, left, low, high), (self.terms, entries, first, last), (self.weights, entries, first, last)):
            values[a:b] = np.concatenate([values[a:b][chosen], values[a:b][~chosen]])
        middle, cut = low + int(left.sum()), first + int(entries.sum())
        self.children[node] = (self._grow(low, middle, first, cut), self._grow(middle, high, cut, last))
        return node

    def search(self, query: int, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], top: int) -> tuple[list[tuple[int, int]], int]:
        """``best`` (pairs of negative score and id, in order) with this tree's documents, and the number of leaves scored."""
        scored, balls = 0, [(-self.bounds[0][query], 0)]
        while balls:
            bound, node = heapq.heappop(balls)
            if len(best) == top and -bound < -best[-1][0]:
                break
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(balls, (-self.bounds[child][query], child))
                continue
            scored += 1
            docs, held, owners, entries = self.leaves[node]
            low, high = np.searchsorted(held, terms), np.searchsorted(held, terms, "right")
            sizes = high - low
            at = np.arange(sizes.sum()) + np.repeat(low - (np.cumsum(sizes) - sizes), sizes)
            scores = np.zeros(len(docs), np.int64)
            np.add.at(scores, owners[at], np.repeat(weights, sizes) * entries[at])
            least = max(1, -best[-1][0]) if len(best) == top else 1
            found = np.flatnonzero(scores >= least)
            found = found[np.lexsort((docs[found], -scores[found]))[:top]]
            best = sorted([*best, *zip((-scores[found]).tolist(), docs[found].tolist())])[:top]
        return best, scored


def _search(queries: list[tuple[np.ndarray, np.ndarray]], n_terms: int, n_docs: int, n_all: int, top: int):
    """Each query's best documents of one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        held, docs, entries = [], 0, 0
        for batch in batches:
            held.append(batch)
            docs += batch.num_rows
            entries += len(batch.column("terms").flatten())
            if docs >= TREE_DOCS or entries >= TREE_TERMS:
                best = merge(held, best)
                held, docs, entries = [], 0, 0
        if held:
            best = merge(held, best)
        rows = [(n, doc, -score) for n, found in enumerate(best) for score, doc in found]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64()))], ["query", "doc_id", "score"])

    def merge(held: list[pa.RecordBatch], best: list[list[tuple[int, int]]]) -> list[list[tuple[int, int]]]:
        table = pa.Table.from_batches(held).combine_chunks()
        doc, n = table.column("doc").to_numpy().copy(), table.column("n").to_numpy()
        lists = table.column("terms").combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        found, counts = lists.flatten().to_numpy().copy(), table.column("counts").combine_chunks().flatten().to_numpy()
        length = np.repeat(25 + 75 * n * n_docs // n_all, sizes)
        tree = BallTree(doc, sizes.astype(np.int64), found, 1_000_000_000 * counts // (1000 * counts + 8 * length), queries, n_terms)
        return [tree.search(i, *query, best[i], top)[0] for i, query in enumerate(queries)]

    return run


def search(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text", top: int = 10) -> DataFrame:
    """``item_column, rank, doc_id, score``: the best ``top`` documents for each row of ``items``.

    Documents with equal scores come by ascending id, and scores of 0 are left
    out. Null text has no terms. Every row of ``items`` is a query of its own,
    also if it repeats an id or has none. Documents without an id count in the
    statistics and are not ranked; rows that repeat an id are ranked each.
    Document ids are integers.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), utf8(text_column).alias("text"))
    asked = items.select(F.col(item_column).alias("item"), utf8(item_text).alias("text"))
    blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    schema = f"{item_column} {items.schema[item_column].dataType.simpleString()}, rank int, doc_id long, score long"
    ranked = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        found = [(row.item, Counter(terms(bytes(row.text)))) for row in rows]
        found = [(item, count) for item, count in found if count]
        vocabulary = {term: n for n, term in enumerate(sorted(set().union(*(count for _, count in found))))}
        vectors = staged(texts.mapInArrow(_vectors(vocabulary), "doc long, n long, terms array<int>, counts array<long>").where("n > 0"), "vectors")
        n_docs, n_all = vectors.agg(F.count("*"), F.sum("n")).first()
        holders = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # bounded by the block's terms
        rarity = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[n] + 1))) for term, n in vocabulary.items() if n in holders}
        queries, asked_by = [], []
        for item, count in found:
            known = sorted((vocabulary[term], times * rarity[term]) for term, times in count.items() if rarity.get(term))
            if known:
                queries.append((np.array([n for n, _ in known], np.int64), np.array([w for _, w in known], np.int64)))
                asked_by.append((len(asked_by), item))
        if not queries:
            continue
        held = vectors.where("doc IS NOT NULL AND size(terms) > 0")
        best = held.mapInArrow(_search(queries, len(vocabulary), n_docs, n_all, top), "query int, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = spark.createDataFrame(asked_by, f"query int, {schema.split(', rank')[0]}")
        ranked = ranked.unionByName(best.join(F.broadcast(names), "query").select(item_column, "rank", "doc_id", "score"))
    return ranked
