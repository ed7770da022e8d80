"""How the vocabulary of each source differs from that of other sources in its language.

Every document becomes an exact sparse vector of term counts. A task sums the
vectors of each group, that is one source in one language, and counts the
documents that hold each term; Spark adds up the tasks' sums. The vocabulary has
no limit, so it is a table: no task and no driver holds all of it. With smoothed
frequencies ``p`` and ``q`` in parts of 1,000,000,000, a term diverges by
``(p - q)^2 / q``, rounded down.

Pairs of groups are evaluated sparsely: a term counts against the value that a
pair has for terms found in neither group, and only where one of them has it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotpulse.llm.common import slices, staged, utf8

SEPARATORS = bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
LETTERS = bytes.maketrans(SEPARATORS + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" " * len(SEPARATORS) + b"abcdefghijklmnopqrstuvwxyz")
SCALE = 1_000_000_000
CHUNK_BYTES = 4 << 20
HELD_TERMS = 400_000  # sums that a task holds before it passes them on
BLOCK_SUMS = 250_000  # sums of one block of terms, about


def _vector_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the count vectors of each group, and the documents behind each sum."""
    counts: dict[tuple, Counter] = defaultdict(Counter)
    holders: dict[tuple, Counter] = defaultdict(Counter)

    def sums() -> Iterator[pa.RecordBatch]:
        for (lang, source), count in counts.items():
            held = holders[lang, source]
            terms = pa.array(list(count), pa.binary()).cast(pa.string())
            columns = [pa.array([v] * len(count), pa.string()) for v in (lang, source)]
            numbers = [pa.array(list(count.values()), pa.int64()), pa.array([held[t] for t in count], pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, terms, *numbers], ["lang", "source", "term", "count", "docs"])
        counts.clear()
        holders.clear()

    for batch in batches:
        for part in slices([batch], "text", CHUNK_BYTES):
            for text, *group in zip(part.column("text"), part.column("lang").to_pylist(), part.column("source").to_pylist()):
                terms = text.as_py().translate(LETTERS).split()
                counts[tuple(group)].update(terms)
                holders[tuple(group)].update(set(terms))
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield from sums()
    yield from sums()


def group_sums(docs: DataFrame, min_docs: int) -> DataFrame:
    """``lang, source, term, count, lang_count`` for each term that occurs in a group and in ``min_docs`` documents of its language."""
    texts = docs.select("lang", "source", utf8("text").alias("text"))
    sums = texts.mapInArrow(_vector_sums, "lang string, source string, term string, count long, docs long")
    sums = staged(sums.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")), "vectors")
    kept = sums.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"), F.sum("docs").alias("held")).where(F.col("held") >= min_docs)
    return staged(sums.join(kept, ["lang", "term"]).select("lang", "source", "term", "count", "lang_count"), "sums")


def _frequency(count: str, total: str, terms: str) -> Column:
    """A smoothed frequency; counts whose product would not fit 64 bits take decimals."""
    large = f"({SCALE}BD * CAST({count} + 1 AS DECIMAL(20, 0))) div CAST({total} + {terms} AS DECIMAL(20, 0))"
    return F.expr(f"1 + CASE WHEN {count} < 9000000000 THEN {SCALE}L * ({count} + 1) div ({total} + {terms}) ELSE {large} END")


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _pair_shares(absent: dict[str, tuple[list[str], np.ndarray]]):
    """What one block of terms adds to each pair of groups, beyond the value of absent terms.

    ``absent`` has the sources of each language and the frequency that each gives an absent term.
    """

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sources, without = absent[key[0].as_py()]
        own_sources = table.column("source").combine_chunks().dictionary_encode()
        places = {name: n for n, name in enumerate(sources)}
        group = np.array([places[name] for name in own_sources.dictionary.to_pylist()])[own_sources.indices.to_numpy()]
        p = table.column("p").to_numpy()
        term = table.column("term").combine_chunks().dictionary_encode().indices.to_numpy()
        base = _divergence(without[:, None], without[None, :])
        total = np.zeros_like(base)
        order = np.argsort(term, kind="stable")
        for low in range(0, len(order), step := max(1, 500_000 // len(sources))):
            rows = order[low : low + step]
            used, row = np.unique(term[rows], return_inverse=True)
            whole = np.isin(term, used)  # a slice can cut a term's groups in two, and each needs all of them
            all_p, found = np.tile(without, (len(used), 1)), np.zeros((len(used), len(sources)), bool)
            at = np.searchsorted(used, term[whole]), group[whole]
            all_p[at], found[at] = p[whole], True
            own, here = p[rows][:, None], group[rows]
            np.add.at(total, here, _divergence(own, all_p[row]) - base[here])
            np.add.at(total.T, here, np.where(found[row], 0, _divergence(all_p[row], own) - base.T[here]))
        a, b = np.nonzero(total)
        names = pa.array(sources, pa.string())
        return pa.table({"lang": pa.array([key[0].as_py()] * len(a), pa.string()), "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "share": pa.array(total[a, b], pa.int64())})

    return run


def divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank`` for the ``text, lang, source`` of ``docs``.

    Part ``pair`` has a row for each other source in the language of a group:
    the divergence of the group from it, summed over all terms that occur in
    ``min_docs`` documents of the language (0 if there are none). Part ``term``
    has the ``top_terms`` terms that the group uses more than its language does.
    Ranks start at 1 in each group and part, by descending value, then by item.
    Null text, language and source count as empty. Repeated rows count again.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    sums = group_sums(docs, min_docs)
    terms = sums.groupBy("lang", "term").agg(F.first("lang_count").alias("lang_count"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_total"))
    groups = docs.select("lang", "source").distinct().join(sums.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
    groups = groups.join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
    groups = staged(groups.withColumn("absent", F.when(F.col("terms") > 0, _frequency("0L", "total", "terms"))), "groups")

    used = sums.join(groups, ["lang", "source"]).select("lang", "source", "term", "lang_count", "terms", "lang_total", _frequency("count", "total", "terms").alias("p"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    common = used.withColumn("q", _frequency("lang_count", "lang_total", "terms")).where("p > q")
    terms = common.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)

    # One row for each group; the result itself has one for each pair of them.
    absent: dict[str, tuple[list[str], list[int]]] = {}
    for row in sorted(groups.where("terms > 0").collect(), key=lambda r: r.source.encode()):
        names, values = absent.setdefault(row.lang, ([], []))
        names.append(row.source)
        values.append(row.absent)
    blocks = sums.count() // BLOCK_SUMS + 1
    block = F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block")
    shares = used.select("lang", "source", "term", "p", block).groupBy("lang", "block")
    shares = shares.applyInArrow(_pair_shares({k: (names, np.array(values)) for k, (names, values) in absent.items()}), "lang string, source string, item string, share long")
    shares = shares.groupBy("lang", "source", "item").agg(F.sum("share").alias("share"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("q"))
    pairs = groups.join(others, "lang").where("source <> item").join(shares, ["lang", "source", "item"], "left")
    value = F.expr("CASE WHEN terms > 0 THEN terms * ((absent - q) * (absent - q) div q) ELSE 0 END + coalesce(share, 0)").alias("value")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", value).withColumn("rank", F.row_number().over(order))
    return pairs.unionByName(terms)
