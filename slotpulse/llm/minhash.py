"""Near-duplicate documents by one-permutation MinHash, confirmed on full shingle sets.

1. One hash of each shingle serves all ``BINS`` bins of a signature: its top
   bits name the bin, and a bin keeps its smallest hash. An empty bin borrows
   from the first filled one in an order of its own (optimal densification),
   so that every bin agrees with a probability equal to the similarity.
2. ``ROWS`` neighbouring bins form a band, and equal bands put documents into
   one bucket. Two documents with a similarity of 0.8 miss each other in every
   band with a probability below 1 in 100,000; more similar ones far less.
3. A bucket with n documents yields a star of n - 1 candidates around the
   document that meets most others, not all pairs. Every candidate is compared
   on the full sets.
4. Documents of buckets that then still hold several components meet again by
   their rarest shingles. Two sets that are similar enough have a first common
   shingle early in any order, so documents whose own shingles come before it
   need no comparison. What is left is compared with the centre of each such
   shingle, and then across all components that remain. This step is exact, and
   nothing is capped.

Documents with equal sets are told apart first and cost one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotpulse.llm.common import slices, staged, utf8
from slotpulse.llm.components import connected_components

BINS = 512
ROWS = 8
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
CHUNK_BYTES = 4 << 20
_RANDOM = np.random.default_rng(20)
ORDERS = np.argsort(_RANDOM.random((BINS, BINS)), axis=1).astype(np.int16)  # place of each filled bin in an empty bin's order
MIX = _RANDOM.integers(0, 2**63, BINS, np.uint64) | np.uint64(1)


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """The sorted distinct hashes of a text's lower-cased word shingles; a shorter text is one shingle."""
    found = text.translate(LOWER).split()
    if not found:
        return np.empty(0, np.uint64)
    joined = b" ".join(found)
    ends = list(accumulate(len(w) + 1 for w in found))
    stops = ends[words - 1 :] or ends[-1:]
    return np.unique(np.array([xxhash.xxh3_64_intdigest(joined[a : b - 1]) for a, b in zip([0, *ends], stops)], np.uint64))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin, empty bins densified, for a non-empty sorted set."""
    bins = (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.append(True, bins[1:] != bins[:-1]))
    filled = bins[first]
    values = np.empty(BINS, np.uint64)
    values[filled] = hashes[first]
    empty = np.setdiff1d(np.arange(BINS), filled, assume_unique=True)
    if len(empty):
        values[empty] = hashes[first[np.argmin(ORDERS[np.ix_(empty, filled)], axis=1)]]
    return values


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key for each band of a signature; keys of different bands never stand for the same bucket."""
    mixed = (values ^ values >> np.uint64(29)) * MIX
    keys = (mixed ^ mixed >> np.uint64(32)).reshape(-1, ROWS).sum(axis=1, dtype=np.uint64)
    return (keys ^ np.arange(len(keys), dtype=np.uint64)) * np.uint64(0x9E3779B97F4A7C15)


def _sketches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", CHUNK_BYTES):
            sets = [shingle_set(text.as_py(), words) for text in batch.column("text")]
            digests = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            keys = [band_keys(signature(s)).view(np.int64) if len(s) else None for s in sets]
            columns = [pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *columns], ["doc", "n", "digest", "keys"])

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", CHUNK_BYTES):
            sets = pa.array([shingle_set(text.as_py(), words).view(np.int64) for text in batch.column("text")], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), sets], ["doc", "shingles"])

    return run


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``leaf, centre`` whose full sets are similar enough, as ``a, b``.

    The leaf's set is fetched first: few pairs share a leaf. A centre can have
    any number of leaves, and adaptive execution splits such a skewed key.
    """
    leaves = pairs.join(sets.toDF("leaf", "x"), "leaf")
    both = leaves.join(sets.toDF("centre", "y"), "centre")
    shared = F.size(F.array_intersect("x", "y"))
    return staged(both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select(F.col("leaf").alias("a"), F.col("centre").alias("b")), "links")


def _rare_shingles(docs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The shingles, as ``key``, that can be the first one a document shares with a similar one.

    Shingles are in one order for all ``docs``, rarest first. ``rest`` counts
    those of the document from this one on that others have too, so no document
    that first meets it here shares more.
    """
    shingles = sets.join(docs, "doc", "left_semi").select("doc", F.explode("shingles").alias("key"))
    common = shingles.groupBy("key").agg(F.count("*").alias("found")).where("found > 1")
    rest = F.row_number().over(Window.partitionBy("doc").orderBy(F.desc("found"), "key")).cast("long")
    ranked = shingles.join(common, "key").select("key", "doc", rest.alias("rest"))
    return staged(ranked.join(docs, "doc").where(f"100 * rest >= {percent} * n"), "rare")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 4, percent: int = 80) -> DataFrame:
    """``id_column, n_shingles, component_id, kept`` for each row of ``docs``.

    Documents are linked if their sets of word shingles share at least
    ``percent`` of their union. ``component_id`` is the smallest id that links
    reach, and the row that has it as its own id is ``kept``. A document without
    words has an empty set and no link. Rows with a null id have a null
    component and are kept. Rows that repeat an id are one document with several
    texts, linked through any of them. Ids are integers.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), utf8(text_column).alias("text"))
    rows = staged(texts.mapInArrow(_sketches(shingle_words), "doc long, n long, digest binary, keys array<long>"), "sketches")
    points = staged(rows.where("doc IS NOT NULL AND digest IS NOT NULL").groupBy("digest").agg(F.min("doc").alias("doc")), "points")
    banded = rows.join(points, ["doc", "digest"], "left_semi").select("doc", "n", F.explode("keys").alias("key"))
    shared = staged(banded.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "buckets")
    members = staged(banded.join(shared, "key"), "members")
    # The smallest and, as ``rest``, the largest set of a document; they differ only if its id is repeated.
    meets = members.groupBy("doc").agg(F.sum("size").alias("meets"), F.min("n").alias("n"), F.max("n").alias("rest"))
    members = staged(members.select("key", "doc").join(meets, "doc"), "members")
    sets = staged(texts.join(meets.select("doc"), "doc", "left_semi").mapInArrow(_sets(shingle_words), "doc long, shingles array<long>"), "sets")

    def star(pairs: DataFrame) -> DataFrame:
        able = pairs.where(f"doc <> centre.doc AND {100 + percent} * least(rest, centre.rest) >= {percent} * (n + centre.n)")
        return able.select(F.col("doc").alias("leaf"), F.col("centre.doc").alias("centre"))

    def mixed(members: DataFrame, merged: DataFrame) -> DataFrame:
        """The members of keys with several components, without those that share too little even with the shortest one."""
        known = members.join(merged, members.doc == merged.node, "left").drop("node").withColumn("component", F.coalesce("component", "doc"))
        centre = F.min(F.struct((-F.col("meets")).alias("order"), "doc", "n", "rest", "component")).alias("centre")
        keys = known.groupBy("key").agg(centre, F.min("n").alias("shortest"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        return known.join(keys.drop("low", "high"), "key").where(f"{100 + percent} * rest >= {percent} * (n + shortest)")

    # At first each document meets only the best centre of all its buckets, which settles most buckets.
    rank = F.struct((-F.col("meets")).alias("order"), "doc", "n", "rest")
    centres = members.groupBy("key").agg(F.min(rank).alias("centre"))
    best = members.join(centres, "key").groupBy("doc").agg(F.first("n").alias("n"), F.first("rest").alias("rest"), F.min("centre").alias("centre"))
    links = _confirm(star(best), sets, percent)
    merged = connected_components(links)
    unsettled = staged(mixed(members, merged).select("doc", "meets", "n").distinct(), "unsettled")
    rare = _rare_shingles(unsettled, sets, percent)
    near = mixed(rare, merged).where("component <> centre.component")
    links = links.unionByName(_confirm(star(near).distinct(), sets, percent))
    near = mixed(rare, connected_components(links)).select("key", "doc", "n", "rest", "component", F.col("centre.component").alias("main"))
    near = staged(near, "mixed")
    outside = near.where("component <> main").select("key", F.struct("doc", "n", "rest", "component").alias("centre"))
    apart = near.join(outside, "key").where("component <> centre.component AND (component = main OR doc > centre.doc)")
    links = links.unionByName(_confirm(star(apart).distinct(), sets, percent))

    components = connected_components(links)
    classes = points.join(components, points.doc == components.node, "left").select("digest", F.coalesce("component", "doc").alias("class"))
    component = F.when(F.col("doc").isNotNull(), F.coalesce("class", "doc"))
    found = rows.join(classes, "digest", "left").select("doc", "n", component.alias("component"))
    return found.select(
        F.col("doc").alias(id_column), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"), F.coalesce(F.col("doc") == F.col("component"), F.lit(True)).alias("kept")
    )
