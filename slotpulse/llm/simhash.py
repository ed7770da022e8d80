"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint has 64 bits in a ring of eight segments. If two fingerprints
differ in at most ``max_bits`` bits, some segment starts a chain around the
ring whose first ``l`` segments together differ in at most
``max_bits * l / 8`` bits, for every ``l``. The chain's first segments must
therefore be equal, and all but one of the next few, which gives keys to group
by; the longer chains then prune what meets under a key before the full
Hamming check. All linked pairs meet under some key.

A key with n fingerprints yields at most n - 1 links. Fingerprints are told
apart first, so exact copies cost one row. A document without words has
fingerprint zero and is linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotpulse.llm.common import staged, utf8
from slotpulse.llm.components import connected_components

SEGMENTS = 8
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
PAIRWISE = 20_000  # fingerprints under one key up to which comparing them is cheaper than bridging


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash over XXH64 (seed 42) of the lower-cased word shingles of one text."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    stops = ends[shingle_words - 1 :] or ends[-1:]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a : b - 1], 42) for a, b in zip(starts, stops)], dtype=">u8")
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """``doc, fp`` for each row of ``docs``; the fingerprint's bits as a signed integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(found.view(np.int64))], ["doc", "fp"])

    return docs.select(F.col(id_column).cast("long").alias("doc"), utf8(text_column).alias("text")).mapInArrow(run, "doc long, fp long")


def _keys(max_bits: int):
    """For each fingerprint, its keys and the fingerprint turned so that the chain starts at the top."""
    equal = max(n for n in range(SEGMENTS + 1) if max_bits * n < SEGMENTS)
    nearly = max(n for n in range(SEGMENTS + 1) if max_bits * n < 2 * SEGMENTS)
    kept = [(*range(equal), *c) for c in combinations(range(equal, nearly), max(nearly - equal - 1, 0))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp, doc = batch.column("fp").to_numpy().view(np.uint64), batch.column("doc")
            for start in range(SEGMENTS):
                turned = fp << np.uint64(8 * start) | fp >> np.uint64((64 - 8 * start) % 64) if start else fp
                for way, chosen in enumerate(kept):
                    mask = sum(255 << 8 * (SEGMENTS - 1 - n) for n in chosen)
                    salt = (start * 64 + way + 1) * 0xC2B2AE3D27D4EB4F % 2**64
                    key = (turned & np.uint64(mask)) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(salt)
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(turned.view(np.int64)), doc], ["key", "fp", "doc"])

    return run


def _near(differ: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether the chain from the top stays within its budgets, then the full Hamming check."""
    within = np.ones(differ.shape, bool)
    for length in range(SEGMENTS - 2, SEGMENTS + 1):
        within &= np.bitwise_count(differ >> np.uint64(64 - 8 * length)) <= max_bits * length // SEGMENTS
    return within


def _compare(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all near fingerprints of one key, by comparing each with what is not yet joined."""
    links, left = [], np.arange(1, len(fps))
    root, edge = 0, np.array([0])
    while len(left):
        near = np.zeros(len(left), bool)
        for low in range(0, len(edge), 64):
            near |= _near(fps[left][:, None] ^ fps[edge[low : low + 64]][None, :], max_bits).any(axis=1)
        edge, left = left[near], left[~near]
        links += [(root, i) for i in edge.tolist()]
        if not len(edge) and len(left):
            root, edge, left = int(left[0]), left[:1], left[1:]
    return links


def _bridge(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """The same links for a very common key, in time that grows with the number of fingerprints.

    Two fingerprints within ``max_bits`` have a value between them that lies
    within half the distance of one and the rest of the other. All that reach
    a value are joined if one of them is that close.
    """
    same = ~np.bitwise_or.reduce(fps ^ fps[0])
    free = [n for n in range(64) if not int(same) >> n & 1]
    half = max_bits // 2
    masks = [np.uint64(sum(1 << n for n in c)) for size in range(max_bits - half + 1) for c in combinations(free, size)]
    close = sum(1 for m in masks if int(m).bit_count() <= half)
    parts = max(1, len(fps) * len(masks) // 10_000_000)
    links = []
    for part in range(parts):
        values, owners, reach = [], [], []
        for n, mask in enumerate(masks):
            value = fps ^ mask
            chosen = np.flatnonzero((value * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(parts) == part)
            values.append(value[chosen])
            owners.append(chosen)
            reach.append(np.full(len(chosen), n >= close))
        value, owner, far = map(np.concatenate, (values, owners, reach))
        order = np.lexsort((far, value))
        value, owner, far = value[order], owner[order], far[order]
        opens = np.flatnonzero(np.append(True, value[1:] != value[:-1])[: len(value)])
        first = np.repeat(opens, np.diff(np.append(opens, len(value))))
        joined = ~far[first] & (owner != owner[first])
        links += np.unique(np.stack([owner[first][joined], owner[joined]], axis=1), axis=0).tolist()
    return [(a, b) for a, b in links]


def _links(max_bits: int, pairwise: int = PAIRWISE):
    """Links between the documents of near fingerprints that share a key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema([("key", pa.int64()), ("fp", pa.int64()), ("doc", pa.int64())]))
        key, fp, doc = (table.column(c).to_numpy() for c in ("key", "fp", "doc"))
        order = np.argsort(key)
        key, fp, doc = key[order], fp[order].view(np.uint64), doc[order]
        opens = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        sizes = np.diff(np.append(opens, len(key)))
        two = opens[sizes == 2]
        two = two[_near(fp[two] ^ fp[two + 1], max_bits)]
        yield pa.RecordBatch.from_arrays([pa.array(doc[two]), pa.array(doc[two + 1])], ["a", "b"])
        found: list[tuple[int, int]] = []
        for low, size in zip(opens[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            join = _compare if size <= pairwise else _bridge
            found += [(low + a, low + b) for a, b in join(fp[low : low + size], max_bits)]
        ends = np.array(found, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(doc[ends[:, 0]]), pa.array(doc[ends[:, 1]])], ["a", "b"])

    return run


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``id_column, fingerprint, component_id`` for each document.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    (0 to 7) bits; ``component_id`` is the smallest id that links reach. Rows
    with a null id get a fingerprint and a null component. Null and blank texts
    have fingerprint zero. Repeated rows each return a row.
    """
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be 0 to {SEGMENTS - 1}")
    prints = staged(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    points = staged(prints.where("doc IS NOT NULL").groupBy("fp").agg(F.min("doc").alias("doc")), "points")
    keyed = points.mapInArrow(_keys(max_bits), "key long, fp long, doc long")
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), points.count() // 40_000)
    links = keyed.repartition(parts, "key").mapInArrow(_links(max_bits), "a long, b long")
    components = connected_components(links)
    classes = points.join(components, points.doc == components.node, "left").select("fp", F.coalesce("component", "doc").alias("component_id"))
    named = prints.join(classes, "fp", "left")
    return named.select(
        F.col("doc").alias(id_column),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc").isNotNull(), F.col("component_id")).alias("component_id"),
    )
