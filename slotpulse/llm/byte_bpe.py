"""Byte-level BPE encoding and decoding with a given vocabulary.

Texts are split into pieces without a regular expression. Every code point gets
a class; a class is a function from the splitter's state before it to the state
after it. Functions compose associatively and only a few dozen compositions
exist, so the states of a whole batch come from a blocked prefix scan of table
look-ups. A piece starts wherever the state before a code point says so. The
split is that of

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Short pieces are merged once and remembered. Every token keeps its offset in the
text, and decoding puts its bytes there. Null text gives no tokens.
"""

from __future__ import annotations

import base64
import heapq
import struct
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotpulse.llm.common import release_memory, slices, utf8

CHUNK_BYTES = 1 << 19  # text split at once, as this takes many times its memory
REMEMBERED = 100_000  # pieces a process remembers at once
REMEMBERED_PIECE = 32  # bytes of the longest one remembered
SHORT_PIECE = 200  # bytes
NEVER = 1 << 62
DECODED = "n_tokens long, packed_ids binary, text_bytes binary"

# Classes. A space that the next piece takes along, the last other white space
# of a run, and the rest of a run differ; so do apostrophes that may open a
# contraction of one or two letters. END stands between texts.
LETTER, NUMBER, OTHER, SHORT, LONG, SPACE, BREAK, RUN, END = range(9)
# States: what the code point before belongs to. FRESH: the next one starts a
# piece. JOIN: after a space that the next piece takes along. ONE and TWO:
# letters of a contraction still to come.
FRESH, LETTERS, NUMBERS, OTHERS, JOIN, SPACES, ONE, TWO = range(8)


def _step(state: int, kind: int) -> int:
    if kind == LETTER:
        return {TWO: ONE, ONE: FRESH}.get(state, LETTERS)
    if kind in (SHORT, LONG) and state not in (OTHERS, JOIN):
        return ONE if kind == SHORT else TWO
    return {NUMBER: NUMBERS, SPACE: JOIN, BREAK: FRESH, RUN: SPACES, END: FRESH}.get(kind, OTHERS)


def _starts(state: int, kind: int) -> bool:
    if kind == LETTER:
        return state not in (LETTERS, JOIN, ONE, TWO)
    if kind == RUN:
        return state != SPACES
    if kind == NUMBER:
        return state not in (NUMBERS, JOIN)
    return kind in (SPACE, BREAK, END) or state not in (OTHERS, JOIN)


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The functions (first those of the classes), their compositions, and where pieces start."""
    functions = [tuple(_step(s, k) for s in range(8)) for k in range(9)]
    known = {f: n for n, f in reversed(list(enumerate(functions)))}
    for f in functions:  # grows while new compositions turn up
        for g in functions[:9]:
            if (h := tuple(g[s] for s in f)) not in known:
                known[h] = len(functions)
                functions.append(h)
    then = np.array([[known[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint8)
    return np.array(functions, np.uint8), then, np.array([[_starts(s, k) for k in range(9)] for s in range(8)])


@cache
def _classes() -> np.ndarray:
    """The class of each code point, white space as RUN.

    Letters and numbers are those of the tokenizer library, so that scripts newer
    or older than its Unicode tables are split as it would split them.
    """
    table = np.full(0x110000, OTHER, np.uint8)
    every = np.delete(np.arange(0x110000, dtype="<u4"), slice(0xD800, 0xE000)).tobytes().decode("utf-32-le")
    single = {bytes([n]): n for n in range(256)}
    for kind, members in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        found = bytes(tiktoken.Encoding("members", pat_str=members, mergeable_ranks=single, special_tokens={}).encode_ordinary(every))
        table[np.frombuffer(found.decode().encode("utf-32-le"), np.uint32)] = kind
    # Unicode's White_Space property
    table[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = RUN
    return table


def _scan(functions: np.ndarray) -> np.ndarray:
    """The state after each code point, from FRESH."""
    apply, then, _ = _tables()
    width = max(16, int(len(functions) ** 0.5) // 4)
    blocks = -(-len(functions) // width)
    grid = np.full(blocks * width, END, np.uint8)
    grid[: len(functions)] = functions
    grid = np.ascontiguousarray(grid.reshape(blocks, width).T)
    flat, size = then.ravel(), np.intp(then.shape[0])
    for row in range(1, width):
        grid[row] = flat[grid[row - 1] * size + grid[row]]
    incoming, state = np.zeros(blocks, np.uint8), FRESH
    for block, last in enumerate(grid[-1].tolist()):
        incoming[block] = state
        state = apply[last, state]
    return apply[grid, incoming].T.ravel()[: len(functions)]


def split_points(texts: list[str]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes with a zero after each, and text number, start and end of each piece."""
    joined = "\0".join([*texts, ""])
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    kinds = _classes()[points]
    kinds[ends] = END
    space = kinds == RUN
    last = np.flatnonzero(space[:-1] & ~space[1:] & (kinds[1:] != END))
    kinds[last] = np.where(points[last] == 0x20, SPACE, BREAK)
    quote = np.flatnonzero((points == 0x27) & (kinds == OTHER))
    after = np.concatenate([points, np.zeros(2, np.uint32)])
    one, two = after[quote + 1], after[quote + 2]
    kinds[quote[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    kinds[quote[np.isin(one << 8 | two, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")]) & (two < 256)]] = LONG
    before = np.concatenate([[FRESH], _scan(kinds)[:-1]])
    starts = np.flatnonzero(_tables()[2][before, kinds])
    width = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
    at = np.concatenate([[0], np.cumsum(width)])
    pieces = kinds[starts] != END
    stops = np.append(starts[1:], len(points))
    return joined.encode(), np.searchsorted(ends, starts[pieces]), at[starts[pieces]], at[stops[pieces]]


class Merger(dict):
    """Token ids of each piece, as little-endian 32-bit integers, merged when asked for and remembered if short."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: bytes) -> bytes:
        if piece in self.ranks:
            ids = [self.ranks[piece]]
        else:
            ids = self.merge(piece) if len(piece) <= SHORT_PIECE else self.merge_long(piece)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= REMEMBERED_PIECE:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = packed
        return packed

    def merge(self, piece: bytes) -> list[int]:
        """Join the neighbours of lowest rank, leftmost first, until none is in the vocabulary."""
        rank = self.ranks.get
        parts = [piece[i : i + 1] for i in range(len(piece))]
        pairs = [rank(piece[i : i + 2], NEVER) for i in range(len(piece) - 1)]
        while pairs and (lowest := min(pairs)) != NEVER:
            i = pairs.index(lowest)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], NEVER)
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], NEVER)
        return [self.ranks[part] for part in parts]

    def merge_long(self, piece: bytes) -> list[int]:
        """The same with a queue, for pieces whose neighbours take long to search."""
        ranks, size = self.ranks, len(piece)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        queue = [(ranks[pair], i, i + 2) for i in range(size - 1) if (pair := piece[i : i + 2]) in ranks]
        heapq.heapify(queue)
        while queue:
            _, i, end = heapq.heappop(queue)
            middle = after[i]
            if middle >= size or middle < 0 or after[middle] != end:
                continue  # one side has been merged meanwhile
            after[i], after[middle] = end, -1
            if end < size:
                before[end] = i
                if (rank := ranks.get(piece[i : after[end]])) is not None:
                    heapq.heappush(queue, (rank, i, after[end]))
            if before[i] >= 0 and (rank := ranks.get(piece[before[i] : end])) is not None:
                heapq.heappush(queue, (rank, before[i], end))
        ids, i = [], 0
        while i < size:
            ids.append(ranks[piece[i : after[i]]])
            i = after[i]
        return ids


class Vocabulary(NamedTuple):
    """A vocabulary as tasks use it: ``tokens`` end to end by rank, with ``starts`` and ``sizes`` of each."""

    merged: Merger
    tokens: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


@cache
def _vocabulary(ranks) -> Vocabulary:
    """One for each process and broadcast, so that tasks share what is remembered."""
    tokens = sorted(ranks.value, key=ranks.value.__getitem__)
    sizes = np.zeros(ranks.value[tokens[-1]] + 1, np.int32)
    sizes[[ranks.value[t] for t in tokens]] = [len(t) for t in tokens]
    return Vocabulary(Merger(ranks.value), np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(sizes, dtype=np.int32) - sizes, sizes)


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _encoded(batches: Iterator[pa.RecordBatch], ranks) -> Iterator[pa.RecordBatch]:
    """``id, ids, offsets`` from ``id, text``."""
    merged, _, _, sizes = _vocabulary(ranks)
    for batch in slices(batches, "text", CHUNK_BYTES):
        data, text, starts, stops = split_points([x.as_py().decode("utf-8", "replace") for x in batch.column("text")])
        packed = [merged[data[a:b]] for a, b in zip(starts.tolist(), stops.tolist())]
        ids = np.frombuffer(b"".join(packed), "<u4").view(np.int32)
        counts = np.bincount(text, np.fromiter(map(len, packed), np.int64, len(packed)) // 4, batch.num_rows).astype(np.int64)
        limits = np.concatenate([[0], np.cumsum(counts)])
        ends = np.concatenate([[0], np.cumsum(sizes[ids], dtype=np.int64)])
        offsets = (ends[:-1] - np.repeat(ends[limits[:-1]], counts)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(limits, pa.int32()), pa.array(x)) for x in (ids, offsets)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *lists], ["id", "ids", "offsets"])
    release_memory()


def _decoded(batches: Iterator[pa.RecordBatch], ranks) -> Iterator[pa.RecordBatch]:
    """``id, n_tokens, packed_ids, text_bytes`` from ``id, ids, offsets``."""
    _, tokens, starts, sizes = _vocabulary(ranks)

    def text(ids: np.ndarray, offsets: np.ndarray) -> bytes:
        source = np.repeat(starts[ids] - offsets, sizes[ids])
        source += np.arange(len(source), dtype=np.int32)
        return tokens[source].tobytes()

    for batch in batches:
        for low in range(0, batch.num_rows, 500):
            part = batch.slice(low, 500)
            ids, offsets = ([x.values.to_numpy() if x.is_valid else np.zeros(0, np.int32) for x in part.column(c)] for c in ("ids", "offsets"))
            columns = [pa.array(map(len, ids), pa.int64()), pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()), pa.array(map(text, ids, offsets), pa.binary())]
            yield pa.RecordBatch.from_arrays([part.column("id"), *columns], ["id", "n_tokens", "packed_ids", "text_bytes"])


def _texts(docs: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, str]:
    source = docs.select(F.col(id_column).alias("id"), utf8(text_column).alias("text"))
    return source, source.schema["id"].dataType.simpleString()


def encode(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column, ids, offsets`` for each document: its tokens, and the byte of the text each one starts at."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    source, kind = _texts(docs, id_column, text_column)
    encoded = source.mapInArrow(lambda batches: _encoded(batches, shared), f"id {kind}, ids array<int>, offsets array<int>")
    return encoded.withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id") -> DataFrame:
    """``id_column, n_tokens, packed_ids, text_bytes``: each row's ids as little-endian 32-bit integers, and their bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    source = encoded.select(F.col(id_column).alias("id"), "ids", "offsets")
    kind = source.schema["id"].dataType.simpleString()
    decoded = source.mapInArrow(lambda batches: _decoded(batches, shared), f"id {kind}, {DECODED}")
    return decoded.withColumnRenamed("id", id_column)


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What ``decode`` returns for what ``encode`` returns, in one pass: half the Python workers, and no ids sent between them."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    source, kind = _texts(docs, id_column, text_column)
    decoded = source.mapInArrow(lambda batches: _decoded(_encoded(batches, shared), shared), f"id {kind}, {DECODED}")
    return decoded.withColumnRenamed("id", id_column)
