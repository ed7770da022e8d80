"""Remove long byte strings that an earlier document already holds, by suffix sorting.

A byte of a document goes when it lies in a string of ``length`` bytes that also
starts in a document with a smaller id. Only suffixes with an equal first
``length`` bytes matter, so the suffix array is built in independent parts:

1. Every window of ``length`` bytes has a smallest 12-byte hash. Consecutive
   windows with the same smallest hash form one segment. Equal windows have
   equal smallest hashes, so segments are dealt to tasks by that hash, and no
   match is split between tasks. Within a map task, a repeated segment is
   settled at once and only its first copy is sent: a passage that a third of
   all documents share reaches its task once per map chunk.
2. Equal windows also agree on half of what surrounds their smallest hash's
   12 bytes, before or after. Segments that share neither side with another
   document hold no match and are left out. Each task sorts the suffixes of
   the rest by deep-shallow sorting: multikey quicksort on 8-byte characters down to a
   shallow depth, then blind tries for the groups that still share a prefix.
   Runs of equal suffixes give the covered spans.
3. Spans meet their document, whose remaining bytes are joined.

Null text is empty text. Rows with a null id are returned unchanged and take no
part in matching. Rows that repeat an id are never matched with each other.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotpulse.llm.common import release_memory, slices, utf8

ANCHOR = 12  # bytes hashed at each position
SHALLOW = 16  # depth of the multikey quicksort, two 8-byte characters
MAX_WINDOWS = 255  # of one segment
LEVEL = 6  # of compression
CHUNK_BYTES = 6 << 20  # text handled at once by a map task
BLOCK_BYTES = 1 << 18  # text hashed at once, as this takes many times its memory
BUCKET_BYTES = 12 << 20  # text whose segments one sorting task gets, about
SORTED_SEGMENTS = 10_000  # sorted at once, about
SEGMENT = np.dtype([("anchor", "<u4"), ("doc", "<i8"), ("key", "<i4"), ("start", "<u4"), ("windows", "u1"), ("place", "u1")])
NO_PLACE = 255  # of a segment whose anchor occurs more than once


def _pack(table: np.ndarray) -> bytes:
    """A table's columns one after the other, as differences where neighbours are alike, for good compression."""
    return b"".join((np.diff(table[c], prepend=table[c].dtype.type(0)) if c in ("doc", "key", "start") else table[c]).tobytes() for c in SEGMENT.names)


def _unpack(data: bytes, at: int, rows: int) -> np.ndarray:
    table = np.empty(rows, SEGMENT)
    for c in SEGMENT.names:
        kind = SEGMENT[c]
        column = np.frombuffer(data, kind, rows, at)
        table[c] = np.cumsum(column, dtype=kind) if c in ("doc", "key", "start") else column
        at += rows * kind.itemsize
    return table


def _words(buffer: np.ndarray, order: str = "<") -> np.ndarray:
    """The 8 bytes from each position on, as one integer."""
    return np.ndarray(shape=(len(buffer) - 7,), dtype=f"{order}u8", buffer=buffer.data, strides=(1,))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: span - width], values[width - span :]) if span < width else values


def _segments(buffer: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, text number, start, window count and the anchor's place of each segment.

    ``buffer`` holds the texts end to end plus 32 bytes of padding, ``bounds`` their limits.
    """
    n = int(bounds[-1])
    words = _words(buffer)
    anchors = words[:n] * np.uint64(0x9E3779B97F4A7C15)
    anchors ^= anchors >> np.uint64(32)
    anchors += words[ANCHOR - 8 : n + ANCHOR - 8]
    anchors *= np.uint64(0xC2B2AE3D27D4EB4F)
    anchors ^= anchors >> np.uint64(29)
    # The low bits tell positions apart. With the bits turned round, the last of equal hashes wins instead of the first.
    width = length - ANCHOR + 1
    mask = np.uint64(2 ** width.bit_length() - 1)
    anchors = anchors & ~mask | np.arange(n, dtype=np.uint64) & mask
    several = _smallest(anchors ^ mask, width)
    anchors = _smallest(anchors, width)
    several = (several ^ anchors) & mask != mask
    sizes = np.maximum(np.diff(bounds) - length + 1, 0)
    text = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    ends = np.cumsum(sizes)
    at = np.arange(len(text)) + np.repeat(bounds[:-1] - (ends - sizes), sizes)
    anchors, several = anchors[at], several[at]
    found = anchors & mask
    anchors &= ~mask
    new = np.ones(len(at), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    runs = np.diff(np.append(first, len(at)))
    repeats = np.append(0, np.cumsum(several))
    odd = (repeats[first + runs] > repeats[first]) | (found[first] != found[first + runs - 1]) | (runs > width) | (width >= NO_PLACE)
    place = np.where(odd, NO_PLACE, (found[first] - at[first].astype(np.uint64)) & mask)
    if len(runs) and runs.max() > MAX_WINDOWS:
        pieces = -(-runs // MAX_WINDOWS)
        piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        first, place = np.repeat(first, pieces) + piece * MAX_WINDOWS, np.repeat(place, pieces)
        runs = np.diff(np.append(first, len(at)))
    return anchors[first], text[first], at[first], runs, place


def _segments_by_block(buffer: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``_segments``, for a block of texts at a time."""
    found, low = [], 0
    while low < len(bounds) - 1:
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + BLOCK_BYTES, "right")) - 1)
        anchors, text, start, *rest = _segments(buffer[bounds[low] : bounds[high] + 32], bounds[low : high + 1] - bounds[low], length)
        found.append((anchors, text + low, start + bounds[low], *rest))
        low = high
    return tuple(map(np.concatenate, zip(*found)))


def _sides(body: memoryview, table: np.ndarray, length: int) -> list[np.ndarray]:
    """Hashes of each segment's anchor with half of a window's other bytes, before and after it; 0 if they lie outside."""
    side = (length - ANCHOR + 1) // 2
    size = ANCHOR + side
    words, long = _words(np.frombuffer(body, np.uint8)), table["windows"].astype(np.int64) + length - 1
    begins, hashes = np.cumsum(long) - long, []
    for shift in (-side, 0):
        low = table["place"].astype(np.int64) + shift
        inside = (low >= 0) & (low + size <= long) & (table["place"] != NO_PLACE)
        start, value = (begins + low)[inside], np.uint64(1)
        for depth in [*range(0, size - 8, 8), size - 8]:
            value = (value ^ words[start + depth]) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(32)
        hashes.append(np.zeros(len(table), np.uint64))
        hashes[-1][inside] = value
    return hashes


def _repeated(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.argsort(values)
    same = values[order[1:]] == values[order[:-1]]
    found = np.zeros(len(values), bool)
    found[order[1:]] = same
    found[order[:-1]] |= same
    return found


def _in_two(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether two documents have the key, for each key."""
    order = np.argsort(keys)
    keys, docs = keys[order], docs[order]
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    several = np.minimum.reduceat(docs, firsts) != np.maximum.reduceat(docs, firsts)
    found = np.empty(len(keys), bool)
    found[order] = np.repeat(several, np.diff(np.append(firsts, len(docs))))
    return found


def _pieces(batch: pa.RecordBatch, length: int) -> Iterator[tuple[int, int, int, bytes]]:
    """Id, key, offset and bytes of each text by ascending id, long texts in overlapping pieces."""
    ids, keys, texts = (batch.column(c) for c in ("doc", "key", "text"))
    ids, keys = ids.to_pylist(), keys.to_pylist()
    for i in sorted(range(len(ids)), key=ids.__getitem__):
        text = texts[i].as_py()
        for start in range(0, max(len(text) - length + 1, 0), CHUNK_BYTES):
            yield ids[i], keys[i], start, text[start : start + CHUNK_BYTES + length - 1]


def _deal(buckets: int, length: int):
    """Map side: segments by bucket, and the spans that one chunk settles itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=LEVEL).compress
        held, size = [], 0
        for batch in batches:
            for piece in _pieces(batch, length):
                held.append(piece)
                size += len(piece[3])
                if size >= CHUNK_BYTES or len(held) == 5000:
                    yield from chunk(sorted(held, key=itemgetter(0)), pack)
                    held, size = [], 0
        if held:
            yield from chunk(sorted(held, key=itemgetter(0)), pack)
        held = batch = piece = None
        release_memory()

    def chunk(pieces, pack) -> Iterator[pa.RecordBatch]:
        joined = b"".join(p[3] for p in pieces) + bytes(32)
        bounds = np.cumsum([0, *(len(p[3]) for p in pieces)])
        anchors, text, start, windows, place = _segments_by_block(np.frombuffer(joined, np.uint8), bounds, length)
        ids = np.array([p[0] for p in pieces], np.int64)
        table = np.empty(len(anchors), SEGMENT)
        table["anchor"], table["doc"], table["windows"] = anchors & np.uint64(0xFFFFFFFF), ids[text], windows
        table["place"] = place
        table["key"] = np.array([p[1] for p in pieces], np.int32)[text]
        table["start"] = start - bounds[text] + np.array([p[2] for p in pieces], np.int64)[text]
        end = start + windows + length - 1

        def parts(rows: np.ndarray) -> list[bytes]:
            return [joined[a:b] for a, b in zip(start[rows].tolist(), end[rows].tolist())]

        # Equal segments have equal anchors. Pieces come by ascending id, so the first holder of a segment has the smallest.
        again = np.flatnonzero(_repeated(anchors))
        holder: dict[bytes, int] = {}
        first = table["doc"].copy()
        first[again] = np.fromiter(map(holder.setdefault, parts(again), first[again].tolist()), np.int64, len(again))
        del holder
        settled = first < table["doc"]
        bucket = (anchors >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) % np.uint64(2**61 - 1) % np.uint64(buckets)
        blobs, to = [], []
        spans = table[settled]
        owners = (spans["doc"] % buckets).astype(np.int64)
        by_owner = np.argsort(owners, kind="stable")
        done = {int(k): spans[rows] for k, rows in _runs(owners, by_owner)}
        left = np.flatnonzero(~settled)
        sent = {int(k): left[rows] for k, rows in _runs(bucket[left], np.argsort(bucket[left], kind="stable"))}
        for k in sorted({*done, *sent}):
            rows = sent.get(k, left[:0])
            body = b"".join(parts(rows))
            over = done.get(k, spans[:0])
            blobs.append(pack(struct.pack("<III", len(rows), len(over), len(body)) + _pack(table[rows]) + _pack(over) + body))
            to.append(k)
        yield pa.RecordBatch.from_arrays([pa.array(to, pa.int32()), pa.array(blobs, pa.binary())], ["bucket", "blob"])

    return run


def _runs(values: np.ndarray, order: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct value with its places, given the sorting order."""
    if len(order):
        ordered = values[order]
        cuts = np.flatnonzero(ordered[1:] != ordered[:-1]) + 1
        for rows in np.split(order, cuts):
            yield values[rows[0]], rows


def sort_suffixes(buffer: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes by their first ``length`` bytes (17 or more), by deep-shallow sorting.

    ``buffer`` needs ``length`` bytes after each start. Returns the order and,
    for each place in it, whether its string differs from the one before.
    """
    words = _words(buffer, ">")
    order = np.argsort(words[starts].astype(np.uint64))
    first = words[starts[order]]
    heads = np.ones(len(order), bool)
    heads[1:] = first[1:] != first[:-1]
    # Multikey quicksort: only groups of ties look at their next character.
    for depth in range(8, SHALLOW, 8):
        slots, group = _ties(heads)
        members = order[slots]
        character = words[starts[members] + depth].astype(np.uint64)
        by = np.lexsort((character, group))
        order[slots], character = members[by], character[by]
        heads[slots[1:]] |= character[1:] != character[:-1]
    slots, group = _ties(heads)
    while len(slots):
        slots, group = _branch(words, buffer, starts, order, heads, slots, group, length)
    return order, heads


def _ties(heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in groups of two or more, and each one's group number."""
    alone = heads & np.append(heads[1:], True)
    slots = np.flatnonzero(~alone)
    return slots, np.cumsum(heads[slots])


def _branch(words, buffer, starts, order, heads, slots, group, length):
    """One level of every group's blind trie.

    A group's first string is the leaf that the others are compared with. They
    branch off at the length of their common prefix, by the byte found there:
    smaller bytes go before the leaf (earlier branches first), larger ones after.
    Returns the branches that hold two or more strings.
    """
    members = order[slots]
    opens = np.ones(len(slots), bool)
    opens[1:] = group[1:] != group[:-1]
    leaf = members[np.flatnonzero(opens)[np.cumsum(opens) - 1]]
    here, there = starts[members], starts[leaf]
    common = np.full(len(slots), length, np.int64)
    rest = np.arange(len(slots))
    for depth in [*range(SHALLOW, length - 8, 8), length - 8]:
        differ = words[here[rest] + depth].astype(np.uint64) ^ words[there[rest] + depth].astype(np.uint64)
        hit = differ != 0
        zeros = 8 - (np.frexp(np.maximum(differ[hit] >> np.uint64(1), 1).astype(np.float64))[1] + 8) // 8
        common[rest[hit]] = depth + zeros
        rest = rest[~hit]
    own, leafs = buffer[here + np.minimum(common, length - 1)].astype(np.int64), buffer[there + np.minimum(common, length - 1)]
    side = np.where(own < leafs, common * 256 + own, (2 * length - common) * 256 + own)
    side[common == length] = length * 256
    by = np.argsort(group * (512 * length) + side, kind="stable")
    order[slots] = members[by]
    side = side[by]
    change = np.ones(len(slots), bool)
    change[1:] = (group[1:] != group[:-1]) | (side[1:] != side[:-1])
    heads[slots] |= change
    single = change & np.append(change[1:], True)
    more = ~single & (side != length * 256)
    return slots[more], np.cumsum(change)[more]


def _covered(length: int):
    """Reduce side: spans of bytes that a document with a smaller id also holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        blobs, tables, sides = [], [], []
        for batch in batches:
            for blob in batch.column("blob"):
                data = unpack(blob.as_buffer())
                rows, over, body = struct.unpack_from("<III", data)
                done = _unpack(data, 12 + rows * SEGMENT.itemsize, over)
                if rows:
                    blobs.append(blob)
                    tables.append(_unpack(data, 12, rows))
                    sides.append(_sides(memoryview(data)[len(data) - body :], tables[-1], length))
                if len(done):
                    yield spans(done, done["start"].astype(np.int64), done["start"].astype(np.int64) + done["windows"] + length - 1)
        if tables:
            yield from shared(unpack, blobs, tables, sides)
        release_memory()

    def shared(unpack, blobs, tables, sides) -> Iterator[pa.RecordBatch]:
        counts = [len(t) for t in tables]
        table = np.concatenate(tables)
        tables.clear()
        # An anchor that occurs twice in one segment may have matched by either place, so its segments all stay.
        repeated = np.isin(table["anchor"], np.unique(table["anchor"][table["place"] == NO_PLACE]))
        wanted = repeated & _in_two(table["anchor"], table["doc"])
        for hashes in map(np.concatenate, zip(*sides)):
            wanted |= (hashes != 0) & _in_two(hashes, table["doc"])
        sides.clear()
        # Bytes are unpacked once more, since all of a bucket's would take several times the memory of those wanted.
        kept, low = bytearray(), 0
        for n, blob in zip(counts, blobs):
            data, sizes = unpack(blob.as_buffer()), table["windows"][low : low + n].astype(np.int64) + length - 1
            ends = np.cumsum(sizes) + len(data) - sizes.sum()
            at = np.flatnonzero(wanted[low : low + n])
            kept += b"".join([data[a:b] for a, b in zip((ends - sizes)[at].tolist(), ends[at].tolist())])
            low += n
        blobs.clear()
        table, kept = table[wanted], memoryview(kept)
        ends = np.cumsum(table["windows"].astype(np.int64) + length - 1)
        starts = np.append(0, ends)[:-1]
        # Segments of one anchor stay together, so parts of the anchors can be sorted one after the other.
        part = (table["anchor"] >> np.uint32(8)) % np.uint32(max(1, len(table) // SORTED_SEGMENTS))
        for _, rows in _runs(part, np.argsort(part, kind="stable")):
            yield matches(table[rows], b"".join([kept[a:b] for a, b in zip(starts[rows].tolist(), ends[rows].tolist())]))

    def matches(table: np.ndarray, body: bytes) -> pa.RecordBatch:
        windows = table["windows"].astype(np.int64)
        before = np.cumsum(windows) - windows
        segment = np.repeat(np.arange(len(table)), windows)
        inside = np.arange(len(segment)) - before[segment]
        starts = inside + (before + np.arange(len(table)) * (length - 1))[segment]
        order, heads = sort_suffixes(np.frombuffer(body, np.uint8), starts, length)
        docs = table["doc"][segment[order]]
        runs = np.flatnonzero(heads)
        smallest = np.repeat(np.minimum.reduceat(docs, runs), np.diff(np.append(runs, len(docs))))
        found = np.sort(order[docs > smallest])
        breaks = np.ones(len(found), bool)
        breaks[1:] = (found[1:] != found[:-1] + 1) | (segment[found[1:]] != segment[found[:-1]])
        first = found[breaks]
        last = found[np.append(breaks[1:], True)[: len(found)]]
        own = table[segment[first]]
        return spans(own, own["start"] + inside[first], own["start"] + inside[last] + length)

    def spans(own: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(own["doc"])), pa.array(np.ascontiguousarray(own["key"])), pa.array(start.astype(np.int64)), pa.array(end.astype(np.int64))], ["doc", "key", "start", "end"])

    return run


def _squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each text, since whole texts travel to meet their spans."""
    pack = zstandard.ZstdCompressor(level=LEVEL).compress
    for batch in batches:
        text = pa.array([pack(x.as_py()) for x in batch.column("text")], pa.binary())
        yield batch.set_column(batch.schema.get_field_index("text"), "text", text)


def _cut(whole_characters: bool):
    """Drop each text's spans and report what went."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in slices(batches, "text", CHUNK_BYTES // 4):
            rows = [cut(unpack(text.as_py()), cuts) for text, cuts in zip(batch.column("text"), batch.column("cuts"))]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *columns, batch.column("row")], ["doc", "n_bytes", "n_removed", "n_spans", "kept", "row"])

    def cut(text: bytes, cuts: pa.ListScalar) -> tuple[int, int, int, bytes]:
        if not cuts.is_valid or not len(cuts):
            return len(text), 0, 0, text
        packed = np.sort(cuts.values.to_numpy())
        starts, ends = packed >> 32, np.maximum.accumulate(packed & 0xFFFFFFFF)
        opens = np.append(True, starts[1:] > ends[:-1])
        starts, ends = starts[opens].tolist(), ends[np.append(opens[1:], True)].tolist()
        parts = [text[a:b] for a, b in zip([0, *ends], [*starts, len(text)])]
        if whole_characters:
            parts = [p.decode("utf-8", "ignore").encode() for p in parts]
        return len(text), sum(ends) - sum(starts), len(starts), b"".join(parts)

    return run


def remove_repeated_strings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 50, whole_characters: bool = False, carried: tuple[str, ...] = ()) -> DataFrame:
    """Each document without the strings that a document with a smaller id holds.

    Returns ``id_column, n_bytes, n_removed, n_spans, kept, row``: bytes in the
    text and removed from it, the number of maximal removed runs, the remaining
    bytes joined, and the ``carried`` columns as one struct. Removal is judged
    on the input texts. With ``whole_characters``, a character that a cut splits
    leaves ``kept`` as a whole. ``length`` is 24 or more. Texts are limited to 4 GiB.
    """
    if length < ANCHOR + 8:
        raise ValueError(f"length must be at least {ANCHOR + 8}")
    spark = docs.sparkSession
    row = F.struct(*carried) if carried else F.struct(F.lit(True).alias("present"))
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), utf8(text_column).alias("text"), row.alias("row")).withColumn("key", F.hash("text"))
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    # Few large buckets compress best, but every core should have some.
    buckets = max(min(2 * spark.sparkContext.defaultParallelism, -(-size // (1 << 20))), -(-size // BUCKET_BYTES), 1)
    dealt = texts.where("doc IS NOT NULL").select("doc", "key", "text").mapInArrow(_deal(buckets, length), "bucket int, blob binary")
    spans = dealt.repartitionById(buckets, F.col("bucket")).mapInArrow(_covered(length), "doc long, key int, start long, end long")
    packed = spans.groupBy("doc", "key").agg(F.collect_list(F.shiftleft("start", 32).bitwiseOR(F.col("end"))).alias("cuts"))
    squeezed = texts.mapInArrow(_squeeze, texts.schema)
    whole = squeezed.join(packed, ["doc", "key"], "left").select("doc", "text", "cuts", "row")
    schema = StructType.fromDDL("doc long, n_bytes long, n_removed long, n_spans long, kept binary").add("row", whole.schema["row"].dataType)
    return whole.mapInArrow(_cut(whole_characters), schema).withColumnRenamed("doc", id_column)
