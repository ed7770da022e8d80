"""Convert legacy ARC web archives to WARC, and read WARC files back.

An ARC file opens with a version block that names its record fields. Version 1
headers hold URL, IP address, date, content type and length; version 2 adds
result code, checksum, location, offset and file name before the length. The
declared length, not any separator, ends a record. The converter makes up what
WARC wants beyond that: record ids, ISO dates, types and SHA-1 digests. Records
with equal payloads become revisits of the one with the largest key.

Spark's text writer stores the WARC files, with the blank lines that end a
record as line separator, so any file system that Spark knows will do. Each
file is one gzip stream.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotpulse.llm.common import staged

FIELDS = {1: 5, 2: 10}  # header fields by ARC version
MAX_BROADCAST_PAYLOADS = 200_000
END = "\r\n\r\n"
PARSED = "key long, record_id string, url string, ip string, date string, content_type string, http string, payload binary, payload_bytes long, payload_digest string"


def parse_arc(content: bytes) -> Iterator[dict]:
    """The records of one ARC file after its version block; a cut-off last record is left out.

    Fields are counted from the end, so URLs may hold spaces.
    """
    source, version = io.BytesIO(content), 1
    while line := source.readline():
        if not line.strip():
            continue
        fields = line.rstrip(b"\r\n").decode("utf-8", "replace").rsplit(" ", FIELDS[version] - 1)
        if line.startswith(b"filedesc://"):
            fields = line.decode("utf-8", "replace").split()
        if len(fields) < 5 or not fields[-1].isdigit():
            raise ValueError(f"not an ARC header: {line[:200]!r}")
        block = source.read(int(fields[-1]))
        if len(block) < int(fields[-1]):
            return
        if line.startswith(b"filedesc://"):
            version = int(block.split(None, 1)[0])
        else:
            yield {"url": fields[0], "ip": fields[1], "date": fields[2], "content_type": fields[3], "block": block}


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def iso_date(date: str) -> str:
    """An ARC date of up to 14 digits as a WARC date; missing parts start at their least value."""
    digits = re.sub(r"\D", "", date)[:14]
    full = digits + "19700101000000"[len(digits) :]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:]}Z"


def convert(archives: DataFrame, folder: str, key_header: str, min_revisit_bytes: int = 0) -> None:
    """Write the records of ARC files (``content``) as WARC files to the new folder ``folder``.

    ``key_header`` names the archived HTTP header with each record's integer
    key. Of equal payloads of at least ``min_revisit_bytes`` bytes, the record
    with the largest key stays a response and the others refer to it. Null
    contents and files without records add nothing.
    """
    pattern = re.compile(rb"(?im)^" + re.escape(key_header.encode()) + rb":\s*(-?\d+)")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for r in parse_arc(content.as_py() or b""):
                    http, gap, payload = r["block"].partition(b"\r\n\r\n")
                    if not gap or not http.startswith(b"HTTP/"):
                        http, payload = b"", r["block"]
                    digest, found = sha1_base32(payload), pattern.search(http)
                    key = int(found[1]) if found else None
                    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{r['url']} {r['date']} {key} {digest}")
                    rows.append((key, f"<urn:uuid:{name}>", r["url"], r["ip"], iso_date(r["date"]), r["content_type"], http.decode("utf-8", "replace"), payload, len(payload), digest))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = [c.split()[0] for c in PARSED.split(", ")]
    types = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]] for c in PARSED.split(", ")]
    records = staged(archives.select("content").mapInArrow(run, PARSED), "archived-records")

    repeated = records.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("payload_digest").agg(F.max_by("record_id", "key").alias("first_id"), F.count("*").alias("n"))
    repeated = staged(repeated.where("n > 1").drop("n"), "repeated-payloads")
    lookup = F.broadcast(repeated) if repeated.count() <= MAX_BROADCAST_PAYLOADS else repeated
    joined = records.join(lookup, "payload_digest", "left").withColumn("revisit", F.coalesce(F.col("first_id") != F.col("record_id"), F.lit(False)))

    http = F.when(F.col("http") != "", F.concat("http", F.lit(END))).otherwise("").cast("binary")
    block = F.when(F.col("revisit"), http).otherwise(F.concat(http, "payload"))
    headers = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), "record_id"),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Date: "), "date"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.concat(F.lit("X-Payload-Length: "), "payload_bytes"),
        F.when(F.col("revisit"), F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "), "first_id")),
        F.concat(F.lit("Content-Type: "), F.when(F.col("http") != "", "application/http; msgtype=response").otherwise(F.col("content_type"))),
        F.concat(F.lit("Content-Length: "), F.octet_length("block")),
    )
    whole = joined.withColumn("block", block).select(F.concat(F.concat(headers, F.lit(END)).cast("binary"), "block").cast("string").alias("value"))
    whole.write.option("lineSep", END).option("compression", "gzip").text(folder)


def parse_warc(source: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of a WARC stream."""
    while line := source.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:200]!r}")
        headers = {}
        while (line := source.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.lower()] = value.strip()
        yield headers, source.read(int(headers["content-length"]))


def read_warc(spark: SparkSession, folder: str, key_header: str) -> DataFrame:
    """``key, record_id, record_type, refers_to, payload_bytes, payload_digest`` of each record in a folder's WARC files.

    Size and digest are taken from a response's stored payload; a revisit declares its own.
    """
    pattern = re.compile(rb"(?im)^" + re.escape(key_header.encode()) + rb":\s*(-?\d+)")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for headers, block in parse_warc(gzip.open(io.BytesIO(content.as_py()))):
                    http, gap, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
                    size, digest = len(payload), sha1_base32(payload)
                    if headers["warc-type"] == "revisit":
                        size, digest = int(headers["x-payload-length"]), headers["warc-payload-digest"].removeprefix("sha1:")
                    key = pattern.search(http)
                    rows.append((int(key[1]) if key else None, headers["warc-record-id"], headers["warc-type"], headers.get("warc-refers-to"), size, digest))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), *[pa.string()] * 3, pa.int64(), pa.string()])], ["key", "record_id", "record_type", "refers_to", "payload_bytes", "payload_digest"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt.gz").load(folder).select("content")
    return files.mapInArrow(run, "key long, record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string")


def payload_records(archives: DataFrame, folder: str, key_header: str) -> DataFrame:
    """Convert ARC files, read the WARC files back, and name what each revisit refers to by its key.

    A record that is stored twice gives two rows.
    """
    convert(archives, folder, key_header)
    records = staged(read_warc(archives.sparkSession, folder, key_header), "warc-records")
    named = records.join(records.select(F.col("refers_to").alias("record_id")).distinct(), "record_id", "left_semi")
    firsts = named.groupBy(F.col("record_id").alias("refers_to")).agg(F.max("key").alias("first_key"))
    return records.join(firsts, "refers_to", "left").select("key", "payload_bytes", "payload_digest", "record_type", F.col("first_key").alias("refers_to"))
