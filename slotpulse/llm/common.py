"""Reading tables, staging intermediate ones, and walking Arrow text batches in bounded memory."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotpulse.scratch import scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a derived table once to the cluster's shared scratch folder and read it back.

    Later readers do not recompute it, and a lost executor costs no more than a
    re-read. The folder lives under ``spark.checkpoint.dir`` and follows that
    folder's retention.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(column: str) -> Column:
    """A text column as UTF-8 bytes, null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches so that ``column`` holds about ``max_bytes`` in each.

    Keeps the memory of vectorised work bounded whatever the batch size the
    session uses; a single longer value still comes alone.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = total = 0
        for i, size in enumerate(sizes):
            if i > start and total + size > max_bytes:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if batch.num_rows > start:
            yield batch.slice(start)


def release_memory() -> None:
    """Give freed memory back to the system.

    Spark keeps Python workers for later tasks. One that has held much would
    otherwise count with its largest size while it waits beside the next ones.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)
