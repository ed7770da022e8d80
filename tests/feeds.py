"""Building small envelope tables and staged stream batches for tests."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession

from slotpulse.sources.feeds import ENVELOPE_SCHEMA


def envelope_rows(messages, topic="slots-test", partition=0, start=dt.datetime(2024, 1, 1, 10, 0, 5), step_ms=10, first_offset=0):
    """Envelope tuples for a list of (message text or None, optional broker time) items."""
    rows = []
    for i, item in enumerate(messages):
        text, broker = item if isinstance(item, tuple) else (item, None)
        broker = broker or start + dt.timedelta(milliseconds=step_ms * i)
        value = None if text is None else text.encode("utf-8")
        rows.append((None, value, topic, partition, first_offset + i, broker, 1))
    return rows


def envelope_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def message(ts, node, flag, quoted=True):
    """One sensor message; made up for the test."""
    flag_json = f'"{flag}"' if quoted else str(flag)
    ts_json = "null" if ts is None else f'"{ts}"'
    return f'{{"timestamp":{ts_json},"nodeID":"{node}","payload":{{"occupied":{flag_json}}}}}'


def stage_batches(spark: SparkSession, batches, folder: str) -> list[str]:
    """Write one parquet file per batch, in order, so a file stream reads one per trigger."""
    paths = []
    for i, rows in enumerate(batches):
        path = f"{folder}/batch-{i:05d}"
        envelope_frame(spark, rows).coalesce(1).write.parquet(path)
        paths.append(path)
        time.sleep(0.02)
    return paths
