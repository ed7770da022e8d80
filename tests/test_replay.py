"""Event-time jobs replayed one trigger interval at a time, on a short stretch of a stored feed."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from slotpulse.plans import published, replays
from slotpulse.sources.feeds import ENVELOPE_SCHEMA, table_path
from slotpulse.streaming import replay
from tests.feeds import envelope_frame, envelope_rows, message
from tests.support import data_dir, diff_summary, duckdb_rows, norm_rows, spark_rows


@pytest.fixture
def short_feed(spark, workdir):
    """About four minutes of broker time, with a gap of a few intervals in it."""
    start = spark.read.schema(ENVELOPE_SCHEMA).parquet(table_path(data_dir(), "feed_fast2")).agg(F.min("timestamp")).first()[0]
    since = F.lit(start)
    age = F.unix_micros("timestamp") - F.unix_micros(since)
    feed = spark.read.schema(ENVELOPE_SCHEMA).parquet(table_path(data_dir(), "feed_fast2"))
    feed.where((age < 250_000_000) & ~age.between(100_000_000, 145_000_000)).coalesce(1).write.parquet(table_path(workdir, "feed_fast2"))
    return workdir


def _sql_rows(sql, folder):
    return norm_rows(duckdb_rows(sql.replace("FROM feed_fast2", f"FROM '{folder}/feed_fast2.parquet/*.parquet'"), folder))


@pytest.mark.parametrize("stops", [(), (0.2, 0.7)])
def test_records_and_their_interval_do_not_depend_on_stops(spark, short_feed, stops):
    got = norm_rows(spark_rows(replays.event_total_restart_batches(spark, short_feed, stops=stops)))
    want = _sql_rows(replays.FAST2_RECORDS_BY_INTERVAL_SQL, short_feed)
    assert got and got == want, diff_summary(got, want)


def test_provisional_records_come_with_every_changed_interval(spark, short_feed):
    got = norm_rows(spark_rows(replays.event_total_update_stream_records(spark, short_feed)))
    want = _sql_rows(replays.FAST2_PROVISIONAL_RECORDS_SQL, short_feed)
    assert got and got == want, diff_summary(got, want)


def test_held_totals_come_from_the_state_of_the_stopped_job(spark, short_feed):
    got = norm_rows(spark_rows(replays.pending_event_totals(spark, short_feed)))
    want = _sql_rows(published.FAST2_PENDING_SQL, short_feed)
    assert got and got == want, diff_summary(got, want)


def test_an_empty_feed_is_one_empty_interval(spark, workdir):
    feed = envelope_frame(spark, envelope_rows([]))
    intervals = replay.interval_feed(feed, workdir, 12.0)
    assert (intervals.first, intervals.last) == (0, 1)


def test_one_interval_is_read_by_several_tasks(spark, workdir):
    rng = random.Random(4)
    texts = [message("2024-01-01 10:00:05", f"{rng.getrandbits(128):032x}", i % 2) for i in range(20_000)]  # made-up readings
    rows = envelope_rows(texts, start=dt.datetime(2024, 1, 1, 10, 0, 1), step_ms=0)
    intervals = replay.interval_feed(envelope_frame(spark, rows), f"{workdir}/feed", 12.0)
    intervals.write(envelope_frame(spark, rows))
    files = replay.replay_session(spark).read.parquet(f"{workdir}/feed/stretch=0/interval={intervals.first}")
    per_task = [r["count"] for r in files.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == len(texts) + 1 and max(per_task) < len(texts) / 2


def test_each_stretch_is_written_by_one_task_in_order(spark, workdir, monkeypatch):
    monkeypatch.setattr(replay, "INTERVALS_PER_STRETCH", 4)
    start = dt.datetime(2024, 1, 1, 10, 0, 0)
    feed = envelope_frame(spark, envelope_rows([(None, start + dt.timedelta(seconds=12 * n)) for n in (0, 3, 8)]))
    intervals = replay.interval_feed(feed, f"{workdir}/feed", 12.0, stops=(0.5,))
    intervals.write(feed)
    found = []
    for stretch in intervals.stretches():
        files = sorted(Path(f"{workdir}/feed/stretch={stretch}").glob("interval=*/*.parquet"), key=lambda file: file.stat().st_mtime_ns)
        assert len({file.name.split("-")[1] for file in files}) == 1
        found.append([int(file.parent.name.removeprefix("interval=")) - intervals.first for file in files])
    assert found == [[0, 1, 2, 3], [4], [5, 6, 7], [8, 9]]
