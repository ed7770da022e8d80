"""Event-time jobs streamed over a stored feed at its original pace.

Unlike the batch recomputations in :mod:`slotpulse.plans.published`, these run
the real streaming queries, with one micro-batch per trigger interval, and show
when each record is published. A run takes as many micro-batches as the feed has
intervals, so it lasts minutes however small the feed is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotpulse.functions.numbers import checked_int
from slotpulse.operators import lateness
from slotpulse.plans import published, tables
from slotpulse.plans.sql_fragments import ms_text
from slotpulse.streaming import jobs
from slotpulse.streaming.replay import replay_job


def event_total_restart_batches(spark: SparkSession, data_dir: str, trigger_seconds: float = published.FAST2_TRIGGER_SECONDS, stops: tuple[float, ...] = (0.5,)) -> DataFrame:
    """The second replay feed's totals per sensor time, and the interval that published each.

    The job is stopped after each share of the feed in ``stops`` and goes on
    from its checkpoint; no row depends on them. Output: ``batch_time, key, value``.
    """
    feed = tables.feed(spark, data_dir, tables.FAST2)
    trigger = f"{trigger_seconds} seconds"
    run = replay_job(feed, lambda stream: jobs.carpark_event_total_job("event_total_restart_batches", stream, trigger), trigger_seconds, stops)
    return run.records.select("batch_time", "key", "value")


def event_total_update_stream_records(spark: SparkSession, data_dir: str, trigger_seconds: float = published.FAST2_TRIGGER_SECONDS) -> DataFrame:
    """Every provisional total of the second replay feed, and the interval that sent it.

    A total is sent again by each interval with a reading for it that was not
    late, also if the sum stays the same. Output: ``batch_time, key, value``.
    """
    feed = tables.feed(spark, data_dir, tables.FAST2)
    trigger = f"{trigger_seconds} seconds"
    run = replay_job(feed, lambda stream: jobs.event_total_update_job("event_total_update_stream_records", stream, trigger), trigger_seconds)
    return run.records.select("batch_time", "key", "value")


def pending_event_totals(spark: SparkSession, data_dir: str, trigger_seconds: float = published.FAST2_TRIGGER_SECONDS) -> DataFrame:
    """The totals that the second replay feed's job still holds when the feed has ended.

    Read from the state of the stopped job, in its checkpoint. Output:
    ``event_time, slot_occupancy``; readings without a time are never published
    and form the row with a NULL ``event_time``.
    """
    feed = tables.feed(spark, data_dir, tables.FAST2)
    trigger = f"{trigger_seconds} seconds"
    run = replay_job(feed, lambda stream: jobs.carpark_event_total_job("pending_event_totals", stream, trigger), trigger_seconds)
    held = spark.read.format("statestore").load(run.checkpoint)
    return held.select("key.event_time", checked_int(F.col("value.sum"), "slot occupancy").alias("slot_occupancy"))


# Reference SQL (DuckDB, tables registered under their names) for the runs above.
_STEP = round(published.FAST2_TRIGGER_SECONDS * 1_000_000)
_GROUPS = published._kept_groups_sql("feed_fast2", published.FAST2_TRIGGER_SECONDS, lateness.SPARK4_LAG)
_VALUE = f"""'{{"carparkID":1' || coalesce(',"event-time":"' || {ms_text('event_time')} || '"', '')
       || coalesce(',"slotOccupancy":' || CAST(s AS VARCHAR), '') || '}}'"""

FAST2_RECORDS_BY_INTERVAL_SQL = _GROUPS + f""",
closed AS (
    SELECT batch + 1 AS batch, max(batch_max) OVER (ORDER BY batch) - INTERVAL {published.EVENT_DELAY_MS} MILLISECONDS AS mark
    FROM per_batch
)
SELECT make_timestamptz((min(closed.batch) + 1) * {_STEP}) AS batch_time, '1' AS key, {_VALUE} AS value
FROM kept JOIN closed ON event_time <= mark GROUP BY event_time, s
"""

FAST2_PROVISIONAL_RECORDS_SQL = _GROUPS + f""",
sent AS (SELECT batch, event_time, sum(occupied) AS flags FROM marked WHERE NOT late GROUP BY batch, event_time),
running AS (SELECT batch, event_time, CAST(sum(flags) OVER (PARTITION BY event_time ORDER BY batch) AS INTEGER) AS s FROM sent)
SELECT make_timestamptz((batch + 1) * {_STEP}) AS batch_time, '1' AS key, {_VALUE} AS value FROM running
"""
