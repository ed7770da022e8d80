"""Occupancy jobs in batch form over stored feeds.

These recompute, from the stored broker dumps, exactly what the streaming jobs
publish: per zone and tick, per car park and tick, per exact sensor timestamp,
and the LED display text. Ticks come from the repeatable one-minute batch
clock (see :func:`slotpulse.functions.clock.minute_tick`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotpulse.functions.clock import as_utc, broker_time_range, utc_instant
from slotpulse.operators import rollups
from slotpulse.operators.enrich import enrich_with_zone
from slotpulse.operators.records import carpark_event_records, zone_records
from slotpulse.plans import tables
from slotpulse.plans.sql_fragments import ms_text, readings_cte, with_ctes, zone_map_cte
from slotpulse.scratch import scratch_path
from slotpulse.sources.published import publish, read_published
from slotpulse.streaming.jobs import DEFAULT_TOPICS
from slotpulse.streaming.sinks import BATCH_KEY


def zone_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live readings joined to their zones, one row per reading and map row.

    Output: ``partition, offset, node_id, occupied, tick, zone_id``.
    """
    joined = enrich_with_zone(tables.live_readings(spark, data_dir), tables.zone_map(spark, data_dir))
    return joined.select("partition", "offset", "node_id", "occupied", "tick", "zone_id")


def zone_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy per zone and tick: ``processing_time, zone_id, zone_occupancy``."""
    return rollups.zone_tick_occupancy(tables.live_readings(spark, data_dir), tables.zone_map(spark, data_dir))


def carpark_tick_occupancy(spark: SparkSession, data_dir: str, carpark_id: int = rollups.DEFAULT_CARPARK_ID) -> DataFrame:
    """Car-park occupancy per tick: ``carpark_id, processing_time, slot_occupancy``."""
    return rollups.carpark_tick_occupancy(tables.live_readings(spark, data_dir), carpark_id)


def display_message(spark: SparkSession, data_dir: str, board_id: str = rollups.DEFAULT_BOARD_ID) -> DataFrame:
    """LED display text per tick: ``processing_time, node_id, text``."""
    return rollups.display_messages(tables.live_readings(spark, data_dir), board_id)


def _replay_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.readings(spark, data_dir, tables.FAST2).unionByName(tables.readings(spark, data_dir, tables.FAST3))


def carpark_event_occupancy(spark: SparkSession, data_dir: str, carpark_id: int = rollups.DEFAULT_CARPARK_ID) -> DataFrame:
    """Per replay feed, occupancy per exact sensor timestamp, nothing dropped.

    Output: ``topic, carpark_id, event_time, slot_occupancy``.
    """
    return rollups.carpark_event_occupancy(_replay_readings(spark, data_dir), carpark_id)


def event_total_records(spark: SparkSession, data_dir: str, carpark_id: int = rollups.DEFAULT_CARPARK_ID) -> DataFrame:
    """The second replay feed's per-timestamp totals as keyed JSON records."""
    rows = rollups.carpark_event_occupancy(tables.readings(spark, data_dir, tables.FAST2), carpark_id)
    return carpark_event_records(rows)


def zone_event_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per replay feed, occupancy per zone and exact sensor timestamp.

    Output: ``topic, zone_id, event_time, zone_occupancy``.
    """
    return rollups.zone_event_occupancy(_replay_readings(spark, data_dir), tables.zone_map(spark, data_dir))


def zone_occupancy_backfill(
    spark: SparkSession,
    data_dir: str,
    start: str | dt.datetime | None = None,
    end: str | dt.datetime | None = None,
    output: str | None = None,
    topic: str = DEFAULT_TOPICS["zone_occupancy_job"],
) -> DataFrame:
    """Recompute the zone records for ticks in ``[start, end)`` and write them.

    ``start`` and ``end`` are ISO texts (or datetimes) read as UTC without a zone;
    either may be omitted for an open end. The records of one range are
    published to ``output`` as one unit named after the range's instants (see
    :mod:`slotpulse.sources.published`), beside the micro-batches of a stream
    that writes there. A second backfill of the same range replaces the first
    for readers. Without ``output`` a fresh folder under the checkpoint root
    is used. Returns the range's published records: ``key, value``.
    """
    lo, hi = broker_time_range(start, end)
    readings = tables.live_readings(spark, data_dir)
    if lo is not None:
        readings = readings.where(F.col("broker_time") >= utc_instant(lo))
    if hi is not None:
        readings = readings.where(F.col("broker_time") < utc_instant(hi))
    rows = rollups.zone_tick_occupancy(readings, tables.zone_map(spark, data_dir))
    rows = rows.where(_tick_range(F.col("processing_time"), start, end))
    target = output or scratch_path(spark, "zone_occupancy_backfill")
    label = _range_label(start, end)
    publish(zone_records(rows).select(F.lit(topic).alias("topic"), "key", "value"), target, BATCH_KEY, label)
    published = read_published(spark, target, BATCH_KEY)
    return published.where(F.col(BATCH_KEY).cast("string") == F.lit(label)).select("key", "value")


def _range_label(start, end) -> str:
    """One label for each range of instants, however its ends are written."""

    def text(value, open_end: str) -> str:
        return open_end if value is None else f"{as_utc(value):%Y%m%dT%H%M%S.%fZ}"

    return f"range_{text(start, 'begin')}_{text(end, 'end')}"


def _tick_range(ts: F.Column, start: str | None, end: str | None) -> F.Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= utc_instant(start))
    if end is not None:
        cond = cond & (ts < utc_instant(end))
    return cond


# Reference SQL (DuckDB, tables registered under their names) for the jobs above.

ZONE_ENRICHED_READINGS_SQL = with_ctes(readings_cte("feed_live", "r"), zone_map_cte("zone_map")) + """
SELECT r."partition", r."offset", r.node_id, r.occupied, r.tick, z.zone_id
FROM r JOIN zone_map z ON r.node_id = z.node_id
"""

ZONE_TICK_SUMS_SQL = with_ctes(readings_cte("feed_live", "r"), zone_map_cte("zone_map")) + """
SELECT r.tick AS processing_time, z.zone_id, CAST(sum(r.occupied) AS INTEGER) AS zone_occupancy
FROM r JOIN zone_map z ON r.node_id = z.node_id
GROUP BY z.zone_id, r.tick
"""

CARPARK_TICK_SUMS_SQL = with_ctes(readings_cte("feed_live", "r")) + """
SELECT 1 AS carpark_id, tick AS processing_time, CAST(sum(occupied) AS INTEGER) AS slot_occupancy
FROM r GROUP BY tick
"""

DISPLAY_TEXT_PER_TICK_SQL = with_ctes(readings_cte("feed_live", "r")) + """
SELECT tick AS processing_time, '80:7d:3a:f3:91:c0' AS node_id, ' ' || CAST(sum(occupied) AS VARCHAR) || '  ' AS text
FROM r GROUP BY tick
"""

REPLAY_EVENT_SUMS_SQL = with_ctes(readings_cte("feed_fast2", "r2"), readings_cte("feed_fast3", "r3")) + """
SELECT topic, 1 AS carpark_id, event_time, CAST(sum(occupied) AS INTEGER) AS slot_occupancy
FROM (SELECT topic, event_time, occupied FROM r2 UNION ALL SELECT topic, event_time, occupied FROM r3)
GROUP BY topic, event_time
"""

FAST2_EVENT_RECORDS_SQL = with_ctes(readings_cte("feed_fast2", "r")) + f"""
SELECT '1' AS key,
       '{{"carparkID":1' || coalesce(',"event-time":"' || {ms_text('event_time')} || '"', '')
       || coalesce(',"slotOccupancy":' || CAST(s AS VARCHAR), '') || '}}' AS value
FROM (SELECT event_time, CAST(sum(occupied) AS INTEGER) AS s FROM r GROUP BY event_time)
"""

REPLAY_ZONE_EVENT_SUMS_SQL = with_ctes(
    readings_cte("feed_fast2", "r2"), readings_cte("feed_fast3", "r3"), zone_map_cte("zone_map")
) + """
SELECT r.topic, z.zone_id, r.event_time, CAST(sum(r.occupied) AS INTEGER) AS zone_occupancy
FROM (SELECT topic, node_id, event_time, occupied FROM r2 UNION ALL SELECT topic, node_id, event_time, occupied FROM r3) r
JOIN zone_map z ON r.node_id = z.node_id
GROUP BY r.topic, z.zone_id, r.event_time
"""

ZONE_RECORDS_SQL = with_ctes(readings_cte("feed_live", "r"), zone_map_cte("zone_map")) + f"""
SELECT CAST(zone_id AS VARCHAR) AS key,
       '{{"processing-time":"' || {ms_text('tick')} || '"'
       || coalesce(',"zoneID":' || CAST(zone_id AS VARCHAR), '')
       || coalesce(',"zoneOccupancy":' || CAST(s AS VARCHAR), '') || '}}' AS value
FROM (SELECT z.zone_id, r.tick, CAST(sum(r.occupied) AS INTEGER) AS s
      FROM r JOIN zone_map z ON r.node_id = z.node_id GROUP BY z.zone_id, r.tick)
"""
