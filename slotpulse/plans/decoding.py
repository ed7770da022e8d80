"""Decoding jobs: from broker records to typed readings, step by step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotpulse.functions.clock import minute_tick
from slotpulse.functions.messages import flag_to_int, text_to_event_time
from slotpulse.operators.readings import decode_messages, unwrap_envelope
from slotpulse.plans import tables
from slotpulse.plans.sql_fragments import (
    decoded_cte,
    event_time_expr,
    flag_expr,
    readings_cte,
    tick_expr,
    with_ctes,
    zone_map_cte,
)


def envelope_unwrap(spark: SparkSession, data_dir: str, feed: str = tables.LIVE) -> DataFrame:
    """Message text of every record of one feed: ``partition, offset, value_text``."""
    return unwrap_envelope(tables.feed(spark, data_dir, feed))


def message_decode(spark: SparkSession, data_dir: str, feed: str = tables.LIVE) -> DataFrame:
    """Parsed message fields as text: ``partition, offset, ts_text, node_id, occupied_text``."""
    return tables.decoded(spark, data_dir, feed).select("partition", "offset", "ts_text", "node_id", "occupied_text")


def _all_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_messages(tables.all_feeds(spark, data_dir))


def flag_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct flag text over the three feeds with its lenient INT value.

    Output: ``occupied_text, occupied, n_records``; NULL text is one row.
    """
    counts = _all_decoded(spark, data_dir).groupBy("occupied_text").agg(F.count(F.lit(1)).alias("n_records"))
    return counts.select("occupied_text", flag_to_int("occupied_text").alias("occupied"), "n_records")


def event_time_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct sensor timestamp text over the three feeds with its event time.

    Output: ``ts_text, event_time, n_records``; NULL text is one row.
    """
    counts = _all_decoded(spark, data_dir).groupBy("ts_text").agg(F.count(F.lit(1)).alias("n_records"))
    return counts.select("ts_text", text_to_event_time("ts_text").alias("event_time"), "n_records")


def decode_readings(spark: SparkSession, data_dir: str, feed: str = tables.LIVE) -> DataFrame:
    """One typed reading per record of one feed.

    Output: ``topic, partition, offset, broker_time, node_id, occupied, event_time``.
    """
    return tables.readings(spark, data_dir, feed)


def batch_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-minute batch tick of every live record: ``partition, offset, tick``."""
    return tables.feed(spark, data_dir, tables.LIVE).select("partition", "offset", minute_tick("timestamp").alias("tick"))


def zone_map_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone map read by position: ``line_id, node_id, zone_id``."""
    return tables.zone_map(spark, data_dir)


# Reference SQL (DuckDB, tables registered under their names) for the jobs above.

MESSAGE_FIELDS_SQL = with_ctes(decoded_cte("feed_live", "d")) + """
SELECT "partition", "offset", ts_text, node_id, occupied_text FROM d
"""

FLAG_VALUES_SQL = with_ctes(
    decoded_cte("feed_live", "d1"), decoded_cte("feed_fast2", "d2"), decoded_cte("feed_fast3", "d3")
) + f"""
SELECT occupied_text, {flag_expr('occupied_text')} AS occupied, count(*)::BIGINT AS n_records
FROM (SELECT occupied_text FROM d1 UNION ALL SELECT occupied_text FROM d2 UNION ALL SELECT occupied_text FROM d3)
GROUP BY occupied_text
"""

EVENT_TIME_VALUES_SQL = with_ctes(
    decoded_cte("feed_live", "d1"), decoded_cte("feed_fast2", "d2"), decoded_cte("feed_fast3", "d3")
) + f"""
SELECT ts_text, {event_time_expr('ts_text')} AS event_time, count(*)::BIGINT AS n_records
FROM (SELECT ts_text FROM d1 UNION ALL SELECT ts_text FROM d2 UNION ALL SELECT ts_text FROM d3)
GROUP BY ts_text
"""

LIVE_READINGS_SQL = with_ctes(readings_cte("feed_live", "r")) + """
SELECT topic, "partition", "offset", broker_time, node_id, occupied, event_time FROM r
"""

LIVE_TICKS_SQL = f"""
SELECT "partition", "offset", {tick_expr('"timestamp"')} AS tick FROM feed_live
"""

ZONE_MAP_ROWS_SQL = with_ctes(zone_map_cte("z")) + """
SELECT line_id, node_id, zone_id FROM z
"""
