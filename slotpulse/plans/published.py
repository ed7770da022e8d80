"""What the streaming occupancy jobs publish, recomputed in batch.

A stored feed replayed through a streaming job gives a result fixed by the
data once the batches are fixed: live jobs run one micro-batch per one-minute
tick, and the replay-feed jobs one per trigger interval of broker time. Each
function here computes that published result over a whole stored feed in one
batch job, with the same decoding, grouping and encoding as the streaming
query (see :mod:`slotpulse.streaming.jobs`) and the lateness model of
:mod:`slotpulse.operators.lateness`. They serve backfills, audits and as the
reference a streaming run is checked against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotpulse.functions.clock import minute_tick, utc_instant
from slotpulse.functions.numbers import checked_int
from slotpulse.functions.wire import json_value
from slotpulse.operators import lateness, rollups
from slotpulse.operators.records import (
    carpark_event_records,
    carpark_tick_fields,
    carpark_tick_records,
    display_fields,
    display_records,
    zone_fields,
    zone_records,
)
from slotpulse.operators.enrich import zone_rows
from slotpulse.plans import occupancy, tables
from slotpulse.scratch import fits_broadcast
from slotpulse.plans.sql_fragments import ms_text, readings_cte, with_ctes

# Trigger intervals of the sped-up replay feeds (one event minute in ~12 s and ~6 s).
FAST2_TRIGGER_SECONDS = 12.0
FAST3_TRIGGER_SECONDS = 6.0
EVENT_DELAY_MS = 10


def zone_occupancy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the zone occupancy job: one per zone and tick, update mode."""
    return zone_records(occupancy.zone_occupancy(spark, data_dir))


def zone_occupancy_from_latest(spark: SparkSession, data_dir: str, start: str | None = None) -> DataFrame:
    """Zone job records when the job starts at the latest position at ``start``.

    Only records with a broker timestamp at or after ``start`` (ISO text, UTC
    without a zone) are read. Without ``start`` the whole feed is read.
    """
    readings = tables.live_readings(spark, data_dir)
    if start is not None:
        readings = readings.where(F.col("broker_time") >= utc_instant(start))
    return zone_records(rollups.zone_tick_occupancy(readings, tables.zone_map(spark, data_dir)))


def display_message_job(spark: SparkSession, data_dir: str, board_id: str = rollups.DEFAULT_BOARD_ID) -> DataFrame:
    """Records of the LED display job: one per tick, keyed by the board id."""
    return display_records(occupancy.display_message(spark, data_dir, board_id))


def carpark_tick_total_job(spark: SparkSession, data_dir: str, carpark_id: int = rollups.DEFAULT_CARPARK_ID) -> DataFrame:
    """Records of the per-tick car-park total job in append mode.

    Every tick with records except the newest one, which the 5 s watermark
    still withholds when the feed ends.
    """
    rows = occupancy.carpark_tick_occupancy(spark, data_dir, carpark_id)
    newest = rows.select(F.max("processing_time")).scalar()
    return carpark_tick_records(rows.where(F.col("processing_time") < newest))


def _event_total_records(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    trigger_seconds: float,
    carpark_id: int,
    lag: int = lateness.SPARK4_LAG,
) -> DataFrame:
    readings = tables.readings(spark, data_dir, feed)
    totals = lateness.published_event_totals(readings, trigger_seconds, delay_ms=EVENT_DELAY_MS, lag=lag)
    rows = totals.select(
        F.lit(carpark_id).cast("int").alias("carpark_id"),
        "event_time",
        checked_int(F.col("total"), "slot occupancy").alias("slot_occupancy"),
    )
    return carpark_event_records(rows)


def carpark_event_total_fast2_job(
    spark: SparkSession,
    data_dir: str,
    trigger_seconds: float = FAST2_TRIGGER_SECONDS,
    carpark_id: int = rollups.DEFAULT_CARPARK_ID,
) -> DataFrame:
    """Records of the second replay feed's per-timestamp job (append, 10 ms watermark)."""
    return _event_total_records(spark, data_dir, tables.FAST2, trigger_seconds, carpark_id)


def carpark_event_total_fast3_job(
    spark: SparkSession,
    data_dir: str,
    trigger_seconds: float = FAST3_TRIGGER_SECONDS,
    carpark_id: int = rollups.DEFAULT_CARPARK_ID,
) -> DataFrame:
    """Records of the third replay feed's per-timestamp job (append, 10 ms watermark)."""
    return _event_total_records(spark, data_dir, tables.FAST3, trigger_seconds, carpark_id)


def event_total_strict_cutoff(
    spark: SparkSession,
    data_dir: str,
    trigger_seconds: float = FAST2_TRIGGER_SECONDS,
    carpark_id: int = rollups.DEFAULT_CARPARK_ID,
) -> DataFrame:
    """Second replay feed's records under the older engines' stricter late cut-off.

    A reading is late against the largest event time of all earlier batches,
    not only those up to two batches back.
    """
    return _event_total_records(spark, data_dir, tables.FAST2, trigger_seconds, carpark_id, lag=lateness.STRICT_LAG)


def event_total_update_stream(
    spark: SparkSession, data_dir: str, trigger_seconds: float = FAST2_TRIGGER_SECONDS
) -> DataFrame:
    """Last value of every group the update-mode variant emits: ``event_time, slot_occupancy``.

    All groups of kept readings, the NULL event time and the newest ones
    included.
    """
    readings = tables.readings(spark, data_dir, tables.FAST2)
    totals = lateness.kept_event_totals(readings, trigger_seconds, delay_ms=EVENT_DELAY_MS)
    return totals.select("event_time", checked_int(F.col("total"), "slot occupancy").alias("slot_occupancy"))


def pending_event_totals(spark: SparkSession, data_dir: str, trigger_seconds: float = FAST2_TRIGGER_SECONDS) -> DataFrame:
    """Groups the append job still holds unpublished at the end of the feed."""
    readings = tables.readings(spark, data_dir, tables.FAST2)
    totals = lateness.pending_event_totals(readings, trigger_seconds, delay_ms=EVENT_DELAY_MS)
    return totals.select("event_time", checked_int(F.col("total"), "slot occupancy").alias("slot_occupancy"))


def late_reading_audit(spark: SparkSession, data_dir: str, trigger_seconds: float = FAST2_TRIGGER_SECONDS) -> DataFrame:
    """The second replay feed's readings the append job drops as late.

    Output: ``partition, offset, broker_time, node_id, occupied, event_time``.
    """
    readings = tables.readings(spark, data_dir, tables.FAST2)
    late = lateness.late_readings(readings, trigger_seconds, delay_ms=EVENT_DELAY_MS)
    return late.select("partition", "offset", "broker_time", "node_id", "occupied", "event_time")


def occupancy_service(
    spark: SparkSession,
    data_dir: str,
    fast2_trigger_seconds: float = FAST2_TRIGGER_SECONDS,
    fast3_trigger_seconds: float = FAST3_TRIGGER_SECONDS,
    carpark_id: int = rollups.DEFAULT_CARPARK_ID,
    board_id: str = rollups.DEFAULT_BOARD_ID,
) -> DataFrame:
    """Everything the five-query service publishes, tagged with the query name.

    Output: ``query, key, value``. Feeds are never merged; each query's rows
    are that query's own result. The three live-feed results come from one
    aggregation of the live feed (zone and car-park totals as two grouping
    sets, see :func:`rollups.live_totals`), each aggregated row emitting its
    records, so the live feed is read and parsed once. The newest tick, which
    the append job withholds, is found from broker times alone.
    """
    newest = tables.feed(spark, data_dir, tables.LIVE).select(F.max(minute_tick("timestamp"))).scalar()
    sums = rollups.node_sums(tables.live_readings(spark, data_dir), "tick")
    totals = rollups.live_totals(sums, tables.zone_map(spark, data_dir))
    is_zone = (F.col("set_id") == rollups.ZONE_SET_ID) & F.col("matched")
    is_tick = F.col("set_id") == rollups.TICK_SET_ID
    zone_record = F.struct(
        F.lit("zone_occupancy_job").alias("query"),
        F.col("zone_id").cast("string").alias("key"),
        json_value(zone_fields("tick", "zone_id", checked_int(F.col("zone_total"), "zone occupancy"))).alias("value"),
    )
    display_record = F.struct(
        F.lit("display_message_job").alias("query"),
        F.lit(board_id).alias("key"),
        json_value(display_fields(F.lit(board_id), rollups.display_text(F.col("carpark_total")))).alias("value"),
    )
    carpark_record = F.struct(
        F.lit("carpark_tick_total_job").alias("query"),
        F.lit(str(carpark_id)).alias("key"),
        json_value(
            carpark_tick_fields(
                F.lit(carpark_id).cast("int"), "tick", checked_int(F.col("carpark_total"), "slot occupancy")
            )
        ).alias("value"),
    )
    live = totals.select(
        F.explode(
            F.array(
                F.when(is_zone, zone_record),
                F.when(is_tick, display_record),
                F.when(is_tick & (F.col("tick") < newest), carpark_record),
            )
        ).alias("record")
    ).where(F.col("record").isNotNull()).select("record.*")
    replays = [
        ("carpark_event_total_fast2_job", carpark_event_total_fast2_job(spark, data_dir, fast2_trigger_seconds, carpark_id)),
        ("carpark_event_total_fast3_job", carpark_event_total_fast3_job(spark, data_dir, fast3_trigger_seconds, carpark_id)),
    ]
    out = live
    for name, df in replays:
        out = out.unionByName(df.select(F.lit(name).alias("query"), "key", "value"))
    return out


# Reference SQL (DuckDB, tables registered under their names) for the jobs above.

def _kept_groups_sql(table: str, trigger_seconds: float, lag: int) -> str:
    """CTEs ending in ``kept``: per event time, sums of the readings a watermarked job keeps."""
    step = int(round(trigger_seconds * 1_000_000))
    return with_ctes(readings_cte(table, "r")) + f""",
stamped AS (SELECT *, epoch_us(broker_time) // {step} AS batch FROM r),
per_batch AS (SELECT batch, max(event_time) AS batch_max FROM stamped GROUP BY batch),
cutoffs AS (
    SELECT batch, max(batch_max) OVER (ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND {lag} PRECEDING)
                  - INTERVAL {EVENT_DELAY_MS} MILLISECONDS AS cutoff
    FROM per_batch
),
marked AS (
    SELECT s.*, coalesce(s.event_time <= c.cutoff, false) AS late
    FROM stamped s JOIN cutoffs c USING (batch)
),
final_wm AS (SELECT max(event_time) - INTERVAL {EVENT_DELAY_MS} MILLISECONDS AS wm FROM r),
kept AS (
    SELECT event_time, CAST(sum(occupied) AS INTEGER) AS s FROM marked WHERE NOT late GROUP BY event_time
)
"""


def _published_records_sql(table: str, trigger_seconds: float, lag: int = lateness.SPARK4_LAG) -> str:
    return _kept_groups_sql(table, trigger_seconds, lag) + f"""
SELECT '1' AS key,
       '{{"carparkID":1,"event-time":"' || {ms_text('event_time')} || '"'
       || coalesce(',"slotOccupancy":' || CAST(s AS VARCHAR), '') || '}}' AS value
FROM kept WHERE event_time <= (SELECT wm FROM final_wm)
"""


ZONE_JOB_RECORDS_SQL = occupancy.ZONE_RECORDS_SQL

DISPLAY_JOB_RECORDS_SQL = with_ctes(readings_cte("feed_live", "r")) + """
SELECT '80:7d:3a:f3:91:c0' AS key,
       '{"nodeID":"80:7d:3a:f3:91:c0"' || coalesce(',"text":" ' || CAST(n AS VARCHAR) || '  "', '') || '}' AS value
FROM (SELECT tick, sum(occupied) AS n FROM r GROUP BY tick)
"""

TICK_TOTAL_JOB_RECORDS_SQL = with_ctes(readings_cte("feed_live", "r")) + f"""
SELECT '1' AS key,
       '{{"carparkID":1,"processing-time":"' || {ms_text('tick')} || '"'
       || coalesce(',"slotOccupancy":' || CAST(s AS VARCHAR), '') || '}}' AS value
FROM (SELECT tick, CAST(sum(occupied) AS INTEGER) AS s FROM r GROUP BY tick)
WHERE tick < (SELECT max(tick) FROM r)
"""

FAST2_JOB_RECORDS_SQL = _published_records_sql("feed_fast2", FAST2_TRIGGER_SECONDS)
FAST3_JOB_RECORDS_SQL = _published_records_sql("feed_fast3", FAST3_TRIGGER_SECONDS)
FAST2_STRICT_RECORDS_SQL = _published_records_sql("feed_fast2", FAST2_TRIGGER_SECONDS, lateness.STRICT_LAG)

FAST2_UPDATE_FINAL_SQL = _kept_groups_sql("feed_fast2", FAST2_TRIGGER_SECONDS, lateness.SPARK4_LAG) + """
SELECT event_time, s AS slot_occupancy FROM kept
"""

FAST2_PENDING_SQL = _kept_groups_sql("feed_fast2", FAST2_TRIGGER_SECONDS, lateness.SPARK4_LAG) + """
SELECT event_time, s AS slot_occupancy FROM kept
WHERE event_time IS NULL OR event_time > (SELECT wm FROM final_wm)
"""

FAST2_LATE_READINGS_SQL = _kept_groups_sql("feed_fast2", FAST2_TRIGGER_SECONDS, lateness.SPARK4_LAG) + """
SELECT "partition", "offset", broker_time, node_id, occupied, event_time FROM marked WHERE late
"""

SERVICE_RECORDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS query, key, value FROM ({sql})"
    for name, sql in [
        ("zone_occupancy_job", ZONE_JOB_RECORDS_SQL),
        ("display_message_job", DISPLAY_JOB_RECORDS_SQL),
        ("carpark_tick_total_job", TICK_TOTAL_JOB_RECORDS_SQL),
        ("carpark_event_total_fast2_job", FAST2_JOB_RECORDS_SQL),
        ("carpark_event_total_fast3_job", FAST3_JOB_RECORDS_SQL),
    ]
)
