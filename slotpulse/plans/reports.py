"""Data-quality and analytics jobs over the stored feeds and zone map."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotpulse.functions.clock import minute_tick, utc_instant
from slotpulse.operators import analytics, forecast, quality, sensors, stays
from slotpulse.operators.readings import decode_messages, type_readings
from slotpulse.plans import occupancy, tables
from slotpulse.plans.sql_fragments import readings_cte, with_ctes, zone_map_cte
from slotpulse.scratch import materialise, scratch_path
from slotpulse.sources.published import publish_once, read_published

DEFAULT_FORECAST_CUTOFF = "2026-03-02 11:00:00"
DEFAULT_FUTURE_ALLOWANCE_SECONDS = 60.0


def bad_message_quarantine(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Quarantine every feed record that cannot yield a clean reading.

    The quarantined records (``topic, partition, offset, reason,
    value_text``) are written to their own table at ``output`` (default: a
    fresh folder under the checkpoint root) as one write-once run, and this
    run's records are returned read back from it. The occupancy jobs keep
    reading every record; nothing is removed from the feeds.
    """
    typed = type_readings(decode_messages(tables.all_feeds(spark, data_dir), keep=("value",)))
    target = output or scratch_path(spark, "bad_message_quarantine")
    run = f"run-{uuid.uuid4().hex}"
    publish_once(quality.quarantine(typed), target, "run", run)
    published = read_published(spark, target, "run")
    return published.where(F.col("run").cast("string") == F.lit(run)).drop("run")


def zone_map_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defective zone-map lines: ``line_id, file, line_no, node_id, zone_id, issues``."""
    lines = tables.zone_lines(spark, data_dir).select("line_id", "file", "line_no")
    issues = quality.zone_map_issues(tables.zone_map(spark, data_dir))
    return issues.join(lines, "line_id", "inner").select("line_id", "file", "line_no", "node_id", "zone_id", "issues")


def unmapped_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live readings missing from zone sums, per node id (NULL included)."""
    return quality.unmapped_readings(tables.readings(spark, data_dir, tables.LIVE), tables.zone_map(spark, data_dir))


def zone_carpark_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tick, whether zone sums, unmapped and repeated-map readings add up to the car-park total."""
    jobs = occupancy.zone_occupancy(spark, data_dir), occupancy.carpark_tick_occupancy(spark, data_dir)
    return quality.reconcile(*jobs, tables.live_readings(spark, data_dir), tables.zone_map(spark, data_dir))


def parking_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live feed's parking stays per sensor, with start, end and length."""
    return stays.parking_stays(tables.readings(spark, data_dir))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once, per feed and node id."""
    decoded = decode_messages(tables.all_feeds(spark, data_dir), keep=("value",))
    return quality.duplicate_deliveries(decoded).select("topic", "node_id", "n_records", "n_distinct", "excess")


def sensor_report_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per live sensor: readings, ticks, most readings in one tick, occupied share."""
    return sensors.report_rate(tables.live_readings(spark, data_dir))


def future_reading_report(
    spark: SparkSession, data_dir: str, allowance_seconds: float = DEFAULT_FUTURE_ALLOWANCE_SECONDS
) -> DataFrame:
    """Live readings stamped further ahead of their broker arrival than the allowance."""
    ahead = quality.future_readings(tables.readings(spark, data_dir, tables.LIVE), allowance_seconds)
    return ahead.select("partition", "offset", "node_id", "event_time", "broker_time", "ahead_seconds")


def key_node_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose broker key differs from the node id inside the message."""
    decoded = decode_messages(tables.all_feeds(spark, data_dir), keep=("key",))
    return quality.key_node_mismatches(decoded)


def sensor_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every id in the zone map: zones, live readings and last tick."""
    return sensors.last_seen(tables.live_readings(spark, data_dir), tables.zone_map(spark, data_dir))


def feed_health_per_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per live tick: records and the defects behind NULLs and missing zone sums."""
    return quality.feed_health(tables.live_readings(spark, data_dir), tables.zone_map(spark, data_dir))


def slot_state_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupied slots per zone and tick from each slot's last known state."""
    ticks = tables.feed(spark, data_dir, tables.LIVE).select(minute_tick("timestamp").alias("tick"))
    return sensors.slot_states(tables.live_readings(spark, data_dir), tables.zone_map(spark, data_dir), ticks)


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of broker time: number of lags and their approximate quantiles."""
    return analytics.arrival_lag_quantiles(tables.readings(spark, data_dir, tables.LIVE))


def reporting_sensor_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per live tick: exact records and approximate distinct reporting sensors."""
    return analytics.sensors_per_tick(tables.live_readings(spark, data_dir))


def zone_fill_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone occupancy per tick divided by the zone's number of slots."""
    return analytics.fill_ratio(occupancy.zone_occupancy(spark, data_dir), tables.zone_map(spark, data_dir))


def zone_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's highest per-tick occupancy and when it first occurred."""
    return analytics.peak_occupancy(occupancy.zone_occupancy(spark, data_dir))


def occupancy_forecast(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_FORECAST_CUTOFF) -> DataFrame:
    """Forecast each zone's per-tick occupancy after ``cutoff`` (UTC) from earlier ticks.

    The zone series (one row per zone and tick, bounded by the time span) is
    materialised once, since the model's history and its targets both read it.
    """
    series = materialise(occupancy.zone_occupancy(spark, data_dir))
    return forecast.forecast_zone_occupancy(series, utc_instant(cutoff))


# Reference SQL (DuckDB, tables registered under their names) for the jobs above.

_THREE_FEEDS = (readings_cte("feed_live", "r1"), readings_cte("feed_fast2", "r2"), readings_cte("feed_fast3", "r3"))
_ALL_READINGS = "(SELECT * FROM r1 UNION ALL SELECT * FROM r2 UNION ALL SELECT * FROM r3)"

QUARANTINED_RECORDS_SQL = with_ctes(*_THREE_FEEDS) + f"""
SELECT topic, "partition", "offset",
       CASE WHEN "value" IS NULL OR octet_length("value") = 0 THEN 'no_value'
            WHEN obj IS NULL THEN 'not_json'
            WHEN node_id IS NULL THEN 'no_node'
            WHEN occupied IS NULL OR occupied NOT IN (0, 1) THEN 'bad_flag'
            WHEN event_time IS NULL THEN 'bad_time' END AS reason,
       value_text
FROM {_ALL_READINGS}
WHERE "value" IS NULL OR octet_length("value") = 0 OR obj IS NULL OR node_id IS NULL
   OR occupied IS NULL OR occupied NOT IN (0, 1) OR event_time IS NULL
"""

ZONE_MAP_DEFECTS_SQL = with_ctes(zone_map_cte("z")) + """,
flagged AS (
    SELECT z.*, l.file, l.line_no,
           min(zone_id) OVER (PARTITION BY node_id) AS zmin,
           max(zone_id) OVER (PARTITION BY node_id) AS zmax,
           min(line_id) OVER (PARTITION BY node_id, zone_id) AS first_line
    FROM z JOIN zone_lines l USING (line_id)
),
listed AS (
    SELECT line_id, file, line_no, node_id, zone_id,
           list_filter([
               CASE WHEN NOT coalesce(regexp_full_match(node_id, '[0-9a-f]{16}'), false) THEN 'bad_node' END,
               CASE WHEN node_id IS NOT NULL AND zmin <> zmax THEN 'conflict' END,
               CASE WHEN zone_id IS NULL THEN 'no_zone' END,
               CASE WHEN node_id IS NOT NULL AND zone_id IS NOT NULL AND line_id > first_line THEN 'repeated' END
           ], lambda x: x IS NOT NULL) AS issues
    FROM flagged
)
SELECT * FROM listed WHERE len(issues) > 0
"""

UNMAPPED_READINGS_SQL = with_ctes(readings_cte("feed_live", "r"), zone_map_cte("z")) + """
SELECT node_id, count(*)::BIGINT AS n_readings, sum(occupied)::BIGINT AS flag_sum,
       min(broker_time) AS first_seen, max(broker_time) AS last_seen
FROM r
WHERE node_id IS NULL OR node_id NOT IN (SELECT node_id FROM z WHERE node_id IS NOT NULL)
GROUP BY node_id
"""

TICK_RECONCILIATION_SQL = with_ctes(readings_cte("feed_live", "r"), zone_map_cte("z")) + """,
rows_per_node AS (SELECT node_id, count(*) AS k FROM z WHERE node_id IS NOT NULL GROUP BY node_id),
carpark AS (SELECT tick, coalesce(sum(occupied), 0) AS carpark_sum FROM r GROUP BY tick),
zone_sums AS (
    SELECT tick, sum(coalesce(s, 0)) AS zone_sum FROM (
        SELECT r.tick, z.zone_id, sum(r.occupied) AS s FROM r JOIN z ON r.node_id = z.node_id GROUP BY r.tick, z.zone_id
    ) GROUP BY tick
),
side AS (
    SELECT r.tick,
           sum(CASE WHEN m.k IS NULL THEN coalesce(r.occupied, 0) ELSE 0 END) AS unmapped_sum,
           sum(CASE WHEN m.k IS NOT NULL THEN coalesce(r.occupied, 0) * (m.k - 1) ELSE 0 END) AS extra_sum
    FROM r LEFT JOIN rows_per_node m ON r.node_id = m.node_id GROUP BY r.tick
)
SELECT c.tick AS processing_time, c.carpark_sum::BIGINT AS carpark_sum,
       coalesce(zs.zone_sum, 0)::BIGINT AS zone_sum, coalesce(sd.unmapped_sum, 0)::BIGINT AS unmapped_sum,
       coalesce(sd.extra_sum, 0)::BIGINT AS extra_sum,
       c.carpark_sum = coalesce(zs.zone_sum, 0) + coalesce(sd.unmapped_sum, 0) - coalesce(sd.extra_sum, 0) AS balanced
FROM carpark c LEFT JOIN zone_sums zs USING (tick) LEFT JOIN side sd USING (tick)
"""

SENSOR_STAYS_SQL = with_ctes(readings_cte("feed_live", "r")) + """,
states AS (
    SELECT node_id, event_time, max(occupied) AS taken FROM r
    WHERE node_id IS NOT NULL AND event_time IS NOT NULL AND occupied IN (0, 1) GROUP BY node_id, event_time
),
taken AS (SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY event_time) - row_number() OVER (PARTITION BY node_id, taken ORDER BY event_time) AS run FROM states),
stays AS (SELECT node_id, min(event_time) AS start_time, max(event_time) AS last_time, count(*) AS n_times FROM taken WHERE taken = 1 GROUP BY node_id, run)
SELECT s.node_id, s.start_time, min(f.event_time) AS end_time,
       (epoch_us(min(f.event_time)) - epoch_us(s.start_time)) / 60000000.0 AS minutes, s.n_times
FROM stays s LEFT JOIN states f ON f.node_id = s.node_id AND f.taken = 0 AND f.event_time > s.last_time
GROUP BY s.node_id, s.start_time, s.n_times
"""

REPEATED_DELIVERIES_SQL = with_ctes(*_THREE_FEEDS) + f"""
SELECT topic, node_id, count(*)::BIGINT AS n_records, count(DISTINCT "value")::BIGINT AS n_distinct,
       (count(*) - count(DISTINCT "value"))::BIGINT AS excess
FROM {_ALL_READINGS} WHERE "value" IS NOT NULL
GROUP BY topic, node_id HAVING count(*) > count(DISTINCT "value")
"""

SENSOR_RATES_SQL = with_ctes(readings_cte("feed_live", "r")) + """
SELECT node_id, sum(n)::BIGINT AS n_readings, count(*)::BIGINT AS n_ticks, max(n)::BIGINT AS max_per_tick,
       sum(n1)::DOUBLE / sum(n) AS occupied_share
FROM (SELECT node_id, tick, count(*) AS n, count(*) FILTER (WHERE occupied = 1) AS n1
      FROM r WHERE node_id IS NOT NULL GROUP BY node_id, tick)
GROUP BY node_id
"""

FUTURE_STAMPED_READINGS_SQL = with_ctes(readings_cte("feed_live", "r")) + """
SELECT "partition", "offset", node_id, event_time, broker_time,
       (epoch_us(event_time) - epoch_us(broker_time)) / 1000000.0 AS ahead_seconds
FROM r WHERE event_time > broker_time + INTERVAL 60 SECONDS
"""

KEY_NODE_DIFFERENCES_SQL = with_ctes(*_THREE_FEEDS) + f"""
SELECT topic, "partition", "offset", try(decode("key")) AS key_text, node_id
FROM {_ALL_READINGS}
WHERE try(decode("key")) IS NOT NULL AND node_id IS NOT NULL AND try(decode("key")) <> node_id
"""

MAPPED_SENSOR_CONTACT_SQL = with_ctes(readings_cte("feed_live", "r"), zone_map_cte("z")) + """
SELECT m.node_id, m.n_zones, coalesce(s.n, 0)::BIGINT AS n_readings, s.last_tick
FROM (SELECT node_id, count(DISTINCT zone_id)::BIGINT AS n_zones FROM z WHERE node_id IS NOT NULL GROUP BY node_id) m
LEFT JOIN (SELECT node_id, count(*) AS n, max(tick) AS last_tick FROM r GROUP BY node_id) s USING (node_id)
"""

TICK_DEFECT_COUNTS_SQL = with_ctes(readings_cte("feed_live", "r"), zone_map_cte("z")) + """
SELECT tick AS processing_time, count(*)::BIGINT AS n_records,
       count(*) FILTER (WHERE node_id IS NULL)::BIGINT AS n_null_node,
       count(*) FILTER (WHERE occupied IS NULL)::BIGINT AS n_null_flag,
       count(*) FILTER (WHERE event_time IS NULL)::BIGINT AS n_null_time,
       count(*) FILTER (WHERE node_id IS NOT NULL
                        AND node_id NOT IN (SELECT node_id FROM z WHERE node_id IS NOT NULL))::BIGINT AS n_unmapped
FROM r GROUP BY tick
"""

CARRIED_SLOT_STATES_SQL = with_ctes(readings_cte("feed_live", "r"), zone_map_cte("z")) + """,
last_in_tick AS (
    SELECT node_id, tick, occupied AS state FROM r
    WHERE node_id IS NOT NULL AND occupied IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY node_id, tick ORDER BY broker_time DESC, "partition" DESC, "offset" DESC) = 1
),
slots AS (SELECT DISTINCT zone_id, node_id FROM z WHERE zone_id IS NOT NULL AND node_id IS NOT NULL),
ticks AS (SELECT DISTINCT tick FROM r),
grid AS (SELECT s.zone_id, s.node_id, t.tick FROM slots s CROSS JOIN ticks t),
states AS (
    SELECT g.zone_id, g.node_id, g.tick, l.state
    FROM grid g ASOF LEFT JOIN last_in_tick l ON g.node_id = l.node_id AND g.tick >= l.tick
)
SELECT zone_id, tick AS processing_time,
       count(*) FILTER (WHERE state = 1)::BIGINT AS occupied_slots,
       count(state)::BIGINT AS known_slots,
       count(*)::BIGINT AS slots
FROM states GROUP BY zone_id, tick
"""

ZONE_FILL_SQL = with_ctes(readings_cte("feed_live", "r"), zone_map_cte("z")) + """,
sums AS (SELECT r.tick, z.zone_id, CAST(sum(r.occupied) AS INTEGER) AS zone_occupancy
         FROM r JOIN z ON r.node_id = z.node_id GROUP BY r.tick, z.zone_id),
slots AS (SELECT zone_id, count(DISTINCT node_id) AS slots FROM z
          WHERE zone_id IS NOT NULL AND node_id IS NOT NULL GROUP BY zone_id)
SELECT s.tick AS processing_time, s.zone_id, s.zone_occupancy, n.slots::BIGINT AS slots,
       s.zone_occupancy::DOUBLE / n.slots AS fill_ratio
FROM sums s JOIN slots n USING (zone_id)
"""

ZONE_PEAKS_SQL = with_ctes(readings_cte("feed_live", "r"), zone_map_cte("z")) + """,
sums AS (SELECT r.tick, z.zone_id, CAST(sum(r.occupied) AS INTEGER) AS occ
         FROM r JOIN z ON r.node_id = z.node_id GROUP BY r.tick, z.zone_id)
SELECT zone_id, max(occ) AS peak,
       min(tick) FILTER (WHERE occ = (SELECT max(occ) FROM sums s2 WHERE s2.zone_id IS NOT DISTINCT FROM sums.zone_id)) AS peak_time,
       count(*)::BIGINT AS n_ticks
FROM sums GROUP BY zone_id HAVING max(occ) IS NOT NULL
"""
