"""Jobs over a feed that several car parks share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotpulse.functions.clock import epoch_floor
from slotpulse.functions.wire import WIRE_JSON_OPTIONS
from slotpulse.plans.sql_fragments import ms_text, readings_cte, with_ctes, zone_map_cte
from slotpulse.scratch import scratch_path
from slotpulse.sources.feeds import read_feed_stream, table_path
from slotpulse.sources.zone_map import zone_map_from_lines
from slotpulse.streaming import jobs
from slotpulse.streaming.sinks import FolderSink, read_folder_output

PARKS = "feed_parks"
HISTORY_FIELDS = "carparkID BIGINT, `processing-time` TIMESTAMP, slotOccupancy INT"


def multi_carpark_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the shared feed's total job publishes when it streams the stored feed: ``key, value``."""
    lines = spark.read.parquet(table_path(data_dir, "park_lines"))
    feed = read_feed_stream(spark, table_path(data_dir, PARKS))
    spec = jobs.multi_carpark_total_job(feed, zone_map_from_lines(lines, keep=("carpark_id",)), clock="broker")
    out = scratch_path(spark, spec.name)
    jobs.run_available(spark, spec, FolderSink(f"{out}/records", jobs.DEFAULT_TOPICS["carpark_tick_total_job"]), f"{out}/_checkpoint")
    return read_folder_output(spark, f"{out}/records").select("key", "value")


def store_history(records: DataFrame, history: str) -> DataFrame:
    """Add published totals to the typed table at ``history``, each once, and return the whole table.

    The destination of the records delivers at least once, so records equal in
    key and value are one total, also when they came in an earlier call.
    Output: ``carpark_id, processing_time, slot_occupancy``. One writer at a time.
    """
    spark = records.sparkSession
    total = F.from_json("value", HISTORY_FIELDS, WIRE_JSON_OPTIONS)
    typed = records.select("key", "value").distinct().select("key", "value", total.alias("total")).select(
        "key",
        "value",
        F.col("total.carparkID").alias("carpark_id"),
        F.col("total.`processing-time`").alias("processing_time"),
        F.col("total.slotOccupancy").alias("slot_occupancy"),
    )
    typed.limit(0).write.mode("append").parquet(history)
    known = spark.read.schema(typed.schema).parquet(history).select(F.col("key").alias("known_key"), F.col("value").alias("known_value"))
    new = typed.join(known, F.col("key").eqNullSafe(F.col("known_key")) & (F.col("value") == F.col("known_value")), "left_anti")
    new.write.mode("append").parquet(history)
    return spark.read.schema(typed.schema).parquet(history).drop("key", "value")


def hourly_totals(history: DataFrame) -> DataFrame:
    """Per car park and UTC hour: ``carpark_id, hour, n_totals, mean_occupancy, peak, peak_time`` (the earliest peak)."""
    earliest = F.when(F.col("slot_occupancy").isNotNull(), F.struct("slot_occupancy", -F.unix_micros("processing_time")))
    return history.groupBy("carpark_id", epoch_floor("processing_time", 3600).alias("hour")).agg(
        F.count("*").alias("n_totals"),
        F.avg("slot_occupancy").alias("mean_occupancy"),
        F.max("slot_occupancy").alias("peak"),
        F.max_by("processing_time", earliest).alias("peak_time"),
    )


def carpark_history_job(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """Store the published totals of all car parks and summarise them per hour.

    ``history`` is the long-term table's folder; without it a fresh one under
    the checkpoint root is used.
    """
    stored = store_history(multi_carpark_total_job(spark, data_dir), history or scratch_path(spark, "carpark_history"))
    return hourly_totals(stored)


# Reference SQL (DuckDB, tables registered under their names) for the jobs above.
_PARK_TOTALS = with_ctes(readings_cte("feed_parks", "r"), zone_map_cte("z", "park_lines", "carpark_id")) + """,
sensors AS (SELECT DISTINCT carpark_id, node_id FROM z),
totals AS (
    SELECT s.carpark_id, r.tick, CAST(sum(r.occupied) AS INTEGER) AS s
    FROM r LEFT JOIN sensors s ON r.node_id = s.node_id
    WHERE r.tick < (SELECT max(tick) FROM r) GROUP BY s.carpark_id, r.tick
)"""

PARK_TOTAL_RECORDS_SQL = _PARK_TOTALS + f"""
SELECT CAST(carpark_id AS VARCHAR) AS key,
       '{{' || coalesce('"carparkID":' || CAST(carpark_id AS VARCHAR) || ',', '') || '"processing-time":"' || {ms_text('tick')} || '"'
       || coalesce(',"slotOccupancy":' || CAST(s AS VARCHAR), '') || '}}' AS value
FROM totals
"""

PARK_HOURS_SQL = _PARK_TOTALS + """,
hours AS (SELECT *, to_timestamp(floor(epoch_us(tick) / 3600000000) * 3600) AS hour FROM totals),
peaks AS (SELECT *, max(s) OVER (PARTITION BY carpark_id, hour) AS peak FROM hours)
SELECT carpark_id, hour, count(*)::BIGINT AS n_totals, avg(s) AS mean_occupancy, max(peak) AS peak,
       min(CASE WHEN s = peak THEN tick END) AS peak_time
FROM peaks GROUP BY carpark_id, hour
"""
