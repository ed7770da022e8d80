"""The streaming occupancy jobs.

Five queries over three broker feeds:

* ``zone_occupancy_job`` - live feed joined to the zone map, sum per zone and
  batch time, update mode, 10 ms watermark on processing time.
* ``display_message_job`` - live feed, car-park sum per batch time as LED
  display text, update mode, 10 ms watermark on processing time.
* ``carpark_tick_total_job`` - live feed, car-park sum per batch time, append
  mode, 5 s watermark on processing time.
* ``carpark_event_total_fast2_job`` / ``_fast3_job`` - a replay feed, car-park
  sum per exact sensor timestamp, append mode, 10 ms watermark on event time.

The live queries group on the batch's processing time. By default that is the
wall clock of the micro-batch (``current_timestamp()``, constant within a
batch); a replay of stored records can use ``clock="broker"`` instead, the
minute tick derived from the broker time, which makes results repeatable.

The frame builders return the encoded ``key, value`` stream; :func:`start`
attaches a trigger, output mode, checkpoint and sink. Decoding, grouping and
encoding are the same functions the batch jobs use.
"""

from __future__ import annotations

import logging
import threading
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotpulse.functions.clock import minute_tick
from slotpulse.functions.numbers import checked_int
from slotpulse.operators import rollups
from slotpulse.operators.enrich import zone_rows
from slotpulse.operators.map_versions import PERIOD, valid_at
from slotpulse.operators.readings import decode_readings
from slotpulse.operators.records import (
    carpark_event_records,
    carpark_tick_records,
    display_records,
    zone_records,
)
from slotpulse.streaming.sinks import BatchFolderWriter, FolderSink, KafkaSink

LOG = logging.getLogger(__name__)

LIVE_TRIGGER = "1 minute"
BATCH_TIME_DELAY = "10 milliseconds"
TICK_TOTAL_DELAY = "5 seconds"
EVENT_TIME_DELAY = "10 milliseconds"

# Default output topics of the five queries, as deployed.
DEFAULT_TOPICS = {
    "zone_occupancy_job": "sp-zone-occupancy-display",
    "display_message_job": "sp-slot-occupancy-display",
    "carpark_tick_total_job": "sp-slot-occupancy",
    "carpark_event_total_fast2_job": "sp-slot-occupancy-2",
    "carpark_event_total_fast3_job": "sp-slot-occupancy-3",
}

# How often a running zone job lists the zone-map files again.
MAP_REFRESH_SECONDS = 2.0


def stamp_processing_time(readings: DataFrame, clock: str = "wall") -> DataFrame:
    """Add ``processing_time``: the batch wall clock, or the broker-time minute tick."""
    if clock == "wall":
        return readings.withColumn("processing_time", F.current_timestamp())
    if clock == "broker":
        return readings.withColumn("processing_time", minute_tick("broker_time"))
    raise ValueError(f"clock must be 'wall' or 'broker', not {clock!r}")


def refreshable(zone_map: DataFrame) -> tuple[DataFrame, str]:
    """A zone map as the static side of a stream-static join, and the view that holds it.

    A plan keeps the files and lengths it first listed. Refreshing the view
    makes the next micro-batch list them again, so longer, changed and added
    files count. Spark chooses the join by the map's size in each batch.
    """
    view = f"zone_map_{uuid.uuid4().hex}"
    zone_map.createOrReplaceTempView(view)
    return zone_map.sparkSession.table(view), view


def refresh_while_active(query: StreamingQuery, spark: SparkSession, view: str, seconds: float) -> None:
    """Refresh a view in the background until the query ends; a refresh that fails is logged and tried again."""

    def run() -> None:
        while query.isActive:
            try:
                spark.catalog.refreshTable(view)
            except Exception:  # whatever the storage raises, the next listing may work
                LOG.warning("the zone map could not be listed again; retrying in %s s", seconds, exc_info=True)
            time.sleep(seconds)

    threading.Thread(target=run, name=f"refresh-{view}", daemon=True).start()


def zone_occupancy_frame(feed: DataFrame, zone_map: DataFrame, clock: str = "wall") -> DataFrame:
    """Zone occupancy records per batch time (update mode).

    A map with versions (see :mod:`slotpulse.operators.map_versions`) zones
    every reading by the version of its processing time.
    """
    readings = stamp_processing_time(decode_readings(feed), clock)
    joined = readings.join(zone_map, "node_id", "inner")
    if set(PERIOD) <= set(zone_map.columns):
        joined = joined.where(valid_at("processing_time"))
    sums = (
        joined.withWatermark("processing_time", BATCH_TIME_DELAY)
        .groupBy("zone_id", "processing_time")
        .agg(F.sum("occupied").alias("total"))
    )
    rows = sums.select(
        "processing_time", "zone_id", checked_int(F.col("total"), "zone occupancy").alias("zone_occupancy")
    )
    return zone_records(rows)


def _batch_totals(feed: DataFrame, clock: str, delay: str) -> DataFrame:
    readings = stamp_processing_time(decode_readings(feed), clock)
    return (
        readings.withWatermark("processing_time", delay)
        .groupBy("processing_time")
        .agg(F.sum("occupied").alias("total"))
    )


def display_message_frame(
    feed: DataFrame, clock: str = "wall", board_id: str = rollups.DEFAULT_BOARD_ID
) -> DataFrame:
    """LED display records per batch time (update mode)."""
    totals = _batch_totals(feed, clock, BATCH_TIME_DELAY)
    rows = totals.select(F.lit(board_id).alias("node_id"), rollups.display_text(F.col("total")).alias("text"))
    return display_records(rows)


def carpark_tick_total_frame(
    feed: DataFrame, clock: str = "wall", carpark_id: int = rollups.DEFAULT_CARPARK_ID
) -> DataFrame:
    """Car-park total records per batch time (append mode)."""
    totals = _batch_totals(feed, clock, TICK_TOTAL_DELAY)
    rows = totals.select(
        F.lit(carpark_id).cast("int").alias("carpark_id"),
        "processing_time",
        checked_int(F.col("total"), "slot occupancy").alias("slot_occupancy"),
    )
    return carpark_tick_records(rows)


def event_totals(feed: DataFrame, delay: str = EVENT_TIME_DELAY) -> DataFrame:
    """Watermarked sums per exact sensor timestamp: ``event_time, slot_occupancy``."""
    readings = decode_readings(feed)
    sums = readings.withWatermark("event_time", delay).groupBy("event_time").agg(F.sum("occupied").alias("total"))
    return sums.select("event_time", checked_int(F.col("total"), "slot occupancy").alias("slot_occupancy"))


def carpark_event_total_frame(feed: DataFrame, carpark_id: int = rollups.DEFAULT_CARPARK_ID) -> DataFrame:
    """Car-park total records per exact sensor timestamp (append mode)."""
    rows = event_totals(feed).select(F.lit(carpark_id).cast("int").alias("carpark_id"), "event_time", "slot_occupancy")
    return carpark_event_records(rows)


def multi_carpark_total_frame(feed: DataFrame, zone_map: DataFrame, clock: str = "wall") -> DataFrame:
    """Total records per car park and batch time of a shared feed (append mode).

    ``zone_map`` has ``carpark_id, node_id``. A reading counts once in each car
    park that lists its sensor; readings of unlisted sensors form the NULL car park.
    """
    sensors = zone_map.where(F.col("node_id").isNotNull()).select("carpark_id", "node_id").distinct()
    readings = stamp_processing_time(decode_readings(feed), clock)
    sums = (
        readings.join(sensors, "node_id", "left")
        .withWatermark("processing_time", TICK_TOTAL_DELAY)
        .groupBy("carpark_id", "processing_time")
        .agg(F.sum("occupied").alias("total"))
    )
    return carpark_tick_records(
        sums.select("carpark_id", "processing_time", checked_int(F.col("total"), "slot occupancy").alias("slot_occupancy"))
    )


@dataclass(frozen=True)
class JobSpec:
    """A streaming query ready to start: its frame, output mode and trigger."""

    name: str
    frame: DataFrame
    output_mode: str
    trigger: str | None = LIVE_TRIGGER
    refreshed_view: str | None = None


def zone_occupancy_job(feed: DataFrame, zone_map: DataFrame, clock: str = "wall") -> JobSpec:
    rows, view = refreshable(zone_map)
    return JobSpec("zone_occupancy_job", zone_occupancy_frame(feed, zone_rows(rows), clock), "update", refreshed_view=view)


def display_message_job(feed: DataFrame, clock: str = "wall", board_id: str = rollups.DEFAULT_BOARD_ID) -> JobSpec:
    return JobSpec("display_message_job", display_message_frame(feed, clock, board_id), "update")


def carpark_tick_total_job(feed: DataFrame, clock: str = "wall", carpark_id: int = rollups.DEFAULT_CARPARK_ID) -> JobSpec:
    return JobSpec("carpark_tick_total_job", carpark_tick_total_frame(feed, clock, carpark_id), "append")


def multi_carpark_total_job(feed: DataFrame, zone_map: DataFrame, clock: str = "wall") -> JobSpec:
    rows, view = refreshable(zone_map)
    return JobSpec("multi_carpark_total_job", multi_carpark_total_frame(feed, rows, clock), "append", refreshed_view=view)


def carpark_event_total_job(
    name: str, feed: DataFrame, trigger: str, carpark_id: int = rollups.DEFAULT_CARPARK_ID
) -> JobSpec:
    """A replay feed's per-timestamp total job; ``trigger`` (e.g. ``"12 seconds"``) is required."""
    if not trigger:
        raise ValueError("a trigger interval is required for a replay-feed job")
    return JobSpec(name, carpark_event_total_frame(feed, carpark_id), "append", trigger)


def event_total_update_job(
    name: str, feed: DataFrame, trigger: str, carpark_id: int = rollups.DEFAULT_CARPARK_ID
) -> JobSpec:
    """Provisional per-timestamp totals, re-sent with the running sum whenever they change (update mode)."""
    return JobSpec(name, carpark_event_total_frame(feed, carpark_id), "update", trigger)


def start(
    spec: JobSpec,
    sink: FolderSink | KafkaSink | BatchFolderWriter,
    checkpoint_location: str,
    *,
    available_now: bool = False,
) -> StreamingQuery:
    """Start a job with a stable name and checkpoint, so a restart resumes.

    ``available_now`` processes what is available and stops (for replays and
    backfills); otherwise the job runs on its fixed trigger until stopped.
    """
    spark = spec.frame.sparkSession
    if spec.refreshed_view:
        spark.catalog.refreshTable(spec.refreshed_view)
    writer = (
        spec.frame.writeStream.queryName(spec.name)
        .outputMode(spec.output_mode)
        .option("checkpointLocation", checkpoint_location)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif spec.trigger:
        writer = writer.trigger(processingTime=spec.trigger)
    if isinstance(sink, KafkaSink):
        query = writer.format("kafka").options(**sink.options()).start()
    else:
        query = writer.foreachBatch(sink).start()
    if spec.refreshed_view:
        refresh_while_active(query, spark, spec.refreshed_view, MAP_REFRESH_SECONDS)
    return query


def checkpoint_location(root: str, name: str) -> str:
    """Stable checkpoint folder of one query under a shared root."""
    return f"{root.rstrip('/')}/{name}"


def run_available(spark: SparkSession, spec: JobSpec, sink, checkpoint: str) -> None:
    """Run a job over everything available now and wait for it to finish."""
    query = start(spec, sink, checkpoint, available_now=True)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
