"""Occupancy sums.

Occupancy is a sum of readings, not a count of slots: nothing deduplicates,
keeps a last state or checks that a flag is 0 or 1, and a slot that reports
twice counts twice. NULL flags add nothing; a group whose flags are all NULL
sums to NULL. Groups use raw times (a batch tick or an exact sensor time), no
windows, and only groups with readings produce rows: there is no gap filling.
Published sums are 32-bit and overflow is an error.

Every sum is decomposable, so per-node partial sums are formed before any
join: a chattering sensor collapses to one row per group before it reaches a
shuffle join, and a hot key never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotpulse.functions.numbers import checked_int
from slotpulse.operators.enrich import zone_rows
from slotpulse.scratch import MAX_BROADCAST_ROWS, fits_broadcast

DEFAULT_CARPARK_ID = 1
DEFAULT_BOARD_ID = "80:7d:3a:f3:91:c0"


def _flag_sum(col: str = "occupied") -> F.Column:
    return F.sum(col)


def node_sums(readings: DataFrame, time_col: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Partial flag sums per node and time: ``*keys, node_id, time_col, node_sum``.

    NULL node ids form their own group, so car-park totals can be derived
    from these rows as well as zone totals.
    """
    return readings.groupBy(*keys, "node_id", time_col).agg(_flag_sum().alias("node_sum"))


def zone_sums_from_nodes(
    sums: DataFrame, zone_map: DataFrame, time_col: str, keys: tuple[str, ...] = (), broadcast_map: bool = False
) -> DataFrame:
    """Zone totals from per-node partial sums joined with the map's rows."""
    rows = zone_rows(zone_map)
    joined = sums.join(F.broadcast(rows) if broadcast_map else rows, "node_id", "inner")
    return joined.groupBy(*keys, "zone_id", time_col).agg(F.sum("node_sum").alias("total"))


def zone_sums(
    readings: DataFrame,
    zone_map: DataFrame,
    time_col: str,
    keys: tuple[str, ...] = (),
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Sum flags per ``keys + (zone_id, time_col)`` over the inner zone join.

    A node with k map rows counts k times, NULL zones form their own group and
    readings of unmapped or NULL nodes vanish. Output: ``*keys, zone_id,
    time_col, total`` with ``total`` a BIGINT.

    A map of at most ``max_broadcast_rows`` rows (checked by counting) is
    broadcast and joined to the readings where they are read, with no shuffle
    on the node id. A larger map is joined to per-node partial sums instead:
    the readings are first summed per node and time, so a chattering sensor
    or any hot node id reaches the shuffle join as one row per time.
    """
    rows = zone_rows(zone_map)
    if fits_broadcast(rows, max_broadcast_rows):
        joined = readings.join(F.broadcast(rows), "node_id", "inner")
        return joined.groupBy(*keys, "zone_id", time_col).agg(_flag_sum().alias("total"))
    per_node = node_sums(readings.where(F.col("node_id").isNotNull()), time_col, keys)
    return zone_sums_from_nodes(per_node, zone_map, time_col, keys)


ZONE_SET_ID = 0
TICK_SET_ID = 6


def live_totals(sums: DataFrame, zone_map: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Zone totals and car-park totals per tick in one aggregation of per-node sums.

    ``sums`` are :func:`node_sums` over ``tick``. They are left-joined once
    with the map rows, each flagged as its node's first row, and aggregated
    with two grouping sets: ``(zone_id, matched, tick)`` gives zone totals
    (rows with ``matched``), ``(tick)`` gives car-park totals counting every
    node once. Output: ``set_id, zone_id, matched, tick, zone_total,
    carpark_total``; ``set_id`` is :data:`ZONE_SET_ID` or :data:`TICK_SET_ID`.
    The feed under the sums is read once for both results.
    """
    first_row = Window.partitionBy("node_id").orderBy("zone_id")
    flagged = zone_rows(zone_map).select(
        "node_id", "zone_id", F.lit(True).alias("in_map"), (F.row_number().over(first_row) == 1).alias("first_row")
    )
    side = F.broadcast(flagged) if fits_broadcast(flagged, max_broadcast_rows) else flagged
    joined = sums.join(side, "node_id", "left").withColumn("matched", F.col("in_map").isNotNull())
    counted_once = ~F.col("matched") | F.col("first_row")
    return joined.groupingSets([["zone_id", "matched", "tick"], ["tick"]], "zone_id", "matched", "tick").agg(
        F.grouping_id().alias("set_id"),
        F.sum(F.when(F.col("matched"), F.col("node_sum"))).alias("zone_total"),
        F.sum(F.when(counted_once, F.col("node_sum"))).alias("carpark_total"),
    )


def zone_rows_from_totals(sums: DataFrame) -> DataFrame:
    """Zone totals per tick as published rows: ``processing_time, zone_id, zone_occupancy``."""
    return sums.select(
        F.col("tick").alias("processing_time"),
        "zone_id",
        checked_int(F.col("total"), "zone occupancy").alias("zone_occupancy"),
    )


def zone_tick_occupancy(readings_with_tick: DataFrame, zone_map: DataFrame) -> DataFrame:
    """Occupancy per zone and one-minute tick.

    Output: ``processing_time, zone_id, zone_occupancy INT``.
    """
    return zone_rows_from_totals(zone_sums(readings_with_tick, zone_map, "tick"))


def zone_event_occupancy(readings: DataFrame, zone_map: DataFrame) -> DataFrame:
    """Occupancy per feed, zone and exact sensor timestamp.

    Output: ``topic, zone_id, event_time, zone_occupancy INT``.
    """
    sums = zone_sums(readings, zone_map, "event_time", keys=("topic",))
    return sums.select(
        "topic", "zone_id", "event_time", checked_int(F.col("total"), "zone occupancy").alias("zone_occupancy")
    )


def tick_totals(readings_with_tick: DataFrame) -> DataFrame:
    """Whole-car-park flag sum per tick, mapped and unmapped sensors alike.

    Output: ``tick, total BIGINT``. Partial sums run map-side, so one hot tick
    costs one row per task in the shuffle.
    """
    return readings_with_tick.groupBy("tick").agg(_flag_sum().alias("total"))


def carpark_rows_from_totals(totals: DataFrame, carpark_id: int = DEFAULT_CARPARK_ID) -> DataFrame:
    """Per-tick totals as ``carpark_id, processing_time, slot_occupancy`` rows."""
    return totals.select(
        F.lit(carpark_id).cast("int").alias("carpark_id"),
        F.col("tick").alias("processing_time"),
        checked_int(F.col("total"), "slot occupancy").alias("slot_occupancy"),
    )


def carpark_tick_occupancy(readings_with_tick: DataFrame, carpark_id: int = DEFAULT_CARPARK_ID) -> DataFrame:
    """Car-park occupancy per tick: ``carpark_id, processing_time, slot_occupancy``."""
    return carpark_rows_from_totals(tick_totals(readings_with_tick), carpark_id)


def display_text(total: F.Column) -> F.Column:
    """LED board text: one space, the count, two spaces; NULL for a NULL count."""
    return F.concat(F.lit(" "), total.cast("string"), F.lit("  "))


def display_rows_from_totals(totals: DataFrame, board_id: str = DEFAULT_BOARD_ID) -> DataFrame:
    """Per-tick totals as display rows: ``processing_time, node_id, text``."""
    return totals.select(
        F.col("tick").alias("processing_time"),
        F.lit(board_id).alias("node_id"),
        display_text(F.col("total")).alias("text"),
    )


def display_messages(readings_with_tick: DataFrame, board_id: str = DEFAULT_BOARD_ID) -> DataFrame:
    """Display text per tick: ``processing_time, node_id, text``."""
    return display_rows_from_totals(tick_totals(readings_with_tick), board_id)


def event_time_totals(readings: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Flag sum per exact sensor timestamp: ``*keys, event_time, total``.

    Readings a millisecond apart are separate groups; NULL event time is one
    group.
    """
    return readings.groupBy(*keys, "event_time").agg(_flag_sum().alias("total"))


def carpark_event_occupancy(readings: DataFrame, carpark_id: int = DEFAULT_CARPARK_ID) -> DataFrame:
    """Car-park occupancy per feed and exact sensor timestamp.

    Output: ``topic, carpark_id, event_time, slot_occupancy``. Feeds are never
    merged.
    """
    return event_time_totals(readings, ("topic",)).select(
        "topic",
        F.lit(carpark_id).cast("int").alias("carpark_id"),
        "event_time",
        checked_int(F.col("total"), "slot occupancy").alias("slot_occupancy"),
    )
