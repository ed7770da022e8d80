"""Per-sensor views: report rates, last contact and carried-forward slot state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotpulse.operators.enrich import zone_rows, zone_slots


def report_rate(readings_with_tick: DataFrame) -> DataFrame:
    """How often each sensor reports per tick.

    Output: ``node_id, n_readings, n_ticks, max_per_tick, occupied_share``.
    Counts are formed per node and tick first, so a chattering sensor is
    reduced to one row per tick before its per-node totals.
    """
    per_tick = (
        readings_with_tick.where(F.col("node_id").isNotNull())
        .groupBy("node_id", "tick")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("occupied") == 1).alias("n_occupied"))
    )
    return per_tick.groupBy("node_id").agg(
        F.sum("n").alias("n_readings"),
        F.count(F.lit(1)).alias("n_ticks"),
        F.max("n").alias("max_per_tick"),
        (F.sum("n_occupied") / F.sum("n")).cast("double").alias("occupied_share"),
    )


def last_seen(readings_with_tick: DataFrame, zone_map: DataFrame) -> DataFrame:
    """For every id in the zone map: zones listed, readings sent, last tick.

    Output: ``node_id, n_zones, n_readings, last_tick``; ids that never
    reported have 0 readings and a NULL tick.
    """
    ids = zone_rows(zone_map).groupBy("node_id").agg(F.countDistinct("zone_id").alias("n_zones"))
    seen = (
        readings_with_tick.where(F.col("node_id").isNotNull())
        .groupBy("node_id")
        .agg(F.count(F.lit(1)).alias("n_readings"), F.max("tick").alias("last_tick"))
    )
    return ids.join(seen, "node_id", "left").select(
        "node_id", "n_zones", F.coalesce("n_readings", F.lit(0)).cast("bigint").alias("n_readings"), "last_tick"
    )


def slot_states(readings_with_tick: DataFrame, zone_map: DataFrame, ticks: DataFrame | None = None) -> DataFrame:
    """Occupied and known slots per zone and tick from each slot's last valid state.

    A valid reading has a node id and a flag of 0 or 1. A slot's state at a
    tick is the flag of its latest valid reading (by broker time, partition,
    offset) at or before that tick. Output: one row per zone in the map and
    tick with a live record: ``zone_id, processing_time, occupied_slots,
    known_slots, slots``.

    Plan: the last reading per node and tick is a ``max_by`` aggregate (partial
    map-side, so a chattering sensor is cheap); per node only the ticks where
    the state changes are kept and turned into +/- deltas; deltas are summed
    per zone and tick and accumulated with a running sum over each zone's
    ticks. The zone-by-tick grid is generated from each zone's tick sequence
    and inner-joined with the ticks that have records. ``ticks`` (one
    ``tick`` column) can be given from the raw feed's broker times, which
    avoids decoding the feed again just to list its ticks.
    """
    valid = readings_with_tick.where(F.col("node_id").isNotNull() & F.col("occupied").isin(0, 1))
    last_in_tick = valid.groupBy("node_id", "tick").agg(
        F.max_by("occupied", F.struct("broker_time", "partition", "offset")).alias("state")
    )
    slots = zone_slots(zone_map)
    slot_nodes = slots.select("node_id").distinct()
    by_node = Window.partitionBy("node_id").orderBy("tick")
    changes = (
        last_in_tick.join(slot_nodes, "node_id", "left_semi")
        .withColumn("prev", F.lag("state").over(by_node))
        .where(F.col("prev").isNull() | (F.col("prev") != F.col("state")))
        .select(
            "node_id",
            "tick",
            (F.col("state") - F.coalesce(F.col("prev"), F.lit(0))).alias("d_occupied"),
            F.when(F.col("prev").isNull(), 1).otherwise(0).alias("d_known"),
        )
    )
    deltas = (
        changes.join(slots, "node_id", "inner")
        .groupBy("zone_id", "tick")
        .agg(F.sum("d_occupied").alias("d_occupied"), F.sum("d_known").alias("d_known"))
    )

    ticks = (readings_with_tick.select("tick") if ticks is None else ticks).distinct()
    first_tick = ticks.select(F.min("tick")).scalar()
    last_tick = ticks.select(F.max("tick")).scalar()
    zones = slots.groupBy("zone_id").agg(F.count(F.lit(1)).alias("slots"))
    grid = zones.select(
        "zone_id",
        "slots",
        F.explode(F.sequence(first_tick, last_tick, F.expr("INTERVAL 1 MINUTE"))).alias("tick"),
    ).join(ticks, "tick", "inner")

    running = Window.partitionBy("zone_id").orderBy("tick").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = grid.join(deltas, ["zone_id", "tick"], "left")
    return filled.select(
        "zone_id",
        F.col("tick").alias("processing_time"),
        F.sum(F.coalesce("d_occupied", F.lit(0))).over(running).cast("bigint").alias("occupied_slots"),
        F.sum(F.coalesce("d_known", F.lit(0))).over(running).cast("bigint").alias("known_slots"),
        F.col("slots").cast("bigint").alias("slots"),
    )

