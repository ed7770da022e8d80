"""Forecasting each zone's per-tick occupancy for the rest of the day.

Car-park occupancy follows a daily cycle: it climbs through the morning,
peaks, and falls back toward the morning's levels. From the ticks before the
cut-off each zone's series is smoothed (a trailing median over
``SMOOTHING_MINUTES``, since single ticks are noisy: late, repeated and
chattering readings all count) and its peak time located. The forecast for a
later tick ``t`` is the smoothed level at the time mirrored around the peak,
``2 * peak - t``: the decline is read off the zone's own rise. Mirrored times
before the zone's first tick take its first smoothed level; zones with no
history before the cut-off get 0.

Everything is keyed by zone, and a zone's rows are its ticks, bounded by the
time span. The lookup of the mirrored time is an as-of join written as a
union and an ordered window (``last`` ignoring NULLs), with no cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SMOOTHING_MINUTES = 15
_MINUTE = 60_000_000


def _smoothed(train: DataFrame) -> DataFrame:
    """Per zone and tick: the median of the zone's sums over the trailing window."""
    trailing = (
        Window.partitionBy("zone_id")
        .orderBy(F.unix_micros("processing_time"))
        .rangeBetween(-(SMOOTHING_MINUTES * _MINUTE) + 1, 0)
    )
    # The trailing frame holds at most SMOOTHING_MINUTES ticks; its median is
    # taken from the sorted frame values.
    window_values = F.array_sort(F.collect_list(F.col("zone_occupancy").cast("double")).over(trailing))
    n = F.size(window_values)
    lower = F.element_at(window_values, F.floor((n + 1) / 2).cast("int"))
    upper = F.element_at(window_values, F.floor(n / 2).cast("int") + 1)
    return train.select(
        "zone_id",
        F.unix_micros("processing_time").alias("at"),
        ((lower + upper) / 2).alias("level"),
    )


def forecast_zone_occupancy(zone_rows_per_tick: DataFrame, cutoff: F.Column) -> DataFrame:
    """Forecast every zone row after ``cutoff`` from rows at or before it.

    Input: ``processing_time, zone_id, zone_occupancy``; rows with a NULL zone
    or sum are ignored. Output: ``zone_id, processing_time, predicted``.
    """
    rows = zone_rows_per_tick.where(F.col("zone_id").isNotNull() & F.col("zone_occupancy").isNotNull()).select(
        "zone_id", "processing_time", "zone_occupancy"
    )
    train = rows.where(F.col("processing_time") <= cutoff)
    targets = rows.where(F.col("processing_time") > cutoff).select("zone_id", "processing_time")

    levels = _smoothed(train)
    peaks = levels.groupBy("zone_id").agg(F.max_by("at", F.struct(F.col("level"), -F.col("at"))).alias("peak_at"))

    points = levels.select("zone_id", "at", "level", F.lit(None).cast("timestamp").alias("target"), F.lit(0).alias("kind"))
    queries = targets.join(peaks, "zone_id", "left").select(
        "zone_id",
        (F.lit(2) * F.col("peak_at") - F.unix_micros("processing_time")).alias("at"),
        F.lit(None).cast("double").alias("level"),
        F.col("processing_time").alias("target"),
        F.lit(1).alias("kind"),
    )
    ordered = Window.partitionBy("zone_id").orderBy("at", "kind")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    looked_up = points.unionByName(queries).select(
        "zone_id",
        "target",
        "kind",
        F.last("level", ignorenulls=True).over(so_far).alias("as_of"),
        F.first("level", ignorenulls=True).over(whole).alias("earliest"),
    )
    return looked_up.where(F.col("kind") == 1).select(
        "zone_id",
        F.col("target").alias("processing_time"),
        F.coalesce("as_of", "earliest", F.lit(0.0)).cast("double").alias("predicted"),
    )
