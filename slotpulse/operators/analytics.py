"""Analytics over readings and zone series: lags, coverage, fill, peaks, forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotpulse.functions.clock import epoch_floor
from slotpulse.operators.enrich import zone_slots

QUANTILES = (0.5, 0.9, 0.99)
# percentile_approx accuracy: relative rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def arrival_lag_quantiles(readings: DataFrame) -> DataFrame:
    """Quantiles of broker time minus sensor time per hour of broker time.

    Output: ``hour, n_lags, p50, p90, p99``; lags are seconds (doubles,
    negative when a sensor clock runs ahead); NULL event times are left out.
    Quantile sketches merge map-side, so a busy hour is not one task's work.
    """
    lag = (F.unix_micros("broker_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    lags = readings.where(F.col("event_time").isNotNull()).select(
        epoch_floor("broker_time", 3600).alias("hour"), lag.alias("lag")
    )
    q = F.percentile_approx("lag", list(QUANTILES), QUANTILE_ACCURACY)
    agg = lags.groupBy("hour").agg(F.count(F.lit(1)).alias("n_lags"), q.alias("q"))
    return agg.select(
        "hour", "n_lags", *[F.col("q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(QUANTILES)]
    )


def sensors_per_tick(readings_with_tick: DataFrame) -> DataFrame:
    """Records and approximate distinct reporting sensors per tick.

    Output: ``processing_time, n_records, n_sensors``; NULL ids do not count
    as sensors.
    """
    return readings_with_tick.groupBy(F.col("tick").alias("processing_time")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.approx_count_distinct("node_id", DISTINCT_RSD).alias("n_sensors"),
    )


def fill_ratio(zone_rows_per_tick: DataFrame, zone_map: DataFrame) -> DataFrame:
    """Zone occupancy divided by the zone's number of mapped slots.

    Output: ``processing_time, zone_id, zone_occupancy, slots, fill_ratio``.
    """
    slots = zone_slots(zone_map).groupBy("zone_id").agg(F.count(F.lit(1)).alias("slots"))
    rows = zone_rows_per_tick.where(F.col("zone_id").isNotNull()).join(slots, "zone_id", "inner")
    return rows.select(
        "processing_time",
        "zone_id",
        "zone_occupancy",
        "slots",
        (F.col("zone_occupancy").cast("double") / F.col("slots")).alias("fill_ratio"),
    )


def peak_occupancy(zone_rows_per_tick: DataFrame) -> DataFrame:
    """Each zone's highest per-tick occupancy and the earliest tick it occurred.

    Output: ``zone_id, peak, peak_time, n_ticks``; zones whose sums are all
    NULL give no row.
    """
    order = F.when(
        F.col("zone_occupancy").isNotNull(),
        F.struct(F.col("zone_occupancy"), (-F.unix_micros("processing_time")).alias("earlier")),
    )
    agg = zone_rows_per_tick.groupBy("zone_id").agg(
        F.max("zone_occupancy").alias("peak"),
        F.max_by("processing_time", order).alias("peak_time"),
        F.count(F.lit(1)).alias("n_ticks"),
    )
    return agg.where(F.col("peak").isNotNull())
