"""Parking stays: how long a slot was taken, from its sensor's readings.

Readings are first brought to one row per sensor and event time, so copies,
arrival order and a chattering sensor change neither the result nor the size of
a sensor's window, which is bounded by the time span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def parking_stays(readings: DataFrame) -> DataFrame:
    """Unbroken runs of event times at which a slot was taken.

    Only readings with a node id, an event time and a flag of 0 or 1 count; a
    slot is taken at a time if any of its readings then says so. Output:
    ``node_id, start_time, end_time, minutes, n_times``. A stay ends at the
    sensor's next event time, when the slot is free again; the last one may be
    open (NULL end). Silence ends no stay.
    """
    clean = readings.where(F.col("node_id").isNotNull() & F.col("event_time").isNotNull() & F.col("occupied").isin(0, 1))
    states = clean.groupBy("node_id", "event_time").agg(F.max("occupied").alias("taken"))
    in_time = Window.partitionBy("node_id").orderBy("event_time")
    steps = states.select(
        "node_id",
        "event_time",
        "taken",
        F.lead("event_time").over(in_time).alias("next_time"),
        # Free times so far tell the runs of taken ones apart.
        F.sum(1 - F.col("taken")).over(in_time).alias("run"),
    )
    stays = steps.where("taken = 1").groupBy("node_id", "run").agg(
        F.min("event_time").alias("start_time"),
        F.max_by("next_time", "event_time").alias("end_time"),
        F.count("*").alias("n_times"),
    )
    minutes = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(60_000_000.0)
    return stays.select("node_id", "start_time", "end_time", minutes.alias("minutes"), "n_times")
