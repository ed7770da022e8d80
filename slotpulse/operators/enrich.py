"""Attaching zones to readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotpulse.operators.map_versions import PERIOD
from slotpulse.scratch import MAX_BROADCAST_ROWS, fits_broadcast


def zone_rows(zone_map: DataFrame) -> DataFrame:
    """The map as ``node_id, zone_id`` rows, with their period if it has versions; rows without an id can never match."""
    return zone_map.select("node_id", "zone_id", *(c for c in PERIOD if c in zone_map.columns)).where(F.col("node_id").isNotNull())


def enrich_with_zone(readings: DataFrame, zone_map: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Inner equality join of readings with the zone map on ``node_id``.

    Node ids compare byte for byte. A reading whose node is missing from the
    map, or is NULL, vanishes; a node with k map rows yields k rows, NULL
    zones included. A map of at most ``max_broadcast_rows`` rows (checked by
    counting) is broadcast; a larger one is shuffle-joined, where adaptive
    execution splits the partitions of hot node ids.
    """
    rows = zone_rows(zone_map)
    side = F.broadcast(rows) if fits_broadcast(rows, max_broadcast_rows) else rows
    return readings.join(side, "node_id", "inner")


def map_multiplicity(zone_map: DataFrame) -> DataFrame:
    """Number of map rows per node id: ``node_id, n_map_rows``."""
    return zone_rows(zone_map).groupBy("node_id").agg(F.count(F.lit(1)).alias("n_map_rows"))


def zone_slots(zone_map: DataFrame) -> DataFrame:
    """Slots of each zone: distinct node ids mapped to a non-NULL zone.

    Output ``zone_id, node_id``; a node listed in two zones is a slot of both.
    """
    return zone_rows(zone_map).where(F.col("zone_id").isNotNull()).select("zone_id", "node_id").distinct()
