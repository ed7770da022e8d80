"""Encoding result rows as published records (wire names live only here)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotpulse.functions.wire import keyed_json


def zone_fields(time: str = "processing_time", zone: str = "zone_id", total: str | F.Column = "zone_occupancy") -> list:
    """Value fields of a zone record, in wire order."""
    return [("processing-time", time), ("zoneID", zone), ("zoneOccupancy", total)]


def display_fields(board: str | F.Column = "node_id", text: str | F.Column = "text") -> list:
    """Value fields of a display record, in wire order."""
    return [("nodeID", board), ("text", text)]


def carpark_tick_fields(
    carpark: str | F.Column = "carpark_id", time: str = "processing_time", total: str | F.Column = "slot_occupancy"
) -> list:
    """Value fields of a per-tick car-park record, in wire order."""
    return [("carparkID", carpark), ("processing-time", time), ("slotOccupancy", total)]


def zone_records(zone_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Zone occupancy rows to records keyed by zone id.

    Input ``processing_time, zone_id, zone_occupancy``; value fields in order
    ``processing-time, zoneID, zoneOccupancy``. The NULL zone has a NULL key.
    """
    return keyed_json(zone_rows, F.col("zone_id"), zone_fields(), keep)


def display_records(display_rows: DataFrame) -> DataFrame:
    """Display rows to records keyed by the board id: ``{"nodeID", "text"}``."""
    return keyed_json(display_rows, F.col("node_id"), display_fields())


def carpark_tick_records(rows: DataFrame) -> DataFrame:
    """Per-tick car-park totals keyed by car-park id.

    Input ``carpark_id, processing_time, slot_occupancy``.
    """
    return keyed_json(rows, F.col("carpark_id"), carpark_tick_fields())


def carpark_event_records(rows: DataFrame) -> DataFrame:
    """Per-timestamp car-park totals keyed by car-park id.

    Input ``carpark_id, event_time, slot_occupancy``.
    """
    return keyed_json(
        rows,
        F.col("carpark_id"),
        [("carparkID", "carpark_id"), ("event-time", "event_time"), ("slotOccupancy", "slot_occupancy")],
    )
