"""Loading the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotpulse.operators.readings import decode_messages, decode_readings, with_tick
from slotpulse.sources.feeds import FEEDS, read_feed, table_path
from slotpulse.sources.zone_map import read_zone_lines, zone_map_from_lines

LIVE = "feed_live"
FAST2 = "feed_fast2"
FAST3 = "feed_fast3"


def feed(spark: SparkSession, data_dir: str, name: str = LIVE) -> DataFrame:
    """One stored feed with the broker envelope schema."""
    if name not in FEEDS:
        raise ValueError(f"unknown feed {name!r}; expected one of {FEEDS}")
    return read_feed(spark, table_path(data_dir, name))


def all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three feeds as one envelope table; ``topic`` tells them apart."""
    frames = [feed(spark, data_dir, name) for name in FEEDS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def readings(spark: SparkSession, data_dir: str, name: str = LIVE) -> DataFrame:
    """Typed readings of one feed."""
    return decode_readings(feed(spark, data_dir, name))


def live_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed live readings stamped with their one-minute batch tick."""
    return with_tick(readings(spark, data_dir, LIVE))


def decoded(spark: SparkSession, data_dir: str, name: str = LIVE) -> DataFrame:
    """Parsed messages of one feed, fields still as text."""
    return decode_messages(feed(spark, data_dir, name))


def zone_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the zone-map CSV files."""
    return read_zone_lines(spark, table_path(data_dir, "zone_lines"))


def map_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of edited or added zone-map files, each with the time from which its file has them."""
    return read_zone_lines(spark, table_path(data_dir, "zone_revisions"))


def zone_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed zone map: ``line_id, node_id, zone_id``."""
    return zone_map_from_lines(zone_lines(spark, data_dir))
