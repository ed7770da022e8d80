"""Sources: broker feeds (batch, file stream, Kafka) and the zone map."""

from slotpulse.sources.feeds import (
    ENVELOPE_SCHEMA,
    FEEDS,
    kafka_stream_options,
    read_feed,
    read_feed_stream,
    read_kafka_stream,
    table_path,
)
from slotpulse.sources.zone_map import (
    ZONE_MAP_SCHEMA,
    read_zone_lines,
    read_zone_map_csv,
    zone_map_from_lines,
)

__all__ = [
    "ENVELOPE_SCHEMA",
    "FEEDS",
    "ZONE_MAP_SCHEMA",
    "kafka_stream_options",
    "read_feed",
    "read_feed_stream",
    "read_kafka_stream",
    "read_zone_lines",
    "read_zone_map_csv",
    "table_path",
    "zone_map_from_lines",
]
