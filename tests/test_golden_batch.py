"""One batch end to end: decode, zone join, sums and the published JSON text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from slotpulse.operators import rollups
from slotpulse.operators.readings import decode_readings, with_tick
from slotpulse.operators.records import (
    carpark_event_records,
    carpark_tick_records,
    display_records,
    zone_records,
)
from slotpulse.sources.zone_map import zone_map_from_lines
from tests.feeds import envelope_frame, envelope_rows

# Messages made up for the test: node a reports twice, c sends a JSON number,
# d a bad flag, e is unmapped, f is silent, and the last line is not JSON.
MESSAGES = [
    '{"timestamp":"2024-01-01 10:00:00","nodeID":"a","payload":{"occupied":"1"}}',
    '{"timestamp":"2024-01-01 10:00:30","nodeID":"a","payload":{"occupied":"1"}}',
    '{"timestamp":"2024-01-01 10:00:00","nodeID":"b","payload":{"occupied":"0"}}',
    '{"timestamp":"2024-01-01 10:00:00","nodeID":"c","payload":{"occupied":1}}',
    '{"timestamp":"2024-01-01 10:00:00","nodeID":"d","payload":{"occupied":"n/a"}}',
    '{"timestamp":"2024-01-01 10:00:00","nodeID":"e","payload":{"occupied":"1"}}',
    "not json",
]
ZONE_LINES = ["a,1", "b,1", "c,2", "d,3", "f,4"]


def _inputs(spark):
    feed = envelope_frame(spark, envelope_rows(MESSAGES, start=dt.datetime(2024, 1, 1, 10, 0, 5)))
    lines = spark.createDataFrame([(i, line) for i, line in enumerate(ZONE_LINES)], "line_id bigint, line string")
    return with_tick(decode_readings(feed)), zone_map_from_lines(lines)


def _records(df):
    return sorted((r.key, r.value) for r in df.collect())


def test_zone_records(spark):
    readings, zones = _inputs(spark)
    got = _records(zone_records(rollups.zone_tick_occupancy(readings, zones)))
    assert got == [
        ("1", '{"processing-time":"2024-01-01T10:01:00.000Z","zoneID":1,"zoneOccupancy":2}'),
        ("2", '{"processing-time":"2024-01-01T10:01:00.000Z","zoneID":2,"zoneOccupancy":1}'),
        ("3", '{"processing-time":"2024-01-01T10:01:00.000Z","zoneID":3}'),
    ]


def test_display_and_tick_total_records(spark):
    readings, _ = _inputs(spark)
    assert _records(display_records(rollups.display_messages(readings, "board-1"))) == [
        ("board-1", '{"nodeID":"board-1","text":" 4  "}')
    ]
    assert _records(carpark_tick_records(rollups.carpark_tick_occupancy(readings, 1))) == [
        ("1", '{"carparkID":1,"processing-time":"2024-01-01T10:01:00.000Z","slotOccupancy":4}')
    ]


def test_event_time_records(spark):
    readings, _ = _inputs(spark)
    rows = rollups.carpark_event_occupancy(readings, 1).drop("topic")
    assert _records(carpark_event_records(rows)) == [
        ("1", '{"carparkID":1,"event-time":"2024-01-01T10:00:00.000Z","slotOccupancy":3}'),
        ("1", '{"carparkID":1,"event-time":"2024-01-01T10:00:30.000Z","slotOccupancy":1}'),
        ("1", '{"carparkID":1}'),
    ]


def test_zone_map_lines(spark):
    # Zone-map lines made up for the test, covering the defects the parser must keep.
    lines = ["# export rev 3", "nodeID,zoneID", "a, 7", '"b",3', "c", "d,Z7", "e,+7", "f,2147483648", " g,1,x,y", "", "h,-3", "a,1", "a,2"]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id bigint, line string")
    got = [(r.line_id, r.node_id, r.zone_id) for r in zone_map_from_lines(df).orderBy("line_id").collect()]
    assert got == [
        (0, "# export rev 3", None), (1, "nodeID", None), (2, "a", None), (3, "b", 3), (4, "c", None),
        (5, "d", None), (6, "e", 7), (7, "f", None), (8, " g", 1), (10, "h", -3), (11, "a", 1), (12, "a", 2),
    ]


def test_double_listed_node_counts_in_both_zones(spark):
    feed = envelope_frame(spark, envelope_rows(['{"timestamp":"2024-01-01 10:00:00","nodeID":"a","payload":{"occupied":"1"}}']))
    lines = spark.createDataFrame([(0, "a,1"), (1, "a,2"), (2, "a,2")], "line_id bigint, line string")
    rows = rollups.zone_tick_occupancy(with_tick(decode_readings(feed)), zone_map_from_lines(lines))
    got = sorted((r.zone_id, r.zone_occupancy) for r in rows.collect())
    assert got == [(1, 1), (2, 2)]
    assert rows.select(F.col("zone_occupancy")).schema.fields[0].dataType.typeName() == "integer"
