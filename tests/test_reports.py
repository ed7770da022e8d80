"""Reports over a few rows, with results written by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from slotpulse.operators import analytics, quality, rollups, sensors, stays
from slotpulse.plans import parks

SENSOR = "0123456789abcdef"


def _at(minute: int) -> dt.datetime:
    return dt.datetime(2026, 3, 2, 10, minute)


def _rows(df) -> set[tuple]:
    rows = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


@pytest.fixture
def readings(spark):
    rows = [("a", 1, _at(1), _at(1)), ("a", None, _at(2), _at(1)), ("x", 1, _at(1), _at(3)), ("x", 1, _at(3), None), (None, 0, _at(2), _at(2))]
    return spark.createDataFrame(rows, "node_id string, occupied int, broker_time timestamp, event_time timestamp").selectExpr("*", "broker_time AS tick")


@pytest.fixture
def zones(spark):
    return spark.createDataFrame([("a", 1), ("a", 2), ("a", 2), ("quiet", None), (None, 3)], "node_id string, zone_id int")


def test_sensors_with_and_without_a_zone(readings, zones):
    assert _rows(quality.unmapped_readings(readings, zones)) == {("x", 2, 2, _at(1), _at(3)), (None, 1, 0, _at(2), _at(2))}
    assert _rows(sensors.last_seen(readings, zones)) == {("a", 2, 2, _at(2)), ("quiet", 0, 0, None)}


def test_health_and_coverage_per_tick(readings, zones):
    assert _rows(quality.feed_health(readings, zones)) == {(_at(1), 2, 0, 0, 0, 1), (_at(2), 2, 1, 1, 0, 0), (_at(3), 1, 0, 0, 1, 1)}
    assert _rows(analytics.sensors_per_tick(readings)) == {(_at(1), 2, 2), (_at(2), 2, 1), (_at(3), 1, 1)}
    assert _rows(sensors.report_rate(readings)) == {("a", 2, 2, 1, 0.5), ("x", 2, 2, 1, 1.0)}


def test_clocks_ahead_and_behind(readings):
    ahead = quality.future_readings(readings, 60).select("node_id", "ahead_seconds")
    assert _rows(ahead) == {("x", 120.0)}
    assert _rows(quality.future_readings(readings, 120)) == set()
    assert _rows(analytics.arrival_lag_quantiles(readings)) == {(_at(0), 4, 0.0, 60.0, 60.0)}


def test_fill_and_peak_of_zones(spark):
    sums = spark.createDataFrame([(_at(2), 1, 3), (_at(1), 1, 3), (_at(3), 1, 0), (_at(1), 2, None), (_at(3), None, 5), (_at(1), 9, 1)], "processing_time timestamp, zone_id int, zone_occupancy int")
    zones = spark.createDataFrame([("a", 1), ("b", 1), ("b", 1), ("c", 2), (None, 9)], "node_id string, zone_id int")
    assert _rows(analytics.fill_ratio(sums, zones)) == {(_at(1), 1, 3, 2, 1.5), (_at(2), 1, 3, 2, 1.5), (_at(3), 1, 0, 2, 0.0), (_at(1), 2, None, 1, None)}
    assert _rows(analytics.peak_occupancy(sums)) == {(1, 3, _at(1), 3), (None, 5, _at(3), 1), (9, 1, _at(1), 1)}


def test_slots_keep_their_last_valid_state(spark):
    rows = [("a", 1, 1, 0), ("a", 1, 0, 1), ("a", 3, 1, 2), ("b", 2, 1, 3), ("b", 3, 7, 4), ("x", 5, 1, 5)]
    readings = spark.createDataFrame([(n, _at(m), f, _at(m), 0, o) for n, m, f, o in rows], "node_id string, tick timestamp, occupied int, broker_time timestamp, partition int, offset long")
    zones = spark.createDataFrame([("a", 1), ("b", 1), ("c", 1), ("b", 2)], "node_id string, zone_id int")
    one = {(1, _at(1), 0, 1, 3), (1, _at(2), 1, 2, 3), (1, _at(3), 2, 2, 3), (1, _at(5), 2, 2, 3)}
    two = {(2, _at(1), 0, 0, 1), (2, _at(2), 1, 1, 1), (2, _at(3), 1, 1, 1), (2, _at(5), 1, 1, 1)}
    assert _rows(sensors.slot_states(readings, zones)) == one | two


def test_copies_and_keys(spark):
    rows = [("t", b"x", "a"), ("t", b"x", "a"), ("t", b"y", "a"), ("t", b"z", "b"), ("u", None, None), ("u", None, None), ("u", b"q", None), ("u", b"q", None)]
    found = quality.duplicate_deliveries(spark.createDataFrame(rows, "topic string, value binary, node_id string"))
    assert _rows(found) == {("t", "a", 3, 2, 1), ("u", None, 2, 1, 1)}
    keys = [("t", 0, 1, b"a", "a"), ("t", 0, 2, b"A", "a"), ("t", 0, 3, None, "a"), ("t", 0, 4, b"a", None), ("t", 0, 5, b"a ", "a")]
    found = quality.key_node_mismatches(spark.createDataFrame(keys, "topic string, partition int, offset long, key binary, node_id string"))
    assert _rows(found) == {("t", 0, 2, "A", "a"), ("t", 0, 5, "a ", "a")}


def test_quarantine_gives_the_first_reason(spark):
    rows = [(None, False, None, None, None), (b"", False, None, None, None), (b"\xff", False, None, None, None), (b"{}", True, None, 1, None), (b"2", True, "a", 2, None), (b"-", True, "a", None, _at(1)), (b"t", True, "a", 1, None), (b"ok", True, "a", 0, _at(1))]
    typed = spark.createDataFrame([("t", 0, n, *r) for n, r in enumerate(rows)], "topic string, partition int, offset long, value binary, is_object boolean, node_id string, occupied int, event_time timestamp")
    found = quality.quarantine(typed).select("offset", "reason", "value_text")
    assert _rows(found) == {(0, "no_value", None), (1, "no_value", ""), (2, "not_json", None), (3, "no_node", "{}"), (4, "bad_flag", "2"), (5, "bad_flag", "-"), (6, "bad_time", "t")}


def test_map_lines_with_several_issues(spark):
    lines = spark.createDataFrame([(1, SENSOR, 1), (2, SENSOR, 1), (3, SENSOR, 2), (4, f"{SENSOR}\n", None), (5, None, 3), (6, SENSOR[::-1], 3)], "line_id long, node_id string, zone_id int")
    found = quality.zone_map_issues(lines).select("line_id", "issues")
    assert _rows(found) == {(1, ("conflict",)), (2, ("conflict", "repeated")), (3, ("conflict",)), (4, ("bad_node", "no_zone")), (5, ("bad_node",))}


def test_stays_end_when_the_slot_is_free_again(spark):
    rows = [("a", 1, 1), ("a", 2, 1), ("a", 2, 0), ("a", 2, 1), ("a", 5, 0), ("a", 6, 0), ("a", 9, 1), ("A", 3, 1), ("b", 1, 0), ("b", 2, 7), (None, 1, 1)]
    readings = spark.createDataFrame([(n, _at(m), f) for n, m, f in rows] + [("b", None, 1)], "node_id string, event_time timestamp, occupied int")
    found = sorted(tuple(r) for r in stays.parking_stays(readings).collect())
    assert found == [("A", _at(3), None, None, 1), ("a", _at(1), _at(5), 4.0, 2), ("a", _at(9), None, None, 1)]


def test_a_wrong_zone_sum_does_not_balance(spark):
    readings = spark.createDataFrame([("a", 1, _at(1)), ("b", 1, _at(1)), ("x", 1, _at(1)), (None, None, _at(2))], "node_id string, occupied int, tick timestamp")
    zones = spark.createDataFrame([("a", 1), ("b", 1), ("b", 2)], "node_id string, zone_id int")
    totals, carpark = rollups.zone_tick_occupancy(readings, zones), rollups.carpark_tick_occupancy(readings)
    found = quality.reconcile(totals, carpark, readings, zones).orderBy("processing_time").collect()
    assert [tuple(r)[1:] for r in found] == [(3, 3, 1, 1, True), (0, 0, 0, 0, True)]
    wrong = totals.where("zone_id = 1")
    assert [r.balanced for r in quality.reconcile(wrong, carpark, readings, zones).orderBy("processing_time").collect()] == [False, True]


def test_history_keeps_each_total_once(spark, workdir):
    def record(park, time, total):
        return park, f'{{"carparkID":{park},"processing-time":"2026-03-02T{time}:00.000Z","slotOccupancy":{total}}}'

    first = [record("7", "10:58", 4), record("7", "10:59", 4), record("7", "11:00", 2), (None, '{"processing-time":"2026-03-02T10:58:00.000Z"}')]
    parks.store_history(spark.createDataFrame(first * 2, "key string, value string"), f"{workdir}/history")
    again = spark.createDataFrame([*first, record("7", "11:01", 9)], "key string, value string")
    found = parks.hourly_totals(parks.store_history(again, f"{workdir}/history")).collect()
    assert {(r.carpark_id, r.hour.hour): tuple(r)[2:] for r in found} == {
        (None, 10): (1, None, None, None),
        (7, 10): (2, 4.0, 4, _at(58)),
        (7, 11): (2, 5.5, 9, dt.datetime(2026, 3, 2, 11, 1)),
    }
