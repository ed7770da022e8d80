"""Column functions: lenient flag typing, event-time parsing, message parsing, clocks, wire format."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from slotpulse.operators.readings import decode_messages
from slotpulse.sources.feeds import ENVELOPE_SCHEMA
from slotpulse.sources.zone_map import zone_map_from_lines
from slotpulse.functions import flag_to_int, minute_tick, parse_message, text_to_event_time
from slotpulse.functions.wire import keyed_json
from slotpulse.functions.numbers import checked_int

UTC = dt.timezone.utc


def _one_col(spark, values, ddl="t string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_flag_typing_lenient_cast(spark):
    cases = {
        "1": 1, "0": 0, "+1": 1, "-1": -1, " 1": 1, "1 ": 1, "  0  ": 0, "1.0": 1, "1.9": 1, "1.": 1,
        ".5": 0, "-.5": 0, "-0": 0, "00": 0, "01": 1, "2": 2, "2147483647": 2147483647,
        "2147483647.9": 2147483647, "-2147483648": -2147483648,
        "2147483648": None, "-2147483649": None, "true": None, "false": None, "n/a": None, "1e0": None,
        "": None, "occupied": None, ".": None, "+": None, "1\t": None, "1 0": None, None: None,
    }
    df = _one_col(spark, list(cases)).select("t", flag_to_int("t").alias("v"))
    got = {r.t: r.v for r in df.collect()}
    assert got == cases


def test_event_time_typing(spark):
    def ts(*a):
        return dt.datetime(*a)

    cases = {
        "2020-06-11 10:00:00": ts(2020, 6, 11, 10),
        "2020-06-11T10:00:00Z": ts(2020, 6, 11, 10),
        "2020-06-11T22:00:00+12:00": ts(2020, 6, 11, 10),
        "2026-03-02T16:15:00+10:00": ts(2026, 3, 2, 6, 15),
        "2026-03-02T06:15:00-03:30": ts(2026, 3, 2, 9, 45),
        "2026-03-02 06:00:34.419": ts(2026, 3, 2, 6, 0, 34, 419000),
        "2026-03-02T06:09:33.666Z": ts(2026, 3, 2, 6, 9, 33, 666000),
        "2020-06-11": ts(2020, 6, 11),
        "1591869600": None,
        "11/06/2020 10:00": None,
        "02/03/2026 06:15": None,
        "abc": None,
        "": None,
        "2026-02-30": None,
        None: None,
    }
    df = _one_col(spark, list(cases)).select("t", F.unix_micros(text_to_event_time("t")).alias("us"))
    got = {r.t: r.us for r in df.collect()}
    want = {k: None if v is None else int(v.replace(tzinfo=UTC).timestamp() * 1_000_000) for k, v in cases.items()}
    assert got == want


def test_event_time_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        us = _one_col(spark, ["2026-03-02 06:00:00", "2026-03-02"]).select(
            F.unix_micros(text_to_event_time("t")).alias("us")
        )
        got = sorted(r.us for r in us.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [1772409600000000, 1772431200000000]


def test_parse_message_shapes(spark):
    # Messages below are made up for the test; they mimic gateway output and its defects.
    rows = [
        ('{"timestamp":"2024-01-01 10:00:00","nodeID":"a","payload":{"occupied":"1"}}', ("2024-01-01 10:00:00", "a", "1")),
        ('{"gw":"g","nodeID":"b","payload":{"occupied":1,"temp":2.5},"timestamp":"t"}', ("t", "b", "1")),
        ('{"timestamp":1772435040,"nodeID":"c","payload":{"occupied":true}}', ("1772435040", "c", "true")),
        ('{"timestamp":"t","nodeId":"d","payload":{"Occupied":"1"}}', ("t", None, None)),
        ('{"timestamp":"t","nodeID":"e","payload":"occupied=1"}', ("t", "e", None)),
        ('{"timestamp":"t","nodeID":"f","payload":{"occupied":null}}', ("t", "f", None)),
        ('{"timestamp":"t","nodeID":"g","payload":{"occupied"', (None, None, None)),
        ('{"timestamp":"t","nodeID":"h","payload":{"occupied":"0"},"mag":{"x":1', (None, None, None)),
        ('[{"timestamp":"t","nodeID":"i"}]', (None, None, None)),
        ('{"nodeID":"i"},{"nodeID":"j"}]', (None, None, None)),
        ('{"nodeID":"i"},{}]', (None, None, None)),
        ('{"data":{"timestamp":"t","nodeID":"j"}}', (None, None, None)),
        ("KEEPALIVE gw-0001 uptime=1", (None, None, None)),
        ("", (None, None, None)),
        (None, (None, None, None)),
        ('{"nodeID":"k\\u00a0 ","payload":{"occupied":" 1"}}', (None, "k  ", " 1")),
    ]
    df = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], "i int, v string")
    m = parse_message("v")
    out = df.select("i", m.getField("timestamp"), m.getField("nodeID"), m.getField("payload").getField("occupied"))
    got = {r[0]: tuple(r[1:]) for r in out.collect()}
    assert got == {i: r[1] for i, r in enumerate(rows)}


def test_minute_tick(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 3, 2, 6, 15, 42, 300000),), (dt.datetime(2026, 3, 2, 6, 16, 0),), (dt.datetime(2026, 3, 2, 6, 16, 59, 999999),)],
        "ts timestamp",
    )
    got = [r.t for r in df.select(minute_tick("ts").alias("t")).collect()]
    assert got == [dt.datetime(2026, 3, 2, 6, 16), dt.datetime(2026, 3, 2, 6, 17), dt.datetime(2026, 3, 2, 6, 17)]


def test_keyed_json_wire_format(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1, 10, 1, 0, 123987), 7), (None, dt.datetime(2024, 1, 1, 10, 1), None)],
        "zone int, t timestamp, n int",
    )
    out = keyed_json(df, F.col("zone"), [("processing-time", "t"), ("zoneID", "zone"), ("zoneOccupancy", "n")])
    got = sorted((r.key or "", r.value) for r in out.collect())
    assert got == [
        ("", '{"processing-time":"2024-01-01T10:01:00.000Z"}'),
        ("1", '{"processing-time":"2024-01-01T10:01:00.123Z","zoneID":1,"zoneOccupancy":7}'),
    ]


def test_checked_int_raises_on_overflow(spark):
    import pytest

    ok = spark.range(1).select(checked_int(F.lit(2147483647).cast("bigint")).alias("v")).collect()[0].v
    assert ok == 2147483647
    with pytest.raises(Exception, match="32-bit"):
        spark.range(1).select(checked_int(F.lit(2147483648).cast("bigint")).alias("v")).collect()


def test_broker_time_range_matches_tick_range(spark):
    from slotpulse.functions.clock import broker_time_range

    lo, hi = broker_time_range("2026-03-02 07:00", "2026-03-02 08:00:30")
    assert (lo, hi) == (
        dt.datetime(2026, 3, 2, 6, 59, tzinfo=UTC),
        dt.datetime(2026, 3, 2, 8, 0, tzinfo=UTC),
    )
    stamps = [dt.datetime(2026, 3, 2, 6, 58, 59, 999999) + dt.timedelta(seconds=s) for s in range(0, 3800, 7)]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp").select("ts", minute_tick("ts").alias("tick"))
    for r in df.collect():
        in_ticks = dt.datetime(2026, 3, 2, 7, 0) <= r.tick < dt.datetime(2026, 3, 2, 8, 0, 30)
        in_broker = lo.replace(tzinfo=None) <= r.ts < hi.replace(tzinfo=None)
        assert in_ticks == in_broker, r


def test_messages_with_invalid_bytes_and_map_lines_without_an_id(spark):
    record = (None, b'{"nodeID":"\xff","payload":{"occupied":"1"}}', "t", 0, 0, None, 1)  # deliberately corrupted for the test
    row = decode_messages(spark.createDataFrame([record], ENVELOPE_SCHEMA)).first()
    assert (row.is_object, row.node_id, row.occupied_text) == (False, None, None)
    lines = spark.createDataFrame([(1, ",5"), (2, '"",4'), (3, "")], "line_id long, line string")
    assert sorted(map(tuple, zone_map_from_lines(lines).collect())) == [(1, "", 5), (2, "", 4)]
