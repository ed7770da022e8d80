"""Streaming jobs run over staged micro-batches, checked against the batch model."""

from __future__ import annotations

import datetime as dt
import dataclasses
import os
import time
import random

import pytest
from slotpulse.operators.readings import decode_readings
from slotpulse.sources.feeds import read_feed_stream
from slotpulse.sources.zone_map import zone_map_from_lines
from slotpulse.streaming import jobs
from tests.feeds import envelope_rows, message

T0 = dt.datetime(2024, 1, 1, 10, 0)


def _stream(spark, folder):
    return read_feed_stream(spark, f"{folder}/*", max_files_per_trigger=1)


def _records(df):
    return sorted((r.key, r.value) for r in df.collect())


def _event_batches():
    # FIXTURES-style watermark script; every flag is 1, readings are made up for the test.
    times = [["10:00:00", "10:00:00"], ["10:00:00", "10:01:00"], ["10:00:00", "10:02:00"], ["10:00:00", "10:03:00", None], []]
    batches = []
    for b, group in enumerate(times):
        msgs = [(message(None if t is None else f"2024-01-01 {t}", f"n{i}", "1"), T0 + dt.timedelta(seconds=10 * b, milliseconds=i)) for i, t in enumerate(group)]
        batches.append(envelope_rows(msgs, partition=0, first_offset=100 * b))
    return batches


def _rec(t, n):
    return f'{{"carparkID":1,"event-time":"2024-01-01T{t}.000Z","slotOccupancy":{n}}}'


def _replay_feed(seed=7, intervals=10, step_s=2):
    """A made-up replay feed: readings per 2 s interval, some late, duplicated or unreadable."""
    rng = random.Random(seed)
    batches = []
    offset = 0
    for i in range(intervals):
        rows = []
        if i in (3, 7):
            batches.append(rows)
            continue
        for j in range(rng.randint(2, 6)):
            lag = rng.choice([0, 0, 0, 1, 2, 5, 9])
            ev = T0 + dt.timedelta(seconds=step_s * 5 * max(i - lag, 0) + rng.choice([0, 0, 0.5]))
            text = rng.choice([
                message(ev.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3], f"n{j}", rng.choice(["0", "1", "1", "n/a"])),
                message(None, "n9", "1"),
                "KEEPALIVE gw-1",
            ]) if rng.random() < 0.2 else message(ev.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3], f"n{j}", rng.choice(["0", "1"]))
            broker = T0 + dt.timedelta(seconds=step_s * i, milliseconds=10 * j)
            rows += envelope_rows([(text, broker)], partition=j % 2, first_offset=offset)
            offset += 1
            if rng.random() < 0.15:
                rows += envelope_rows([(text, broker + dt.timedelta(milliseconds=1))], partition=j % 2, first_offset=offset)
                offset += 1
        batches.append(rows)
    return batches


def _live_batches(ticks=4):
    # One file per minute tick of broker time; sensor ids and flags are made up for the test.
    batches = []
    offset = 0
    for t in range(ticks):
        msgs = []
        for node, flag in [("a", "1"), ("b", "0"), ("c", "1"), ("x", "1"), ("a", "1")][: 3 + t % 3]:
            msgs.append((message(f"2024-01-01 10:0{t}:00", node, flag), T0 + dt.timedelta(minutes=t, seconds=5 + len(msgs))))
        batches.append(envelope_rows(msgs, partition=0, first_offset=offset))
        offset += len(msgs)
    return batches


def _zone_lines(spark):
    return zone_map_from_lines(spark.createDataFrame([(0, "a,1"), (1, "b,1"), (2, "c,2")], "line_id bigint, line string"))


def test_replay_job_requires_a_trigger(spark, workdir):
    with pytest.raises(ValueError):
        jobs.carpark_event_total_job("x", _stream(spark, workdir), "")


def test_job_specs_carry_their_triggers_and_modes(spark, workdir):
    feed = _stream(spark, workdir)
    zones = _zone_lines(spark)
    assert (jobs.zone_occupancy_job(feed, zones).trigger, jobs.zone_occupancy_job(feed, zones).output_mode) == ("1 minute", "update")
    assert (jobs.display_message_job(feed).trigger, jobs.display_message_job(feed).output_mode) == ("1 minute", "update")
    assert (jobs.carpark_tick_total_job(feed).trigger, jobs.carpark_tick_total_job(feed).output_mode) == ("1 minute", "append")
    fast = jobs.carpark_event_total_job("f", feed, "12 seconds")
    assert (fast.trigger, fast.output_mode) == ("12 seconds", "append")
