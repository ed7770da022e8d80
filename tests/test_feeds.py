"""Stored feeds read as streams. Messages are made up."""

from __future__ import annotations

import datetime as dt

from slotpulse.sources.feeds import read_feed_stream
from tests.feeds import envelope_frame, envelope_rows


def test_a_stream_can_start_in_the_middle_of_a_stored_feed(spark, workdir):
    start = dt.datetime(2024, 1, 1, 10)
    envelope_frame(spark, envelope_rows(["a", "b", "c", "d"], start=start, step_ms=60_000)).write.parquet(f"{workdir}/feed")
    feed = read_feed_stream(spark, f"{workdir}/feed", since="2024-01-01 10:02:00")
    query = feed.writeStream.trigger(availableNow=True).option("checkpointLocation", f"{workdir}/checkpoint").start(f"{workdir}/out")
    query.awaitTermination()
    assert sorted(bytes(r.value) for r in spark.read.parquet(f"{workdir}/out").collect()) == [b"c", b"d"]
