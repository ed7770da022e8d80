"""Each job against its reference SQL, run by DuckDB over the same stored tables."""

from __future__ import annotations

import os

import pytest

from slotpulse.plans import map_history, published
from tests.support import data_root, duckdb_rows, norm_rows, spark_rows

FOLDERS = [name for name in ("sf0.001", "odd") if os.path.isdir(os.path.join(data_root(), name))]


def test_a_job_started_at_the_latest_position_skips_earlier_records(spark):
    path = os.path.join(data_root(), "sf0.001")
    sql = published.ZONE_JOB_RECORDS_SQL
    later = sql.replace("FROM feed_live", """FROM (SELECT * FROM feed_live WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 10:00:30Z')""")
    assert later != sql
    got = norm_rows(spark_rows(published.zone_occupancy_from_latest(spark, path, "2026-03-02 10:00:30")))
    assert got and got == norm_rows(duckdb_rows(later, path))
