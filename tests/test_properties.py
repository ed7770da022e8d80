"""Jobs without an exact reference query, checked by brute force, bounds and laws."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from slotpulse.operators import forecast
from slotpulse.plans import decoding, occupancy, reports, tables
from tests.support import data_root, duckdb_rows

FOLDERS = [name for name in ("sf0.001", "sf0.01", "odd") if os.path.isdir(os.path.join(data_root(), name))]


def _utc(v):
    if v is not None and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("folder", FOLDERS)
def test_arrival_lag_quantiles_within_rank_bound(spark, folder):
    path = os.path.join(data_root(), folder)
    got = {_utc(r.hour): r for r in reports.arrival_lag_quantiles(spark, path).collect()}
    lags = defaultdict(list)
    for r in decoding.decode_readings(spark, path).where(F.col("event_time").isNotNull()).select(
        "broker_time", ((F.unix_micros("broker_time") - F.unix_micros("event_time")) / 1e6).alias("lag")
    ).collect():
        hour = _utc(r.broker_time).replace(minute=0, second=0, microsecond=0)
        lags[hour].append(r.lag)
    assert set(got) == set(lags)
    for hour, values in lags.items():
        values.sort()
        n = len(values)
        row = got[hour]
        assert row.n_lags == n
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (hour, q, est)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1, (hour, q)


@pytest.mark.parametrize("folder", FOLDERS)
def test_reporting_sensor_count_within_five_percent(spark, folder):
    path = os.path.join(data_root(), folder)
    got = {_utc(r.processing_time): (r.n_records, r.n_sensors) for r in reports.reporting_sensor_count_approx(spark, path).collect()}
    exact = tables.live_readings(spark, path).groupBy("tick").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("node_id").alias("d")
    )
    want = {_utc(r.tick): (r.n, r.d) for r in exact.collect()}
    assert set(got) == set(want)
    for tick, (n, d) in want.items():
        assert got[tick][0] == n
        assert abs(got[tick][1] - d) <= round(0.05 * d), (tick, got[tick], d)


def _mae(rows, truth):
    return sum(abs(truth[k] - v) for k, v in rows.items()) / max(len(rows), 1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_forecast_beats_last_value(spark, folder):
    path = os.path.join(data_root(), folder)
    cutoff = dt.datetime(2026, 3, 2, 11, 0)
    zone_rows = [r for r in occupancy.zone_occupancy(spark, path).collect() if r.zone_id is not None and r.zone_occupancy is not None]
    truth = {(r.zone_id, _utc(r.processing_time)): r.zone_occupancy for r in zone_rows if _utc(r.processing_time) > cutoff}
    pred = {(r.zone_id, _utc(r.processing_time)): r.predicted for r in reports.occupancy_forecast(spark, path).collect()}
    assert set(pred) == set(truth)
    last = {}
    for r in sorted(zone_rows, key=lambda r: _utc(r.processing_time)):
        if _utc(r.processing_time) <= cutoff:
            last[r.zone_id] = r.zone_occupancy
    baseline = {k: float(last.get(k[0], 0)) for k in truth}
    assert _mae(pred, truth) <= _mae(baseline, truth)


def test_forecast_ignores_rows_after_cutoff(spark):
    cutoff = dt.datetime(2026, 3, 2, 11, 0)
    base = [(z, cutoff - dt.timedelta(minutes=m), (m * 7 + z) % 5) for z in (1, 2) for m in range(0, 120)]
    future = [(z, cutoff + dt.timedelta(minutes=m), m % 3) for z in (1, 2, 3) for m in range(1, 30)]
    altered = [(z, t, v * 10 + 4) for z, t, v in future]
    schema = "zone_id int, processing_time timestamp, zone_occupancy int"

    def run(rows):
        df = spark.createDataFrame(rows, schema)
        out = forecast.forecast_zone_occupancy(df, F.lit(cutoff).cast("timestamp"))
        return {(r.zone_id, r.processing_time): r.predicted for r in out.collect()}

    first, second = run(base + future), run(base + altered)
    assert first == second
    assert all(first[(3, t)] == 0.0 for _, t, _ in future if (3, t) in first)
    assert len(first) == len(future)


@pytest.mark.parametrize("folder", FOLDERS)
def test_envelope_unwrap_keeps_text_as_sent(spark, folder):
    path = os.path.join(data_root(), folder)
    got = {(r.partition, r.offset, r.value_text) for r in decoding.envelope_unwrap(spark, path).collect()}
    rows = duckdb_rows('SELECT "partition", "offset", "value" FROM feed_live', path)
    by_key = defaultdict(set)
    for p, o, t in got:
        by_key[(p, o)].add(t)
    for p, o, v in rows:
        texts = by_key[(p, o)]
        if v is None:
            assert None in texts
            continue
        raw = bytes(v)
        try:
            assert raw.decode("utf-8") in texts
        except UnicodeDecodeError:
            assert any(t is not None and "�" in t for t in texts)
    assert decoding.envelope_unwrap(spark, path).count() == len(rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_reconciliation_is_balanced(spark, folder):
    path = os.path.join(data_root(), folder)
    rows = reports.zone_carpark_reconciliation(spark, path)
    assert rows.where(~F.col("balanced")).count() == 0
    assert rows.count() == occupancy.carpark_tick_occupancy(spark, path).count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_zone_enrich_row_count_law(spark, folder):
    path = os.path.join(data_root(), folder)
    readings = tables.live_readings(spark, path)
    per_node = tables.zone_map(spark, path).groupBy("node_id").agg(F.count(F.lit(1)).alias("k"))
    expected = readings.join(per_node, "node_id").agg(F.sum("k")).collect()[0][0]
    assert occupancy.zone_enrich(spark, path).count() == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_audit_restores_batch_sums(spark, folder):
    from slotpulse.plans import published

    path = os.path.join(data_root(), folder)
    late = published.late_reading_audit(spark, path).groupBy("event_time").agg(F.sum("occupied").alias("late"))
    kept = published.event_total_update_stream(spark, path)
    full = occupancy.carpark_event_occupancy(spark, path).where(F.col("topic") == "slots-fast-2")
    joined = kept.join(late, "event_time", "full_outer").join(full.select("event_time", "slot_occupancy").withColumnRenamed("slot_occupancy", "full"), "event_time", "full_outer")
    bad = joined.where(
        F.col("event_time").isNotNull()
        & (F.coalesce("slot_occupancy", F.lit(0)) + F.coalesce("late", F.lit(0)) != F.coalesce("full", F.lit(0)))
    )
    assert bad.count() == 0


def test_backfill_twice_leaves_one_copy(spark, workdir):
    path = os.path.join(data_root(), "sf0.001")
    first = occupancy.zone_occupancy_backfill(spark, path, "2026-03-02 07:00", "2026-03-02 08:00", output=workdir).count()
    again = occupancy.zone_occupancy_backfill(spark, path, "2026-03-02 07:00", "2026-03-02 08:00", output=workdir).count()
    assert first == again > 0
    full = occupancy.zone_occupancy(spark, path).where(
        (F.col("processing_time") >= F.lit("2026-03-02 07:00:00").cast("timestamp"))
        & (F.col("processing_time") < F.lit("2026-03-02 08:00:00").cast("timestamp"))
    )
    assert first == full.count()


def test_publish_once_skips_a_committed_unit(spark, workdir):
    from slotpulse.sources.published import publish_once, read_published

    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert publish_once(df, workdir, "batch_id", 0)
    assert not publish_once(df, workdir, "batch_id", 0)
    assert publish_once(df.limit(1), workdir, "batch_id", 1)
    got = sorted(tuple(r) for r in read_published(spark, workdir, "batch_id").collect())
    assert got == [(1, "a", 0), (1, "a", 1), (2, "b", 0)]


def test_zone_sums_shuffle_path_equals_broadcast_path(spark):
    from slotpulse.operators import rollups

    path = os.path.join(data_root(), "sf0.001")
    readings = tables.live_readings(spark, path)
    zone_map = tables.zone_map(spark, path)
    small = rollups.zone_sums(readings, zone_map, "tick")
    large = rollups.zone_sums(readings, zone_map, "tick", max_broadcast_rows=0)
    assert sorted(map(tuple, small.collect()), key=str) == sorted(map(tuple, large.collect()), key=str)


@pytest.mark.parametrize("folder", FOLDERS)
def test_reconciliation_zone_sum_equals_zone_job_total(spark, folder):
    path = os.path.join(data_root(), folder)
    recon = {(_utc(r.processing_time)): r.zone_sum for r in reports.zone_carpark_reconciliation(spark, path).collect()}
    zone_totals = defaultdict(int)
    for r in occupancy.zone_occupancy(spark, path).collect():
        zone_totals[_utc(r.processing_time)] += r.zone_occupancy or 0
    assert all(recon[t] == zone_totals.get(t, 0) for t in recon)
    carpark = {_utc(r.processing_time): r.slot_occupancy or 0 for r in occupancy.carpark_tick_occupancy(spark, path).collect()}
    assert {t: r for t, r in carpark.items()} == {t: r.carpark_sum for t, r in ((_utc(x.processing_time), x) for x in reports.zone_carpark_reconciliation(spark, path).collect())}


def test_narrow_feed_scans_are_spread_and_wide_ones_are_not(spark):
    from slotpulse.sources.feeds import read_feed, table_path

    path = table_path(os.path.join(data_root(), "sf0.001"), "feed_live")
    spread = read_feed(spark, path, min_partitions=64)
    kept = read_feed(spark, path, min_partitions=1)
    assert spread.rdd.getNumPartitions() == 64
    assert "Exchange" not in kept._jdf.queryExecution().executedPlan().toString()
    assert spread.count() == kept.count()


def test_live_totals_shuffle_path_equals_broadcast_path(spark):
    from slotpulse.operators import rollups

    path = os.path.join(data_root(), "odd")
    sums = rollups.node_sums(tables.live_readings(spark, path), "tick")
    zone_map = tables.zone_map(spark, path)
    small = rollups.live_totals(sums, zone_map)
    large = rollups.live_totals(sums, zone_map, max_broadcast_rows=0)
    assert sorted(map(tuple, small.collect()), key=str) == sorted(map(tuple, large.collect()), key=str)
    zone = small.where((F.col("set_id") == rollups.ZONE_SET_ID) & F.col("matched"))
    direct = rollups.zone_sums(tables.live_readings(spark, path), zone_map, "tick")
    got = sorted(((r.zone_id, r.tick, r.zone_total) for r in zone.collect()), key=str)
    assert got == sorted(((r.zone_id, r.tick, r.total) for r in direct.collect()), key=str)
