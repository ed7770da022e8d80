"""Data-quality reports over feeds and the zone map.

Reports never change what the occupancy jobs read: they only describe the
records and map lines that turn into NULLs, drop out of zone sums, or count
more than once. Aggregations run per sensor or per tick with map-side partial
aggregation before any shuffle; joins with the zone map use one row per node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotpulse.operators import rollups
from slotpulse.operators.enrich import map_multiplicity, zone_rows

QUARANTINE_REASONS = ("no_value", "not_json", "no_node", "bad_flag", "bad_time")

# A well-formed sensor id: exactly 16 lower-case hexadecimal digits.
SENSOR_ID_PATTERN = r"^[0-9a-f]{16}\z"


def quarantine_reason(typed: DataFrame) -> F.Column:
    """First failing check of a typed record, or NULL for a clean reading.

    Expects ``value`` (bytes), ``is_object`` (from the message parse),
    ``node_id``, ``occupied`` and ``event_time``. Checks run in order: no
    value, not a JSON object, no node id, a flag that is not 0 or 1, no
    event time.
    """
    return (
        F.when(F.col("value").isNull() | (F.length(F.col("value")) == 0), F.lit("no_value"))
        .when(~F.col("is_object"), F.lit("not_json"))
        .when(F.col("node_id").isNull(), F.lit("no_node"))
        .when(F.col("occupied").isNull() | ~F.col("occupied").isin(0, 1), F.lit("bad_flag"))
        .when(F.col("event_time").isNull(), F.lit("bad_time"))
    )


def quarantine(typed: DataFrame) -> DataFrame:
    """Records that cannot yield a clean reading, with their one reason.

    Output: ``topic, partition, offset, reason, value_text``; ``value_text``
    is the value as UTF-8 text, NULL when the value is NULL or not valid
    UTF-8 (its raw bytes stay in the feed under the same offset).
    """
    return (
        typed.withColumn("reason", quarantine_reason(typed))
        .where(F.col("reason").isNotNull())
        .select(
            "topic",
            "partition",
            "offset",
            "reason",
            F.try_validate_utf8(F.col("value").cast("string")).alias("value_text"),
        )
    )


def zone_map_issues(zone_map: DataFrame) -> DataFrame:
    """Defective zone-map rows with their issues in alphabetical order.

    Input: ``line_id, node_id, zone_id`` (plus any carried columns). Issues:
    ``bad_node`` (not 16 lower-case hex digits), ``conflict`` (the node has two
    or more distinct non-NULL zones), ``no_zone`` and ``repeated`` (an earlier
    row has the same node and the same non-NULL zone). Comparisons are exact.
    Windows are keyed by node id; a node's rows are few.
    """
    by_node = Window.partitionBy("node_id")
    by_node_zone = Window.partitionBy("node_id", "zone_id")
    flagged = (
        zone_map.withColumn("zmin", F.min("zone_id").over(by_node))
        .withColumn("zmax", F.max("zone_id").over(by_node))
        .withColumn("first_line", F.min("line_id").over(by_node_zone))
    )
    bad_node = ~F.coalesce(F.col("node_id").rlike(SENSOR_ID_PATTERN), F.lit(False))
    conflict = F.col("node_id").isNotNull() & (F.col("zmin") != F.col("zmax"))
    no_zone = F.col("zone_id").isNull()
    repeated = F.col("node_id").isNotNull() & F.col("zone_id").isNotNull() & (F.col("line_id") > F.col("first_line"))
    issues = F.array_compact(
        F.array(
            F.when(bad_node, F.lit("bad_node")),
            F.when(F.coalesce(conflict, F.lit(False)), F.lit("conflict")),
            F.when(no_zone, F.lit("no_zone")),
            F.when(repeated, F.lit("repeated")),
        )
    )
    return flagged.withColumn("issues", issues).where(F.size("issues") > 0).drop("zmin", "zmax", "first_line")


def _per_node(readings: DataFrame, *keys: str, **aggs: F.Column) -> DataFrame:
    return readings.groupBy("node_id", *keys).agg(*[c.alias(n) for n, c in aggs.items()])


def unmapped_readings(readings: DataFrame, zone_map: DataFrame) -> DataFrame:
    """Per node id that no map row matches (NULL included): counts and times.

    Output: ``node_id, n_readings, flag_sum, first_seen, last_seen``. Readings
    are summed per node before the anti-join, so the join sees one row per
    node.
    """
    per_node = _per_node(
        readings,
        n_readings=F.count(F.lit(1)),
        flag_sum=F.sum("occupied"),
        first_seen=F.min("broker_time"),
        last_seen=F.max("broker_time"),
    )
    mapped = zone_rows(zone_map).select("node_id").distinct()
    return per_node.join(mapped, "node_id", "left_anti")


def duplicate_deliveries(feeds: DataFrame) -> DataFrame:
    """Records delivered more than once, per feed and decoded node id.

    Input: ``topic, value, node_id``. Output: ``topic, node_id, n_records,
    n_distinct, excess`` for groups with copies. Copies are identical value
    bytes; distinct values are counted exactly (Spark expands the distinct
    count into an aggregation keyed by the value, so a hot sensor spreads
    over many tasks).
    """
    present = feeds.where(F.col("value").isNotNull())
    counts = present.groupBy("topic", "node_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.countDistinct(F.sha2("value", 256)).alias("n_distinct")
    )
    return counts.withColumn("excess", F.col("n_records") - F.col("n_distinct")).where(F.col("excess") > 0)


def future_readings(readings: DataFrame, allowance_seconds: float = 60.0) -> DataFrame:
    """Readings stamped later than their broker arrival plus an allowance.

    Output adds ``ahead_seconds`` (event time minus broker time, a double).
    """
    ahead = (F.unix_micros("event_time") - F.unix_micros("broker_time")) / F.lit(1_000_000.0)
    return readings.withColumn("ahead_seconds", ahead).where(
        F.col("ahead_seconds") > F.lit(float(allowance_seconds))
    )


def key_node_mismatches(decoded_with_key: DataFrame) -> DataFrame:
    """Records whose broker key text differs from the node id in the message.

    Input: ``topic, partition, offset, key, node_id``. Keys and ids compare as
    exact strings; NULL on either side gives no row.
    """
    key_text = F.make_valid_utf8(F.col("key").cast("string"))
    return (
        decoded_with_key.withColumn("key_text", key_text)
        .where(F.col("key_text").isNotNull() & F.col("node_id").isNotNull() & (F.col("key_text") != F.col("node_id")))
        .select("topic", "partition", "offset", "key_text", "node_id")
    )


def feed_health(readings_with_tick: DataFrame, zone_map: DataFrame) -> DataFrame:
    """Per tick: record count and the defects behind NULLs and missing zone sums.

    Output: ``processing_time, n_records, n_null_node, n_null_flag,
    n_null_time, n_unmapped``. Counts are formed per node and tick first and
    joined with one row per mapped node.
    """
    per_node = _per_node(
        readings_with_tick,
        "tick",
        n=F.count(F.lit(1)),
        n_null_flag=F.count_if(F.col("occupied").isNull()),
        n_null_time=F.count_if(F.col("event_time").isNull()),
    )
    mapped = zone_rows(zone_map).select("node_id").distinct().withColumn("mapped", F.lit(True))
    joined = per_node.join(mapped, "node_id", "left")
    return joined.groupBy(F.col("tick").alias("processing_time")).agg(
        F.sum("n").alias("n_records"),
        F.sum(F.when(F.col("node_id").isNull(), F.col("n")).otherwise(0)).alias("n_null_node"),
        F.sum("n_null_flag").alias("n_null_flag"),
        F.sum("n_null_time").alias("n_null_time"),
        F.sum(F.when(F.col("node_id").isNotNull() & F.col("mapped").isNull(), F.col("n")).otherwise(0)).alias(
            "n_unmapped"
        ),
    )


def reconcile(zone_totals: DataFrame, carpark_totals: DataFrame, readings_with_tick: DataFrame, zone_map: DataFrame) -> DataFrame:
    """Check per tick that zone sums, unmapped readings and repeated map rows add up.

    ``zone_totals`` and ``carpark_totals`` are the rows of the two occupancy
    jobs; the other two sums are taken from the readings, so a fault in either
    job shows. Output: ``processing_time, carpark_sum, zone_sum, unmapped_sum,
    extra_sum, balanced``. ``unmapped_sum`` holds the flags of readings whose
    node has no map row, ``extra_sum`` those counted again for nodes with
    several map rows. NULLs count as 0. ``balanced`` holds when ``carpark_sum =
    zone_sum + unmapped_sum - extra_sum``.
    """
    joined = rollups.node_sums(readings_with_tick, "tick").join(map_multiplicity(zone_map), "node_id", "left")
    node_total = F.coalesce(F.col("node_sum"), F.lit(0))
    rest = joined.groupBy(F.col("tick").alias("processing_time")).agg(
        F.sum(F.when(F.col("n_map_rows").isNull(), node_total).otherwise(0)).alias("unmapped_sum"),
        F.sum(F.coalesce(node_total * (F.col("n_map_rows") - 1), F.lit(0))).alias("extra_sum"),
    )
    zones = zone_totals.groupBy("processing_time").agg(F.sum("zone_occupancy").alias("zone_sum"))
    carpark = carpark_totals.select("processing_time", F.col("slot_occupancy").alias("carpark_sum"))
    both = carpark.join(zones, "processing_time", "left").join(rest, "processing_time", "left")
    sums = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("carpark_sum", "zone_sum", "unmapped_sum", "extra_sum")]
    return both.select("processing_time", *sums).withColumn(
        "balanced", F.col("carpark_sum") == F.col("zone_sum") + F.col("unmapped_sum") - F.col("extra_sum")
    )
