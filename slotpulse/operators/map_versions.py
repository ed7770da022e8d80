"""The zone map through time.

Map files are edited while the jobs run. A version of a file holds from the
time it applies until the file's next version, and replaces the whole file. With
its period on every row, one table serves a running job, which zones each
reading by the map of its time whenever it reads the edit, and stored readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotpulse.sources.zone_map import zone_map_from_lines

PERIOD = ("valid_from", "valid_to")


def valid_at(time: str) -> Column:
    """Whether a map row holds at ``time``; a period without a start or end is open there."""
    return F.coalesce(F.col(time) >= F.col("valid_from"), F.lit(True)) & F.coalesce(F.col(time) < F.col("valid_to"), F.lit(True))


def map_versions(lines: DataFrame, revisions: DataFrame) -> DataFrame:
    """``line_id, node_id, zone_id, valid_from, valid_to`` of every line that a map file ever had.

    ``lines`` (``line_id, file, line``) are the files before any edit;
    ``revisions`` also has ``applies_from``. Repeated lines stay repeated.
    """
    # One row for each version of a file, however long the file is.
    edits = revisions.select("file", "applies_from").distinct()
    following = F.lead("applies_from").over(Window.partitionBy("file").orderBy("applies_from"))
    edited = revisions.join(edits.withColumn("valid_to", following), ["file", "applies_from"])
    original = lines.join(edits.groupBy("file").agg(F.min("applies_from").alias("valid_to")), "file", "left")
    dated = edited.select("line_id", "line", F.col("applies_from").alias("valid_from"), "valid_to").unionByName(
        original.select("line_id", "line", F.lit(None).cast("timestamp").alias("valid_from"), "valid_to")
    )
    return zone_map_from_lines(dated, keep=PERIOD)


def map_history(versions: DataFrame) -> DataFrame:
    """Unbroken periods of each pair of sensor and zone: ``node_id, zone_id, valid_from, valid_to``.

    A period goes on where one file or version takes a pair over from another.
    Repeated rows count once, and a NULL zone is a zone like any other.
    """
    pair = Window.partitionBy("node_id", "zone_id")
    before = pair.orderBy(F.col("valid_from").asc_nulls_first(), F.col("valid_to").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    rows = versions.select("node_id", "zone_id", *PERIOD).distinct()
    # An earlier row without an end covers all that follow.
    covered = F.coalesce(F.max(F.col("valid_to").isNull()).over(before), F.lit(False)) | (F.col("valid_from") <= F.max("valid_to").over(before))
    opens = F.when(F.coalesce(covered, F.col("valid_from").isNull() & F.count("*").over(before).cast("boolean")), 0).otherwise(1)
    period = F.sum("opens").over(before.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = rows.withColumn("opens", opens).withColumn("period", period).groupBy("node_id", "zone_id", "period")
    ends = F.when(F.max(F.col("valid_to").isNull()), None).otherwise(F.max("valid_to"))
    starts = F.when(F.max(F.col("valid_from").isNull()), None).otherwise(F.min("valid_from"))
    return merged.agg(starts.alias("valid_from"), ends.alias("valid_to")).drop("period")
