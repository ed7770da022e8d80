"""The car-park zone map.

Each car park has a headerless CSV file of ``nodeID,zoneID`` lines. The files
are read by position with a fixed schema and nothing is repaired: a header or
comment line becomes a row with a NULL zone, a non-numeric zone is NULL, a
duplicate line is kept and a sensor listed twice counts in both zones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fixed two-column schema of the zone-map CSV files.
ZONE_MAP_SCHEMA = "nodeID STRING, zoneID INT"


def read_zone_map_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read zone-map CSV files (a file, folder or glob) into ``node_id, zone_id``."""
    return (
        spark.read.schema(ZONE_MAP_SCHEMA)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
        .select(F.col("nodeID").alias("node_id"), F.col("zoneID").alias("zone_id"))
    )


def read_zone_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored raw lines of the zone-map files (one row per line)."""
    return spark.read.parquet(path)


def zone_map_from_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse stored zone-map lines with the same CSV rules as the file reader.

    Input columns: ``line_id`` and ``line``. Empty lines give no row; every
    other line gives one row ``line_id, node_id, zone_id``. Fields are split at
    commas, a field wholly enclosed in double quotes loses its quotes, the id
    is kept verbatim (spaces and case; empty if nothing precedes the comma), and the zone is an INT only when the
    second field is an optional sign and digits that fit 32 bits. Columns named
    in ``keep`` are carried along.
    """
    parsed = F.from_csv(F.col("line"), ZONE_MAP_SCHEMA, {"mode": "PERMISSIVE"})
    return lines.where(F.col("line") != "").select(
        "line_id",
        F.coalesce(parsed.getField("nodeID"), F.lit("")).alias("node_id"),
        parsed.getField("zoneID").alias("zone_id"),
        *keep,
    )
