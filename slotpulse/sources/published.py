"""Write-once publishing of result units to folders.

A unit is one micro-batch of a streaming query, one backfill range or one
report run. Each attempt to publish a unit writes to a new folder
(``<root>/<key>=<unit>/attempt=<id>``) and, once that write has committed,
adds a small commit marker under ``<root>/_commits``. A unit that already has
a marker is not written again by :func:`publish_once`, so a micro-batch replayed
after a restart leaves one copy. :func:`publish` adds a new attempt that
replaces the earlier ones. Readers take, for every unit, the latest committed
attempt and ignore any attempt that never committed. Nothing is ever deleted or
overwritten.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


def _new_attempt() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _markers(spark: SparkSession, root: str, unit: str = "") -> DataFrame | None:
    """The commit markers under ``root``, or of one unit's folder; None if nothing has committed there."""
    try:
        return spark.read.parquet(f"{root.rstrip('/')}/{COMMITS}{unit}")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def is_published(spark: SparkSession, root: str, key: str, unit: str) -> bool:
    """Whether a committed attempt of ``unit`` exists under ``root``; looks at that unit's marker only."""
    return _markers(spark, root, f"/{key}={unit}") is not None


def publish(df: DataFrame, root: str, key: str, unit: str | int) -> None:
    """Write ``df`` as a new attempt of unit ``key=unit`` under ``root``, which replaces earlier ones for readers."""
    root, attempt = root.rstrip("/"), _new_attempt()
    df.write.mode("errorifexists").parquet(f"{root}/{key}={unit}/attempt={attempt}")
    marker = df.sparkSession.createDataFrame([(True,)], "committed boolean").coalesce(1)
    marker.write.mode("errorifexists").parquet(f"{root}/{COMMITS}/{key}={unit}/attempt={attempt}")


def publish_once(df: DataFrame, root: str, key: str, unit: str | int) -> bool:
    """Publish ``df`` unless the unit has been published before; True when this call wrote it."""
    if is_published(df.sparkSession, root, key, str(unit)):
        return False
    publish(df, root, key, unit)
    return True


def read_published(spark: SparkSession, root: str, key: str) -> DataFrame:
    """All published units under ``root``: the latest committed attempt of each.

    The result keeps the written columns plus the unit column ``key``.
    """
    root = root.rstrip("/")
    written = spark.read.parquet(root)
    markers = _markers(spark, root)
    if markers is None:
        return written.limit(0).drop("attempt")
    latest = markers.groupBy(key).agg(F.max("attempt").alias("attempt"))
    columns = [c for c in written.columns if c != "attempt"]
    return written.join(latest, [key, "attempt"], "left_semi").select(*columns)
