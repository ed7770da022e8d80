"""Shared scratch locations and size-checked broadcasts.

Intermediate tables and replayed stream outputs go under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never a machine-local folder.
A local-mode session without one gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest table (in rows) broadcast to every executor after a size check.
MAX_BROADCAST_ROWS = 1_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only a
    local-mode session may lack one; it then gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running slotpulse jobs")
    root = tempfile.mkdtemp(prefix="slotpulse-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/slotpulse/{name}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Write a derived table to the shared checkpoint folder and read it from there.

    Used for small aggregated tables that several branches of a job read: the
    expensive input is read once, and the job's lineage is cut so a lost
    executor does not force a recomputation from the raw input.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether a (small, derived) table has at most ``max_rows`` rows.

    Counting is one pass over the table; it is used on zone maps and other
    side tables before deciding to broadcast them.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialise a derived table and broadcast it only if it is small.

    The table is checkpointed (which also cuts its lineage), counted, and
    marked for broadcast when it has at most ``max_rows`` rows; otherwise it
    is returned as is and joins on it shuffle.
    """
    materialised = materialise(df)
    if materialised.count() <= max_rows:
        return F.broadcast(materialised)
    return materialised
