"""Session settings the jobs are designed for.

Callers normally bring their own session; :func:`configure` applies the
settings slotpulse relies on to an existing one, and :func:`local_session`
builds a local-mode session for development and tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that keep results and plans as designed: UTC display of times,
# adaptive execution (runtime broadcast of small sides, skew-join splitting,
# partition coalescing) and map-side partial aggregation.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


# Settings for long-running streaming queries: state kept in RocksDB (off
# heap, spills to local disk, incremental changelog checkpoints) instead of
# the in-memory map. They take effect for queries started without a
# checkpoint; an existing checkpoint keeps the provider it was created with.
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession, streaming: bool = False) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` (and :data:`STREAMING_CONF`) to a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    if streaming:
        for key, value in STREAMING_CONF.items():
            spark.conf.set(key, value)
    return spark


def local_session(
    cores: int = 8,
    shuffle_partitions: int | None = None,
    app_name: str = "slotpulse",
    driver_memory: str = "8g",
) -> SparkSession:
    """A local-mode session sized for ``cores`` threads, with the web UI off.

    In local mode every task runs in the driver JVM, so ``driver_memory`` is
    the heap all tasks share.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
