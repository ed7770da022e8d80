"""Broker feeds.

Each feed is a broker topic. Live deployments read it from Kafka; stored dumps
of a topic are Parquet tables with the same envelope columns, and can be read
in batch or replayed as a file stream. Both paths yield the same schema, so
every downstream transformation serves batch and streaming alike.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotpulse.functions.clock import utc_instant

# Spark's Kafka source schema: the envelope of every broker record.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Stored feeds: the real-time feed and two sped-up replays of it.
FEEDS = ("feed_live", "feed_fast2", "feed_fast3")


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """Read a stored feed in batch with the fixed envelope schema.

    Message parsing is the costly step and runs where the records are read.
    A dump held in few files or row groups yields fewer scan splits than the
    cluster has cores, so such a narrow scan is spread over ``min_partitions``
    tasks (default: the context's default parallelism) by a hash of each
    record's broker position before parsing. A large feed already scans in
    many splits and is left as it is, so no shuffle is added at scale.
    """
    feed = spark.read.schema(ENVELOPE_SCHEMA).parquet(path)
    wanted = min_partitions or spark.sparkContext.defaultParallelism
    if feed.rdd.getNumPartitions() < wanted:
        return feed.repartition(wanted, "partition", "offset")
    return feed


def stream_glob(path: str) -> str:
    """A path the file stream source accepts for a single file as well as a folder.

    The file source treats a plain path as its base folder, so a single file
    is given as a one-alternative glob (``dir/{name}``); folders and globs are
    returned unchanged.
    """
    if any(ch in path for ch in "*?[{") or not path.rstrip("/").endswith(".parquet"):
        return path
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/{{{name}}}"


def read_feed_stream(
    spark: SparkSession,
    path: str,
    *,
    max_files_per_trigger: int | None = None,
    since: str | dt.datetime | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Replay stored feed files as an unbounded stream with the envelope schema.

    ``path`` is a folder (new files dropped into it are picked up as they
    arrive), a glob, or one stored file. Every file is read from the first
    one (the earliest position); ``max_files_per_trigger`` caps the work per
    micro-batch and is unset (no cap) unless given. Records that the broker
    appended before ``since`` are skipped; give the time of the first start to
    begin at the latest position, and the same time again on a restart.
    """
    path = stream_glob(path)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).format(file_format)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    feed = reader.load(path)
    return feed if since is None else feed.where(F.col("timestamp") >= utc_instant(since))


def kafka_stream_options(
    brokers: str,
    topic: str,
    *,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options of Spark's Kafka source for one feed topic.

    ``starting_offsets`` is ``"earliest"`` by default; ``"latest"`` skips
    everything appended before the first start (the original deployment's
    behaviour). A checkpoint, when present, always takes precedence.
    """
    opts = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_kafka_stream(spark: SparkSession, brokers: str, topic: str, **kwargs) -> DataFrame:
    """Subscribe to one Kafka topic; the result has :data:`ENVELOPE_SCHEMA`.

    Needs the ``spark-sql-kafka`` connector on the classpath.
    """
    return spark.readStream.format("kafka").options(**kafka_stream_options(brokers, topic, **kwargs)).load()
