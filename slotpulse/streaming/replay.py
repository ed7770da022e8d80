"""Replays of a stored feed at its original pace: one micro-batch per trigger interval.

What an event-time job publishes depends on which readings arrive together,
since every micro-batch moves the watermark. A feed streamed in one go would
drop no late reading at all. So the feed is first stored as one file per
interval of broker time, and the stream takes one file at a time, oldest first.
Then micro-batch n is the n-th interval, whenever the job is stopped and started
again.

The stream orders files by the time they were written. Intervals are therefore
stored in stretches: one task writes a stretch, one interval after the other, and
many tasks work side by side. The job reads a stretch at a time and goes on from
its checkpoint with the next one.

Each file also holds a heartbeat, a row without a topic that the stream leaves
out, so that an interval without records is a micro-batch too. One more interval
follows the last record, in which the job publishes what that record closed.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotpulse.functions.clock import interval_index
from slotpulse.scratch import scratch_path
from slotpulse.sources.feeds import ENVELOPE_SCHEMA, read_feed_stream
from slotpulse.streaming.jobs import JobSpec, run_available

INTERVALS_PER_STRETCH = 64

# An interval's file is read and parsed by many tasks. Each takes whole row groups, found by their place in the file.
INTERVAL_FILES = {"parquet.block.size": str(512 << 10), "parquet.enable.dictionary": "false"}

REPLAY_CONF = {
    # A stop must not add a micro-batch of its own, which would move the watermark early.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # State has one row per open sensor time, and readings are summed before they are dealt to it.
    "spark.sql.shuffle.partitions": "1",
    # The least and the most that one task reads of an interval.
    "spark.sql.files.openCostInBytes": str(64 << 10),
    "spark.sql.files.maxPartitionBytes": str(1 << 20),
    # A replay alone writes its checkpoint, so its small files need none of the questions about links that the default asks of each.
    "spark.sql.streaming.checkpointFileManagerClass": "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
}


def replay_session(spark: SparkSession) -> SparkSession:
    """A session of the same application with the settings a replay needs; the caller's stay as they are."""
    session = spark.newSession()
    for key, value in {"spark.sql.session.timeZone": "UTC", **REPLAY_CONF}.items():
        session.conf.set(key, value)
    return session


@dataclass(frozen=True)
class IntervalFeed:
    """A feed stored as one file per interval of ``seconds``; the first has index ``first``, the last ``last``.

    A new stretch begins after every ``INTERVALS_PER_STRETCH`` intervals and at each interval in ``cuts``.
    """

    folder: str
    seconds: float
    first: int
    last: int
    cuts: tuple[int, ...] = ()

    def stretches(self) -> list[int]:
        """The numbers of the stretches, oldest first."""
        intervals = range(self.first, self.last + 1)
        return sorted({(n - self.first) // INTERVALS_PER_STRETCH + sum(cut <= n for cut in self.cuts) for n in intervals})

    def write(self, feed: DataFrame) -> None:
        """Store all intervals; one task writes a stretch, so that its file times are in order."""
        envelope = [f.name for f in ENVELOPE_SCHEMA]
        records = feed.select(*envelope, interval_index("timestamp", self.seconds).alias("interval"))
        beats = feed.sparkSession.range(self.first, self.last + 1).withColumnRenamed("id", "interval")
        stretch = F.floor((F.col("interval") - self.first) / INTERVALS_PER_STRETCH).cast("int")
        for cut in self.cuts:
            stretch += (F.col("interval") >= cut).cast("int")
        rows = records.unionByName(beats, allowMissingColumns=True).withColumn("stretch", stretch)
        dealt = rows.repartitionById(self.stretches()[-1] + 1, "stretch").sortWithinPartitions("stretch", "interval")
        dealt.write.options(**INTERVAL_FILES).partitionBy("stretch", "interval").parquet(self.folder)

    def stream(self, spark: SparkSession, stretch: int) -> DataFrame:
        """The intervals of a stretch as a stream, one per micro-batch."""
        feed = read_feed_stream(spark, f"{self.folder}/stretch={stretch}/interval=*", max_files_per_trigger=1)
        return feed.where("topic IS NOT NULL")

    def batch_end(self, batch_id: str = "batch_id") -> F.Column:
        """The end of the interval that a micro-batch read, itself excluded."""
        step = round(self.seconds * 1_000_000)
        return F.timestamp_micros((F.col(batch_id).cast("long") + self.first + 1) * step)


def interval_feed(feed: DataFrame, folder: str, seconds: float, stops: Sequence[float] = ()) -> IntervalFeed:
    """The intervals of ``feed``, up to the one after its last record, cut at the shares in ``stops``; nothing is written yet."""
    index = interval_index("timestamp", seconds)
    low, high = feed.agg(F.min(index), F.max(index)).first()
    first, last = low or 0, (high or 0) + 1
    return IntervalFeed(folder, seconds, first, last, tuple(sorted({first + int(share * (last + 1 - first)) for share in stops})))


@dataclass(frozen=True)
class BatchFiles:
    """One file of rows per micro-batch, with a single write for each.

    A file appears whole or not at all. A micro-batch that runs again after a
    failure writes another one, and :meth:`read` takes the latest of each.
    """

    path: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.parquet(f"{self.path}/batch_id={batch_id}/attempt={time.time_ns():020d}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows of all micro-batches with their ``batch_id``."""
        rows = spark.read.parquet(self.path)
        attempts = rows.select("batch_id", "attempt").distinct().groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
        return rows.join(attempts, ["batch_id", "attempt"], "left_semi").drop("attempt")


@dataclass(frozen=True)
class Replay:
    """What a replayed job published: ``records`` with the ``batch_time`` of each, and its checkpoint."""

    records: DataFrame
    checkpoint: str


def replay_job(feed: DataFrame, build: Callable[[DataFrame], JobSpec], seconds: float, stops: Sequence[float] = ()) -> Replay:
    """Stream a stored feed through a job, one micro-batch per interval of ``seconds``.

    ``stops`` are shares of the feed (0 to 1) after which the job is stopped, as
    it is after every stretch. It goes on from its checkpoint with the next
    intervals. ``batch_time`` is the end of the interval that published a record.
    """
    spark = feed.sparkSession
    session = replay_session(spark)
    root = scratch_path(spark, "replay")
    intervals = interval_feed(feed, f"{root}/feed", seconds, stops)
    intervals.write(feed)
    published = BatchFiles(f"{root}/records")
    for stretch in intervals.stretches():
        run_available(session, build(intervals.stream(session, stretch)), published, f"{root}/checkpoint")
    return Replay(published.read(spark).withColumn("batch_time", intervals.batch_end()).drop("batch_id"), f"{root}/checkpoint")
