"""From broker records to typed readings.

Nothing here filters, deduplicates or repairs: every broker record yields one
row, so exact duplicates, producer retries, keepalives and unreadable messages
all pass through, the unreadable ones with NULL fields. Each function is a
row-wise projection (the parse sits in a one-row generator), so it works the
same on a batch or a streaming DataFrame and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotpulse.functions.clock import minute_tick
from slotpulse.functions.messages import flag_to_int, parse_message, text_to_event_time, value_text


def unwrap_envelope(feed: DataFrame) -> DataFrame:
    """Message text of each record: ``partition, offset, value_text``.

    The key, broker time and other envelope fields are dropped; the text is
    not trimmed or normalised.
    """
    return feed.select("partition", "offset", value_text("value").alias("value_text"))


def decode_messages(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse every message and lift its fields, still as text.

    Output: ``topic, partition, offset, broker_time, value_text, is_object,
    ts_text, node_id, occupied_text``, plus any envelope columns named in
    ``keep``. ``is_object`` tells whether the value is one JSON object in valid UTF-8. The
    text is parsed once per record in its own projection; the fields are
    lifted from the parsed struct in the next one.
    """
    envelope = [*keep, "topic", "partition", "offset", F.col("timestamp").alias("broker_time")]
    texts = feed.select(*envelope, value_text("value").alias("value_text"), F.is_valid_utf8(F.col("value").cast("string")).alias("_is_text"))
    carried = [*keep, "topic", "partition", "offset", "broker_time", "value_text"]
    # The parse sits in a one-row generator. Predicates on the decoded fields
    # (quarantine reasons, report filters) cannot be pushed below a generator,
    # so the optimizer never inlines the parse into a filter condition: each
    # message is parsed exactly once, however the result is filtered.
    parsed = texts.select(*carried, F.explode(F.array(parse_message(F.when(F.col("_is_text"), F.col("value_text"))))).alias("_msg"))
    return parsed.select(
        *carried,
        F.col("_msg").isNotNull().alias("is_object"),
        F.col("_msg.timestamp").alias("ts_text"),
        F.col("_msg.nodeID").alias("node_id"),
        F.col("_msg.payload.occupied").alias("occupied_text"),
    )


def type_readings(decoded: DataFrame) -> DataFrame:
    """Type decoded messages: flag to INT and sensor time to TIMESTAMP."""
    return decoded.withColumn("occupied", flag_to_int("occupied_text")).withColumn(
        "event_time", text_to_event_time("ts_text")
    )


READING_COLUMNS = ["topic", "partition", "offset", "broker_time", "node_id", "occupied", "event_time"]


def decode_readings(feed: DataFrame) -> DataFrame:
    """One typed reading per broker record.

    Output: ``topic, partition, offset, broker_time, node_id, occupied,
    event_time``. The node id is kept byte for byte; the envelope key plays
    no part.
    """
    return type_readings(decode_messages(feed)).select(*READING_COLUMNS)


def with_tick(df: DataFrame, time_col: str = "broker_time", name: str = "tick") -> DataFrame:
    """Add the processing time of the one-minute batch that reads each record.

    The tick is a repeatable stand-in for the batch wall clock: the broker
    time truncated to the minute plus one minute.
    """
    return df.withColumn(name, minute_tick(time_col))
