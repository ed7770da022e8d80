"""Clock arithmetic on epoch microseconds.

Truncation is done on the epoch value, not with ``date_trunc``, so results do
not depend on the session time zone and stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MICROS = 60_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_floor(ts: Column | str, seconds: float) -> Column:
    """Truncate a timestamp down to a multiple of ``seconds`` since the epoch."""
    step = int(round(seconds * 1_000_000))
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(step)) * F.lit(step))


def minute_tick(ts: Column | str) -> Column:
    """Processing time of the one-minute batch that reads a record.

    A record appended at 06:15:42.3 is read by the batch that runs at
    06:16:00: the broker time truncated to the minute, plus one minute.
    """
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros((F.floor(micros / F.lit(MINUTE_MICROS)) + 1) * F.lit(MINUTE_MICROS))


def interval_index(ts: Column | str, seconds: float) -> Column:
    """Index of the epoch-aligned trigger interval of length ``seconds``."""
    step = int(round(seconds * 1_000_000))
    return F.floor(F.unix_micros(_col(ts)) / F.lit(step)).cast("bigint")


def utc_instant(value: str | dt.datetime) -> Column:
    """A timestamp literal for a job parameter given as ISO text or a datetime.

    Text or datetimes without a zone are read as UTC, so parameters mean the
    same instant whatever the session time zone.
    """
    moment = dt.datetime.fromisoformat(value) if isinstance(value, str) else value
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    delta = moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def as_utc(value: str | dt.datetime) -> dt.datetime:
    moment = dt.datetime.fromisoformat(value) if isinstance(value, str) else value
    return moment.replace(tzinfo=dt.timezone.utc) if moment.tzinfo is None else moment.astimezone(dt.timezone.utc)


def _ceil_minute(moment: dt.datetime) -> dt.datetime:
    floored = moment.replace(second=0, microsecond=0)
    return floored if floored == moment else floored + dt.timedelta(minutes=1)


def broker_time_range(start: str | dt.datetime | None, end: str | dt.datetime | None) -> tuple:
    """Broker-time bounds ``[lo, hi)`` of the records whose minute tick is in ``[start, end)``.

    A record's tick is its broker time floored to the minute plus one minute,
    so the tick is at or after ``start`` exactly when the broker time is at or
    after ``start - 1 minute`` rounded up to a whole minute (likewise for
    ``end``). Filters on the raw broker time reach the Parquet scan, unlike
    filters on the derived tick. Open ends are None.
    """
    one = dt.timedelta(minutes=1)
    lo = None if start is None else _ceil_minute(as_utc(start) - one)
    hi = None if end is None else _ceil_minute(as_utc(end) - one)
    return lo, hi
