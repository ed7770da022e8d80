"""Numeric narrowing that fails loudly instead of wrapping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def checked_int(value: Column, what: str = "sum") -> Column:
    """Narrow a BIGINT to INT, raising an error if it does not fit.

    The published sums are 32-bit. A wrapped count is wrong data, so this
    raises regardless of the session's ANSI setting. NULL stays NULL.
    """
    return F.when(value.isNull(), F.lit(None).cast("int")).when(
        value.between(INT_MIN, INT_MAX), value.cast("int")
    ).otherwise(F.raise_error(F.concat(F.lit(f"{what} does not fit a 32-bit integer: "), value.cast("string"))).cast("int"))
