"""Wire format of published records: a text key and a compact JSON value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Times are written as ISO-8601 UTC with milliseconds; sub-millisecond digits
# are cut. NULL fields are left out of the JSON object.
WIRE_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}


def json_value(fields: list[tuple[str, Column | str]]) -> Column:
    """Compact JSON text of the given fields, in order, NULL fields left out."""
    cols = [(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in fields]
    return F.to_json(F.struct(*cols), WIRE_JSON_OPTIONS)


def keyed_json(
    df: DataFrame,
    key: Column,
    fields: list[tuple[str, Column | str]],
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Encode rows as ``key STRING, value STRING`` records.

    ``fields`` lists the JSON field names in output order with the column
    holding each value; the order of the list is the order in the JSON text.
    Columns named in ``keep`` are carried along after the record.
    """
    return df.select(key.cast("string").alias("key"), json_value(fields).alias("value"), *keep)
