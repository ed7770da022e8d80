"""Reference SQL fragments for DuckDB over the stored tables.

These restate the decoding rules in plain SQL, independently of the Spark
code, so the jobs can be checked against them: JSON fields are read with
DuckDB's JSON functions, flags and timestamps are typed with the same textual
rules, and ticks are computed from epoch microseconds. Each job's reference
query (a constant named after what it computes, beside the job's code) is
composed from these fragments.
"""

from __future__ import annotations

# Lenient flag text and ISO timestamp text, as regular expressions over the whole text.
FLAG_PATTERN = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"
ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_DATE_TIME_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?"
ZONE_SUFFIX_PATTERN = "(Z|[+-][0-9]{2}:[0-9]{2})$"


def flag_expr(text: str) -> str:
    """SQL for the lenient INT value of flag text."""
    t = f"trim({text}, ' ')"
    digits = f"regexp_extract({t}, '^[+-]?([0-9]*)', 1)"
    magnitude = f"try_cast(CASE WHEN {digits} = '' THEN '0' ELSE {digits} END AS HUGEINT)"
    signed = f"(CASE WHEN starts_with({t}, '-') THEN -1 ELSE 1 END) * {magnitude}"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{FLAG_PATTERN}') AND {signed} BETWEEN -2147483648 AND 2147483647 "
        f"THEN CAST({signed} AS INTEGER) END)"
    )


def event_time_expr(text: str) -> str:
    """SQL for the UTC instant of ISO timestamp text (TIMESTAMPTZ), else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({text}, '{ISO_DATE_PATTERN}') "
        f"THEN try_cast({text} || 'T00:00:00Z' AS TIMESTAMPTZ) "
        f"WHEN regexp_full_match({text}, '{ISO_DATE_TIME_PATTERN}') AND regexp_matches({text}, '{ZONE_SUFFIX_PATTERN}') "
        f"THEN try_cast({text} AS TIMESTAMPTZ) "
        f"WHEN regexp_full_match({text}, '{ISO_DATE_TIME_PATTERN}') "
        f"THEN try_cast({text} || 'Z' AS TIMESTAMPTZ) END)"
    )


def tick_expr(ts: str) -> str:
    """SQL for the one-minute batch tick of a broker time."""
    return f"to_timestamp((floor(epoch_us({ts}) / 60000000) + 1) * 60)"


def ms_text(ts: str) -> str:
    """SQL for a time as ``YYYY-MM-DDTHH:MM:SS.mmmZ`` (UTC, milliseconds cut)."""
    return f"strftime(({ts}) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ')"


def decoded_cte(table: str, name: str = "decoded") -> str:
    """CTE ``name``: parsed messages of one feed table, fields as text."""
    return f"""{name}_src AS (
    SELECT topic, "partition", "offset", "timestamp" AS broker_time, "key", "value",
           try(decode("value")) AS value_text
    FROM {table}
),
{name}_obj AS (
    SELECT *, CASE WHEN value_text IS NOT NULL AND json_valid(value_text)
                    AND json_type(value_text::JSON) = 'OBJECT' THEN value_text::JSON END AS obj
    FROM {name}_src
),
{name} AS (
    SELECT topic, "partition", "offset", broker_time, "key", "value", value_text, obj,
           json_extract_string(obj, '$.timestamp') AS ts_text,
           json_extract_string(obj, '$.nodeID') AS node_id,
           CASE WHEN json_type(obj, '$.payload') = 'OBJECT'
                THEN json_extract_string(obj, '$.payload.occupied') END AS occupied_text
    FROM {name}_obj
)"""


def readings_cte(table: str, name: str = "readings") -> str:
    """CTEs ending in ``name``: typed readings of one feed with their tick."""
    return (
        decoded_cte(table, f"{name}_dec")
        + f""",
{name} AS (
    SELECT topic, "partition", "offset", broker_time, node_id, ts_text, occupied_text, "key", "value", value_text, obj,
           {flag_expr('occupied_text')} AS occupied,
           {event_time_expr('ts_text')} AS event_time,
           {tick_expr('broker_time')} AS tick
    FROM {name}_dec
)"""
    )


def zone_map_cte(name: str = "zone_map", table: str = "zone_lines", first: str = "line_id") -> str:
    """CTE ``name``: the zone map parsed from a table of lines (``first, node_id, zone_id``)."""
    return f"""{name}_fields AS (
    SELECT {first}, string_split(line, ',') AS f FROM {table} WHERE line <> ''
),
{name} AS (
    SELECT {first},
           CASE WHEN length(f[1]) >= 2 AND starts_with(f[1], '"') AND ends_with(f[1], '"') THEN f[1][2:-2]
                ELSE f[1] END AS node_id,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS INTEGER) END AS zone_id
    FROM {name}_fields
)"""


def with_ctes(*ctes: str) -> str:
    """A ``WITH`` clause from CTE texts."""
    return "WITH " + ",\n".join(ctes) + "\n"
