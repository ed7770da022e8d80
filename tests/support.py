"""Helpers shared by the tests: result normalisation and DuckDB reference runs."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("feed_live", "feed_fast2", "feed_fast3", "feed_parks", "park_lines", "zone_lines", "zone_revisions")


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 data folders."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.001") -> str:
    return os.path.join(data_root(), scale)


def norm_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm_value(x) for x in v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("i", v)
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(norm_value(x) for x in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duckdb_rows(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def diff_summary(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return f"spark-only={only_left}\nsql-only={only_right}"
