"""The zone map's history as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotpulse.operators import map_versions
from slotpulse.plans import tables
from slotpulse.plans.sql_fragments import with_ctes, zone_map_cte
from slotpulse.scratch import scratch_path


def zone_map_history(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Since when and until when each sensor belonged to a zone: ``node_id, zone_id, valid_from, valid_to``.

    The history is written to ``output``, by default a fresh scratch folder, and
    read back. Join stored readings on ``node_id`` and their time to zone them
    by the map of that time.
    """
    versions = map_versions.map_versions(tables.zone_lines(spark, data_dir), tables.map_revisions(spark, data_dir))
    target = output or scratch_path(spark, "zone_map_history")
    map_versions.map_history(versions).write.parquet(target)
    return spark.read.parquet(target)


# Reference SQL (DuckDB, tables registered under their names).
# Every line of the map files with its file's period, and the map rows parsed from them.
MAP_VERSION_CTES = """edits AS (
    SELECT file, applies_from, lead(applies_from) OVER (PARTITION BY file ORDER BY applies_from) AS valid_to
    FROM (SELECT DISTINCT file, applies_from FROM zone_revisions)
),
dated_lines AS (
    SELECT r.line_id, r.line, r.applies_from AS valid_from, e.valid_to FROM zone_revisions r JOIN edits e USING (file, applies_from)
    UNION ALL
    SELECT l.line_id, l.line, NULL, (SELECT min(applies_from) FROM edits e WHERE e.file = l.file) FROM zone_lines l
),
""" + zone_map_cte("dated_map", "dated_lines", "valid_from, valid_to")

ZONE_MAP_PERIODS_SQL = with_ctes(MAP_VERSION_CTES) + """,
times AS (
    SELECT t, row_number() OVER (ORDER BY t NULLS FIRST) AS n, lead(t) OVER (ORDER BY t NULLS FIRST) AS next_t
    FROM (SELECT CAST(NULL AS TIMESTAMPTZ) AS t UNION SELECT applies_from FROM zone_revisions)
),
held AS (
    SELECT DISTINCT node_id, zone_id, n, t, next_t FROM dated_map JOIN times
    ON (valid_from IS NULL OR valid_from <= t) AND (t IS NULL OR valid_to IS NULL OR valid_to > t)
),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY node_id, zone_id ORDER BY n) AS run FROM held)
SELECT node_id, zone_id, CASE WHEN min(n) > 1 THEN min(t) END AS valid_from,
       CASE WHEN max(n) < (SELECT max(n) FROM times) THEN max(next_t) END AS valid_to
FROM runs GROUP BY node_id, zone_id, run
"""
