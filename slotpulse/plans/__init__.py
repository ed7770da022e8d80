"""Runnable jobs over a folder of stored tables.

Every public function here takes ``(spark, data_dir)`` where ``data_dir`` holds
the stored feeds (``feed_live``, ``feed_fast2``, ``feed_fast3``) and the raw
zone-map lines (``zone_lines``) as Parquet tables, and returns a DataFrame.
"""
