"""Streaming jobs run to completion over the stored tables.

Each job reads its table as a stream (every file present is read; new files
are picked up on the next run), processes all that is available, stops, and
returns its output table. Progress lives in a checkpoint beside the output, so
running the job again resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandgrid.session import ensure_checkpoint_dir, work_path
from demandgrid.sources.tables import store_catalog, table_path
from demandgrid.streaming import feed as feed_stream
from demandgrid.streaming import sales as sales_stream
from demandgrid.streaming import silence


def stream_sales_feed(spark: SparkSession, root: str) -> DataFrame:
    """Typed, validated feed lines ingested as a stream; rejected lines go to a quarantine table."""
    ensure_checkpoint_dir(spark)
    out = work_path(spark, "stream_sales_feed", fresh=True)
    feed_stream.ingest_lines(spark, table_path(root, "sales_feed"), out)
    return feed_stream.accepted_rows(spark, out)


def stream_feed_day_totals(spark: SparkSession, root: str) -> DataFrame:
    """Feed day totals per store, product and day kept up to date as files arrive."""
    ensure_checkpoint_dir(spark)
    out = work_path(spark, "stream_feed_day_totals", fresh=True)
    feed_stream.ingest_day_totals(spark, table_path(root, "sales_feed"), out)
    return feed_stream.day_totals(spark, out)


def stream_region_day_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running feed units and stores per region and day, each file counted once."""
    ensure_checkpoint_dir(spark)
    out = work_path(spark, "stream_region_day_totals", fresh=True)
    feed_stream.ingest_day_totals(spark, table_path(root, "sales_feed"), out)
    return feed_stream.region_day_totals(spark, out, store_catalog(spark, root))


def stream_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Sales rows loaded more than seven days after their sale day, flagged as loads stream in."""
    out = work_path(spark, "stream_late_arrivals", fresh=True)
    sales_stream.flag_late_arrivals(spark, table_path(root, "unit_sales"), out)
    return sales_stream.late_table(spark, out).select("Loc", "Sku", "Fecha", "Uni", "loaded_at", "lag_days")


def stream_weekly_totals_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Weekly units per store and product by sale day, weeks closed after a 14-day watermark."""
    out = work_path(spark, "stream_weekly_totals_watermark", fresh=True)
    sales_stream.close_weeks(spark, table_path(root, "unit_sales"), out)
    return sales_stream.closed_weeks(spark, out)


def stream_silent_stores(spark: SparkSession, root: str) -> DataFrame:
    """Stores without a load for seven days or more, reported while the nightly loads stream in."""
    out = work_path(spark, "stream_silent_stores", fresh=True)
    silence.watch_stores(spark, table_path(root, "unit_sales"), out)
    return silence.silences(spark, out)


STREAM_SILENT_STORES_SQL = """
WITH d AS (SELECT DISTINCT Loc, CAST(loaded_at AS DATE) AS day FROM unit_sales),
n AS (SELECT *, LEAD(day) OVER (PARTITION BY Loc ORDER BY day) AS next FROM d),
s AS (SELECT Loc, day + 1 AS since, next AS resumed, COALESCE(next - 1, (SELECT MAX(day) FROM d)) - day AS days FROM n)
SELECT Loc, CAST(since AS DATE) AS silent_since, resumed, CAST(days AS INTEGER) AS days FROM s WHERE days >= 7
"""


STREAM_LATE_ARRIVALS_SQL = """
SELECT Loc, Sku, Fecha, Uni, loaded_at, CAST(CAST(loaded_at AS DATE) - Fecha AS INTEGER) AS lag_days
FROM unit_sales WHERE CAST(loaded_at AS DATE) - Fecha > 7
"""


def _first_copy_sql() -> str:
    from demandgrid.plans.feed import classified_lines_sql

    return f"""WITH {classified_lines_sql()},
firsts AS (SELECT file_name, MIN(received_at) AS received_at FROM sales_feed GROUP BY 1),
kept AS (SELECT a.* FROM acc a JOIN firsts f ON a.file_name = f.file_name AND a.received_at = f.received_at)"""


STREAM_FEED_DAY_TOTALS_SQL = f"""
{_first_copy_sql()}
SELECT Loc, Sku, Fecha, CAST(CASE WHEN COUNT(Uni) = COUNT(*) THEN SUM(Uni) END AS BIGINT) AS units,
       COUNT(*) AS lines
FROM kept GROUP BY 1, 2, 3
"""

STREAM_REGION_DAY_TOTALS_SQL = f"""
{_first_copy_sql()}
SELECT m.REGION, k.Fecha, CAST(SUM(k.Uni) AS BIGINT) AS units, COUNT(DISTINCT k.Loc) AS stores
FROM kept k JOIN (SELECT DISTINCT LOC, REGION FROM store_catalog WHERE REGION IS NOT NULL) m ON k.Loc = m.LOC
GROUP BY 1, 2
"""
