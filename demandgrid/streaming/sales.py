"""Streaming jobs over nightly sales loads.

The source is a folder of Parquet files with the sales history's columns, each
landed file one nightly load. Late rows are written through Spark's file sink, whose
commit log together with the checkpoint makes the output exactly once across
restarts. Weekly totals keep their open weeks in files that a replayed batch rewrites.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.model import SALES
from demandgrid.streaming.feed import logged, read_table_or_empty, replace_partitions, run_batches, watch_path, write_batch

SALES_SCHEMA = "Loc bigint, Sku bigint, Fecha date, Uni bigint, loaded_at timestamp_ntz"
LATE_SCHEMA = SALES_SCHEMA + ", lag_days int"
OPEN_SCHEMA = "Loc bigint, Sku bigint, Uni bigint, week_start date"
CLOSED_SCHEMA = "Loc bigint, Sku bigint, units bigint, rows bigint, week_start date"
PROGRESS_SCHEMA = "latest date, closed date"
WEEK_KEYS = ("week_start", SALES.store, SALES.product)

#: Where the watermark starts, as that of Spark's own streams does.
FIRST_DAY = date(1970, 1, 1)
#: Rows of open weeks that one task writes or adds up, about.
BLOCK_ROWS = 1_000_000


def sales_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SALES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(watch_path(source))


def late_rows(sales: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Rows whose load date is more than ``max_lag_days`` after their sale day (null days are not late)."""
    lag = F.datediff(F.to_date("loaded_at"), F.col(SALES.day))
    return sales.where(lag > max_lag_days).withColumn("lag_days", lag.cast("int"))


def flag_late_arrivals(
    spark: SparkSession, source: str, out: str, max_lag_days: int = 7, files_per_batch: int | None = None
) -> None:
    """Append late rows to the Parquet table ``out/late``; stops when all landed loads are read."""
    query = (
        late_rows(sales_stream(spark, source, files_per_batch), max_lag_days)
        .writeStream.format("parquet")
        .option("path", os.path.join(out, "late"))
        .option("checkpointLocation", os.path.join(out, "_checkpoint"))
        .outputMode("append")
        .trigger(availableNow=True)
        .queryName("late_arrivals")
        .start()
    )
    query.awaitTermination()


def late_table(spark: SparkSession, out: str) -> DataFrame:
    return read_table_or_empty(spark, os.path.join(out, "late"), LATE_SCHEMA)


def _log_open_weeks(batch: DataFrame, closed: date, out: str, batch_id: int) -> date | None:
    """Log the batch's rows by week, without those of closed weeks; returns the latest sale day of the batch."""
    week = F.trunc(SALES.day, "week")
    dated = batch.where(F.col(SALES.day).isNotNull()).select(week.alias("week_start"), SALES.store, SALES.product, SALES.units, SALES.day)
    latest, rows = dated.agg(F.max(SALES.day), F.count(F.lit(1))).first()
    still_open = dated.where(F.date_add("week_start", 7) > F.lit(closed)).drop(SALES.day)
    parts = still_open.repartitionByRange(1 + rows // BLOCK_ROWS, *WEEK_KEYS)
    write_batch(parts, os.path.join(out, "open"), batch_id, "week_start")
    return latest


def _close(spark: SparkSession, out: str, closed: date, until: date, batch_id: int) -> None:
    """Add up the weeks that ended after ``closed`` and by ``until``, from the rows that batches up to this one logged."""
    end = F.date_add("week_start", 7)
    ended = logged(spark, os.path.join(out, "open"), OPEN_SCHEMA).where((end > F.lit(closed)) & (end <= F.lit(until)))
    ended = ended.where(F.col("batch_id") <= batch_id)
    rows = ended.count()
    # Dealt by the keys themselves: totals need no other shuffle, and a week is written by few tasks.
    totals = ended.repartitionByRange(1 + rows // BLOCK_ROWS, *WEEK_KEYS).groupBy(*WEEK_KEYS)
    replace_partitions(
        totals.agg(F.sum(SALES.units).alias("units"), F.count(F.lit(1)).alias("rows")), os.path.join(out, "weeks"), "week_start"
    )


def close_weeks(
    spark: SparkSession, source: str, out: str, watermark: str = "14 days", files_per_batch: int | None = None
) -> None:
    """Add closed weeks' units per store and product to ``out/weeks``; stops when all landed loads are read.

    Weeks run Monday to Sunday. The watermark trails the latest sale day of all loads
    by ``watermark``. A week is closed once, in the first load after the watermark
    passes its end or when no load is left. Rows of a closed week come too late and are
    dropped; so are rows without a sale day.

    Open weeks wait in files, not in memory, so a first load may hold the whole history. Each
    batch reads only what earlier ones recorded, and a replay rewrites its own partitions.
    """

    def progress(before: int | None = None) -> tuple[date | None, date, date, int | None]:
        """The latest sale day, the watermark, the day by which ended weeks are closed, and the last batch."""
        known = logged(spark, os.path.join(out, "progress"), PROGRESS_SCHEMA)
        known = known if before is None else known.where(F.col("batch_id") < before)
        passed = F.expr(f"CAST(CAST(MAX(latest) AS TIMESTAMP_NTZ) - INTERVAL {watermark} AS DATE)")
        latest, day, closed, last = known.agg(F.max("latest"), passed, F.max("closed"), F.max("batch_id")).first()
        return latest, max(day or FIRST_DAY, FIRST_DAY), closed or FIRST_DAY, last

    def close(latest: date | None, passed: date, closed: date, batch_id: int) -> None:
        if passed > closed:
            _close(spark, out, closed, passed, batch_id)
        write_batch(spark.createDataFrame([(latest, max(passed, closed))], PROGRESS_SCHEMA), os.path.join(out, "progress"), batch_id)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _, passed, closed, _ = progress(batch_id)
        close(_log_open_weeks(batch, closed, out, batch_id), passed, closed, batch_id)

    run_batches(sales_stream(spark, source, files_per_batch), handle, os.path.join(out, "_checkpoint"), "weekly_totals_watermark")
    latest, passed, closed, last = progress()
    if passed > closed:
        close(latest, passed, closed, last)


def closed_weeks(spark: SparkSession, out: str) -> DataFrame:
    weeks = read_table_or_empty(spark, os.path.join(out, "weeks"), CLOSED_SCHEMA)
    return weeks.select("week_start", F.date_add("week_start", 6).alias("week_end"), SALES.store, SALES.product, "units", "rows")
