"""Streaming ingest of raw extract lines as files land.

The source is a folder of Parquet files with the feed's columns (one row per
text line), read with ``readStream``. The lines of a file copy may land in any
order and over several files: a line that comes before its copy's header waits
in a table of its own until the batch that brings the header. Lines are parsed
and validated exactly as the batch loader does (:mod:`demandgrid.sources.feed`)
inside ``foreachBatch``.

Exactly once across stops, crashes and restarts: the checkpoint records which
files each batch read, and every log a batch writes is partitioned by
``batch_id`` and written with dynamic partition overwrite. A batch that is
replayed after a failure rewrites its own partitions with the same rows, so
nothing is lost or counted twice. Rules that depend on earlier input read only
what batches with a smaller id recorded, so a replay sees the same history it
saw the first time.

Of several copies of a file only the one received first counts, whichever lands
first. Totals are therefore logged by copy, and each batch rebuilds the weeks
that its files touch from the log. A crash while a week is replaced loses
nothing, since the replay rebuilds it.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.operators.areas import region_memberships
from demandgrid.session import ensure_checkpoint_dir
from demandgrid.sources import feed as feed_src

FEED_SCHEMA = "file_name string, line_no bigint, line string, received_at timestamp_ntz"
COPIES_SCHEMA = "file_name string, received_at timestamp_ntz, week_start date"
TOTALS_SCHEMA = "Loc bigint, Sku bigint, Fecha date, units bigint, null_units bigint, lines bigint, week_start date"


def write_batch(df: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    replace_partitions(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, *partitions, "batch_id")


def replace_partitions(df: DataFrame, path: str, *partitions: str) -> None:
    """Write ``df``, replacing only the partitions it has rows for."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def logged(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_table_or_empty(spark, path, schema + ", batch_id bigint")


def read_table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def watch_path(source: str) -> str:
    """The path a file stream watches: a folder as is, a single file as a one-name glob.

    A file stream source lists a folder; a table stored as one file is read
    through a glob that matches exactly that file name.
    """
    if os.path.isfile(source):
        return os.path.join(os.path.dirname(source), "{" + os.path.basename(source) + "}")
    return source


def feed_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of feed lines from the Parquet files landing in ``source``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(watch_path(source))


def run_batches(stream: DataFrame, handler, checkpoint: str, name: str):
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName(name)
        .start()
    )
    query.awaitTermination()
    return query


def _headed_lines(spark: SparkSession, batch: DataFrame, out: str, batch_id: int) -> DataFrame:
    """The batch's lines, parsed, with those of earlier batches whose header it brings; the others wait."""
    ensure_checkpoint_dir(spark)
    headers_path, waiting_path = os.path.join(out, "headers"), os.path.join(out, "waiting")
    before = F.col("batch_id") < batch_id
    lines, headers = batch.where("line_no != 1"), batch.where("line_no = 1")
    earlier = logged(spark, headers_path, FEED_SCHEMA).where(before).drop("batch_id")
    arrived = headers.join(earlier, feed_src.COPY_KEY, "left_anti")
    known = earlier.unionByName(arrived)
    waiting = logged(spark, waiting_path, FEED_SCHEMA).where(before).drop("batch_id")
    ready = lines.join(known, feed_src.COPY_KEY, "left_semi").unionByName(
        waiting.join(arrived, feed_src.COPY_KEY, "left_semi")
    )
    parsed = feed_src.classify(ready.unionByName(known)).checkpoint()
    write_batch(lines.join(known, feed_src.COPY_KEY, "left_anti"), waiting_path, batch_id)
    write_batch(arrived, headers_path, batch_id)
    return parsed


def ingest_lines(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> None:
    """Parse landed lines; append accepted rows to ``out/accepted``, rejected ones to ``out/quarantine``.

    Processes everything available, then stops; call again after more files land.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = _headed_lines(spark, batch, out, batch_id)
        write_batch(feed_src.accepted_lines(parsed), os.path.join(out, "accepted"), batch_id)
        write_batch(feed_src.rejected_lines(parsed), os.path.join(out, "quarantine"), batch_id)

    run_batches(feed_stream(spark, source, files_per_batch), handle, os.path.join(out, "_checkpoint"), "ingest_lines")


def accepted_rows(spark: SparkSession, out: str) -> DataFrame:
    schema = "file_name string, received_at timestamp_ntz, line_no bigint, Loc bigint, Sku bigint, Fecha date, Uni bigint"
    return logged(spark, os.path.join(out, "accepted"), schema).drop("batch_id")


def quarantined_rows(spark: SparkSession, out: str) -> DataFrame:
    """Rejected lines with their reason; lines still without a header count as ``bad_header``."""
    schema = "file_name string, received_at timestamp_ntz, line_no bigint, line string, reason string"
    rejected = logged(spark, os.path.join(out, "quarantine"), schema).drop("batch_id")
    waiting = logged(spark, os.path.join(out, "waiting"), FEED_SCHEMA)
    headers = logged(spark, os.path.join(out, "headers"), FEED_SCHEMA)
    headless = feed_src.classify(waiting.join(headers, feed_src.COPY_KEY, "left_anti").drop("batch_id"))
    return rejected.unionByName(feed_src.rejected_lines(headless))


def _by_week(totals: DataFrame) -> DataFrame:
    """Few files for each week, and several tasks for a week with many rows."""
    return totals.repartitionByRange("week_start", "Fecha", "Loc", "Sku")


def ingest_day_totals(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> None:
    """Keep totals per store, product and day up to date in ``out/current``; re-sent files count once.

    Each batch logs its totals by file copy, then rebuilds the weeks in which any
    copy of its files has lines. These weeks, bounded by the calendar, come to the
    driver to prune the read of the log to their partitions.
    """
    log_path, copies_path = os.path.join(out, "by_copy"), os.path.join(out, "copies")
    log_schema = "file_name string, received_at timestamp_ntz, " + TOTALS_SCHEMA

    def handle(batch: DataFrame, batch_id: int) -> None:
        accepted = feed_src.accepted_lines(_headed_lines(spark, batch, out, batch_id))
        totals = accepted.groupBy(*feed_src.COPY_KEY, "Loc", "Sku", "Fecha").agg(
            F.sum("Uni").alias("units"),
            (F.count(F.lit(1)) - F.count("Uni")).alias("null_units"),
            F.count(F.lit(1)).alias("lines"),
        )
        week = F.date_trunc("week", "Fecha").cast("date")
        write_batch(_by_week(totals.withColumn("week_start", week)), log_path, batch_id, "week_start")
        landed = batch.select(*feed_src.COPY_KEY, F.lit(None).cast("date").alias("week_start"))
        copies = landed.unionByName(accepted.select(*feed_src.COPY_KEY, week.alias("week_start"))).distinct()
        write_batch(copies, copies_path, batch_id)

        known = logged(spark, copies_path, COPIES_SCHEMA)
        touched = known.join(known.where(F.col("batch_id") == batch_id).select("file_name"), "file_name", "left_semi")
        weeks = [row[0] for row in touched.where("week_start IS NOT NULL").select("week_start").distinct().collect()]
        if not weeks:
            return
        firsts = feed_src.first_copies(known).withColumnRenamed("received_at", "first_received")
        counts = F.col("received_at") == F.col("first_received")
        # Later copies add nothing, but keep their rows: a week without other lines is then replaced too.
        current = (
            logged(spark, log_path, log_schema)
            .where(F.col("week_start").isin(weeks))
            .join(firsts, "file_name")
            .groupBy("Loc", "Sku", "Fecha", "week_start")
            .agg(*[F.sum(F.when(counts, F.col(c))).alias(c) for c in ("units", "null_units", "lines")])
        )
        replace_partitions(_by_week(current), os.path.join(out, "current"), "week_start")

    run_batches(feed_stream(spark, source, files_per_batch), handle, os.path.join(out, "_checkpoint"), "day_totals")


def _current(spark: SparkSession, out: str) -> DataFrame:
    return read_table_or_empty(spark, os.path.join(out, "current"), TOTALS_SCHEMA).where("lines > 0")


def day_totals(spark: SparkSession, out: str) -> DataFrame:
    """Current totals per store, product and day: units null when any counted line had null units."""
    return _current(spark, out).select(
        "Loc", "Sku", "Fecha", F.when(F.col("null_units") == 0, F.col("units")).alias("units"), "lines"
    )


def region_day_totals(spark: SparkSession, out: str, catalog: DataFrame) -> DataFrame:
    """Current units and distinct stores per region and day; null units are left out of the sum."""
    members = region_memberships(catalog).withColumnRenamed("LOC", "_loc")
    in_regions = _current(spark, out).join(members, F.col("Loc") == F.col("_loc"))
    return in_regions.groupBy("REGION", "Fecha").agg(F.sum("units").alias("units"), F.countDistinct("Loc").alias("stores"))
