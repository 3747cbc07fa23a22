"""Upsert of feed day totals into the stored day-total table, and weekly refresh.

The stored day totals are Parquet, partitioned by version and ``week_start`` (the
Monday of the day's week). A merge writes the weeks that the feed touches anew, as
a version of its own: the rows already there for those weeks, minus the keys the
feed brings, plus the feed's totals. Only then does one small file make the new
weeks current, so a merge that breaks off leaves the table as it was. Weeks rather
than days keep the partition count low (about 52 a year) while a nightly feed,
which covers the last days, still rewrites only one or two. Running the same merge
again gives the same rows. Replaced weeks stay on disk, unread, until the table's
owner removes them.

The stored weekly cells are partitioned by week label and derived from the day
totals: only the weeks holding a touched day are recomputed, and a refresh that
breaks off is run again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.functions.dates import label_of, period_labels
from demandgrid.model import SALES, Period
from demandgrid.operators.matrices import week_index
from demandgrid.operators.totals import daily_totals, filter_dates
from demandgrid.session import ensure_checkpoint_dir
from demandgrid.sources import feed as feed_src

DAY_TOTALS_SCHEMA = "Loc bigint, Sku bigint, Fecha date, units bigint, source string, version string, week_start date"
VERSIONS_SCHEMA = "week_start date, version string, number bigint"
WEEK_CELLS_SCHEMA = "Loc bigint, Sku bigint, units bigint, week string"
KEYS = [SALES.store, SALES.product, SALES.day]


def history_day_totals(sales: DataFrame) -> DataFrame:
    """Null-propagating day totals of the sales history, keyed rows only, tagged ``history``."""
    keyed = sales.where(F.col(SALES.product).isNotNull() & F.col(SALES.day).isNotNull())
    return daily_totals(keyed, "propagate").select(*KEYS, "units", F.lit("history").alias("source"))


def feed_day_totals(feed: DataFrame, accepted: DataFrame | None = None) -> DataFrame:
    """Day totals of the accepted lines of each file's latest copy, null-propagating.

    Pass the ``accepted`` lines where they are stored already; else the feed is parsed.
    """
    if accepted is None:
        accepted = feed_src.accepted_lines(feed_src.classify(feed))
    latest = accepted.join(feed_src.latest_copies(feed), feed_src.COPY_KEY, "left_semi")
    return daily_totals(latest, "propagate").select(*KEYS, "units")


def day_total_differences(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Where two sets of day totals (``Loc, Sku, Fecha, units``) disagree, on the days that both hold.

    The shared days, bounded by the calendar, come to the driver, so that the
    history's scan reads only these.
    """
    ensure_checkpoint_dir(feed.sparkSession)
    feed = feed.checkpoint()
    covered = [r[0] for r in feed.select(SALES.day).distinct().collect()]
    shared = [r[0] for r in history.where(F.col(SALES.day).isin(covered)).select(SALES.day).distinct().collect()]
    sides = [
        side.where(F.col(SALES.day).isin(shared)).select(*KEYS, F.col("units").alias(f"{name}_units"), F.lit(True).alias(f"_{name}"))
        for side, name in ((history, "history"), (feed, "feed"))
    ]
    status = F.when(F.col("_feed").isNull(), "history_only").when(F.col("_history").isNull(), "feed_only").otherwise("different")
    return (
        sides[0]
        .join(sides[1], KEYS, "full_outer")
        .withColumn("status", status)
        .where((F.col("status") != "different") | ~F.col("history_units").eqNullSafe(F.col("feed_units")))
        .select(*KEYS, "status", "history_units", "feed_units")
    )


def _week_start(day: str = SALES.day):
    return F.date_trunc("week", F.col(day)).cast("date")


def _clustered_by_week(rows: DataFrame) -> DataFrame:
    """Range-partition rows by week, day and store before a write partitioned by week.

    Each task then holds a contiguous slice of days, so a week partition gets a
    few files instead of one per task, and a week or day with a large share of
    the rows is still split across several tasks by store.
    """
    return rows.withColumn("week_start", _week_start()).repartitionByRange(
        "week_start", SALES.day, SALES.store, SALES.product
    )


def _write_weeks(rows: DataFrame, path: str) -> str:
    """Write whole weeks as a new version, which nothing reads yet; returns its name."""
    version = uuid.uuid4().hex
    _clustered_by_week(rows).select(*KEYS, "units", "source", "week_start").write.partitionBy("week_start").parquet(
        os.path.join(path, "weeks", f"version={version}")
    )
    return version


def _make_current(spark: SparkSession, path: str, version: str, number: int) -> None:
    """Let a version's weeks replace those of smaller numbers, by adding a single file."""
    weeks = _all_versions(spark, path).where(F.col("version") == version).select("week_start", "version").distinct()
    weeks.withColumn("number", F.lit(number).cast("bigint")).coalesce(1).write.mode("append").parquet(
        os.path.join(path, "versions")
    )


def _all_versions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DAY_TOTALS_SCHEMA).parquet(os.path.join(path, "weeks"))


def _versions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(VERSIONS_SCHEMA).parquet(os.path.join(path, "versions"))


def _current_weeks(spark: SparkSession, path: str) -> DataFrame:
    """The current version of every week.

    The list of weeks, bounded by the calendar, comes to the driver to prune the
    read to their partitions.
    """
    latest = _versions(spark, path).groupBy("week_start").agg(F.max_by("version", "number").alias("version"))
    current = F.lit(False)
    for version, weeks in latest.groupBy("version").agg(F.collect_list("week_start")).collect():
        current = current | ((F.col("version") == version) & F.col("week_start").isin(weeks))
    return _all_versions(spark, path).where(current)


def write_day_totals(day_totals: DataFrame, path: str) -> None:
    """Create the stored day-total table at ``path``, which must be new."""
    _make_current(day_totals.sparkSession, path, _write_weeks(day_totals, path), 0)


def read_day_totals(spark: SparkSession, path: str) -> DataFrame:
    return _current_weeks(spark, path).select(*KEYS, "units", "source")


def merge_day_totals(spark: SparkSession, path: str, source: DataFrame) -> DataFrame:
    """Upsert ``source`` day totals (``Loc, Sku, Fecha, units``) into the table at ``path``.

    Returns the touched days (one row per day, bounded by the calendar). One merge
    runs at a time.
    """
    ensure_checkpoint_dir(spark)
    src = source.checkpoint(eager=True)
    weeks = [r[0] for r in src.select(_week_start().alias("w")).distinct().collect()]
    current = _current_weeks(spark, path).where(F.col("week_start").isin(weeks)).select(*KEYS, "units", "source")
    kept = current.join(src.select(*KEYS), KEYS, "left_anti")
    number = _versions(spark, path).agg(F.coalesce(F.max("number"), F.lit(0)) + 1).first()[0]
    version = _write_weeks(kept.unionByName(src.withColumn("source", F.lit("feed"))), path)
    _make_current(spark, path, version, number)
    return src.select(SALES.day).distinct()


def week_cells(day_totals: DataFrame, period: Period, week_year: str = "calendar") -> DataFrame:
    """Sparse weekly cells from stored day totals: null totals count as 0."""
    labels = period_labels(period, week_year)
    label = F.element_at(F.array(*[F.lit(x) for x in labels]), week_index(SALES.day, period, week_year) + 1)
    return (
        filter_dates(day_totals, period)
        .withColumn("week", label)
        .groupBy(SALES.store, SALES.product, "week")
        .agg(F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"))
    )


def write_week_cells(cells: DataFrame, path: str, only_some: bool = False) -> None:
    """Write weekly cells partitioned by week; ``only_some`` replaces just the weeks present."""
    clustered = cells.repartitionByRange("week", SALES.store, SALES.product)
    writer = clustered.select(SALES.store, SALES.product, "units", "week").write.mode("overwrite")
    if only_some:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("week").parquet(path)


def read_week_cells(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(WEEK_CELLS_SCHEMA).parquet(path).select(SALES.store, SALES.product, "week", "units")


def refresh_weeks(
    spark: SparkSession,
    day_totals_path: str,
    cells_path: str,
    touched_days: DataFrame,
    period: Period,
    week_year: str = "calendar",
) -> list[str]:
    """Recompute the stored weekly cells of the weeks that hold a touched day.

    The touched days are at most the days of the calendar, so their labels are
    brought to the driver to prune the rebuild to those weeks.
    """
    ensure_checkpoint_dir(spark)
    days = [r[0] for r in filter_dates(touched_days, period).collect()]
    weeks = sorted({label_of(d, week_year) for d in days})
    if not weeks:
        return []
    all_days = read_day_totals(spark, day_totals_path)
    in_weeks = filter_dates(all_days, period).where(
        F.element_at(
            F.array(*[F.lit(x) for x in period_labels(period, week_year)]),
            week_index(SALES.day, period, week_year) + 1,
        ).isin(weeks)
    )
    cells = week_cells(in_weeks, period, week_year).checkpoint(eager=True)
    write_week_cells(cells, cells_path, only_some=True)
    return weeks


def dense_week_cells(cells: DataFrame, period: Period, week_year: str = "calendar") -> DataFrame:
    """Every pair with a stored cell on every label of the period, 0 where no cell exists.

    Per pair, a map from week to units (at most one entry per week of the
    period) is looked up along the period's label list; no join is needed.
    """
    labels = period_labels(period, week_year)
    maps = cells.groupBy(SALES.store, SALES.product).agg(
        F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("_weeks")
    )
    week = F.explode(F.array(*[F.lit(x) for x in labels])).alias("week")
    return maps.select(SALES.store, SALES.product, "_weeks", week).select(
        SALES.store,
        SALES.product,
        "week",
        F.coalesce(F.element_at("_weeks", F.col("week")), F.lit(0)).cast("bigint").alias("units"),
    )
