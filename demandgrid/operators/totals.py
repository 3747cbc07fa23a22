"""Date filters, calendars and store-product-day totals.

Two null rules exist for day totals. ``nulls="propagate"`` makes a day null when
any of its rows has null units (the rule the demand matrices use, so a second
scan with a missing count voids the whole day); ``nulls="skip"`` sums the known
units and is null only when every row is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.model import SALES, Columns, Period

NULL_RULES = ("propagate", "skip")


def filter_dates(sales: DataFrame, period: Period, cols: Columns = SALES) -> DataFrame:
    """Rows dated within the period, both ends included; null dates drop out.

    The bounds are literals, so the filter reaches the Parquet scan.
    """
    return sales.where(F.col(cols.day).between(F.lit(period.start), F.lit(period.end)))


def split_periods(sales: DataFrame, periods: list[Period], cols: Columns = SALES) -> DataFrame:
    """Tag each row with the named period its date falls in; rows outside all are dropped.

    One pass over the data: the period is a ``CASE`` over the date, and the
    disjunction of the ranges is pushed to the scan.
    """
    _check_disjoint(periods)
    day = F.col(cols.day)
    tag: Column | None = None
    keep: Column | None = None
    for p in periods:
        inside = day.between(F.lit(p.start), F.lit(p.end))
        tag = F.when(inside, F.lit(p.name)) if tag is None else tag.when(inside, F.lit(p.name))
        keep = inside if keep is None else keep | inside
    return sales.where(keep).select(tag.alias("period"), *sales.columns)


def _check_disjoint(periods: list[Period]) -> None:
    ordered = sorted(periods, key=lambda p: p.start)
    for a, b in zip(ordered, ordered[1:]):
        if b.start <= a.end:
            raise ValueError(f"periods {a.name!r} and {b.name!r} overlap")


def day_total(units: str = "Uni", nulls: str = "propagate") -> Column:
    """Aggregate of one store-product-day under a null rule."""
    if nulls not in NULL_RULES:
        raise ValueError(f"nulls must be one of {NULL_RULES}, got {nulls!r}")
    if nulls == "skip":
        return F.sum(units)
    return F.when(F.count(units) == F.count(F.lit(1)), F.sum(units))


def daily_totals(sales: DataFrame, nulls: str = "propagate", cols: Columns = SALES) -> DataFrame:
    """One row per ``(Loc, Sku, Fecha)`` with ``units`` and the number of ``rows``.

    Repeated rows each count. Null keys form their own groups.
    """
    return sales.groupBy(cols.store, cols.product, cols.day).agg(
        day_total(cols.units, nulls).alias("units"), F.count(F.lit(1)).alias("rows")
    )


def store_day_totals(sales: DataFrame, cols: Columns = SALES) -> DataFrame:
    """Units, distinct products and lines per store and day over all products."""
    return sales.groupBy(cols.store, cols.day).agg(
        F.sum(cols.units).alias("units"),
        F.countDistinct(cols.product).alias("products"),
        F.count(F.lit(1)).alias("lines"),
    )


def calendar_days(spark: SparkSession, period: Period, name: str = "Fecha") -> DataFrame:
    """Every day of the period, one row each (bounded by the period's length)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(period.start), F.lit(period.end), F.expr("interval 1 day"))).alias(name)
    )


def missing_dates(sales: DataFrame, period: Period, cols: Columns = SALES) -> DataFrame:
    """Days of the period on which no sales row exists at all (null-unit rows count as present)."""
    seen = filter_dates(sales, period, cols).select(F.col(cols.day).alias("Fecha")).distinct()
    return calendar_days(sales.sparkSession, period).join(seen, "Fecha", "left_anti")


def series_keys(sales: DataFrame, period: Period, cols: Columns = SALES) -> DataFrame:
    """Distinct store-product pairs with a row in the period; a null product is a key of its own."""
    return filter_dates(sales, period, cols).select(cols.store, cols.product).distinct()


def day_maps(sales: DataFrame, period: Period, nulls: str = "propagate", cols: Columns = SALES) -> DataFrame:
    """Per pair seen in the period, a map from day to day total.

    A map keeps a null day total apart from an absent day. Each map holds at most
    one entry per day of the period, a bound fixed by the period, not the data.
    """
    days = daily_totals(filter_dates(sales, period, cols), nulls, cols)
    return days.groupBy(cols.store, cols.product).agg(
        F.map_from_entries(F.collect_list(F.struct(cols.day, "units"))).alias("days")
    )


def fill_calendar(sales: DataFrame, period: Period, nulls: str = "propagate", cols: Columns = SALES) -> DataFrame:
    """Every pair seen in the period on every day of it, 0 where the pair had no row.

    ``observed`` tells a real day total from a filled zero. Days come from a
    per-pair ``sequence`` over the period, so no join or cross product is needed.
    """
    maps = day_maps(sales, period, nulls, cols)
    day = F.explode(F.sequence(F.lit(period.start), F.lit(period.end), F.expr("interval 1 day")))
    exploded = maps.select(cols.store, cols.product, "days", day.alias(cols.day))
    observed = F.map_contains_key("days", F.col(cols.day))
    return exploded.select(
        cols.store,
        cols.product,
        cols.day,
        F.when(observed, F.element_at("days", F.col(cols.day))).otherwise(F.lit(0)).cast("bigint").alias("units"),
        observed.alias("observed"),
    )
