"""Series jobs: date filters, day totals, calendars, ordered product series and dates.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame; ``*_SQL`` constants state the same result in plain SQL.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandgrid.functions import dates
from demandgrid.model import SALES, TEST, TRAIN, Period
from demandgrid.operators import areas, matrices, totals, traces
from demandgrid.operators.ordering import partitions_for
from demandgrid.plans.areas import REGION
from demandgrid.sources.tables import store_catalog, unit_sales

# Days the week-label audit covers: the whole loaded history, Monday 2022-12-26
# to Sunday 2025-01-05.
HISTORY = Period("history", date(2022, 12, 26), date(2025, 1, 5))
# The period the missing-day report checks: it runs past the end of the history.
RECENT = Period("recent", date(2024, 11, 18), date(2025, 1, 5))
# Last day of the loaded history; idle days count up to it.
HISTORY_END = date(2024, 12, 15)


def filter_dates(spark: SparkSession, root: str) -> DataFrame:
    """Sales rows dated within the training period, unchanged."""
    return totals.filter_dates(unit_sales(spark, root), TRAIN)


FILTER_DATES_SQL = "SELECT * FROM unit_sales WHERE Fecha BETWEEN DATE '2023-02-20' AND DATE '2024-02-18'"


def split_periods(spark: SparkSession, root: str) -> DataFrame:
    """Sales rows tagged ``train`` or ``test``; rows outside both are dropped."""
    return totals.split_periods(unit_sales(spark, root), [TRAIN, TEST])


SPLIT_PERIODS_SQL = """
SELECT CASE WHEN Fecha <= DATE '2024-02-18' THEN 'train' ELSE 'test' END AS period, *
FROM unit_sales WHERE Fecha BETWEEN DATE '2023-02-20' AND DATE '2024-05-12'
"""


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Units per store, product and day; any null unit row voids the day."""
    return totals.daily_totals(unit_sales(spark, root), "propagate")


DAILY_TOTALS_SQL = """
SELECT Loc, Sku, Fecha,
       CAST(CASE WHEN COUNT(Uni) = COUNT(*) THEN SUM(Uni) END AS BIGINT) AS units, COUNT(*) AS rows
FROM unit_sales GROUP BY Loc, Sku, Fecha
"""


def daily_totals_skip_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Units per store, product and day, skipping null units."""
    return totals.daily_totals(unit_sales(spark, root), "skip")


DAILY_TOTALS_SKIP_NULLS_SQL = """
SELECT Loc, Sku, Fecha, CAST(SUM(Uni) AS BIGINT) AS units, COUNT(*) AS rows
FROM unit_sales GROUP BY Loc, Sku, Fecha
"""


def store_day_totals(spark: SparkSession, root: str) -> DataFrame:
    """Units, products and lines per store and day, for store-level supply planning."""
    return totals.store_day_totals(unit_sales(spark, root))


STORE_DAY_TOTALS_SQL = """
SELECT Loc, Fecha, CAST(SUM(Uni) AS BIGINT) AS units, COUNT(DISTINCT Sku) AS products, COUNT(*) AS lines
FROM unit_sales GROUP BY Loc, Fecha
"""


def calendar_days(spark: SparkSession, root: str) -> DataFrame:
    """Every day of the training period; depends on the period only."""
    return totals.calendar_days(spark, TRAIN)


CALENDAR_DAYS_SQL = "SELECT CAST(d AS DATE) AS Fecha FROM range(DATE '2023-02-20', DATE '2024-02-19', INTERVAL 1 DAY) t(d)"


def series_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct store-product pairs with rows in the training period."""
    return totals.series_keys(unit_sales(spark, root), TRAIN)


SERIES_KEYS_SQL = """
SELECT DISTINCT Loc, Sku FROM unit_sales WHERE Fecha BETWEEN DATE '2023-02-20' AND DATE '2024-02-18'
"""


def missing_dates(spark: SparkSession, root: str) -> DataFrame:
    """Days from 2024-11-18 to 2025-01-05 without any sales row."""
    return totals.missing_dates(unit_sales(spark, root), RECENT)


MISSING_DATES_SQL = """
SELECT CAST(d AS DATE) AS Fecha FROM range(DATE '2024-11-18', DATE '2025-01-06', INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT Fecha FROM unit_sales WHERE Fecha IS NOT NULL)
"""


def fill_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every test-period series on each of its 84 days, 0 where it had no row."""
    return totals.fill_calendar(unit_sales(spark, root), TEST)


FILL_CALENDAR_SQL = """
WITH p AS (SELECT * FROM unit_sales WHERE Fecha BETWEEN DATE '2024-02-19' AND DATE '2024-05-12'),
d AS (SELECT Loc, Sku, Fecha, CASE WHEN COUNT(Uni) = COUNT(*) THEN SUM(Uni) END AS units FROM p GROUP BY 1, 2, 3),
k AS (SELECT DISTINCT Loc, Sku FROM p),
c AS (SELECT CAST(x AS DATE) AS Fecha FROM range(DATE '2024-02-19', DATE '2024-05-13', INTERVAL 1 DAY) t(x))
SELECT k.Loc, k.Sku, c.Fecha,
       CAST(CASE WHEN d.Fecha IS NULL THEN 0 ELSE d.units END AS BIGINT) AS units,
       d.Fecha IS NOT NULL AS observed
FROM k CROSS JOIN c
LEFT JOIN d ON k.Loc = d.Loc AND k.Sku IS NOT DISTINCT FROM d.Sku AND c.Fecha = d.Fecha
"""


#: Sales rows that one task pivots over the whole history: a pair's row there has a column for each day of some years.
HISTORY_TASK_ROWS = 100_000


def pivot_daily(spark: SparkSession, root: str) -> DataFrame:
    """Day totals pivoted to one column per observed sale date (absent 0, null kept null).

    The observed dates are collected first; their number is bounded by the
    calendar, not by the number of rows.
    """
    sales = unit_sales(spark, root)
    dated = sales.where(F.col(SALES.day).isNotNull())
    dealt = dated.repartition(partitions_for(dated, HISTORY_TASK_ROWS), SALES.store, SALES.product)
    daily = totals.daily_totals(dealt, "propagate")
    days = [r[0] for r in dated.select(SALES.day).distinct().orderBy(SALES.day).collect()]
    return matrices.pivot_observed_days(daily, days)


def _region_series(spark: SparkSession, root: str) -> DataFrame:
    return areas.area_series(unit_sales(spark, root), store_catalog(spark, root), REGION)


def sort_series(spark: SparkSession, root: str) -> DataFrame:
    """Region 1's daily series numbered by date, then product."""
    return traces.sort_series(_region_series(spark, root))


SORT_SERIES_SQL = f"""
WITH s AS ({"SELECT Sku, Fecha, CAST(SUM(Uni) AS BIGINT) AS units FROM unit_sales WHERE Loc IN (SELECT LOC FROM store_catalog WHERE REGION = 1) GROUP BY Sku, Fecha"})
SELECT ROW_NUMBER() OVER (ORDER BY Fecha NULLS LAST, Sku NULLS LAST) AS position, Sku, Fecha, units FROM s
"""


def most_sold_product(sales: DataFrame) -> int | None:
    """The product with the most sales rows (ties: smallest code); one value to the driver."""
    top = (
        sales.where(F.col(SALES.product).isNotNull())
        .groupBy(SALES.product)
        .count()
        .orderBy(F.desc("count"), F.asc(SALES.product))
        .select(SALES.product)
        .take(1)
    )
    return top[0][0] if top else None


def product_series(spark: SparkSession, root: str) -> DataFrame:
    """Region 1's daily series of its most sold product."""
    sku = most_sold_product(unit_sales(spark, root))
    return traces.product_series(_region_series(spark, root), sku)


PRODUCT_SERIES_SQL = """
WITH top AS (SELECT Sku FROM unit_sales WHERE Sku IS NOT NULL GROUP BY Sku ORDER BY COUNT(*) DESC, Sku LIMIT 1)
SELECT Sku, Fecha, CAST(SUM(Uni) AS BIGINT) AS units FROM unit_sales
WHERE Loc IN (SELECT LOC FROM store_catalog WHERE REGION = 1) AND Sku = (SELECT Sku FROM top)
GROUP BY Sku, Fecha
"""


def distinct_products(spark: SparkSession, root: str) -> DataFrame:
    """Products of region 1's series in order of first appearance by date."""
    return traces.distinct_products(_region_series(spark, root))


DISTINCT_PRODUCTS_SQL = """
WITH f AS (
  SELECT Sku, MIN(Fecha) AS first_fecha FROM unit_sales
  WHERE Loc IN (SELECT LOC FROM store_catalog WHERE REGION = 1) AND Sku IS NOT NULL GROUP BY Sku
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY first_fecha NULLS LAST, Sku) AS INTEGER) AS position, Sku, first_fecha FROM f
"""


def product_traces(spark: SparkSession, root: str) -> DataFrame:
    """One date-ordered trace per product of region 1, products in order of first sale."""
    return traces.product_traces(_region_series(spark, root))


def series_first_last(spark: SparkSession, root: str) -> DataFrame:
    """Per store-product series: first and last day, active days, rows, units and idle days."""
    sales = unit_sales(spark, root)
    return sales.groupBy(SALES.store, SALES.product).agg(
        F.min(SALES.day).alias("first_fecha"),
        F.max(SALES.day).alias("last_fecha"),
        F.countDistinct(SALES.day).alias("active_days"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(SALES.units).alias("units"),
        F.datediff(F.lit(HISTORY_END), F.max(SALES.day)).alias("idle_days"),
    )


SERIES_FIRST_LAST_SQL = """
SELECT Loc, Sku, MIN(Fecha) AS first_fecha, MAX(Fecha) AS last_fecha, COUNT(DISTINCT Fecha) AS active_days,
       COUNT(*) AS rows, CAST(SUM(Uni) AS BIGINT) AS units,
       CAST(DATE '2024-12-15' - MAX(Fecha) AS INTEGER) AS idle_days
FROM unit_sales GROUP BY Loc, Sku
"""


def series_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive days without rows inside each store-product series.

    Distinct sale days per series, then the next sale day by a window over the
    series; a step of more than one day is a gap. The window holds one row per
    distinct day of a series, bounded by the calendar.
    """
    sales = unit_sales(spark, root).where(F.col(SALES.product).isNotNull() & F.col(SALES.day).isNotNull())
    days = sales.select(SALES.store, SALES.product, SALES.day).distinct()
    w = Window.partitionBy(SALES.store, SALES.product).orderBy(SALES.day)
    nxt = days.withColumn("_next", F.lead(SALES.day).over(w))
    return nxt.where(F.datediff("_next", SALES.day) > 1).select(
        SALES.store,
        SALES.product,
        F.date_add(SALES.day, 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", SALES.day) - 1).alias("days"),
    )


SERIES_GAPS_SQL = """
WITH d AS (SELECT DISTINCT Loc, Sku, Fecha FROM unit_sales WHERE Sku IS NOT NULL AND Fecha IS NOT NULL),
n AS (SELECT *, LEAD(Fecha) OVER (PARTITION BY Loc, Sku ORDER BY Fecha) AS nxt FROM d)
SELECT Loc, Sku, CAST(Fecha + 1 AS DATE) AS gap_start, CAST(nxt - 1 AS DATE) AS gap_end,
       CAST(nxt - Fecha - 1 AS INTEGER) AS days
FROM n WHERE nxt - Fecha > 1
"""


def lost_sales(spark: SparkSession, root: str, most_chance: float = 0.05) -> DataFrame:
    """Runs of days without sales that steady demand would hardly leave, with the units probably lost.

    ``chance`` is about how many runs of that length or longer a series with as many active
    days would have by accident. Units are estimated from the series' other days.
    """
    sales = unit_sales(spark, root).where(F.col(SALES.product).isNotNull() & F.col(SALES.day).isNotNull())
    days = matrices.by_pair(sales).groupBy(SALES.store, SALES.product, SALES.day).agg(F.sum(SALES.units).alias("_units"))
    series = Window.partitionBy(SALES.store, SALES.product)
    span = F.datediff(F.max(SALES.day).over(series), F.min(SALES.day).over(series)) + 1
    known = days.select(
        SALES.store,
        SALES.product,
        F.col(SALES.day).alias("_day"),
        F.lead(SALES.day).over(series.orderBy(SALES.day)).alias("_next"),
        F.count(F.lit(1)).over(series).alias("_active"),
        span.alias("_span"),
        F.greatest(F.coalesce(F.sum("_units").over(series), F.lit(0)), F.lit(0)).alias("_sold"),
    )
    length = F.datediff("_next", "_day") - 1
    gaps = known.where(length > 0).withColumn("days", length)
    chance = F.col("_active") * F.pow(1 - F.col("_active") / F.col("_span"), F.col("days"))
    unlikely = gaps.withColumn("chance", chance).where(F.col("chance") < most_chance)
    usual = F.col("_sold") / (F.col("_span") - F.sum("days").over(series))
    return unlikely.select(
        SALES.store,
        SALES.product,
        F.date_add("_day", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        "days",
        "chance",
        (F.col("days") * usual).alias("lost_units"),
    )


LOST_SALES_SQL = f"""
WITH s AS (
  SELECT Loc, Sku, COUNT(DISTINCT Fecha) AS active, MAX(Fecha) - MIN(Fecha) + 1 AS span, GREATEST(COALESCE(SUM(Uni), 0), 0) AS sold
  FROM unit_sales WHERE Sku IS NOT NULL AND Fecha IS NOT NULL GROUP BY 1, 2
),
g AS (
  SELECT g.*, s.span, s.sold, s.active * POW(1 - s.active / s.span, g.days) AS chance
  FROM ({SERIES_GAPS_SQL}) g JOIN s ON g.Loc = s.Loc AND g.Sku = s.Sku
)
SELECT Loc, Sku, gap_start, gap_end, days, chance,
       days * sold / (span - SUM(days) OVER (PARTITION BY Loc, Sku)) AS lost_units
FROM g WHERE chance < 0.05
"""


def format_date(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct sale day as zero-padded ISO text, the daily matrix column name."""
    days = unit_sales(spark, root).where(F.col(SALES.day).isNotNull()).select(SALES.day).distinct()
    return days.select(SALES.day, dates.format_date(SALES.day).alias("text"))


FORMAT_DATE_SQL = "SELECT DISTINCT Fecha, strftime(Fecha, '%Y-%m-%d') AS text FROM unit_sales WHERE Fecha IS NOT NULL"


def week_label(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct sale day's ISO week, ISO week-year, calendar year and both labels."""
    days = unit_sales(spark, root).where(F.col(SALES.day).isNotNull()).select(SALES.day).distinct()
    return days.select(
        SALES.day,
        dates.iso_week(SALES.day).cast("int").alias("iso_week"),
        dates.iso_week_year(SALES.day).cast("int").alias("iso_year"),
        dates.calendar_year(SALES.day).cast("int").alias("year"),
        dates.week_label(SALES.day, "calendar").alias("calendar_label"),
        dates.week_label(SALES.day, "iso").alias("iso_label"),
    )


WEEK_LABEL_SQL = """
SELECT DISTINCT Fecha, CAST(weekofyear(Fecha) AS INTEGER) AS iso_week, CAST(isoyear(Fecha) AS INTEGER) AS iso_year,
       CAST(year(Fecha) AS INTEGER) AS year,
       'Semana_' || weekofyear(Fecha) || '_' || year(Fecha) AS calendar_label,
       'Semana_' || weekofyear(Fecha) || '_' || isoyear(Fecha) AS iso_label
FROM unit_sales WHERE Fecha IS NOT NULL
"""


def week_label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Days of the history whose calendar-year label differs from the true ISO label."""
    cal = totals.calendar_days(spark, HISTORY)
    labelled = cal.select(
        "Fecha",
        dates.week_label("Fecha", "calendar").alias("calendar_label"),
        dates.week_label("Fecha", "iso").alias("iso_label"),
    )
    return labelled.where(F.col("calendar_label") != F.col("iso_label"))


WEEK_LABEL_CONFLICTS_SQL = """
WITH c AS (SELECT CAST(x AS DATE) AS Fecha FROM range(DATE '2022-12-26', DATE '2025-01-06', INTERVAL 1 DAY) t(x))
SELECT Fecha, 'Semana_' || weekofyear(Fecha) || '_' || year(Fecha) AS calendar_label,
       'Semana_' || weekofyear(Fecha) || '_' || isoyear(Fecha) AS iso_label
FROM c WHERE year(Fecha) <> isoyear(Fecha)
"""
