"""Weekly matrix jobs: the training and test samples, their variants and features.

The training matrix has one row per store-product pair seen from 2023-02-20 to
2024-02-18 and one column per week (52); the test matrix the same from
2024-02-19 to 2024-05-12 (12 weeks). Week features (rolling, change, running
totals) are worked out across a pair's row of weeks before it is made long, so
the long cells are never sorted.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.functions.dates import period_labels
from demandgrid.model import SALES, TEST, TRAIN, Period
from demandgrid.operators import matrices, totals
from demandgrid.operators.ordering import with_position
from demandgrid.session import ship_package
from demandgrid.sources.tables import store_catalog, unit_sales

# A period that crosses a year end, to show both week-year rules side by side.
YEAR_CROSSING = Period("year_crossing", date(2022, 12, 26), date(2023, 12, 31))


def weekly_train_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Wide weekly matrix of the training period: Loc, Sku, then 52 week columns."""
    return matrices.weekly_matrix(unit_sales(spark, root), TRAIN)


def weekly_test_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Wide weekly matrix of the test period: Loc, Sku, then 12 week columns."""
    return matrices.weekly_matrix(unit_sales(spark, root), TEST)


def weekly_matrix_skip_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Test-period weekly matrix where null units are skipped row by row."""
    return matrices.weekly_matrix(unit_sales(spark, root), TEST, nulls="skip")


def weekly_matrix_iso(spark: SparkSession, root: str) -> DataFrame:
    """Long weekly cells of a year-crossing period under true ISO week-years."""
    cells = matrices.weekly_cells(unit_sales(spark, root), YEAR_CROSSING, week_year="iso")
    return cells.select(SALES.store, SALES.product, "week", "units")


def weekly_matrix_calendar_year(spark: SparkSession, root: str) -> DataFrame:
    """Long weekly cells of a year-crossing period, ISO week with calendar year."""
    cells = matrices.weekly_cells(unit_sales(spark, root), YEAR_CROSSING, week_year="calendar")
    return cells.select(SALES.store, SALES.product, "week", "units")


def weekly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Sparse long weekly units of the training period from null-propagating day totals."""
    return matrices.weekly_totals(unit_sales(spark, root), TRAIN)


def weekly_matrix_from_daily(spark: SparkSession, root: str) -> DataFrame:
    """The wide test-period daily matrix rolled up to the wide weekly matrix."""
    daily = matrices.daily_matrix(unit_sales(spark, root), TEST)
    return matrices.days_to_weeks(daily)


def order_matrix_columns(spark: SparkSession, root: str) -> DataFrame:
    """Column order of the training matrix: keys, then week labels in calendar order."""
    names = matrices.matrix_column_order(TRAIN)
    return spark.createDataFrame(list(enumerate(names, start=1)), "position int, column_name string")


def sort_matrix_rows(spark: SparkSession, root: str) -> DataFrame:
    """Row order of the training matrix: by store, then product with null last."""
    keys = totals.series_keys(unit_sales(spark, root), TRAIN)
    return with_position(keys, [F.asc(SALES.store), F.asc_nulls_last(SALES.product)])


SORT_MATRIX_ROWS_SQL = """
WITH k AS (SELECT DISTINCT Loc, Sku FROM unit_sales WHERE Fecha BETWEEN DATE '2023-02-20' AND DATE '2024-02-18')
SELECT ROW_NUMBER() OVER (ORDER BY Loc, Sku NULLS LAST) AS position, Loc, Sku FROM k
"""


def train_test_key_changes(spark: SparkSession, root: str) -> DataFrame:
    """Store-product pairs present in only one of the training and test matrices."""
    sales = unit_sales(spark, root)
    tagged = totals.split_periods(sales, [TRAIN, TEST]).select("period", SALES.store, SALES.product).distinct()
    sides = tagged.groupBy(SALES.store, SALES.product).agg(
        F.count(F.lit(1)).alias("_n"), F.first("period").alias("_period")
    )
    return sides.where(F.col("_n") == 1).select(
        SALES.store, SALES.product, F.concat(F.col("_period"), F.lit("_only")).alias("side")
    )


TRAIN_TEST_KEY_CHANGES_SQL = """
WITH tr AS (SELECT DISTINCT Loc, Sku FROM unit_sales WHERE Fecha BETWEEN DATE '2023-02-20' AND DATE '2024-02-18'),
te AS (SELECT DISTINCT Loc, Sku FROM unit_sales WHERE Fecha BETWEEN DATE '2024-02-19' AND DATE '2024-05-12')
SELECT Loc, Sku, 'train_only' AS side FROM (SELECT * FROM tr EXCEPT SELECT * FROM te)
UNION ALL
SELECT Loc, Sku, 'test_only' FROM (SELECT * FROM te EXCEPT SELECT * FROM tr)
"""


def zero_week_share(spark: SparkSession, root: str) -> DataFrame:
    """Zero and positive weeks per training series, to tell steady from intermittent demand."""
    matrix = matrices.weekly_matrix(unit_sales(spark, root), TRAIN)
    labels = period_labels(TRAIN)
    zero = sum((F.col(w) == 0).cast("int") for w in labels)
    positive = sum((F.col(w) > 0).cast("int") for w in labels)
    return matrix.select(
        SALES.store,
        SALES.product,
        zero.alias("zero_weeks"),
        positive.alias("positive_weeks"),
        (zero / F.lit(len(labels))).alias("zero_share"),
    )


def _with_features(spark: SparkSession, root: str, features: dict) -> DataFrame:
    """Long cells of the training matrix with features of their week, worked out from the pair's row of weeks."""
    ship_package(spark)
    cells = matrices.matrix_to_long(weekly_train_matrix(spark, root), [SALES.store, SALES.product], features)
    return cells.drop("week_pos")


def rolling_4_week_units(spark: SparkSession, root: str) -> DataFrame:
    """Trailing four-week units per training series and week."""
    return _with_features(spark, root, {"rolling_4": lambda cells, i: matrices.cells_before(cells, i, min(i, 3), 0)})


def week_over_week_change(spark: SparkSession, root: str) -> DataFrame:
    """Change in units from the previous week per training series and week."""
    previous = {"previous": lambda cells, i: matrices.cells_before(cells, i, 1, 1)}
    return _with_features(spark, root, previous).withColumn("change", F.col("units") - F.col("previous"))


def cumulative_units(spark: SparkSession, root: str) -> DataFrame:
    """Running total of weekly units per training series."""
    return _with_features(spark, root, {"cumulative": lambda cells, i: matrices.cells_before(cells, i, i, 0)})


def sample_series_keys(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A one-percent sample of the training series, drawn independently per series.

    Each pair is kept when a seeded hash of its key, read as a uniform number in
    [0, 1), is below ``fraction``: a Bernoulli draw per series that is the same
    on every run and on any partitioning, unlike ``DataFrame.sample`` after a
    shuffle. The store's region is the smallest region it is listed under.
    """
    keys = totals.series_keys(unit_sales(spark, root), TRAIN)
    h = F.xxhash64(F.lit(seed), F.col(SALES.store), F.col(SALES.product))
    uniform = F.shiftrightunsigned(h, 11) / F.lit(float(1 << 53))
    sampled = keys.where(uniform < F.lit(fraction))
    regions = (
        store_catalog(spark, root)
        .groupBy(F.col("LOC").alias("_store"))
        .agg(F.min("REGION").alias("REGION"))
    )
    return sampled.join(regions, F.col(SALES.store) == F.col("_store"), "left").select(
        SALES.store, SALES.product, "REGION"
    )


def dense_cells_sql(period: Period, week_year: str = "calendar", nulls: str = "propagate") -> str:
    """SQL for the dense long cells of a period: pairs times labels, zero-filled."""
    year = "year(Fecha)" if week_year == "calendar" else "isoyear(Fecha)"
    day_total = "CASE WHEN COUNT(Uni) = COUNT(*) THEN SUM(Uni) END" if nulls == "propagate" else "SUM(Uni)"
    labels = ", ".join(f"('{label}', {i})" for i, label in enumerate(period_labels(period, week_year)))
    return f"""
WITH p AS (SELECT * FROM unit_sales WHERE Fecha BETWEEN DATE '{period.start}' AND DATE '{period.end}'),
d AS (SELECT Loc, Sku, Fecha, {day_total} AS units FROM p GROUP BY Loc, Sku, Fecha),
w AS (SELECT Loc, Sku, 'Semana_' || weekofyear(Fecha) || '_' || {year} AS week, SUM(COALESCE(units, 0)) AS units
      FROM d GROUP BY 1, 2, 3),
k AS (SELECT DISTINCT Loc, Sku FROM p),
l AS (SELECT * FROM (VALUES {labels}) t(week, week_pos))
SELECT k.Loc, k.Sku, l.week, l.week_pos, CAST(COALESCE(w.units, 0) AS BIGINT) AS units
FROM k CROSS JOIN l
LEFT JOIN w ON k.Loc = w.Loc AND k.Sku IS NOT DISTINCT FROM w.Sku AND l.week = w.week
"""


def _wide_sql(period: Period, nulls: str = "propagate") -> str:
    """SQL for a wide weekly matrix: one conditional sum per label."""
    cells = ",\n       ".join(
        f"CAST(SUM(units) FILTER (WHERE week = '{label}') AS BIGINT) AS {label}" for label in period_labels(period)
    )
    return f"WITH c AS ({dense_cells_sql(period, nulls=nulls)})\nSELECT Loc, Sku,\n       {cells}\nFROM c GROUP BY Loc, Sku"


WEEKLY_TRAIN_MATRIX_SQL = _wide_sql(TRAIN)
WEEKLY_TEST_MATRIX_SQL = _wide_sql(TEST)
WEEKLY_MATRIX_SKIP_NULLS_SQL = _wide_sql(TEST, nulls="skip")
WEEKLY_MATRIX_FROM_DAILY_SQL = _wide_sql(TEST)
WEEKLY_MATRIX_ISO_SQL = f"SELECT Loc, Sku, week, units FROM ({dense_cells_sql(YEAR_CROSSING, 'iso')})"
WEEKLY_MATRIX_CALENDAR_YEAR_SQL = f"SELECT Loc, Sku, week, units FROM ({dense_cells_sql(YEAR_CROSSING)})"

WEEKLY_TOTALS_SQL = """
WITH d AS (SELECT Loc, Sku, Fecha, CASE WHEN COUNT(Uni) = COUNT(*) THEN SUM(Uni) END AS units
           FROM unit_sales WHERE Fecha BETWEEN DATE '2023-02-20' AND DATE '2024-02-18' GROUP BY 1, 2, 3)
SELECT Loc, Sku, 'Semana_' || weekofyear(Fecha) || '_' || year(Fecha) AS week,
       CAST(COALESCE(SUM(units), 0) AS BIGINT) AS units
FROM d GROUP BY 1, 2, 3
"""

ORDER_MATRIX_COLUMNS_SQL = (
    "SELECT CAST(position AS INTEGER) AS position, column_name FROM (VALUES (1, 'Loc'), (2, 'Sku'), "
    + ", ".join(f"({i + 3}, '{label}')" for i, label in enumerate(period_labels(TRAIN)))
    + ") t(position, column_name)"
)

ZERO_WEEK_SHARE_SQL = f"""
WITH c AS ({dense_cells_sql(TRAIN)})
SELECT Loc, Sku, CAST(COUNT(*) FILTER (WHERE units = 0) AS INTEGER) AS zero_weeks,
       CAST(COUNT(*) FILTER (WHERE units > 0) AS INTEGER) AS positive_weeks,
       COUNT(*) FILTER (WHERE units = 0) / 52.0 AS zero_share
FROM c GROUP BY Loc, Sku
"""

ROLLING_4_WEEK_UNITS_SQL = f"""
WITH c AS ({dense_cells_sql(TRAIN)})
SELECT Loc, Sku, week, units,
       CAST(SUM(units) OVER (PARTITION BY Loc, Sku ORDER BY week_pos ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
            AS BIGINT) AS rolling_4
FROM c
"""

WEEK_OVER_WEEK_CHANGE_SQL = f"""
WITH c AS ({dense_cells_sql(TRAIN)})
SELECT Loc, Sku, week, units, LAG(units) OVER (PARTITION BY Loc, Sku ORDER BY week_pos) AS previous,
       units - LAG(units) OVER (PARTITION BY Loc, Sku ORDER BY week_pos) AS change
FROM c
"""

CUMULATIVE_UNITS_SQL = f"""
WITH c AS ({dense_cells_sql(TRAIN)})
SELECT Loc, Sku, week, units,
       CAST(SUM(units) OVER (PARTITION BY Loc, Sku ORDER BY week_pos ROWS UNBOUNDED PRECEDING) AS BIGINT)
         AS cumulative
FROM c
"""


def daily_matrix_test(spark: SparkSession, root: str) -> DataFrame:
    """Wide daily matrix of the test period: Loc, Sku, then Fecha_<yyyy>_<MM>_<dd> for each of its 84 days.

    Absent days are 0 and a day voided by a null unit row stays null; this is
    the input the weekly roll-up from daily columns reads.
    """
    return matrices.daily_matrix(unit_sales(spark, root), TEST)


def _daily_matrix_sql(period: Period) -> str:
    cells = ",\n       ".join(
        f"CASE WHEN COUNT(*) FILTER (WHERE Fecha = DATE '{d}') = 0 THEN 0 "
        f"ELSE CAST(MAX(units) FILTER (WHERE Fecha = DATE '{d}') AS BIGINT) END AS {matrices.day_column(d)}"
        for d in period.dates()
    )
    return f"""
WITH d AS (SELECT Loc, Sku, Fecha, CASE WHEN COUNT(Uni) = COUNT(*) THEN SUM(Uni) END AS units
           FROM unit_sales WHERE Fecha BETWEEN DATE '{period.start}' AND DATE '{period.end}' GROUP BY 1, 2, 3)
SELECT Loc, Sku,
       {cells}
FROM d GROUP BY Loc, Sku
"""


DAILY_MATRIX_TEST_SQL = _daily_matrix_sql(TEST)
