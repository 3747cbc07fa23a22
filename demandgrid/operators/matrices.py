"""Store-by-product matrices over a period: daily and weekly, wide and long.

Data stays long and sparse until the last step. A weekly matrix is two
aggregations: day totals per ``(Loc, Sku, Fecha)`` (the null rule is a day-level
rule, so the day grouping cannot be skipped), then one pivot per ``(Loc, Sku)``
that adds every day total into its week's column. The narrow sales rows are
partitioned by pair once, so neither step shuffles again and wide rows never
move. There are as many partitions as the rows need, so a task's share stays the
same size however long the history is. Adding the zero fill afterwards is safe
because absent days add nothing to a sum.

The week of a day is found through a literal array indexed by the day's offset
in the period, so the label rule is evaluated once per period on the driver, not
once per row, and the Python label list and the column values cannot disagree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandgrid.functions.dates import label_of, period_labels
from demandgrid.model import SALES, Columns, Period
from demandgrid.operators.ordering import partitions_for
from demandgrid.operators.totals import daily_totals, day_total, filter_dates, split_periods

KEY_COLUMNS = ("Loc", "Sku")


def week_index(day: Column | str, period: Period, week_year: str = "calendar") -> Column:
    """0-based position of a day's week label among the period's labels (null outside)."""
    labels = period_labels(period, week_year)
    position = {label: i for i, label in enumerate(labels)}
    per_day = [position[label_of(d, week_year)] for d in period.dates()]
    offset = F.datediff(F.col(day) if isinstance(day, str) else day, F.lit(period.start))
    return F.when(
        offset.between(0, period.days - 1),
        F.element_at(F.array(*[F.lit(i) for i in per_day]), offset + 1),
    )


def by_pair(sales: DataFrame, cols: Columns = SALES) -> DataFrame:
    """Sales partitioned by store and product, once for the day totals and the matrix built from them."""
    return sales.repartition(partitions_for(sales), cols.store, cols.product)


def _week_cells(days: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Day totals added up per ``keys`` into one column for each week position ``_w``, 0 where there is none."""
    wide = days.groupBy(*keys).pivot("_w", list(range(len(names)))).agg(F.sum("units"))
    return wide.select(*keys, *[F.coalesce(F.col(str(i)), F.lit(0)).cast("bigint").alias(n) for i, n in enumerate(names)])


def weekly_matrix(
    sales: DataFrame,
    period: Period,
    week_year: str = "calendar",
    nulls: str = "propagate",
    cols: Columns = SALES,
) -> DataFrame:
    """Wide weekly matrix: ``Loc, Sku`` then one column per week label in calendar order.

    One row per pair with a row in the period, even if its units are 0 or null.
    A cell sums the pair's day totals in that week, null totals and absent days
    as 0, so cells are never null. An empty period gives zero rows and every
    column.
    """
    labels = period_labels(period, week_year)
    days = daily_totals(by_pair(filter_dates(sales, period, cols), cols), nulls, cols).withColumn(
        "_w", week_index(cols.day, period, week_year)
    )
    return _week_cells(days, [cols.store, cols.product], labels)


def period_days(
    sales: DataFrame,
    periods: list[Period],
    week_year: str = "calendar",
    nulls: str = "propagate",
    cols: Columns = SALES,
) -> DataFrame:
    """Day totals of several disjoint periods from one scan of the sales, with their ``period`` and week position ``_w``.

    Rows stay partitioned by pair.
    """
    tagged = by_pair(split_periods(sales, periods, cols), cols)
    days = tagged.groupBy("period", cols.store, cols.product, cols.day).agg(
        day_total(cols.units, nulls).alias("units")
    )
    index = None
    for p in periods:
        branch = F.col("period") == F.lit(p.name)
        index = F.when(branch, week_index(cols.day, p, week_year)) if index is None else index.when(
            branch, week_index(cols.day, p, week_year)
        )
    return days.withColumn("_w", index)


def weekly_matrices(
    sales: DataFrame,
    periods: list[Period],
    week_year: str = "calendar",
    nulls: str = "propagate",
    cols: Columns = SALES,
) -> DataFrame:
    """Weekly cells of several disjoint periods from one scan of the sales.

    Rows are tagged with their period, day totals are grouped by period too,
    and one pass per (period, pair) fills cells ``_c0``, ``_c1``, ... with each
    period's weeks in calendar order. :func:`period_matrix` cuts one period's
    wide matrix out of the result. Scanning once matters when the history is
    large and several periods are built together.
    """
    width = max(len(period_labels(p, week_year)) for p in periods)
    days = period_days(sales, periods, week_year, nulls, cols)
    return _week_cells(days, ["period", cols.store, cols.product], [f"_c{i}" for i in range(width)])


def period_matrix(combined: DataFrame, period: Period, week_year: str = "calendar", cols: Columns = SALES):
    """One period's wide matrix out of :func:`weekly_matrices`."""
    labels = period_labels(period, week_year)
    return combined.where(F.col("period") == F.lit(period.name)).select(
        cols.store, cols.product, *[F.col(f"_c{i}").alias(label) for i, label in enumerate(labels)]
    )


def matrix_to_long(
    matrix: DataFrame,
    keys: list[str] | None = None,
    features: dict[str, Callable[[list[pa.Array], int], pa.Array]] | None = None,
) -> DataFrame:
    """Long form of a wide matrix: ``keys, week, week_pos, units``, one row per cell.

    ``features`` add whole-number columns: each is worked out, for many pairs at once,
    from the list of all weeks' cells and the week's position in it. Rows
    neither move nor sort.
    """
    keys = keys or [c for c in KEY_COLUMNS if c in matrix.columns]
    features = features or {}
    weeks = [c for c in matrix.columns if c not in keys]
    types = {f.name: f.dataType for f in matrix.schema.fields}
    schema = T.StructType([T.StructField(k, types[k]) for k in keys])
    schema.add("week", T.StringType()).add("week_pos", T.IntegerType()).add("units", types[weeks[0]])
    for name in features:
        schema.add(name, T.LongType())

    def long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, places = batch.num_rows, range(len(weeks))
            cells = [batch.column(w) for w in weeks]
            rows = pa.array(np.tile(np.arange(n), len(weeks)))
            position = pa.array(np.repeat(np.arange(len(weeks), dtype=np.int32), n))
            columns = [batch.column(k).take(rows) for k in keys]
            columns += [pa.array(weeks).take(position), position, pa.concat_arrays(cells)]
            columns += [pa.concat_arrays([feature(cells, i) for i in places]) for feature in features.values()]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return matrix.select(*keys, *weeks).mapInArrow(long, schema)


def cells_before(cells: list[pa.Array], i: int, first: int, last: int) -> pa.Array:
    """Sum of the cells from ``first`` to ``last`` weeks before week ``i``; null where the matrix has too few."""
    if i < first:
        return pa.nulls(len(cells[i]), pa.int64())
    return reduce(pc.add_checked, cells[i - first : i - last + 1])


def weekly_cells(
    sales: DataFrame, period: Period, week_year: str = "calendar", nulls: str = "propagate", cols: Columns = SALES
) -> DataFrame:
    """Dense long weekly cells: every pair seen in the period on every label of it."""
    return matrix_to_long(weekly_matrix(sales, period, week_year, nulls, cols), [cols.store, cols.product])


def weekly_totals(sales: DataFrame, period: Period, week_year: str = "calendar", cols: Columns = SALES) -> DataFrame:
    """Sparse long weekly units: one row per pair and week in which the pair has a row.

    Day totals propagate nulls; the week skips null days and is 0 if all are null.
    """
    days = daily_totals(by_pair(filter_dates(sales, period, cols), cols), "propagate", cols)
    labels = period_labels(period, week_year)
    label = F.element_at(F.array(*[F.lit(x) for x in labels]), week_index(cols.day, period, week_year) + 1)
    return (
        days.withColumn("week", label)
        .groupBy(cols.store, cols.product, "week")
        .agg(F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"))
    )


def day_column(day: date, prefix: str = "Fecha_") -> str:
    """Name of a daily matrix column: ``Fecha_<yyyy>_<MM>_<dd>``."""
    return f"{prefix}{day:%Y_%m_%d}"


def pivot_days(
    daily: DataFrame, days: list[date], names: list[str], cols: Columns = SALES
) -> DataFrame:
    """Day totals (``Loc, Sku, Fecha, units``) pivoted to one column per given day.

    Spark's pivot with explicit values finds a value's column in constant time,
    so hundreds of day columns cost one pass. The day total and a row count are
    pivoted together: no row for the day gives 0, a day voided by a null unit
    row stays null.
    """
    pivoted = (
        daily.groupBy(cols.store, cols.product)
        .pivot(cols.day, days)
        .agg(F.first("units").alias("v"), F.count(F.lit(1)).alias("n"))
    )
    cells = []
    for d, name in zip(days, names):
        value, seen = F.col(f"`{d}_v`"), F.col(f"`{d}_n`")
        cells.append(F.when(seen.isNull(), F.lit(0)).otherwise(value).cast("bigint").alias(name))
    return pivoted.select(cols.store, cols.product, *cells)


def daily_matrix(
    sales: DataFrame, period: Period, nulls: str = "propagate", cols: Columns = SALES, prefix: str = "Fecha_"
) -> DataFrame:
    """Wide daily matrix: one column per calendar day of the period.

    Absent cells are 0; a null day total stays null. The columns depend only on
    the period, so days without any sale still get their column.
    """
    daily = daily_totals(by_pair(filter_dates(sales, period, cols), cols), nulls, cols)
    days = period.dates()
    return pivot_days(daily, days, [day_column(d, prefix) for d in days], cols)


def pivot_observed_days(daily: DataFrame, day_values: list[date], cols: Columns = SALES) -> DataFrame:
    """Pivot day totals to one column per given day (absent 0, null totals kept null).

    ``day_values`` is the list of observed dates; it is bounded by the number of
    distinct days in the data, as Spark's own pivot bounds its values.
    """
    return pivot_days(daily, day_values, [str(d) for d in day_values], cols)


def days_to_weeks(
    matrix: DataFrame, week_year: str = "calendar", keys: list[str] | None = None, prefix: str = "Fecha_"
) -> DataFrame:
    """Roll a wide daily matrix up to a wide weekly one; every non-key column is a day.

    Day columns are parsed from their names, so this is one projection: each week
    column adds its days' cells with null cells as 0. Weeks follow their first day.
    """
    keys = keys or [c for c in KEY_COLUMNS if c in matrix.columns]
    by_label: dict[str, list[str]] = {}
    for name in matrix.columns:
        if name in keys:
            continue
        text = name[len(prefix) :] if name.startswith(prefix) else name
        day = date.fromisoformat(text.replace("_", "-"))
        by_label.setdefault(label_of(day, week_year), []).append((day, name))
    ordered = sorted(by_label.items(), key=lambda kv: min(d for d, _ in kv[1]))
    weeks = []
    for label, days in ordered:
        total = F.lit(0).cast("bigint")
        for _, name in days:
            total = total + F.coalesce(F.col(f"`{name}`"), F.lit(0))
        weeks.append(total.alias(label))
    return matrix.select(*keys, *weeks)


def matrix_column_order(period: Period, week_year: str = "calendar", keys=KEY_COLUMNS) -> list[str]:
    """Column order of a weekly matrix: keys first, then labels in calendar order."""
    return [*keys, *period_labels(period, week_year)]
