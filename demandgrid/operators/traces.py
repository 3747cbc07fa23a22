"""Ordered product series: sort, split by product and trace.

These turn an area series (``Sku, Fecha, units``) into what a chart or a
per-product model consumes, as distributed tables: the order lives in a
``position`` column instead of in a collected frame on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandgrid.model import SALES, Columns
from demandgrid.operators.ordering import with_position


def sort_series(series: DataFrame, cols: Columns = SALES) -> DataFrame:
    """Number the rows of a series by date, then product, nulls last in both."""
    order = [F.asc_nulls_last(cols.day), F.asc_nulls_last(cols.product)]
    return with_position(series.select(cols.product, cols.day, "units"), order)


def product_series(series: DataFrame, sku: int | None, cols: Columns = SALES) -> DataFrame:
    """One product's rows of a series; a null or unknown product gives zero rows."""
    if sku is None:
        return series.where(F.lit(False))
    return series.where(F.col(cols.product) == F.lit(sku))


def first_days(series: DataFrame, cols: Columns = SALES) -> DataFrame:
    """Earliest non-null day per non-null product."""
    return (
        series.where(F.col(cols.product).isNotNull())
        .groupBy(cols.product)
        .agg(F.min(cols.day).alias("first_fecha"))
    )


def distinct_products(series: DataFrame, cols: Columns = SALES) -> DataFrame:
    """Products in order of first appearance by date (only-null dates last), then Sku."""
    order = [F.asc_nulls_last("first_fecha"), F.asc(cols.product)]
    return with_position(first_days(series, cols), order, dtype="int").select(
        "position", cols.product, "first_fecha"
    )


def product_traces(series: DataFrame, cols: Columns = SALES) -> DataFrame:
    """One date-ordered point list per product, products numbered by first sale.

    A trace holds one point per distinct day of the product in the series, so
    its length is bounded by the calendar, not by the number of sales rows.
    """
    point = F.struct(F.col(cols.day).isNull().alias("_late"), F.col(cols.day).alias("Fecha"), F.col("units"))
    traces = (
        series.where(F.col(cols.product).isNotNull())
        .groupBy(cols.product)
        .agg(F.sort_array(F.collect_list(point)).alias("_points"), F.min(cols.day).alias("first_fecha"))
        .select(
            cols.product,
            "first_fecha",
            F.transform("_points", lambda p: F.struct(p["Fecha"].alias("Fecha"), p["units"].alias("units"))).alias(
                "trace"
            ),
        )
        .withColumn("points", F.size("trace"))
    )
    order = [F.asc_nulls_last("first_fecha"), F.asc(cols.product)]
    return with_position(traces, order, dtype="int").select("position", cols.product, "points", "trace")
