"""Prices as they were known, and sales valued at them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandgrid.model import SALES
from demandgrid.operators.asof import holding, spans


def known_prices(listings: DataFrame) -> DataFrame:
    """The list price of each product that was known on a day, as spans of days.

    A listing is known from its issue on and holds from its start date on, so it counts from
    the later of the two. The latest start date holds, and of several issues for it the last.
    A null price, or one not above 0, means that the product has none.
    """
    since = F.greatest("VIGENTE_DESDE", F.to_date("PUBLICADO"))
    price = F.when(F.col("PRECIO") > 0, F.col("PRECIO"))
    return spans(listings, "SKU", ["VIGENTE_DESDE", "PUBLICADO"], since, price)


def sales_value(sales: DataFrame, listings: DataFrame) -> DataFrame:
    """Each store's sales and returns per day, valued at the list price known on that day.

    ``unpriced_units`` counts units sold or returned without a known price. Rows without a
    day are left out; null units add nothing.
    """
    dated = sales.where(F.col(SALES.day).isNotNull()).select(SALES.store, SALES.product, SALES.day, SALES.units)
    priced = holding(dated, known_prices(listings), SALES.product, SALES.day, "price")
    units, price = F.col(SALES.units), F.col("price")
    return priced.groupBy(SALES.store, SALES.day).agg(
        F.coalesce(F.sum(F.when(units > 0, units * price)), F.lit(0.0)).alias("sales_value"),
        F.coalesce(F.sum(F.when(units < 0, -units * price)), F.lit(0.0)).alias("returns_value"),
        F.coalesce(F.sum(F.when(price.isNull(), F.abs(units))), F.lit(0)).alias("unpriced_units"),
    )
