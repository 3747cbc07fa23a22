"""Stock counts: latest counts, recounts, cover and sales between counts.

A stock cell is a store-product pair counted on a count date (``FECHA_CORTE``);
a recount of the same cell is entered later (``CAPTURADO``) and replaces the
earlier one. Latest rows are picked with a ``max_by`` aggregate for each column
rather than a sorted window or a struct, so no cell's rows need sorting.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.model import SALES

CELL = ["LOC", "SKU", "FECHA_CORTE"]


def latest_per_cell(counts: DataFrame) -> DataFrame:
    """Per counted cell: the latest-captured units, capture time and the number of counts."""
    return counts.groupBy(*CELL).agg(
        F.max_by("UNIDADES", "CAPTURADO").alias("UNIDADES"),
        F.max("CAPTURADO").alias("CAPTURADO"),
        F.count(F.lit(1)).alias("counts"),
    )


def latest_inventory(counts: DataFrame) -> DataFrame:
    """Latest count per store and product: greatest count date, then latest capture."""
    last = [F.max_by(c, "FECHA_CORTE").alias(c) for c in ("UNIDADES", "CAPTURADO", "counts")]
    return latest_per_cell(counts).groupBy("LOC", "SKU").agg(F.max("FECHA_CORTE").alias("FECHA_CORTE"), *last)


def recounts(counts: DataFrame) -> DataFrame:
    """Cells counted more than once on a count date, with first and last entered units."""
    return (
        counts.groupBy(*CELL)
        .agg(
            F.count(F.lit(1)).alias("counts"),
            F.min_by("UNIDADES", "CAPTURADO").alias("first_units"),
            F.max_by("UNIDADES", "CAPTURADO").alias("last_units"),
        )
        .where(F.col("counts") >= 2)
    )


def last_count_date(counts: DataFrame):
    """The greatest count date in the table (one value to the driver), or None."""
    row = counts.agg(F.max("FECHA_CORTE")).first()
    return row[0] if row else None


def recent_units(sales: DataFrame, cut, days: int = 28) -> DataFrame:
    """Non-null units per store and product over the ``days`` days ending on ``cut``."""
    start = cut - timedelta(days=days - 1)
    return (
        sales.where(F.col(SALES.day).between(F.lit(start), F.lit(cut)))
        .groupBy(F.col(SALES.store).alias("_loc"), F.col(SALES.product).alias("_sku"))
        .agg(F.sum(SALES.units).alias("_units"))
    )


def _on_cut(counts: DataFrame, cut) -> DataFrame:
    return latest_per_cell(counts.where(F.col("FECHA_CORTE") == F.lit(cut)))


def weeks_of_cover(counts: DataFrame, sales: DataFrame) -> DataFrame:
    """Weeks of stock cover at the last count date from on-hand units and four weeks of sales."""
    cut = last_count_date(counts)
    if cut is None:
        return counts.sparkSession.createDataFrame(
            [], "LOC bigint, SKU bigint, on_hand bigint, weekly_units double, cover double"
        )
    on_cut = _on_cut(counts, cut)
    recent = recent_units(sales, cut)
    joined = on_cut.join(recent, (F.col("LOC") == F.col("_loc")) & (F.col("SKU") == F.col("_sku")), "left")
    weekly = (F.coalesce(F.col("_units"), F.lit(0)) / F.lit(4.0)).alias("weekly_units")
    return joined.select("LOC", "SKU", F.col("UNIDADES").alias("on_hand"), weekly).withColumn(
        "cover",
        F.when(F.col("on_hand").isNotNull() & (F.col("weekly_units") > 0), F.col("on_hand") / F.col("weekly_units")),
    )


def stockout_candidates(counts: DataFrame, sales: DataFrame) -> DataFrame:
    """Pairs counted at zero or below on the last count date that sold in the four weeks before."""
    cut = last_count_date(counts)
    if cut is None:
        return counts.sparkSession.createDataFrame([], "LOC bigint, SKU bigint, on_hand bigint, recent_units bigint")
    on_cut = _on_cut(counts, cut).where(F.col("UNIDADES").isNotNull() & (F.col("UNIDADES") <= 0))
    recent = recent_units(sales, cut).where(F.col("_units") > 0)
    return on_cut.join(recent, (F.col("LOC") == F.col("_loc")) & (F.col("SKU") == F.col("_sku")), "inner").select(
        "LOC", "SKU", F.col("UNIDADES").alias("on_hand"), F.col("_units").alias("recent_units")
    )


def sales_between_counts(counts: DataFrame, sales: DataFrame) -> DataFrame:
    """For each count after a pair's first, the units sold since its previous count.

    Sale days and counts of a pair are merged into one date-ordered stream
    (sales before a count on the same day); a running sum of units read at each
    count, minus the same sum at the previous count, is what sold in between.
    This is linear in the pair's days, where a range join would pair every sale
    day with every count. Only sales of counted pairs are kept, by a semi-join.
    """
    return _between(latest_per_cell(counts), sales)


def count_accuracy(counts: DataFrame, sales: DataFrame) -> DataFrame:
    """Each stock count beside the stock that the previous count and the sales since then imply.

    Counts without units are passed over. Deliveries are not known, so they show as
    positive differences.
    """
    known = _between(latest_per_cell(counts).where(F.col("UNIDADES").isNotNull()), sales)
    expected = F.col("previous_units") - F.col("sold")
    return known.select(
        *CELL, "previous_date", F.col("UNIDADES").alias("counted"), expected.alias("expected"), (F.col("UNIDADES") - expected).alias("difference")
    )


def replenishment(counts: DataFrame, sales: DataFrame, blocks: int = 12, block_days: int = 7, cover: int = 4) -> DataFrame:
    """Units to send to each store, so that it covers its busiest ``cover`` weeks in a row until the next count.

    Demand is summed in ``blocks`` blocks of days that end on the last count date.
    ``counted`` is false for pairs that sold in these blocks but have no usable count
    on that date; they have no stock and no order.
    """
    schema = "LOC bigint, SKU bigint, on_hand bigint, target bigint, order_units bigint, counted boolean"
    cut = last_count_date(counts)
    if cut is None:
        return counts.sparkSession.createDataFrame([], schema)
    stock = _on_cut(counts, cut).where(F.col("UNIDADES").isNotNull()).select("LOC", "SKU", F.col("UNIDADES").alias("on_hand"))
    first = cut - timedelta(days=blocks * block_days - 1)
    block = F.floor(F.datediff(F.lit(cut), F.col(SALES.day)) / block_days)
    in_block = [F.coalesce(F.sum(F.when(block == i, F.col(SALES.units))), F.lit(0)).alias(f"_b{i}") for i in range(blocks)]
    demand = (
        sales.where(F.col(SALES.day).between(F.lit(first), F.lit(cut)) & F.col(SALES.product).isNotNull())
        .groupBy(F.col(SALES.store).alias("LOC"), F.col(SALES.product).alias("SKU"))
        .agg(*in_block, F.coalesce(F.max(SALES.units) > 0, F.lit(False)).alias("_sold"))
    )
    runs = [sum(F.col(f"_b{j}") for j in range(i, i + cover)) for i in range(blocks - cover + 1)]
    needed = demand.select("LOC", "SKU", "_sold", F.greatest(F.lit(0), *runs).cast("bigint").alias("_target"))
    counted = F.col("on_hand").isNotNull()
    target = F.coalesce("_target", F.lit(0))
    return stock.join(needed, ["LOC", "SKU"], "full_outer").where(counted | F.col("_sold")).select(
        "LOC",
        "SKU",
        "on_hand",
        target.alias("target"),
        F.when(counted, F.greatest(F.lit(0), target - F.col("on_hand"))).alias("order_units"),
        counted.alias("counted"),
    )


def _between(cells: DataFrame, sales: DataFrame) -> DataFrame:
    """Each of the ``cells`` after a pair's first with the one before it and the units sold since."""
    cells = cells.select(*CELL, "UNIDADES")
    pairs = cells.select("LOC", "SKU").distinct()
    days = (
        sales.where(F.col(SALES.product).isNotNull() & F.col(SALES.day).isNotNull())
        .groupBy(F.col(SALES.store).alias("LOC"), F.col(SALES.product).alias("SKU"), F.col(SALES.day).alias("_d"))
        .agg(F.coalesce(F.sum(SALES.units), F.lit(0)).alias("_u"))
        .join(pairs, ["LOC", "SKU"], "left_semi")
    )
    events = days.select(
        "LOC", "SKU", "_d", F.lit(0).alias("_kind"), "_u", F.lit(None).cast("bigint").alias("UNIDADES")
    ).unionByName(
        cells.select("LOC", "SKU", F.col("FECHA_CORTE").alias("_d"), F.lit(1).alias("_kind"), F.lit(0).cast("bigint").alias("_u"), "UNIDADES")
    )
    ordered = Window.partitionBy("LOC", "SKU").orderBy("_d", "_kind")
    running = events.withColumn("_cum", F.sum("_u").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    at_counts = running.where(F.col("_kind") == 1)
    by_date = Window.partitionBy("LOC", "SKU").orderBy("_d")
    return (
        at_counts.select(
            "LOC",
            "SKU",
            F.col("_d").alias("FECHA_CORTE"),
            "UNIDADES",
            F.lag("_d").over(by_date).alias("previous_date"),
            F.lag("UNIDADES").over(by_date).alias("previous_units"),
            (F.col("_cum") - F.lag("_cum").over(by_date)).alias("sold"),
        )
        .where(F.col("previous_date").isNotNull())
    )
