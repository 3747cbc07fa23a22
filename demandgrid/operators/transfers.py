"""Transfers that let the surplus of some stores cover the shortage of others in their plaza.

Surpluses and shortages of a plaza and product are laid end to end on two lines, the
largest first. Where a surplus and a shortage lie over each other, units move between
their stores. Only the ends on the two lines are sorted; no store is paired with all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["REGION", "PLAZA", "SKU"]


def stock_balance(stock: DataFrame, areas: DataFrame) -> DataFrame:
    """``stock`` (LOC, SKU, on_hand, target) with its area and ``surplus``, negative for a shortage; even stocks are left out.

    ``areas`` holds a ``REGION`` and ``PLAZA`` per store ``_loc``; stores without either take no part.
    """
    placed = areas.where(F.col("REGION").isNotNull() & F.col("PLAZA").isNotNull())
    surplus = (F.col("on_hand") - F.col("target")).alias("surplus")
    return stock.join(placed, F.col("LOC") == F.col("_loc")).select(*GROUP, "LOC", surplus).where("surplus != 0")


def transfers(balance: DataFrame) -> DataFrame:
    """Units to move per product between two stores of a plaza: the largest shortage is served first, from the largest surplus.

    Ties go to the smaller ``LOC``. A shortage takes what it needs from one surplus after
    the other, so the units moved are the smaller of the plaza's total surplus and shortage.
    """
    gives = F.col("surplus") > 0
    in_turn = Window.partitionBy(*GROUP, gives).orderBy(F.desc(F.abs("surplus")), "LOC").rowsBetween(Window.unboundedPreceding, 0)
    ends = balance.withColumn("end", F.sum(F.abs("surplus")).over(in_turn)).groupBy(*GROUP, "end").agg(
        F.max(F.when(gives, F.col("LOC"))).alias("giver"), F.max(F.when(~gives, F.col("LOC"))).alias("taker")
    )
    along = Window.partitionBy(*GROUP).orderBy("end")
    onward = along.rowsBetween(0, Window.unboundedFollowing)
    stretches = ends.select(
        *GROUP,
        F.first("giver", ignorenulls=True).over(onward).alias("from_loc"),
        F.first("taker", ignorenulls=True).over(onward).alias("to_loc"),
        (F.col("end") - F.lag("end", 1, 0).over(along)).alias("units"),
    )
    return stretches.where(F.col("from_loc").isNotNull() & F.col("to_loc").isNotNull())


def open_shortages(balance: DataFrame, moved: DataFrame) -> DataFrame:
    """What each store still lacks after the transfers ``moved``, to be ordered: ``LOC, SKU, units``."""
    received = moved.groupBy(F.col("to_loc").alias("_to"), F.col("SKU").alias("_sku")).agg(F.sum("units").alias("_units"))
    lacking = balance.where("surplus < 0").join(received, (F.col("LOC") == F.col("_to")) & (F.col("SKU") == F.col("_sku")), "left")
    return lacking.select("LOC", "SKU", (-F.col("surplus") - F.coalesce("_units", F.lit(0))).alias("units")).where("units > 0")
