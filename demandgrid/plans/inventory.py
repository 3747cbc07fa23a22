"""Stock-count jobs: latest counts, recounts, weeks of cover, stock-outs, sales between counts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from demandgrid.operators import inventory, transfers
from demandgrid.plans.exports import store_areas
from demandgrid.session import ensure_checkpoint_dir, work_path
from demandgrid.sources.tables import inventory_snapshots, store_catalog, unit_sales, write_parts


def latest_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Latest stock count per store and product, recounts replacing earlier counts of the day."""
    return inventory.latest_inventory(inventory_snapshots(spark, root))


LATEST_INVENTORY_SQL = """
WITH c AS (
  SELECT *, COUNT(*) OVER (PARTITION BY LOC, SKU, FECHA_CORTE) AS counts,
         ROW_NUMBER() OVER (PARTITION BY LOC, SKU ORDER BY FECHA_CORTE DESC, CAPTURADO DESC) AS rn
  FROM inventory_snapshots
)
SELECT LOC, SKU, FECHA_CORTE, UNIDADES, CAPTURADO, counts FROM c WHERE rn = 1
"""


def inventory_recounts(spark: SparkSession, root: str) -> DataFrame:
    """Stock cells counted more than once on one count date, with first and last units."""
    return inventory.recounts(inventory_snapshots(spark, root))


INVENTORY_RECOUNTS_SQL = """
SELECT LOC, SKU, FECHA_CORTE, COUNT(*) AS counts, arg_min_null(UNIDADES, CAPTURADO) AS first_units,
       arg_max_null(UNIDADES, CAPTURADO) AS last_units
FROM inventory_snapshots GROUP BY 1, 2, 3 HAVING COUNT(*) >= 2
"""


def inventory_weeks_of_cover(spark: SparkSession, root: str) -> DataFrame:
    """Weeks of stock cover per store and product at the last count date."""
    return inventory.weeks_of_cover(inventory_snapshots(spark, root), unit_sales(spark, root))


_ON_CUT_SQL = """
cut AS (SELECT MAX(FECHA_CORTE) AS d FROM inventory_snapshots),
oc AS (
  SELECT LOC, SKU, arg_max_null(UNIDADES, CAPTURADO) AS on_hand FROM inventory_snapshots
  WHERE FECHA_CORTE = (SELECT d FROM cut) GROUP BY 1, 2
),
r AS (
  SELECT Loc, Sku, SUM(Uni) AS units FROM unit_sales
  WHERE Fecha BETWEEN (SELECT d FROM cut) - 27 AND (SELECT d FROM cut) GROUP BY 1, 2
)"""

INVENTORY_WEEKS_OF_COVER_SQL = f"""
WITH {_ON_CUT_SQL}
SELECT oc.LOC, oc.SKU, oc.on_hand, COALESCE(r.units, 0) / 4.0 AS weekly_units,
       CASE WHEN oc.on_hand IS NOT NULL AND COALESCE(r.units, 0) > 0 THEN oc.on_hand / (r.units / 4.0) END AS cover
FROM oc LEFT JOIN r ON oc.LOC = r.Loc AND oc.SKU = r.Sku
"""


def stockout_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Pairs counted at zero or below on the last count date that sold in the four weeks before."""
    return inventory.stockout_candidates(inventory_snapshots(spark, root), unit_sales(spark, root))


STOCKOUT_CANDIDATES_SQL = f"""
WITH {_ON_CUT_SQL}
SELECT oc.LOC, oc.SKU, oc.on_hand, CAST(r.units AS BIGINT) AS recent_units
FROM oc JOIN r ON oc.LOC = r.Loc AND oc.SKU = r.Sku
WHERE oc.on_hand IS NOT NULL AND oc.on_hand <= 0 AND r.units > 0
"""


def inventory_with_sales_between_counts(spark: SparkSession, root: str) -> DataFrame:
    """For each stock count after the first, the units sold since the previous count."""
    return inventory.sales_between_counts(inventory_snapshots(spark, root), unit_sales(spark, root))


INVENTORY_WITH_SALES_BETWEEN_COUNTS_SQL = """
WITH cells AS (
  SELECT LOC, SKU, FECHA_CORTE, arg_max_null(UNIDADES, CAPTURADO) AS UNIDADES FROM inventory_snapshots GROUP BY 1, 2, 3
),
p AS (
  SELECT *, LAG(FECHA_CORTE) OVER (PARTITION BY LOC, SKU ORDER BY FECHA_CORTE) AS previous_date,
         LAG(UNIDADES) OVER (PARTITION BY LOC, SKU ORDER BY FECHA_CORTE) AS previous_units
  FROM cells
)
SELECT p.LOC, p.SKU, p.FECHA_CORTE, p.UNIDADES, p.previous_date, p.previous_units,
       CAST(COALESCE((SELECT SUM(s.Uni) FROM unit_sales s
                      WHERE s.Loc = p.LOC AND s.Sku = p.SKU AND s.Fecha > p.previous_date
                        AND s.Fecha <= p.FECHA_CORTE), 0) AS BIGINT) AS sold
FROM p WHERE p.previous_date IS NOT NULL
"""


def stock_count_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Each stock count against the stock implied by the previous count less the sales in between."""
    return inventory.count_accuracy(inventory_snapshots(spark, root), unit_sales(spark, root))


STOCK_COUNT_ACCURACY_SQL = """
WITH cells AS (
  SELECT LOC, SKU, FECHA_CORTE, arg_max_null(UNIDADES, CAPTURADO) AS counted FROM inventory_snapshots GROUP BY 1, 2, 3
),
p AS (
  SELECT *, LAG(FECHA_CORTE) OVER w AS previous_date, LAG(counted) OVER w AS before
  FROM cells WHERE counted IS NOT NULL WINDOW w AS (PARTITION BY LOC, SKU ORDER BY FECHA_CORTE)
),
e AS (
  SELECT *, CAST(before - COALESCE((SELECT SUM(s.Uni) FROM unit_sales s
                                    WHERE s.Loc = p.LOC AND s.Sku = p.SKU AND s.Fecha > p.previous_date
                                      AND s.Fecha <= p.FECHA_CORTE), 0) AS BIGINT) AS expected
  FROM p WHERE previous_date IS NOT NULL
)
SELECT LOC, SKU, FECHA_CORTE, previous_date, counted, expected, counted - expected AS difference FROM e
"""


def replenishment_orders(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: units to send to each store from recent demand and the last stock count.

    Written in one pass: the orders under ``counted=true``, and under
    ``counted=false`` the pairs that sold but have no usable count.
    """
    proposed = inventory.replenishment(inventory_snapshots(spark, root), unit_sales(spark, root))
    written = write_parts(proposed, work_path(spark, "replenishment", fresh=True), "counted")
    return written.where("counted").drop("counted")


REPLENISHMENT_ORDERS_SQL = """
WITH cut AS (SELECT MAX(FECHA_CORTE) AS d FROM inventory_snapshots),
oc AS (
  SELECT LOC, SKU, arg_max_null(UNIDADES, CAPTURADO) AS on_hand FROM inventory_snapshots
  WHERE FECHA_CORTE = (SELECT d FROM cut) GROUP BY 1, 2
),
starts AS (SELECT CAST(unnest(range(9)) AS INTEGER) AS b),
runs AS (
  SELECT s.Loc, s.Sku, b, SUM(s.Uni) AS units
  FROM unit_sales s JOIN starts ON s.Fecha BETWEEN (SELECT d FROM cut) - 7 * (b + 4) + 1 AND (SELECT d FROM cut) - 7 * b
  GROUP BY 1, 2, 3
),
t AS (SELECT Loc, Sku, GREATEST(MAX(units), 0) AS target FROM runs GROUP BY 1, 2)
SELECT oc.LOC, oc.SKU, oc.on_hand, CAST(COALESCE(target, 0) AS BIGINT) AS target,
       CAST(GREATEST(COALESCE(target, 0) - oc.on_hand, 0) AS BIGINT) AS order_units
FROM oc LEFT JOIN t ON oc.LOC = t.Loc AND oc.SKU = t.Sku WHERE oc.on_hand IS NOT NULL
"""


def plaza_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: transfers between the stores of a plaza that cover shortages before anything is ordered.

    Writes the transfers, and what each store still has to order afterwards.
    """
    ensure_checkpoint_dir(spark)
    out = work_path(spark, "plaza_transfers", fresh=True)
    stock = inventory.replenishment(inventory_snapshots(spark, root), unit_sales(spark, root)).where("counted")
    balance = transfers.stock_balance(stock, store_areas(store_catalog(spark, root))).checkpoint()
    transfers.transfers(balance).write.parquet(os.path.join(out, "transfers"))
    moved = spark.read.parquet(os.path.join(out, "transfers"))
    transfers.open_shortages(balance, moved).write.parquet(os.path.join(out, "to_order"))
    return moved


PLAZA_TRANSFERS_SQL = f"""
WITH o AS ({REPLENISHMENT_ORDERS_SQL}),
r AS (SELECT LOC, MIN(REGION) AS REGION FROM store_catalog GROUP BY LOC),
a AS (SELECT r.LOC, r.REGION, MIN(s.PLAZA) AS PLAZA FROM r JOIN store_catalog s ON s.LOC = r.LOC AND s.REGION = r.REGION GROUP BY 1, 2),
b AS (SELECT a.REGION, a.PLAZA, o.SKU, o.LOC, o.on_hand - o.target AS surplus FROM o JOIN a ON a.LOC = o.LOC
      WHERE a.PLAZA IS NOT NULL AND o.on_hand <> o.target),
e AS (SELECT *, SUM(ABS(surplus)) OVER (PARTITION BY REGION, PLAZA, SKU, surplus > 0 ORDER BY ABS(surplus) DESC, LOC
                                        ROWS UNBOUNDED PRECEDING) AS stop FROM b),
s AS (SELECT *, stop - ABS(surplus) AS start FROM e)
SELECT g.REGION, g.PLAZA, g.SKU, g.LOC AS from_loc, t.LOC AS to_loc,
       CAST(LEAST(g.stop, t.stop) - GREATEST(g.start, t.start) AS BIGINT) AS units
FROM s g JOIN s t ON g.REGION = t.REGION AND g.PLAZA = t.PLAZA AND g.SKU = t.SKU
 AND g.surplus > 0 AND t.surplus < 0 AND g.start < t.stop AND t.start < g.stop
"""
