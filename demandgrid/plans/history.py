"""Jobs that look up what was known or valid on the day of a sale: prices and store areas."""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandgrid.functions.dates import label_of, period_labels
from demandgrid.model import SALES, TRAIN, Period
from demandgrid.operators import prices
from demandgrid.operators.asof import holding, on_days, spans
from demandgrid.operators.matrices import weekly_matrix
from demandgrid.plans.exports import dense_cells_sql, store_areas
from demandgrid.session import work_path
from demandgrid.sources.tables import price_listings, product_catalog, read_table, store_catalog, unit_sales


def sales_value(spark: SparkSession, root: str) -> DataFrame:
    """Each store's daily sales and returns, valued at the list price known on that day."""
    return prices.sales_value(unit_sales(spark, root), price_listings(spark, root))


SALES_VALUE_SQL = """
WITH s AS (SELECT ROW_NUMBER() OVER () AS id, Loc, Sku, Fecha, Uni FROM unit_sales WHERE Fecha IS NOT NULL),
d AS (SELECT DISTINCT Sku, Fecha FROM s),
p AS (
  SELECT d.Sku, d.Fecha, l.PRECIO AS price,
         ROW_NUMBER() OVER (PARTITION BY d.Sku, d.Fecha ORDER BY l.VIGENTE_DESDE DESC, l.PUBLICADO DESC) AS rn
  FROM d JOIN price_listings l ON l.SKU = d.Sku AND l.VIGENTE_DESDE <= d.Fecha AND CAST(l.PUBLICADO AS DATE) <= d.Fecha
),
v AS (SELECT s.*, p.price FROM s LEFT JOIN p ON p.Sku = s.Sku AND p.Fecha = s.Fecha AND p.rn = 1 AND p.price > 0)
SELECT Loc, Fecha, COALESCE(SUM(CASE WHEN Uni > 0 THEN Uni * price END), 0.0) AS sales_value,
       COALESCE(SUM(CASE WHEN Uni < 0 THEN -Uni * price END), 0.0) AS returns_value,
       CAST(COALESCE(SUM(CASE WHEN price IS NULL THEN ABS(Uni) END), 0) AS BIGINT) AS unpriced_units
FROM v GROUP BY 1, 2
"""


def dated_areas(listings: DataFrame) -> DataFrame:
    """The area of each store as spans of days: ``value`` holds ``REGION`` and ``PLAZA``.

    Of several listings with the same start date the last issued holds. Plazas are compared
    in upper case without outer spaces.
    """
    plaza = F.nullif(F.upper(F.trim("PLAZA")), F.lit(""))
    area = F.struct("REGION", plaza.alias("PLAZA"))
    return spans(listings, "LOC", ["VIGENTE_DESDE", "PUBLICADO"], F.col("VIGENTE_DESDE"), area)


def moves(areas: DataFrame) -> DataFrame:
    """The days on which stores came to another area, with the old and the new one."""
    before = F.lag("value").over(Window.partitionBy("key").orderBy("since"))
    changed = areas.withColumn("old", before).where(F.col("old").isNotNull() & ~F.col("value").eqNullSafe(F.col("old")))
    old = [F.col(f"old.{c}").alias(f"old_{c.lower()}") for c in ("REGION", "PLAZA")]
    new = [F.col(f"value.{c}").alias(f"new_{c.lower()}") for c in ("REGION", "PLAZA")]
    return changed.select(F.col("key").alias("LOC"), F.col("since").alias("moved_on"), *old, *new)


def corrected_listings(listings: DataFrame) -> DataFrame:
    """Listings that a later issue for the same store and start date replaced."""
    last = listings.groupBy(F.col("LOC").alias("_loc"), F.col("VIGENTE_DESDE").alias("_since")).agg(F.max("PUBLICADO").alias("_last"))
    same = (F.col("LOC") == F.col("_loc")) & (F.col("VIGENTE_DESDE") == F.col("_since"))
    return listings.join(last, same).where(F.col("PUBLICADO") < F.col("_last")).drop("_loc", "_since", "_last").distinct()


def moving_area_series(sales: DataFrame, areas: DataFrame) -> DataFrame:
    """Daily units per product of every region and plaza, each sale in its store's area of that day."""
    dated = sales.where(F.col(SALES.day).isNotNull()).select(SALES.store, SALES.product, SALES.day, SALES.units)
    placed = holding(dated, areas, SALES.store, SALES.day, "area").where("area.REGION IS NOT NULL")
    keys = ["REGION", "PLAZA", SALES.product, SALES.day]
    plazas = placed.select("area.*", SALES.product, SALES.day, SALES.units).groupBy(*keys).agg(F.sum(SALES.units).alias("units"))
    region = F.struct(F.lit("region").alias("level"), F.lit(None).cast("string").alias("PLAZA"))
    levels = F.array(region, F.struct(F.lit("plaza").alias("level"), "PLAZA"))
    each = plazas.select("REGION", F.inline(levels), SALES.product, SALES.day, "units")
    each = each.where("level = 'region' OR PLAZA IS NOT NULL")
    return each.groupBy("level", *keys).agg(F.sum("units").alias("units"))


def area_series_with_moves(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: daily series of every region and plaza, each sale in the area its store had on that day.

    Writes the series, the moves of stores, and the listings that were corrected later.
    """
    listings = read_table(spark, root, "store_listings")
    base = work_path(spark, "area_series_with_moves", fresh=True)
    areas = dated_areas(listings)
    moves(areas).write.parquet(os.path.join(base, "moves"))
    corrected_listings(listings).write.parquet(os.path.join(base, "corrected_listings"))
    moving_area_series(unit_sales(spark, root), areas).write.parquet(os.path.join(base, "series"))
    return spark.read.parquet(os.path.join(base, "series"))


AREA_SERIES_WITH_MOVES_SQL = """
WITH l AS (
  SELECT LOC, REGION, NULLIF(UPPER(TRIM(PLAZA)), '') AS PLAZA, VIGENTE_DESDE AS since,
         ROW_NUMBER() OVER (PARTITION BY LOC, VIGENTE_DESDE ORDER BY PUBLICADO DESC) AS rn
  FROM store_listings
),
a AS (SELECT *, LEAD(since) OVER (PARTITION BY LOC ORDER BY since) AS until FROM l WHERE rn = 1),
s AS (
  SELECT a.REGION, a.PLAZA, u.Sku, u.Fecha, u.Uni
  FROM unit_sales u JOIN a ON u.Loc = a.LOC AND u.Fecha >= a.since AND (a.until IS NULL OR u.Fecha < a.until)
  WHERE a.REGION IS NOT NULL
)
SELECT 'region' AS level, REGION, CAST(NULL AS VARCHAR) AS PLAZA, Sku, Fecha, CAST(SUM(Uni) AS BIGINT) AS units FROM s GROUP BY 2, 4, 5
UNION ALL
SELECT 'plaza', REGION, PLAZA, Sku, Fecha, CAST(SUM(Uni) AS BIGINT) FROM s WHERE PLAZA IS NOT NULL GROUP BY 2, 3, 4, 5
"""


def week_starts(period: Period) -> list:
    """The first day of each week label of a period, in calendar order."""
    first: dict[str, object] = {}
    for day in period.dates():
        first.setdefault(label_of(day, "calendar"), day)
    return [first[label] - timedelta(days=first[label].weekday()) for label in period_labels(period)]


def training_table(sales: DataFrame, listings: DataFrame, stores: DataFrame, products: DataFrame, period: Period = TRAIN) -> DataFrame:
    """Per store, product and week of a period: the units, what was known before the week, and what describes the pair.

    Past units come from the pair's own row of the weekly matrix, and prices from one array per
    product, so nothing is joined week by week. There are far fewer stores and products than
    pairs: they are sent to all tasks, and the wide matrix rows stay where they are.
    """
    labels = period_labels(period)
    matrix = weekly_matrix(sales, period).select(SALES.store, SALES.product, F.array(*labels).alias("_cells"))
    price = on_days(prices.known_prices(listings), week_starts(period), "_prices").withColumnRenamed("key", "_sku")
    formats = stores.groupBy(F.col("LOC").alias("_store")).agg(F.min("FORMATO").alias("FORMATO"))
    categories = products.groupBy(F.col("SKU").alias("_product")).agg(F.min("CATEGORIA").alias("CATEGORIA"))
    described = (
        matrix.join(F.broadcast(price), F.col(SALES.product) == F.col("_sku"), "left")
        .join(F.broadcast(store_areas(stores)), F.col(SALES.store) == F.col("_loc"), "left")
        .join(F.broadcast(formats), F.col(SALES.store) == F.col("_store"), "left")
        .join(F.broadcast(categories), F.col(SALES.product) == F.col("_product"), "left")
    )
    weeks = described.select("*", F.posexplode(F.array(*map(F.lit, labels))).alias("_i", "week"))
    i, cells = F.col("_i"), F.col("_cells")
    before = [F.get(cells, i - n) for n in range(1, 5)]
    return weeks.select(
        SALES.store,
        SALES.product,
        "week",
        F.get(cells, i).alias("units"),
        before[0].alias("last_week"),
        sum(before[1:], before[0]).alias("last_four"),
        F.get("_prices", i).alias("price"),
        "REGION",
        "PLAZA",
        "FORMATO",
        "CATEGORIA",
    )


def demand_training_table(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: the training table of a demand model, written as Parquet."""
    out = work_path(spark, "demand_training_table", fresh=True)
    tables = [unit_sales(spark, root), price_listings(spark, root), store_catalog(spark, root), product_catalog(spark, root)]
    training_table(*tables).write.parquet(out)
    return spark.read.parquet(out)


DEMAND_TRAINING_TABLE_SQL = f"""
WITH c AS (SELECT *, 7 * (ROW_NUMBER() OVER (PARTITION BY Loc, Sku ORDER BY CAST(split_part(week, '_', 3) AS INT), CAST(split_part(week, '_', 2) AS INT)) - 1) AS off
           FROM ({dense_cells_sql(TRAIN)})),
w AS (SELECT *, CAST(DATE '{TRAIN.start}' + CAST(off AS INTEGER) AS DATE) AS monday FROM c),
d AS (SELECT DISTINCT Sku, monday FROM w),
p AS (
  SELECT d.Sku, d.monday, l.PRECIO AS price,
         ROW_NUMBER() OVER (PARTITION BY d.Sku, d.monday ORDER BY l.VIGENTE_DESDE DESC, l.PUBLICADO DESC) AS rn
  FROM d JOIN price_listings l ON l.SKU = d.Sku AND l.VIGENTE_DESDE <= d.monday AND CAST(l.PUBLICADO AS DATE) <= d.monday
),
r AS (SELECT LOC, MIN(REGION) AS REGION, MIN(FORMATO) AS FORMATO FROM store_catalog GROUP BY LOC),
a AS (SELECT r.LOC, r.REGION, r.FORMATO, MIN(s.PLAZA) AS PLAZA FROM r LEFT JOIN store_catalog s ON s.LOC = r.LOC AND s.REGION = r.REGION
      GROUP BY 1, 2, 3),
k AS (SELECT SKU, MIN(CATEGORIA) AS CATEGORIA FROM product_catalog GROUP BY SKU)
SELECT w.Loc, w.Sku, w.week, w.units, LAG(w.units) OVER s AS last_week,
       LAG(w.units) OVER s + LAG(w.units, 2) OVER s + LAG(w.units, 3) OVER s + LAG(w.units, 4) OVER s AS last_four,
       CASE WHEN p.price > 0 THEN p.price END AS price, a.REGION, a.PLAZA, a.FORMATO, k.CATEGORIA
FROM w LEFT JOIN p ON p.Sku = w.Sku AND p.monday = w.monday AND p.rn = 1
LEFT JOIN a ON a.LOC = w.Loc LEFT JOIN k ON k.SKU = w.Sku
WINDOW s AS (PARTITION BY w.Loc, w.Sku ORDER BY w.monday)
"""
