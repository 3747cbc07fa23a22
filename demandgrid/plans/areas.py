"""Area jobs over the stored tables: which stores form an area, and what they sold.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
tables registered under their names; the test suite runs them in DuckDB and
compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandgrid.model import TRAIN
from demandgrid.operators import areas, similarity
from demandgrid.session import ship_package
from demandgrid.sources.tables import store_catalog, unit_sales

# The area the single-area reports look at: region 1 and its plaza "Norte".
REGION = 1
PLAZA = "Norte"


def stores_in_region(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stores listed under region 1."""
    return areas.stores_in(store_catalog(spark, root), REGION)


STORES_IN_REGION_SQL = "SELECT DISTINCT LOC FROM store_catalog WHERE REGION = 1"


def stores_in_plaza(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stores listed under plaza "Norte" of region 1 (exact text match)."""
    return areas.stores_in(store_catalog(spark, root), REGION, PLAZA)


STORES_IN_PLAZA_SQL = "SELECT DISTINCT LOC FROM store_catalog WHERE REGION = 1 AND PLAZA = 'Norte'"


def sales_in_stores(spark: SparkSession, root: str) -> DataFrame:
    """Sales rows of region 1's stores, unchanged and with repeats kept."""
    return areas.sales_in_stores(unit_sales(spark, root), areas.area_listings(store_catalog(spark, root), REGION))


SALES_IN_STORES_SQL = """
SELECT * FROM unit_sales
WHERE Loc IN (SELECT LOC FROM store_catalog WHERE REGION = 1)
"""


def region_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily units per product over the stores of region 1."""
    return areas.area_series(unit_sales(spark, root), store_catalog(spark, root), REGION)


REGION_SERIES_SQL = """
SELECT Sku, Fecha, CAST(SUM(Uni) AS BIGINT) AS units
FROM unit_sales
WHERE Loc IN (SELECT LOC FROM store_catalog WHERE REGION = 1)
GROUP BY Sku, Fecha
"""


def plaza_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily units per product over the stores of plaza "Norte" in region 1."""
    return areas.area_series(unit_sales(spark, root), store_catalog(spark, root), REGION, PLAZA)


PLAZA_SERIES_SQL = """
SELECT Sku, Fecha, CAST(SUM(Uni) AS BIGINT) AS units
FROM unit_sales
WHERE Loc IN (SELECT LOC FROM store_catalog WHERE REGION = 1 AND PLAZA = 'Norte')
GROUP BY Sku, Fecha
"""


def all_region_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily units per product for every region at once."""
    return areas.all_region_series(unit_sales(spark, root), store_catalog(spark, root))


ALL_REGION_SERIES_SQL = """
SELECT m.REGION, s.Sku, s.Fecha, CAST(SUM(s.Uni) AS BIGINT) AS units
FROM unit_sales s
JOIN (SELECT DISTINCT LOC, REGION FROM store_catalog WHERE REGION IS NOT NULL) m ON s.Loc = m.LOC
GROUP BY m.REGION, s.Sku, s.Fecha
"""


def all_plaza_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily units per product for every (region, plaza) pair at once."""
    return areas.all_plaza_series(unit_sales(spark, root), store_catalog(spark, root))


ALL_PLAZA_SERIES_SQL = """
SELECT m.REGION, m.PLAZA, s.Sku, s.Fecha, CAST(SUM(s.Uni) AS BIGINT) AS units
FROM unit_sales s
JOIN (SELECT DISTINCT LOC, REGION, PLAZA FROM store_catalog
      WHERE REGION IS NOT NULL AND PLAZA IS NOT NULL) m ON s.Loc = m.LOC
GROUP BY m.REGION, m.PLAZA, s.Sku, s.Fecha
"""


def region_week_totals(spark: SparkSession, root: str) -> DataFrame:
    """Weekly units per region and product over the training period."""
    return areas.region_week_totals(unit_sales(spark, root), store_catalog(spark, root), TRAIN)


REGION_WEEK_TOTALS_SQL = """
SELECT m.REGION, s.Sku,
       'Semana_' || weekofyear(s.Fecha) || '_' || year(s.Fecha) AS week,
       CAST(COALESCE(SUM(s.Uni), 0) AS BIGINT) AS units
FROM unit_sales s
JOIN (SELECT DISTINCT LOC, REGION FROM store_catalog WHERE REGION IS NOT NULL) m ON s.Loc = m.LOC
WHERE s.Fecha BETWEEN DATE '2023-02-20' AND DATE '2024-02-18' AND s.Sku IS NOT NULL
GROUP BY 1, 2, 3
"""


def area_week_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Weekly units per product at plaza, region and chain level, training period."""
    return areas.area_week_rollup(unit_sales(spark, root), store_catalog(spark, root), TRAIN)


AREA_WEEK_ROLLUP_SQL = """
WITH listings AS (SELECT DISTINCT LOC, REGION, PLAZA FROM store_catalog),
single AS (
  SELECT LOC, MAX(REGION) AS REGION, MAX(PLAZA) AS PLAZA FROM listings GROUP BY LOC
  HAVING COUNT(*) = 1 AND COUNT(REGION) = 1 AND COUNT(PLAZA) = 1
),
rows AS (
  SELECT a.REGION, a.PLAZA, s.Sku, 'Semana_' || weekofyear(s.Fecha) || '_' || year(s.Fecha) AS week, s.Uni
  FROM unit_sales s JOIN single a ON s.Loc = a.LOC
  WHERE s.Fecha BETWEEN DATE '2023-02-20' AND DATE '2024-02-18' AND s.Sku IS NOT NULL
)
SELECT 'plaza' AS level, REGION, PLAZA, Sku, week, CAST(COALESCE(SUM(Uni), 0) AS BIGINT) AS units
FROM rows GROUP BY REGION, PLAZA, Sku, week
UNION ALL
SELECT 'region', REGION, NULL, Sku, week, CAST(COALESCE(SUM(Uni), 0) AS BIGINT) FROM rows GROUP BY REGION, Sku, week
UNION ALL
SELECT 'all', NULL, NULL, Sku, week, CAST(COALESCE(SUM(Uni), 0) AS BIGINT) FROM rows GROUP BY Sku, week
"""


def product_share_of_region(spark: SparkSession, root: str) -> DataFrame:
    """Each product's share of its region's weekly units over the training period."""
    return areas.product_share_of_region(
        areas.region_week_totals(unit_sales(spark, root), store_catalog(spark, root), TRAIN)
    )


PRODUCT_SHARE_OF_REGION_SQL = f"""
WITH t AS ({REGION_WEEK_TOTALS_SQL})
SELECT REGION, Sku, week, units,
       CAST(SUM(units) OVER (PARTITION BY REGION, week) AS BIGINT) AS region_units,
       CASE WHEN SUM(units) OVER (PARTITION BY REGION, week) <> 0
            THEN units / SUM(units) OVER (PARTITION BY REGION, week) END AS share
FROM t
"""


def top_products_by_region(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-selling products of each region over the training period."""
    return areas.top_products_by_region(unit_sales(spark, root), store_catalog(spark, root), TRAIN, k=10)


TOP_PRODUCTS_BY_REGION_SQL = """
WITH t AS (
  SELECT m.REGION, s.Sku, CAST(SUM(s.Uni) AS BIGINT) AS units
  FROM unit_sales s
  JOIN (SELECT DISTINCT LOC, REGION FROM store_catalog WHERE REGION IS NOT NULL) m ON s.Loc = m.LOC
  WHERE s.Fecha BETWEEN DATE '2023-02-20' AND DATE '2024-02-18' AND s.Sku IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY REGION ORDER BY units DESC NULLS LAST, Sku) AS INTEGER) AS rank
  FROM t
)
SELECT REGION, rank, Sku, units FROM r WHERE rank <= 10
"""


def top_stores_by_plaza(spark: SparkSession, root: str) -> DataFrame:
    """The five stores with most units in each region and plaza over the whole history."""
    return areas.top_stores_by_plaza(unit_sales(spark, root), store_catalog(spark, root), k=5)


TOP_STORES_BY_PLAZA_SQL = """
WITH su AS (SELECT Loc, CAST(SUM(Uni) AS BIGINT) AS units FROM unit_sales GROUP BY Loc),
p AS (SELECT DISTINCT LOC, REGION, PLAZA FROM store_catalog WHERE REGION IS NOT NULL AND PLAZA IS NOT NULL),
r AS (
  SELECT p.REGION, p.PLAZA, p.LOC AS Loc, su.units,
         CAST(ROW_NUMBER() OVER (PARTITION BY p.REGION, p.PLAZA ORDER BY su.units DESC NULLS LAST, p.LOC)
              AS INTEGER) AS rank
  FROM p JOIN su ON p.LOC = su.Loc
)
SELECT REGION, PLAZA, rank, Loc, units FROM r WHERE rank <= 5
"""


def plaza_rank_in_region(spark: SparkSession, root: str) -> DataFrame:
    """Plazas of each region ranked by total units over the whole history."""
    return areas.plaza_rank_in_region(unit_sales(spark, root), store_catalog(spark, root))


PLAZA_RANK_IN_REGION_SQL = """
WITH su AS (SELECT Loc, SUM(Uni) AS units FROM unit_sales GROUP BY Loc),
p AS (SELECT DISTINCT LOC, REGION, PLAZA FROM store_catalog WHERE REGION IS NOT NULL AND PLAZA IS NOT NULL),
t AS (
  SELECT p.REGION, p.PLAZA, CAST(COALESCE(SUM(su.units), 0) AS BIGINT) AS units, COUNT(DISTINCT p.LOC) AS stores
  FROM p LEFT JOIN su ON p.LOC = su.Loc GROUP BY 1, 2
)
SELECT REGION, PLAZA, units, stores,
       CAST(DENSE_RANK() OVER (PARTITION BY REGION ORDER BY units DESC) AS INTEGER) AS rank
FROM t
"""


def store_format_week_totals(spark: SparkSession, root: str) -> DataFrame:
    """Weekly units per store format and product over the whole history, to plan supply by format."""
    return areas.format_week_totals(unit_sales(spark, root), store_catalog(spark, root))


STORE_FORMAT_WEEK_TOTALS_SQL = """
SELECT m.FORMATO, s.Sku, 'Semana_' || weekofyear(s.Fecha) || '_' || isoyear(s.Fecha) AS week,
       CAST(COALESCE(SUM(s.Uni), 0) AS BIGINT) AS units
FROM unit_sales s
JOIN (SELECT DISTINCT LOC, FORMATO FROM store_catalog WHERE FORMATO IS NOT NULL) m ON s.Loc = m.LOC
WHERE s.Sku IS NOT NULL AND s.Fecha IS NOT NULL
GROUP BY 1, 2, 3
"""


def similar_stores(spark: SparkSession, root: str) -> DataFrame:
    """The five stores whose current assortment is most similar to each store's, to lend their demand history to new stores."""
    ship_package(spark)
    return similarity.most_similar(similarity.current_assortments(unit_sales(spark, root)))


SIMILAR_STORES_SQL = """
WITH sold AS (
    SELECT DISTINCT Loc, Sku FROM unit_sales
    WHERE Sku IS NOT NULL AND Fecha > (SELECT max(Fecha) FROM unit_sales) - INTERVAL 28 DAY
), sizes AS (SELECT Loc, count(*) AS n FROM sold GROUP BY Loc),
shared AS (
    SELECT a.Loc, b.Loc AS similar_loc, count(*) AS n
    FROM sold a JOIN sold b ON a.Sku = b.Sku AND a.Loc <> b.Loc GROUP BY a.Loc, b.Loc
), scored AS (
    SELECT s.Loc, s.similar_loc, s.n::DOUBLE / (x.n + y.n - s.n) AS similarity
    FROM shared s JOIN sizes x ON x.Loc = s.Loc JOIN sizes y ON y.Loc = s.similar_loc
)
SELECT Loc, row_number() OVER (PARTITION BY Loc ORDER BY similarity DESC, similar_loc)::INTEGER AS rank, similar_loc, similarity
FROM scored QUALIFY rank <= 5
"""
