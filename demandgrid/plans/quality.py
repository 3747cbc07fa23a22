"""Data-quality reports on the sales history and the catalogues, and cheap sketches.

These answer "can the series be trusted?" before any matrix is built: column
profiles, repeated rows and keys, stores and products missing from the
catalogues, conflicting catalogue rows and returns. The approximate reports use
mergeable sketches (HyperLogLog, quantile summaries) that are combined
map-side, so a product or store with a large share of the rows never funnels
its rows into one task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandgrid.model import SALES
from demandgrid.operators.products import linked_codes, master_codes
from demandgrid.session import ensure_checkpoint_dir, work_path
from demandgrid.sources.tables import product_catalog, store_catalog, unit_sales, write_parts

SALES_COLUMNS = ["Loc", "Sku", "Fecha", "Uni", "loaded_at"]


def profile_columns(df: DataFrame, columns: list[str], negatives_of: tuple[str, ...] = ("Uni",)) -> DataFrame:
    """One row per column: table rows, nulls, distinct non-null values and negatives.

    All counts come from a single aggregation over the table.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs += [F.count(c).alias(f"_nn_{c}"), F.countDistinct(c).alias(f"_d_{c}")]
        aggs.append(
            F.sum((F.col(c) < 0).cast("long")).alias(f"_neg_{c}") if c in negatives_of else F.lit(0).alias(f"_neg_{c}")
        )
    stats = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("_rows").alias("rows"),
                (F.col("_rows") - F.col(f"_nn_{c}")).alias("nulls"),
                F.col(f"_d_{c}").alias("distinct"),
                F.coalesce(F.col(f"_neg_{c}"), F.lit(0)).cast("bigint").alias("negatives"),
            )
            for c in columns
        ]
    )
    return stats.select(F.inline(rows))


def sales_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls, distinct values and negatives of every sales column."""
    return profile_columns(unit_sales(spark, root), SALES_COLUMNS)


SALES_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT({c}) AS nulls, "
    f"COUNT(DISTINCT {c}) AS distinct, "
    + ("COUNT(*) FILTER (WHERE Uni < 0)" if c == "Uni" else "0")
    + " AS negatives FROM unit_sales"
    for c in SALES_COLUMNS
)


def duplicate_sales_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sales rows that occur more than once, identical in every column."""
    sales = unit_sales(spark, root)
    return (
        sales.groupBy(*SALES_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


DUPLICATE_SALES_ROWS_SQL = """
SELECT Loc, Sku, Fecha, Uni, loaded_at, COUNT(*) AS copies FROM unit_sales
GROUP BY ALL HAVING COUNT(*) > 1
"""


def repeated_sales_keys(spark: SparkSession, root: str) -> DataFrame:
    """Store-product-day keys with several sales rows, which day totals add together."""
    keyed = unit_sales(spark, root).where(
        F.col(SALES.store).isNotNull() & F.col(SALES.product).isNotNull() & F.col(SALES.day).isNotNull()
    )
    return (
        keyed.groupBy(SALES.store, SALES.product, SALES.day)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct(SALES.units).alias("distinct_units"),
            (F.count(F.lit(1)) - F.count(SALES.units)).alias("null_units"),
            F.sum(SALES.units).alias("units"),
        )
        .where(F.col("rows") > 1)
    )


REPEATED_SALES_KEYS_SQL = """
SELECT Loc, Sku, Fecha, COUNT(*) AS rows, COUNT(DISTINCT Uni) AS distinct_units,
       COUNT(*) - COUNT(Uni) AS null_units, CAST(SUM(Uni) AS BIGINT) AS units
FROM unit_sales WHERE Loc IS NOT NULL AND Sku IS NOT NULL AND Fecha IS NOT NULL
GROUP BY 1, 2, 3 HAVING COUNT(*) > 1
"""


def uncatalogued_stores(spark: SparkSession, root: str) -> DataFrame:
    """Stores that sell but are missing from the store catalogue.

    Sales are totalled per store first, so the anti-join sees one row per store.
    """
    per_store = unit_sales(spark, root).groupBy(SALES.store).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(SALES.units).alias("units"),
        F.min(SALES.day).alias("first_fecha"),
        F.max(SALES.day).alias("last_fecha"),
    )
    known = store_catalog(spark, root).select(F.col("LOC").alias("_loc"))
    return per_store.join(known, F.col(SALES.store) == F.col("_loc"), "left_anti")


UNCATALOGUED_STORES_SQL = """
SELECT Loc, COUNT(*) AS rows, CAST(SUM(Uni) AS BIGINT) AS units, MIN(Fecha) AS first_fecha, MAX(Fecha) AS last_fecha
FROM unit_sales WHERE Loc NOT IN (SELECT LOC FROM store_catalog) GROUP BY Loc
"""


def stores_without_sales(spark: SparkSession, root: str) -> DataFrame:
    """Catalogued stores with no sales rows at all."""
    sold = unit_sales(spark, root).select(F.col(SALES.store).alias("_loc")).distinct()
    stores = store_catalog(spark, root).select("LOC").distinct()
    return stores.join(sold, F.col("LOC") == F.col("_loc"), "left_anti")


STORES_WITHOUT_SALES_SQL = "SELECT DISTINCT LOC FROM store_catalog WHERE LOC NOT IN (SELECT Loc FROM unit_sales)"


def unknown_products(spark: SparkSession, root: str) -> DataFrame:
    """Products that sell but are missing from the product catalogue."""
    per_product = (
        unit_sales(spark, root)
        .where(F.col(SALES.product).isNotNull())
        .groupBy(SALES.product)
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(SALES.units).alias("units"))
    )
    known = product_catalog(spark, root).select(F.col("SKU").alias("_sku"))
    return per_product.join(known, F.col(SALES.product) == F.col("_sku"), "left_anti")


UNKNOWN_PRODUCTS_SQL = """
SELECT Sku, COUNT(*) AS rows, CAST(SUM(Uni) AS BIGINT) AS units FROM unit_sales
WHERE Sku IS NOT NULL AND Sku NOT IN (SELECT SKU FROM product_catalog) GROUP BY Sku
"""


def store_catalog_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Stores whose catalogue rows disagree on region or plaza (nulls count as values)."""
    catalog = store_catalog(spark, root)
    variants = catalog.select("LOC", "REGION", "PLAZA").distinct().groupBy("LOC").agg(
        F.count(F.lit(1)).alias("variants")
    )
    listings = catalog.groupBy("LOC").agg(F.count(F.lit(1)).alias("listings"))
    return variants.where(F.col("variants") > 1).join(listings, "LOC")


STORE_CATALOG_CONFLICTS_SQL = """
WITH v AS (SELECT LOC, COUNT(*) AS variants FROM (SELECT DISTINCT LOC, REGION, PLAZA FROM store_catalog) GROUP BY LOC),
l AS (SELECT LOC, COUNT(*) AS listings FROM store_catalog GROUP BY LOC)
SELECT v.LOC, v.variants, l.listings FROM v JOIN l ON v.LOC = l.LOC WHERE v.variants > 1
"""


def plaza_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Plaza names used in more than one region, whose exports would collide if named by plaza alone."""
    catalog = store_catalog(spark, root).where(F.col("PLAZA").isNotNull())
    return (
        catalog.groupBy("PLAZA")
        .agg(F.countDistinct("REGION").alias("regions"), F.countDistinct("LOC").alias("stores"))
        .where(F.col("regions") >= 2)
    )


PLAZA_NAME_COLLISIONS_SQL = """
SELECT PLAZA, COUNT(DISTINCT REGION) AS regions, COUNT(DISTINCT LOC) AS stores
FROM store_catalog WHERE PLAZA IS NOT NULL GROUP BY PLAZA HAVING COUNT(DISTINCT REGION) >= 2
"""


def product_master(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: one master code for each product that is listed under several codes.

    Writes the linked codes with their share of common words, for review, and the master codes.
    """
    catalog = product_catalog(spark, root)
    out = work_path(spark, "product_master", fresh=True)
    linked_codes(catalog).write.parquet(os.path.join(out, "links"))
    links = spark.read.parquet(os.path.join(out, "links"))
    master_codes(catalog, links).write.parquet(os.path.join(out, "codes"))
    return spark.read.parquet(os.path.join(out, "codes"))


PRODUCT_MASTER_SQL = r"""
WITH RECURSIVE d AS (
  SELECT DISTINCT SKU, list_distinct(list_filter(regexp_split_to_array(lower(DESCRIPCION), '\s+'), lambda w: w <> '')) AS words
  FROM product_catalog WHERE DESCRIPCION IS NOT NULL
),
l AS (
  SELECT DISTINCT a.SKU AS a, b.SKU AS b FROM d a JOIN d b ON a.SKU <> b.SKU AND len(a.words) > 0
   AND len(list_intersect(a.words, b.words)) >= 0.8 * len(list_distinct(list_concat(a.words, b.words))) - 1e-9
),
r AS (SELECT DISTINCT SKU, SKU AS other FROM product_catalog UNION SELECT r.SKU, l.b FROM r JOIN l ON l.a = r.other)
SELECT SKU, MIN(other) AS master_sku, COUNT(*) AS codes FROM r GROUP BY SKU
"""


def product_catalog_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Products listed more than once in the product catalogue, with their price spread."""
    return (
        product_catalog(spark, root)
        .groupBy("SKU")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.countDistinct("PRECIO").alias("prices"),
            F.min("PRECIO").alias("min_price"),
            F.max("PRECIO").alias("max_price"),
        )
        .where(F.col("listings") >= 2)
    )


PRODUCT_CATALOG_REPEATS_SQL = """
SELECT SKU, COUNT(*) AS listings, COUNT(DISTINCT PRECIO) AS prices, MIN(PRECIO) AS min_price, MAX(PRECIO) AS max_price
FROM product_catalog GROUP BY SKU HAVING COUNT(*) >= 2
"""


def returns_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Return rows (negative units), returned units and their share of rows per store."""
    is_return = F.col(SALES.units) < 0
    return (
        unit_sales(spark, root)
        .groupBy(SALES.store)
        .agg(
            F.sum(is_return.cast("long")).alias("return_rows"),
            F.sum(F.when(is_return, F.col(SALES.units))).alias("returned_units"),
            F.count(F.lit(1)).alias("_rows"),
        )
        .where(F.col("return_rows") > 0)
        .select(SALES.store, "return_rows", "returned_units", (F.col("return_rows") / F.col("_rows")).alias("share"))
    )


RETURNS_BY_STORE_SQL = """
SELECT Loc, COUNT(*) FILTER (WHERE Uni < 0) AS return_rows, CAST(SUM(Uni) FILTER (WHERE Uni < 0) AS BIGINT)
       AS returned_units, COUNT(*) FILTER (WHERE Uni < 0) / COUNT(*) AS share
FROM unit_sales GROUP BY Loc HAVING COUNT(*) FILTER (WHERE Uni < 0) > 0
"""


def approx_distinct_products_by_store(spark: SparkSession, root: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct products per store from a HyperLogLog sketch, with exact row counts.

    With ``lg_config_k=14`` the relative standard error is about 0.8%; small
    counts are held exactly by the sketch's coupon list and set modes.
    """
    return (
        unit_sales(spark, root)
        .groupBy(SALES.store)
        .agg(
            F.hll_sketch_agg(SALES.product, lg_config_k).alias("_sketch"),
            F.count(F.lit(1)).alias("rows"),
        )
        .select(SALES.store, F.hll_sketch_estimate("_sketch").alias("products_est"), "rows")
    )


def approx_unit_quantiles_by_product(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of units per sales row, per product.

    ``percentile_approx`` keeps a quantile summary per product whose rank error
    is at most ``1/accuracy`` of the product's rows; summaries merge map-side.
    """
    q = F.percentile_approx(SALES.units, [0.5, 0.9], accuracy)
    return (
        unit_sales(spark, root)
        .where(F.col(SALES.product).isNotNull())
        .groupBy(SALES.product)
        .agg(F.count(SALES.units).alias("n"), q.alias("_q"))
        .select(SALES.product, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_heavy_products(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """Products holding at least ``threshold`` of all sales rows, with their share.

    Counting rows per product is a partial aggregate: each task sends one row
    per product it saw, so the counts are exact at the cost a sketch would
    have. The share is of all rows (those of null
    products included), which Parquet's footers give without reading a column.
    """
    sales = unit_sales(spark, root)
    counts = sales.groupBy(SALES.product).agg(F.count(F.lit(1)).alias("_n"))
    total = F.lit(sales.count())
    return (
        counts.select(SALES.product, (F.col("_n") / total).alias("share_est"))
        .where(F.col(SALES.product).isNotNull() & (F.col("share_est") >= F.lit(threshold)))
    )


def unit_limits(records: DataFrame, spread: float = 3.0) -> DataFrame:
    """Per product, the most units a record may plausibly have: ``_most``, far above the upper quartile.

    Quartiles are exact. They come from the number of records per product and units,
    so a product with very many records is only as large as its distinct units.
    """
    counts = records.where(F.col("Uni") > 0).groupBy(F.col("Sku").alias("_sku"), "Uni").count()
    upto = F.sum("count").over(Window.partitionBy("_sku").orderBy("Uni"))
    total = F.sum("count").over(Window.partitionBy("_sku"))
    ranked = counts.select("_sku", "Uni", upto.alias("upto"), total.alias("total"))
    low = F.min(F.when(F.col("upto") * 4 >= F.col("total"), F.col("Uni")))
    high = F.min(F.when(F.col("upto") * 4 >= F.col("total") * 3, F.col("Uni")))
    return ranked.groupBy("_sku").agg((high + spread * (high - low)).alias("_most"))


def checked_records(records: DataFrame) -> DataFrame:
    """Distinct sales records with a ``verdict``: ``kept``, ``incomplete`` or ``outlier``."""
    complete = F.col("Sku").isNotNull() & F.col("Fecha").isNotNull() & F.col("Uni").isNotNull()
    limits = unit_limits(records.where(complete))
    verdict = F.when(~complete, "incomplete").when(F.col("Uni") > F.col("_most"), "outlier").otherwise("kept")
    return records.join(limits, F.col("Sku") == F.col("_sku"), "left").select(*SALES_COLUMNS, verdict.alias("verdict"))


def clean_sales_history(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: sales records without repeats, incomplete ones and extreme outliers.

    Written in one pass with a folder per verdict, so what was removed stays with its
    reason. Fails if any distinct record is missing from what was written.
    """
    ensure_checkpoint_dir(spark)
    records = unit_sales(spark, root).select(*SALES_COLUMNS).distinct().checkpoint()
    written = write_parts(checked_records(records), work_path(spark, "clean_sales", fresh=True), "verdict")
    if written.count() != records.count():
        raise RuntimeError("kept and rejected sales records do not add up to all distinct records")
    return written.where("verdict = 'kept'").drop("verdict")


CLEAN_SALES_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT Loc, Sku, Fecha, Uni, loaded_at FROM unit_sales
           WHERE Sku IS NOT NULL AND Fecha IS NOT NULL AND Uni IS NOT NULL),
o AS (SELECT Sku, Uni, ROW_NUMBER() OVER (PARTITION BY Sku ORDER BY Uni) AS i, COUNT(*) OVER (PARTITION BY Sku) AS n
      FROM r WHERE Uni > 0),
q AS (SELECT Sku, MAX(Uni) FILTER (WHERE i = CAST(ceil(n / 4.0) AS BIGINT)) AS q1,
             MAX(Uni) FILTER (WHERE i = CAST(ceil(3 * n / 4.0) AS BIGINT)) AS q3 FROM o GROUP BY Sku)
SELECT r.* FROM r LEFT JOIN q ON r.Sku = q.Sku WHERE q.Sku IS NULL OR r.Uni <= q3 + 3 * (q3 - q1)
"""
