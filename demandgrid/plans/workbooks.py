"""Workbook jobs: load the store, stock-count and product sheets of every received workbook.

Each load decodes the workbooks in parallel on the executors, types the sheet's
columns with Spark expressions, writes the typed table under the shared work
folder and returns it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.session import ensure_checkpoint_dir, work_path
from demandgrid.sources import workbooks as wb
from demandgrid.sources.tables import store_catalog, workbooks


def load_sheet(spark: SparkSession, books: DataFrame, sheet, name: str) -> DataFrame:
    """Decode one sheet from every workbook, write it as a typed table, return it."""
    out = work_path(spark, name, fresh=True)
    wb.read_sheet(books, sheet).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def load_store_catalog_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: sheet CatLoc of every received workbook as one typed store catalogue."""
    return load_sheet(spark, workbooks(spark, root), wb.STORE_SHEET, "store_catalog_sheet")


def load_inventory_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: sheet Inventario of every received workbook as one typed stock-count table."""
    return load_sheet(spark, workbooks(spark, root), wb.INVENTORY_SHEET, "inventory_sheet")


def load_product_catalog_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: sheet CatSku of every received workbook as one typed product catalogue."""
    return load_sheet(spark, workbooks(spark, root), wb.PRODUCT_SHEET, "product_catalog_sheet")


def workbook_sheet_list(spark: SparkSession, root: str) -> DataFrame:
    """The sheets of each received workbook in workbook order, with their data row counts."""
    return wb.sheet_list(workbooks(spark, root))


def catalog_disagreements(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Store areas reported in workbooks that the store catalogue does not list for that store.

    One row per distinct reported ``(LOC, REGION, PLAZA)`` whose store is
    catalogued but matched by no catalogue row in both region and plaza (nulls
    never match); ``files`` counts the workbooks reporting it.
    """
    reported = records.groupBy("LOC", "REGION", "PLAZA").agg(F.countDistinct("file_name").alias("files"))
    known = catalog.select(F.col("LOC").alias("_loc")).distinct()
    listed = catalog.select(
        F.col("LOC").alias("_loc"), F.col("REGION").alias("_region"), F.col("PLAZA").alias("_plaza")
    ).distinct()
    catalogued = reported.join(known, F.col("LOC") == F.col("_loc"), "left_semi")
    match = (
        (F.col("LOC") == F.col("_loc")) & (F.col("REGION") == F.col("_region")) & (F.col("PLAZA") == F.col("_plaza"))
    )
    return catalogued.join(listed, match, "left_anti").select("LOC", "REGION", "PLAZA", "files")


def workbook_catalog_disagreements(spark: SparkSession, root: str) -> DataFrame:
    """Store areas in received workbooks that disagree with the store catalogue."""
    records = wb.read_sheet(workbooks(spark, root), wb.STORE_SHEET)
    return catalog_disagreements(records, store_catalog(spark, root))


def named_plazas(listings: DataFrame) -> DataFrame:
    """``listings`` with ``PLAZA`` without outer spaces, and ``_plaza``, equal for names that differ in case only."""
    name = F.trim("PLAZA")
    named = listings.withColumn("PLAZA", F.when(name != "", name))
    return named.withColumn("_plaza", F.lower("PLAZA"))


def single_areas(listings: DataFrame) -> DataFrame:
    """Stores whose listings (``LOC, REGION, PLAZA``) agree on one region and one plaza, with the number of listings.

    The region and the plaza may come from different listings. A plaza is spelt as most
    listings of its region spell it; where none names both, as most listings do.
    """
    named = named_plazas(listings)
    stores = named.groupBy("LOC").agg(
        *[f(c).alias(f"{n}{c}") for c in ("REGION", "_plaza") for f, n in ((F.min, "low"), (F.max, "high"))],
        F.count(F.lit(1)).alias("listings"),
    )
    agreed = stores.where("lowREGION = highREGION AND low_plaza = high_plaza").select(
        "LOC", F.col("lowREGION").alias("REGION"), F.col("low_plaza").alias("_plaza"), "listings"
    )
    spelt = named.where("PLAZA IS NOT NULL").groupBy("REGION", "_plaza", "PLAZA").count()
    overall = spelt.groupBy("_plaza", "PLAZA").agg(F.sum("count").alias("count"))
    most = F.min(F.struct(-F.col("count"), "PLAZA"))["PLAZA"]
    here = spelt.groupBy("REGION", "_plaza").agg(most.alias("_here"))
    anywhere = overall.groupBy("_plaza").agg(most.alias("_anywhere"))
    return (
        agreed.join(here, ["REGION", "_plaza"], "left")
        .join(anywhere, "_plaza")
        .select("LOC", "REGION", F.coalesce("_here", "_anywhere").alias("PLAZA"), "listings")
    )


def store_master(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: one region and plaza per store from the catalogue and all received workbooks.

    Stores whose listings contradict each other, or name no region or plaza, are left
    out; all their listings are written to a review table beside the clean catalogue.
    """
    ensure_checkpoint_dir(spark)
    out = work_path(spark, "store_master", fresh=True)
    columns = ["LOC", "REGION", "PLAZA"]
    received = wb.read_sheet(workbooks(spark, root), wb.STORE_SHEET).select(*columns)
    listings = store_catalog(spark, root).select(*columns).unionByName(received).where("LOC IS NOT NULL").checkpoint()
    single_areas(listings).write.parquet(f"{out}/stores")
    clean = spark.read.parquet(f"{out}/stores")
    listings.join(clean.select("LOC"), "LOC", "left_anti").write.parquet(f"{out}/review")
    return clean
