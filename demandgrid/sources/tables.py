"""Readers for the stored tables and the pipe-delimited sales extract.

Tables are Parquet, one folder or file per table under a root path. Reading is
lazy: filters and projections applied later reach the Parquet scan as pushed
filters and a pruned read schema.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandgrid.model import SALES_EXTRACT_SCHEMA


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root``."""
    return spark.read.parquet(table_path(root, name))


def unit_sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "unit_sales")


def store_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "store_catalog")


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_catalog")


def price_listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_listings")


def inventory_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "inventory_snapshots")


def sales_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sales_feed")


def workbooks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "workbooks")


def write_parts(rows: DataFrame, path: str, part: str) -> DataFrame:
    """Write ``rows`` in one pass to a folder for each value of ``part``, and return them read back.

    A filter on ``part`` then reads only that value's folder.
    """
    rows.write.partitionBy(part).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_sales_extract(
    spark: SparkSession, path: str, schema=SALES_EXTRACT_SCHEMA, infer: bool = False
) -> DataFrame:
    """Read a pipe-delimited sales extract with a header line.

    ``NA`` and blank numbers read as null. With a declared schema (the default) the
    header is checked against it by name (``enforceSchema=False``), so a file whose
    header lists the fields in another order fails instead of being read by
    position, and any malformed value fails the read (``FAILFAST``). ``infer=True``
    infers types with an extra pass over the data instead.
    """
    reader = spark.read.option("sep", "|").option("header", True).option("nullValue", "NA")
    if infer:
        return reader.option("inferSchema", True).csv(path)
    return (
        reader.schema(schema)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_untyped_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read a sales extract with types inferred from all its values.

    Whole numbers are bigint however small they are, and a column without any value is
    null in its usual type. Text where numbers or dates belong fails the read.
    """
    inferred = read_sales_extract(spark, path, infer=True)

    def settled(field: T.StructField) -> Column:
        kind = field.dataType
        if isinstance(kind, T.IntegralType):
            kind = T.LongType()
        elif isinstance(kind, T.StringType) and field.name in SALES_EXTRACT_SCHEMA.names:
            kind = SALES_EXTRACT_SCHEMA[field.name].dataType
        return F.col(field.name).cast(kind)

    return inferred.select(*[settled(field) for field in inferred.schema])
