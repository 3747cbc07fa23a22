"""Retail demand series on Spark.

Load store-level sales, catalogues, stock counts, raw daily extracts and
spreadsheet workbooks; total units per product for any region or plaza; find
and fill calendar gaps; roll days into weeks; build store-by-product training
and test matrices; forecast and audit them. Every operator takes and returns
DataFrames, so jobs chain with ``DataFrame.transform`` and Spark plans them.
"""

__version__ = "0.1.0"
