"""Area selection and area series: stores of a region or plaza, and their daily units.

A store belongs to an area by set membership in the store catalogue: a store
listed twice counts once, a store listed under two areas counts in both, and
stores missing from the catalogue drop out. Membership is a left-semi join (or an
inner join against *distinct* area-store pairs when the area is carried along),
never an inner join against raw catalogue rows, which would multiply sales.

The catalogue is tiny next to the sales facts; no broadcast is forced here.
Spark broadcasts it when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (statically from file statistics, and
again at run time under adaptive execution), and falls back to a shuffle join
beyond that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.functions.dates import week_label
from demandgrid.model import SALES, Columns, Period
from demandgrid.operators.totals import filter_dates


def area_listings(catalog: DataFrame, region: int, plaza: str | None = None) -> DataFrame:
    """``LOC`` of every catalogue row of a region, or of one plaza inside it (repeats kept).

    The plaza is matched exactly (case, accents and spaces matter) and always
    within its region; null regions and plazas never match. A semi-join needs
    no de-duplication, so this feeds :func:`sales_in_stores` directly.
    """
    cond = F.col("REGION") == F.lit(region)
    if plaza is not None:
        cond = cond & (F.col("PLAZA") == F.lit(plaza))
    return catalog.where(cond).select("LOC")


def stores_in(catalog: DataFrame, region: int, plaza: str | None = None) -> DataFrame:
    """Distinct ``LOC`` of the catalogue rows of a region, or of one plaza inside it."""
    return area_listings(catalog, region, plaza).distinct()


def sales_in_stores(sales: DataFrame, stores: DataFrame, cols: Columns = SALES) -> DataFrame:
    """Sales rows whose store is in ``stores`` (column ``LOC``), unchanged, repeats kept."""
    return sales.join(stores, sales[cols.store] == stores["LOC"], "left_semi")


def sum_units(units: str = "Uni") -> Column:
    """Sum of non-null units; null when every unit in the group is null."""
    return F.sum(units)


def area_series(
    sales: DataFrame, catalog: DataFrame, region: int, plaza: str | None = None, cols: Columns = SALES
) -> DataFrame:
    """Daily units per product over the stores of a region or plaza.

    One row per observed ``(Sku, Fecha)``; null keys form their own groups; the
    sum skips null units and is null only when all are null. Sparse: no calendar fill.
    """
    kept = sales_in_stores(sales, area_listings(catalog, region, plaza), cols)
    return kept.groupBy(cols.product, cols.day).agg(sum_units(cols.units).alias("units"))


def region_memberships(catalog: DataFrame) -> DataFrame:
    """Distinct ``(LOC, REGION)`` pairs with a region."""
    return catalog.where(F.col("REGION").isNotNull()).select("LOC", "REGION").distinct()


def plaza_memberships(catalog: DataFrame) -> DataFrame:
    """Distinct ``(LOC, REGION, PLAZA)`` triples with both region and plaza."""
    return (
        catalog.where(F.col("REGION").isNotNull() & F.col("PLAZA").isNotNull())
        .select("LOC", "REGION", "PLAZA")
        .distinct()
    )


def _with_areas(sales: DataFrame, areas: DataFrame, cols: Columns) -> DataFrame:
    return sales.join(areas, sales[cols.store] == areas["LOC"], "inner").drop("LOC")


def all_region_series(sales: DataFrame, catalog: DataFrame, cols: Columns = SALES) -> DataFrame:
    """Daily units per product for every region at once, one pass over the sales."""
    return (
        _with_areas(sales, region_memberships(catalog), cols)
        .groupBy("REGION", cols.product, cols.day)
        .agg(sum_units(cols.units).alias("units"))
    )


def all_plaza_series(sales: DataFrame, catalog: DataFrame, cols: Columns = SALES) -> DataFrame:
    """Daily units per product for every (region, plaza) pair at once."""
    return (
        _with_areas(sales, plaza_memberships(catalog), cols)
        .groupBy("REGION", "PLAZA", cols.product, cols.day)
        .agg(sum_units(cols.units).alias("units"))
    )


def region_week_totals(
    sales: DataFrame, catalog: DataFrame, period: Period, week_year: str = "calendar", cols: Columns = SALES
) -> DataFrame:
    """Weekly units per region and product over a period; null products left out."""
    rows = filter_dates(sales, period, cols).where(F.col(cols.product).isNotNull())
    return (
        _with_areas(rows, region_memberships(catalog), cols)
        .withColumn("week", week_label(cols.day, week_year))
        .groupBy("REGION", cols.product, "week")
        .agg(F.coalesce(sum_units(cols.units), F.lit(0)).alias("units"))
    )


def format_week_totals(sales: DataFrame, catalog: DataFrame, cols: Columns = SALES) -> DataFrame:
    """Units per store format, product and true ISO week over all sales.

    A store listed under two formats counts in both; null products and days, and
    stores without a format, are left out.
    """
    formats = catalog.where(F.col("FORMATO").isNotNull()).select("LOC", "FORMATO").distinct()
    rows = sales.where(F.col(cols.product).isNotNull() & F.col(cols.day).isNotNull())
    return (
        _with_areas(rows, formats, cols)
        .groupBy("FORMATO", cols.product, week_label(cols.day, "iso").alias("week"))
        .agg(F.coalesce(sum_units(cols.units), F.lit(0)).alias("units"))
    )


def every_area_series(sales: DataFrame, catalog: DataFrame, cols: Columns = SALES) -> DataFrame:
    """Daily units per product for every region and every plaza, told apart by ``level``, from one join.

    Regions have a null ``PLAZA``. A sale counts once in each area its store is listed under.
    """
    regions = region_memberships(catalog).select("LOC", F.lit("region").alias("level"), "REGION", F.lit(None).cast("string").alias("PLAZA"))
    plazas = plaza_memberships(catalog).select("LOC", F.lit("plaza").alias("level"), "REGION", "PLAZA")
    return (
        _with_areas(sales, regions.unionByName(plazas), cols)
        .groupBy("level", "REGION", "PLAZA", cols.product, cols.day)
        .agg(sum_units(cols.units).alias("units"))
    )


def single_area_stores(catalog: DataFrame) -> DataFrame:
    """Stores with exactly one distinct ``(REGION, PLAZA)`` listing, both non-null.

    Stores listed under conflicting areas, or with a missing region or plaza, are
    ambiguous and left out.
    """
    listings = catalog.select("LOC", "REGION", "PLAZA").distinct()
    return (
        listings.groupBy("LOC")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.max("REGION").alias("REGION"),
            F.max("PLAZA").alias("PLAZA"),
            F.count("REGION").alias("with_region"),
            F.count("PLAZA").alias("with_plaza"),
        )
        .where((F.col("variants") == 1) & (F.col("with_region") == 1) & (F.col("with_plaza") == 1))
        .select("LOC", "REGION", "PLAZA")
    )


def area_week_rollup(
    sales: DataFrame, catalog: DataFrame, period: Period, week_year: str = "calendar", cols: Columns = SALES
) -> DataFrame:
    """Weekly units per product at plaza, region and chain level in one result.

    Units are first totalled at the finest level (plaza, product, week), which
    partitions the sales because each kept store has one area; the three levels
    are then grouping sets over that much smaller result, so the sales rows are
    never tripled by the grouping-set expansion.
    """
    rows = filter_dates(sales, period, cols).where(F.col(cols.product).isNotNull())
    finest = (
        _with_areas(rows, single_area_stores(catalog), cols)
        .withColumn("week", week_label(cols.day, week_year))
        .groupBy("REGION", "PLAZA", cols.product, "week")
        .agg(sum_units(cols.units).alias("units"))
    )
    rolled = finest.groupingSets(
        [["REGION", "PLAZA", cols.product, "week"], ["REGION", cols.product, "week"], [cols.product, "week"]],
        "REGION",
        "PLAZA",
        cols.product,
        "week",
    ).agg(F.sum("units").alias("units"), F.grouping_id().alias("gid"))
    level = (
        F.when(F.col("gid") == 0, F.lit("plaza")).when(F.col("gid") == 4, F.lit("region")).otherwise(F.lit("all"))
    )
    return rolled.select(
        level.alias("level"),
        "REGION",
        "PLAZA",
        cols.product,
        "week",
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
    )


def product_share_of_region(region_weeks: DataFrame, cols: Columns = SALES) -> DataFrame:
    """Each product's share of its region's units in the same week.

    The totals, one row per region and week, are joined back, so that the products
    of a large region stay spread over many tasks.
    """
    totals = region_weeks.groupBy(F.col("REGION").alias("_region"), F.col("week").alias("_week")).agg(
        F.sum("units").alias("region_units")
    )
    same = F.col("REGION").eqNullSafe(F.col("_region")) & F.col("week").eqNullSafe(F.col("_week"))
    return region_weeks.join(totals, same).select("REGION", cols.product, "week", "units", "region_units").withColumn(
        "share",
        F.when(F.col("region_units") != 0, F.col("units") / F.col("region_units")),
    )


def top_products_by_region(
    sales: DataFrame, catalog: DataFrame, period: Period, k: int = 10, cols: Columns = SALES
) -> DataFrame:
    """The ``k`` products with most units per region over a period (ties: smaller Sku).

    The rank filter lets Spark insert a per-partition top-k before the window's
    shuffle, so a region with many products does not move all of them.
    """
    rows = filter_dates(sales, period, cols).where(F.col(cols.product).isNotNull())
    per_product = (
        _with_areas(rows, region_memberships(catalog), cols)
        .groupBy("REGION", cols.product)
        .agg(sum_units(cols.units).alias("units"))
    )
    w = Window.partitionBy("REGION").orderBy(F.desc_nulls_last("units"), F.asc(cols.product))
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("REGION", "rank", cols.product, "units")
    )


def store_units(sales: DataFrame, cols: Columns = SALES) -> DataFrame:
    """Total non-null units per store over the whole history, keyed ``_store``.

    The key is renamed because Spark resolves names without case, so ``Loc``
    would clash with the catalogue's ``LOC`` in a join.
    """
    return sales.groupBy(F.col(cols.store).alias("_store")).agg(sum_units(cols.units).alias("units"))


def top_stores_by_plaza(sales: DataFrame, catalog: DataFrame, k: int = 5, cols: Columns = SALES) -> DataFrame:
    """The ``k`` stores with most units in each plaza (ties: smaller store code).

    Sales are totalled per store first, so the join to plazas sees one row per
    store, not one per sale.
    """
    per_store = store_units(sales, cols)
    ranked = plaza_memberships(catalog).join(per_store, F.col("LOC") == F.col("_store"), "inner")
    w = Window.partitionBy("REGION", "PLAZA").orderBy(F.desc_nulls_last("units"), F.asc("LOC"))
    return (
        ranked.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("REGION", "PLAZA", "rank", F.col("LOC").alias(cols.store), "units")
    )


def plaza_rank_in_region(sales: DataFrame, catalog: DataFrame, cols: Columns = SALES) -> DataFrame:
    """Dense rank of the plazas of each region by total units over the whole history."""
    per_store = store_units(sales, cols)
    plazas = plaza_memberships(catalog)
    totals = (
        plazas.join(per_store, F.col("LOC") == F.col("_store"), "left")
        .groupBy("REGION", "PLAZA")
        .agg(
            F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
            F.countDistinct("LOC").alias("stores"),
        )
    )
    w = Window.partitionBy("REGION").orderBy(F.desc("units"))
    return totals.withColumn("rank", F.dense_rank().over(w))
