"""A watch over nightly loads that reports stores whose sales have stopped arriving.

What a later load needs to know of the past is one date per store, however long the history
is. Each batch takes the dates that the batch before it left, reports the silences that
its loads end, and leaves new dates. All it writes carries its number, so a batch that is done again after a
stop replaces its own part. A silence that still lasts follows from the dates alone, so it
is known as soon as it is long enough.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandgrid.model import SALES
from demandgrid.streaming.feed import read_table_or_empty
from demandgrid.streaming.sales import sales_stream

LAST_SCHEMA = f"{SALES.store} bigint, last date, batch int"
ENDED_SCHEMA = f"{SALES.store} bigint, silent_since date, resumed date, days int, batch int"


def _last_loads(spark: SparkSession, out: str) -> DataFrame:
    """The date of each store's last load, as the newest batch left it."""
    kept = read_table_or_empty(spark, os.path.join(out, "last_loads"), LAST_SCHEMA)
    newest = kept.agg(F.max("batch")).first()[0]
    return kept.where(F.col("batch") == (-1 if newest is None else newest)).drop("batch")


def watch_stores(spark: SparkSession, source: str, out: str, least_days: int = 7, files_per_batch: int | None = None) -> None:
    """Read the loads that landed in ``source`` since the last call, in the order in which they arrived; stops when all are read.

    A load that is older than its store's last one ends no silence.
    """

    def take_in(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        kept = read_table_or_empty(session, os.path.join(out, "last_loads"), LAST_SCHEMA)
        # After a stop this batch may have left its dates already; it starts from those before it.
        before = kept.where(F.col("batch") == number - 1).select(SALES.store, F.col("last").alias("day"), F.lit(True).alias("known"))
        loads = batch.select(SALES.store, F.to_date("loaded_at").alias("day"), F.lit(False).alias("known")).distinct()
        days = before.unionByName(loads).groupBy(SALES.store, "day").agg(F.max("known").alias("known"))
        in_turn = Window.partitionBy(SALES.store).orderBy("day")
        known = Window.partitionBy(SALES.store)
        start = F.max(F.when(F.col("known"), F.col("day"))).over(known)
        days = days.withColumn("start", start).where(F.col("start").isNull() | (F.col("day") >= F.col("start")))
        gaps = days.withColumn("previous", F.lag("day").over(in_turn)).withColumn("days", F.datediff("day", "previous") - 1)
        ended = gaps.where(F.col("days") >= least_days)
        ended = ended.select(SALES.store, F.date_add("previous", 1).alias("silent_since"), F.col("day").alias("resumed"), "days")
        ended.write.mode("overwrite").parquet(os.path.join(out, "ended", f"batch={number}"))
        last = days.groupBy(SALES.store).agg(F.max("day").alias("last"))
        last.write.mode("overwrite").parquet(os.path.join(out, "last_loads", f"batch={number}"))

    query = sales_stream(spark, source, files_per_batch).writeStream.option("checkpointLocation", os.path.join(out, "checkpoint"))
    query.foreachBatch(take_in).trigger(availableNow=True).queryName("silent_stores").start().awaitTermination()


def silences(spark: SparkSession, out: str, least_days: int = 7) -> DataFrame:
    """Every silence of at least ``least_days`` so far; ``resumed`` is null while it lasts."""
    ended = read_table_or_empty(spark, os.path.join(out, "ended"), ENDED_SCHEMA).drop("batch")
    last = _last_loads(spark, out)
    newest = last.agg(F.max("last")).first()[0]
    days = F.datediff(F.lit(newest), "last")
    lasting = last.where(days >= least_days).select(
        SALES.store, F.date_add("last", 1).alias("silent_since"), F.lit(None).cast("date").alias("resumed"), days.alias("days")
    )
    return ended.unionByName(lasting)
