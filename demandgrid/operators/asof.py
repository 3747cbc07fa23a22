"""What held on a day: as-of joins with listings that are valid from a date on.

Listings say from when a value holds, and may be corrected later. They are first turned
into spans of days, of which a key has one at a time. Rows then meet the
spans of their key and month, so a product with a large share of all sales is dealt to as
many groups as there are months, and no row is compared with its key's whole history.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def spans(listings: DataFrame, key: str, order: list[str], since: Column, value: Column) -> DataFrame:
    """Which ``value`` holds for each ``key`` from ``since`` until the day before ``until`` (null: for good).

    A listing counts from ``since`` on. Of all that count on a day, the greatest by ``order`` holds.
    """
    counting = listings.groupBy(F.col(key).alias("key"), since.alias("since")).agg(F.max(F.struct(*order, value.alias("value"))).alias("entry"))
    by_day = Window.partitionBy("key").orderBy("since")
    return counting.select(
        "key", "since", F.lead("since").over(by_day).alias("until"), F.max("entry").over(by_day)["value"].alias("value")
    )


def holding(rows: DataFrame, found: DataFrame, key: str, day: str, name: str) -> DataFrame:
    """``rows`` with the value of ``spans`` that holds for their ``key`` on their ``day``, or null, as ``name``."""
    first, last = rows.agg(F.min(day), F.max(day)).first()
    first, last = first or date.min, last or date.min
    begin = F.trunc(F.greatest("since", F.lit(first)), "month")
    end = F.trunc(F.least(F.date_sub("until", 1), F.lit(last)), "month")
    months = F.explode(F.sequence(begin, end, F.expr("interval 1 month"))).alias("month")
    within = found.where((F.col("since") <= F.lit(last)) & (F.col("until").isNull() | (F.col("until") > F.lit(first))))
    parts = within.select(F.col("key").alias("_key"), F.col("since").alias("_since"), F.col("until").alias("_until"), F.col("value").alias(name), months.alias("_month"))
    same = (
        (rows[key] == F.col("_key"))
        & (F.trunc(rows[day], "month") == F.col("_month"))
        & (rows[day] >= F.col("_since"))
        & (F.col("_until").isNull() | (rows[day] < F.col("_until")))
    )
    return rows.join(parts, same, "left").select(*[rows[c] for c in rows.columns], name)


def on_days(found: DataFrame, days: list[date], name: str) -> DataFrame:
    """The values that hold on each of ``days``, as one array per key, aligned with ``days``; null where none does."""
    held = [F.when((F.col("since") <= F.lit(d)) & (F.col("until").isNull() | (F.col("until") > F.lit(d))), F.col("value")) for d in days]
    # Spans of a key do not overlap, so there is one value at most.
    return found.groupBy("key").agg(F.array(*map(F.max, held)).alias(name))
