"""Row order as data: global positions without funnelling rows into one task.

A window over the whole table (``row_number().over(Window.orderBy(...))``) moves
every row to a single partition. Instead the rows are range-partitioned and
sorted by ``orderBy``, tagged with ``monotonically_increasing_id`` (partition id
in the upper bits, position inside the partition in the lower 33 bits), and
materialised once with a checkpoint. A small table of per-partition row counts
then gives each partition its offset. Only one row per partition reaches the
offset computation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1

#: Rows that one task groups or sorts at most, unless a single key has more. Each may become a
#: matrix row of its own, with a cell for every week or day of the period.
TASK_ROWS = 100_000


def partitions_for(rows: DataFrame, task_rows: int = TASK_ROWS) -> int:
    """As many partitions as keep each near ``task_rows`` rows, and no fewer than there are cores; counts ``rows``."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // task_rows))


def with_position(df: DataFrame, order: list[Column], name: str = "position", dtype: str = "bigint") -> DataFrame:
    """Add a 1-based position column following ``order`` (which must be a total order)."""
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_id"), 33))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    position = (F.col("_offset") + F.col("_id").bitwiseAND(F.lit(_LOW_BITS)) + 1).cast(dtype)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .select(position.alias(name), *df.columns)
    )
