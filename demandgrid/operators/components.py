"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandgrid.session import ensure_checkpoint_dir


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (``a``, ``b``): ``node`` and ``root``, its smallest node.

    Alternates two steps until nothing changes: each node's larger neighbours are
    linked to its smallest neighbour, then its smaller neighbours and itself are.
    Both keep the components, and the links end as one star for each. A star has a
    link per node, so a large component never turns into links between all its nodes.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        edges = edges.checkpoint()
        state = tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == seen or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        seen = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        low = _lowest(larger.distinct())
        smaller = larger.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = smaller.unionByName(low.select("a", F.col("low").alias("b"))).distinct()
