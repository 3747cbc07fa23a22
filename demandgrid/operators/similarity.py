"""Stores with the most similar assortments.

Assortments share so many products that no index could rule out most pairs of
stores. Stores are few beside their sales, though, so each block of stores is
compared with every other block, one pair of blocks per task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.model import SALES


def current_assortments(sales: DataFrame, days: int = 28) -> DataFrame:
    """The products each store sold in the ``days`` up to the last sale of the table, as ``Loc, products``."""
    last = sales.agg(F.max(SALES.day)).first()[0]
    recent = sales.where((F.col(SALES.day) > F.date_sub(F.lit(last).cast("date"), days)) & F.col(SALES.product).isNotNull())
    return recent.groupBy(SALES.store).agg(F.collect_set(SALES.product).alias("products"))


def shared_products(left: pd.Series, right: pd.Series, at_once: int = 4096) -> np.ndarray:
    """How many products each set of ``left`` shares with each of ``right``; a bounded number of products is held at once."""
    sides = [(np.repeat(np.arange(len(side)), side.map(len)), np.concatenate(side.to_numpy())) for side in (left, right)]
    common = np.intersect1d(sides[0][1], sides[1][1])
    shared = np.zeros((len(left), len(right)))
    for start in range(0, len(common), at_once):
        part = common[start : start + at_once]
        tables = []
        for side, (owner, product) in zip((left, right), sides):
            place = np.minimum(np.searchsorted(part, product), len(part) - 1)
            held = part[place] == product
            table = np.zeros((len(side), len(part)), np.float32)
            table[owner[held], place[held]] = 1
            tables.append(table)
        shared += tables[0] @ tables[1].T
    return shared


def most_similar(assortments: DataFrame, k: int = 5, block_stores: int = 500) -> DataFrame:
    """For each store the ``k`` others whose ``products`` have the largest share in common, as ``Loc, rank, similar_loc, similarity``.

    Similarity is the number of products in both sets over that in either; stores without
    a common product don't appear. Ties go to the smaller store code.
    """
    blocks = max(1, -(-assortments.count() // block_stores))
    block = F.pmod(F.xxhash64(SALES.store), F.lit(blocks))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    dealt = assortments.select(F.col(SALES.store).alias("loc"), "products", block.alias("block")).withColumn("other", other)
    pair = F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")

    def compare(key: tuple[int, int], stores: pd.DataFrame) -> pd.DataFrame:
        sides = [stores[stores["block"] == block] for block in key]
        found = [pd.DataFrame({"loc": [], "similar_loc": [], "similarity": []})]
        if len(sides[0]) and len(sides[1]):
            shared = shared_products(sides[0]["products"], sides[1]["products"])
            sizes = [side["products"].map(len).to_numpy() for side in sides]
            similarity = shared / (sizes[0][:, None] + sizes[1] - shared)
            views = [(*sides, similarity)]
            if key[0] != key[1]:
                views.append((*sides[::-1], similarity.T))
            for these, those, scores in views:
                codes = those["loc"].to_numpy()
                for loc, row in zip(these["loc"], scores):
                    row = np.where(codes == loc, 0, row)
                    best = np.lexsort((codes, -row))[:k]
                    best = best[row[best] > 0]
                    found.append(pd.DataFrame({"loc": loc, "similar_loc": codes[best], "similarity": row[best]}))
        return pd.concat(found[1:] or found)

    near = dealt.groupBy(*pair).applyInPandas(compare, "loc long, similar_loc long, similarity double")
    rank = F.row_number().over(Window.partitionBy("loc").orderBy(F.desc("similarity"), "similar_loc"))
    ranked = near.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select(F.col("loc").alias(SALES.store), "rank", "similar_loc", "similarity")
