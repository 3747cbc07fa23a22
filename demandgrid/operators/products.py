"""Products that are listed under several codes, found by their descriptions.

Two descriptions are alike when most of their words are the same. Such a pair shares its
rarest common words, so each description is looked up only by pairs of its rarest
words, as many as it takes to miss none (prefix filtering). Common words such as a category's name
never bring descriptions together, and equal descriptions are compared once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgrid.operators.components import components


def description_words(text: Column) -> Column:
    """The different words of a description in lower case, sorted; null without any."""
    words = F.array_sort(F.array_distinct(F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")))
    return F.when(F.size(words) > 0, words)


def alike_pairs(described: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Pairs ``a``, ``b`` of the rows of ``described`` (id, words) that share at least ``similarity`` of their words.

    ``words`` are different in every row. The share is the words in both by the words in either.
    """
    each = described.select("id", F.explode("words").alias("word"))
    rarity = each.groupBy("word").agg(F.count(F.lit(1)).alias("rows"))
    ranked = each.join(rarity, "word").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("rows", "word"))).alias("ranked"))
    sized = ranked.select("id", F.transform("ranked", lambda r: r["word"]).alias("words"), F.size("ranked").alias("n"))
    # Rows that are alike but not equal have two words in common among so many of their rarest ones.
    rarest = F.slice("words", 1, (F.col("n") - F.ceil(F.col("n") * similarity - 1e-9) + 2).cast("int"))
    keys = F.flatten(F.transform(rarest, lambda w, i: F.transform(F.slice(rarest, i + 2, F.size(rarest)), lambda v: F.struct(w.alias("first"), v.alias("second")))))
    looked_up = sized.select("id", "words", "n", F.explode(keys).alias("key"))
    left, right = (looked_up.select("key", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "words", "n")]) for side in "ab")
    near = (F.col("id_a") < F.col("id_b")) & (F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b") - 1e-9)
    both = F.array_intersect("words_a", "words_b")
    met = left.join(right, "key").where(near).withColumn("both", both)
    # A pair meets under several keys; it counts under that of its two rarest common words.
    once = met.where((F.get("both", F.lit(0)) == F.col("key.first")) & (F.get("both", F.lit(1)) == F.col("key.second")))
    share = F.size("both") / (F.col("n_a") + F.col("n_b") - F.size("both"))
    return once.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), share.alias("share")).where(F.col("share") >= similarity - 1e-9)


def linked_codes(catalog: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Links between the codes of ``catalog`` (SKU, DESCRIPCION) whose descriptions are alike: ``a``, ``b`` and ``share``.

    Codes with the same words are each linked to the smallest of them, and only that one
    to codes with other words, so a description in many codes gives no more links than codes.
    """
    listed = catalog.select("SKU", description_words(F.col("DESCRIPCION")).alias("words")).where("words IS NOT NULL").distinct()
    first = listed.groupBy("words").agg(F.min("SKU").alias("first"))
    same = listed.join(first, "words").select(F.col("first").alias("a"), F.col("SKU").alias("b"), F.lit(1.0).alias("share"))
    pairs = alike_pairs(first.select(F.struct("first", F.concat_ws(" ", "words").alias("text")).alias("id"), "words"), similarity)
    return same.unionByName(pairs.select(F.col("a.first").alias("a"), F.col("b.first").alias("b"), "share")).where("a != b")


def master_codes(catalog: DataFrame, links: DataFrame) -> DataFrame:
    """For each code the smallest that ``links`` (a, b) lead to, and how many codes that product has."""
    found = components(links.select("a", "b"))
    codes = catalog.select("SKU").distinct().join(found, F.col("SKU") == F.col("node"), "left")
    named = codes.select("SKU", F.coalesce("root", "SKU").alias("master_sku"))
    return named.join(named.groupBy("master_sku").agg(F.count(F.lit(1)).alias("codes")), "master_sku").select("SKU", "master_sku", "codes")
