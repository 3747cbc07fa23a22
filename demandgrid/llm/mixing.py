"""Mixing sources to target weights.

The words that a mix takes are dealt in equal blocks. Sources get whole numbers
of blocks by highest quotients (Sainte-Laguë), each source's blocks are dealt to
its shards the same way, and each shard then fills its quota: every block as
often as the quota holds all of them, and a run of consecutive blocks from a
seeded position once more. Documents stand in a shard in seeded order, so the run
is a random sample that cuts two documents at most.

Shards hold a bounded number of words, so a source that owns a third of all rows
is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Cuts a text before each word; a piece is a word and the white space after it.
BEFORE_WORD = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"
#: Tables of more rows are joined instead of sent to every executor.
BROADCAST_ROWS = 100_000


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources of ``docs``, in code point order with null last, these weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return docs.select("source").distinct().select("source", F.get(cycle, F.pmod(place, F.lit(len(weights)))).alias("weight"))


def apportion(rows: DataFrame, group: list[str], key: str, weight: str, seats: str, result: str) -> DataFrame:
    """Deal ``seats`` among the rows of each group in proportion to ``weight`` by Sainte-Laguë.

    Starts from the rounded shares, which miss the total by half the number of
    rows at most, and gives or takes the missing seats by quotient.
    """
    everyone = Window.partitionBy(*group)
    whole = F.sum(weight).over(everyone)
    share = F.when(whole > 0, F.col(weight) * F.col(seats) / whole).otherwise(0.0)
    rounded = rows.withColumn("_first", F.floor(share + 0.5)).withColumn(
        "_reach", F.when(whole > 0, F.ceil(F.count(F.lit(1)).over(everyone) * F.col(weight) / whole / 2) + 1).otherwise(1)
    )
    missing = rounded.withColumn("_missing", F.col(seats) - F.sum("_first").over(everyone))
    step = F.explode(F.sequence(F.lit(1), F.col("_reach").cast("int")))
    offers = missing.select("*", step.alias("_step")).withColumn(
        "_divisor",
        F.when(F.col("_missing") >= 0, 2 * (F.col("_first") + F.col("_step")) - 1).otherwise(
            2 * (F.col("_first") - F.col("_step")) + 1
        ),
    )
    quotient = F.when(F.col("_divisor") > 0, F.col(weight) / F.col("_divisor"))
    best_first = F.when(F.col("_missing") >= 0, -quotient).otherwise(quotient)
    turn = F.row_number().over(everyone.orderBy(best_first.asc_nulls_last(), F.col(key).asc_nulls_last(), "_step"))
    taken = offers.withColumn("_won", F.when((turn <= F.abs("_missing")) & quotient.isNotNull(), 1).otherwise(0))
    return (
        taken.groupBy(*rows.columns, "_first", "_missing")
        .agg(F.sum("_won").alias("_won"))
        .select(*rows.columns, (F.col("_first") + F.signum("_missing") * F.col("_won")).cast("long").alias(result))
    )


def source_targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Share the words of all sources by weight, none above ``max_repeats`` times its own size.

    What a source may not take goes to the others by weight. Sources are passed in
    the order in which they reach their limit; the first that stays below it sets
    the words per unit of weight for all that follow.
    """
    earlier = Window.orderBy(F.col("_limit"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy(F.lit(0))
    ordered = (
        sources.withColumn("_limit", F.col("source_size") * max_repeats / F.col("weight"))
        .withColumn("_left", F.sum("source_size").over(everyone) - F.coalesce(F.sum("source_size").over(earlier), F.lit(0)) * max_repeats)
        .withColumn("_sharing", F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
        .withColumn("_rate", F.col("_left") / F.col("_sharing"))
    )
    rate = F.min(F.when(F.col("_rate") <= F.col("_limit"), F.struct("_limit", "_rate"))).over(everyone)["_rate"]
    most = F.col("source_size").cast("double") * max_repeats
    return ordered.select(*sources.columns, F.coalesce(F.least(most, rate * F.col("weight")), most).alias("target"))


def _with(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Join ``table``, whose rows were counted, on keys that may be null."""
    small = table.count() <= BROADCAST_ROWS
    renamed = table.select(*[F.col(k).alias(f"_{k}") for k in keys], *[c for c in table.columns if c not in keys])
    same = [rows[k].eqNullSafe(renamed[f"_{k}"]) for k in keys]
    return rows.join(F.broadcast(renamed) if small else renamed, same).drop(*[f"_{k}" for k in keys])


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    max_repeats: int = 3,
    block_words: int = 32,
    shard_words: int = 1 << 19,
    seed: int = 7,
) -> DataFrame:
    """Plan a mix of ``docs`` in which sources have shares in proportion to ``weights`` (source, weight).

    The mix has as many words as ``docs``. Returns a row per document: ``row`` (all
    its columns), ``size``, ``source_size``, ``target`` (of its source), ``copies``
    (times it is taken whole), ``part_from`` and ``part_words`` (the words taken once
    more), and ``taken``, the words in total. Null and empty texts have size 0 and
    are taken 0 times; null is a source like any other; repeated rows are documents
    of their own; an empty table gives an empty plan.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = word_count(docs["text"]) if size is None else size
    identity = [docs[c] for c in ("doc_id", "text") if c in docs.columns]
    sized = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        docs["source"].alias("source"),
        size.alias("size"),
        F.xxhash64(F.lit(seed), *identity).alias("place"),
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = totals.join(weights.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    targets = source_targets(weighted.drop("_source"), max_repeats)
    everyone = Window.partitionBy(F.lit(0))
    blocks = F.round(F.sum("source_size").over(everyone) / block_words).cast("long")
    quotas = apportion(targets.withColumn("_one", F.lit(0)).withColumn("_blocks", blocks), ["_one"], "source", "target", "_blocks", "quota")
    quotas = quotas.select(
        "source", "source_size", "target", "quota", F.ceil((F.col("source_size") + 1) / shard_words).alias("shards")
    ).checkpoint()
    sharded = _with(sized, quotas, ["source"]).withColumn("shard", F.pmod("place", "shards"))
    shard_blocks = F.ceil(F.col("shard_size") / block_words)
    shards = sharded.groupBy("source", "quota", "shard").agg(F.sum("size").alias("shard_size")).withColumn("blocks", shard_blocks)
    most = F.sum("blocks").over(Window.partitionBy("source")) * max_repeats
    shards = apportion(shards.withColumn("quota", F.least("quota", most)), ["source"], "shard", "blocks", "quota", "shard_quota")
    extra = F.when(F.col("blocks") > 0, F.pmod("shard_quota", "blocks")).otherwise(0)
    shards = shards.select(
        "source",
        "shard",
        F.when(F.col("blocks") > 0, F.floor(F.col("shard_quota") / F.col("blocks"))).otherwise(0).alias("copies"),
        (F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.col("blocks") - extra + 1) * block_words).alias("run_from"),
        (extra * block_words).alias("run_words"),
    ).checkpoint()
    before = Window.partitionBy("source", "shard").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("size").over(before), F.lit(0))
    placed = _with(sharded.drop("quota", "shards"), shards, ["source", "shard"]).withColumn("start", start)
    part_from = F.greatest(F.col("run_from") - F.col("start"), F.lit(0))
    part_to = F.least(F.col("run_from") + F.col("run_words") - F.col("start"), F.col("size"))
    return placed.select(
        "row",
        "size",
        "source_size",
        "target",
        "copies",
        part_from.alias("part_from"),
        F.greatest(part_to - part_from, F.lit(0)).alias("part_words"),
    ).withColumn("taken", F.col("copies") * F.col("size") + F.col("part_words"))


def mixed_documents(plan: DataFrame) -> DataFrame:
    """The documents that a plan of ``mix_sources`` takes, as often as it takes them.

    A document of which only some words are taken once more is cut to these words.
    """
    text = F.col("row.text")
    words = F.split(F.regexp_replace(text, r"^[\x20\x09-\x0D]+", ""), BEFORE_WORD)
    cut = F.array_join(F.slice(words, F.col("part_from").cast("int") + 1, F.col("part_words").cast("int")), "")
    part = F.when(F.col("part_words") == F.col("size"), text).when(F.col("part_words") > 0, cut)
    texts = F.concat(F.array_repeat(text, F.col("copies").cast("int")), F.array_compact(F.array(part)))
    return plan.select("row", F.explode(texts).alias("text")).select(F.col("row").withField("text", F.col("text")).alias("row")).select("row.*")
