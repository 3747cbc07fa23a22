"""Exact duplicates in a folder of documents that keeps growing.

The folder is read as a stream. For each digest of a text, the stream's state holds the
largest doc_id with it, where that document's content lies (file and row), and how many
documents have it. The state lives on disk (RocksDB), is saved with the checkpoint, and
never expires, so a copy is recognised however much later it arrives. Rows are
combined on the tasks that read them before they meet the state, so a text with a third of all
documents is no more work for its state than any other.

A digest alone does not prove that two texts are equal. The documents that share one are
compared with the content at the kept locator, byte for byte; texts that differ
in spite of equal digests form groups of their own.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.session import ensure_checkpoint_dir

STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}


def text_digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes, in lower-case hex."""
    return F.sha2(text.cast("binary"), 256)


def _located(documents: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Documents with their digest and an ``entry`` that sorts by doc_id and says where the content lies."""
    text = F.coalesce("text", F.lit(""))
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    return documents.select(text.alias("text"), digest(text).alias("digest"), F.struct("doc_id", *place).alias("entry"))


def track_copies(
    spark: SparkSession, source: str, out: str, digest: Callable[[Column], Column] = text_digest, files_per_batch: int | None = None
) -> None:
    """Take in the documents that landed in ``source`` since the last call; stops when all are read.

    ``source`` is a Parquet file or folder with ``doc_id`` and ``text``. ``out`` keeps the state's
    checkpoint and a table of the groups that each batch changed. A run that broke off goes on
    where it stopped: a batch that is done again replaces its own part of the table. The state keeps
    the number of partitions that ``spark.sql.shuffle.partitions`` gives at the first call.
    """
    session = spark.newSession()
    partitions = "spark.sql.shuffle.partitions"
    for name, value in {**STATE, partitions: spark.conf.get(partitions)}.items():
        session.conf.set(name, value)
    reader = session.readStream.schema(spark.read.parquet(source).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder, name = os.path.split(source.rstrip("/"))
    # A stream lists folders; the glob of a single name reads a file as well.
    landed = reader.parquet(f"{folder}/{{{name}}}")
    groups = _located(landed, digest).groupBy("digest").agg(F.max("entry").alias("kept"), F.count(F.lit(1)).alias("size"))

    def save(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(os.path.join(out, "groups", f"batch={batch}"))

    query = groups.writeStream.outputMode("update").option("checkpointLocation", os.path.join(out, "checkpoint"))
    query.foreachBatch(save).trigger(availableNow=True).queryName("exact_copies").start().awaitTermination()


def exact_copies(spark: SparkSession, source: str, out: str, digest: Callable[[Column], Column] = text_digest) -> DataFrame:
    """Each document of ``source`` with its group of equal texts, from the state that ``track_copies`` keeps in ``out``.

    Returns ``doc_id``, ``keep_id`` (the group's largest doc_id), ``group_size``, ``kept`` (whether this
    row stays) and ``digest``. Null texts count as empty, and empty texts are equal. Of repeated rows
    with the same doc_id one stays. A null doc_id is smaller than any other. Further columns are ignored. An empty
    table gives an empty result. Documents that landed after the last ``track_copies`` have no group yet. Files must
    stay as they landed, since the state points into them.
    """
    ensure_checkpoint_dir(spark)
    logged = spark.read.schema("digest string, kept struct<doc_id: long, file: string, row: long>, size long, batch int")
    groups = logged.parquet(os.path.join(out, "groups")).groupBy("digest").agg(F.max_by(F.struct("kept", "size"), "batch").alias("g"))
    groups = groups.select(F.col("digest").alias("_digest"), "g.*")
    documents = _located(spark.read.parquet(source), digest)

    known = documents.select("digest", "entry").join(groups, F.col("digest") == F.col("_digest"), "left")
    known = known.select("digest", "entry", F.coalesce("kept", "entry").alias("kept"), F.coalesce("size", F.lit(1)).alias("size")).checkpoint()

    # Only texts of groups meet; each is fetched by its locator, which deals them out evenly.
    copies = known.where("size > 1").select(F.col("digest").alias("_digest"), F.col("entry").alias("_entry"), (F.col("entry") == F.col("kept")).alias("_kept"))
    here = (F.col("entry.file") == F.col("_entry.file")) & (F.col("entry.row") == F.col("_entry.row"))
    texts = documents.select("entry", "text").join(copies, here).select("_digest", "_entry", "_kept", "text")
    content = texts.where("_kept").select(F.col("_digest").alias("digest"), F.col("text").alias("content"))
    met = texts.where("not _kept").join(content, F.col("_digest") == F.col("digest"))
    others = met.where("text != content").select("_digest", "_entry", "text").checkpoint()

    own = others.groupBy("_digest", "text").agg(F.max("_entry").alias("kept"), F.count(F.lit(1)).alias("size"))
    less = own.groupBy("_digest").agg(F.sum("size").alias("_less"))
    alike = known.join(others, F.col("entry") == F.col("_entry"), "left_anti").join(less, F.col("digest") == F.col("_digest"), "left")
    alike = alike.select("digest", "entry", "kept", (F.col("size") - F.coalesce("_less", F.lit(0))).alias("size"))
    apart = others.join(own, ["_digest", "text"]).select(F.col("_digest").alias("digest"), F.col("_entry").alias("entry"), "kept", "size")
    every = alike.unionByName(apart)
    return every.select(
        F.col("entry.doc_id").alias("doc_id"),
        F.col("kept.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        F.col("entry").eqNullSafe(F.col("kept")).alias("kept"),
        "digest",
    )
