"""Ready jobs over a folder of text tables (``documents``, ``pages``, ``embeddings``, ``labels``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.llm.alignment import align_tokens
from demandgrid.llm.bpe import Tokenizer
from demandgrid.llm.exact import exact_copies, track_copies
from demandgrid.llm.extraction import main_text
from demandgrid.llm.language import LanguageModel, language
from demandgrid.llm.mixing import cycled_weights, mix_sources, word_count
from demandgrid.llm.neighbours import nearest_neighbours
from demandgrid.llm.search import ranked_documents
from demandgrid.llm.simhash import near_duplicates
from demandgrid.llm.toxicity import ToxicityModel, toxicity
from demandgrid.llm.warc import read_archives, resolve_revisits, write_archives
from demandgrid.session import ship_package, work_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    tokenizer = Tokenizer(spark)
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = docs.select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
    decoded = encoded.withColumn("decoded", tokenizer.decode(F.col("ids")))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 1, 2, 3 in turn."""
    docs = _table(spark, folder, "documents")
    slim = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text"))
    plan = mix_sources(slim, cycled_weights(docs), size=slim["size"])
    return plan.select("row.doc_id", "size", "source_size", "target", "taken")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint over three-word shingles and its group of near duplicates."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = near_duplicates(docs, shingle_words=3, max_distance=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def _remainder(divisor: int) -> Column:
    """The remainder of the CRC-32 of doc_id's digits, by which documents are held out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a third of them is held out of the model's training."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False))
    model = LanguageModel.fit(docs.where(~held_out & F.col("doc_id").isNotNull()))
    found = docs.select("doc_id", held_out.alias("held_out"), language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document; a fifth of them is held out of the model's training."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(_remainder(5) == 0, F.lit(False))
    model = ToxicityModel.fit(docs, _table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page, without menus, adverts, comments and the like."""
    ship_package(spark)
    pages = _table(spark, folder, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, repeated payloads once, and read the archives back."""
    archives = work_path(spark, "archives", fresh=True)
    write_archives(_table(spark, folder, "pages"), archives)
    return resolve_revisits(read_archives(spark, archives))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth vector."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary overlap in each document, with a digest of the aligned groups."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = align_tokens(docs, digest=True)
    measures = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return found.select("doc_id", *measures, F.col("groups").alias("groups_sha256"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with equal texts, found as a stream; the one with the largest doc_id stays."""
    source, out = f"{folder}/documents.parquet", work_path(spark, "exact_copies", fresh=True)
    track_copies(spark, source, out)
    return exact_copies(spark, source, out).withColumnRenamed("digest", "text_sha256")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return ranked_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
