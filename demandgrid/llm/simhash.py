"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a bit distance are found by multi-index hashing. A
fingerprint is cut into segments; two that differ in few bits over all agree in
one segment up to a small share of these bits. So each segment is looked up
together with its small Hamming ball in a table of all fingerprints' segments,
and the matches' full distance is verified. Only distinct fingerprints are
compared, so a group of copies counts once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgrid.operators.components import components
from demandgrid.session import ensure_checkpoint_dir, ship_package


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    Words are separated by ASCII white space; A-Z count as a-z. A text with fewer
    words than a shingle is one shingle, a text without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends)], ">u8")
    set_bits = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8)).reshape(-1, 64)
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash fingerprint of a text column, as a long."""

    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return F.pandas_udf(fingerprints, "long")(text)


def near_fingerprints(prints: DataFrame, max_distance: int = 3, segments: int = 2) -> DataFrame:
    """All pairs ``a``, ``b`` of the distinct longs in ``prints.fingerprint`` that differ in at most ``max_distance`` bits.

    Of two segments that differ, the one with a zero in the highest differing bit
    does the lookup, so a match is found from one side only.
    """
    width = 64 // segments
    ball = [sum(1 << bit for bit in bits) for n in range(max_distance // segments + 1) for bits in combinations(range(width), n)]
    flips = F.array(*[F.struct(F.lit(mask).alias("mask"), F.lit(1 << mask.bit_length() >> 1).alias("top")) for mask in ball])
    fingerprint = F.col("fingerprint")
    cut = [F.shiftrightunsigned(fingerprint, width * i).bitwiseAND(F.lit((1 << width) - 1)) for i in range(segments)]
    parts = prints.select(fingerprint, F.posexplode(F.array(*cut)).alias("segment", "value"))
    lookups = parts.select(
        F.col("fingerprint").alias("a"),
        "segment",
        F.explode(
            F.transform(
                F.filter(flips, lambda f: F.col("value").bitwiseAND(f["top"]) == 0), lambda f: F.col("value").bitwiseXOR(f["mask"])
            )
        ).alias("value"),
    )
    table = parts.select(F.col("fingerprint").alias("b"), "segment", "value")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return lookups.join(table, ["segment", "value"]).where(close & (F.col("a") != F.col("b"))).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The columns of ``docs`` but ``text``, with each row's ``fingerprint``, ``component_id`` and ``root``.

    ``root`` is the smallest fingerprint of the component.
    ``component_id`` is the smallest doc_id among all rows that links of at most
    ``max_distance`` bits lead to. Null texts count as empty, and rows without words
    are near duplicates of each other; rows with a null doc_id take part, but name no
    component unless all its rows have none; repeated rows share a component.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    others = [c for c in docs.columns if c != "text"]
    printed = docs.select(*others, fingerprint(docs["text"], shingle_words).alias("fingerprint")).checkpoint()
    classes = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = components(near_fingerprints(classes.select("fingerprint"), max_distance))
    rooted = classes.join(roots, classes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return printed.join(named.select("fingerprint", "component_id", "root"), "fingerprint").select(
        *others, "fingerprint", "component_id", "root"
    )


def one_per_component(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id.

    If several rows share that id, one of them stays, chosen by a hash of its text.
    Rows with a null doc_id stay only where their whole group has none.
    """
    place = F.xxhash64(F.col("doc_id").isNull(), F.col("text"))
    keyed = docs.select("doc_id", "text", place.alias("place"))
    grouped = near_duplicates(keyed, shingle_words, max_distance)
    smallest = grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = smallest.groupBy("root").agg(F.min("doc_id").alias("doc_id"), F.min("place").alias("place")).select("doc_id", "place").distinct()
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col("doc_id").alias("_id"), place.alias("_place"))
    same = F.col("_place").eqNullSafe(F.col("place")) & F.col("_id").eqNullSafe(F.col("doc_id"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["_id", "_place"]).select("row.*")
