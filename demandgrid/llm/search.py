"""Ranked lexical search of all documents for each item of a query set.

Every document is a vector of whole-number impacts, one for each query term that it
holds: how much the term's frequency counts at the document's length. An item is a
vector of term weights, and a score is their product.

The search follows LEMP. Documents are stored by the length of their vectors, in
buckets. By Cauchy-Schwarz a score never exceeds the product of both lengths, so once an
item has enough documents with a good score, whole buckets of shorter vectors can't add
to them. Within a bucket the item's heaviest coordinates are looked at first: they give
a closer bound for each document. What remains is scored exactly, in integers.

Thresholds come from the longest vectors. The least length that any item still asks for
then goes to the scan as a filter, which skips the files and row groups of shorter ones.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.llm.text import NOT_WORD, chunks, sequence_hashes
from demandgrid.session import ship_package, work_path

#: Items searched in one pass over the documents.
ITEMS_AT_ONCE = 4096
#: Documents in a bucket, and of the longest vectors those that set the first thresholds.
BUCKET = 4096
FIRST = 1 << 14
#: An item's heaviest coordinates, which bound a document's score before it is worked out.
FOCUS = 4
#: Share by which bounds worked out in floating point are raised.
SLACK = 1 + 1e-9
_NO_ID = np.iinfo(np.int64).min


def terms(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the terms of all texts in order, and each text's number of terms.

    Terms are runs of letters, digits and characters beyond ASCII; A-Z count as a-z.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join(encoded).lower() + b" ", np.uint8)
    in_term = np.ones(256, bool)
    in_term[np.frombuffer(NOT_WORD, np.uint8)] = False
    inside = in_term[data]
    edges = np.diff(inside.view(np.int8), prepend=np.int8(0))
    starts = np.flatnonzero(edges == 1)
    counts = np.diff(np.searchsorted(starts, np.cumsum([len(e) + 1 for e in encoded])), prepend=0)
    if not len(starts):
        return np.empty(0, np.uint64), counts
    sizes = np.flatnonzero(edges == -1) - starts
    return sequence_hashes(data[inside], np.cumsum(sizes) - sizes), counts


def term_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each document's ``doc_id``, number of terms ``n``, and the places in ``vocabulary`` of its terms with their frequencies.

    ``vocabulary`` holds term hashes in ascending order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            done = 0
            for part in chunks(batch.column("text").to_pylist()):
                found, counts = terms(part)
                place = np.searchsorted(known, found)
                hit = known[np.minimum(place, len(known) - 1)] == found
                owner = np.repeat(np.arange(len(part)), counts)
                held, tf = np.unique(owner[hit] * len(known) + place[hit], return_counts=True)
                offsets = pa.array(np.searchsorted(held, np.arange(len(part) + 1) * len(known)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(v, pa.int32())) for v in (held % len(known), tf)]
                ids = batch.column("doc_id").slice(done, len(part)).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([ids, pa.array(counts, pa.int64()), *lists], names=["doc_id", "n", "terms", "tf"])
                done += len(part)

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n long, terms array<int>, tf array<int>")


def impact_vectors(frequencies: DataFrame, documents: int, all_terms: int) -> DataFrame:
    """Vectors of whole-number impacts with their ``length``, for documents that hold a query term."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tf")
            tf, sizes = lists.flatten().to_numpy().astype(np.int64), np.diff(lists.offsets.to_numpy())
            norm = 100 - 75 + 75 * batch.column("n").to_numpy() * documents // all_terms
            impacts = 1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(norm, sizes))
            squares = np.append(0.0, np.cumsum(impacts.astype(float) ** 2))
            stops = np.cumsum(sizes)
            lengths = np.sqrt(np.maximum(squares[stops] - squares[stops - sizes], 0))
            offsets = pa.array(np.append(0, stops), pa.int32())
            vectors = pa.ListArray.from_arrays(offsets, pa.array(impacts, pa.int32()))
            columns = [batch.column("doc_id"), pa.array(lengths), batch.column("terms"), vectors]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "length", "terms", "impacts"])

    held = frequencies.where(F.size("terms") > 0)
    return held.mapInArrow(weigh, "doc_id long, length double, terms array<int>, impacts array<int>")


class Best:
    """The best documents found so far for one item, and the score that others must reach."""

    def __init__(self, k: int, least: int):
        self.k, self.least = k, least
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= max(self.least, 1)
        if not good.any():
            return
        ids, scores = np.append(self.ids, ids[good]), np.append(self.scores, scores[good])
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.k:
            self.least = max(self.least, int(self.scores[-1]))


class Bucket:
    """Some documents' vectors, by term and by document; longest first."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        self.ids, self.lengths = ids, lengths
        rows = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
        order = np.argsort(terms, kind="stable")
        self.rows, self.impacts = rows[order], impacts[order].astype(np.int64)
        self.known, self.starts = np.unique(terms[order], return_index=True)
        self.stops = np.append(self.starts[1:], len(order))

    def search(self, places: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Add this bucket's documents to the ``best`` of an item whose terms weigh most first."""
        size = math.sqrt(float((weights.astype(float) ** 2).sum()))
        # By Cauchy-Schwarz only the first documents, with vectors this long, can reach the least score.
        reach = int(np.searchsorted(-self.lengths, -best.least / size / SLACK, side="right"))
        if not reach:
            return
        at = np.searchsorted(self.known, places)
        held = at < len(self.known)
        held[held] = self.known[at[held]] == places[held]
        scores, left = np.zeros(reach, np.int64), self.lengths[:reach] ** 2
        rest = size**2
        alive = None
        for turn, (place, weight, here) in enumerate(zip(at.tolist(), weights.tolist(), held.tolist())):
            if turn == FOCUS and best.least:
                bound = scores + np.sqrt(max(rest, 0.0) * np.maximum(left, 0))
                alive = bound * SLACK >= best.least
                if not alive.any():
                    return
            rest -= float(weight) ** 2
            if not here:
                continue
            rows, impacts = self.rows[self.starts[place] : self.stops[place]], self.impacts[self.starts[place] : self.stops[place]]
            used = np.searchsorted(rows, reach)
            rows, impacts = rows[:used], impacts[:used]
            if turn < FOCUS:
                left[rows] -= impacts.astype(float) ** 2
            elif alive is not None:
                rows, impacts = rows[alive[rows]], impacts[alive[rows]]
            scores[rows] += weight * impacts
        if alive is not None:
            best.add(self.ids[:reach][alive], scores[alive])
        else:
            best.add(self.ids[:reach], scores)


def _search(vectors: DataFrame, items: list[tuple[np.ndarray, np.ndarray]], least: list[int], k: int) -> DataFrame:
    """Each task's best documents for every item, as ``item`` (its number), ``doc_id`` and ``score``."""
    shared = vectors.sparkSession.sparkContext.broadcast((items, least))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, least = shared.value
        found = [Best(k, score) for score in least]
        for whole in batches:
            for start in range(0, whole.num_rows, BUCKET):
                batch = whole.slice(start, BUCKET)
                lengths = batch.column("length").to_numpy()
                batch = batch.take(pa.array(np.argsort(-lengths, kind="stable")))
                lists = batch.column("terms")
                parts = [batch.column(c).flatten().to_numpy() for c in ("terms", "impacts")]
                ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
                bucket = Bucket(ids, batch.column("length").to_numpy(), np.diff(lists.offsets.to_numpy()), *parts)
                for (places, weights), best in zip(items, found):
                    if len(places):
                        bucket.search(places, weights, best)
        numbers = np.repeat(np.arange(len(found)), [len(b.ids) for b in found])
        ids = np.concatenate([b.ids for b in found])
        scores = np.concatenate([b.scores for b in found])
        columns = [pa.array(numbers, pa.int32()), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)]
        yield pa.RecordBatch.from_arrays(columns, names=["item", "doc_id", "score"])

    return vectors.mapInArrow(search, "item int, doc_id long, score long")


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _ranked(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """The ``k`` best documents for each of ``texts``, as ``item`` (its number), ``rank``, ``doc_id`` and ``score``."""
    spark = docs.sparkSession
    found, counts = terms(texts)
    if not len(found):
        return spark.createDataFrame([], "item int, rank int, doc_id long, score long")
    vocabulary, places = np.unique(found, return_inverse=True)
    base = work_path(spark, "search", fresh=True)
    term_frequencies(docs, vocabulary).write.parquet(f"{base}/frequencies")
    frequencies = spark.read.parquet(f"{base}/frequencies")
    documents, all_terms = frequencies.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), np.int64)
    for row in frequencies.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        held[row["term"]] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)

    items = []
    for own in np.split(places, np.cumsum(counts)[:-1]):
        repeats = Counter(own.tolist())
        heaviest = sorted((int(-weight[p]) * n, p) for p, n in repeats.items() if weight[p])
        items.append((np.array([p for _, p in heaviest], np.int64), np.array([-w for w, _ in heaviest], np.int64)))

    vectors = impact_vectors(frequencies, documents, max(all_terms, 1))
    vectors.repartitionByRange(F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length")).write.parquet(f"{base}/vectors")
    vectors = spark.read.parquet(f"{base}/vectors")
    share = max(0.0, 1 - FIRST / max(documents, 1))
    longest = vectors.agg(F.percentile_approx("length", share)).first()[0] or 0.0
    least = [0] * len(items)
    for row in _top(_search(vectors.where(F.col("length") >= longest), items, least, k), k).where(F.col("rank") == k).collect():
        least[row["item"]] = row["score"]
    needed = min((score / math.sqrt(float((w.astype(float) ** 2).sum())) for score, (_, w) in zip(least, items) if len(w)), default=0.0)
    return _top(_search(vectors.where(F.col("length") >= needed / SLACK), items, least, k), k)


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) that score highest for each of ``items`` (item_id, text).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores go by
    ascending doc_id, null first, and documents that share no term with an item are not
    listed. Null and empty texts have no terms. Repeated documents are ranked each, and
    repeated items are searched each. Items pass through the driver in blocks of
    ``ITEMS_AT_ONCE``; the documents don't.
    """
    spark = docs.sparkSession
    ship_package(spark)
    result, block = None, []

    def searched(block: list) -> DataFrame:
        names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(block)], "item int, item_id " + items.schema["item_id"].dataType.simpleString())
        found = _ranked(docs, [row["text"] for row in block], k)
        part = found.join(names, "item").select("item_id", "rank", "doc_id", "score")
        return part if result is None else result.unionByName(part)

    for row in items.select("item_id", "text").toLocalIterator():
        block.append(row)
        if len(block) == ITEMS_AT_ONCE:
            result, block = searched(block), []
    return searched(block) if block or result is None else result
