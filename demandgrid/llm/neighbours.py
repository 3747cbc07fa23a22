"""Approximate nearest neighbours by cosine from balanced posting lists.

Centroids come from a bounded sample that is split until no cluster is large, so
lists are about equally long. Every vector stands in the list of its nearest
centroid, and in those of others that are nearly as near and lie in another
direction. A query finds its nearest centroids by a walk through a graph of
centroids, which every executor holds, and reads the lists whose distance is
within a ratio of the nearest. That ratio is measured: a few queries are compared
with all vectors, and it is set to what finds enough of their true neighbours. So
vectors that form clusters cost little, and vectors without any still get their
neighbours. Within its lists, scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.session import ensure_checkpoint_dir, ship_package

_LINKS = 16
_ENTRIES = 1024


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def _table(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def balanced_centroids(sample: np.ndarray, most: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Centroids and sizes of clusters of at most ``most`` unit vectors, found by splitting large clusters with k-means.

    A cluster is larger only if its vectors all have the same direction.
    """
    done, waiting = [], [sample]
    while waiting:
        points = waiting.pop()
        k = min(16, -(-len(points) // most) * 2)
        if len(points) <= most:
            done.append(points)
            continue
        centres = points[rng.choice(len(points), k, replace=False)]
        for _ in range(8):
            nearest = (points @ centres.T).argmax(axis=1)
            centres = _unit(np.stack([points[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c] for c in range(k)]))
        nearest = (points @ centres.T).argmax(axis=1)
        parts = [points[nearest == c] for c in range(k) if (nearest == c).any()]
        if len(parts) == 1:
            done.append(points)
        else:
            waiting += parts
    return _unit(np.stack([points.mean(axis=0) for points in done])), np.array([len(points) for points in done])


class CentroidGraph:
    """Unit centroids, each linked to its nearest others and to a few far ones."""

    def __init__(self, centroids: np.ndarray, rng: np.random.Generator):
        self.centroids = centroids
        n = len(centroids)
        near = np.empty((n, min(_LINKS, n)), np.int64)
        for k in range(0, n, 1024):
            scores = centroids[k : k + 1024] @ centroids.T
            near[k : k + 1024] = np.argpartition(-scores, near.shape[1] - 1, axis=1)[:, : near.shape[1]]
        self.links = np.concatenate([near, rng.integers(0, n, (n, 4))], axis=1)
        self.entries = rng.choice(n, min(n, _ENTRIES), replace=False)

    def nearest(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids that a best-first walk finds for each unit vector, with their distances.

        The walk keeps a bounded list of the best centroids met, follows the links of the
        best few that it has not followed yet, and ends when all on the list are followed.
        Its time grows with the square of ``width``, so a wide search compares all centroids instead.
        """
        width = min(width, len(self.centroids))
        if width * width > len(self.centroids):
            scores = vectors @ self.centroids.T
            found = np.argsort(-scores, axis=1, kind="stable")[:, :width]
            return found, np.sqrt(np.maximum(0, 2 - 2 * np.take_along_axis(scores, found, axis=1)))
        room = max(width, 2 * _LINKS)
        rows = np.arange(len(vectors))[:, None]
        seen = np.zeros((len(vectors), len(self.centroids)), bool)
        seen[:, self.entries] = True
        found = np.tile(self.entries, (len(vectors), 1))
        scores = vectors @ self.centroids[self.entries].T
        followed = np.zeros(found.shape, bool)
        while not seen.all():
            if found.shape[1] > room:
                best = np.argpartition(-scores, room - 1, axis=1)[:, :room]
                found, scores, followed = found[rows, best], scores[rows, best], followed[rows, best]
            waiting = np.where(followed, -np.inf, scores)
            if waiting.max() == -np.inf:
                break
            pick = np.argpartition(-waiting, min(3, waiting.shape[1] - 1), axis=1)[:, :4]
            followed[rows, pick] = True
            new = np.sort(self.links[found[rows, pick]].reshape(len(vectors), -1), axis=1)
            fresh = ~seen[rows, new]
            fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
            seen[rows, new] = True
            row, column = np.nonzero(fresh)
            new_scores = np.full(new.shape, -np.inf)
            new_scores[row, column] = np.einsum("nd,nd->n", vectors[row], self.centroids[new[row, column]])
            found, scores = np.hstack([found, new]), np.hstack([scores, new_scores])
            followed = np.hstack([followed, ~fresh])
        order = np.argsort(-scores, axis=1, kind="stable")[:, :width]
        return found[rows, order], np.sqrt(np.maximum(0, 2 - 2 * scores[rows, order]))

    def lists_of(self, vectors: np.ndarray, copies: int, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows of unit ``vectors`` and the lists that hold them: the nearest one, and near ones in other directions.

        A further list is left out if a chosen centroid is nearer to its centroid than the
        vector is: a query from that side reads the chosen list too.
        """
        found, distance = self.nearest(vectors, copies)
        chosen = distance <= ratio * distance[:, :1] + 1e-12
        places = self.centroids[found]
        between = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("nid,njd->nij", places, places)))
        for j in range(1, found.shape[1]):
            chosen[:, j] &= ~(chosen[:, :j] & (between[:, :j, j] < distance[:, j : j + 1])).any(axis=1)
        row, column = np.nonzero(chosen)
        return row, found[row, column]

    def lists_for(self, vectors: np.ndarray, width: int, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows of unit ``vectors`` and the lists to read for them, those within ``ratio`` of the nearest distance."""
        found, distance = self.nearest(vectors, width)
        row, column = np.nonzero(distance <= ratio * distance[:, :1] + 1e-12)
        return row, found[row, column]


def best_matches(ids: np.ndarray, table: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` rows of ``table`` with the largest cosine to each query, its own id excepted; ties go to the smaller id.

    One matrix product finds the candidates. Their scores are then summed one by one, so
    that a pair has the same score whatever else is in the table.
    """
    found = []
    norms, query_norms = (np.sqrt((x * x).sum(axis=1)) for x in (table, queries))
    directions, by_id = (table / norms[:, None]).T, np.argsort(ids, kind="stable")
    first, last = (np.searchsorted(ids, query_ids, side, sorter=by_id) for side in ("left", "right"))
    least = min(k, len(table))
    step = max(1, 4_000_000 // max(1, len(table)))
    for start in range(0, len(queries), step):
        part = slice(start, start + step)
        about = (queries[part] / query_norms[part, None]) @ directions
        for own in np.flatnonzero(last[part] > first[part]):
            about[own, by_id[first[start + own] : last[start + own]]] = -np.inf
        bar = np.partition(about, len(table) - least, axis=1)[:, len(table) - least]
        row, column = np.nonzero(about >= bar[:, None] - 1e-9)
        others = about[row, column] > -np.inf
        row, column = row[others] + start, column[others]
        score = (table[column] * queries[row]).sum(axis=1) / (norms[column] * query_norms[row])
        order = np.lexsort((ids[column], -score, row))
        row, column, score = row[order], column[order], score[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append(pd.DataFrame({"query_id": query_ids[row[kept]], "vec_id": ids[column[kept]], "score": score[kept]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    list_rows: int = 200,
    sample_rows: int = 100_000,
    copies: int = 2,
    copy_ratio: float = 1.1,
    recall: float = 0.96,
    trial_queries: int = 64,
    seed: int = 1,
) -> DataFrame:
    """The ``k`` nearest of ``vectors`` (vec_id, embedding) to each of ``queries`` (same columns), its own id excepted.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine in double
    precision; ties go to the smaller id. Vectors that are null, zero or not finite take
    no part, nor do those without an id or whose length isn't the most frequent one.
    Repeated rows count once. Of equal vectors only the ``k + 1`` smallest ids can be among
    the nearest, so only these are indexed.

    Centroids are fitted on at most ``sample_rows`` vectors, and on no more than 16 million
    components. Lists hold about ``list_rows`` vectors until the sample allows no more
    centroids, and grow from there. ``trial_queries`` queries set how many lists are read,
    so that a share ``recall`` of their true neighbours is found.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    result = "query_id long, rank int, vec_id long, score double"
    named = usable(F.col("embedding")) & F.col("vec_id").isNotNull()
    whole = vectors.select("vec_id", "embedding").where(named)
    size = whole.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return spark.createDataFrame([], result)
    fits = F.size("embedding") == size["size"]
    same = Window.partitionBy("embedding").orderBy("vec_id")
    indexed = whole.where(fits).distinct().withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy").checkpoint()
    asked = queries.select("vec_id", "embedding").where(named & fits).distinct()
    by_hash = F.xxhash64(F.lit(seed), "vec_id"), "vec_id"
    trial = asked.dropDuplicates(["vec_id"]).orderBy(*by_hash).limit(trial_queries).toPandas()
    if trial.empty:
        return spark.createDataFrame([], result)
    trial_ids, trial_table = trial["vec_id"].to_numpy(), _table(trial["embedding"])
    rows = indexed.count()
    sampled = min(rows, sample_rows, 16_000_000 // size["size"] + 1)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [(batch["vec_id"].to_numpy(), _unit(_table(batch["embedding"]))) for batch in batches if len(batch)]
        if parts:
            ids, points = (np.concatenate(part) for part in zip(*parts))
            points = points[np.lexsort((points[:, 0], ids))]
            centroids, sizes = balanced_centroids(points, max(8, round(list_rows * sampled / rows)), np.random.default_rng(seed))
            yield pd.DataFrame({"centroid": list(centroids), "size": sizes})

    sample = indexed.orderBy(*by_hash).limit(sampled).coalesce(1)
    fitted = sample.mapInPandas(fit, "centroid array<double>, size long").toPandas()
    graph = spark.sparkContext.broadcast(CentroidGraph(_table(fitted["centroid"]), np.random.default_rng(seed)))
    # Lists lie side by side on shelves of bounded length, neighbours together; a task works on one shelf, and a
    # long list, as of vectors that differ only in length, takes up several.
    ends = np.cumsum(fitted["size"].to_numpy() * (rows * copies / sampled))
    shelf_rows = max(1000, 4_000_000 // size["size"])
    last = (ends / shelf_rows).astype(np.int64)
    first = np.concatenate([[0], last[:-1]])
    apart = np.sqrt(np.maximum(0, 2 - 2 * _unit(trial_table) @ graph.value.centroids.T))
    apart /= np.maximum(apart.min(axis=1, keepdims=True), 1e-12)

    def ratios(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The trial queries' best matches in each batch, with the ratio at which one of a match's lists is read."""
        for batch in batches:
            ids, table = batch["vec_id"].to_numpy(), _table(batch["embedding"])
            matches = best_matches(ids, table, trial_ids, trial_table, k)
            order = np.argsort(ids, kind="stable")
            matched = table[order[np.searchsorted(ids, matches["vec_id"], sorter=order)]]
            row, found = graph.value.lists_of(_unit(matched), copies, copy_ratio)
            ratio = np.full(len(matches), np.inf)
            place = {query: i for i, query in enumerate(trial_ids)}
            query = matches["query_id"].map(place).to_numpy(np.int64)
            np.minimum.at(ratio, row, apart[query[row], found])
            yield matches.assign(ratio=ratio)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    near = indexed.mapInPandas(ratios, "query_id long, vec_id long, score double, ratio double")
    needed = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("ratio").toPandas()["ratio"]
    ratio = float(np.quantile(needed, recall, method="higher")) if len(needed) else 1.0
    width = int((apart <= ratio + 1e-9).sum(axis=1).max() * 1.25) + 1

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.iloc[start : start + 512]
                row, found = graph.value.lists_of(_unit(_table(part["embedding"])), copies, copy_ratio)
                posted = part.iloc[row]
                shelf = first[found] + posted["hash"].to_numpy() % (last - first + 1)[found]
                yield posted.assign(list=found, shelf=shelf).drop(columns="hash")

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 128):
                part = batch.iloc[start : start + 128]
                row, found = graph.value.lists_for(_unit(_table(part["embedding"])), width, ratio)
                times = (last - first + 1)[found]
                shelf = np.repeat(first[found] - np.cumsum(times) + times, times) + np.arange(times.sum())
                row, found = np.repeat(row, times), np.repeat(found, times)
                order = np.lexsort((found, shelf, row))
                row, found, shelf = row[order], found[order], shelf[order]
                begins = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (np.diff(shelf) != 0)])
                yield part.iloc[row[begins]].assign(lists=np.split(found, begins[1:]), shelf=shelf[begins])

    def score(posted: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        """Each query's best matches in the lists that it reads on one shelf."""
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(posted) and len(asked):
            ids, table = posted["vec_id"].to_numpy(), _table(posted["embedding"])
            query_ids, query_table = asked["vec_id"].to_numpy(), _table(asked["embedding"])
            reader = np.repeat(np.arange(len(asked)), asked["lists"].map(len))
            readers = pd.Series(reader).groupby(np.concatenate(asked["lists"].to_numpy())).indices
            lists = posted.groupby("list").indices
            if 4 * sum(len(held) * len(readers.get(name, ())) for name, held in lists.items()) > len(posted) * len(asked):
                # Most is read anyway, and one search of the whole shelf is faster. A vector stands on it once per list.
                found.append(best_matches(ids, table, query_ids, query_table, k * copies))
                lists = {}
            for name, held in lists.items():
                if name in readers:
                    by = reader[readers[name]]
                    found.append(best_matches(ids[held], table[held], query_ids[by], query_table[by], k))
        matches = pd.concat(found[1:] or found).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return matches.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)

    kind = vectors.schema["embedding"].dataType.simpleString()
    postings = indexed.withColumn("hash", F.xxhash64("vec_id")).mapInPandas(post, f"vec_id long, embedding {kind}, list long, shelf long")
    asking = asked.repartition(spark.sparkContext.defaultParallelism, "vec_id").mapInPandas(ask, f"vec_id long, embedding {kind}, lists array<long>, shelf long")
    pairs = postings.groupBy("shelf").cogroup(asking.groupBy("shelf"))
    scored = pairs.applyInPandas(score, "query_id long, vec_id long, score double")
    unique = scored.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return unique.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
