"""Toxicity scores from a sparse linear model over hashed word n-grams and skip-grams.

The model is fitted with FTRL-proximal on a bounded sample of labelled rows, in one
task. L1 regularisation leaves few weights, which are sent to every executor;
scoring a text is then a table lookup per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgrid.llm.ftrl import FtrlProximal
from demandgrid.llm.text import NOT_WORD, chunks, mix, word_hashes
from demandgrid.session import ship_package

#: Hashed features; the last one is always on and carries the bias.
FEATURES = 1 << 20
#: Lengths in bytes at which words are cut to stems.
_STEMS = (4, 6)


def text_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of the texts in order, and the text each belongs to.

    Features are words in lower case, their stems (so that inflected forms share
    evidence), pairs of neighbours and pairs with one word between.
    """
    words, counts, *stems = word_hashes([(t or "").lower() for t in texts], NOT_WORD, _STEMS)
    owner = np.repeat(np.arange(len(texts)), counts)
    grams = [words, *(mix(stem + np.uint64(length)) for stem, length in zip(stems, _STEMS))]
    owners = [owner] * len(grams)
    for gap in (1, 2):
        together = owner[gap:] == owner[:-gap]
        pairs = mix(words[:-gap] + np.uint64(gap)) + words[gap:]
        grams.append(mix(pairs[together]))
        owners.append(owner[gap:][together])
    return (np.concatenate(grams) % np.uint64(FEATURES - 1)).astype(np.int64), np.concatenate(owners)


class ToxicityModel:
    """A fitted model: the features with a weight, their weights, and the bias."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float):
        self.features, self.weights, self.bias = features, weights, bias

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = 20_000,
        passes: int = 3,
        rate: float = 0.3,
        l1: float = 1.5,
        l2: float = 0.1,
    ) -> ToxicityModel:
        """Learn from ``labels`` (doc_id, toxic) and the texts of these documents.

        Uses at most ``sample_rows`` labelled rows, those with the smallest hash of
        doc_id. Null labels and ids are left out. Without any labelled text all
        scores are one half.
        """
        ship_package(docs.sparkSession)
        order = F.xxhash64(F.lit(1), "doc_id")
        chosen = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic", order.alias("order"))
        chosen = F.broadcast(chosen.orderBy("order", "toxic").limit(sample_rows))

        def featurize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                packed = [np.unique(text_features([t])[0]).astype("<i4").tobytes() for t in batch["text"]]
                yield pd.DataFrame({"order": batch["order"], "toxic": batch["toxic"], "features": packed})

        def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            rows = [row for batch in batches for row in zip(batch["order"], batch["toxic"], batch["features"])]
            rows.sort()
            learner = FtrlProximal(FEATURES, 1, rate, l1, l2)
            bias = np.array([FEATURES - 1])
            for _ in range(passes):
                for _, toxic, packed in rows:
                    features = np.concatenate([np.frombuffer(packed, "<i4"), bias])
                    weights = learner.weights(features)
                    score = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35)))
                    learner.update(features, weights, np.full((len(features), 1), score - (toxic > 0)))
            weights = learner.weights()[:, 0]
            kept = np.flatnonzero(weights)
            yield pd.DataFrame({"feature": kept, "weight": weights[kept]})

        texts = docs.select("doc_id", "text").join(chosen, "doc_id").select("order", "toxic", "text")
        sample = texts.mapInPandas(featurize, "order long, toxic int, features binary").repartition(1)
        learnt = dict(tuple(row) for row in sample.mapInPandas(train, "feature int, weight double").collect())
        bias = learnt.pop(FEATURES - 1, 0.0)
        return cls(np.array(list(learnt), np.int64), np.array(list(learnt.values()), np.float64), bias)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        out = []
        table = np.zeros(FEATURES)
        table[self.features] = self.weights
        for part in chunks(texts):
            features, owners = text_features(part)
            weighted = table[features] != 0
            found = np.unique(owners[weighted] * FEATURES + features[weighted])
            total = np.bincount(found // FEATURES, table[found % FEATURES], minlength=len(part)) + self.bias
            out.append(1 / (1 + np.exp(-np.clip(total, -35, 35))))
        return np.concatenate(out) if out else np.empty(0)


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The toxicity score of a text column, from 0 to 1; null counts as empty and gets the score of the bias."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.scores(batch.tolist()))

    return F.pandas_udf(score, "double")(text)
