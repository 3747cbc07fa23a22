"""Language identification from character n-grams.

A multinomial logistic regression over hashed character n-grams, weighted by term
frequency and inverse document frequency. Document frequencies are counted over
all training texts; the weights are fitted with follow-the-regularised-leader and
elastic-net penalties on a bounded sample; a temperature, set on part of the
sample, makes the scores match how often they are right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.llm.ftrl import FtrlProximal
from demandgrid.llm.text import mix
from demandgrid.session import ship_package

FEATURES = 1 << 15
#: The language of a text without letters.
UNDETERMINED = "und"
_LONGEST = 3


def gram_counts(text: str | None) -> np.ndarray:
    """How often each hashed n-gram of one to three characters occurs; ASCII non-letters count as spaces."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le"), "<u4")
    points = np.where((points < 97) | ((points > 122) & (points < 128)), 32, points).astype(np.uint64)
    grams, keys = [], np.zeros(len(points), np.uint64)
    for n in range(1, min(_LONGEST, len(points)) + 1):
        keys = mix(keys[: len(points) - n + 1] + points[n - 1 :] + np.uint64(n))
        grams.append(keys)
    ids = np.concatenate(grams) % np.uint64(FEATURES) if grams else np.empty(0, np.uint64)
    return np.bincount(ids.astype(np.int64), minlength=FEATURES)


class LanguageModel:
    """A fitted model: languages, inverse document frequencies, weights and temperature."""

    def __init__(self, languages: list[str], rarity: np.ndarray, weights: np.ndarray, temperature: float):
        self.languages, self.rarity, self.weights, self.temperature = languages, rarity, weights, temperature

    def vector(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The features of a text and their values, of length one in all."""
        features = np.flatnonzero(counts)
        values = np.log1p(counts[features]) * self.rarity[features]
        return features, values / max(np.sqrt((values**2).sum()), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language of a text and its probability; ``und`` and 0 without letters."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        features, values = self.vector(gram_counts(text))
        odds = _softmax(values @ self.weights[features] / self.temperature)
        best = int(odds.argmax())
        return self.languages[best], float(odds[best])

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        rows_per_language: int = 500,
        passes: int = 4,
        rate: float = 1.0,
        l1: float = 0.002,
        l2: float = 0.001,
    ) -> LanguageModel:
        """Learn from ``docs`` (doc_id, text, lang); rows with a null text or lang are left out.

        All rows count towards document frequencies. The weights are fitted on at most
        ``rows_per_language`` rows a language, those with the smallest hash of doc_id;
        every fifth of them sets the temperature.
        """
        ship_package(docs.sparkSession)
        known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")

        def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            seen, rows = np.zeros(FEATURES, np.int64), 0
            for batch in batches:
                for text in batch["text"]:
                    seen += gram_counts(text) > 0
                rows += len(batch)
            found = np.flatnonzero(seen)
            yield pd.DataFrame({"feature": np.append(found, FEATURES), "docs": np.append(seen[found], rows)})

        counted = known.select("text").mapInPandas(frequencies, "feature int, docs long").groupBy("feature").agg(F.sum("docs"))
        seen = np.zeros(FEATURES + 1)
        for feature, rows in counted.collect():
            seen[feature] = rows
        rarity = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1

        order = F.xxhash64(F.lit(1), "doc_id")
        turn = F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id"))
        chosen = known.select("doc_id", "lang").withColumn("turn", turn).where(F.col("turn") <= rows_per_language)

        def featurize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                counts = [gram_counts(text).astype("<i4") for text in batch["text"]]
                features = [np.flatnonzero(c).astype("<i4") for c in counts]
                yield pd.DataFrame(
                    {
                        "turn": batch["turn"],
                        "lang": batch["lang"],
                        "features": [f.tobytes() for f in features],
                        "counts": [c[f].tobytes() for c, f in zip(counts, features)],
                    }
                )

        texts = known.join(F.broadcast(chosen), ["doc_id", "lang"]).select("turn", "lang", "text")
        rows = texts.mapInPandas(featurize, "turn int, lang string, features binary, counts binary").collect()
        rows.sort(key=lambda row: (row["turn"], row["lang"], bytes(row["features"])))
        languages = sorted({row["lang"] for row in rows})
        model = cls(languages, rarity, np.zeros((FEATURES, len(languages))), 1.0)
        examples = []
        for row in rows:
            counts = np.zeros(FEATURES, np.int64)
            counts[np.frombuffer(row["features"], "<i4")] = np.frombuffer(row["counts"], "<i4")
            examples.append((*model.vector(counts), languages.index(row["lang"]), row["turn"] % 5 == 0))
        learner = FtrlProximal(FEATURES, len(languages), rate, l1, l2)
        for _ in range(passes):
            for features, values, label, held_out in examples:
                if not held_out:
                    weights = learner.weights(features)
                    error = _softmax(values @ weights)
                    error[label] -= 1
                    learner.update(features, weights, values[:, None] * error)
        model.weights = learner.weights()
        model.temperature = _temperature([(v @ model.weights[f], label) for f, v, label, held_out in examples if held_out])
        return model


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max())
    return powers / powers.sum()


def _temperature(scored: list[tuple[np.ndarray, int]]) -> float:
    """The divisor of the scores that makes the held-out labels most likely."""
    candidates = np.geomspace(0.05, 20, 120)
    losses = [-sum(np.log(_softmax(s / t)[label] + 1e-12) for s, label in scored) for t in candidates]
    return float(candidates[int(np.argmin(losses))]) if scored else 1.0


def language(model: LanguageModel, text: Column) -> Column:
    """The language of a text column as a struct: ``lang`` and its ``score`` from 0 to 1.

    Null, empty and letterless texts are ``und`` with score 0.
    """

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([model.predict(t) for t in batch], columns=["lang", "score"])

    return F.pandas_udf(predict, "lang string, score double")(text)
