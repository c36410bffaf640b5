"""Text quality by a naive Bayes support vector machine.

A text is described by which n-grams it has: its words, and runs of one to
five word shapes (letter case, trailing marks, repetition).  Each indicator is
scaled by the log ratio of its smoothed counts in good and bad training texts,
and a linear hinge-loss model is fitted on top by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.common import held_out, table
from vitrina.llm.linear import class_share, fit_hinge, fit_logistic, labelled_sample, sigmoid

# Training texts of each label; the only part of the corpus the model is fitted on.
SAMPLE_PER_CLASS = 3000
KEEP_SCORE = 0.7
_BITS = 18
_SHAPES = 5
_CACHE_WORDS = 300_000


class _WordCodes(dict):
    """Word to (hash of the lower-cased word) * 256 + shape, worked out once."""

    def __missing__(self, word: str) -> int:
        if len(self) >= _CACHE_WORDS:
            self.clear()
        case = 0 if word.islower() else 2 if word.isupper() and len(word) > 1 else 1 if word.istitle() else 3
        last = word[-1]
        mark = 0 if last.isalnum() else 1 + ord(last) % 29
        doubled = len(word) > 1 and not last.isalnum() and word[-2] == last
        code = crc32(word.lower().encode()) << 8 | case * 64 + mark * 2 + doubled
        self[word] = code
        return code


_codes = _WordCodes()


def text_features(text: str | None) -> np.ndarray:
    """Sorted positions of the n-grams that the whole text has."""
    words = (text or "").split()
    if not words:
        return np.empty(0, np.int64)
    codes = np.fromiter(map(_codes.__getitem__, words), np.int64, len(words))
    word, shape = codes >> 8, (codes & 255) * 2
    shape[1:] += word[1:] == word[:-1]
    found, run = [word.astype(np.uint64) * np.uint64(2)], np.zeros(len(words), np.uint64)
    for n in range(min(_SHAPES, len(words))):
        run = run[: len(words) - n] * np.uint64(1021) + shape[n:].astype(np.uint64) + np.uint64(1)
        found.append(run * np.uint64(2) + np.uint64(1))
    mixed = np.concatenate(found) * np.uint64(0x9E3779B97F4A7C15)
    return np.unique((mixed >> np.uint64(64 - _BITS)).astype(np.int64))


@dataclass
class QualityModel:
    ratio: np.ndarray
    weights: np.ndarray
    slope: float
    shift: float

    def margin(self, features: np.ndarray) -> float:
        scale = self.ratio[features]
        return float(self.weights[features] @ scale / (np.sqrt(scale @ scale) + 1e-9) + self.weights[-1])

    def scores(self, texts: pd.Series) -> np.ndarray:
        return sigmoid(self.slope * np.array([self.margin(text_features(t)) for t in texts], float) + self.shift)


def fit_quality(rows: list[np.ndarray], y: np.ndarray, positive_share: float) -> QualityModel:
    """Fit on the features of labelled texts; a fifth of them calibrates the scores."""
    dims = 1 << _BITS
    part = np.arange(len(y)) % 5 == 0

    def weigh(use: np.ndarray) -> QualityModel:
        counts = np.ones((2, dims))
        for i in np.flatnonzero(use):
            counts[y[i], rows[i]] += 1
        ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
        scaled = [ratio[r] / (np.sqrt(ratio[r] @ ratio[r]) + 1e-9) for r in rows]
        kept = np.flatnonzero(use)
        w = fit_hinge([rows[i] for i in kept], [scaled[i] for i in kept], y[kept], dims, cost=4.0)
        return QualityModel(ratio, w, 1.0, 0.0)

    trial = weigh(~part)
    margins = np.array([trial.margin(r) for r in rows])
    slopes, shift = fit_logistic(margins[part, None], y[part], positive_share)
    return QualityModel(trial.ratio, trial.weights, float(slopes[0]), shift)


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Model from `labels(doc_id, quality)`, over at most `per_class` texts a label.

    With labels of one kind only, every text scores that label's share, and
    without any label every text scores 1.
    """
    sample = labelled_sample(docs, labels, "quality", per_class)

    def describe(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"y": part["y"], "features": [text_features(t) for t in part["text"]]})

    found = sample.mapInPandas(describe, "y int, features array<long>").toPandas()
    share = class_share(labels, "quality")
    y = found["y"].to_numpy(int)
    if len(set(y)) < 2:
        odds = 30.0 if share is None else float(np.clip(np.log((share + 1e-9) / (1 - share + 1e-9)), -30, 30))
        return QualityModel(np.zeros(1 << _BITS), np.zeros((1 << _BITS) + 1), 1.0, odds)
    rows = [np.asarray(f, np.int64) for f in found["features"]]
    order = sorted(range(len(y)), key=lambda i: (crc32(rows[i].tobytes()), y[i]))
    return fit_quality([rows[i] for i in order], y[order], share)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """`docs` as `row`, with `score` from 0 to 1 for every whole text.

    Null and empty texts are scored like any other: they have no n-grams.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts))

    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), score(docs["text"]).alias("score"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = KEEP_SCORE) -> DataFrame:
    """The rows of `docs` that the classifier does not reject."""
    return score_quality(docs, train_quality(docs, labels)).filter(F.col("score") >= least).select("row.*")


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    scored = score_quality(docs, train_quality(docs, table(spark, base, "labels")))
    return scored.select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )
