"""Toxic language by a support vector machine over a subsequence string kernel.

Two words are similar if they share three-letter subsequences, gaps allowed at
a discount, so `i-d-i-o-t` or `idxiot` stays close to the plain word.  Landmark
words span the feature space (Nyström approximation).  Labels belong to whole
texts: each toxic text is stood for by its most suspicious words, chosen anew
as the model improves, against the most suspicious words of clean texts.  The
trained model folds into one weight per subsequence, so scoring reads every
word of every text once.  A text is judged by its highest word scores and its
number of distinct words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.common import held_out, table
from vitrina.llm.linear import class_share, fit_hinge, fit_logistic, labelled_sample, sigmoid

# Training texts of each label; the only part of the corpus the model is fitted on.
SAMPLE_PER_CLASS = 2000
FLAG_SCORE = 0.3
LANDMARKS = 300
# A subsequence may span this many letters; each skipped letter halves its weight.
_SPAN = 6
_GAP = 0.5
_LETTERS = 60
_CACHE_WORDS = 400_000
# Highest word scores that describe a text.
_TOP = 6


def spans(text: str | None) -> set[str]:
    """The distinct words of a text, lower-cased; letters spelt apart are joined."""
    words = (text or "").lower().split()
    found = set(words)
    single = [i for i, w in enumerate(words) if len(w) == 1] if any(len(w) == 1 for w in found) else []
    start = 0
    for k in range(1, len(single) + 1):
        if k == len(single) or single[k] != single[k - 1] + 1:
            if k - start >= 3:
                found.add("".join(words[single[start] : single[k - 1] + 1]))
            start = k
    return found


def _letter_codes() -> np.ndarray:
    """Code of each character below 0x2000: 1 for a space (a word's start), 2-27
    for a-z, up to 58 for other letters, 0 for what is skipped."""
    codes = np.zeros(0x2000, np.int32)
    codes[0xC0:] = 28 + np.arange(0xC0, 0x2000) % 31
    codes[ord("a") : ord("z") + 1] = np.arange(2, 28)
    codes[ord(" ")] = 1
    return codes


_CODES = _letter_codes()


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word number, subsequence, weight) of all words; weights have norm 1 per word."""
    points = np.frombuffer("".join(f" {w}" for w in words).encode("utf-32-le"), np.uint32)
    letters = np.where(points < 0x2000, _CODES[np.minimum(points, 0x1FFF)], np.where(points < 0x2E80, 0, 28 + points % 31)).astype(np.int32)
    owner = np.cumsum(letters == 1, dtype=np.int32) - 1
    letters, owner = letters[letters > 0], owner[letters > 0]
    numbers, keys, weights = [], [], []
    for far in range(2, _SPAN):
        same = np.flatnonzero(owner[far:] == owner[:-far]) if len(owner) > far else np.empty(0, np.int64)
        ends, of = letters[same] * _LETTERS**2 + letters[same + far], owner[same]
        for mid in range(1, far):
            keys.append(ends + letters[same + mid] * _LETTERS)
            numbers.append(of)
            weights.append(np.full(len(same), _GAP ** (far - 2)))
    number, key, weight = np.concatenate(numbers), np.concatenate(keys), np.concatenate(weights)
    norm = np.sqrt(np.bincount(number, weight**2, len(words))) + 1e-9
    return number, key, weight / norm[number]


def summary(scores: np.ndarray) -> np.ndarray:
    """A text's highest word scores, their running means and its size."""
    top = np.zeros(_TOP)
    best = np.partition(scores, -_TOP)[-_TOP:] if len(scores) > _TOP else scores
    top[: len(best)] = np.sort(best)[::-1]
    return np.concatenate((top, [top[:3].mean(), top.mean(), np.log1p(len(scores))]))


@dataclass
class ToxicityModel:
    weights: np.ndarray
    slopes: np.ndarray
    shift: float

    def word_scores(self, words: list[str]) -> np.ndarray:
        number, key, weight = subsequences(words)
        return np.bincount(number, weight * self.weights[key], len(words))

    def scores(self, texts: pd.Series, known: dict[str, float]) -> np.ndarray:
        """Probability per text; `known` keeps word scores between calls."""
        found = [spans(t) for t in texts]
        fresh = list(set().union(*found).difference(known)) if found else []
        if len(known) + len(fresh) > _CACHE_WORDS:
            fresh = list(set(fresh).union(*found))
            known.clear()
        for at in range(0, len(fresh), 20_000):
            some = fresh[at : at + 20_000]
            known.update(zip(some, self.word_scores(some).tolist()))
        texts_at = [summary(np.fromiter(map(known.__getitem__, f), float, len(f))) for f in found]
        return sigmoid(np.array(texts_at).reshape(len(found), -1) @ self.slopes + self.shift)


def fit_toxicity(texts: list[set[str]], y: np.ndarray, positive_share: float, rounds: int = 5) -> ToxicityModel:
    """Fit on the words of labelled texts; a third of the texts calibrates the scores."""
    words = sorted(set().union(*texts))
    place = {w: i for i, w in enumerate(words)}
    bags = [np.array(sorted(map(place.__getitem__, t)), np.int64) for t in texts]
    used = np.flatnonzero((np.arange(len(y)) % 3 != 0) & np.array([len(b) > 0 for b in bags]))

    counts = np.full((2, len(words)), 0.5)
    for i in used:
        counts[y[i], bags[i]] += 1
    share = counts / np.array([[max(1, (y[used] == 0).sum())], [max(1, (y[used] == 1).sum())]])
    telling = (np.log(share[1]) - np.log(share[0])) * np.sqrt(counts[1])
    suspect = telling.copy()
    landmarks = np.argsort(-telling, kind="stable")[:LANDMARKS]

    number, key, weight = subsequences([words[i] for i in landmarks])
    spanned, column = np.unique(key, return_inverse=True)  # other subsequences are orthogonal to all landmarks
    marks = np.zeros((len(landmarks), len(spanned)))
    np.add.at(marks, (number, column), weight)
    values, vectors = np.linalg.eigh(marks @ marks.T)
    solid = values > 1e-6 * values.max()
    whiten = vectors[:, solid] / np.sqrt(values[solid])

    def nearness(chosen: np.ndarray) -> np.ndarray:
        """Kernel of the chosen words with every landmark."""
        parts = []
        for at in range(0, len(chosen), 500):
            some = chosen[at : at + 500]
            number, key, weight = subsequences([words[i] for i in some])
            place = np.searchsorted(spanned, key).clip(max=len(spanned) - 1)
            met = spanned[place] == key
            own = np.zeros((len(some), len(spanned)))
            np.add.at(own, (number[met], place[met]), weight[met])
            parts.append(own @ marks.T)
        return np.concatenate(parts)

    every = np.arange(whiten.shape[1])
    clean = np.empty(0, np.int64)
    for _ in range(rounds):
        tops = [b[np.argsort(-suspect[b], kind="stable")[:2]] for b in (bags[i] for i in used)]
        bad = np.concatenate([t for t, i in zip(tops, used) if y[i] == 1] or [clean])
        clean = np.union1d(clean, np.concatenate([t for t, i in zip(tops, used) if y[i] == 0] or [clean]))
        chosen = np.concatenate((bad, clean))
        only, back = np.unique(chosen, return_inverse=True)
        mapped = (nearness(only) @ whiten)[back]
        side = np.repeat([1, 0], [len(bad), len(clean)])
        w = fit_hinge([every] * len(mapped), list(mapped), side, len(every), cost=2.0)
        folded = np.zeros(_LETTERS**3)
        folded[spanned] = marks.T @ (whiten @ w[:-1])
        model = ToxicityModel(folded, np.zeros(_TOP + 3), 0.0)
        suspect = np.concatenate([model.word_scores(words[at : at + 20_000]) for at in range(0, len(words), 20_000)])
    rest = np.setdiff1d(np.arange(len(y)), used)
    slopes, shift = fit_logistic(np.array([summary(suspect[bags[i]]) for i in rest]), y[rest], positive_share)
    return ToxicityModel(folded, slopes, shift)


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Model from `labels(doc_id, toxic)`, over at most `per_class` texts a label.

    With labels of one kind only, every text scores that label's share, and
    without any label every text scores 0.
    """
    sample = labelled_sample(docs, labels, "toxic", per_class)

    def describe(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"y": part["y"], "words": [sorted(spans(t)) for t in part["text"]]})

    found = sample.mapInPandas(describe, "y int, words array<string>").toPandas()
    share = class_share(labels, "toxic")
    y = found["y"].to_numpy(int)
    texts = [set(w) for w in found["words"]]
    if len(set(y)) < 2 or not any(texts):
        odds = -30.0 if share is None else float(np.clip(np.log((share + 1e-9) / (1 - share + 1e-9)), -30, 30))
        return ToxicityModel(np.zeros(_LETTERS**3), np.zeros(_TOP + 3), odds)
    order = sorted(range(len(y)), key=lambda i: (min(texts[i], default=""), len(texts[i]), y[i]))
    order = [order[i] for i in np.random.default_rng(5).permutation(len(order))]
    return fit_toxicity([texts[i] for i in order], y[order], share)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`docs` as `row`, with `score` from 0 to 1 for every whole text.

    Null and empty texts have no words and get the score of an unsuspicious text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for texts in parts:
            yield pd.Series(shared.value.scores(texts, known))

    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), score(docs["text"]).alias("score"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, train_toxicity(docs, table(spark, base, "labels")))
    return scored.select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
        (F.col("score") >= FLAG_SCORE).cast("int").alias("predicted"),
    )
