"""Linear hinge-loss models trained on a bounded sample, with calibrated scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import held_out


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """(text, y) of at most `per_class` training rows of each class.

    `labels` has doc_id and a 0/1 column `label`; rows without either, and the
    quarter of documents that is held out, are left out.  The choice follows a
    hash of doc_id, so it is the same on every run.
    """
    known = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    order = (F.xxhash64("id"), "id")
    chosen = known.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("y")).distinct()
    picked = chosen.filter("y = 1").orderBy(*order).limit(per_class).union(chosen.filter("y = 0").orderBy(*order).limit(per_class))
    return docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("id")).select("text", "y")


def fit_hinge(rows: list[np.ndarray], values: list[np.ndarray], y: np.ndarray, dims: int,
              cost: float = 1.0, epochs: int = 12, seed: int = 1) -> np.ndarray:
    """Weights of a linear support vector machine by dual coordinate descent.

    Row i has `values[i]` at the positions `rows[i]`; y is 0 or 1.  Both
    classes weigh the same in total.  The last weight is the intercept.
    """
    sign = np.where(y == 1, 1.0, -1.0)
    share = len(y) / (2.0 * np.where(y == 1, max(1, (y == 1).sum()), max(1, (y != 1).sum())))
    top, alpha, w = cost * share, np.zeros(len(y)), np.zeros(dims + 1)
    square = np.array([v @ v + 1.0 for v in values])
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(y)):
            gradient = sign[i] * (w[rows[i]] @ values[i] + w[-1]) - 1.0
            new = min(max(alpha[i] - gradient / square[i], 0.0), top[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                w[rows[i]] += step * values[i]
                w[-1] += step
                alpha[i] = new
    return w


def fit_logistic(x: np.ndarray, y: np.ndarray, positive_share: float) -> tuple[np.ndarray, float]:
    """(weights, intercept) whose sigmoid turns columns `x` into a probability.

    Rows are weighted so that label 1 has `positive_share` of them, and targets
    are smoothed, which keeps the fit finite when the classes are separable.
    """
    ones, zeros = max(1, (y == 1).sum()), max(1, (y != 1).sum())
    target = np.where(y == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    weight = np.where(y == 1, positive_share / ones, (1 - positive_share) / zeros) * len(y)
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    z = np.column_stack(((x - centre) / spread, np.ones(len(y))))
    beta, ridge = np.zeros(z.shape[1]), 0.01

    def loss(b: np.ndarray) -> float:
        m = z @ b
        return float(weight @ (np.logaddexp(0, m) - target * m) + ridge * b @ b / 2)

    for _ in range(100):
        p = sigmoid(z @ beta)
        step = np.linalg.solve((z * (weight * p * (1 - p))[:, None]).T @ z + ridge * np.eye(len(beta)),
                               z.T @ (weight * (p - target)) + ridge * beta)
        scale = 1.0
        while scale > 1e-6 and loss(beta - scale * step) > loss(beta):
            scale /= 2
        beta = beta - scale * step
        if np.abs(scale * step).max() < 1e-8:
            break
    slopes = beta[:-1] / spread
    return slopes, float(beta[-1] - slopes @ centre)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def class_share(labels: DataFrame, label: str) -> float | None:
    """Share of label 1 among the training labels; None without any."""
    known = labels.filter(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
    return known.agg(F.avg(F.col(label).cast("double")).alias("m")).first()["m"]
