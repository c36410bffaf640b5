"""Choosing documents that resemble a target, by importance resampling.

Words are hashed into buckets.  A bucket gains by how much more often the target
texts use it than the corpus does.  A document weighs the mean gain of its words;
with random noise added, the highest scores are a sample without replacement
that follows those weights.  The gains are one small array, looked up inside
the tasks, and a distributed radix sort ranks the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.common import saved, table
from vitrina.llm.radix import radix_ranks

BUCKETS = 10_000
# A feature is a run of up to this many words.
MAX_WORDS = 1
# Shorter documents are weighed but never drawn.
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
# Longer texts are read in pieces of about this many bytes.
_PIECE = 1 << 20
_CACHE_FEATURES = 500_000
# Bytes of words, with A-Z lower-cased: digits, letters and all of other scripts.
_WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())


class _Buckets(dict):
    """Feature to bucket, worked out once."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= _CACHE_FEATURES:
            self.clear()
        self[feature] = bucket = crc32(feature) % self.buckets
        return bucket


def text_features(text: bytes | None, longest: int = MAX_WORDS) -> Iterator[tuple[int, list[bytes]]]:
    """(number of words, features) of each piece of a whole text.

    Runs that cross from one piece to the next belong to the later one.
    """
    text, at, before = (text or b"").translate(_WORD_BYTES), 0, []
    while at < len(text):
        end = text.find(b" ", at + _PIECE)
        end = len(text) if end < 0 else end
        words = text[at:end].split()
        line, features = before + words, list(words)
        for n in range(2, longest + 1):
            features += [b" ".join(line[i:i + n]) for i in range(max(0, len(before) - n + 1), len(line) - n + 1)]
        yield len(words), features
        at, before = end, line[len(line) - longest + 1:] if longest > 1 else []


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = MAX_WORDS) -> np.ndarray:
    """How many features of all of `texts(text)` fall into each bucket."""

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, total = _Buckets(buckets), np.zeros(buckets, np.int64)
        for part in parts:
            for text in part["text"]:
                for _, features in text_features(text, longest):
                    total += np.bincount([known[f] for f in features], minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    found = texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "bucket long, n long")
    rows = found.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()  # one row per bucket at most
    counts = np.zeros(buckets, np.int64)
    counts[rows["bucket"].to_numpy(int)] = rows["n"].to_numpy(int)
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares in `target` and `corpus`."""
    raised = (target + 1.0) * (corpus.sum() + len(corpus)) / ((corpus + 1.0) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(raised)).astype(np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, longest: int = MAX_WORDS) -> DataFrame:
    """`docs` as `row`, with n_words, n_features and weight: the mean gain of
    its features rounded down, 0 without any."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    @F.pandas_udf("n_words long, n_features long, total long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        gains, rows = shared.value, []
        known = _Buckets(len(gains))
        for text in texts:
            n_words = n_features = total = 0
            for words, features in text_features(text, longest):
                n_words, n_features = n_words + words, n_features + len(features)
                total += int(gains[[known[f] for f in features]].sum()) if features else 0
            rows.append((n_words, n_features, total))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "total"], dtype=np.int64)

    found = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), weigh(docs["text"].cast("binary")).alias("w"))
    weight = F.coalesce(F.floor(F.try_divide("w.total", "w.n_features")), F.lit(0)).cast("long")
    return found.select("row", "w.n_words", "w.n_features", weight.alias("weight"))


def rank_documents(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
                   seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row of `docs(doc_id, text)`.

    Of the documents with `least_words` words or more, `percent` % are drawn:
    those with the highest scores, ties to the smaller doc_id, rows without one
    last.  Only they have a rank.  The noise in a score depends on `seed` and
    doc_id alone, so reruns agree.  Null texts count as empty.  `target(text)`
    may be empty; an empty `docs` gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("row.doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    scored = saved(weigh_documents(docs, gains).select("row.doc_id", "n_words", "n_features", "weight", score.alias("score")), "scores")
    long_enough = scored.filter(F.col("n_words") >= least_words)
    ranked = radix_ranks(long_enough.select(
        "doc_id", "n_features", "weight", "score", (-F.col("score")).alias("falling"),
        F.col("doc_id").isNull().cast("long").alias("nameless"), F.coalesce("doc_id", F.lit(0)).cast("long").alias("id"),
    ), ["falling", "nameless", "id"])
    drawn = long_enough.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).unionByName(
        scored.filter(F.col("n_words") < least_words).select(*columns, F.lit(None).cast("long").alias("rank"))
    )


def draw_documents(docs: DataFrame, target: DataFrame, **options: int) -> DataFrame:
    """The rows of `docs` that `rank_documents` draws, all columns unchanged.

    Rows that share a doc_id are drawn together.
    """
    ranks = rank_documents(docs.select("doc_id", "text"), target, **options)
    drawn = ranks.filter("rank is not null").select(F.col("doc_id").alias("drawn_id"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return rows.join(drawn, F.col("row.doc_id").eqNullSafe(F.col("drawn_id")), "left_semi").select("row.*")


def target_resample(spark: SparkSession, base: str) -> DataFrame:
    """Weight, score and rank of every document for a sample like the benchmark texts."""
    return rank_documents(table(spark, base, "documents").select("doc_id", "text"), table(spark, base, "benchmark"))
