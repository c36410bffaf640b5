"""Approximate nearest neighbours by collision-counting hashing.

Every block of vectors keeps one sorted array per random projection.  A query
looks at a window around its own projection in each array.  The windows widen
step by step (virtual rehashing) until enough vectors lie inside sufficiently
many of them, and only those vectors are compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.common import table

NEIGHBOURS = 20
PROJECTIONS = 96
# A vector is verified once it shares this part of all windows with the query.
COLLISIONS = 0.7
# The windows stop widening when this share of a block is verified.
VERIFIED = 0.25
BLOCK_ROWS = 8192
QUERY_ROWS = 4096
_STEP = 1.2


def block_neighbours(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int = NEIGHBOURS,
                     verified: float = VERIFIED, seed: int = 11) -> list[tuple[int, int, float]]:
    """(query id, vector id, inner product) of each query's best k in one block.

    Inner products become distances by adding one coordinate that brings every
    vector to the same length.  A vector with the query's own id is left out.
    """
    lengths = np.linalg.norm(vectors, axis=1)
    longest = lengths.max()
    rng = np.random.default_rng(seed)
    lines = rng.standard_normal((vectors.shape[1] + 1, PROJECTIONS))
    places = (vectors / longest) @ lines[:-1] + np.sqrt(np.maximum(0, 1 - (lengths / longest) ** 2))[:, None] * lines[-1]
    order = np.argsort(places, axis=0, kind="stable")
    values = np.take_along_axis(places, order, axis=0)
    ranks = np.empty(places.shape, np.uint16)
    np.put_along_axis(ranks, order, np.arange(len(vectors), dtype=np.uint16)[:, None], axis=0)
    ranks = np.ascontiguousarray(ranks.T)
    centres = (queries / np.linalg.norm(queries, axis=1)[:, None]) @ lines[:-1]
    enough = min(len(vectors), k + 1 + math.ceil(verified * len(vectors)))
    needed = math.ceil(COLLISIONS * PROJECTIONS)
    found = []
    for at in range(0, len(queries), 256):
        open_rows, half = np.arange(at, min(at + 256, len(queries))), 1.2
        while len(open_rows):
            counts = np.zeros((len(open_rows), len(vectors)), np.uint8)
            for j in range(PROJECTIONS):
                low = np.searchsorted(values[:, j], centres[open_rows, j] - half, "left")
                width = np.searchsorted(values[:, j], centres[open_rows, j] + half, "right") - low
                counts += (ranks[j] - low.astype(np.uint16)[:, None]) < width.astype(np.uint16)[:, None]
            near = counts >= needed
            done = near.sum(axis=1) >= enough
            for row, mask in zip(open_rows[done], near[done]):
                chosen = np.flatnonzero(mask)
                chosen = chosen[ids[chosen] != query_ids[row]]
                scores = vectors[chosen] @ queries[row]
                if len(chosen) > k:
                    keep = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                    chosen, scores = chosen[keep], scores[keep]
                best = np.lexsort((ids[chosen], -scores))[:k]
                found += [(query_ids[row], ids[chosen[b]], scores[b]) for b in best]
            open_rows, half = open_rows[~done], half * _STEP
    return found


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products found per query.

    Both inputs have vec_id and `embedding`.  Every query meets every block of
    vectors, in groups of bounded size, and each block returns k rows a query.
    A row is no candidate for its own id.  Vectors that are null, empty, all
    zero or hold a null or non-finite number take no part, and vectors of
    another length than the query's are no candidates.  Ties go to the smaller
    vec_id.  Rows that repeat a vector are candidates one by one.
    """
    def usable(df: DataFrame) -> DataFrame:
        numbers = F.transform("embedding", lambda x: x.cast("double"))
        sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
        return df.select(F.col("vec_id").cast("long"), numbers.alias("v")).filter(F.col("vec_id").isNotNull() & sound)

    rows, asked = usable(vectors), usable(queries)
    blocks = max(1, math.ceil(rows.count() / BLOCK_ROWS))
    groups = max(1, math.ceil(asked.count() / QUERY_ROWS))
    left = rows.select(
        "vec_id", "v", F.size("v").alias("size"), F.pmod(F.xxhash64("vec_id", "v"), F.lit(blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))
    right = asked.select(
        "vec_id", "v", F.size("v").alias("size"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("part"))
    names = ["query_id", "vec_id", "score"]

    def search(block: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if block.empty or asking.empty:
            return pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype=float)})
        found = []
        for start in range(0, len(block), 1 << 15):
            some = block.iloc[start : start + (1 << 15)]
            found += block_neighbours(np.stack(some["v"]), some["vec_id"].to_numpy(), np.stack(asking["v"]), asking["vec_id"].to_numpy(), k)
        return pd.DataFrame(found, columns=names)

    keys = ["size", "block", "part"]
    each = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    ordered = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k)
    return each.groupBy("query_id").agg(ordered.alias("best")).select("query_id", F.posexplode("best")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), F.col("col.vec_id").alias("vec_id"), (-F.col("col.s")).alias("score"))


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding, among all embeddings."""
    vectors = table(spark, base, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"))
