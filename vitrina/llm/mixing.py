"""Mixing sources to target weights by systematic sampling.

Each source gets a share of all words by its weight, up to a limit of repeats.
Its documents then expect `target / size` copies each.  The expected copies are
summed up along the source from one random offset, and a document is taken
once for every whole number its own step crosses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.llm.common import WORD, saved, table

# Weights by order of source name, repeating.
WEIGHTS = (1, 2, 3)
# A source is repeated at most this many times.
MAX_REPEATS = 3
# Each band of similar sizes is dealt over this many cells per source.
SALTS = 32


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source, from `sizes(source, source_size)`.

    Sources in code-point order, null last, weigh `weights` in turn.  All
    sources below their limit share one level of words per weight; the level
    is found by adding sources in the order in which they reach their limit.
    The windows run over one row per source.
    """
    ranked = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    picks = F.array(*[F.lit(float(w)) for w in weights])
    weighed = ranked.withColumn("w", F.element_at(picks, (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int")))
    limit = F.col("source_size") * F.lit(float(max_repeats))
    order = Window.orderBy(limit / F.col("w"), "place")
    every = Window.partitionBy()
    seen = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(seen), F.lit(0.0))) / (
        F.sum("w").over(every) - F.coalesce(F.sum("w").over(seen), F.lit(0.0))
    )
    levels = weighed.withColumn("level", level).withColumn("capped", limit < F.col("level") * F.col("w"))
    shared = F.max(F.when(~F.col("capped"), F.col("level"))).over(every)
    return levels.select("source", "source_size", F.least(limit, F.coalesce(shared * F.col("w"), limit)).alias("target"))


def mix_plan(docs: DataFrame, seed: int = 42) -> DataFrame:
    """Each row of `docs` as `row`, with size, source_size, target and copies.

    `docs` needs doc_id, text and source; other columns may have any name.
    Documents are lined up by size, so each source's words come close to its
    target.  The order, the offsets and so the copies are the same on every
    run.  Null and empty texts have size 0; a source of only such texts is
    not taken.  Equal rows are interchangeable.  The running sum is split over
    cells of similar sizes, whose totals are summed first, so no task sees a
    whole source.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), word_count(docs["text"]).alias("size"))
    rows = rows.select(
        "row", "size", F.col("row.source").alias("source"),
        F.floor(F.log2(F.col("size") + 1) * 4).alias("band"),
        F.pmod(F.xxhash64(F.lit(seed), "row.doc_id", "size"), F.lit(SALTS)).alias("salt"),
    )
    cells = saved(
        rows.groupBy("source", "band", "salt").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words")), "mix-cells"
    )
    targets = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")))
    before = Window.partitionBy("source").orderBy("band", "salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select(
        F.col("source").alias("s"), F.col("band").alias("b"), F.col("salt").alias("t"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
    )
    offsets = saved(
        starts.join(targets, F.col("s").eqNullSafe(F.col("source"))).drop("source"), "mix-starts"
    )
    placed = rows.withColumn(
        "nth", F.row_number().over(Window.partitionBy("source", "band", "salt").orderBy("size", F.xxhash64("row.doc_id"), "row.doc_id"))
    ).join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("band") == F.col("b")) & (F.col("salt") == F.col("t")))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    part = rate - F.floor(rate)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / float(1 << 20)
    rank = F.col("start") + F.col("nth")
    crossed = F.floor(part * rank + offset) - F.floor(part * (rank - 1) + offset)
    return placed.select(
        "row", "size", "source_size", "target", (F.floor(rate) + F.least(crossed, F.lit(1))).cast("int").alias("copies")
    )


def mix_documents(docs: DataFrame, seed: int = 42) -> DataFrame:
    """The mixed corpus: every row of `docs` as often as it is taken."""
    plan = mix_plan(docs, seed).filter("copies > 0")
    return plan.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words the mix takes from each document, beside its source's target."""
    docs = table(spark, base, "documents").select("doc_id", "text", "source")
    return mix_plan(docs).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
