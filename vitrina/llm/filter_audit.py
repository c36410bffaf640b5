"""How text filters interact: what each one removes in every order of all.

Filters overlap, so what one removes depends on which ran before it.  Every
document gets one bit per filter it fails.  Documents are then counted by their
combination of bits, and each order of the filters is worked out from those few
counts alone.
"""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.llm.common import WORD, table

LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
ODD_SYMBOLS = r"[#$%&*|]"
# The filters by letter; E is the search for earlier copies.
FILTERS = "ABCDE"
_COPY = 1 << FILTERS.index("E")


def text_failures(text: Column) -> Column:
    """Bits of the filters that `text` fails on its own: A few words, B much
    repetition, C many capitals, D odd symbols."""
    words = F.regexp_extract_all(text, F.lit(WORD), 0)
    fails = [
        F.size(words) < LEAST_WORDS,
        100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > MOST_CAPITALS_PERCENT * F.length(text),
        text.rlike(ODD_SYMBOLS),
    ]
    return sum((f.cast("int") * (1 << i) for i, f in enumerate(fails)), F.lit(0))


def later_copies(rows: DataFrame) -> DataFrame:
    """The `rows(doc_id, key, text, ...)` whose text a smaller doc_id has too.

    `key` is a hash of the text.  The smallest doc_id of each text is found
    first, so a text with very many copies meets a single row in the join.
    """
    firsts = rows.groupBy("key", "text").agg(F.min("doc_id").alias("first_id"))
    same = (rows["key"] == firsts["key"]) & (rows["text"] == firsts["text"]) & (firsts["first_id"] < rows["doc_id"])
    return rows.join(firsts, same, "left_semi")


def document_failures(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed, n): every document with the bits it fails.

    `docs` needs doc_id, text and source.  The part is the source, empty for
    null, and null texts count as empty.  Rows that repeat doc_id, source and
    text are one row here with n above 1.  A row without doc_id is never a copy.
    """
    rows = docs.select(
        "doc_id", F.coalesce(F.col("source"), F.lit("")).alias("part"), F.coalesce(F.col("text"), F.lit("")).alias("text")
    ).withColumn("key", F.xxhash64("text"))
    alone = rows.select("doc_id", "part", "key", text_failures(F.col("text")).alias("failed"), F.lit(1).alias("n"))
    copies = later_copies(rows).select("doc_id", "part", "key", F.lit(_COPY).alias("failed"), F.lit(0).alias("n"))
    return alone.unionByName(copies).groupBy("doc_id", "part", "key").agg(
        F.bit_or("failed").alias("failed"), F.sum("n").alias("n")
    ).drop("key")


def _steps() -> str:
    """Every step of every order: its filter's bit and the bits that ran before."""
    bit = {f: 1 << i for i, f in enumerate(FILTERS)}
    return json.dumps([
        {"filter_order": "".join(order), "step": i + 1, "own": bit[f], "before": sum(bit[b] for b in order[:i])}
        for order in permutations(FILTERS) for i, f in enumerate(order)
    ])


def audit_orders(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts for every part, order of the filters and step.

    `failures` is what `document_failures` returns; `labels` has doc_id,
    quality and toxic, and may repeat a doc_id.  Without documents there is no
    part and so no row.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    total = lambda mark: F.sum(F.col("n") * F.coalesce(F.col(mark), F.lit(0)))
    combinations = failures.join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.sum("n").alias("n"), total("good").alias("good"), total("toxic").alias("toxic")
    )
    parts = combinations.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("found"))  # 32 at most
    schema = "array<struct<filter_order: string, step: int, own: int, before: int>>"
    steps = parts.select("part", "found", F.explode(F.from_json(F.lit(_steps()), schema)).alias("s")).select("part", "found", "s.*")
    own, before = F.col("own"), F.col("before")

    def counted(which, what: str = "n") -> Column:
        chosen = F.filter("found", lambda c: which(c["failed"]))
        return F.aggregate(chosen, F.lit(0).cast("long"), lambda total, c: total + c[what])

    removed = lambda failed: (failed.bitwiseAND(own) > 0) & (failed.bitwiseAND(before) == 0)
    counts = steps.select(
        "part", "filter_order", "step", "own",
        counted(lambda failed: failed.bitwiseAND(own.bitwiseOR(before)) == 0).alias("kept"),
        counted(removed).alias("removed"),
        counted(lambda failed: (failed.bitwiseAND(own) > 0) & (failed.bitwiseAND(before) > 0)).alias("redundant"),
        counted(lambda failed: failed == own).alias("unique_fails"),
        counted(removed, "good").alias("good_lost"),
        counted(removed, "toxic").alias("toxic_lost"),
    )
    over_orders = Window.partitionBy("part", "own")  # one row per order
    return counts.withColumn("shapley", F.sum("removed").over(over_orders)).drop("own")


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What each of five text filters removes per source, for all 120 orders."""
    return audit_orders(document_failures(table(spark, base, "documents")), table(spark, base, "labels"))
