"""Exact duplicates by an extendible-hash index on shared files.

Texts are placed by the leading bits of a 64-bit key.  The directory starts
with one bucket and doubles while buckets are overfull: each cell of its
finest level belongs to the longest-lived bucket that fits the capacity.  The
directory decides which task receives a row.  That task owns the bucket's range
of keys: it chains the texts that meet at a key and tells them apart by all
their bytes.  The index keeps one entry per distinct text, by bucket and key.
Everything is DataFrame work inside the JVM.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.common import ascii_lower, saved, table

SQL_FILE = Path(__file__).with_name("exact_duplicates.sql")

# Levels of the directory: at most 65,536 cells, so it can always be broadcast.
MAX_DEPTH = 16
# Rows that one owner task takes from a bucket.
BUCKET_ROWS = 4096


def bucket_directory(keys: DataFrame, capacity: int) -> DataFrame:
    """(cell, bucket, owners) for every occupied cell of the finest directory level.

    `keys` has one column `key`, with one row per document.  A bucket named
    `d:p` holds the keys whose first d bits are p.  It is the shallowest one
    around its cell with at most `capacity` rows.  A cell still overfull at the
    last level keeps them all, and as many tasks own it as its rows fill.
    """
    cells = saved(keys.groupBy(F.shiftrightunsigned("key", 64 - MAX_DEPTH).alias("cell")).agg(F.count(F.lit(1)).alias("n")), "exact-cells")
    levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH)))).withColumn(
        "prefix", F.expr(f"shiftright(cell, {MAX_DEPTH} - depth)")
    )
    full = levels.groupBy("depth", "prefix").agg(F.sum("n").alias("n"))
    fits = full.filter((F.col("n") <= capacity) | (F.col("depth") == MAX_DEPTH))
    return (
        levels.select("cell", "depth", "prefix").join(fits, ["depth", "prefix"])
        .groupBy("cell").agg(F.min(F.struct("depth", "prefix", "n")).alias("b"))
        .select("cell", F.concat_ws(":", "b.depth", "b.prefix").alias("bucket"), F.ceil(F.col("b.n") / capacity).alias("owners"))
    )


def duplicate_index(docs: DataFrame, capacity: int = BUCKET_ROWS) -> DataFrame:
    """One entry per distinct text of `docs(doc_id, text)`.

    Columns: bucket, key, text_sha256, keep_id (the largest id; null if no row
    has one) and group_size.  A text that fills a third of the table overfills
    its bucket, so several tasks own it: each chains its share of the copies,
    and their entries, one per task, are merged at the end.
    """
    keyed = docs.select("doc_id", ascii_lower(F.col("text")).alias("text")).withColumn("key", F.xxhash64("text"))
    directory = bucket_directory(keyed.select("key"), capacity)
    placed = keyed.withColumn("cell", F.shiftrightunsigned("key", 64 - MAX_DEPTH)).join(F.broadcast(directory), "cell")
    owned = placed.select(
        "bucket", F.pmod(F.xxhash64("doc_id"), "owners").alias("owner"), "key", "text", "doc_id"
    ).repartition("bucket", "owner")
    chains = owned.groupBy("bucket", "owner", "key", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    entries = chains.select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "n").repartition("bucket")
    merged = entries.groupBy("bucket", "key", "text_sha256").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    return saved(merged.sortWithinPartitions("bucket", "key"), "exact-index")


def find_duplicates(docs: DataFrame) -> DataFrame:
    """Every row of `docs(doc_id, text)` with the row that stays for its text.

    Texts are equal when they match byte for byte once A-Z is lower-cased.
    Null texts count as empty, and empty texts are equal to each other.  The
    largest doc_id stays; rows that repeat it all count as kept here, and
    `drop_duplicates` leaves one of them.  An empty table gives an empty result.
    """
    index = duplicate_index(docs)
    rows = docs.select("doc_id", F.sha2(ascii_lower(F.col("text")), 256).alias("text_sha256"))
    return rows.join(index.select("text_sha256", "keep_id", "group_size"), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """`docs` with exactly one row per distinct text, all columns unchanged.

    The row with the largest doc_id stays; of rows that repeat it, any one.
    """
    index = duplicate_index(docs).select(F.col("text_sha256").alias("sha"), "keep_id")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row")).withColumn(
        "sha", F.sha2(ascii_lower(F.col("row.text")), 256)
    )
    chosen = rows.join(index, "sha").filter(F.col("row.doc_id").eqNullSafe(F.col("keep_id")))
    return chosen.dropDuplicates(["sha"]).select("row.*")


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Which documents are exact copies, and which copy of each text stays."""
    return find_duplicates(table(spark, base, "documents"))
