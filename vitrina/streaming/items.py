"""Streaming jobs over arriving scraped items.

Items arrive as Parquet files in a folder.  Each job is a Structured Streaming
query that keeps no state of its own: a micro-batch is aggregated alone, and
its partial rows are stored as partition `epoch=<n>`.  Readers merge the parts
of each key.  The aggregates (counts, bounds, first and last by arrival number)
merge in any order, so results do not depend on how the stream is cut, and
memory does not grow with the number of adverts ever seen.  A replayed epoch
overwrites its own partitions, so a restart neither loses nor doubles rows.

`compact_state` merges the parts so far into a snapshot that reads start from.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import cleanse
from vitrina.sources import storage


def _store_parts(root: str, summarise: Callable[[DataFrame], DataFrame], partitions: list[str]):
    """A foreachBatch function storing the summary of each micro-batch."""
    def write(batch: DataFrame, epoch: int) -> None:
        (summarise(batch).withColumn("epoch", F.lit(epoch).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions, "epoch").parquet(root))
    return write


def _snapshots(root: str) -> str:
    return f"{root.rstrip('/')}/_snapshots"


def stored_parts(spark: SparkSession, root: str) -> DataFrame:
    """Partial rows of the newest complete snapshot and of all epochs after it."""
    log = spark.read.parquet(root)
    snaps = storage.completed_versions(spark, _snapshots(root))
    if not snaps:
        return log.drop("epoch")
    upto = int(snaps[-1].split("=", 1)[1])
    return spark.read.parquet(f"{_snapshots(root)}/{snaps[-1]}").unionByName(log.filter(F.col("epoch") > upto).drop("epoch"))


def compact_state(spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame]) -> str | None:
    """Write the merged parts of every epoch so far as a snapshot.

    The snapshot counts once its `_SUCCESS` marker exists; a stop mid-write
    leaves the previous one in use.  `merge` is the function that reads the
    table (`merge_listing_parts` or `merge_day_parts`).  Returns the snapshot
    path, or None when nothing is stored yet.
    """
    if not storage.has_rows_folder(spark, root):
        return None
    upto = spark.read.parquet(root).agg(F.max("epoch")).first()[0]
    return storage.publish_version(merge(stored_parts(spark, root)), _snapshots(root), f"upto={upto:012d}")


def _item_stream(spark: SparkSession, items_path: str, schema, files_per_trigger: int | None) -> DataFrame:
    """Stream the Parquet files of `items_path`: a folder, or one file (then
    its folder is watched for files of that name)."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    fs, p = storage._fs(spark, items_path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(items_path)


def bronze_day_state(accepted: DataFrame) -> DataFrame:
    """Per (URL, UTC day): latest time, first run id and version, arrival
    bounds and the number of sightings."""
    return accepted.groupBy("source_url", F.to_date("scraped_at").alias("scrape_date")).agg(
        F.max_by("scraped_at", "ingest_seq").alias("scraped_at"),
        F.min_by(F.struct("scrape_run_id", "spider_version"), "ingest_seq").alias("_first"),
        F.min("ingest_seq").alias("first_seq"),
        F.max("ingest_seq").alias("last_seq"),
        F.count(F.lit(1)).alias("sightings"),
    ).select(
        "source_url", "scrape_date", "scraped_at",
        F.col("_first.scrape_run_id").alias("scrape_run_id"),
        F.col("_first.spider_version").alias("spider_version"),
        "first_seq", "last_seq", "sightings",
    )


def merge_day_parts(parts: DataFrame) -> DataFrame:
    """`bronze_day_state` of several batches together, from its rows for each."""
    return parts.groupBy("source_url", "scrape_date").agg(
        F.max_by("scraped_at", "last_seq").alias("scraped_at"),
        F.min_by(F.struct("scrape_run_id", "spider_version"), "first_seq").alias("_first"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        F.sum("sightings").alias("sightings"),
    ).select("source_url", "scrape_date", "scraped_at", "_first.*", "first_seq", "last_seq", "sightings")


def listing_state(accepted: DataFrame) -> DataFrame:
    """Per URL: first and last sighting and the number of sightings."""
    return accepted.groupBy("source_url").agg(
        F.min("scraped_at").alias("first_seen_at"),
        F.max("scraped_at").alias("last_seen_at"),
        F.count(F.lit(1)).alias("sightings"),
    )


def merge_listing_parts(parts: DataFrame) -> DataFrame:
    """`listing_state` of several batches together, from its rows for each."""
    return parts.groupBy("source_url").agg(
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        F.sum("sightings").alias("sightings"),
    )


def run_bronze_stream(spark: SparkSession, items_dir: str, out_table: str, quarantine_dir: str,
                      checkpoint_root: str, files_per_trigger: int | None = None,
                      available_now: bool = True):
    """Start the streaming bronze upsert into the day-partitioned `out_table`;
    returns the two started queries."""
    schema = spark.read.parquet(items_dir).schema
    tagged = cleanse.validate_items(_item_stream(spark, items_dir, schema, files_per_trigger))
    accepted = tagged.filter("is_valid")
    rejected = tagged.filter(~F.col("is_valid")).drop("is_valid")
    trig = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    q_reject = (rejected.writeStream.format("parquet").option("path", quarantine_dir)
                .option("checkpointLocation", f"{checkpoint_root}/quarantine").trigger(**trig).start())
    q_state = (accepted.writeStream.foreachBatch(_store_parts(out_table, bronze_day_state, ["scrape_date"]))
               .option("checkpointLocation", f"{checkpoint_root}/state").trigger(**trig).start())
    return q_state, q_reject


def run_listing_state_stream(spark: SparkSession, items_dir: str, out_root: str, checkpoint_root: str,
                             files_per_trigger: int | None = None, available_now: bool = True):
    schema = spark.read.parquet(items_dir).schema
    tagged = cleanse.validate_items(_item_stream(spark, items_dir, schema, files_per_trigger))
    trig = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (tagged.filter("is_valid").writeStream.foreachBatch(_store_parts(out_root, listing_state, []))
            .option("checkpointLocation", f"{checkpoint_root}/state").trigger(**trig).start())


def bronze_stream_table(spark: SparkSession, table: str) -> DataFrame:
    """The table kept by the bronze stream: one row per (URL, UTC day)."""
    return merge_day_parts(stored_parts(spark, table))


def listing_stream_table(spark: SparkSession, root: str) -> DataFrame:
    """The table kept by the listing-state stream: one row per URL."""
    return merge_listing_parts(stored_parts(spark, root))


def with_activity(state: DataFrame, window_days: int = 7) -> DataFrame:
    """Mark adverts active when last seen within `window_days` of the newest
    sighting of all (event time, not processing time)."""
    newest = state.agg(F.max("last_seen_at")).first()[0]
    since = F.lit(newest).cast("timestamp") - F.expr(f"INTERVAL {window_days} DAYS")
    return state.withColumn("is_active", F.col("last_seen_at") >= since)


def streaming_bronze_upsert(spark: SparkSession, items_dir: str) -> DataFrame:
    """Run the bronze stream over everything in `items_dir` and return the
    resulting state table (a fresh scratch run on shared storage)."""
    scratch = storage.scratch_folder(spark, "streaming_bronze_upsert")
    q_state, q_reject = run_bronze_stream(spark, items_dir, f"{scratch}/state_table", f"{scratch}/quarantine",
                                          f"{scratch}/checkpoints")
    q_state.awaitTermination()
    q_reject.awaitTermination()
    return bronze_stream_table(spark, f"{scratch}/state_table")


def streaming_listing_state(spark: SparkSession, items_dir: str) -> DataFrame:
    scratch = storage.scratch_folder(spark, "streaming_listing_state")
    q = run_listing_state_stream(spark, items_dir, f"{scratch}/state_table", f"{scratch}/checkpoints")
    q.awaitTermination()
    return with_activity(listing_stream_table(spark, f"{scratch}/state_table"))
