"""Landing scraped items and stored pages into bronze.

items -> validate -> cleanse -> fingerprint -> pack -> merge per (URL, UTC day).
Rejected items go to a quarantine output with their reason.  Only the days a
batch touches are read back and rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import bronze as bronze_ops
from vitrina.operators import cleanse, extract
from vitrina.sources import storage
from vitrina.sources.tables import spread_small_scan


@dataclass
class IngestResult:
    bronze: DataFrame          # the whole bronze table after the merge
    touched: DataFrame         # merged rows of the days the batch touched
    rejected: DataFrame        # quarantined items with reject_reason
    days: list                 # UTC days the batch touched


def ingest_items(items: DataFrame, existing: DataFrame, as_of: datetime, days: list | None = None) -> IngestResult:
    """Merge a batch of scraped items into bronze (see `bronze_ops.upsert_items`).

    `days` are the UTC days of the items' times, if the caller knows them.
    """
    valid, rejected = cleanse.split_valid(items)
    cleaned = cleanse.normalize_items(valid, as_of)
    max_id = existing.agg(F.max("id")).first()[0] or 0
    packed = bronze_ops.bronze_pack(cleaned, max_id)
    # the touched days form a calendar, bounded by the batch's time span; they
    # are the UTC days of the accepted items' times, read from those columns
    # alone rather than from the cleansed rows
    if days is None:
        days = [r[0] for r in valid.select(F.to_date("scraped_at").alias("d")).distinct().collect()]
    in_days = F.col("scrape_date").isin(days)
    touched = bronze_ops.upsert_items(existing.filter(in_days), packed)
    whole = existing.filter(~in_days | F.col("scrape_date").isNull()).select(*bronze_ops.BRONZE_COLUMNS)
    return IngestResult(whole.unionByName(touched), touched, rejected, days)


def ingest_pages(pages: DataFrame, existing: DataFrame, as_of: datetime) -> IngestResult:
    """Items from stored detail pages, landed like a crawl batch."""
    days = [r[0] for r in extract.page_days(pages).collect()]  # from the fetch times, before any page is parsed
    return ingest_items(extract.stored_page_items(pages), existing, as_of, days)


def run_item_batch(spark: SparkSession, items_path: str, bronze_path: str, quarantine_path: str,
                   as_of: datetime) -> IngestResult:
    """Land one item batch: rewrite the touched bronze days, append rejects.

    Rerunning the same batch after a stop rewrites the same days with the
    same rows, and overwrites the same quarantine partition.
    """
    items = spread_small_scan(spark.read.parquet(items_path))
    storage.finish_swaps(spark, bronze_path, "scrape_date")
    existing = spark.read.parquet(bronze_path) if storage.exists(spark, bronze_path) else \
        spark.createDataFrame([], _BRONZE_DDL)
    result = ingest_items(items, existing, as_of)
    # the touched days are staged (fully written) before their partitions are replaced
    storage.overwrite_partitions(result.touched, bronze_path, "scrape_date")
    batch_key = F.sha2(F.lit(items_path), 256)
    (result.rejected.withColumn("batch", batch_key).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(quarantine_path))
    return result


_BRONZE_DDL = (
    "id bigint, source_site string, source_url string, raw_data string, scraped_at timestamp, "
    "scrape_run_id string, spider_version string, http_status int, scrape_date date"
)
