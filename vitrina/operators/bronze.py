"""The bronze layer: one landed sighting per advert URL and UTC day.

Bronze keeps each sighting's payload as JSON text (`raw_data`) next to a few
lifted columns, partitioned by `scrape_date`.  Merges are expressed as one
grouping per (URL, day) with `min_by` / `max_by`, which aggregate partially
inside each task, so a heavily re-crawled URL never lands whole in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.functions.text import strip_ws

BRONZE_COLUMNS = [
    "id", "source_site", "source_url", "raw_data", "scraped_at",
    "scrape_run_id", "spider_version", "http_status", "scrape_date",
]

# Item fields lifted into bronze columns instead of the payload.
_LIFTED = {"ingest_seq", "source_site", "source_url", "scraped_at", "scrape_run_id", "spider_version"}
_CLEANED = ["brand", "model", "year", "price_usd", "mileage_km", "dedup_hash"]


def bronze_pack(cleaned: DataFrame, id_offset: Column | int = 0) -> DataFrame:
    """Bronze-shaped rows from cleaned items.

    `raw_data` holds every non-null item field (empty strings stay) plus the
    cleaned values and fingerprint, with `extra_data` nested as an object;
    `to_json` omits null fields.  `id` is `id_offset + ingest_seq`, unique
    because arrival numbers are.  `ingest_seq` is kept for merge ordering.
    """
    payload_fields = [c for c in cleaned.columns if c not in _LIFTED and c not in _CLEANED and c != "extra_data"]
    payload = F.struct(
        *[F.col(c) for c in payload_fields],
        *[F.col(c) for c in _CLEANED if c in cleaned.columns],
        F.try_parse_json(F.col("extra_data")).alias("extra_data"),
    )
    return cleaned.select(
        (F.lit(id_offset) + F.col("ingest_seq")).cast("bigint").alias("id"),
        "source_site",
        "source_url",
        F.to_json(payload).alias("raw_data"),
        "scraped_at",
        "scrape_run_id",
        "spider_version",
        F.lit(None).cast("int").alias("http_status"),
        F.to_date("scraped_at").alias("scrape_date"),
        "ingest_seq",
    )


def merge_daily(rows: DataFrame, order: Column) -> DataFrame:
    """One row per (source_url, UTC day of scraped_at).

    The row first in `order` supplies id, site, run id, version and status;
    the row last in `order` supplies `raw_data` and `scraped_at`.
    """
    keyed = rows.withColumn("scrape_date", F.to_date("scraped_at")).withColumn("_ord", order)
    first = F.min_by(F.struct("id", "source_site", "scrape_run_id", "spider_version", "http_status"), "_ord")
    last = F.max_by(F.struct("raw_data", "scraped_at"), "_ord")
    merged = keyed.groupBy("source_url", "scrape_date").agg(first.alias("_f"), last.alias("_l"))
    return merged.select(
        F.col("_f.id").alias("id"),
        F.col("_f.source_site").alias("source_site"),
        "source_url",
        F.col("_l.raw_data").alias("raw_data"),
        F.col("_l.scraped_at").alias("scraped_at"),
        F.col("_f.scrape_run_id").alias("scrape_run_id"),
        F.col("_f.spider_version").alias("spider_version"),
        F.col("_f.http_status").alias("http_status"),
        "scrape_date",
    )


def bronze_daily_upsert(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge bronze-shaped `batch` rows into `existing` bronze rows.

    Rows of one key are ordered by id: the smallest id keeps its identity
    columns and the largest id supplies the payload and time.  Only the days
    of the batch (a calendar, bounded by its time span) are regrouped; the
    rows of all other days pass through without a shuffle.
    """
    days = [r[0] for r in batch.select(F.to_date("scraped_at")).distinct().collect()]
    touched = F.coalesce(F.to_date("scraped_at").isin(days), F.lit(None in days))
    rows = existing.filter(touched).select(*BRONZE_COLUMNS).unionByName(batch.select(*BRONZE_COLUMNS))
    return existing.filter(~touched).select(*BRONZE_COLUMNS).unionByName(merge_daily(rows, F.col("id")))


def upsert_items(existing: DataFrame, packed: DataFrame) -> DataFrame:
    """Merge packed items (with `ingest_seq`) into existing bronze rows.

    A key already in bronze keeps its id, site, run id and version; the
    latest-arriving item supplies payload and time.  A new key takes all of
    its identity from its first-arriving item.  Keys not in the batch are
    unchanged, and replaying a batch changes nothing.
    """
    old = existing.select(*BRONZE_COLUMNS).withColumn("_ord", F.struct(F.lit(0).alias("src"), F.col("id").alias("seq")))
    new = packed.select(*BRONZE_COLUMNS, F.struct(F.lit(1).alias("src"), F.col("ingest_seq").alias("seq")).alias("_ord"))
    return merge_daily(old.unionByName(new), F.col("_ord"))


def incremental_scan(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Bronze rows stamped strictly after the newest silver `last_seen_at`.

    The high-water mark is one scalar aggregate; it is applied both as a
    partition filter on `scrape_date` (pruning whole days) and as the exact
    row filter.  With an empty silver table every row is returned.
    """
    mark = silver.agg(F.max("last_seen_at")).first()[0]
    return bronze if mark is None else stamped_after(bronze, mark)


def stamped_after(bronze: DataFrame, mark: datetime) -> DataFrame:
    """Bronze rows stamped strictly after `mark`, reading only days from then on."""
    mark_lit = F.lit(mark).cast("timestamp")
    return bronze.filter((F.col("scrape_date") >= F.to_date(mark_lit)) & (F.col("scraped_at") > mark_lit))


def brand_seed_load(seed: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Alias dimension (alias_key, normalized) after loading `seed`.

    Keys are lower-cased, trimmed spellings; the first seed row of a key (in
    file order) gives its target.  Keys already in `existing` are untouched,
    so loading the same seed again adds nothing.
    """
    keyed = seed.select(
        F.lower(F.trim("raw_value")).alias("alias_key"),
        F.col("normalized"),
        F.monotonically_increasing_id().alias("_pos"),
    ).filter((F.col("alias_key") != "") & (F.trim("normalized") != ""))
    loaded = keyed.groupBy("alias_key").agg(F.min_by("normalized", "_pos").alias("normalized"))
    if existing is None:
        return loaded
    kept = existing.select("alias_key", "normalized")
    return kept.unionByName(loaded.join(kept.select("alias_key"), "alias_key", "left_anti"))


def payload_text(raw: Column, key: str) -> Column:
    """One top-level payload field as text, trimmed of any white space."""
    return strip_ws(F.get_json_object(raw, f"$.{key}"))
