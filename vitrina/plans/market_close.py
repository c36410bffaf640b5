"""Closing the market day after day, with all tables of a day published at once.

A closed day consists of several tables: the current listings, the day's price
changes and four reports.  They are written to a folder of their own, which no
reader looks at until the day's record names it.  The record is written last,
so a day is published whole or not at all.  A run that was stopped leaves an
unnamed folder behind; the next run closes that day anew and goes on from there.
"""

from __future__ import annotations

import uuid
from collections import deque
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import monitor
from vitrina.operators import silver as silver_ops
from vitrina.plans.refresh import gold_reports
from vitrina.sources import storage

# Days whose reports are written side by side.
DAYS_AT_ONCE = 4
COUNTS = ["new_listings", "price_changes", "expired", "active", "market_segments"]
_RECORD = "day date, status string, failed_rules array<string>, folder string, " + ", ".join(f"{c} bigint" for c in COUNTS)


def closing_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per finished day: status, failed rules, counts, and the folder of
    its tables if it was published."""
    days = storage.completed_versions(spark, f"{root}/days")
    if not days:
        return spark.createDataFrame([], _RECORD)
    return spark.read.schema(_RECORD).parquet(*[f"{root}/days/{d}" for d in days])


def closed_table(spark: SparkSession, root: str, name: str, until: date | None = None) -> DataFrame | None:
    """Table `name` as of the last published day, or the last one up to `until`.

    The names are listings, price_changes and the four reports.  Price changes
    of all published days come together.  None if no day has been published.
    """
    published = closing_records(spark, root).filter("status = 'published'").orderBy("day").collect()  # one row per day
    folders = [r["folder"] for r in published if until is None or r["day"] <= until]
    if not folders:
        return None
    return spark.read.parquet(*[f"{f}/{name}" for f in (folders if name == "price_changes" else folders[-1:])])


def gate_days(sightings: DataFrame, runs: DataFrame, days: list[date]) -> dict[date, tuple[str, list[str]]]:
    """(status, failed rules) of each day: 'skipped' if its successful crawls
    found nothing, 'failed' if its sightings break a data test, else 'open'.

    All days are judged together, each by its own rows alone.
    """
    found = runs.filter(F.col("status") == "completed").groupBy(F.to_date("started_at").alias("day")).agg(F.sum("listings_found").alias("n"))
    crawled = {r["day"] for r in found.filter("n > 0").collect()}
    failures: dict[date, list[str]] = {}
    for r in monitor.bronze_failures_by_day(sightings.filter(F.col("scrape_date").isin(days))).collect():  # a row per day and rule
        failures.setdefault(r["day"], []).append(r["rule"])
    return {
        d: ("skipped", []) if d not in crawled else ("failed", sorted(failures[d])) if d in failures else ("open", [])
        for d in days
    }


def next_listings(stored: DataFrame, rows: DataFrame, as_of: datetime) -> DataFrame:
    """`stored` listings with the day's `rows` in place of theirs, then expired.

    Four further columns tell the day's news of each listing: is_new,
    has_new_price, price_before and has_expired.
    """
    old, new = (lambda c: F.col(f"old.{c}")), (lambda c: F.col(f"new.{c}"))
    came, was = new("source_url").isNotNull(), old("source_url").isNotNull()
    first = F.coalesce(old("first_seen_at"), new("first_seen_at"))
    carried = {"first_seen_at": first, "days_on_market": silver_ops.whole_days(first, new("last_seen_at"))}
    merged = stored.alias("old").join(rows.alias("new"), old("source_url") == new("source_url"), "full").select(
        *[F.when(came, carried.get(c, new(c))).otherwise(old(c)).alias(c) for c in silver_ops.SILVER_COLUMNS],
        (came & ~was).alias("is_new"),
        (came & was & ~old("price_usd").eqNullSafe(new("price_usd"))).alias("has_new_price"),
        old("price_usd").alias("price_before"),
    )
    aged = silver_ops.expire_listings(merged.withColumn("has_expired", F.col("is_active")), as_of)
    return aged.withColumn("has_expired", F.col("has_expired") & ~F.col("is_active"))


def _write_reports(spark: SparkSession, folder: str, as_of: datetime) -> dict[str, int]:
    """Write the price changes and reports that belong to the day's stored
    listings in `folder`; returns the day's counts."""
    listings = spark.read.parquet(f"{folder}/listings")
    silver = listings.select(*silver_ops.SILVER_COLUMNS)
    gold_reports(silver, as_of)["gold_market_summary"].write.parquet(f"{folder}/gold_market_summary")
    market = spark.read.parquet(f"{folder}/gold_market_summary")
    tables = {name: df for name, df in gold_reports(silver, as_of, market).items() if name != "gold_market_summary"}
    tables["price_changes"] = listings.filter("has_new_price").select(
        "listing_id", "source_url", F.col("last_seen_at").alias("recorded_at"), "price_before", "price_usd"
    )
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")
    news = {"new_listings": "is_new", "price_changes": "has_new_price", "expired": "has_expired", "active": "is_active"}
    counts = listings.agg(*[F.count_if(c).alias(name) for name, c in news.items()]).first().asDict()
    return counts | {"market_segments": market.count()}


def close_market(spark: SparkSession, root: str, sightings: DataFrame, runs: DataFrame, aliases: DataFrame,
                 start: DataFrame, days: list[date]) -> DataFrame:
    """Close each of `days` in order under `root`; returns all records.

    A day is skipped if its successful crawls found nothing, and fails if its
    sightings break a data test; neither changes the stored tables, and its
    rows are never loaded later.  Days up to the last finished one are left as
    they are.  `start` is the listing table before the first day.

    A day needs only the listings of the day before, so the reports of some days
    are written side by side.  Their records still follow the order of the days.
    """
    finished = closing_records(spark, root).agg(F.max("day")).first()[0]
    to_do = [d for d in sorted(days) if finished is None or d > finished]
    gates = gate_days(sightings, runs, to_do)
    stored = closed_table(spark, root, "listings") or start
    with ThreadPoolExecutor(DAYS_AT_ONCE) as pool:
        waiting: deque = deque()

        def record_next() -> None:
            day, status, failed, folder, reports = waiting.popleft()
            counts = reports.result() if reports else dict.fromkeys(COUNTS)
            row = spark.createDataFrame([(day, status, failed, folder, *[counts[c] for c in COUNTS])], _RECORD)
            storage.publish_version(row.coalesce(1), f"{root}/days", f"day={day}")

        for day in to_do:
            status, failed = gates[day]
            folder = reports = None
            if status == "open":
                status, folder = "published", f"{root}/tables/{day}-{uuid.uuid4().hex}"
                as_of = datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + timedelta(days=1)
                rows = silver_ops.refreshed_rows(sightings.filter(F.col("scrape_date") == F.lit(day)), None, aliases, as_of)
                next_listings(stored, rows, as_of).write.parquet(f"{folder}/listings")
                stored = spark.read.parquet(f"{folder}/listings")
                reports = pool.submit(_write_reports, spark, folder, as_of)
            waiting.append((day, status, failed, folder, reports))
            if len(waiting) > DAYS_AT_ONCE:
                record_next()
        while waiting:
            record_next()
    return closing_records(spark, root)
