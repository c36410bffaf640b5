"""The daily transform: silver refresh, gold reports, data tests, and the
day-by-day silver backfill.

Versions are written whole and published by their completion marker, so a
stopped run leaves the previous version readable and a restart resumes from
the last completed version.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import bronze as bronze_ops
from vitrina.operators import gold, monitor, versions
from vitrina.operators import silver as silver_ops
from vitrina.plans import data_tests
from vitrina.sources import storage

# Days of a backfill that are merged into the stored table together.
DAYS_A_MERGE = 10


def refresh_silver(bronze: DataFrame, silver: DataFrame | None, aliases: DataFrame, as_of: datetime) -> DataFrame:
    """The next silver version: incremental scan, typed and cleaned rows,
    newest per URL, quality filter, lifecycle, merge by URL, then expiry.

    The lifecycle lookup and the merge share one grouping by URL over the
    stored rows and the refreshed rows, so the stored table is shuffled once
    and the batch is computed once.
    """
    if silver is None:
        rows = silver_ops.refreshed_rows(bronze, None, aliases, as_of)
        return silver_ops.expire_listings(rows, as_of)
    batch = bronze_ops.incremental_scan(bronze, silver)
    rows = silver_ops.refreshed_rows(batch, None, aliases, as_of)
    merged = silver_ops.merge_refreshed(silver, rows)
    return silver_ops.expire_listings(merged, as_of)


def gold_reports(silver: DataFrame, as_of: datetime, market: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four report tables.  Pass the written `market` summary to build the
    site comparison and seller analysis from it instead of recomputing it."""
    computed_at = F.lit(as_of).cast("timestamp").alias("computed_at")
    summary = gold.market_summary(silver, as_of)
    if market is None:
        market = summary
    by_site = gold.listings_by_site(silver, as_of)
    summary_table = summary.join(by_site, gold.SEGMENT, "left").select("*", computed_at)
    sellers = gold.seller_analysis(silver, market, as_of).join(
        gold.seller_top_brands(silver, as_of), "seller_name", "left"
    )
    return {
        "gold_market_summary": summary_table,
        "gold_dealer_comparison": gold.dealer_comparison(silver, market, as_of).select("*", computed_at),
        "gold_price_trends": gold.price_trends(silver, as_of),
        "gold_seller_analysis": sellers.select("*", computed_at),
    }


def stack_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """All report rows in one frame: (report, row as JSON)."""
    parts = [df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns)).alias("row"))
             for name, df in reports.items()]
    return reduce(DataFrame.unionByName, parts)


def version_name(as_of: datetime) -> str:
    return "as_of=" + as_of.strftime("%Y%m%dT%H%M%S")


def write_gold(spark: SparkSession, silver: DataFrame, root: str, as_of: datetime) -> dict[str, str]:
    """Rebuild and replace the report tables, the market summary first so the
    two reports that depend on it read the written table."""
    version = version_name(as_of)
    paths = {}
    summary = gold_reports(silver, as_of)["gold_market_summary"]
    paths["gold_market_summary"] = storage.publish_version(summary, f"{root}/gold_market_summary", version)
    market = spark.read.parquet(paths["gold_market_summary"])
    for name, df in gold_reports(silver, as_of, market).items():
        if name != "gold_market_summary":
            paths[name] = storage.publish_version(df, f"{root}/{name}", version)
    return paths


class DataTestError(RuntimeError):
    """Data tests of a daily run failed; nothing was published."""


@dataclass
class FlowResult:
    run_transform: bool
    silver: DataFrame | None
    reports: dict[str, DataFrame]
    summary: DataFrame


def _version_before(spark: SparkSession, folder: str, version: str) -> DataFrame | None:
    """The newest complete version older than `version`, if there is one."""
    older = [v for v in storage.completed_versions(spark, folder) if v < version]
    return spark.read.parquet(f"{folder}/{older[-1]}") if older else None


def _stored_once(spark: SparkSession, folder: str, version: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table stored as `version`, built first unless an earlier attempt completed it."""
    if version not in storage.completed_versions(spark, folder):
        storage.publish_version(build(), folder, version)
    return spark.read.parquet(f"{folder}/{version}")


def append_price_history(spark: SparkSession, bronze: DataFrame, root: str, version: str) -> DataFrame:
    """Store the price changes that bronze gained since the version before.

    `price_history` holds one folder per batch, so a retry replaces its own
    changes and adds none twice.  `last_prices` holds each advert's newest
    sighting, which the next batch compares with instead of reading all
    history again.  Returns the changes of this batch.
    """
    last = _version_before(spark, f"{root}/last_prices", version)
    if last is None:
        seen = silver_ops.price_sightings(bronze)
    else:
        mark = last.agg(F.max("scraped_at")).first()[0]
        seen = last.unionByName(silver_ops.price_sightings(bronze_ops.stamped_after(bronze, mark)))
    changes = _stored_once(spark, f"{root}/price_history", version, lambda: silver_ops.price_changes(seen))
    _stored_once(spark, f"{root}/last_prices", version, lambda: silver_ops.latest_per_listing(seen))
    return changes


def store_listing_versions(spark: SparkSession, typed: DataFrame, root: str, as_of: datetime) -> DataFrame:
    """Extend the advert versions stored under `root` by the sightings stamped
    before `as_of` that the version before did not have.

    Each call stores one whole table named by `as_of`; a retry keeps it.
    """
    version = version_name(as_of)
    before = _version_before(spark, root, version)
    mark = None if before is None else before.agg(F.max("last_seen_at")).first()[0]
    new = typed.filter(F.col("scraped_at") < F.lit(as_of))
    if mark is not None:
        new = new.filter(F.col("scraped_at") > F.lit(mark))
    return _stored_once(spark, root, version, lambda: versions.extend_versions(new, before))


def daily_flow(spark: SparkSession, root: str, run_logs: DataFrame, bronze: DataFrame, aliases: DataFrame,
               runs: DataFrame, as_of: datetime, start: DataFrame | None = None,
               landed_days: list[date] | None = None) -> FlowResult:
    """One daily run, with its tables stored under `root`.

    The latest crawl batch decides whether to transform.  If so, failing data
    tests stop the run with `DataTestError` before anything is written; then
    silver is refreshed and stored once, price changes are appended, and the
    reports are built from the stored silver.  Every table is a version named
    by `as_of`; a retry keeps the versions that are complete.  `start` is the
    silver table to refresh when `root` holds none yet.

    `landed_days` names the days that gained or changed rows since the last run:
    only those are tested, and earlier results are added.  Without it, all days
    are tested.

    `summary` has one row per step: (step, rows, status).
    """
    rollup = monitor.run_rollup(monitor.run_metrics(run_logs))
    started = run_logs.groupBy("batch_id").agg(F.max("started_at").alias("_t"))
    latest = rollup.join(started, "batch_id").orderBy(F.desc_nulls_last("_t"), F.desc("batch_id")).first()
    go = bool(latest and latest["run_transform"])
    steps = [("crawl", int(latest["total_items"]) if latest else 0, "run" if go else "skipped")]
    ddl = "step string, rows bigint, status string"
    if not go:
        return FlowResult(False, None, {}, spark.createDataFrame(steps, ddl))
    tables = [
        data_tests.CheckedTable("bronze", bronze, F.col("scrape_date"), monitor.BRONZE_NOT_NULL, [["id"]]),
        data_tests.CheckedTable("scrape_runs", runs, F.to_date("started_at"), ["id"], [["id"]]),
    ]
    if landed_days is None:
        every = reduce(DataFrame.union, [t.rows.select(t.day.alias("day")) for t in tables]).distinct()
        landed_days = [r["day"] for r in every.filter("day is not null").collect()]
    data_tests.run_data_tests(spark, f"{root}/data_tests", tables, landed_days)
    failing = data_tests.failing_rules(spark, f"{root}/data_tests")
    if failing:
        raise DataTestError(", ".join(failing))
    steps.append(("data_tests", 0, "pass"))
    version = version_name(as_of)
    before = _version_before(spark, f"{root}/silver", version)
    silver = _stored_once(spark, f"{root}/silver", version,
                          lambda: refresh_silver(bronze, start if before is None else before, aliases, as_of))
    tables = {"silver": silver, "price_history": append_price_history(spark, bronze, root, version)}
    reports = {name: spark.read.parquet(path) for name, path in write_gold(spark, silver, root, as_of).items()}
    steps += [(name, df.count(), "ok") for name, df in (tables | reports).items()]
    return FlowResult(True, silver, reports, spark.createDataFrame(steps, ddl))


def _day_end(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + timedelta(days=1)


def _after_mark(rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The `refreshed_days` rows that `incremental_scan` lets through when each
    day is refreshed after the days before it and the `stored` silver table.

    Only the newest sighting of each day comes to the driver.
    """
    newest = F.max("last_seen_at")
    figures = [F.unix_micros(newest).alias("micros"), F.unix_date(F.to_date(newest)).alias("date")]
    mark = stored.agg(*figures).first() if stored is not None else None
    marks = []
    for day in sorted(rows.groupBy(F.unix_micros("updated_at").alias("end")).agg(*figures).collect()):
        scrape_date = day.end // 86_400_000_000 - 1
        if mark is None or mark.micros is None:
            marks.append((day.end, None))
        elif scrape_date >= mark.date:
            marks.append((day.end, mark.micros))
        else:
            continue
        if marks[-1][1] is None or day.micros > mark.micros:
            mark = day
    known = rows.sparkSession.createDataFrame(marks, "_end long, _mark long")
    seen = F.unix_micros("last_seen_at")
    return rows.join(F.broadcast(known), F.unix_micros("updated_at") == F.col("_end")).filter(
        F.col("_mark").isNull() | (seen > F.col("_mark"))).drop("_end", "_mark")


def replay_backfill(spark: SparkSession, bronze: DataFrame, aliases: DataFrame, root: str) -> str | None:
    """Rebuild silver from empty by replaying bronze one UTC day at a time.

    Each day d is refreshed with as_of = d + 1 day and written as version
    `day=<d>`; a restart skips the days whose version is complete.  Bronze is
    read and typed once for all open days.  The stored table is merged with the
    rows of `DAYS_A_MERGE` days at a time, and each day's version is then a
    plain filter of the merged rows.  Returns the path of the final version.
    """
    days = sorted(r[0] for r in bronze.select("scrape_date").distinct().collect())
    done = set(storage.completed_versions(spark, root))
    name = lambda day: f"day={day.isoformat()}"
    path = lambda day: f"{root.rstrip('/')}/{name(day)}"
    open_days = [day for day in days if name(day) not in done]
    if not open_days:
        return path(days[-1]) if days else None
    first = days.index(open_days[0])
    current = path(days[first - 1]) if first else None
    scratch = storage.scratch_folder(spark, "replay")
    rows = silver_ops.refreshed_days(bronze.filter(F.col("scrape_date") >= F.lit(days[first])), aliases)
    merges = [days[i:i + DAYS_A_MERGE] for i in range(first, len(days), DAYS_A_MERGE)]
    merge_no = sum((F.col("updated_at") > F.lit(_day_end(merge[-1]))).cast("int") for merge in merges)
    rows = rows.withColumn("_merge", merge_no)
    rows.write.partitionBy("_merge").parquet(f"{scratch}/rows")
    stored = spark.read.parquet(current) if current else None
    fresh = _after_mark(spark.read.schema(rows.schema).parquet(f"{scratch}/rows"), stored)
    for i, merge in enumerate(merges):
        both = fresh.filter(F.col("_merge") == i).drop("_merge")
        if current:
            both = spark.read.parquet(current).unionByName(both)
        silver_ops.silver_spells(both, [_day_end(day) for day in merge]).write.parquet(f"{scratch}/spells={i}")
        spells = spark.read.parquet(f"{scratch}/spells={i}")
        for day in merge:
            if name(day) not in done:
                storage.publish_version(silver_ops.silver_at(spells, _day_end(day)), root, name(day))
        current = path(merge[-1])
    storage.delete_own(spark, scratch)
    return current
