"""Quality and monitoring reports: table status, data tests, freshness, crawl
runs, site probes, listing search and page audits."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina import config
from vitrina.operators.silver import broken_rule, latest_page_facts

GIVE_UP_MARKERS = ("Gave up retrying", "closespider_timeout", "closespider_errorcount")


def _status_row(df: DataFrame, name: str, ts: Column) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("total_registros"), F.max(ts).alias("ultimo_registro")).select(
        F.lit(name).alias("tabla"), "total_registros", "ultimo_registro"
    )


def system_status(bronze: DataFrame, silver: DataFrame, market: DataFrame, computed_at: datetime) -> DataFrame:
    """Row count and newest time of bronze, silver, active silver and the summary."""
    parts = [
        _status_row(bronze, "bronze", F.col("scraped_at")),
        _status_row(silver, "silver", F.col("updated_at")),
        _status_row(silver.filter(F.col("is_active")), "silver_activos", F.col("updated_at")),
        _status_row(market, "gold_market_summary", F.lit(computed_at).cast("timestamp")),
    ]
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn(
        "ultimo_registro", F.when(F.col("total_registros") > 0, F.col("ultimo_registro"))
    )


def listings_per_site(silver: DataFrame) -> DataFrame:
    """Current listings and latest first sighting per site, largest first."""
    return silver.groupBy("source_site").agg(
        F.count(F.lit(1)).alias("total"), F.max("first_seen_at").alias("ultimo")
    ).orderBy(F.desc("total"), "source_site")


def constraint_checks(tables: dict[str, DataFrame], not_null: dict[str, list[str]],
                      unique: dict[str, list[str]]) -> DataFrame:
    """Failing row counts of `not_null` and `unique` data tests.

    Null counts for a table come from one pass; a unique test counts the
    non-null values that occur more than once.
    """
    parts = []
    for table, cols in not_null.items():
        agg = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(f"not_null_{table}_{c}").alias("rule"), F.col(c).alias("failures")) for c in cols
        ])).alias("_r")).select("_r.*"))
    for table, cols in unique.items():
        for c in cols:
            dupes = tables[table].filter(F.col(c).isNotNull()).groupBy(c).count().filter("count > 1")
            parts.append(dupes.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(f"unique_{table}_{c}").alias("rule"), "failures"))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


BRONZE_NOT_NULL = ["id", "source_site", "source_url", "raw_data", "scraped_at"]


def bronze_data_tests(bronze: DataFrame, runs: DataFrame) -> DataFrame:
    """The bronze and run-table tests of the daily flow."""
    return constraint_checks(
        {"bronze": bronze, "scrape_runs": runs},
        not_null={"bronze": BRONZE_NOT_NULL, "scrape_runs": ["id"]},
        unique={"bronze": ["id"], "scrape_runs": ["id"]},
    )


def bronze_failures_by_day(bronze: DataFrame) -> DataFrame:
    """(day, rule, failures) of the bronze tests that fail on the rows of each
    `scrape_date` taken alone."""
    nulls = bronze.groupBy("scrape_date").agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in BRONZE_NOT_NULL])
    rules = F.explode(F.array(*[
        F.struct(F.lit(f"not_null_bronze_{c}").alias("rule"), F.col(c).alias("failures")) for c in BRONZE_NOT_NULL
    ]))
    repeated = bronze.filter(F.col("id").isNotNull()).groupBy("scrape_date", "id").count().filter("count > 1")
    per_day = repeated.groupBy("scrape_date").agg(F.count(F.lit(1)).alias("failures"))
    return nulls.select(F.col("scrape_date").alias("day"), rules.alias("_r")).select("day", "_r.*").unionByName(
        per_day.select(F.col("scrape_date").alias("day"), F.lit("unique_bronze_id").alias("rule"), "failures")
    ).filter("failures > 0")


def source_freshness(bronze: DataFrame, as_of: datetime) -> DataFrame:
    """Age of the newest bronze sighting: pass, warn past 30 h, error past 48 h."""
    newest = bronze.agg(F.max("scraped_at").alias("max_scraped_at"))
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("max_scraped_at")) / 3.6e9
    return newest.select("max_scraped_at", age.alias("age_hours")).withColumn(
        "status",
        F.when(F.col("age_hours").isNull() | (F.col("age_hours") > config.FRESHNESS_ERROR_HOURS), "error")
        .when(F.col("age_hours") > config.FRESHNESS_WARN_HOURS, "warn")
        .otherwise("pass"),
    )


def _counter(log: Column, name: str) -> Column:
    pattern = "'" + name.replace("/", "/") + r"': ([0-9]+)"
    return F.nullif(F.regexp_extract(log, pattern, 1), F.lit("")).try_cast("bigint")


def run_metrics(run_logs: DataFrame) -> DataFrame:
    """Counters, duration and a failure verdict from each crawl's log text.

    A run failed on a non-zero exit, or when it gathered no items and its log
    shows a give-up marker.
    """
    log = F.col("log")
    items = _counter(log, "item_scraped_count")
    gave_up = reduce(lambda a, b: a | b, [F.coalesce(log.contains(m), F.lit(False)) for m in GIVE_UP_MARKERS])
    failed = F.coalesce(F.col("exit_code") != 0, F.lit(False)) | ((F.coalesce(items, F.lit(0)) == 0) & gave_up)
    duration = F.round((F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1e6, 1)
    return run_logs.select(
        "batch_id", "source_site", "started_at",
        items.alias("item_scraped_count"),
        _counter(log, "response_error_count").alias("response_error_count"),
        _counter(log, "downloader/request_count").alias("downloader_request_count"),
        duration.alias("duration_s"),
        failed.alias("failed"),
    )


def run_rollup(runs: DataFrame) -> DataFrame:
    """Per crawl batch: successful sites, items gathered, and whether the
    transform should run (not when no items were gathered)."""
    ok = ~F.col("failed")
    agg = runs.groupBy("batch_id").agg(
        F.count_if(ok).alias("_ok"),
        F.coalesce(F.sum(F.when(ok, F.coalesce("item_scraped_count", F.lit(0)))), F.lit(0)).cast("bigint").alias("total_items"),
    )
    has_items = F.col("total_items") > 0
    return agg.select(
        "batch_id",
        F.when(has_items, F.col("_ok")).otherwise(F.lit(0)).cast("bigint").alias("spiders_ok"),
        "total_items",
        has_items.alias("run_transform"),
    )


def source_health(probes: DataFrame, min_body: int = 100) -> DataFrame:
    """A probe is ok when it exited 0 with a body over `min_body` characters."""
    ok = F.coalesce((F.col("exit_code") == 0) & (F.length("body") > min_body), F.lit(False))
    return probes.groupBy("source_site", "checked_at").agg(F.max(ok.cast("int")).alias("_ok")).select(
        "source_site", "checked_at", F.when(F.col("_ok") == 1, "ok").otherwise("error").alias("status")
    )


def failing_sites(health: DataFrame) -> DataFrame:
    """Sites in error per probe time."""
    return health.filter(F.col("status") == "error").groupBy("checked_at").agg(
        F.array_sort(F.collect_set("source_site")).alias("failing_sites")
    )


def listing_search(silver: DataFrame, brand: str, model: str, year: int) -> DataFrame:
    """Listings whose brand and model contain the texts (ignoring case) and
    whose year is exact, cheapest first."""
    hit = (
        F.lower("brand").contains(brand.lower())
        & F.lower("model").contains(model.lower())
        & (F.col("year") == year)
    )
    return silver.filter(hit).select(
        "listing_id", "source_site", "brand", "model", "year", "price_usd", "mileage_km",
        "location_city", "source_url",
    ).orderBy(F.asc_nulls_last("price_usd"), "listing_id")


def listing_audit(silver: DataFrame, facts: DataFrame) -> DataFrame:
    """Stored marketplace mileage and city beside what the stored page title says.

    `verdict` is OK when the stored mileage, as text, occurs in the page's
    comma-free figure; `exact_match` compares the numbers.
    """
    pages = latest_page_facts(facts).select(
        F.col("request_url").alias("source_url"),
        F.regexp_replace("km_text", ",", "").alias("page_km_text"),
        F.col("km").alias("_page_km"),
        F.col("city").alias("page_city"),
    )
    rows = silver.filter(F.col("source_site") == "mercadoauto").join(pages, "source_url", "left")
    ok = F.coalesce(F.col("page_km_text").contains(F.col("mileage_km").cast("string")), F.lit(False))
    return rows.select(
        "listing_id", "mileage_km", "page_km_text", "location_city", "page_city",
        F.when(ok, "OK").otherwise("DIFF").alias("verdict"),
        F.coalesce(F.col("mileage_km") == F.col("_page_km"), F.lit(False)).alias("exact_match"),
    )



def suspect_mileage(silver: DataFrame, facts: DataFrame, as_of: datetime, most_km: int = config.PAGE_KM_MAX,
                    most_km_a_year: int = config.KM_A_YEAR_MAX) -> DataFrame:
    """Active listings with more mileage than a vehicle of their age can have,
    beside the figure on their stored page.

    New and future model years count as one year old; without a year only
    `most_km` applies.  Of several pages the latest that states a mileage
    counts, then the smallest text.
    """
    age = F.greatest(F.lit(as_of.year) - F.col("year"), F.when(F.col("year").isNotNull(), 1))
    too_much = (F.col("mileage_km") > most_km) | F.coalesce(F.col("mileage_km") > most_km_a_year * age, F.lit(False))
    suspects = silver.filter(F.col("is_active") & too_much).select("listing_id", "source_url", "year", "mileage_km")
    newest_first = F.struct((-F.unix_micros("fetched_at")).alias("t"), "km_text")
    pages = facts.filter(F.col("km_text").isNotNull()).groupBy(F.col("request_url").alias("source_url")).agg(
        F.min_by(F.struct("km_text", "km"), newest_first).alias("_page")
    )
    return suspects.join(pages, "source_url", "left").select(
        "listing_id", "source_url", "year", "mileage_km", F.col("_page.km_text").alias("page_km_text"), F.col("_page.km").alias("page_km")
    )


def crawl_gaps(runs: DataFrame, sightings: DataFrame) -> DataFrame:
    """UTC days on which a site's crawls report success but landed nothing.

    A run belongs to the day it started on.  `listings_found` is what the runs
    claim to have found: 0 for an empty crawl, more if rows were lost.
    """
    succeeded = runs.filter(F.col("status") == "completed").groupBy(
        F.col("spider_name").alias("source_site"), F.to_date("started_at").alias("day")
    ).agg(F.count(F.lit(1)).alias("runs"), F.coalesce(F.sum("listings_found"), F.lit(0)).alias("listings_found"))
    landed = sightings.select("source_site", F.col("scrape_date").alias("day")).distinct()
    return succeeded.join(landed, ["source_site", "day"], "left_anti")


def crawl_run_trace(runs: DataFrame, typed: DataFrame, as_of: datetime) -> DataFrame:
    """How many of each crawl run's sightings landed, passed the quality rules,
    and were the first of their advert.

    `typed` holds sightings as `typed_listings` reads them; copies with the same
    id count once.  Sightings whose run is unknown get a row of their own per
    run id, null included.
    """
    judged = typed.dropDuplicates(["id"]).withColumn("_broken", broken_rule(as_of)).select(
        F.col("scrape_run_id").alias("run_id"), "source_url", "scraped_at", "id", "_broken"
    )
    firsts = judged.filter("_broken is null").groupBy("source_url").agg(F.min_by(F.struct("run_id"), F.struct("scraped_at", "id")).alias("_run"))
    found = {"landed": F.lit(True), "kept": F.col("_broken").isNull(), **{f"bad_{r}": F.col("_broken") == r for r in ("price", "year", "city")}}
    counts = judged.groupBy("run_id").agg(*[F.count_if(c).alias(name) for name, c in found.items()], F.lit(0).cast("long").alias("new_adverts"))
    new = firsts.groupBy("_run.run_id").agg(*[F.lit(0).cast("long").alias(name) for name in found], F.count(F.lit(1)).alias("new_adverts"))
    columns = [*found, "new_adverts"]
    traced = counts.unionByName(new).groupBy("run_id").agg(*[F.sum(c).alias(c) for c in columns])
    known = runs.select("id", F.col("spider_name").alias("source_site"), "started_at", "status", "listings_found")
    return known.join(traced, known["id"] == traced["run_id"], "full").select(
        F.coalesce("id", "run_id").alias("run_id"), F.col("id").isNotNull().alias("known"), "source_site", "started_at", "status",
        "listings_found", *[F.coalesce(c, F.lit(0)).alias(c) for c in columns],
    )
