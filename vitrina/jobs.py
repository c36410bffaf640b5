"""Runnable jobs over a folder of listing tables.

Each function takes a SparkSession and the folder holding the tables
(`<base>/<table>.parquet`) and returns the job's result as a lazy DataFrame.
Parameters such as `as_of` default to the refresh instants of the stored
tables and can be overridden.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from vitrina import config
from vitrina.config import utc
from vitrina.operators import (
    approx, bronze, cleanse, extract, gold, identity, market, market_history as history, models, monitor, pricing, silver, versions,
)
from vitrina.plans import data_tests, ingest, market_close, refresh
from vitrina.sources import storage
from vitrina.sources.tables import read_table, table_path
from vitrina.streaming import items as stream_items
from vitrina.streaming import windows as stream_windows

# Instant of the last silver refresh of the stored tables; reports run then.
REPORT_AS_OF = utc(2024, 3, 11)
# End of the stored crawl period, used by cleansing and silver rules.
CRAWL_END = utc(2024, 4, 1)


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _wide(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table whose rows each get heavy narrow work (every field parsed, the
    JSON payload read, or the page parsed), spread over all cores if small."""
    return read_table(spark, base, name, spread=True)


# ---- cleansing -----------------------------------------------------------

def validate_items(spark, base):
    return cleanse.validate_items(_t(spark, base, "raw_items")).select("ingest_seq", "is_valid", "reject_reason")


def normalize_brands(spark, base):
    return cleanse.normalize_brands(_t(spark, base, "raw_items")).select("ingest_seq", "brand")


def normalize_prices(spark, base):
    return cleanse.normalize_prices(_t(spark, base, "raw_items")).select("ingest_seq", "price_usd")


def normalize_mileage(spark, base):
    return cleanse.normalize_mileage(_t(spark, base, "raw_items")).select("ingest_seq", "mileage_km")


def normalize_years(spark, base, as_of: datetime = CRAWL_END):
    return cleanse.normalize_years(_t(spark, base, "raw_items"), as_of).select("ingest_seq", "year")


def normalize_categories(spark, base):
    return cleanse.normalize_categories(_t(spark, base, "raw_items")).select("ingest_seq", "condition", "transmission")


def normalize_text(spark, base):
    return cleanse.normalize_text(_t(spark, base, "raw_items")).select("ingest_seq", "model", "description")


def fingerprint_items(spark, base, as_of: datetime = CRAWL_END):
    return cleanse.normalize_items(_wide(spark, base, "raw_items"), as_of).select("ingest_seq", "dedup_hash")


def _flat(df: DataFrame) -> DataFrame:
    """Arrays and maps rendered as JSON text (maps with sorted keys), so every
    output column is a scalar."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, MapType):
            cols.append(F.to_json(F.map_from_entries(F.array_sort(F.map_entries(F.col(f.name))))).alias(f.name))
        elif isinstance(f.dataType, ArrayType):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def cleanse_items(spark, base, as_of: datetime = CRAWL_END):
    return _flat(cleanse.cleanse_items(_wide(spark, base, "raw_items"), as_of))


def rejected_items_report(spark, base):
    return cleanse.rejected_items_report(_t(spark, base, "raw_items"))


def brand_alias_coverage(spark, base):
    return cleanse.brand_alias_coverage(_t(spark, base, "raw_items"), _t(spark, base, "brand_aliases"))


# ---- gold ----------------------------------------------------------------

def market_summary(spark, base, as_of: datetime = REPORT_AS_OF):
    return gold.market_summary(_t(spark, base, "silver_listings"), as_of)


def site_distribution(spark, base, as_of: datetime = REPORT_AS_OF):
    return gold.site_distribution(_t(spark, base, "silver_listings"), as_of)


def dealer_comparison(spark, base, as_of: datetime = REPORT_AS_OF):
    silver = _t(spark, base, "silver_listings")
    return gold.dealer_comparison(silver, gold.segment_means(silver, as_of), as_of)


def price_trends(spark, base, as_of: datetime = REPORT_AS_OF):
    return gold.price_trends(_t(spark, base, "silver_listings"), as_of)


def seller_analysis(spark, base, as_of: datetime = REPORT_AS_OF):
    silver = _t(spark, base, "silver_listings")
    return gold.seller_analysis(silver, gold.segment_means(silver, as_of), as_of)


def seller_top_brands(spark, base, as_of: datetime = REPORT_AS_OF):
    return gold.seller_top_brands(_t(spark, base, "silver_listings"), as_of)


def active_listings(spark, base, as_of: datetime = REPORT_AS_OF):
    silver = _t(spark, base, "silver_listings")
    return gold.active_listings(silver, gold.segment_means(silver, as_of))


# ---- bronze ----------------------------------------------------------------

# Start of the bronze rows treated as the latest batch by bronze_daily_upsert.
BRONZE_BATCH_START = utc(2024, 3, 11)
# Instants of the link revisit check and the freshness check.
LINKS_AS_OF = utc(2024, 3, 21)
FRESHNESS_AS_OF = utc(2024, 3, 22)


def bronze_pack(spark, base, as_of: datetime = CRAWL_END):
    return bronze.bronze_pack(cleanse.cleanse_items(_wide(spark, base, "raw_items"), as_of))


def bronze_daily_upsert(spark, base, batch_start: datetime = BRONZE_BATCH_START):
    rows = _t(spark, base, "bronze_listings")
    is_batch = F.col("scraped_at") >= F.lit(batch_start)
    return bronze.bronze_daily_upsert(rows.filter(~is_batch), rows.filter(is_batch))


def item_batch_ingest(spark, base, as_of: datetime = CRAWL_END):
    return ingest.ingest_items(_wide(spark, base, "raw_items"), _t(spark, base, "bronze_listings"), as_of).bronze


def stored_pages_ingest(spark, base, as_of: datetime = CRAWL_END):
    return ingest.ingest_pages(_wide(spark, base, "listing_pages"), _t(spark, base, "bronze_listings"), as_of).bronze


def incremental_scan(spark, base):
    return bronze.incremental_scan(_t(spark, base, "bronze_listings"), _t(spark, base, "silver_listings"))


def brand_seed_load(spark, base):
    return bronze.brand_seed_load(_t(spark, base, "brand_aliases"))


# ---- silver ----------------------------------------------------------------

def typed_listings(spark, base):
    return silver.typed_listings(_wide(spark, base, "bronze_listings")).select(
        "id", "source_url", "scraped_at", "brand", "model", "year", "price_usd", "mileage_km", "transmission",
        "body_type", "fuel_type", "color", "doors", "condition", "location_city", "location_province",
        "seller_name", "title", "description", "dedup_hash",
    )


def brand_lookup_join(spark, base):
    typed = silver.typed_listings(_wide(spark, base, "bronze_listings"))
    return silver.brand_lookup_join(typed, _t(spark, base, "brand_aliases")).select("id", "brand")


def clean_models(spark, base):
    return silver.clean_models(silver.typed_listings(_wide(spark, base, "bronze_listings"))).select("id", "model")


def latest_per_listing(spark, base):
    return silver.latest_per_listing(_t(spark, base, "bronze_listings")).select("source_url", "id", "scraped_at")


def quality_filter(spark, base, as_of: datetime = CRAWL_END):
    return silver.quality_filter(silver.typed_listings(_wide(spark, base, "bronze_listings")), as_of).select("id")


def listing_lifecycle(spark, base, as_of: datetime = CRAWL_END):
    stored = _t(spark, base, "silver_listings")
    batch = bronze.incremental_scan(_wide(spark, base, "bronze_listings"), stored)
    rows = silver.refreshed_rows(batch, stored, _t(spark, base, "brand_aliases"), as_of)
    return rows.select("source_url", "listing_id", "first_seen_at", "last_seen_at", "days_on_market",
                       "is_active", "deactivated_at", "doors")


def silver_merge(spark, base, as_of: datetime = CRAWL_END):
    stored = _t(spark, base, "silver_listings")
    batch = bronze.incremental_scan(_wide(spark, base, "bronze_listings"), stored)
    rows = silver.refreshed_rows(batch, None, _t(spark, base, "brand_aliases"), as_of)
    return silver.merge_refreshed(stored, rows)


def silver_daily_refresh(spark, base, as_of: datetime = CRAWL_END):
    return refresh.refresh_silver(
        _wide(spark, base, "bronze_listings"), _t(spark, base, "silver_listings"), _t(spark, base, "brand_aliases"), as_of
    )


def expire_listings(spark, base, as_of: datetime = REPORT_AS_OF):
    return silver.expire_listings(_t(spark, base, "silver_listings"), as_of).select(
        "listing_id", "is_active", "deactivated_at", "last_seen_at"
    )


def price_history(spark, base):
    return silver.price_history(_wide(spark, base, "bronze_listings")).drop("source_url")


def repair_listings(spark, base, as_of: datetime = CRAWL_END):
    facts = extract.og_title_facts(_t(spark, base, "listing_pages"))
    return silver.repair_listings(_t(spark, base, "silver_listings"), facts, as_of).select(
        "listing_id", "mileage_km", "location_city", "updated_at"
    )


def listing_episodes(spark, base):
    return silver.listing_episodes(_t(spark, base, "bronze_listings"))


def silver_backfill_replay(spark, base):
    """Silver rebuilt from empty, one stored version per day of bronze."""
    final = refresh.replay_backfill(
        spark, _wide(spark, base, "bronze_listings"), _t(spark, base, "brand_aliases"), storage.scratch_folder(spark, "backfill")
    )
    if final is None:
        return silver.backfill_state(_t(spark, base, "bronze_listings"))
    return spark.read.parquet(final).select("source_url", "first_seen_at", "last_seen_at", "is_active", "days_on_market")


def gold_refresh(spark, base, as_of: datetime = REPORT_AS_OF):
    """The four report tables of one refresh, stacked with a `report` column."""
    paths = refresh.write_gold(spark, _t(spark, base, "silver_listings"), storage.scratch_folder(spark, "gold"), as_of)
    return refresh.stack_reports({name: spark.read.parquet(path) for name, path in paths.items()})


def daily_flow_run(spark, base, as_of: datetime = CRAWL_END):
    """One whole daily run into a scratch folder: a row per step."""
    return refresh.daily_flow(
        spark, storage.scratch_folder(spark, "daily"), run_logs=_t(spark, base, "run_logs"),
        bronze=_wide(spark, base, "bronze_listings"), aliases=_t(spark, base, "brand_aliases"),
        runs=_t(spark, base, "scrape_runs"), as_of=as_of, start=_t(spark, base, "silver_listings"),
    ).summary


# ---- more market analytics -----------------------------------------------------

def brand_market_share(spark, base, as_of: datetime = REPORT_AS_OF):
    return market.brand_market_share(_t(spark, base, "silver_listings"), as_of)


def depreciation_curve(spark, base, as_of: datetime = REPORT_AS_OF):
    return market.depreciation_curve(_t(spark, base, "silver_listings"), as_of)


def price_drop_alerts(spark, base):
    return market.price_drop_alerts(_wide(spark, base, "bronze_listings"))


def cross_site_duplicates(spark, base):
    return market.cross_site_duplicates(_t(spark, base, "silver_listings"))


def new_listings_per_day(spark, base):
    return market.new_listings_per_day(_t(spark, base, "silver_listings"))


def inventory_turnover(spark, base):
    return market.inventory_turnover(_t(spark, base, "silver_listings"))


def excluded_city_leaks(spark, base):
    return market.excluded_city_leaks(_t(spark, base, "bronze_listings"))


def segment_price_changes(spark, base):
    return market.segment_price_changes(_wide(spark, base, "bronze_listings"))


def seller_site_overlap(spark, base, as_of: datetime = REPORT_AS_OF):
    return market.seller_site_overlap(_t(spark, base, "silver_listings"), as_of)


def rolling_segment_price(spark, base):
    return market.rolling_segment_price(_wide(spark, base, "bronze_listings"))


def inventory_age_mix(spark, base, as_of: datetime = REPORT_AS_OF):
    return market.inventory_age_mix(_t(spark, base, "silver_listings"), as_of)


def price_cut_speed(spark, base):
    return market.price_cut_speed(_wide(spark, base, "bronze_listings"))


def field_completeness(spark, base):
    return market.field_completeness(_t(spark, base, "silver_listings"))


# ---- monitoring ------------------------------------------------------------------

def system_status(spark, base, as_of: datetime = REPORT_AS_OF):
    stored = _t(spark, base, "silver_listings")
    return monitor.system_status(_t(spark, base, "bronze_listings"), stored, gold.segment_means(stored, as_of), as_of)


def listings_per_site(spark, base):
    return monitor.listings_per_site(_t(spark, base, "silver_listings"))


def constraint_checks(spark, base):
    return monitor.bronze_data_tests(_t(spark, base, "bronze_listings"), _t(spark, base, "scrape_runs"))


def source_freshness(spark, base, as_of: datetime = FRESHNESS_AS_OF):
    return monitor.source_freshness(_t(spark, base, "bronze_listings"), as_of)


def run_metrics(spark, base):
    return monitor.run_metrics(_t(spark, base, "run_logs"))


def run_rollup(spark, base):
    return monitor.run_rollup(monitor.run_metrics(_t(spark, base, "run_logs")))


def source_health(spark, base):
    return monitor.source_health(_t(spark, base, "site_probes"))


def listing_search(spark, base, brand: str = "toyota", model: str = "trekka", year: int = 2021):
    return monitor.listing_search(_t(spark, base, "silver_listings"), brand, model, year)


def listing_audit(spark, base):
    facts = extract.og_title_facts(_t(spark, base, "listing_pages"))
    return monitor.listing_audit(_t(spark, base, "silver_listings"), facts)


# ---- extraction --------------------------------------------------------------------

def listing_links(spark, base):
    return extract.listing_links(_t(spark, base, "listing_pages")).select("request_url", "url")


def pagination_expand(spark, base):
    return extract.pagination_expand(_t(spark, base, "listing_pages"))


def canonical_urls(spark, base):
    return extract.canonical_urls(_t(spark, base, "listing_pages"))


def unseen_listings(spark, base, as_of: datetime = LINKS_AS_OF):
    links = extract.listing_links(_t(spark, base, "listing_pages"))
    return extract.unseen_listings(links, _t(spark, base, "bronze_listings"), as_of)


def jsonld_entities(spark, base):
    return extract.jsonld_entities(_wide(spark, base, "listing_pages"))


def og_title_facts(spark, base):
    return extract.og_title_facts(_t(spark, base, "listing_pages"))


def spec_maps(spark, base):
    return _flat(extract.spec_maps(_wide(spark, base, "listing_pages")))


def page_text(spark, base):
    return extract.page_text(_wide(spark, base, "listing_pages"))


def listing_cards(spark, base):
    return extract.listing_cards(_wide(spark, base, "listing_pages"))


def card_fields(spark, base):
    return extract.card_fields(_wide(spark, base, "listing_pages"))


def marketplace_items(spark, base):
    return _flat(extract.marketplace_items(_wide(spark, base, "listing_pages")))


def dealer_items(spark, base):
    return _flat(extract.dealer_items(_wide(spark, base, "listing_pages")))


# ---- streaming, sketches, identity, models ---------------------------------------

def streaming_bronze_upsert(spark, base):
    return stream_items.streaming_bronze_upsert(spark, table_path(base, "raw_items"))


def streaming_listing_state(spark, base):
    return stream_items.streaming_listing_state(spark, table_path(base, "raw_items"))


def daily_price_windows(spark, base):
    """Daily windows of the sightings that came in time.  The stored table also
    counts the late ones per day and site."""
    path = storage.scratch_folder(spark, "price-windows")
    stream_windows.count_windows(_t(spark, base, "raw_items")).write.parquet(path)
    on_time, _ = stream_windows.split_windows(spark.read.parquet(path))
    return on_time


def approx_segment_median_price(spark, base, as_of: datetime = REPORT_AS_OF):
    return approx.approx_segment_median_price(_t(spark, base, "silver_listings"), as_of)


def approx_distinct_sellers(spark, base):
    return approx.approx_distinct_sellers(_t(spark, base, "silver_listings"))


def heavy_hitter_sellers(spark, base):
    return approx.heavy_hitter_sellers(_t(spark, base, "raw_items"))


def vehicle_identity_clusters(spark, base):
    return identity.vehicle_identity_clusters(_t(spark, base, "bronze_listings"))


def fair_price_model(spark, base, as_of: datetime = REPORT_AS_OF):
    return models.fair_price_model(_t(spark, base, "silver_listings"), as_of)


# Adverts first seen before this instant have had 30 days to sell by the
# last refresh of the stored tables.
SELL_COHORT_END = utc(2024, 2, 10)


def time_to_sell_model(spark, base, first_seen_before: datetime = SELL_COHORT_END):
    return models.time_to_sell_model(_t(spark, base, "silver_listings"), first_seen_before)


def listing_price_bands(spark, base, as_of: datetime = REPORT_AS_OF):
    return market.listing_price_bands(_t(spark, base, "silver_listings"), as_of)


def site_price_index(spark, base, as_of: datetime = REPORT_AS_OF):
    return market.site_price_index(_t(spark, base, "silver_listings"), as_of)


# ---- the same vehicles and adverts over time -------------------------------------

# First day and end of the crawls stored in the april_ tables.
APRIL_START = utc(2024, 4, 1)
APRIL_END = utc(2024, 4, 22)


def comparable_prices(spark, base, as_of: datetime = REPORT_AS_OF):
    return pricing.comparable_prices(_t(spark, base, "silver_listings"), as_of)


def matched_price_index(spark, base):
    return pricing.matched_price_index(silver.typed_listings(_wide(spark, base, "bronze_listings")))


def relisted_vehicles(spark, base):
    return identity.relisted_vehicles(silver.typed_listings(_wide(spark, base, "april_sightings")))


def suspect_mileage(spark, base, as_of: datetime = APRIL_END):
    facts = extract.og_title_facts(_t(spark, base, "april_pages"))
    return monitor.suspect_mileage(_t(spark, base, "april_listings"), facts, as_of)


def crawl_gaps(spark, base):
    return monitor.crawl_gaps(_t(spark, base, "april_runs"), _t(spark, base, "april_sightings"))


def _april_days(first: datetime, end: datetime) -> list[date]:
    return [(first + timedelta(days=i)).date() for i in range((end - first).days)]


def daily_market_close(spark, base, first: datetime = APRIL_START, end: datetime = APRIL_END):
    """Every day from `first` to before `end`, closed one after the other."""
    return market_close.close_market(
        spark, storage.scratch_folder(spark, "market-close"), _wide(spark, base, "april_sightings"), _t(spark, base, "april_runs"),
        _t(spark, base, "brand_aliases"), _t(spark, base, "silver_listings"), _april_days(first, end),
    ).select("day", "status", *market_close.COUNTS)


def data_test_history(spark, base, first: datetime = APRIL_START, end: datetime = APRIL_END):
    """Failures of each data test by the end of every day from `first` to before `end`."""
    root = storage.scratch_folder(spark, "data-tests")
    filled = ["id", "source_site", "source_url", "raw_data", "scraped_at"]
    data_tests.run_data_tests(spark, root, [
        data_tests.CheckedTable("april_sightings", _t(spark, base, "april_sightings"), F.col("scrape_date"), filled,
                                [["id"], ["source_url", "scrape_date"]]),
        data_tests.CheckedTable("april_runs", _t(spark, base, "april_runs"), F.to_date("started_at"), ["id"], [["id"]]),
    ], _april_days(first, end))
    return data_tests.results_by_day(spark, root)


def crawl_run_trace(spark, base, as_of: datetime = APRIL_END):
    return monitor.crawl_run_trace(_t(spark, base, "april_runs"), silver.typed_listings(_wide(spark, base, "april_sightings")), as_of)


def time_on_market_curve(spark, base):
    return market.time_on_market_curve(_t(spark, base, "silver_listings"))


def listing_versions(spark, base, as_of: datetime = FRESHNESS_AS_OF):
    """Versions stored up to a day before `as_of`, then extended by the last day."""
    root, typed = storage.scratch_folder(spark, "versions"), silver.typed_listings(_wide(spark, base, "bronze_listings"))
    refresh.store_listing_versions(spark, typed, root, as_of - timedelta(days=1))
    return versions.dated_versions(refresh.store_listing_versions(spark, typed, root, as_of), as_of)


# First and last day of the stored bronze sightings.
HISTORY_DAYS = (date(2024, 1, 1), date(2024, 3, 21))


def market_history(spark, base, as_of: datetime = CRAWL_END):
    kept = silver.quality_filter(silver.typed_listings(_wide(spark, base, "bronze_listings")), as_of)
    cleaned = silver.clean_models(silver.brand_lookup_join(kept, _t(spark, base, "brand_aliases")))
    return history.market_history(cleaned, *HISTORY_DAYS)


def price_signal_outcomes(spark, base, first_seen_before: datetime = SELL_COHORT_END):
    return history.price_signal_outcomes(_t(spark, base, "silver_listings"), first_seen_before)
