"""Physical plans: Python only in the DOM pass, no Cartesian products or
nested-loop joins, pruned scans, and the high-water mark reaching the scan."""

import os

import pytest

from vitrina import jobs

DOM_JOBS = {"spec_maps", "page_text", "listing_cards", "card_fields", "marketplace_items", "dealer_items",
            "stored_pages_ingest"}
EAGER_JOBS = {"streaming_bronze_upsert", "streaming_listing_state", "fair_price_model", "time_to_sell_model",
              "vehicle_identity_clusters"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "MapInArrow",
                "FlatMapGroupsInPandas", "AggregateInPandas", "WindowInPandas")
REGISTERED = [
    "validate_items", "normalize_brands", "normalize_prices", "normalize_mileage", "normalize_years",
    "normalize_categories", "normalize_text", "fingerprint_items", "cleanse_items", "rejected_items_report",
    "listing_links", "pagination_expand", "canonical_urls", "unseen_listings", "jsonld_entities", "og_title_facts",
    "spec_maps", "page_text", "listing_cards", "card_fields", "marketplace_items", "dealer_items", "market_summary",
    "site_distribution", "dealer_comparison", "price_trends", "seller_analysis", "seller_top_brands",
    "active_listings", "brand_market_share", "depreciation_curve", "price_drop_alerts", "item_batch_ingest",
    "stored_pages_ingest", "silver_daily_refresh", "gold_refresh", "silver_backfill_replay", "bronze_pack",
    "bronze_daily_upsert", "incremental_scan", "brand_seed_load", "cross_site_duplicates", "new_listings_per_day",
    "inventory_turnover", "brand_alias_coverage", "excluded_city_leaks", "segment_price_changes",
    "seller_site_overlap", "system_status", "listings_per_site", "constraint_checks", "source_freshness",
    "run_metrics", "run_rollup", "source_health", "listing_search", "listing_audit", "field_completeness",
    "typed_listings", "brand_lookup_join", "clean_models", "latest_per_listing", "quality_filter",
    "listing_lifecycle", "silver_merge", "expire_listings", "price_history", "repair_listings",
    "daily_price_windows", "rolling_segment_price", "listing_episodes", "approx_segment_median_price",
    "approx_distinct_sellers", "heavy_hitter_sellers", "listing_price_bands", "site_price_index",
    "inventory_age_mix", "price_cut_speed",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(str(data_root), "sf0.001")


@pytest.mark.parametrize("name", REGISTERED)
def test_plan_shape(spark, base, name):
    plan = _plan(getattr(jobs, name)(spark, base))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in DOM_JOBS:
        assert not any(node in plan for node in PYTHON_NODES), name


def test_report_scan_is_pruned(spark, base):
    plan = _plan(jobs.market_summary(spark, base))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "description" not in scan and "title" not in scan
    assert "PushedFilters" in scan and "is_active" in scan


def test_high_water_mark_reaches_scan(spark, base):
    plan = _plan(jobs.incremental_scan(spark, base))
    scan = [line for line in plan.splitlines() if "FileScan" in line and "bronze" in line.lower() or "scraped_at" in line]
    assert any("scrape_date" in line and "scraped_at" in line for line in scan)


def test_small_scans_are_spread_and_large_ones_left_alone(spark, tmp_path):
    from pyspark.sql import functions as F

    from vitrina.sources.tables import read_table

    cores = spark.sparkContext.defaultParallelism
    base = str(tmp_path)
    rows = spark.range(4000).select(F.col("id").alias("ingest_seq"), (F.col("id") % 7).cast("string").alias("v"))
    rows.coalesce(1).write.parquet(f"{base}/one_file.parquet")
    rows.repartition(cores * 2).write.parquet(f"{base}/many_files.parquet")

    small = read_table(spark, base, "one_file", spread=True).filter(F.col("v") == "3")
    plan = _plan(small)
    assert "RoundRobinPartitioning" in plan
    assert "PushedFilters: [IsNotNull(v), EqualTo(v,3)]" in plan
    assert small.count() == rows.filter(F.col("v") == "3").count()

    large = read_table(spark, base, "many_files", spread=True)
    assert "RoundRobinPartitioning" not in _plan(large)


def test_heavy_hitters_scan_the_items_once(spark, base):
    df = jobs.heavy_hitter_sellers(spark, base)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan
