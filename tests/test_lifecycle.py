"""A month of daily batches through bronze and silver on Parquet: insert,
reprice, late row, expiry at the window edge, bad newest row, reappearance."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from vitrina.plans import ingest, refresh
from vitrina.sources import storage

ITEM_DDL = (
    "ingest_seq bigint, source_site string, source_url string, scrape_run_id string, spider_version string, "
    "scraped_at timestamp, brand_raw string, model_raw string, year_raw string, price_raw string, "
    "mileage_raw string, trim string, transmission string, body_type string, fuel_type string, color string, "
    "doors int, condition string, seller_name string, location_city string, location_province string, "
    "title string, description string, image_urls array<string>, published_at string, extra_data string"
)
A, B, C = "https://a.example/ad/A", "https://a.example/ad/B", "https://a.example/ad/C"


def ts(day, hour):
    return datetime(2024, 1, day, hour, tzinfo=timezone.utc)


def item(seq, url, when, price, year="2020"):
    # made-up advert sighting for the test
    return (seq, "site", url, "run", "1", when, "Toyota", "Hilux", year, price, "10,000 km", None, None, None,
            None, None, None, None, None, "David", None, "Toyota Hilux", None, None, None, None)


BATCHES = [
    (ts(1, 12), [item(1, A, ts(1, 10), "10000"), item(2, B, ts(1, 10), "20000")]),
    (ts(3, 12), [item(3, A, ts(3, 8), "9500"), item(4, A, ts(3, 9), "9000")]),
    (ts(8, 10), [item(5, C, ts(2, 10), "5000")]),
    (ts(9, 12), [item(6, A, ts(9, 10), "9000", year="1992")]),
    (ts(10, 12), [item(7, B, ts(10, 10), "20000")]),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lifecycle"))
    bronze_path, silver_root = f"{root}/bronze", f"{root}/silver"
    aliases = spark.createDataFrame([("toyota", "Toyota")], "raw_value string, normalized string")
    states = []
    for n, (as_of, items) in enumerate(BATCHES):
        items_path = f"{root}/items/{n}"
        spark.createDataFrame(items, ITEM_DDL).write.mode("overwrite").parquet(items_path)
        ingest.run_item_batch(spark, items_path, bronze_path, f"{root}/quarantine", as_of)
        bronze = spark.read.parquet(bronze_path)
        prev_path = storage.latest_version_path(spark, silver_root)
        prev = spark.read.parquet(prev_path) if prev_path else None
        nxt = refresh.refresh_silver(bronze, prev, aliases, as_of)
        path = storage.publish_version(nxt, silver_root, f"batch={n:03d}")
        states.append({r.source_url: r for r in spark.read.parquet(path).collect()})
    return states, spark.read.parquet(bronze_path), bronze_path


def test_first_batch(run):
    states, _, _ = run
    s = states[0]
    assert s[A].is_active and s[B].is_active and s[A].days_on_market == 0 and s[B].days_on_market == 0


def test_reprice_same_day(run):
    states, bronze, _ = run
    assert states[1][A].days_on_market == 1 and float(states[1][A].price_usd) == 9000
    day3 = bronze.filter((F.col("source_url") == A) & (F.col("scrape_date") == "2024-01-03")).collect()
    assert len(day3) == 1


def test_late_row_reaches_bronze_only(run):
    states, bronze, _ = run
    assert C not in states[2]
    assert bronze.filter(F.col("source_url") == C).count() == 1
    assert states[2][B].is_active  # exactly seven days old


def test_bad_newest_row_and_expiry(run):
    states, _, _ = run
    assert states[3][A].last_seen_at == states[2][A].last_seen_at
    assert not states[3][B].is_active


def test_reappearance(run):
    states, _, _ = run
    s = states[4]
    assert s[B].is_active and s[B].days_on_market == 9 and s[B].deactivated_at is None
    assert not s[A].is_active


def test_replaying_a_batch_changes_nothing(spark, run, tmp_path):
    _, bronze, bronze_path = run
    before = sorted(map(tuple, bronze.collect()))
    root = os.path.dirname(bronze_path)
    ingest.run_item_batch(spark, f"{root}/items/1", bronze_path, f"{root}/quarantine", ts(3, 12))
    after = sorted(map(tuple, spark.read.parquet(bronze_path).collect()))
    assert before == after
