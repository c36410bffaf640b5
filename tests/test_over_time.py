"""Comparable prices, price index, relisted vehicles, implausible mileage and
crawl gaps on made-up rows, against brute force or expected rows."""

import datetime as dt
import json
import math
import random
from decimal import Decimal

import pytest

from vitrina.config import utc
from vitrina.operators import monitor, pricing


def at(day, hour=0):
    return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day, hours=hour)


# ---- comparable prices -------------------------------------------------------

def silver_rows():
    """One model holds a third of all rows; mileages repeat, also next to each other."""
    rng = random.Random(9)
    rows = []
    for i in range(900):
        model = "Hot" if i % 3 == 0 else rng.choice(["A", "B", "C", "", None])
        km = rng.choice([0, 50_000, 50_000, 50_001, rng.randint(0, 400), rng.randint(0, 300_000)])
        rows.append((f"{i * 7919 % 1000:04}", "Kia", model, rng.choice([2015, 2016, 2018, None]), km, Decimal(rng.randint(100, 90_000)) / 4,
                     rng.random() < 0.9, at(70 - rng.randint(0, 8))))
    return rows + [("x", None, "Hot", 2015, 1, Decimal(900), True, at(70)), ("y", "Kia", "Hot", 2015, None, Decimal(900), True, at(70)),
                   ("z", "Rare", "", 2015, 1, Decimal(900), True, at(70))]


def nearest_five(rows, since):
    live = [r for r in rows if r[6] and r[7] >= since and 500 <= r[5] <= 500_000 and None not in (r[1], r[3], r[4])]
    for r in live:
        others = sorted((abs(o[4] - r[4]), o[0], o[5]) for o in live
                        if o[0] != r[0] and o[1] == r[1] and o[2] is not None and o[2] == r[2] and abs(o[3] - r[3]) <= 1)[:5]
        prices = sorted(p for *_, p in others)
        median = (prices[(len(prices) - 1) // 2] + prices[len(prices) // 2]) / 2 if prices else None
        yield r[0], len(prices), median and float(round(median + Decimal("1e-9"), 2)), median and float(round((r[5] - median) * 100 / median, 1))


@pytest.mark.parametrize("stretch", [100, 10_000])
def test_comparables_match_comparing_every_pair(spark, monkeypatch, stretch):
    monkeypatch.setattr(pricing, "STRETCH_KM", stretch)
    schema = "listing_id string, brand string, model string, year int, mileage_km int, price_usd decimal(10,2), is_active boolean, last_seen_at timestamp"
    found = pricing.comparable_prices(spark.createDataFrame(silver_rows(), schema), utc(2024, 3, 11)).collect()
    want = {i: (n, price, pct) for i, n, price, pct in nearest_five(silver_rows(), at(63))}
    assert len(found) == len(want) > 500
    for r in found:
        n, price, pct = want[r.listing_id]
        assert r.comparables == n and (r.comparable_price is None) == (price is None)
        if price is not None:
            assert abs(float(r.comparable_price) - price) < 0.011 and abs(float(r.vs_comparable_pct) - pct) < 0.11


# ---- sightings ---------------------------------------------------------------


# ---- monitoring --------------------------------------------------------------

def test_mileage_is_suspect_above_either_limit(spark):
    cars = {"limit": (2014, 500_000), "over": (2014, 500_001), "new": (2024, 60_000), "new over": (2025, 60_001), "third": (2021, 180_001),
            "no year": (None, 400_000), "no year over": (None, 999_999), "no km": (2020, None)}
    rows = [(name, name, year, km, True) for name, (year, km) in cars.items()] + [("gone", "gone", 2014, 900_000, False)]
    silver = spark.createDataFrame(rows, "listing_id string, source_url string, year int, mileage_km int, is_active boolean")
    facts = spark.createDataFrame([
        ("over", at(1), "5,000", 5000), ("over", at(2), "50,001", 50_001), ("over", at(2), "50,001", 50_001), ("over", at(3), None, None),
        ("third", at(1), "900,000", None), ("third", at(1), "999", 999),
    ], "request_url string, fetched_at timestamp, km_text string, km int")
    found = {r.listing_id: (r.page_km_text, r.page_km) for r in monitor.suspect_mileage(silver, facts, utc(2024, 4, 22)).collect()}
    assert found == {"over": ("50,001", 50_001), "new over": (None, None), "third": ("900,000", None), "no year over": (None, None)}


def test_crawl_gaps_need_a_successful_run_and_no_sighting(spark):
    runs = spark.createDataFrame([
        ("a", at(0, 23), "completed", 5), ("a", at(0, 1), "completed", None), ("a", at(0), "failed", 9),
        ("a", at(1), "completed", 7), ("b", at(1), "completed", 0), ("b", at(2), None, 3), ("B", at(1), "completed", 1),
    ], "spider_name string, started_at timestamp, status string, listings_found int")
    landed = spark.createDataFrame([("a", at(1).date())] * 3 + [("b", at(0).date()), ("B", at(1).date())], "source_site string, scrape_date date")
    found = [(r.source_site, r.day.isoformat(), r.runs, r.listings_found) for r in monitor.crawl_gaps(runs, landed).collect()]
    assert sorted(found) == [("a", "2024-01-01", 2, 5), ("b", "2024-01-02", 1, 0)]


# ---- histories ---------------------------------------------------------------
