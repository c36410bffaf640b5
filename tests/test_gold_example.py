"""The gold reports on a five-listing worked example (rows built here)."""

from datetime import datetime, timezone
from decimal import Decimal

import pytest

from vitrina.operators import gold

AS_OF = datetime(2024, 1, 31, tzinfo=timezone.utc)
SEEN = datetime(2024, 1, 30, 3, 0, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def silver(spark):
    rows = [
        ("l1", "a", "S1", "Toyota", "Hilux", 2022, "8000", 10000, 0),
        ("l2", "a", "S1", "Toyota", "Hilux", 2022, "9000", 20001, 1),
        ("l3", "b", "S1", "Toyota", "Hilux", 2022, "11000", None, 2),
        ("l4", "c", "S2", "Toyota", "Hilux", 2022, "14000", None, 10),
        ("l5", "a", "S1", "Kia", "Rio", 2020, "7000", None, 4),
    ]
    data = [(lid, site, f"https://a.example/{lid}", seller, b, m, y, Decimal(p), km, d, True, SEEN, SEEN)
            for lid, site, seller, b, m, y, p, km, d in rows]
    return spark.createDataFrame(
        data,
        "listing_id string, source_site string, source_url string, seller_name string, brand string, model string, "
        "year int, price_usd decimal(10,2), mileage_km int, days_on_market int, is_active boolean, "
        "first_seen_at timestamp, last_seen_at timestamp",
    )


def test_market_summary(silver):
    rows = gold.market_summary(silver, AS_OF).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.model, r.total_listings, r.sites_count) == ("Hilux", 4, 3)
    assert (r.avg_price, r.median_price, r.price_std_dev, r.price_cv_pct) == (10500, 10000, 2646, Decimal("25.2"))
    assert (r.avg_days_on_market, r.median_days_market) == (Decimal("3.3"), Decimal("1.5"))


def test_site_distribution_adds_up(silver):
    rows = {r.source_site: r.listings for r in gold.site_distribution(silver, AS_OF).collect()}
    assert rows == {"a": 2, "b": 1, "c": 1}


def test_dealer_comparison(silver):
    market = gold.market_summary(silver, AS_OF)
    got = {r.source_site: (r.vs_market_abs, r.vs_market_pct, r.pricing_signal)
           for r in gold.dealer_comparison(silver, market, AS_OF).collect()}
    assert got == {"a": (-2000, Decimal("-19.0"), "BAJO_MERCADO"), "b": (500, Decimal("4.8"), "EN_MERCADO"),
                   "c": (3500, Decimal("33.3"), "SOBRE_MERCADO")}


def test_price_trends(silver):
    rows = gold.price_trends(silver, AS_OF).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (str(r.fecha), r.source_site, r.listings_count, r.avg_price, r.median_price, r.avg_mileage_km) == \
        ("2024-01-29", "a", 2, 8500, 8500, 15001)


def test_seller_analysis_and_top_brands(silver):
    market = gold.market_summary(silver, AS_OF)
    got = {(r.seller_name, r.source_site): r for r in gold.seller_analysis(silver, market, AS_OF).collect()}
    r = got[("S1", "a")]
    assert (r.total_listings, r.avg_price, r.vs_market_abs, r.vs_market_pct, r.seller_type, r.pricing_signal) == \
        (3, 8000, -1333, Decimal("-19.0"), "individual", "BAJO_MERCADO")
    tops = {r.seller_name: r.top_marcas for r in gold.seller_top_brands(silver, AS_OF).collect()}
    assert tops["S1"] == "Toyota, Kia"


def test_active_listings(silver):
    market = gold.market_summary(silver, AS_OF)
    got = {r.listing_id: r.pct_vs_market for r in gold.active_listings(silver, market).collect()}
    assert [got[k] for k in ["l1", "l2", "l3", "l4", "l5"]] == \
        [Decimal("-23.8"), Decimal("-14.3"), Decimal("4.8"), Decimal("33.3"), None]
