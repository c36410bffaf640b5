"""Reports on a handful of made-up rows, with every expected value written out."""

import datetime as dt
from decimal import Decimal

import pytest

from vitrina.config import utc
from vitrina.operators import bronze, monitor


def at(day, hour=0):
    return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)


PAGES = "source_site string, kind string, request_url string, category string, page_no int, status int, html string"


STORED = "listing_id string, source_site string, source_url string, brand string, model string, year int, price_usd decimal(10,2), mileage_km int, " \
         "location_city string, first_seen_at timestamp, updated_at timestamp, is_active boolean"


@pytest.fixture(scope="module")
def stored(spark):
    return spark.createDataFrame([
        ("1", "mercadoauto", "u1", "Toyota", "Trekka GX", 2021, Decimal(900), 45_000, "David", at(1), at(9), True),
        ("2", "mercadoauto", "u2", "TOYOTA", "trekka", 2021, Decimal(800), 7, None, at(2), at(8), True),
        ("3", "mercadoauto", "x/item/3", "Toyota", "Trekka", 2021, None, 5, "Colón", at(3), at(7), False),
        ("4", "autolote", "u4", "Toyota", "Trekka", 2020, Decimal(700), None, "Chitré", at(4), at(6), True),
    ], STORED)


@pytest.fixture(scope="module")
def facts(spark):
    return spark.createDataFrame([
        ("u1", at(1), "9,999", 9999, "Old"), ("u1", at(2), "45,000", 45_000, "David"), ("u2", at(1), "70,500", 70_500, "Boquete"),
        ("x/item/3", at(1), "1,000", 1000, "Penonomé"), ("u4", at(1), "5", 5, "David"),
    ], "request_url string, fetched_at timestamp, km_text string, km int, city string")


def test_audit_compares_text_and_number(stored, facts):
    found = {r.listing_id: (r.page_km_text, r.page_city, r.verdict, r.exact_match) for r in monitor.listing_audit(stored, facts).collect()}
    # 7 is part of the text 70500, and 5 is no part of 1000
    assert found == {"1": ("45000", "David", "OK", True), "2": ("70500", "Boquete", "OK", False), "3": ("1000", "Penonomé", "DIFF", False)}


def test_search_and_counts(stored):
    assert [r.listing_id for r in monitor.listing_search(stored, "toyota", "TREKKA", 2021).collect()] == ["2", "1", "3"]
    assert [(r.source_site, r.total, r.ultimo.day) for r in monitor.listings_per_site(stored).collect()] == [("mercadoauto", 3, 3), ("autolote", 1, 4)]
    sightings = stored.select(stored["first_seen_at"].alias("scraped_at"))
    status = monitor.system_status(sightings, stored, stored.limit(0), utc(2024, 3, 11)).collect()
    assert [(r.tabla, r.total_registros, r.ultimo_registro and r.ultimo_registro.day) for r in status] == [
        ("bronze", 4, 4), ("silver", 4, 9), ("silver_activos", 3, 9), ("gold_market_summary", 0, None)]


@pytest.mark.parametrize("age, status", [(30, "pass"), (30.001, "warn"), (48, "warn"), (48.001, "error"), (None, "error")])
def test_freshness_limits_are_exclusive(spark, age, status):
    times = [] if age is None else [(utc(2024, 3, 22) - dt.timedelta(hours=age),), (at(1),)]
    found = monitor.source_freshness(spark.createDataFrame(times, "scraped_at timestamp"), utc(2024, 3, 22)).collect()
    assert [r.status for r in found] == [status]
