"""Worked value examples for the per-field rules, on rows built here."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from vitrina.functions.parse import (
    fingerprint, normalize_brand, normalize_condition, normalize_transmission, parse_mileage, parse_price, parse_year,
)
from vitrina.functions.text import uuid_from_md5, first_digit_segment
from vitrina.operators.cleanse import validate_items


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_prices(spark):
    raw = ["$15,500", "15,500.00", "15.500,00", "15500,5", "500", "500000", "15.500", "B/. 15,500",
           "1.234.567", "$", "499", None, "18.5K", "Consultar"]
    want = [15500.0, 15500.0, 15500.0, 15500.5, 500.0, 500000.0, None, None, None, None, None, None, None, None]
    assert _apply(spark, parse_price, raw) == want


def test_mileage(spark):
    raw = ["45,000 km", "45.000", "2021 59,352 km", "45000.0 km", "0 km", "119907.99 km", "n/d", None, "12 KM"]
    assert _apply(spark, parse_mileage, raw) == [45000, 45000, 59352, 450000, 0, None, None, None, 12]


def test_years(spark):
    raw = ["2022", "22", "1992", "30", "95", "1985", "2026", "Año 2020", "2020/2021", None, ""]
    got = _apply(spark, lambda c: parse_year(c, 2025), raw)
    assert got == [2022, 2022, 1992, 2030, None, None, None, 2020, 2020, None, None]


def test_brands(spark):
    raw = ["TOYOTA", "vw", "Mercedes Benz", "LAND", "a", "MG", "  ", None, " chevy ", "great wall"]
    want = ["Toyota", "Volkswagen", "Mercedes-Benz", "Land Rover", "Toyota", "Mg", None, None, "Chevrolet", "Great Wall"]
    assert _apply(spark, normalize_brand, raw) == want


def test_categories(spark):
    assert _apply(spark, normalize_condition, ["USADO", "Seminuevo", "usado ", "x", None]) == \
        ["Usado", "Nuevo", "Usado", "x", None]
    assert _apply(spark, normalize_transmission, ["Automática CVT", "cvt", "Tiptronic", "  ", None, "MANUAL"]) == \
        ["Automatico", "CVT", "Tiptronic", None, None, "Manual"]


def test_fingerprint(spark):
    df = spark.createDataFrame(
        [("Toyota", "Hilux", 2022, 15500.0, 45000), ("Toyota", "Hilux", 2022, 15500.0, 0),
         ("Toyota", "Hilux", 2022, 15500.0, None)],
        "b string, m string, y int, p double, k int",
    )
    got = [r[0] for r in df.select(fingerprint(F.col("b"), F.col("m"), F.col("y"), F.col("p"), F.col("k"))).collect()]
    assert got[0] == "cd385389aefb30ac01d662a24e446655ca5b9d1e0391cf18e91fe299c5ec2dde"
    assert got[1] == got[2]


def test_listing_id(spark):
    assert _apply(spark, uuid_from_md5, ["https://a.example/ad/1"]) == ["8f21c229-2ade-a959-6ff6-27f61be84dd9"]


def test_advert_ids(spark):
    raw = ["/cars/kia-rio/123?x=1", "/cars/2008/31", "/cars/kia", None]
    assert _apply(spark, first_digit_segment, raw) == [123, 2008, None, None]


def test_validation(spark):
    # made-up items for the test
    df = spark.createDataFrame(
        [(1, "https://a.example/1", "s"), (2, "ftp://a", "s"), (3, "HTTP://a", "s"), (4, "", "s"),
         (5, "https://a", None), (6, None, None)],
        "ingest_seq long, source_url string, source_site string",
    )
    got = {r.ingest_seq: r.reject_reason for r in validate_items(df).collect()}
    assert got == {1: None, 2: "bad_url", 3: "bad_url", 4: "missing_url", 5: "missing_site", 6: "missing_url"}


def test_lexical_tail_matches_sorting(spark):
    # made-up ids: random hex keys sharing prefixes, plus a null key
    import random

    from vitrina.operators.models import lexical_tail

    rnd = random.Random(11)
    keys = sorted({"%032x" % rnd.getrandbits(128) for _ in range(5000)})
    rows = [(k,) for k in keys] + [(None,)]
    df = spark.createDataFrame(rows, "listing_id string")
    got = {r.listing_id: r.in_holdout for r in lexical_tail(df, "listing_id", 0.2).collect()}
    total = len(rows)
    keep = total - int(total * 0.8)
    want = set(keys[-keep:])
    assert len(got) == total
    assert {k for k, v in got.items() if v} == want


def test_inventory_age_band_edges(spark):
    # made-up live listings first seen a whole number of days before the report instant
    from datetime import datetime, timedelta, timezone

    from vitrina.operators.market import inventory_age_mix

    as_of = datetime(2024, 3, 11, tzinfo=timezone.utc)
    ages = [0, 7, 8, 30, 31, 60, 61, 200]
    rows = [(f"u{a}", "s", 10000.0 + a, as_of - timedelta(days=a), as_of - timedelta(days=1)) for a in ages]
    silver = spark.createDataFrame(rows, "source_url string, source_site string, price double, "
                                         "first_seen_at timestamp, last_seen_at timestamp").selectExpr(
        "source_url", "source_site", "CAST(price AS decimal(10,2)) AS price_usd", "first_seen_at", "last_seen_at",
        "true AS is_active")
    got = {r.age_band: (r.listings, r.share_pct) for r in inventory_age_mix(silver, as_of).collect()}
    assert got == {"0-7": (2, 25.0), "8-30": (2, 25.0), "31-60": (2, 25.0), "61+": (2, 25.0)}


def test_price_cut_speed_first_cut(spark):
    # made-up daily bronze sightings: u1 is cut on day 5 then again, u2 never, u3 raised then cut on day 9
    from datetime import datetime, timedelta, timezone

    from vitrina.operators.market import price_cut_speed

    t0 = datetime(2024, 1, 1, 8, tzinfo=timezone.utc)
    plan = {"u1": [(0, 10000), (3, 10000), (5, 9000), (8, 8000)], "u2": [(0, 5000), (4, 5000)],
            "u3": [(0, 7000), (2, 7700), (9, 7315)]}
    rows, i = [], 0
    for url, points in plan.items():
        for day, price in points:
            i += 1
            when = t0 + timedelta(days=day)
            rows.append((i, "s", url, '{"price_usd": %d}' % price, when, "run", "1", 200, when.date()))
    bronze = spark.createDataFrame(rows, "id bigint, source_site string, source_url string, raw_data string, "
                                         "scraped_at timestamp, scrape_run_id string, spider_version string, "
                                         "http_status int, scrape_date date")
    (r,) = price_cut_speed(bronze).collect()
    assert (r.adverts, r.cut_adverts, r.cut_share_pct) == (3, 2, 66.7)
    assert r.median_days_to_first_cut == 7.0  # first cuts after 5 and 9 days
    assert float(r.avg_first_cut_pct) == -7.5  # -10 % and -5 %
