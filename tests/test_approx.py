"""The approximate jobs against exact counts: quantile ranks within 1 % of the
group size, distinct counts within 5 % (exact below 100), and heavy hitters
that include every seller at 1 % and none under 0.9 %."""

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from vitrina import jobs
from vitrina.operators import approx

FOLDERS = ["sf0.01", "odd"]
AS_OF = datetime(2024, 3, 11, tzinfo=timezone.utc)


def _silver(spark, data_root, folder):
    return spark.read.parquet(os.path.join(str(data_root), folder, "silver_listings.parquet"))


def _rank_ok(values, got, q):
    """`got` sits at a sorted position within max(1, 1 % of n) of q's exact rank."""
    xs = sorted(values)
    n = len(xs)
    target = q * (n - 1)
    slack = max(1.0, 0.01 * n)
    return any(abs(i - target) <= slack for i, x in enumerate(xs) if x == got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_segment_quantiles_rank_law(spark, data_root, folder):
    since = (AS_OF - timedelta(days=7)).strftime("%Y-%m-%d %H:%M:%S")
    live = _silver(spark, data_root, folder).filter(
        f"is_active AND price_usd IS NOT NULL AND last_seen_at >= TIMESTAMP '{since}+00:00'"
        " AND brand IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL")
    prices = defaultdict(list)
    for r in live.collect():
        prices[(r.brand, r.model, r.year)].append(r.price_usd)
    want = {k: v for k, v in prices.items() if len(v) >= 2}
    rows = jobs.approx_segment_median_price(spark, os.path.join(str(data_root), folder)).collect()
    assert {(r.brand, r.model, r.year) for r in rows} == set(want)
    for r in rows:
        values = want[(r.brand, r.model, r.year)]
        assert r.listings == len(values)
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(values, got, q), (r.brand, r.model, r.year, q)


def _within(est, exact):
    return est == exact if exact < 100 else abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_sellers_error_law(spark, data_root, folder):
    sellers, prints, rows = defaultdict(set), defaultdict(set), Counter()
    for r in _silver(spark, data_root, folder).collect():
        key = (r.source_site, r.brand)
        rows[key] += 1
        if r.seller_name is not None:
            sellers[key].add(r.seller_name)
        if r.dedup_hash is not None:
            prints[key].add(r.dedup_hash)
    got = jobs.approx_distinct_sellers(spark, os.path.join(str(data_root), folder)).collect()
    assert {(r.source_site, r.brand) for r in got} == set(rows)
    for r in got:
        key = (r.source_site, r.brand)
        assert r.rows == rows[key]
        assert _within(r.sellers, len(sellers[key])), key
        assert _within(r.fingerprints, len(prints[key])), key


def test_distinct_counts_on_large_groups(spark):
    # made-up listings: one site with 60,000 distinct sellers, one with 99
    big = spark.range(60_000).selectExpr("'big' AS source_site", "'B' AS brand",
                                         "concat('seller-', id) AS seller_name", "sha2(cast(id % 30000 AS string), 256) AS dedup_hash")
    small = spark.range(99).selectExpr("'small' AS source_site", "'B' AS brand",
                                       "if(id = 0, '', concat('s', id)) AS seller_name", "CAST(NULL AS string) AS dedup_hash")
    got = {r.source_site: r for r in approx.approx_distinct_sellers(big.unionByName(small)).collect()}
    assert _within(got["big"].sellers, 60_000) and _within(got["big"].fingerprints, 30_000)
    assert got["small"].sellers == 99 and got["small"].fingerprints == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_law(spark, data_root, folder):
    base = os.path.join(str(data_root), folder)
    names = [r.seller_name for r in spark.read.parquet(f"{base}/raw_items.parquet").select("seller_name").collect()
             if r.seller_name is not None and r.seller_name != ""]
    counts, total = Counter(names), len(names)
    got = {r.seller_name: r.sightings for r in jobs.heavy_hitter_sellers(spark, base).collect()}
    assert {s for s, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[s] >= 0.009 * total for s in got)
    assert all(abs(n - counts[s]) <= 0.001 * total for s, n in got.items())
    assert got


def test_segment_quantiles_on_a_large_segment(spark):
    # made-up live listings: one segment of 20,001 shuffled prices with repeats
    import random

    rnd = random.Random(3)
    prices = [round(rnd.uniform(500, 90_000), 2) for _ in range(15_000)] + [12_345.0] * 5_001
    rnd.shuffle(prices)
    rows = [("Toyota", "Hilux", 2020, p) for p in prices]
    silver = spark.createDataFrame(rows, "brand string, model string, year int, price double").selectExpr(
        "brand", "model", "year", "CAST(price AS decimal(10,2)) AS price_usd", "true AS is_active",
        "TIMESTAMP '2024-03-10 00:00:00+00:00' AS last_seen_at")
    (r,) = approx.approx_segment_median_price(silver, AS_OF).collect()
    values = [round(p, 2) for p in prices]
    assert r.listings == len(values)
    for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
        assert _rank_ok(values, float(got), q), q


@pytest.mark.parametrize("folder", FOLDERS)
def test_site_price_index_laws(spark, data_root, folder):
    # exact ratios of live prices to their segment's rounded market mean, per site
    import duckdb

    base = os.path.join(str(data_root), folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW silver_listings AS SELECT * FROM read_parquet('{base}/silver_listings.parquet')")
    ratios = defaultdict(list)
    for site, ratio in con.sql("""
        WITH live AS (
            SELECT * FROM silver_listings
            WHERE is_active AND price_usd IS NOT NULL AND last_seen_at >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
        ), market AS (
            SELECT brand, model, year, round(sum(price_usd)::DOUBLE / count(*), 0)::DECIMAL(12,0) AS mkt
            FROM live
            WHERE price_usd BETWEEN 500 AND 500000 AND brand IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL
            GROUP BY ALL HAVING count(*) >= 2
        )
        SELECT l.source_site, l.price_usd::DOUBLE / m.mkt::DOUBLE
        FROM live l JOIN market m ON l.brand = m.brand AND l.model = m.model AND l.year = m.year
    """).fetchall():
        ratios[site].append(ratio)
    got = {r.source_site: r for r in jobs.site_price_index(spark, base).collect()}
    assert set(got) == set(ratios)
    for site, values in ratios.items():
        r = got[site]
        assert r.listings == len(values)
        assert abs(r.mean_ratio - sum(values) / len(values)) <= 0.00005 + 1e-9
        xs = sorted(values)
        target, slack = 0.5 * (len(xs) - 1), max(1.0, 0.01 * len(xs))
        assert any(abs(i - target) <= slack for i, x in enumerate(xs) if abs(round(x, 4) - r.median_ratio) < 1e-9), site
