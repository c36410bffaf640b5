"""Market reports over the current-listing (silver) table.

A segment is (brand, model, year).  "Live" listings are active, priced and
last seen within the active window before `as_of`.  Rounding is half away
from zero.  Means are computed as decimal sum / count and rounded once, so
they are exact; medians are interpolated, and those of prices are found by
ranges of values (`operators.medians`).

Every report is a hash aggregation with map-side partial aggregation, so a hot
segment or seller is combined inside each task before the shuffle.  The
market summary is small (one row per segment); adaptive execution broadcasts
it when its measured size allows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina import config
from vitrina.operators.medians import exact_median

# Prices are ordered within ranges of this many dollars to find a median.
PRICE_RANGE = 1000
SEGMENT = ["brand", "model", "year"]


def live_listings(silver: DataFrame, as_of: datetime, window_days: int = config.ACTIVE_WINDOW_DAYS) -> DataFrame:
    """Active, priced listings last seen at or after `as_of` minus the window."""
    since = as_of - timedelta(days=window_days)
    return silver.filter(
        F.col("is_active") & F.col("price_usd").isNotNull() & (F.col("last_seen_at") >= F.lit(since))
    )


def _segment_known() -> Column:
    return F.col("brand").isNotNull() & F.col("model").isNotNull() & F.col("year").isNotNull()


def _in_price_range() -> Column:
    return F.col("price_usd").between(config.PRICE_MIN, config.PRICE_MAX)


def exact_mean(total: Column, n: Column, scale: int, out_type: str) -> Column:
    """Round half-up of decimal `total / n` to `scale` places."""
    return F.round(F.try_divide(total.cast("decimal(30,4)"), n.cast("decimal(20,0)")), scale).cast(out_type)


def market_input(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Rows the market summary is built from."""
    return live_listings(silver, as_of).filter(_in_price_range() & _segment_known())


def segment_means(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Listings and mean price per segment of 2+ listings: the part of the
    market summary that other reports compare prices with."""
    agg = market_input(silver, as_of).groupBy(*SEGMENT).agg(
        F.count(F.lit(1)).alias("total_listings"), F.sum("price_usd").alias("_price_sum")
    ).filter(F.col("total_listings") >= config.MIN_GROUP_LISTINGS)
    mean = exact_mean(F.col("_price_sum"), F.col("total_listings"), 0, "decimal(12,0)")
    return agg.select(*SEGMENT, "total_listings", mean.alias("avg_price"))


def market_summary(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Volume, price and time-on-market statistics per segment of 2+ listings."""
    rows = market_input(silver, as_of)
    price = F.col("price_usd")
    agg = rows.groupBy(*SEGMENT).agg(
        F.count(F.lit(1)).alias("total_listings"),
        # distinct sites through a set bounded by the number of sites, which
        # avoids the row expansion of a distinct aggregate
        F.size(F.collect_set("source_site")).cast("bigint").alias("sites_count"),
        F.sum(price).alias("_price_sum"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.stddev_samp(price.cast("double")).alias("_price_sd"),
        F.sum("days_on_market").alias("_days_sum"),
        F.percentile("days_on_market", 0.5).alias("_days_median"),
        F.min("first_seen_at").alias("data_from"),
        F.max("last_seen_at").alias("data_to"),
    ).filter(F.col("total_listings") >= config.MIN_GROUP_LISTINGS)
    agg = agg.join(exact_median(rows, SEGMENT, "price_usd", PRICE_RANGE, "_price_median"), SEGMENT)
    n = F.col("total_listings")
    mean = F.col("_price_sum").cast("double") / n
    return agg.select(
        *SEGMENT,
        "total_listings",
        "sites_count",
        exact_mean(F.col("_price_sum"), n, 0, "decimal(12,0)").alias("avg_price"),
        F.round(F.col("_price_median"), 0).cast("decimal(12,0)").alias("median_price"),
        "min_price",
        "max_price",
        F.round(F.col("_price_sd"), 0).cast("decimal(12,0)").alias("price_std_dev"),
        F.when(mean > 0, F.round(F.col("_price_sd") * 100.0 / mean, 1)).cast("decimal(6,1)").alias("price_cv_pct"),
        exact_mean(F.col("_days_sum"), n, 1, "decimal(7,1)").alias("avg_days_on_market"),
        F.round(F.col("_days_median"), 1).cast("decimal(7,1)").alias("median_days_market"),
        "data_from",
        "data_to",
    )


def site_distribution(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Listings per site inside each reported segment (counts add up to its total)."""
    per_site = market_input(silver, as_of).groupBy(*SEGMENT, "source_site").agg(
        F.count(F.lit(1)).alias("listings")
    )
    seg_total = F.sum("listings").over(Window.partitionBy(*SEGMENT))
    return (
        per_site.withColumn("_total", seg_total)
        .filter(F.col("_total") >= config.MIN_GROUP_LISTINGS)
        .select(*SEGMENT, "source_site", "listings")
    )


def listings_by_site(silver: DataFrame, as_of: datetime) -> DataFrame:
    """The per-site counts of each segment as one map column."""
    return site_distribution(silver, as_of).groupBy(*SEGMENT).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("source_site", "listings")))).alias(
            "listings_by_site"
        )
    )


def _market_prices(market: DataFrame) -> DataFrame:
    """Segment means for joining back.  The summary holds one row per segment;
    adaptive execution measures it once it is computed and broadcasts it when
    it is below the broadcast threshold, else keeps a shuffled join, so the
    summary is neither forced into memory nor computed twice."""
    return market.select(
        *SEGMENT,
        F.col("avg_price").alias("market_avg_price"),
        F.col("total_listings").alias("market_total_listings"),
    )


def _signal(value: Column, market: Column) -> Column:
    return (
        F.when(value > market * (1 + config.PRICING_BAND), F.lit("SOBRE_MERCADO"))
        .when(value < market * (1 - config.PRICING_BAND), F.lit("BAJO_MERCADO"))
        .otherwise(F.lit("EN_MERCADO"))
    )


def dealer_comparison(silver: DataFrame, market: DataFrame, as_of: datetime) -> DataFrame:
    """Each site's mean price in a segment against the segment's market mean."""
    per_site = (
        live_listings(silver, as_of)
        .filter(_segment_known())
        .groupBy(*SEGMENT, "source_site")
        .agg(
            F.count(F.lit(1)).alias("listing_count"),
            F.sum("price_usd").alias("_price_sum"),
            F.min("price_usd").alias("min_price"),
            F.max("price_usd").alias("max_price"),
            F.sum("days_on_market").alias("_days_sum"),
        )
    )
    joined = per_site.join(_market_prices(market), SEGMENT, "inner")
    n = F.col("listing_count")
    avg_price = exact_mean(F.col("_price_sum"), n, 0, "decimal(12,0)")
    diff = (F.col("avg_price") - F.col("market_avg_price")).cast("decimal(12,0)")
    return (
        joined.withColumn("avg_price", avg_price)
        .withColumn("vs_market_abs", diff)
        .select(
            *SEGMENT,
            "source_site",
            "listing_count",
            "avg_price",
            "min_price",
            "max_price",
            exact_mean(F.col("_days_sum"), n, 1, "decimal(7,1)").alias("avg_days_market"),
            "market_avg_price",
            "market_total_listings",
            "vs_market_abs",
            F.round(F.try_divide(F.col("vs_market_abs") * 100, F.col("market_avg_price")), 1)
            .cast("decimal(7,1)")
            .alias("vs_market_pct"),
            _signal(F.col("avg_price"), F.col("market_avg_price")).alias("pricing_signal"),
        )
    )


def price_trends(silver: DataFrame, as_of: datetime, tz: str = config.REPORT_TZ) -> DataFrame:
    """Daily price and mileage statistics per segment and site.

    The day is the local date of each advert's last sighting, so every advert
    counts once, on the day it was last seen; inactive adverts are included.
    """
    rows = silver.filter(
        _in_price_range()
        & F.col("year").between(config.SILVER_MIN_YEAR, as_of.year + 1)
        & _segment_known()
    ).withColumn("fecha", F.to_date(F.from_utc_timestamp("last_seen_at", tz)))
    keys = ["fecha", *SEGMENT, "source_site"]
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("listings_count"),
        F.sum("price_usd").alias("_price_sum"),
        F.min("price_usd").alias("min_price"),
        F.max("price_usd").alias("max_price"),
        F.sum("mileage_km").alias("_km_sum"),
        F.count("mileage_km").alias("_km_n"),
    ).filter(F.col("listings_count") >= config.MIN_GROUP_LISTINGS)
    return agg.join(exact_median(rows, keys, "price_usd", PRICE_RANGE, "_median"), keys).select(
        "fecha",
        *SEGMENT,
        "source_site",
        "listings_count",
        exact_mean(F.col("_price_sum"), F.col("listings_count"), 0, "decimal(12,0)").alias("avg_price"),
        F.round("_median", 0).cast("decimal(12,0)").alias("median_price"),
        "min_price",
        "max_price",
        exact_mean(F.col("_km_sum"), F.nullif(F.col("_km_n"), F.lit(0)), 0, "decimal(12,0)").alias("avg_mileage_km"),
    )


def seller_analysis(silver: DataFrame, market: DataFrame, as_of: datetime) -> DataFrame:
    """Stock, price range and price position per seller and site.

    The absolute position is the mean over listings of price minus market mean,
    a listing without a market row counting 0; the percentage position is the
    mean over listings that have one.
    """
    rows = live_listings(silver, as_of).filter(F.col("seller_name").isNotNull())
    joined = rows.join(_market_prices(market).drop("market_total_listings"), SEGMENT, "left")
    price, mkt = F.col("price_usd"), F.col("market_avg_price")
    joined = joined.withColumns({
        "_abs": price - F.coalesce(mkt, price),
        "_pct": F.when(mkt > 0, (price - mkt) * 100 / mkt),
    })
    agg = joined.groupBy("seller_name", "source_site").agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.countDistinct("brand").alias("marcas_distintas"),
        F.countDistinct("model").alias("modelos_distintos"),
        F.sum("price_usd").alias("_price_sum"),
        F.min("price_usd").alias("min_price"),
        F.max("price_usd").alias("max_price"),
        F.sum("days_on_market").alias("_days_sum"),
        F.sum("_abs").alias("_abs_sum"),
        F.sum("_pct").alias("_pct_sum"),
        F.count("_pct").alias("_pct_n"),
    )
    n = F.col("total_listings")
    pct = F.round(F.try_divide(F.col("_pct_sum"), F.col("_pct_n").cast("decimal(20,0)")), 1).cast("decimal(7,1)")
    return agg.withColumn("vs_market_pct", pct).select(
        "seller_name",
        "source_site",
        "total_listings",
        "marcas_distintas",
        "modelos_distintos",
        exact_mean(F.col("_price_sum"), n, 0, "decimal(12,0)").alias("avg_price"),
        "min_price",
        "max_price",
        exact_mean(F.col("_days_sum"), n, 1, "decimal(7,1)").alias("avg_days_on_market"),
        exact_mean(F.col("_abs_sum"), n, 0, "decimal(12,0)").alias("vs_market_abs"),
        "vs_market_pct",
        F.when(n >= config.DEALER_MIN_LISTINGS, F.lit("dealer")).otherwise(F.lit("individual")).alias("seller_type"),
        F.when(F.col("vs_market_pct") > config.PRICING_BAND * 100, F.lit("SOBRE_MERCADO"))
        .when(F.col("vs_market_pct") < -config.PRICING_BAND * 100, F.lit("BAJO_MERCADO"))
        .otherwise(F.lit("EN_MERCADO"))
        .alias("pricing_signal"),
    )


def seller_top_brands(silver: DataFrame, as_of: datetime, k: int = 3) -> DataFrame:
    """A seller's `k` most frequent brands across all sites, joined by ', '.

    Ties are broken by brand in binary order.  Counts are aggregated per
    (seller, brand) first, so the per-seller list is bounded by the number of
    brands.
    """
    counts = (
        live_listings(silver, as_of)
        .filter(F.col("seller_name").isNotNull() & F.col("brand").isNotNull())
        .groupBy("seller_name", "brand")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = counts.groupBy("seller_name").agg(
        F.slice(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("neg_n"), "brand"))), 1, k).alias("_top")
    )
    return ranked.select(
        "seller_name", F.array_join(F.transform("_top", lambda x: x["brand"]), ", ").alias("top_marcas")
    )


def active_listings(silver: DataFrame, market: DataFrame) -> DataFrame:
    """Every active listing with its percentage distance from the segment mean."""
    rows = silver.filter(F.col("is_active"))
    joined = rows.join(_market_prices(market).drop("market_total_listings"), SEGMENT, "left")
    pct = F.round(F.try_divide((F.col("price_usd") - F.col("market_avg_price")) * 100, F.col("market_avg_price")), 1)
    return joined.select(
        "listing_id",
        "source_site",
        *SEGMENT,
        "price_usd",
        "days_on_market",
        "source_url",
        "market_avg_price",
        pct.cast("decimal(7,1)").alias("pct_vs_market"),
    )
