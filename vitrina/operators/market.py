"""Further market analytics over silver and bronze.

Each job aggregates first (with map-side partial aggregation) and only then
ranks, joins or formats the small aggregated result.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina import config
from vitrina.functions.text import strip_ws
from vitrina.operators import silver as silver_ops
from vitrina.operators.approx import QUANTILE_ACCURACY
from vitrina.operators.gold import SEGMENT, exact_mean, live_listings, segment_means


def brand_market_share(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Share of live listings per brand on each site, and over all sites
    (rows with a null site)."""
    per_site = live_listings(silver, as_of).groupBy("source_site", "brand").agg(F.count(F.lit(1)).alias("listings"))
    overall = per_site.groupBy("brand").agg(F.sum("listings").alias("listings")).select(
        F.lit(None).cast("string").alias("source_site"), "brand", "listings"
    )
    both = per_site.unionByName(overall).withColumn("_all", F.col("source_site").isNull())
    total = F.sum("listings").over(Window.partitionBy("_all", "source_site"))
    return both.select(
        "source_site", "brand", "listings", F.round(F.col("listings") * 100.0 / total, 2).alias("share_pct")
    )


def depreciation_curve(silver: DataFrame, as_of: datetime, min_listings: int = 3) -> DataFrame:
    """Median asking price by brand, model and age, and the share it keeps of
    the median at the youngest age present for the same brand and model."""
    rows = live_listings(silver, as_of).filter(
        F.col("brand").isNotNull() & F.col("year").isNotNull()
        & F.col("price_usd").between(config.PRICE_MIN, config.PRICE_MAX)
    ).withColumn("age", (F.lit(as_of.year) - F.col("year")).cast("int"))
    agg = rows.groupBy("brand", "model", "age").agg(
        F.count(F.lit(1)).alias("listings"), F.percentile("price_usd", 0.5).alias("_median")
    ).filter(F.col("listings") >= min_listings)
    youngest = F.first("_median").over(Window.partitionBy("brand", "model").orderBy("age"))
    median_r0 = F.round("_median", 0).cast("decimal(12,0)")
    return agg.select(
        "brand", "model", "age", "listings",
        median_r0.alias("median_price"),
        F.round(F.try_divide(median_r0.cast("double") * 100.0, youngest), 1).cast("decimal(7,1)").alias("retained_pct"),
    )


def price_drop_alerts(bronze: DataFrame, min_cut_pct: float = 10.0) -> DataFrame:
    """Adverts whose latest price change is a cut of at least `min_cut_pct`."""
    changes = silver_ops.price_history(bronze)
    latest = changes.groupBy("listing_id").agg(
        F.max_by(F.struct("source_url", "recorded_at", "price_usd", "change_amount", "change_pct"), "recorded_at").alias("_c")
    ).select("listing_id", "_c.*")
    return latest.filter(F.col("change_pct") <= -min_cut_pct)


def cross_site_duplicates(silver: DataFrame) -> DataFrame:
    """Fingerprints of active listings found on two or more sites.

    Two passes, so that URL lists are only gathered where they are reported:
    first per-fingerprint statistics over short columns (site counts from
    distinct (fingerprint, site) pairs, combined inside each task before the
    shuffle), then the URLs of the qualifying fingerprints only, reached by
    joining the rows to those statistics.  Most fingerprints appear on one
    site and never move their URLs.
    """
    rows = silver.filter(F.col("is_active") & F.col("dedup_hash").isNotNull())
    per_site = rows.groupBy("dedup_hash", "source_site").agg(
        F.count(F.lit(1)).alias("_n"), F.min("price_usd").alias("_lo"), F.max("price_usd").alias("_hi")
    )
    stats = per_site.groupBy("dedup_hash").agg(
        F.count(F.lit(1)).alias("sites"),
        F.sum("_n").alias("listings"),
        F.min("_lo").alias("min_price"),
        F.max("_hi").alias("max_price"),
    ).filter(F.col("sites") >= 2)
    keys = ["dedup_hash", "sites", "listings", "min_price", "max_price"]
    return rows.select("dedup_hash", "source_url").join(stats, "dedup_hash").groupBy(*keys).agg(
        F.array_join(F.array_sort(F.collect_list("source_url")), " ").alias("urls")
    )


def new_listings_per_day(silver: DataFrame, tz: str = config.REPORT_TZ) -> DataFrame:
    """Adverts first seen per local day and site, and how many are still active."""
    fecha = F.to_date(F.from_utc_timestamp("first_seen_at", tz))
    return silver.groupBy(fecha.alias("fecha"), "source_site").agg(
        F.count(F.lit(1)).alias("new_listings"), F.count_if(F.col("is_active")).alias("still_active")
    )


def inventory_turnover(silver: DataFrame, within_days: int = 7) -> DataFrame:
    """Expired adverts per brand and site, with time on market statistics."""
    rows = silver.filter(~F.col("is_active"))
    agg = rows.groupBy("brand", "source_site").agg(
        F.count(F.lit(1)).alias("expired"),
        F.sum("days_on_market").alias("_days_sum"),
        F.percentile("days_on_market", 0.5).alias("_median"),
        F.count_if(F.col("days_on_market") <= within_days).alias("_quick"),
    )
    n = F.col("expired")
    return agg.select(
        "brand", "source_site", "expired",
        exact_mean(F.col("_days_sum"), n, 1, "decimal(7,1)").alias("avg_days"),
        F.round("_median", 1).cast("decimal(7,1)").alias("median_days"),
        exact_mean(F.col("_quick") * 100, n, 1, "decimal(5,1)").alias("share_within_7d_pct"),
    )


def excluded_city_leaks(bronze: DataFrame) -> DataFrame:
    """Bronze sightings located in an excluded foreign city, per site and city."""
    city = F.lower(F.trim(F.get_json_object("raw_data", "$.location_city")))
    rows = bronze.select("source_site", "source_url", city.alias("city")).filter(
        F.col("city").isin(config.EXCLUDED_CITIES)
    )
    return rows.groupBy("source_site", "city").agg(
        F.count(F.lit(1)).alias("sightings"), F.countDistinct("source_url").alias("urls")
    )


def segment_price_changes(bronze: DataFrame) -> DataFrame:
    """Price change frequency and size per brand, from the bronze history.

    A listing's brand is the one of its latest bronze row.
    """
    of_advert = Window.partitionBy("source_url").orderBy("scraped_at", "id")
    latest = F.last("brand").over(of_advert.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    typed = silver_ops.typed_listings(bronze).select("id", "source_url", "scraped_at", "price_usd", "brand")
    changes = silver_ops.price_changes(typed.withColumn("brand", latest), keep=["brand"])
    return changes.groupBy("brand").agg(
        F.count(F.lit(1)).alias("changes"),
        F.countDistinct("listing_id").alias("listings_changed"),
        F.count_if(F.col("change_amount") < 0).alias("cuts"),
        F.round(F.try_divide(F.sum("change_pct"), F.count("change_pct").cast("decimal(20,0)")), 2)
        .cast("decimal(12,2)")
        .alias("avg_change_pct"),
    )


def seller_site_overlap(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Sellers (compared trimmed and lower-cased) live on two or more sites."""
    key = F.lower(strip_ws(F.col("seller_name")))
    per_site = (
        live_listings(silver, as_of)
        .filter(F.col("seller_name").isNotNull())
        .groupBy(key.alias("seller_key"), "source_site")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    agg = per_site.groupBy("seller_key").agg(
        F.count(F.lit(1)).alias("sites"),
        F.sum("n").alias("listings"),
        F.array_sort(F.collect_list(F.struct("source_site", "n"))).alias("_per"),
    ).filter(F.col("sites") >= 2)
    per = F.array_join(F.transform("_per", lambda x: F.concat(x["source_site"], F.lit("="), x["n"].cast("string"))), ",")
    return agg.select("seller_key", "sites", "listings", per.alias("per_site"))


def rolling_segment_price(bronze: DataFrame, days: int = 7) -> DataFrame:
    """Sliding `days`-day mean of bronze sighting prices per brand and UTC day.

    Sightings are first summed per (brand, day), and each day's row also fills
    the days up to the next one, so the windows scan one row per day, not one
    per sighting.
    """
    rows = bronze.select(
        F.trim(F.get_json_object("raw_data", "$.brand")).alias("brand"),
        F.get_json_object("raw_data", "$.price_usd").try_cast("double").alias("price"),
        F.to_date("scraped_at").alias("day"),
    ).filter(F.col("brand").isNotNull() & (F.col("brand") != "") & F.col("price").isNotNull())
    daily = rows.groupBy("brand", "day").agg(F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_s"))
    last = F.coalesce(F.date_sub(F.lead("day").over(Window.partitionBy("brand").orderBy("day")), 1), "day")
    filled = daily.withColumn("_last", last).select("brand", "day", "_n", "_s", F.explode(F.sequence("day", "_last")).alias("_day"))
    own = F.col("_day") == F.col("day")
    dense = filled.select("brand", F.col("_day").alias("day"), F.when(own, F.col("_n")).alias("_n"),
                          F.when(own, F.col("_s")).alias("_s"), F.unix_date("_day").alias("_d"))
    w = Window.partitionBy("brand").orderBy("_d").rangeBetween(-(days - 1), 0)
    n = F.sum(F.coalesce("_n", F.lit(0))).over(w)
    s = F.sum("_s").over(w)
    return dense.select("brand", "day", n.alias("sightings"), F.when(n > 0, s / n).alias("avg_price"))


_COMPLETENESS_FIELDS = ["brand", "model", "year", "price_usd", "mileage_km", "transmission", "seller_name", "location_city"]


def field_completeness(silver: DataFrame) -> DataFrame:
    """Share of non-empty values of key listing fields per site."""
    types = dict(silver.dtypes)

    def filled(c: str):
        col = F.col(c)
        if types[c] == "string":
            return F.count_if(col.isNotNull() & (strip_ws(col) != ""))
        return F.count_if(col.isNotNull())

    agg = silver.groupBy("source_site").agg(
        F.count(F.lit(1)).alias("_rows"), *[filled(c).alias(c) for c in _COMPLETENESS_FIELDS]
    )
    long = agg.select(
        "source_site", "_rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("filled")) for c in _COMPLETENESS_FIELDS])).alias("_f"),
    )
    return long.select(
        "source_site", "_f.field", "_f.filled",
        F.round(F.col("_f.filled") * 100.0 / F.col("_rows"), 2).alias("filled_pct"),
    )


def listing_price_bands(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Live listings per segment and site below, within and above the
    pricing band around their segment's market mean."""
    market = segment_means(silver, as_of).select(*SEGMENT, F.col("avg_price").alias("_mkt"))
    rows = live_listings(silver, as_of).join(market, SEGMENT, "inner")
    price, mkt = F.col("price_usd"), F.col("_mkt")
    return rows.groupBy(*SEGMENT, "source_site").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(price < mkt * (1 - config.PRICING_BAND)).alias("below_band"),
        F.count_if(price.between(mkt * (1 - config.PRICING_BAND), mkt * (1 + config.PRICING_BAND))).alias("within_band"),
        F.count_if(price > mkt * (1 + config.PRICING_BAND)).alias("above_band"),
    )


def site_price_index(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Per site, the median and mean ratio of live asking prices to their
    segment's market mean (1.0 = at market), over segments the market
    summary reports.

    Ratios are nearly all distinct and one site may hold much of the stock,
    so the median comes from the mergeable quantile sketch (rank error about
    1/QUANTILE_ACCURACY of the site's listings) rather than an exact
    percentile, which would keep every ratio of a site in one task.  The
    mean is exact.
    """
    market = segment_means(silver, as_of).select(*SEGMENT, F.col("avg_price").alias("_mkt"))
    rows = live_listings(silver, as_of).join(market, SEGMENT, "inner").withColumn(
        "_ratio", F.try_divide(F.col("price_usd").cast("double"), F.col("_mkt").cast("double"))
    )
    return rows.groupBy("source_site").agg(
        F.count(F.lit(1)).alias("listings"),
        F.round(F.percentile_approx("_ratio", 0.5, QUANTILE_ACCURACY), 4).alias("median_ratio"),
        F.round(F.avg("_ratio"), 4).alias("mean_ratio"),
    )


# Inventory age bands: (largest age in whole days since first seen, label);
# older stock falls in the open last band.
AGE_BANDS = [(7, "0-7"), (30, "8-30"), (60, "31-60")]
OPEN_AGE_BAND = "61+"


def inventory_age_mix(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Live listings per site by how long ago they were first seen: each age
    band's count, its share of the site's live listings and its median
    asking price.  A site heavy in old bands carries stale stock.

    One grouping on (site, band); the site totals are a window over those
    few grouped rows.
    """
    age = silver_ops.whole_days(F.col("first_seen_at"), F.lit(as_of).cast("timestamp"))
    band = None
    for limit, label in AGE_BANDS:
        band = F.when(age <= limit, F.lit(label)) if band is None else band.when(age <= limit, F.lit(label))
    band = band.otherwise(F.lit(OPEN_AGE_BAND))
    counts = live_listings(silver, as_of).groupBy("source_site", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile(F.col("price_usd").cast("double"), 0.5).alias("_median"),
    )
    site_total = F.sum("listings").over(Window.partitionBy("source_site"))
    return counts.select(
        "source_site", "age_band", "listings",
        F.round(F.col("listings").cast("double") * 100 / site_total, 1).alias("share_pct"),
        F.round("_median", 0).cast("decimal(12,0)").alias("median_price"),
    )


def price_cut_speed(bronze: DataFrame) -> DataFrame:
    """Per site, how soon sellers cut asking prices: adverts in the bronze
    history, how many were cut at least once (and their share), the median
    whole days from an advert's first sighting to its first cut, and the
    mean size of that first cut in percent.

    The price history is a window per advert over its daily sightings, so no
    window grows beyond one advert's days; everything else is a grouping per
    advert (combined inside each task before the shuffle) and then per site.
    """
    adverts = bronze.groupBy("source_url").agg(
        F.min_by("source_site", F.struct("scraped_at", "id")).alias("source_site"),
        F.min("scraped_at").alias("_first_seen"),
    )
    first_cuts = silver_ops.price_history(bronze).filter(F.col("change_amount") < 0).groupBy("source_url").agg(
        F.min_by(F.struct("recorded_at", "change_pct"), "recorded_at").alias("_cut")
    )
    rows = adverts.join(first_cuts, "source_url", "left").select(
        "source_site",
        F.col("_cut").isNotNull().alias("_was_cut"),
        silver_ops.whole_days(F.col("_first_seen"), F.col("_cut.recorded_at")).alias("_days"),
        F.col("_cut.change_pct").alias("_pct"),
    )
    per_site = rows.groupBy("source_site").agg(
        F.count(F.lit(1)).alias("adverts"),
        F.count_if("_was_cut").alias("cut_adverts"),
        F.percentile("_days", 0.5).alias("_median_days"),
        F.sum("_pct").alias("_pct_sum"),
        F.count("_pct").alias("_pct_n"),
    )
    return per_site.select(
        "source_site", "adverts", "cut_adverts",
        F.round(F.col("cut_adverts").cast("double") * 100 / F.col("adverts"), 1).alias("cut_share_pct"),
        F.round("_median_days", 1).alias("median_days_to_first_cut"),
        exact_mean(F.col("_pct_sum"), F.col("_pct_n"), 2, "decimal(12,2)").alias("avg_first_cut_pct"),
    )


def time_on_market_curve(silver: DataFrame) -> DataFrame:
    """Share of each brand's adverts still online after a number of days.

    Live adverts count as having lasted at least as long as they have so far
    (the product-limit estimate).  Adverts are counted per brand and number of
    days first, so the windows run over days, not adverts.
    """
    days = silver.groupBy("brand", F.col("days_on_market").alias("days")).agg(
        F.count(F.lit(1)).alias("_adverts"), F.count_if(~F.col("is_active")).alias("ended")
    )
    brand = Window.partitionBy("brand")
    at_risk = F.sum("_adverts").over(brand.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0))
    steps = days.withColumn("at_risk", at_risk).filter("ended > 0")
    left = F.product(1 - F.col("ended") / F.col("at_risk")).over(brand.orderBy("days").rowsBetween(Window.unboundedPreceding, 0))
    return steps.select("brand", "days", "at_risk", "ended", left.alias("still_online"))
