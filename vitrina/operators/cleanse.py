"""Validation and cleansing of scraped items.

The order is validate, normalise, fingerprint.  Only validation removes rows;
a field that cannot be read becomes null.  Every step is a narrow projection
(no shuffle, no Python), so the whole chain runs in one code-generated stage
per input partition.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from vitrina.functions.parse import (
    fingerprint,
    normalize_brand,
    normalize_condition,
    normalize_transmission,
    parse_mileage,
    parse_price,
    parse_year,
)
from vitrina.functions.text import strip_ws


def reject_reason(url: Column, site: Column) -> Column:
    """First failed rule of an item, or null when it is accepted."""
    return (
        F.when(url.isNull() | (url == ""), F.lit("missing_url"))
        .when(site.isNull() | (site == ""), F.lit("missing_site"))
        .when(~url.startswith("http"), F.lit("bad_url"))
    )


def validate_items(items: DataFrame) -> DataFrame:
    """Tag each item with `reject_reason` (null when accepted) and `is_valid`."""
    reason = reject_reason(F.col("source_url"), F.col("source_site"))
    return items.withColumn("reject_reason", reason).withColumn(
        "is_valid", F.col("reject_reason").isNull()
    )


def split_valid(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted items, rejected items with their reason)."""
    tagged = validate_items(items)
    valid = tagged.filter("is_valid").drop("is_valid", "reject_reason")
    rejected = tagged.filter(~F.col("is_valid")).drop("is_valid")
    return valid, rejected


def normalize_brands(items: DataFrame) -> DataFrame:
    return items.withColumn("brand", normalize_brand(F.col("brand_raw")))


def normalize_prices(items: DataFrame) -> DataFrame:
    return items.withColumn("price_usd", parse_price(F.col("price_raw")))


def normalize_mileage(items: DataFrame) -> DataFrame:
    return items.withColumn("mileage_km", parse_mileage(F.col("mileage_raw")))


def normalize_years(items: DataFrame, as_of: datetime) -> DataFrame:
    return items.withColumn("year", parse_year(F.col("year_raw"), as_of.year + 1))


def normalize_categories(items: DataFrame) -> DataFrame:
    return items.withColumns({
        "condition": normalize_condition(F.col("condition")),
        "transmission": normalize_transmission(F.col("transmission")),
    })


def _description(items: DataFrame) -> Column:
    desc = F.col("description")
    if isinstance(items.schema["description"].dataType, ArrayType):
        parts = F.filter(desc, lambda p: p.isNotNull() & (p != ""))
        return strip_ws(F.array_join(parts, " "))
    return strip_ws(desc)


def normalize_text(items: DataFrame) -> DataFrame:
    """Trim the model (blank is null) and flatten the description."""
    return items.withColumns({
        "model": F.nullif(strip_ws(F.col("model_raw")), F.lit("")),
        "description": _description(items),
    })


def fingerprint_items(items: DataFrame) -> DataFrame:
    return items.withColumn(
        "dedup_hash",
        fingerprint(F.col("brand"), F.col("model"), F.col("year"), F.col("price_usd"), F.col("mileage_km")),
    )


def normalize_items(items: DataFrame, as_of: datetime) -> DataFrame:
    """Every field rule, then the fingerprint, over already validated items."""
    out = normalize_brands(items)
    out = normalize_text(out)
    out = normalize_years(out, as_of)
    out = normalize_prices(out)
    out = normalize_mileage(out)
    out = normalize_categories(out)
    return fingerprint_items(out)


def cleanse_items(items: DataFrame, as_of: datetime) -> DataFrame:
    """One cleaned item per accepted input row."""
    valid, _ = split_valid(items)
    return normalize_items(valid, as_of)


def rejected_items_report(items: DataFrame) -> DataFrame:
    """Rejected rows per (site as found, reason), with their share of the site.

    One aggregation: per (site, reason) counts, then the site total by a window
    over the already-aggregated rows, so only the small grouped result moves.
    """
    tagged = validate_items(items).select("source_site", "reject_reason")
    counts = tagged.groupBy("source_site", "reject_reason").agg(F.count(F.lit(1)).alias("rejected"))
    site_total = F.sum("rejected").over(Window.partitionBy("source_site"))
    return (
        counts.withColumn("share_pct", F.round(F.col("rejected") * 100.0 / site_total, 2))
        .filter(F.col("reject_reason").isNotNull())
        .select("source_site", "reject_reason", "rejected", "share_pct")
    )


def brand_alias_coverage(items: DataFrame, aliases: DataFrame) -> DataFrame:
    """Raw brand spellings that no alias matches, with their frequency."""
    key = F.lower(strip_ws(F.col("brand_raw")))
    spellings = (
        items.select(key.alias("brand_key"), "brand_raw")
        .filter(F.col("brand_key").isNotNull() & (F.col("brand_key") != ""))
        .groupBy("brand_key")
        .agg(F.count(F.lit(1)).alias("sightings"), F.min("brand_raw").alias("example_raw"))
    )
    known = aliases.select(F.lower(F.trim(F.col("raw_value"))).alias("brand_key")).distinct()
    return spellings.join(known, "brand_key", "left_anti")
