"""Sketch-based aggregates for very large inventories.

Quantile and distinct-count sketches merge across tasks, so each group is
summarised in bounded memory no matter how many rows it holds.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.operators.gold import SEGMENT, live_listings

# Relative accuracy parameter of the quantile sketch (rank error ~ 1/accuracy).
QUANTILE_ACCURACY = 10_000
# log2 of the distinct-count sketch size (about 0.8 % standard error); small
# cardinalities are counted exactly by the sketch's list mode.
HLL_LG_K = 14


def approx_segment_median_price(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Approximate quartile prices per segment of 2+ live listings."""
    rows = live_listings(silver, as_of).filter(
        F.col("brand").isNotNull() & F.col("model").isNotNull() & F.col("year").isNotNull()
    )
    agg = rows.groupBy(*SEGMENT).agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile_approx("price_usd", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("_q"),
    ).filter(F.col("listings") >= 2)
    return agg.select(
        *SEGMENT, "listings",
        *[F.col("_q")[i].cast("decimal(10,2)").alias(n) for i, n in enumerate(["p25", "p50", "p75"])],
    )


def approx_distinct_sellers(silver: DataFrame) -> DataFrame:
    """Rows, and estimated distinct sellers and fingerprints, per site and brand."""
    def distinct(c: str):
        value = F.concat(F.lit("="), F.col(c))  # a sketch ignores empty text, which is a value like any other
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, HLL_LG_K)), F.lit(0)).cast("bigint")

    return silver.groupBy("source_site", "brand").agg(
        F.count(F.lit(1)).alias("rows"),
        distinct("seller_name").alias("sellers"),
        distinct("dedup_hash").alias("fingerprints"),
    )


def heavy_hitter_sellers(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sellers holding at least `min_share` of all non-empty seller sightings.

    One pass over the items: counts are combined inside each task before the
    shuffle (so a hot seller is one partial count per task), and the total is
    a scalar subquery over those same counts, which reads the shuffle the
    counts already wrote instead of scanning the items again.
    """
    sellers = items.select("seller_name").filter(F.col("seller_name").isNotNull() & (F.col("seller_name") != ""))
    counts = sellers.groupBy("seller_name").agg(F.count(F.lit(1)).alias("sightings"))
    total = counts.agg(F.sum("sightings")).scalar()
    return counts.filter(F.col("sightings") >= F.lit(min_share) * total)
