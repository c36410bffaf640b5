"""Prices of comparable adverts, and price movements of the same adverts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina import config
from vitrina.operators.gold import live_listings

COMPARABLES = 5
# Years that a comparable vehicle may be older or newer.
YEAR_REACH = 1
# Vehicles of one model are searched in stretches of this many kilometres.
STRETCH_KM = 10_000
_GROUP = ["_brand", "_model", "_year"]


def _nearest_by_mileage(rows: DataFrame, k: int) -> DataFrame:
    """For every mileage of every group, the rows that can be among the k nearest.

    `rows` has the group columns, `_km`, and `_car`, a struct that starts with
    the row's id.  Result: group, `_km`, and `_near`: (km, cars) of that mileage
    and of the k mileages before and after it.

    A mileage needs only its k + 1 cars with the smallest ids.  Each group is
    cut into stretches of mileage; the k mileages next to a stretch on either
    side are copied into it, so no task ever sorts a whole popular model.
    """
    first = Window.partitionBy(*_GROUP, "_km").orderBy("_car")
    cars = rows.withColumn("_n", F.row_number().over(first)).filter(F.col("_n") <= k + 1)
    marks = cars.groupBy(*_GROUP, "_km").agg(F.array_sort(F.collect_list("_car")).alias("_cars")).select(
        *_GROUP, F.floor(F.col("_km") / STRETCH_KM).alias("_stretch"), F.struct(F.col("_km").alias("km"), F.col("_cars").alias("cars")).alias("_mark")
    )
    stretch = Window.partitionBy(*_GROUP, "_stretch")
    edges = marks.withColumns({
        "_up": F.row_number().over(stretch.orderBy("_mark.km")), "_down": F.row_number().over(stretch.orderBy(F.desc("_mark.km"))),
    }).filter((F.col("_up") <= k) | (F.col("_down") <= k)).groupBy(*_GROUP, "_stretch").agg(
        F.array_sort(F.collect_list(F.when(F.col("_up") <= k, F.col("_mark")))).alias("_first"),
        F.array_sort(F.collect_list(F.when(F.col("_down") <= k, F.col("_mark")))).alias("_last"),
    )
    # every stretch listed here has a mileage, so k of them on each side are enough
    stretches = Window.partitionBy(*_GROUP).orderBy("_stretch")
    beside = lambda column, start, end: F.flatten(F.collect_list(column).over(stretches.rowsBetween(start, end)))
    borders = edges.select(
        *_GROUP, "_stretch", F.concat(F.slice(F.reverse(beside("_last", -k, -1)), 1, k), F.slice(beside("_first", 1, k), 1, k)).alias("_marks")
    ).select(*_GROUP, "_stretch", F.explode("_marks").alias("_mark"), F.lit(True).alias("_border"))
    whole = marks.withColumn("_border", F.lit(False)).unionByName(borders)
    near = F.collect_list("_mark").over(stretch.orderBy("_mark.km").rowsBetween(-k, k))
    return whole.withColumn("_near", near).filter(~F.col("_border")).select(*_GROUP, F.col("_mark.km").alias("_km"), "_near")


def _median(sorted_prices: Column) -> Column:
    """Interpolated median of a sorted array of decimals; null if it is empty."""
    n = F.size(sorted_prices)
    middle = lambda i: F.get(sorted_prices, F.floor(i).cast("int"))
    return ((middle((n - 1) / 2) + middle(n / 2)) / 2).cast("decimal(14,4)")


def comparable_prices(silver: DataFrame, as_of: datetime, k: int = COMPARABLES) -> DataFrame:
    """Every live listing beside the median price of its `k` most comparable ones.

    Comparables are other live listings of the same brand and model, at most a
    year older or newer, nearest in mileage; ties go to the smaller listing_id.
    Listings without brand, year or mileage, or with a price out of range, take
    no part.  Without any comparable both figures are null.
    """
    cars = live_listings(silver, as_of).filter(
        F.col("price_usd").between(config.PRICE_MIN, config.PRICE_MAX)
        & F.col("brand").isNotNull() & F.col("year").isNotNull() & F.col("mileage_km").isNotNull()
    ).select("listing_id", "price_usd", F.col("brand").alias("_brand"), F.col("model").alias("_model"), "year", F.col("mileage_km").alias("_km"))
    reached = F.sequence(F.col("year") - YEAR_REACH, F.col("year") + YEAR_REACH)
    offered = cars.select("_brand", "_model", F.explode(reached).alias("_year"), "_km", F.struct("listing_id", "price_usd").alias("_car"))
    near = _nearest_by_mileage(offered, k)
    found = cars.withColumnRenamed("year", "_year").join(near, [*_GROUP, "_km"], "left")

    def ranked(mark: Column) -> Column:
        distance = F.abs(mark["km"].cast("long") - F.col("_km"))
        return F.transform(mark["cars"], lambda c: F.struct(distance.alias("apart"), c["listing_id"].alias("id"), c["price_usd"].alias("price")))

    others = F.filter(F.flatten(F.transform("_near", ranked)), lambda c: c["id"] != F.col("listing_id"))
    chosen = found.select("listing_id", "price_usd", F.coalesce(F.slice(F.array_sort(others), 1, k), F.array()).alias("_chosen"))
    median = chosen.select(
        "listing_id", "price_usd", F.size("_chosen").alias("comparables"),
        _median(F.array_sort(F.transform("_chosen", lambda c: c["price"]))).alias("_median"),
    )
    return median.select(
        "listing_id", "price_usd", "comparables",
        F.round("_median", 2).cast("decimal(12,2)").alias("comparable_price"),
        F.round((F.col("price_usd") - F.col("_median")) * 100 / F.col("_median"), 1).cast("decimal(9,1)").alias("vs_comparable_pct"),
    )


def matched_price_index(typed: DataFrame) -> DataFrame:
    """Weekly price index per brand from adverts seen in two successive weeks.

    `typed` holds sightings as `typed_listings` reads them.  An advert has the
    brand and price of its latest priced sighting of a week (Monday to Sunday,
    UTC).  The index starts at 100 and moves by the geometric mean of the price
    ratios of adverts that carry the brand in both weeks; a week without such
    adverts leaves it unchanged.  Weeks run without a gap from a brand's first
    to its last.
    """
    priced = typed.filter(F.col("brand").isNotNull() & F.col("price_usd").between(config.PRICE_MIN, config.PRICE_MAX))
    week = F.to_date(F.date_trunc("week", "scraped_at"))
    latest = priced.withColumn("week_start", week).groupBy("source_url", "week_start").agg(
        F.max_by(F.struct("brand", "price_usd"), F.struct("scraped_at", "id")).alias("_last")
    )
    before = F.lag(F.struct("week_start", "_last")).over(Window.partitionBy("source_url").orderBy("week_start"))
    pairs = latest.withColumn("_before", before)
    same = (F.col("_before.week_start") == F.date_sub("week_start", 7)) & (F.col("_before._last.brand") == F.col("_last.brand"))
    ratio = F.log(F.col("_last.price_usd").cast("double") / F.col("_before._last.price_usd").cast("double"))
    weeks = pairs.groupBy(F.col("_last.brand").alias("brand"), "week_start").agg(
        F.count(F.when(same, 1)).alias("matched"), F.avg(F.when(same, ratio)).alias("_move")
    )
    span = F.sequence(F.min("week_start"), F.max("week_start"), F.expr("interval 7 days"))
    calendar = weeks.groupBy("brand").agg(span.alias("_weeks")).select("brand", F.explode("_weeks").alias("week_start"))
    so_far = Window.partitionBy("brand").orderBy("week_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moved = F.sum(F.coalesce("_move", F.lit(0.0))).over(so_far)
    return calendar.join(weeks, ["brand", "week_start"], "left").select(
        "brand", "week_start", F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"), (100 * F.exp(moved)).alias("price_index")
    )
