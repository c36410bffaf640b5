"""Daily price windows over the item stream, with an arrival-order watermark.

A row is late when its `scraped_at` is more than the allowed lateness before
the newest `scraped_at` among all rows that arrived before it.  That running
maximum over arrival order is computed as a parallel prefix scan: rows are cut
into fixed ranges of arrival numbers, each range's maximum is taken, an
exclusive running maximum over the (few) range maxima is built, and each row
combines it with the running maximum inside its own range.  No window ever
spans more than one range, so no task holds the whole stream.

`price_windows_stream` is the continuous form using Spark's event-time
watermark, which advances per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.parse import parse_price
from vitrina.operators import cleanse

RANGE_ROWS = 1 << 20


def flag_late(items: DataFrame, lateness_hours: int = 48, range_rows: int = RANGE_ROWS) -> DataFrame:
    """`items` plus `is_late` by the arrival-order watermark."""
    ranged = items.withColumn("_range", F.floor(F.col("ingest_seq") / range_rows))
    range_max = ranged.groupBy("_range").agg(F.max("scraped_at").alias("_range_max"))
    prior = range_max.withColumn(
        "_before", F.max("_range_max").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_range", "_before")
    inside = Window.partitionBy("_range").orderBy("ingest_seq").rowsBetween(Window.unboundedPreceding, -1)
    flagged = ranged.join(prior, "_range", "left").withColumn(
        "_seen_max", F.greatest(F.col("_before"), F.max("scraped_at").over(inside))
    )
    late = F.coalesce(
        F.col("scraped_at") < F.col("_seen_max") - F.expr(f"INTERVAL {lateness_hours} HOURS"), F.lit(False)
    )
    return flagged.withColumn("is_late", late).drop("_range", "_before", "_seen_max")


def count_windows(items: DataFrame, lateness_hours: int = 48) -> DataFrame:
    """Per UTC day and site: sightings, priced rows and mean parsed price of the
    accepted rows that came in time, and the number of late ones."""
    valid, _ = cleanse.split_valid(items)
    flagged = flag_late(valid.select("ingest_seq", "source_site", "scraped_at", "price_raw"), lateness_hours)
    price = F.when(~F.col("is_late"), parse_price(F.col("price_raw")))
    rows = flagged.select("source_site", "is_late", price.alias("price"), F.date_trunc("day", "scraped_at").alias("window_start"))
    return rows.groupBy("window_start", "source_site").agg(
        F.count_if(~F.col("is_late")).alias("sightings"),
        F.count("price").alias("priced"),
        F.avg("price").alias("avg_price"),
        F.count_if("is_late").alias("late_rows"),
    )


def split_windows(counted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(windows with rows in time, late rows per day and site) of `count_windows`."""
    return (
        counted.filter("sightings > 0").drop("late_rows"),
        counted.filter("late_rows > 0").select("window_start", "source_site", "late_rows"),
    )


def daily_price_windows(items: DataFrame, lateness_hours: int = 48) -> tuple[DataFrame, DataFrame]:
    """Both results of `split_windows`, straight from the items."""
    return split_windows(count_windows(items, lateness_hours))


def price_windows_stream(stream: DataFrame, lateness: str = "48 hours") -> DataFrame:
    """Streaming form: 1-day tumbling windows with an event-time watermark."""
    valid = stream.filter(cleanse.reject_reason(F.col("source_url"), F.col("source_site")).isNull())
    priced = valid.withColumn("price", parse_price(F.col("price_raw")))
    return (
        priced.withWatermark("scraped_at", lateness)
        .groupBy(F.window("scraped_at", "1 day"), "source_site")
        .agg(F.count(F.lit(1)).alias("sightings"), F.count("price").alias("priced"), F.avg("price").alias("avg_price"))
        .select(F.col("window.start").alias("window_start"), "source_site", "sightings", "priced", "avg_price")
    )
