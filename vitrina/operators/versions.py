"""Dated versions of every advert, so that any past day can be looked up."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina import config

VALUES = ["brand", "model", "year", "price_usd", "mileage_km", "seller_name"]
_STATE = ["source_url", "version_no", *VALUES, "valid_from", "last_seen_at", "sightings"]


def extend_versions(typed: DataFrame, stored: DataFrame | None = None, gap_days: int = config.ACTIVE_WINDOW_DAYS) -> DataFrame:
    """`stored` versions with the sightings of `typed` added.

    A version is a run of successive sightings with the same values, none more
    than `gap_days` after the one before.  A stored advert's last version takes
    part as if it were one long sighting, so older ones are not worked out
    again.  `typed` must hold only sightings later than the stored ones of the
    same advert.  An advert has one sighting a day at most, so the windows are
    small.
    """
    seen = typed.select(
        "source_url", F.lit(None).cast("int").alias("version_no"), *VALUES, F.col("scraped_at").alias("valid_from"),
        F.col("scraped_at").alias("last_seen_at"), F.lit(1).cast("long").alias("sightings"), "id",
    )
    closed = None
    if stored is not None:
        newest = Window.partitionBy("source_url").orderBy(F.desc("version_no"))
        ranked = stored.select(*_STATE, F.row_number().over(newest).alias("_n"))
        closed = ranked.filter("_n > 1").drop("_n")
        seen = seen.unionByName(ranked.filter("_n = 1").drop("_n").withColumn("id", F.lit(None).cast("long")))
    in_order = Window.partitionBy("source_url").orderBy("valid_from", F.asc_nulls_first("id"))
    before = F.lag(F.struct("last_seen_at", F.struct(*VALUES).alias("values"))).over(in_order)
    gap = F.unix_micros("valid_from") - F.unix_micros("_before.last_seen_at")
    goes_on = F.col("_before").isNotNull() & F.struct(*VALUES).eqNullSafe(F.col("_before.values")) & (gap <= gap_days * 86_400_000_000)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    number = F.coalesce(F.first("version_no").over(so_far), F.lit(1)) - 1 + F.sum("_starts").over(so_far)
    numbered = seen.withColumn("_before", before).withColumn("_starts", (~goes_on).cast("int")).withColumn("version_no", number.cast("int"))
    versions = numbered.groupBy("source_url", "version_no", *VALUES).agg(
        F.min("valid_from").alias("valid_from"), F.max("last_seen_at").alias("last_seen_at"), F.sum("sightings").alias("sightings")
    ).select(*_STATE)
    return versions if closed is None else closed.unionByName(versions)


def dated_versions(stored: DataFrame, until: datetime, gap_days: int = config.ACTIVE_WINDOW_DAYS) -> DataFrame:
    """Stored versions with `valid_to`: where the next one starts, or `gap_days`
    after the last sighting.  It is null while that lies at or after `until`
    and no version follows."""
    follows = F.lead("valid_from").over(Window.partitionBy("source_url").orderBy("version_no"))
    lapses = F.col("last_seen_at") + F.expr(f"INTERVAL {gap_days} DAYS")
    open_end = F.when(lapses < F.lit(until), lapses)
    dated = stored.withColumn("_next", follows)
    valid_to = F.when(F.col("_next").isNotNull(), F.least("_next", lapses)).otherwise(open_end)
    return dated.select("source_url", "version_no", *VALUES, "valid_from", valid_to.alias("valid_to"), "sightings")
