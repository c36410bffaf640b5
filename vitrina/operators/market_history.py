"""The market as it stood in the past: which adverts were online, and at what prices."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina import config
from vitrina.operators.gold import PRICE_RANGE, SEGMENT
from vitrina.operators.medians import exact_median


def live_days(cleaned: DataFrame, first: date, last: date, window_days: int = config.ACTIVE_WINDOW_DAYS) -> DataFrame:
    """One row per advert and day it was live on, with its values of that day.

    An advert is live on a day if its latest sighting by the day's end is at
    most `window_days` older than that.  Each sighting so stands for the days
    until the next one, a week's worth at most.
    """
    after = F.lead("scraped_at").over(Window.partitionBy("source_url").orderBy("scraped_at", "id"))
    lapses = F.to_date(F.col("scraped_at") + F.expr(f"INTERVAL {window_days} DAYS"))
    from_day = F.greatest(F.to_date("scraped_at"), F.lit(first))
    to_day = F.date_sub(F.least(F.to_date("_next"), lapses, F.lit(last + timedelta(days=1))), 1)
    standing = cleaned.withColumn("_next", after).withColumns({"_from": from_day, "_to": to_day}).filter(F.col("_from") <= F.col("_to"))
    return standing.select("source_url", *SEGMENT, "price_usd", F.explode(F.sequence("_from", "_to")).alias("day"))


def market_history(cleaned: DataFrame, first: date, last: date) -> DataFrame:
    """Live, new and vanished adverts and the median price per day and segment.

    `cleaned` holds sightings with brand, model, year and price as the listing
    table has them; those without brand or year are left out.  A segment has a
    row on every day with a live advert and on the day after its last one.
    """
    live = live_days(cleaned.filter(F.col("brand").isNotNull() & F.col("year").isNotNull()), first, last)
    here = F.struct("day", *SEGMENT)
    adverts = Window.partitionBy("source_url").orderBy("day")
    moved = live.withColumns({"_before": F.lag(here).over(adverts), "_after": F.lead(here).over(adverts)})
    stays = lambda other, step: F.coalesce(other.eqNullSafe(F.struct(F.date_add("day", step).alias("day"), *SEGMENT)), F.lit(False))
    present = moved.select("day", *SEGMENT, F.lit(1).alias("live"), (~stays(F.col("_before"), -1)).cast("int").alias("arrived"), F.lit(0).alias("gone"))
    left = moved.filter(~stays(F.col("_after"), 1) & (F.col("day") < F.lit(last))).select(
        F.date_add("day", 1).alias("day"), *SEGMENT, F.lit(0).alias("live"), F.lit(0).alias("arrived"), F.lit(1).alias("gone")
    )
    keys = ["day", *SEGMENT]
    counts = present.unionByName(left).groupBy(*keys).agg(
        F.sum("live").alias("live_listings"), F.sum("arrived").alias("arrived"), F.sum("gone").alias("gone")
    )
    return counts.join(exact_median(live, keys, "price_usd", PRICE_RANGE, "_median"), keys, "left").select(
        *keys, "live_listings", "arrived", "gone", F.round("_median", 0).cast("decimal(12,0)").alias("median_price")
    )


def _online_totals(adverts: DataFrame) -> DataFrame:
    """(segment, `_at`, `_n`, `_sum`): adverts online, and their prices together,
    at every instant an advert of the segment appears.

    Appearing adds an advert and vanishing takes it away again.  These changes
    are added up within each day and, separately, over the days before, so a
    popular segment is spread over its days.
    """
    price, lasted = F.col("price_usd"), F.col("last_seen_at") >= F.col("first_seen_at")
    change = lambda at, n: F.struct(at.alias("_at"), n.cast("long").alias("n"), (price * n).cast("decimal(20,2)").alias("s"))
    changes = F.array(change(F.unix_micros("first_seen_at"), lasted.cast("int")), change(F.unix_micros("last_seen_at") + 1, -lasted.cast("int")))
    times = adverts.select(*SEGMENT, F.explode(changes).alias("c")).groupBy(*SEGMENT, "c._at").agg(
        F.sum("c.n").alias("n"), F.sum("c.s").alias("s")
    ).withColumn("_day", F.floor(F.col("_at") / 86_400_000_000))
    so_far = lambda *keys: Window.partitionBy(*SEGMENT, *keys).rowsBetween(Window.unboundedPreceding, 0)
    days = times.groupBy(*SEGMENT, "_day").agg(F.sum("n").alias("dn"), F.sum("s").alias("ds")).select(
        *SEGMENT, "_day", *[(F.sum(c).over(so_far().orderBy("_day")) - F.col(c)).alias(f"_{c}") for c in ("dn", "ds")]
    )
    today = {f"_{c}": F.sum(c).over(so_far("_day").orderBy("_at")) for c in ("n", "s")}
    return times.withColumns(today).join(days, [*SEGMENT, "_day"]).select(
        *SEGMENT, "_at", (F.col("_n") + F.col("_dn")).alias("_n"), (F.col("_s") + F.col("_ds")).alias("_sum")
    )


def price_signal_outcomes(silver: DataFrame, first_seen_before: datetime, horizon_days: int = 30) -> DataFrame:
    """How many adverts were gone within `horizon_days`, by brand and by how
    their price compared with the market on the day they appeared.

    The market of an advert are the others of its brand, model and year online
    at that instant; without any the signal is null.  Adverts first seen at or
    after `first_seen_before` only count as market.
    """
    adverts = silver.filter(
        F.col("brand").isNotNull() & F.col("year").isNotNull() & F.col("price_usd").between(config.PRICE_MIN, config.PRICE_MAX)
    ).withColumn("model", F.coalesce("model", F.lit("")))
    judged = adverts.filter(F.col("first_seen_at") < F.lit(first_seen_before)).withColumn("_at", F.unix_micros("first_seen_at"))
    own = (F.col("last_seen_at") >= F.col("first_seen_at")).cast("int")
    others, total = F.col("_n") - own, F.col("_sum") - F.col("price_usd") * own
    level = F.col("price_usd") * others  # compared with the others' sum, so that no mean is rounded
    signal = (
        F.when(others <= 0, None).when(level > total * F.lit("1.10").cast("decimal(3,2)"), "SOBRE_MERCADO")
        .when(level < total * F.lit("0.90").cast("decimal(3,2)"), "BAJO_MERCADO").otherwise("EN_MERCADO")
    )
    gone = ~F.col("is_active") & (F.col("last_seen_at") <= F.col("first_seen_at") + F.expr(f"INTERVAL {horizon_days} DAYS"))
    counts = judged.join(_online_totals(adverts), [*SEGMENT, "_at"]).groupBy("brand", signal.alias("pricing_signal")).agg(
        F.count(F.lit(1)).alias("adverts"), F.count_if(gone).alias("gone_30d")
    )
    share = F.round((F.col("gone_30d") * 100).cast("decimal(20,0)") / F.col("adverts").cast("decimal(20,0)"), 1)
    return counts.withColumn("gone_30d_pct", share.cast("decimal(5,1)"))
