"""Vehicle identity: advert URLs linked through shared fingerprints.

Connected components of the bipartite graph (URL) - (fingerprint) are found by
min-label propagation over the fingerprints that two or more URLs share: each
fingerprint takes the smallest label of its URLs, each URL the smallest label
of its fingerprints, until no label changes.
Every step is a grouped minimum (partial per task, so a fingerprint shared by
very many URLs is reduced before the shuffle), joins split what very many URLs
share (`join_single`), and the label table is checkpointed to shared storage each round to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.operators.silver import whole_days
from vitrina.sources import storage


def fingerprint_pairs(bronze: DataFrame) -> DataFrame:
    fp = F.coalesce(
        F.get_json_object("raw_data", "$.dedup_hash"), F.get_json_object("raw_data", "$.extra_data.dedup_hash")
    )
    return bronze.select("source_url", fp.alias("fp")).filter(F.col("fp").isNotNull()).distinct()


def join_single(rows: DataFrame, single: DataFrame, key: str, parts: int = 64) -> DataFrame:
    """Join `rows(source_url, key, ...)` with the one row per `key` in `single`.

    A key that very many rows carry is split by URL into up to `parts` pieces,
    and its single row is repeated once for each piece that occurs.
    """
    pieces = rows.withColumn("_part", F.pmod(F.xxhash64("source_url"), F.lit(parts)))
    copies = pieces.select(key, "_part").distinct().join(single, key)
    return pieces.join(copies, [key, "_part"]).drop("_part")


def connected_labels(pairs: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """(source_url, label): the smallest URL of each URL's component.

    Each round propagates minima through the fingerprints and then lets every
    URL jump to its label's label (pointer jumping), which halves the label
    chains, so rounds grow with the logarithm of the component diameter.  The
    loop runs until no label moves; `max_rounds` only guards against a
    non-terminating run and raises instead of returning partial labels.
    """
    spark = pairs.sparkSession
    storage.ensure_checkpoint_dir(spark)
    pairs = pairs.checkpoint()
    labels = pairs.select("source_url").distinct().withColumn("label", F.col("source_url")).checkpoint()
    for _ in range(max_rounds):
        by_fp = pairs.join(labels, "source_url").groupBy("fp").agg(F.min("label").alias("fp_label"))
        spread = (
            join_single(pairs, by_fp, "fp").groupBy("source_url").agg(F.min("fp_label").alias("new_label"))
            .join(labels, "source_url")
            .select("source_url", F.col("label").alias("old_label"), F.least("label", "new_label").alias("label"))
        )
        hops = spread.select(F.col("source_url").alias("label"), F.col("label").alias("hop"))
        # every label is the URL of some row, so no row is lost here
        fresh = join_single(spread, hops, "label").select(
            "source_url", F.least("label", "hop").alias("label"), "old_label"
        ).checkpoint()
        moved = fresh.filter(F.col("label") != F.col("old_label")).limit(1).count()
        labels = fresh.drop("old_label")
        if moved == 0:
            return labels
    raise RuntimeError(f"fingerprint components did not settle in {max_rounds} rounds")


def vehicle_identity_clusters(bronze: DataFrame) -> DataFrame:
    """Per URL with a fingerprint: its cluster (smallest URL), size and sites.

    Only fingerprints carried by two or more URLs can link anything, so the
    label propagation runs over those pairs alone; every other URL is its own
    cluster without taking part in the rounds.
    """
    pairs = fingerprint_pairs(bronze)
    shared = pairs.groupBy("fp").agg(F.count(F.lit(1)).alias("_urls")).filter(F.col("_urls") >= 2).select("fp")
    linked = pairs.join(shared, "fp", "left_semi")
    urls = pairs.select("source_url").distinct()
    if linked.limit(1).count() == 0:
        labels = urls.withColumn("label", F.col("source_url"))
    else:
        found = connected_labels(linked)
        labels = urls.join(found, "source_url", "left").select(
            "source_url", F.coalesce("label", "source_url").alias("label")
        )
    sites = bronze.select("source_url", "source_site").distinct()
    stats = labels.join(sites, "source_url", "left").groupBy("label").agg(
        F.countDistinct("source_url").alias("cluster_size"), F.countDistinct("source_site").alias("sites")
    )
    return labels.join(stats, "label").select(
        "source_url", F.col("label").alias("cluster_id"), "cluster_size", "sites"
    )


VEHICLE = ["source_site", "_seller", "_brand", "_model", "year", "mileage_km"]


def relisted_vehicles(typed: DataFrame) -> DataFrame:
    """Vehicles advertised again under a new URL after their advert had ended.

    `typed` holds sightings as `typed_listings` reads them.  A vehicle is a
    site, seller, brand, model, year and mileage; an advert lasts from its first
    to its last sighting.  It is a relisting if others of the vehicle started
    before it and all of those had ended by then.

    Whether an advert is one depends on its start and on the latest end among
    earlier starts.  That running maximum is taken over each day's starts and,
    separately, over the days before, so a vehicle with very many adverts is
    spread over its days.
    """
    known = typed.filter(
        F.col("brand").isNotNull() & F.col("model").isNotNull() & F.col("year").isNotNull() & (F.col("mileage_km") != 0)
    ).withColumns({"_brand": F.lower("brand"), "_model": F.lower("model"), "_seller": F.struct("seller_name")})
    priced = F.when(F.col("price_usd").isNotNull(), F.struct("scraped_at", "id", "price_usd"))
    adverts = known.groupBy(*VEHICLE, "source_url").agg(
        F.min("scraped_at").alias("_start"), F.max("scraped_at").alias("_end"),
        F.max(F.struct("scraped_at", "id", "brand", "model", "source_url")).alias("_latest"),
        F.min(priced).alias("_first_priced"), F.max(priced).alias("_last_priced"),
    )
    starts = adverts.groupBy(*VEHICLE, "_start").agg(
        F.count(F.lit(1)).alias("_adverts"), *[F.max(c).alias(c) for c in ("_end", "_latest", "_last_priced")],
        F.min("_first_priced").alias("_first_priced"),
    ).withColumn("_day", F.to_date("_start"))
    earlier = lambda *part: Window.partitionBy(*part).rowsBetween(Window.unboundedPreceding, -1)
    days = starts.groupBy(*VEHICLE, "_day").agg(F.max("_end").alias("_end")).select(
        *VEHICLE, "_day", F.max("_end").over(earlier(*VEHICLE).orderBy("_day")).alias("_before_today")
    )
    today = F.max("_end").over(earlier(*VEHICLE, "_day").orderBy("_start"))
    ended = F.greatest("_before_today", "_today")
    swept = starts.withColumn("_today", today).join(days, [*VEHICLE, "_day"])
    vehicles = swept.groupBy(*VEHICLE).agg(
        F.sum("_adverts").alias("adverts"), F.sum(F.when(ended < F.col("_start"), F.col("_adverts")).otherwise(0)).alias("relistings"),
        F.min("_start").alias("first_seen_at"), F.max("_end").alias("last_seen_at"), F.max("_latest").alias("_latest"),
        F.min("_first_priced").alias("_first_priced"), F.max("_last_priced").alias("_last_priced"),
    ).filter("relistings > 0")
    return vehicles.select(
        "source_site", "_seller.seller_name", "_latest.brand", "_latest.model", "year", "mileage_km", "adverts", "relistings",
        "first_seen_at", "last_seen_at", whole_days(F.col("first_seen_at"), F.col("last_seen_at")).alias("days_on_market"),
        F.col("_first_priced.price_usd").alias("first_price"), F.col("_last_priced.price_usd").alias("last_price"),
        F.col("_latest.source_url").alias("latest_url"),
    )
