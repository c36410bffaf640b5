"""Quality laws of the learned models on the stored tables."""

from pyspark.sql import functions as F

from vitrina import jobs
from vitrina.operators.gold import live_listings



def test_fair_price_beats_segment_median(spark, sf001):
    scored = jobs.fair_price_model(spark, sf001)
    silver = jobs.read_table(spark, sf001, "silver_listings")
    live = live_listings(silver, jobs.REPORT_AS_OF).select("listing_id", "brand", "model", "year", "price_usd")
    both = scored.join(live, "listing_id")
    assert scored.filter(F.col("predicted_price") <= 0).count() == 0
    hold = both.filter("in_holdout AND price_usd BETWEEN 500 AND 500000")
    train = both.filter("NOT in_holdout AND price_usd BETWEEN 500 AND 500000")
    seg = train.groupBy("brand", "model", "year").agg(F.percentile("price_usd", 0.5).alias("seg_median"))
    err = hold.join(seg, ["brand", "model", "year"], "left").select(
        (F.abs(F.col("predicted_price") - F.col("price_usd")) / F.col("price_usd")).alias("model_err"),
        (F.abs(F.coalesce("seg_median", F.lit(0.0)) - F.col("price_usd")) / F.col("price_usd")).alias("base_err"),
    ).agg(F.median("model_err"), F.median("base_err")).first()
    assert err[0] <= 0.35
    assert err[0] < err[1]


def test_time_to_sell_auc_on_planted_signal(spark):
    """Held-out AUC where quick sales truly depend on price position."""
    import random
    from datetime import datetime, timedelta, timezone

    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from vitrina.operators.models import time_to_sell_model

    rnd = random.Random(11)
    t0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = []
    # made-up adverts: cheap ones for their segment mostly sell within 30 days
    for i in range(600):
        seg = i % 6
        price = 10000 + 1000 * seg + rnd.uniform(-3000, 3000)
        cheap = price < 10000 + 1000 * seg
        sold = rnd.random() < (0.8 if cheap else 0.3)
        first = t0 + timedelta(hours=i)
        last = first + timedelta(days=10 if sold else 45)
        seller = None if i % 7 == 0 else f"s{i % 13}"
        rows.append((f"{i:032x}", "site" + str(i % 3), None if i % 11 == 0 else "Brand" + str(seg), "M", 2015 + seg, price,
                     None if i % 17 == 0 else 1000 * i, seller, not sold and i % 2 == 0, first, last))
    silver = spark.createDataFrame(
        rows, "listing_id string, source_site string, brand string, model string, year int, price_usd double, "
              "mileage_km int, seller_name string, is_active boolean, first_seen_at timestamp, last_seen_at timestamp")
    scored = time_to_sell_model(silver, t0 + timedelta(days=40)).filter("in_holdout")
    data = scored.select(F.col("p_sold").alias("rawPrediction"), F.col("sold_30d").cast("double").alias("label"))
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(data)
    assert auc >= 0.55



def test_fair_price_takes_any_number_of_models(spark):
    """A thousand made-up models, more than a tree can split as categories."""
    from datetime import datetime, timedelta, timezone

    from vitrina.operators.models import fair_price_model

    now = datetime(2024, 3, 1, tzinfo=timezone.utc)
    rows = [(f"{i:032x}", "site", "Brand", f"M{i % 1000}", 2015, 5000.0 + 20 * (i % 1000), 1000 * (i % 90), True, now - timedelta(days=1))
            for i in range(2000)]
    silver = spark.createDataFrame(
        rows, "listing_id string, source_site string, brand string, model string, year int, price_usd double, "
              "mileage_km int, is_active boolean, last_seen_at timestamp")
    assert fair_price_model(silver, now).filter("predicted_price > 0").count() == len(rows)
