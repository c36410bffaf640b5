"""Learned market models (Spark ML): a fair-price regressor and a
time-to-sell classifier.

Training and scoring are distributed Spark ML pipelines.  The hold-out set is
the lexically last share of listing ids, found without a global sort: ids are
counted per short prefix, the prefix holding the boundary is located from
those (few) counts, and only rows of that prefix are ranked.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina import config
from vitrina.operators.gold import live_listings

PREFIX_LEN = 3


def lexical_tail(df: DataFrame, key: str, share: float) -> DataFrame:
    """`df` plus `in_holdout`: true for the lexically last `share` of `key`."""
    total = df.count()
    keep = total - int(total * (1 - share))  # rows in the tail
    if keep <= 0:
        return df.withColumn("in_holdout", F.lit(False))
    prefix = F.substring(key, 1, PREFIX_LEN)
    counts = sorted((r[0], r[1]) for r in df.groupBy(prefix.alias("p")).count().collect() if r[0] is not None)
    above, boundary, need = 0, None, keep
    for p, n in reversed(counts):
        if above + n >= keep:
            boundary, need = p, keep - above
            break
        above += n
    # only the prefix that straddles the cut is ranked; every other row is
    # decided by its prefix alone and never moves
    ranked = df.withColumn("_p", prefix)
    outside = ranked.filter(~F.col("_p").eqNullSafe(boundary)).withColumn(
        "in_holdout", F.coalesce(F.col("_p") > boundary, F.lit(False))
    )
    inner = Window.partitionBy("_p").orderBy(F.desc(key))
    edge = ranked.filter(F.col("_p") == boundary).withColumn("in_holdout", F.row_number().over(inner) <= need)
    return outside.unionByName(edge).drop("_p")


def _categorical(cols: list[str]) -> list:
    return [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cols]


def _named(column: str) -> Column:
    """A category column without nulls or empty names, which encoders reject."""
    return F.coalesce(F.nullif(F.col(column), F.lit("")), F.lit("(none)")).alias(column)


def _typical_price(train: DataFrame, column: str, prior_rows: float = 5.0) -> DataFrame:
    """Mean log price per value of `column`, drawn towards the overall mean
    where few training rows carry it; works for any number of values."""
    overall = train.agg(F.avg("label")).first()[0] or 0.0
    return train.groupBy(column).agg(
        ((F.sum("label") + prior_rows * overall) / (F.count("label") + prior_rows)).alias(f"{column}_price")
    ).withColumn("_overall", F.lit(overall))


def fair_price_model(silver: DataFrame, as_of: datetime, holdout_share: float = 0.2) -> DataFrame:
    """Fair asking price of every live listing with brand and year, learned
    (gradient-boosted trees on log price) from live listings outside the
    hold-out set."""
    live = live_listings(silver, as_of).filter(F.col("brand").isNotNull() & F.col("year").isNotNull())
    base = live.select(
        "listing_id", "price_usd",
        F.col("brand"), F.coalesce("model", F.lit("")).alias("model"), "source_site",
        F.col("year").cast("double").alias("year_d"),
        F.col("mileage_km").cast("double").alias("mileage_d"),
    )
    trainable = base.filter(F.col("price_usd").between(config.PRICE_MIN, config.PRICE_MAX))
    flagged = lexical_tail(trainable.select("listing_id"), "listing_id", holdout_share)
    scored_base = base.join(flagged, "listing_id", "left").withColumn(
        "in_holdout", F.coalesce("in_holdout", F.lit(False))
    )
    train = scored_base.filter(
        ~F.col("in_holdout") & F.col("price_usd").between(config.PRICE_MIN, config.PRICE_MAX)
    ).withColumn("label", F.log(F.col("price_usd").cast("double")))
    for column in ("brand", "model"):
        typical = _typical_price(train, column)
        overall = typical.select("_overall").first()
        fallback = F.lit(overall[0] if overall else 0.0)
        fill = {f"{column}_price": F.coalesce(f"{column}_price", fallback)}
        train = train.join(typical.drop("_overall"), column, "left").withColumns(fill)
        scored_base = scored_base.join(typical.drop("_overall"), column, "left").withColumns(fill)
    pipeline = Pipeline(stages=[
        *_categorical(["source_site"]),
        Imputer(inputCols=["mileage_d"], outputCols=["mileage_f"], strategy="median"),
        VectorAssembler(inputCols=["brand_price", "model_price", "source_site_ix", "year_d", "mileage_f"],
                        outputCol="features", handleInvalid="keep"),
        GBTRegressor(featuresCol="features", labelCol="label", maxDepth=5, maxIter=30, stepSize=0.2,
                     maxBins=256, seed=7),
    ])
    model = pipeline.fit(train)
    return model.transform(scored_base).select(
        "listing_id", F.exp("prediction").alias("predicted_price"), "in_holdout"
    )


def time_to_sell_model(silver: DataFrame, first_seen_before: datetime, holdout_share: float = 0.2,
                       horizon_days: int = 30) -> DataFrame:
    """Probability that an advert is gone within `horizon_days` of first
    being seen, from its attributes and its price against the segment median
    (a regularised logistic regression on one-hot sites and brands and
    standardised numeric features).  Medians and all other statistics come from
    the training rows alone."""
    rows = silver.filter(F.col("first_seen_at") < F.lit(first_seen_before))
    sold = (~F.col("is_active")) & (
        F.col("last_seen_at") <= F.col("first_seen_at") + F.expr(f"INTERVAL {horizon_days} DAYS")
    )
    rows = rows.join(lexical_tail(rows.select("listing_id"), "listing_id", holdout_share), "listing_id")
    seg_median = rows.filter(~F.col("in_holdout")).groupBy("brand", "model", "year").agg(
        F.percentile("price_usd", 0.5).alias("_seg_median")
    )
    data = rows.join(seg_median, ["brand", "model", "year"], "left").select(
        "listing_id",
        "in_holdout",
        F.coalesce(sold, F.lit(False)).alias("sold_30d"),
        _named("brand"),
        _named("source_site"),
        F.col("year").cast("double").alias("year_d"),
        F.col("mileage_km").cast("double").alias("mileage_d"),
        F.log(F.col("price_usd").cast("double")).alias("log_price"),
        F.try_divide(F.col("price_usd").cast("double"), F.col("_seg_median")).alias("price_pos"),
        F.col("seller_name").isNotNull().cast("double").alias("has_seller"),
    ).withColumn("label", F.col("sold_30d").cast("double"))
    numeric = ["year_d", "mileage_d", "log_price", "price_pos"]
    pipeline = Pipeline(stages=[
        *_categorical(["brand", "source_site"]),
        OneHotEncoder(inputCols=["brand_ix", "source_site_ix"], outputCols=["brand_oh", "source_site_oh"],
                      handleInvalid="keep"),
        Imputer(inputCols=numeric, outputCols=[f"{c}_f" for c in numeric], strategy="median"),
        VectorAssembler(inputCols=["brand_oh", "source_site_oh", "has_seller"] + [f"{c}_f" for c in numeric],
                        outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.1, maxIter=50),
    ])
    model = pipeline.fit(data.filter(~F.col("in_holdout")))
    scored = model.transform(data).select("listing_id", "sold_30d", "in_holdout", "probability")
    return _with_p_sold(scored)


def _with_p_sold(df: DataFrame) -> DataFrame:
    return df.select(
        "listing_id", F.get(vector_to_array("probability"), 1).alias("p_sold"), "sold_30d", "in_holdout"
    )
