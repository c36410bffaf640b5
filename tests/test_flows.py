"""Report writing, the daily flow's gate, failing-site lists and card layouts."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from vitrina import jobs
from vitrina.operators import gold, monitor
from vitrina.plans import refresh
from vitrina.sources import storage


def test_write_gold_reads_the_written_summary(spark, sf001, tmp_path):
    silver = jobs.read_table(spark, sf001, "silver_listings")
    paths = refresh.write_gold(spark, silver, str(tmp_path / "gold"), jobs.REPORT_AS_OF)
    assert set(paths) == {"gold_market_summary", "gold_dealer_comparison", "gold_price_trends", "gold_seller_analysis"}
    for name, path in paths.items():
        assert storage.exists(spark, f"{path}/_SUCCESS"), name
    written = spark.read.parquet(paths["gold_dealer_comparison"]).drop("computed_at")
    direct = jobs.dealer_comparison(spark, sf001)
    assert written.exceptAll(direct).count() == 0 and direct.exceptAll(written).count() == 0
    summary = spark.read.parquet(paths["gold_market_summary"])
    assert summary.count() == jobs.market_summary(spark, sf001).count()
    # site counts inside each segment add up to its total
    sums = summary.select("total_listings", F.aggregate(F.map_values("listings_by_site"), F.lit(0).cast("bigint"),
                                                         lambda a, b: a + b).alias("s"))
    assert sums.filter("s != total_listings").count() == 0


def test_daily_flow_runs_and_skips(spark, sf001, tmp_path):
    t = lambda name: jobs.read_table(spark, sf001, name)
    result = refresh.daily_flow(spark, str(tmp_path), t("run_logs"), t("bronze_listings"), t("brand_aliases"),
                                t("scrape_runs"), jobs.CRAWL_END, t("silver_listings"))
    steps = {r.step: r for r in result.summary.collect()}
    assert {"crawl", "silver", "gold_market_summary", "data_tests"} <= set(steps)
    # made-up crawl logs: the latest batch gathered nothing and gave up
    logs = spark.createDataFrame(
        [("b1", "s", datetime(2024, 1, 1, tzinfo=timezone.utc), datetime(2024, 1, 1, 1, tzinfo=timezone.utc), 0,
          "'item_scraped_count': 5"),
         ("b2", "s", datetime(2024, 1, 2, tzinfo=timezone.utc), datetime(2024, 1, 2, 1, tzinfo=timezone.utc), 0,
          "Gave up retrying")],
        "batch_id string, source_site string, started_at timestamp, finished_at timestamp, exit_code int, log string")
    skipped = refresh.daily_flow(spark, str(tmp_path), logs, t("bronze_listings"), t("brand_aliases"),
                                 t("scrape_runs"), jobs.CRAWL_END, t("silver_listings"))
    assert not skipped.run_transform
    assert [tuple(r) for r in skipped.summary.collect()] == [("crawl", 0, "skipped")]


def test_two_daily_runs_a_retry_and_a_bad_table(spark, sf001, tmp_path):
    t = lambda name: jobs.read_table(spark, sf001, name)
    root, bronze = str(tmp_path), t("bronze_listings")

    def run(rows, as_of):
        return refresh.daily_flow(spark, root, t("run_logs"), rows, t("brand_aliases"), t("scrape_runs"), as_of)

    run(bronze.filter(F.col("scraped_at") < F.lit(jobs.REPORT_AS_OF)), jobs.REPORT_AS_OF)
    second = run(bronze, jobs.CRAWL_END)
    stored = {name: sorted(map(str, spark.read.parquet(f"{root}/{name}").collect())) for name in ("silver", "price_history")}
    # the two batches hold exactly the changes of the whole history
    history = spark.read.parquet(f"{root}/price_history").drop("as_of", "source_url")
    whole = jobs.price_history(spark, sf001)
    assert history.exceptAll(whole).count() == 0 and whole.exceptAll(history).count() == 0
    assert second.silver.count() == second.silver.select("source_url").distinct().count()
    # a retry changes nothing
    run(bronze, jobs.CRAWL_END)
    for name, rows in stored.items():
        assert sorted(map(str, spark.read.parquet(f"{root}/{name}").collect())) == rows
    # a failing data test stops the run before it stores anything
    with pytest.raises(refresh.DataTestError, match="unique_bronze_id"):
        run(bronze.unionByName(bronze.limit(1)), jobs.CRAWL_END + timedelta(days=1))
    assert len(storage.completed_versions(spark, f"{root}/silver")) == 2


def test_failing_sites(spark):
    # made-up probes for the test
    probes = spark.createDataFrame(
        [("a", datetime(2024, 1, 1, tzinfo=timezone.utc), 0, "x" * 200),
         ("b", datetime(2024, 1, 1, tzinfo=timezone.utc), 0, "Access denied"),
         ("c", datetime(2024, 1, 1, tzinfo=timezone.utc), None, None),
         ("c", datetime(2024, 1, 1, tzinfo=timezone.utc), None, None)],
        "source_site string, checked_at timestamp, exit_code int, body string")
    health = monitor.source_health(probes)
    assert {r.source_site: r.status for r in health.collect()} == {"a": "ok", "b": "error", "c": "error"}
    assert monitor.failing_sites(health).first().failing_sites == ["b", "c"]
