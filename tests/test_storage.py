"""A stopped write never becomes visible: versions without their commit
marker are skipped, and a staging folder left behind by a stopped ingest is
ignored by readers and harmless to a rerun."""

import shutil
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from vitrina.plans import ingest
from vitrina.sources import storage

from tests.test_lifecycle import ITEM_DDL, item

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def test_version_without_commit_marker_is_not_read(spark, tmp_path):
    root = str(tmp_path / "table")
    storage.publish_version(spark.range(3), root, "v=001")
    # a version stopped mid-write: a data file but no _SUCCESS marker
    (tmp_path / "table" / "v=002").mkdir()
    pq.write_table(pa.table({"id": [99]}), str(tmp_path / "table" / "v=002" / "part-0.parquet"))
    latest = storage.latest_version_path(spark, root)
    assert latest.endswith("v=001")
    assert sorted(r.id for r in spark.read.parquet(latest).collect()) == [0, 1, 2]


def test_leftover_staging_is_ignored_and_rerun_gives_the_same_table(spark, tmp_path):
    items_path, bronze_path, quarantine = (str(tmp_path / n) for n in ("items", "bronze", "quarantine"))
    rows = [item(i + 1, f"https://a.example/ad/{i % 3}", T0 + timedelta(hours=7 * i), "9000") for i in range(9)]
    spark.createDataFrame(rows, ITEM_DDL).write.parquet(items_path)
    ingest.run_item_batch(spark, items_path, bronze_path, quarantine, T0 + timedelta(days=5))
    first = sorted(map(tuple, spark.read.parquet(bronze_path).collect()))
    # staged rows of a stopped run: partition folders under _staging, never swapped in
    stale = tmp_path / "bronze" / "_staging" / "stopped-run" / "scrape_date=2024-01-01"
    stale.mkdir(parents=True)
    pq.write_table(pa.table({"id": [12345]}), str(stale / "part-0.parquet"))
    assert sorted(map(tuple, spark.read.parquet(bronze_path).collect())) == first
    ingest.run_item_batch(spark, items_path, bronze_path, quarantine, T0 + timedelta(days=5))
    assert sorted(map(tuple, spark.read.parquet(bronze_path).collect())) == first
    assert len(first) == len({(r[2], r[-1]) for r in first})


def test_a_stop_inside_the_swap_loses_no_advert(spark, tmp_path):
    paths = [str(tmp_path / n) for n in ("items", "more", "bronze", "quarantine")]
    rows = [item(i + 1, f"https://a.example/ad/{i}", T0 + timedelta(hours=7 * i), "9000") for i in range(9)]
    spark.createDataFrame(rows, ITEM_DDL).write.parquet(paths[0])
    ingest.run_item_batch(spark, paths[0], paths[2], paths[3], T0 + timedelta(days=5))
    day = "scrape_date=2024-01-01"
    # the stopped run had staged the day and deleted the old one, but not yet moved the new one in
    staged = tmp_path / "bronze" / "_staging" / "0001-stopped"
    staged.mkdir(parents=True)
    shutil.move(tmp_path / "bronze" / day, staged / day)
    (staged / "_SUCCESS").touch()
    late = item(50, "https://a.example/ad/late", T0 + timedelta(hours=1), "9000")
    spark.createDataFrame([late], ITEM_DDL).write.parquet(paths[1])
    ingest.run_item_batch(spark, paths[1], paths[2], paths[3], T0 + timedelta(days=5))
    found = {r.source_url for r in spark.read.parquet(paths[2]).collect()}
    assert found == {f"https://a.example/ad/{i}" for i in range(9)} | {"https://a.example/ad/late"}
