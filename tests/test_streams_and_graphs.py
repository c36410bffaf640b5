"""Streaming restarts, the day-by-day backfill, fingerprint clusters and the
arrival-order watermark, each against a brute-force or batch version."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import functions as F

from vitrina.operators import identity
from vitrina.streaming import items as stream_items
from vitrina.streaming import windows

from tests.test_lifecycle import ITEM_DDL, item

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _items(spark, rows):
    return spark.createDataFrame(rows, ITEM_DDL)


def _stream_rows():
    # made-up sightings: a hot URL, late rows, a rejected row, repeats
    rows = []
    seq = 0
    for day in range(6):
        for h in (1, 5, 9):
            seq += 1
            rows.append(item(seq, "https://a.example/ad/hot", T0 + timedelta(days=day, hours=h), "10000"))
        seq += 1
        rows.append(item(seq, f"https://a.example/ad/{day % 3}", T0 + timedelta(days=day, hours=2), "12000"))
    seq += 1
    rows.append(item(seq, "https://a.example/ad/1", T0 + timedelta(hours=3), "12000"))  # late
    seq += 1
    bad = list(item(seq, "ftp://x", T0, "1"))
    rows.append(tuple(bad))
    return rows


def test_bronze_stream_survives_restart(spark, tmp_path):
    rows = _stream_rows()
    src = str(tmp_path / "in")
    first, second = rows[: len(rows) // 2], rows[len(rows) // 2:]
    _items(spark, first).coalesce(1).write.mode("append").parquet(src)
    out, ck, quarantine = str(tmp_path / "out"), str(tmp_path / "ck"), str(tmp_path / "q")
    for q in stream_items.run_bronze_stream(spark, src, out, quarantine, ck):
        q.awaitTermination()
    def day_files():
        return {d.name: sorted(f.name for f in d.rglob("*")) for d in Path(out).iterdir() if d.name.startswith("scrape_date=")}
    before = day_files()
    _items(spark, second).coalesce(1).write.mode("append").parquet(src)
    for q in stream_items.run_bronze_stream(spark, src, out, quarantine, ck):
        q.awaitTermination()
    got = sorted(map(tuple, stream_items.bronze_stream_table(spark, out).collect()))
    # days the second batch does not touch keep their files
    second_days = {f"scrape_date={r[5].date()}" for r in second}
    after = day_files()
    untouched = set(before) - second_days
    assert untouched and all(after[d] == before[d] for d in untouched)
    # no query keeps a state store, so nothing grows with the adverts seen
    assert not list(Path(ck).glob("*/state/*"))
    batch = stream_items.bronze_day_state(_items(spark, rows).filter(F.col("source_url").startswith("http")))
    assert got == sorted(map(tuple, batch.collect()))
    assert spark.read.parquet(quarantine).count() == 1


def test_a_very_common_fingerprint_is_spread_over_tasks(spark):
    # made-up rows: 20,000 adverts share one fingerprint, and ten pairs have their own
    pairs = spark.range(20_000).select(F.format_string("u%05d", "id").alias("source_url"), F.lit("common").alias("fp")).unionByName(
        spark.range(20).select(F.format_string("v%05d", "id").alias("source_url"), F.floor(F.col("id") / 2).cast("string").alias("fp")))
    labels = identity.connected_labels(pairs)
    sizes = sorted(r["count"] for r in labels.groupBy("label").count().collect())
    assert sizes == [2] * 10 + [20_000]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        joined = identity.join_single(pairs, pairs.groupBy("fp").agg(F.min("source_url").alias("least")), "fp")
        tasks = joined.filter("fp = 'common'").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(tasks) > 1 and sum(r["count"] for r in tasks) == 20_000


def test_identity_clusters_match_union_find(spark):
    def row(i, url, site, fp):
        return (i, site, url, '{"dedup_hash": %s}' % (f'"{fp}"' if fp else "null"))
    rows = [row(1, "a", "s1", "h1"), row(2, "b", "s2", "h1"), row(3, "b", "s2", "h2"), row(4, "c", "s1", "h2"),
            row(5, "d", "s3", "h3"), row(6, "e", "s1", None), row(7, "f", "s2", "h4"), row(8, "g", "s3", "h4"),
            row(9, "c", "s1", "h5"), row(10, "h", "s2", "h5")]
    bronze = spark.createDataFrame(rows, "id bigint, source_site string, source_url string, raw_data string")
    got = {r.source_url: (r.cluster_id, r.cluster_size, r.sites)
           for r in identity.vehicle_identity_clusters(bronze).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    by_fp = {}
    for _, url, site, payload in [(r[0], r[2], r[1], r[3]) for r in rows]:
        if "null" in payload:
            continue
        fp = payload.split('"')[3]
        find(url)
        if fp in by_fp:
            a, b = find(by_fp[fp]), find(url)
            parent[max(a, b)] = min(a, b)
        else:
            by_fp[fp] = url
    comps = {}
    for url in parent:
        comps.setdefault(find(url), set()).add(url)
    site_of = {r[2]: r[1] for r in rows}
    want = {}
    for members in comps.values():
        for u in members:
            want[u] = (min(members), len(members), len({site_of[m] for m in members}))
    assert got == want


def test_arrival_watermark_matches_brute_force(spark):
    # made-up arrivals with a row more than 48 hours behind the newest earlier row
    times = [0, 10, 70, 5, 60, 130, 20, 81, 200, 151]
    rows = [item(i + 1, f"https://a.example/{i}", T0 + timedelta(hours=h), "9000") for i, h in enumerate(times)]
    df = _items(spark, rows).select("ingest_seq", "source_site", "scraped_at", "price_raw")
    got = {r.ingest_seq: r.is_late for r in windows.flag_late(df, 48, range_rows=3).collect()}
    want, newest = {}, None
    for i, h in enumerate(times):
        want[i + 1] = newest is not None and h < newest - 48
        newest = h if newest is None else max(newest, h)
    assert got == want


def test_price_window_stream_matches_batch_without_late_rows(spark, tmp_path):
    # made-up sightings in arrival order, none late
    rows = [item(i + 1, f"https://a.example/{i % 4}", T0 + timedelta(hours=5 * i), str(9000 + 10 * i))
            for i in range(40)]
    src = str(tmp_path / "in")
    _items(spark, rows).coalesce(1).write.parquet(src)
    stream = spark.readStream.schema(spark.read.parquet(src).schema).parquet(src)
    out = str(tmp_path / "out")
    q = (windows.price_windows_stream(stream).writeStream.outputMode("append").format("parquet")
         .option("path", out).option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = {(r.window_start, r.source_site): (r.sightings, r.priced) for r in spark.read.parquet(out).collect()}
    on_time, late = windows.daily_price_windows(_items(spark, rows))
    want = {(r.window_start, r.source_site): (r.sightings, r.priced) for r in on_time.collect()}
    assert late.count() == 0
    # windows still open under the watermark at the end of the input are not emitted yet
    assert got and all(want[k] == v for k, v in got.items())


def test_identity_clusters_match_sql_on_random_graphs(spark):
    # made-up sightings: a long chain of shared fingerprints, random extra links,
    # URLs with no fingerprint and repeated sightings
    import random

    import duckdb

    from vitrina import checksql

    rnd = random.Random(7)
    rows, n = [], 0

    def add(url, site, fp):
        nonlocal n
        n += 1
        rows.append((n, site, url, '{"dedup_hash": %s}' % (f'"{fp}"' if fp is not None else "null")))

    for i in range(40):
        add(f"https://a.example/chain/{i:02d}", f"s{i % 3}", f"c{i}")
        add(f"https://a.example/chain/{i:02d}", f"s{i % 3}", f"c{i + 1}")
    for i in range(60):
        add(f"https://b.example/{rnd.randrange(30)}", f"s{rnd.randrange(4)}", f"r{rnd.randrange(25)}")
    add("https://b.example/none", "s1", None)
    add("https://b.example/empty", "s2", "")
    bronze = spark.createDataFrame(rows, "id bigint, source_site string, source_url string, raw_data string")
    got = sorted(tuple(r) for r in identity.vehicle_identity_clusters(bronze).collect())
    con = duckdb.connect()
    con.execute("CREATE TABLE bronze_listings (id BIGINT, source_site VARCHAR, source_url VARCHAR, raw_data VARCHAR)")
    con.executemany("INSERT INTO bronze_listings VALUES (?, ?, ?, ?)", rows)
    want = sorted(tuple(r) for r in con.sql(checksql.statement("vehicle_identity_clusters")).fetchall())
    assert got == want
    assert max(r[2] for r in got) >= 40


def test_listing_state_stream_survives_restart(spark, tmp_path):
    rows = _stream_rows()
    src = str(tmp_path / "in")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for part in (rows[: len(rows) // 3], rows[len(rows) // 3:]):
        _items(spark, part).coalesce(1).write.mode("append").parquet(src)
        stream_items.run_listing_state_stream(spark, src, out, ck).awaitTermination()
    got = sorted(map(tuple, stream_items.listing_stream_table(spark, out).collect()))
    want = stream_items.listing_state(_items(spark, rows).filter(F.col("source_url").startswith("http")))
    assert got == sorted(map(tuple, want.collect()))
    # each run appended only its own changed keys
    epochs = spark.read.parquet(out).groupBy("epoch").count().collect()
    assert len(epochs) == 2 and sum(r["count"] for r in epochs) < 2 * len(want.collect())


def test_listing_state_compaction_keeps_the_state(spark, tmp_path):
    rows = _stream_rows()
    src = str(tmp_path / "in")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    thirds = [rows[: len(rows) // 3], rows[len(rows) // 3: 2 * len(rows) // 3], rows[2 * len(rows) // 3:]]
    for i, part in enumerate(thirds):
        _items(spark, part).coalesce(1).write.mode("append").parquet(src)
        stream_items.run_listing_state_stream(spark, src, out, ck).awaitTermination()
        if i == 1:
            assert stream_items.compact_state(spark, out, stream_items.merge_listing_parts).endswith("upto=000000000001")
    got = sorted(map(tuple, stream_items.listing_stream_table(spark, out).collect()))
    want = stream_items.listing_state(_items(spark, rows).filter(F.col("source_url").startswith("http")))
    assert got == sorted(map(tuple, want.collect()))
