"""URL verdicts against SQL and made-up redirects; neighbours against all products."""

import duckdb
import numpy as np

from vitrina.llm import neighbours, url_filter


def test_rules_match_sql_where_no_page_redirects(spark, sf001):
    pages = duckdb.read_parquet(f"{sf001}/pages.parquet")
    expected = duckdb.sql(url_filter.SQL_FILE.read_text()).fetchall()
    found = [tuple(r) for r in url_filter.page_verdicts(spark, sf001).collect()]
    assert pages and sorted(found, key=str) == sorted(expected, key=str)


def test_blocks_spread_over_redirects_but_not_past_an_allow_rule(spark):
    refresh = '<meta content="0; url=http://b.org/y" http-equiv="refresh">'
    rows = [
        (1, "http://a.org/x", '<LINK href="https://sub.ads.net/p?q=1" rel="canonical">'),
        (2, "HTTP://B.org/y#part", None),
        (3, "https://A.ORG/z", refresh.replace("b.org/y", "a.org/x")),
        (4, "http://c.org/fr/1", '<link rel=canonical href=//sub.ads.net/p?q=1>'),
        (5, "http://c.org/1", '<link rel="canonical" href="/2">'), (6, None, "x"), (7, "no scheme", ""), (8, "http://", None),
        (9, "http://net?x", None), (2, "HTTP://B.org/y#part", None), (10, "http://d.net/", refresh),
    ]
    pages = spark.createDataFrame([(*r, "v", "h") for r in rows], "page_id long, url string, html string, verdict string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_pages(pages).collect()}
    assert found == {
        1: ("a.org", "/x", None, "block"), 2: ("b.org", "/y", None, "block"), 3: ("a.org", "/z", None, "block"),
        4: ("c.org", "/fr/1", "org/fr/", "allow"), 5: ("c.org", "/1", None, "allow"), 6: ("", "", None, "allow"),
        7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("net", "", None, "allow"), 10: ("d.net", "/", "net/", "block"),
    }
    assert url_filter.judge_pages(pages.limit(0)).count() == 0


def test_blocks_spread_over_relative_and_encoded_links(spark):
    canonical = '<link rel="canonical" href="{}">'
    blocked = canonical.format("https://ads.net/p?a=1&amp;b=2")
    links = ["page2.html", "../up", "?id=3", "/root?x=1&amp;y=2", "//b.org/host", "http://[broken"]
    targets = ["http://a.org/d/e/page2.html", "http://a.org/d/up", "http://a.org/d/e/f?id=3", "http://a.org/root?x=1&y=2", "http://b.org/host"]
    hub = [(i, "http://a.org/d/e/f", canonical.format(link)) for i, link in enumerate(links)]
    leaves = [(10 + i, url, None) for i, url in enumerate(targets)]
    pages = spark.createDataFrame([*hub, *leaves, (20, "http://a.org/root?x=1&y=2", blocked), (21, "http://a.org/d/page2.html", None)],
                                  "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in url_filter.judge_pages(pages).collect()}
    assert found == dict.fromkeys([*range(6), *range(10, 15), 20], "block") | {21: "allow"}


def brute_force(rows, k):
    best = {}
    for q, v in rows:
        if q % 20 == 0:
            scores = sorted((-float(np.dot(v, w)), i) for i, w in rows if i != q)
            best[q] = [(i, -s) for s, i in scores[:k]]
    return best


def test_neighbours_of_stored_vectors_reach_the_recall(spark, sf001):
    rows = [(r.vec_id, np.array(r.embedding, float)) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    expected = brute_force(rows, 20)
    found = {}
    for r in neighbours.embedding_neighbours(spark, sf001).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = [len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) / 20 for q in expected]
    assert np.mean(hits) >= 0.95 and all(len(found[q]) == 20 for q in expected)
    vectors = dict(rows)
    assert all(abs(s - vectors[q] @ vectors[i]) < 1e-12 for q in found for i, s in found[q])


def test_odd_vectors_take_no_part_and_ties_go_to_the_smaller_id(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [float("nan"), 1.0]), (6, [None, 1.0]),
            (7, []), (8, [1.0]), (None, [1.0, 1.0]), (20, [0.0, 5.0]), (9, [float("inf"), 0.0])]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int")
    found = neighbours.nearest(frame, frame.filter("vec_id % 20 = 0")).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in found] == [
        (0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 20, 0.0), (20, 1, 0, 0.0), (20, 2, 1, 0.0), (20, 3, 2, 0.0)]
    assert neighbours.nearest(frame.limit(0), frame.limit(0)).count() == 0
