"""Exact and near duplicates against brute-force versions on small rows."""

import hashlib
import random

import duckdb
import pytest
import xxhash

from vitrina.llm import exact_dedup, simhash
from vitrina.llm.components import connected_components

SCHEMA = "doc_id long, text string, kept string, row string, sha string"


def odd_rows():
    """Made-up texts with copies, case variants, nulls, ties and one very long text."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(60)]
    base = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    texts = base + [b.upper() for b in base[:20]] + base[5:25] + [None, "", " \t\n", "É", "é", "a b", "a\tb"]
    texts += [b + " tail" for b in base[:20]] + [" ".join(rng.choice(words) for _ in range(70_000))]
    rows = [(i, t, "x", None, "y") for i, t in enumerate(texts)]
    return rows + [(None, base[0], "x", "r", "y"), (None, "only here", "x", "r", "y"), rows[3], rows[3]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


def lowered(text):
    return (text or "").encode().lower()


def test_exact_duplicates_match_a_grouping_in_memory(docs):
    groups = {}
    for doc_id, text, *_ in odd_rows():
        groups.setdefault(lowered(text), []).append(doc_id)
    expected = sorted(
        (str(i), str(max((x for x in groups[lowered(t)] if x is not None), default=None)), len(groups[lowered(t)]),
         hashlib.sha256(lowered(t)).hexdigest())
        for i, t, *_ in odd_rows()
    )
    found = exact_dedup.find_duplicates(docs).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == expected
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_dropping_duplicates_leaves_one_row_per_text(docs):
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(lowered(r.text) for r in left.collect()) == sorted({lowered(r[1]) for r in odd_rows()})


def test_small_capacity_splits_buckets_but_keeps_every_key(docs, spark):
    index = exact_dedup.duplicate_index(docs, capacity=4)
    assert index.count() == len({lowered(r[1]) for r in odd_rows()})
    sizes = {r["bucket"]: r["count"] for r in index.groupBy("bucket").count().collect()}
    assert len(sizes) > 8 and max(sizes.values()) <= 4
    depth = {b.split(":")[0] for b in sizes}
    assert len(depth) > 1


def test_text_with_most_rows_is_shared_among_owners_and_merged_again(spark):
    rows = [(i, "Same text" if i % 3 else f"text {i}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    keys = docs.selectExpr("xxhash64(lower(text)) AS key")
    assert max(r.owners for r in exact_dedup.bucket_directory(keys, 8).collect()) >= 200 / 8
    found = {r.keep_id: r.group_size for r in exact_dedup.duplicate_index(docs, capacity=8).collect()}
    assert found == {299: 200} | {i: 1 for i in range(0, 300, 3)}


def test_exact_duplicates_match_sql(spark, sf001):
    documents = duckdb.read_parquet(f"{sf001}/documents.parquet")
    sql = (exact_dedup.SQL_FILE).read_text()
    expected = duckdb.sql(sql).fetchall()
    found = [tuple(r) for r in exact_dedup.exact_duplicates(spark, sf001).collect()]
    assert documents and sorted(found) == sorted(expected)


def plain_fingerprint(text, shingle):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_counts_every_shingle():
    for _, text, *_ in odd_rows():
        assert simhash.fingerprint((text or "").encode(), 4) == plain_fingerprint(text, 4)


def test_any_four_positions_hold_a_triple():
    from itertools import combinations

    triples = [set(t) for t in simhash.position_triples()]
    assert len(triples) == 20
    assert all(any(t <= set(four) for t in triples) for four in combinations(range(8), 4))


def components(nodes, linked):
    label = {n: n for n in nodes}
    moved = True
    while moved:
        moved = False
        for a in nodes:
            for b in nodes:
                if label[a] > label[b] and linked(a, b):
                    label[a], moved = label[b], True
    return label


def test_near_duplicate_groups_match_all_pairs(docs):
    prints = {plain_fingerprint(t, 4) for _, t, *_ in odd_rows()}
    root = components(sorted(prints), lambda a, b: (a ^ b).bit_count() <= 4)
    smallest = {}
    for doc_id, text, *_ in odd_rows():
        if doc_id is not None:
            group = root[plain_fingerprint(text, 4)]
            smallest[group] = min(smallest.get(group, doc_id), doc_id)
    expected = sorted(str((i, smallest.get(root[plain_fingerprint(t, 4)]))) for i, t, *_ in odd_rows())
    found = simhash.near_duplicate_groups(docs).collect()
    assert sorted(str((r.doc_id, r.component_id)) for r in found) == expected


def test_links_connect_fingerprints_up_to_four_bits_apart(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(40)]
    prints = set(centres)
    for c in centres[:25]:
        for _ in range(12):
            for b in rng.sample(range(64), rng.randint(1, 5)):
                c ^= 1 << b
            prints.add(c)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame([(s,) for s in signed], "fp long"))
    found = {r.node: r.root for r in connected_components(links).collect()}
    expected = components(sorted(signed), lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 4)
    assert {s: found.get(s, s) for s in signed} == expected


def test_dropping_near_duplicates_keeps_one_of_each_group(docs):
    left = simhash.drop_near_duplicates(docs)
    groups = {r.component_id for r in simhash.near_duplicate_groups(docs).collect() if r.doc_id is not None}
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} - {None} == groups


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.find_duplicates(none).count() == 0
    assert simhash.near_duplicate_groups(none).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(7, 1000 + i) for i in range(50)]
    edges = spark.createDataFrame([*path, *star, (5, 5), (None, 3), (101, 100)], "a long, b long")
    found = {r.node: r.root for r in connected_components(edges).collect()}
    assert found == {n: 100 for n in range(100, 161)} | {n: 7 for n in [7, *range(1000, 1050)]}
