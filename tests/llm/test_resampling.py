"""Importance resampling and its radix sort against versions in plain Python."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from vitrina.llm import radix, resampling

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, row string, rank string, w string"


def odd_rows():
    """Made-up texts: two vocabularies, nulls, short, very long and repeated ones."""
    rng = random.Random(5)
    near, far = [f"near{i}é" for i in range(40)], [f"Far{i}" for i in range(40)]
    texts = [" ".join(rng.choice(near if i % 3 == 0 else far) for _ in range(rng.randint(5, 60))) for i in range(300)]
    texts += [None, "", "!!", "A-b_c " * 10, " ".join(rng.choice(far) for _ in range(250_000))]
    rows = [(i - 40, t, "x", None, "y") for i, t in enumerate(texts)]
    return rows + [rows[7], rows[7], (None, texts[0] + texts[3], "x", None, "y")]


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(rows, target):
    bucket = lambda w: crc32(w.encode()) % 10_000
    s, t = (Counter(bucket(w) for text in texts for w in words(text)) for texts in ([r[1] for r in rows], target))
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + 10_000) / ((s[b] + 1) * (total_t + 10_000))))
    out = []
    for doc_id, text, *_ in rows:
        found = words(text)
        weight = sum(gain(bucket(w)) for w in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(able[: len(able) * 10 // 100]):
        row[4] = rank + 1
    return out


@pytest.fixture(scope="module")
def frames(spark):
    target = [" ".join(f"near{i}é" for i in range(k, 40)) for k in range(20)] + [None]
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(5), spark.createDataFrame([(t,) for t in target], "text string"), target


def test_ranks_match_plain_python(frames):
    docs, target, texts = frames
    found = [list(r) for r in resampling.rank_documents(docs, target).collect()]
    assert sorted(map(str, found)) == sorted(map(str, expected(odd_rows(), texts)))


def test_drawn_documents_keep_their_columns_and_resemble_the_target(frames):
    docs, target, _ = frames
    drawn = resampling.draw_documents(docs, target, percent=20)
    assert drawn.columns == docs.columns
    near = [r.text.startswith("near") for r in drawn.collect()]
    assert len(near) >= 40 and sum(near) > 0.8 * len(near)


def test_longer_features_cross_the_pieces_of_a_text(monkeypatch):
    text = b"One two, three-four five " * 3
    whole = [w.encode() for w in words(text.decode())]
    pairs = [b" ".join(whole[i:i + n]) for n in (1, 2, 3) for i in range(len(whole) - n + 1)]
    monkeypatch.setattr(resampling, "_PIECE", 9)
    pieces = list(resampling.text_features(text, 3))
    assert len(pieces) > 3 and sum(n for n, _ in pieces) == len(whole)
    assert Counter(f for _, features in pieces for f in features) == Counter(pairs)


@pytest.mark.parametrize("values", [
    [0, 1, -1, 2**63 - 1, -(2**63), 255, 256, 65_536, 7, 7, 7], [5] * 9, [3], list(range(5000)) * 2,
])
def test_radix_ranks_order_signed_keys(spark, monkeypatch, values):
    monkeypatch.setattr(radix, "BLOCK_BITS", 6)
    rng = random.Random(1)
    rows = [(v, rng.randint(-3, 3)) for v in values]
    frame = spark.createDataFrame(rows, "a long, b long").repartition(4)
    found = sorted(radix.radix_ranks(frame, ["b", "a"]).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in found] == list(range(1, len(rows) + 1))
    assert [(r.b, r.a) for r in found] == sorted((b, a) for a, b in rows)


def test_empty_tables(spark, frames):
    docs, target, _ = frames
    assert resampling.rank_documents(docs.limit(0), target).count() == 0
    assert resampling.rank_documents(docs, target.limit(0)).count() == docs.count()
