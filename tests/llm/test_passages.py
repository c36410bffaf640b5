"""Repeated passages against a comparison of every 50-byte string."""

import random

import numpy as np

from vitrina.llm import passages


def expected_rows(docs):
    found = []
    for doc_id, text, *_ in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        earlier = {e[i : i + 50] for d, t, *_ in docs if doc_id is not None and d is not None and d < doc_id
                   for e in [(t or "").encode()] for i in range(len(e) - 49)}
        for i in range(len(data) - 49):
            if data[i : i + 50] in earlier:
                gone[i : i + 50] = b"\1" * 50
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        found.append((doc_id, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(found, key=str)


def made_up_docs():
    rng = random.Random(9)
    letters = "abcdeé "
    text = lambda n: "".join(rng.choice(letters) for _ in range(n))
    shared = [text(rng.randint(40, 160)) for _ in range(12)]
    docs = []
    for i in range(70):
        parts = [rng.choice([text(rng.randint(0, 90)), rng.choice(shared), rng.choice(shared)[rng.randint(0, 9):]]) for _ in range(rng.randint(1, 6))]
        docs.append((i * 3 % 71, "".join(parts)))
    docs += [(80, docs[4][1]), (81, docs[4][1][:-1] + "!"), (82, "ab" * 200), (83, "b" + "ab" * 90), (84, "a" * 300), (85, "a" * 49), (86, "a" * 50)]
    docs += [(87, None), (88, ""), (None, docs[0][1]), (89, shared[0]), (89, shared[1] + "x"), (89, shared[0])]
    return [(*d, "n", 1) for d in docs]


def test_removal_matches_every_string(spark):
    docs = made_up_docs()
    frame = spark.createDataFrame(docs, "doc_id long, text string, check string, places int")
    found = passages.keep_first_passages(frame).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found), key=str) == expected_rows(docs)
    assert passages.keep_first_passages(frame.limit(0)).count() == 0


def test_removal_is_the_same_where_anchors_are_crowded(spark, monkeypatch):
    docs = made_up_docs()
    frame = spark.createDataFrame(docs, "doc_id long, text string, check string, places int")
    every = {h for _, text, *_ in docs for h in passages.anchors((text or "").encode())[1].tolist()}
    monkeypatch.setattr(passages, "crowded_anchors", lambda *_: {h for h in every if h % 3})
    found = passages.keep_first_passages(frame).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found), key=str) == expected_rows(docs)


def test_long_texts_are_dealt_over_more_groups(spark):
    texts = spark.range(200).selectExpr("cast(repeat('long text ', 1000000) as binary) as text")
    assert passages.group_count(texts) == 154
    assert passages.group_count(texts.limit(0)) == 64


def test_a_phrase_in_ever_new_surroundings_is_crowded(spark):
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    phrase = "Share this advert with all of your friends!"
    same = text(300)
    docs = [(text(80) + phrase + text(80),) for _ in range(200)] + [(same + text(60),) for _ in range(200)]
    frame = spark.createDataFrame(docs, "text string").selectExpr("cast(text as binary) as text")
    found = passages.crowded_anchors(frame, 150, sample=1)
    inside = set(passages._hashes(np.frombuffer(phrase.encode(), np.uint8)).tolist())
    assert found & inside
    assert not found & set(passages.anchors(same[:250].encode())[1].tolist())


def test_every_passage_holds_an_anchor_in_long_texts():
    rng = np.random.default_rng(2)
    for text in (rng.integers(97, 101, 150_000, np.uint8).tobytes(), b"x" * 70_000, rng.integers(0, 255, 51, np.uint8).tobytes()):
        places, hashes = passages.anchors(text)
        gaps = np.diff(np.concatenate(([-1], places, [len(text) - passages.ANCHOR + 1])))
        assert gaps.max() <= passages.PASSAGE - passages.ANCHOR + 1
        assert len(set(zip((text[p : p + passages.ANCHOR] for p in places.tolist()), hashes.tolist()))) == len(set(hashes.tolist()))
