"""Every stage of the corpus pipeline, one after the other, on made-up documents."""

import random

import pytest

from vitrina.llm import bpe, exact_dedup, mixing, quality, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy_id long, row string, sha string"


def made_up(n=60):
    """Good prose and shouted junk, with copies, near copies, nulls and one very long text."""
    rng = random.Random(6)
    words = [f"w{chr(97 + i % 26)}{i}" for i in range(300)]
    texts, good = [], []
    for i in range(n):
        text = " ".join(rng.choice(words) for _ in range(120)) + "."
        texts.append(text if i % 2 else " ".join(["BUY NOW!!!"] * 40 + [text.upper()]))
        good.append(i % 2)
    texts += [texts[1].upper().lower(), texts[3] + " x", None, "", " ".join(rng.choice(words) for _ in range(50_000))]
    rows = [(i, t, "en", rng.choice(["a", "b", None]), 1, 9, "r", "s") for i, t in enumerate(texts)]
    return rows + [rows[5], (None, texts[7], "en", "a", 1, 9, "r", "s")], [(i, g, 0) for i, g in enumerate(good)]


@pytest.fixture(scope="module")
def tables(spark):
    rows, labels = made_up()
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_each_stage_keeps_clean_documents_and_all_columns(tables):
    docs, labels = tables
    good = quality.keep_good(docs, labels)
    kept = {r.doc_id for r in good.collect()}
    assert good.columns == docs.columns
    assert set(range(1, 60, 2)) <= kept and not kept & set(range(0, 60, 2))
    single = exact_dedup.drop_duplicates(good)
    texts = [(r.text or "").lower() for r in single.collect()]
    assert single.columns == docs.columns
    assert sorted(texts) == sorted({(r.text or "").lower() for r in good.collect()})
    apart = simhash.drop_near_duplicates(single)
    assert apart.columns == docs.columns and 0 < apart.count() <= single.count()
    mixed = mixing.mix_documents(apart)
    assert mixed.columns == docs.columns
    assert {r.doc_id for r in mixed.collect()} <= {r.doc_id for r in apart.collect()}


def test_encoding_keeps_every_row_and_decodes_to_its_text(tables, monkeypatch):
    docs, _ = tables
    coder = bpe.open_coder()
    monkeypatch.setattr(bpe, "_BATCH_IDS", 500)
    found = bpe.encode_checked(docs, coder).collect()
    texts = sorted((str(r.doc_id), (r.text or "").encode()) for r in docs.collect())
    assert sorted((str(r.doc_id), coder.decode(r.ids)) for r in found) == texts
    assert all(r.intact and r.n_tokens == len(r.ids) for r in found)


def test_empty_tables_pass_through_all_stages(spark, tables):
    docs, labels = (t.limit(0) for t in tables)
    left = mixing.mix_documents(simhash.drop_near_duplicates(exact_dedup.drop_duplicates(quality.keep_good(docs, labels))))
    assert left.columns == docs.columns and left.count() == 0
    assert bpe.encode_checked(docs, bpe.open_coder()).count() == 0
