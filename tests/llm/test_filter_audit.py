"""The filter audit against running every order of the filters one by one."""

import random
import re
from collections import Counter
from itertools import permutations

from vitrina.llm import filter_audit

SCHEMA = "doc_id long, text string, source string, part string, key string, n string, failed string"


def odd_rows():
    """Made-up texts that fail every mix of filters, with copies, nulls and repeated rows."""
    rng, texts = random.Random(2), [None, "", " \t", "É" * 3, "a | b"]
    for _ in range(150):
        pool = [f"{rng.choice(['w', 'W', 'WWW'])}{i}" for i in range(rng.choice([20, 400]))]
        texts.append(" ".join(rng.choice(pool) for _ in range(rng.choice([5, 199, 200, 500]))) + rng.choice(["", " #1"]))
    texts += rng.sample(texts, 60) + ["same for all"] * 80
    rows = [(i, t, rng.choice(["s1", "s2", "", None]), "p", "k", "n", "f") for i, t in enumerate(texts)]
    return rows + [rows[9], (None, texts[8], "s1", "p", "k", "n", "f")]


LABELS = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 260, 2)] + [(7, None, None), (4, 0, 1), (None, 1, 1), (99_999, 1, 1)]


def failures(rows):
    first = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    for doc_id, text, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and first[text] < doc_id,
        }
        yield doc_id, source or "", {f for f, fails in checks.items() if fails}


def expected(rows, labels):
    good, toxic = ({doc_id for doc_id, *marks in labels if marks[i] == 1 and doc_id is not None} for i in (0, 1))
    failed, out, totals = list(failures(rows)), {}, Counter()
    for part in {p for _, p, _ in failed}:
        for order in permutations("ABCDE"):
            left = [(d, f) for d, p, f in failed if p == part]
            gone = []
            for step, name in enumerate(order):
                removed = [(d, f) for d, f in left if name in f]
                redundant = sum(name in f for _, f in gone)
                left, gone = [(d, f) for d, f in left if name not in f], gone + removed
                totals[part, name] += len(removed)
                out[part, "".join(order), step + 1] = [
                    len(left), len(removed), redundant, sum(p == part and f == {name} for _, p, f in failed),
                    sum(d in good for d, _ in removed), sum(d in toxic for d, _ in removed)]
    return {k: (*v, totals[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_audit_matches_running_every_order(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = filter_audit.audit_orders(filter_audit.document_failures(docs), labels).collect()
    counts = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    got = {(r.part, r.filter_order, r.step): tuple(r[c] for c in counts) for r in found}
    want = expected(odd_rows(), LABELS)
    assert len(found) == len(got) == 3 * 600
    assert got == want


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.document_failures(docs), labels).count() == 0
