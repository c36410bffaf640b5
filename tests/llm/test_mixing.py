"""Source mixing: targets by repeated resharing, and words taken near them."""

from collections import defaultdict

from vitrina.llm import mixing

# Made-up sizes: a dominant source, small ones that hit the limit, null and empty texts.
SIZES = {"a": 40, "b": 2000, "c": 10, "d": 300, None: 25, "é": 60, "z": 0}


def reshared(sizes, weights=(1, 2, 3), repeats=3):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in capped]
        left = total - sum(capped.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s: repeats * sizes[s] for s in free if share[s] > repeats * sizes[s]}
        if not over:
            return share | capped
        capped |= over


def test_targets_match_repeated_resharing(spark):
    frame = spark.createDataFrame(list(SIZES.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(frame).collect()}
    expected = reshared(SIZES)
    assert found.keys() == expected.keys()
    assert all(abs(found[s] - expected[s]) < 1e-6 for s in expected)


def rows():
    made = []
    for source, n in SIZES.items():
        made += [(f"{source}{i}", " ".join(["w"] * (1 + i * i % 37)), source, "extra") for i in range(n)]
    return [(i, *r) for i, r in enumerate(made)] + [(9001, "s", None, "z", "e"), (9002, "s", " \n", "z", "e"), (None, "s", "x y", "a", "e")]


SCHEMA = "doc_id long, size string, text string, source string, copies string"


def test_words_taken_come_near_each_target_and_repeat(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    plan = mixing.mix_plan(docs)
    found = plan.select("row.source", "row.doc_id", "size", "source_size", "target", "copies").collect()
    assert len(found) == len(rows())
    taken, target = defaultdict(int), {}
    for r in found:
        assert 0 <= r.copies <= 3
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 74 for s in target)
    again = mixing.mix_plan(docs.repartition(5)).select("row.doc_id", "copies").collect()
    assert sorted(map(str, again)) == sorted(str(r) for r in plan.select("row.doc_id", "copies").collect())
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in found)


def test_empty_table_gives_empty_mix(spark):
    assert mixing.mix_documents(spark.createDataFrame([], SCHEMA)).count() == 0
