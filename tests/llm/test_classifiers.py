"""Quality and toxicity scores: held-out accuracy and odd rows."""

import pytest
from pyspark.sql import functions as F

from vitrina.llm import quality, toxicity


def auc(rows):
    ranked = sorted(rows, key=lambda r: r[0])
    ones = [i for i, r in enumerate(ranked) if r[1] == 1]
    return (sum(ones) - len(ones) * (len(ones) - 1) / 2) / (len(ones) * (len(ranked) - len(ones)))


@pytest.fixture(scope="module")
def sf01(data_root):
    return str(data_root / "sf0.1")


@pytest.mark.parametrize("job,label,least", [(quality.quality_scores, "quality", 0.98), (toxicity.toxicity_scores, "toxic", 0.95)])
def test_held_out_documents_are_ranked_well(spark, sf01, job, label, least):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", F.col(label).alias("y"))
    scored = job(spark, sf01)
    found = scored.join(labels, "doc_id").filter("held_out").select("score", "y", "predicted").collect()
    assert auc([(r.score, r.y) for r in found]) >= least
    assert sum(r.predicted == r.y for r in found) >= 0.95 * len(found)


# Made-up texts for the test: odd rows beside ordinary ones.
ODD = [(1, None, "a", "b"), (2, "", "a", "b"), (None, "some words", "a", "b"), (3, "x" * 100_000, "a", "b"),
       (4, "word " * 50_000, "a", "b"), (5, "!!! ### ☃", "a", "b"), (5, "!!! ### ☃", "a", "b")]
SCHEMA = "doc_id long, text string, score string, row string"


@pytest.mark.parametrize("labels", [[], [(1, 1), (3, 1)], [(None, 1), (1, None), (1, 0), (3, 1), (4, 1), (5, 0)]])
def test_odd_rows_and_few_labels(spark, labels):
    docs = spark.createDataFrame(ODD, SCHEMA)
    known = spark.createDataFrame(labels, "doc_id long, y int").select("doc_id", F.col("y").alias("quality"), F.col("y").alias("toxic"))
    for found in (quality.score_quality(docs, quality.train_quality(docs, known)),
                  toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, known))):
        rows = found.select("row.*", found["score"].alias("found")).collect()
        assert len(rows) == len(ODD) and all(0 <= r.found <= 1 for r in rows)
    assert quality.keep_good(docs, known).columns == docs.columns


def test_insults_with_gaps_and_inserted_letters_stay_close():
    """The mild insults here are made up into sentences for the test."""
    import numpy as np

    clean = ["the weather is fine today", "we walked along the river", "her garden has roses", "bread and water for lunch"]
    rude = ["you idiot go home", "what an idiot today", "idiot of the river", "the idiot has roses"]
    texts = [toxicity.spans(t) for t in (clean + rude) * 12]
    model = toxicity.fit_toxicity(texts, np.tile([0] * 4 + [1] * 4, 12), 0.5)
    plain, gaps, inserted, other = model.word_scores(["idiot", "i-d-i-o-t", "idxiot", "window"])
    assert plain == gaps and inserted > other + 0.3 * (plain - other)
    assert "idiot" in toxicity.spans("an i d i o t here")
