"""Marginals against all taggings, held-out accuracy, places of offending words and odd inputs."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.llm import toxicity


@pytest.mark.parametrize("n", [1, 2, 6, 10])
def test_marginals_equal_sums_over_all_taggings(n):
    rng = np.random.default_rng(n)
    evidence, first, stay = rng.normal(size=n) * 3, rng.random(n) < 0.3, 1.5
    first[0] = True
    total, alone, pair = 0.0, np.zeros(n), np.zeros(n)
    for tags in itertools.product((0, 1), repeat=n):
        ties = np.array([0] + [a * b for a, b in zip(tags, tags[1:])]) * ~first
        weight = np.exp(np.dot(tags, evidence) + stay * ties.sum())
        total, alone, pair = total + weight, alone + weight * np.array(tags), pair + weight * ties
    found = toxicity.marginals(evidence, first, stay)
    assert np.allclose(found[0], alone / total) and np.allclose(found[1], pair / total)


def test_texts_do_not_touch_each_other():
    rng = np.random.default_rng(0)
    parts = [rng.normal(size=n) * 4 for n in (700, 1, 40, 3000)]
    first = np.concatenate([np.arange(len(p)) == 0 for p in parts])
    together = toxicity.marginals(np.concatenate(parts), first, 2.0)[0]
    alone = [toxicity.marginals(p, np.arange(len(p)) == 0, 2.0)[0] for p in parts]
    assert np.allclose(together, np.concatenate(alone), atol=1e-12)


def test_held_out_accuracy(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    rows = toxicity.score(docs, toxicity.train(docs, labels)).join(labels, "doc_id").where(
        toxicity.held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("score", "predicted", "toxic").collect()
    toxic, clean = ([r for r in rows if r.toxic == y] for y in (1, 0))
    assert len(toxic) > 80 and len(clean) > 800
    assert sum(r.predicted for r in toxic) / len(toxic) >= 0.9
    assert sum(r.predicted for r in clean) / len(clean) <= 0.02
    assert all(0 <= r.score <= 1 for r in rows)


def made_up_model():
    """Learned from invented texts in which two words offend."""
    rng = np.random.default_rng(1)
    words = [f"word{i}" for i in range(50)]
    texts = [" ".join(rng.choice(words, 30)) for _ in range(200)]
    return toxicity.fit([t + (" Rotten bleh" if i % 2 else "") for i, t in enumerate(texts)], np.arange(200) % 2.0)


def test_places_and_odd_rows(spark):
    model = made_up_model()
    long = "word1 " * 400_000 + "bleh"
    rows = [(1, "Ä word3, ROTTEN bleh! word4 rotten", "x"), (2, None, "x"), (2, "", "x"), (3, "\n!", "x"), (4, long, "x"),
            (None, "word1 word2", "x"), (None, "word1 word2", "x")]
    found = toxicity.score(spark.createDataFrame(rows, "doc_id long, text string, score string"), model)
    spans = {r.text: [r.text[s.start:s.end] for s in r.spans] for r in found.collect() if r.text}
    assert spans == {rows[0][1]: ["ROTTEN bleh", "rotten"], "\n!": [], long: ["bleh"], "word1 word2": []}
    assert [r.predicted for r in found.orderBy(F.length("text").desc()).collect()][:2] == [1, 1]
    assert sum(r.predicted for r in found.collect()) == 2
    assert toxicity.score(found.limit(0), model).count() == 0


def test_labels_of_one_kind_give_a_constant(spark):
    docs = spark.createDataFrame([(1, "a b"), (3, None)], "doc_id long, text string")
    nothing = toxicity.train(docs, spark.createDataFrame([(1, None)], "doc_id long, toxic int"))
    assert [r.score for r in toxicity.score(docs, nothing).collect()] == [0.5, 0.5]
    assert toxicity.tag_texts(["a"], toxicity.fit(["a", "b", "c"], np.zeros(3)))[0][0] == pytest.approx(0.2)
    assert np.isfinite(toxicity.tag_texts(["a"], toxicity.fit(["", "!"], np.array([0.0, 1.0])))[0]).all()
