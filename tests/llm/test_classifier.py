"""Held-out accuracy and odd inputs of the quality classifier."""

import numpy as np
from pyspark.sql import functions as F

from sensorlake.llm.classifier import fit_trees, held_out, score, text_statistics, train


def test_tree_arrays_learn_an_interaction():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(4000, 5))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.3)).astype(float)
    model = fit_trees(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    assert np.allclose(fit_trees(x[:9], np.ones(9)).score(x[:2]), 10 / 11)


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    rows = score(docs, train(docs, labels)).join(labels, "doc_id").where(
        held_out(F.col("doc_id")) & F.col("quality").isNotNull()).collect()
    assert len(rows) > 40
    assert sum(r.predicted == r.quality for r in rows) / len(rows) >= 0.9
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (2, "", "b"), (3, "x\x00é " * 50000, "c")],
                                 "doc_id long, text string, score string")
    nothing = train(docs, spark.createDataFrame([(1, None)], "doc_id long, quality int"))
    rows = sorted(score(docs, nothing).collect())
    assert [r.score for r in rows] == [0.5] * 4
    assert score(docs.limit(0), nothing).count() == 0
    assert np.isfinite(text_statistics([None, "", " ", "\n", "a"])).all()
