"""Links and groups of vectors equal a comparison of all pairs."""

import numpy as np

from sensorlake.llm import embeddings


def test_equal_to_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(150, 32))
    x = np.r_[x, x[:40] + rng.normal(size=(40, 32)) * 0.15, x[:40] + rng.normal(size=(40, 32)) * 0.3, x[5:9], x[:5] * 3,
              np.repeat(x[:1], 60, axis=0) + rng.normal(size=(60, 32)) * 0.1].astype(np.float32)
    rng.shuffle(x)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    found = unit @ unit.T >= 0.95
    label = np.arange(len(x))
    for _ in range(len(x)):
        label = np.where(found, label, len(x)).min(axis=1)
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31]
    rows = [(i, v.tolist(), "a") for i, v in enumerate(x)] + [(1000 + i, v, "b") for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cell string")
    monkeypatch.setattr(embeddings, "CELL", 60)
    monkeypatch.setattr(embeddings, "BLOCK", 50)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_vectors(vectors, slack=0.3).collect()}
    assert len(got) == len(rows)
    want = {i: (int(found[i].sum()) - 1, int(label[i]), bool(label[i] == i)) for i in range(len(x))}
    assert {i: got[i] for i in want} == want
    assert all(got[1000 + i] == (0, 1000 + i, True) for i in range(len(odd)))
    assert embeddings.near_vectors(vectors.limit(0)).count() == 0


def test_vectors_of_several_lengths(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.01]), (3, [1.0, 0.0, 0.0]), (4, [3.0, 0.0, 0.0]), (5, [1.0]), (6, [0.0, 1.0]),
            (None, [1.0, 0.0])]
    got = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert [(r.n_links, r.component_id, r.kept) for r in got if r.vec_id is None] == [(0, None, True)]
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got if r.vec_id) == [
        (1, 1, 1), (2, 1, 1), (3, 1, 3), (4, 1, 3), (5, 0, 5), (6, 0, 6)]


def test_recall_at_the_default_slack(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL", 100)
    rng = np.random.default_rng(4)
    for width in (8, 64):
        x = rng.normal(size=(1000, width))
        x = np.r_[x, np.repeat(x[:500], 4, axis=0) + rng.normal(size=(2000, width)) * 0.18]
        unit = x / np.linalg.norm(x, axis=1, keepdims=True)
        links = int((unit @ unit.T >= 0.95).sum()) - len(x)
        got = embeddings.near_vectors(spark.createDataFrame(
            [(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"))
        assert 0.99 * links <= got.agg({"n_links": "sum"}).first()[0] <= links
