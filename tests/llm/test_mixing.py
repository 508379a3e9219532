"""Targets, rates and rounded copies of a mix."""

import math

import pytest
from pyspark.sql import functions as F

from sensorlake.llm.mixing import balanced_tilts, mix
from sensorlake.llm.text import word_count


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Reshare what exceeds a source's limit until no target is above it."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), share * sum(sizes.values())
    while left > 1e-9:
        room = [s for s in names if target[s] < most * sizes[s] - 1e-9]
        total = sum(weight[s] for s in room)
        for s in room:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in names)
        target = {s: min(target[s], most * sizes[s]) for s in names}
    return target


def rows_of(spec):
    return [(i, " ".join("w" * n), s) for i, (s, n) in enumerate(spec)]


def test_targets_and_copies(spark):
    spec = [("b", 5 + i % 7) for i in range(400)] + [("a", 3 + i % 5) for i in range(60)]
    spec += [(None, 4)] * 90 + [("é", 2)] * 30 + [("empty", 0)] * 3 + [("A", 900)] + [("A", 1)] * 50
    docs = spark.createDataFrame(rows_of(spec), "doc_id long, text string, source string")
    rows = mix(docs).collect()
    assert len(rows) == len(spec)
    assert sorted(rows) == sorted(mix(docs.repartition(5)).collect())
    sizes, taken, target = {}, {}, {}
    for r in rows:
        s, n = spec[r.doc_id]
        assert r.size == n and 0 <= r.copies <= 2
        sizes[s] = sizes.get(s, 0) + n
        taken[s] = taken.get(s, 0) + n * r.copies
        target[s] = r.target
    want = plain_targets(sizes)
    for s in sizes:
        assert target[s] == pytest.approx(want[s])
        longest = max(n for t, n in spec if t == s)
        assert abs(taken[s] - want[s]) <= longest / 2 + 1e-6


def test_rates_are_tilted_by_size(spark):
    spec = [("a", 1 + i % 40) for i in range(3000)] + [("b", 1 + i % 40) for i in range(3000)]
    docs = spark.createDataFrame(rows_of(spec), "doc_id long, text string, source string")
    sizes = docs.select("doc_id", F.concat(F.lit("0"), "source").alias("key"), word_count(F.col("text")).alias("size"))
    total = sum(n for s, n in spec if s == "a")
    wanted = {"0a": 1.4, "0b": 0.5}
    targets = spark.createDataFrame([(k, total, w * total) for k, w in wanted.items()],
                                    "key string, source_size long, target double")
    tilts = {r.key: r.tilt for r in balanced_tilts(sizes, targets).collect()}
    for key, share in wanted.items():  # the mix of least relative entropy: exponential in size, capped, on target
        words = sum(n * min(2.0, math.exp(tilts[key] * n)) for s, n in spec if "0" + s == key)
        assert words == pytest.approx(share * total, rel=1e-3)
    copies = {}
    for r in mix(docs, weights=(3, 1), share=1.0).collect():  # 1.5 times the words of a, half of those of b
        copies.setdefault((spec[r.doc_id][0], r["size"] > 20), []).append(r.copies)
    mean = {k: sum(v) / len(v) for k, v in copies.items()}
    assert mean["a", True] > mean["a", False] + 0.2 and mean["b", True] < mean["b", False] - 0.2


def test_odd_tables(spark):
    schema = "doc_id long, text string, source string, size int, target string"
    assert mix(spark.createDataFrame([], schema)).count() == 0
    same = [(1, "x y", None, 3, "t")] * 40 + [(None, None, "s", None, None)]
    rows = mix(spark.createDataFrame(same, schema)).collect()
    assert sum(r["size"] * r.copies for r in rows) == 120
