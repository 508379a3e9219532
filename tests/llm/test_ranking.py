"""Ranked search against a plain scoring of every document, and odd rows."""

import math
import re

import numpy as np
from pyspark.sql import functions as F

from sensorlake.llm import ranking

TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_search(docs, queries, top):
    cut = [(i, TERM.findall((t or "").translate(LOWER))) for i, t in docs]
    n_docs, words = sum(bool(c) for _, c in cut), sum(len(c) for _, c in cut)
    out = []
    for item, text in queries:
        scores = []
        wanted = set(TERM.findall((text or "").translate(LOWER)))
        df = {t: sum(t in c for _, c in cut) for t in wanted}
        for doc, c in cut:
            score = 0
            for t in wanted & set(c):
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                m = 100 - 90 + 90 * len(c) * n_docs // words
                score += w * (10 ** 9 * c.count(t) // (1000 * c.count(t) + 8 * m))
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def test_ranks_equal_plain_scoring(spark, monkeypatch):
    monkeypatch.setattr(ranking, "WINDOW", 300)  # several windows in a task
    monkeypatch.setattr(ranking, "TEXT_BYTES", 2000)
    rng = np.random.default_rng(4)
    words = np.array([f"Wört{i}" if i % 3 else f"w{i}" for i in range(300)])
    draw = lambda n: " ".join(words[(rng.pareto(0.7, n) * 3).astype(int) % 300])
    docs = [(i, draw(int(rng.integers(1, 60)))) for i in range(500)]
    docs += [(1000 + i, docs[7][1]) for i in range(40)]  # ties
    docs += [(2000, draw(20_000)), (2001, None), (2002, ""), (2003, " -- !")]
    queries = [(i, draw(int(rng.integers(1, 30)))) for i in range(30)] + [(90, docs[7][1]), (91, "nowhere"), (92, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3).withColumn("score", F.lit("x"))
    found = ranking.search(table, spark.createDataFrame(queries, "item_id long, text string"), top=5)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain_search(docs, queries, 5)


def test_queries_in_several_blocks(spark, monkeypatch):
    docs = [(i, f"common term{i % 7} x{i}") for i in range(50)]
    queries = [(i, f"COMMON term{i} x{i}") for i in range(9)]
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(
        queries, "item_id long, text string")
    monkeypatch.setattr(ranking, "QUERY_BYTES", 60)
    assert sorted(map(tuple, ranking.search(*tables).collect())) == plain_search(docs, queries, 10)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a"), (2, "c"), (3, "c d"), (4, "e")],
                                 "doc_id long, text string")
    queries = spark.createDataFrame([(5, "a"), (5, "a"), (5, "B"), (None, "c")], "item_id long, text string")
    found = ranking.search(docs, queries).collect()
    assert sorted((r.item_id or 0, r["rank"], r.doc_id) for r in found) == [(0, 1, 2), (0, 2, 3), (5, 1, 1), (5, 2, 1)]
    assert ranking.search(docs.limit(0), queries).count() == 0
    assert ranking.search(docs, queries.limit(0)).count() == 0


def test_skipping_keeps_every_good_document():
    rng = np.random.default_rng(1)
    for _ in range(200):
        lists = []
        for _ in range(rng.integers(1, 8)):
            documents = np.flatnonzero(rng.random(200) < rng.random() ** 3)
            if len(documents):
                lists.append((documents, rng.integers(1, 100, len(documents))))
        total = np.zeros(200, np.int64)
        for documents, worth in lists:
            total[documents] += worth
        least = int(rng.integers(1, 300))
        found, score = ranking.best_in_window(lists, 200, least)
        assert (found == np.flatnonzero(total >= least)).all() and (score == total[found]).all()
