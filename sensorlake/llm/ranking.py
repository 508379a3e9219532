"""Ranked lexical search: the documents that match the terms of each query best.

One pass over the documents notes how often each holds the terms that occur in
queries.  Tasks then search their own documents, window by window, and return
each query's best ones.  Within a window, the short lists of rare terms are added
up first.  The sums act as one more list beside the long ones of frequent terms:
a largest value is known for each, so documents that cannot reach the best scores
found so far are skipped, and only the others are looked up in the long lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.storage import materialize

#: Bytes of query texts searched for in one pass, and of document texts cut into terms at once.
QUERY_BYTES, TEXT_BYTES = 16 * 2 ** 20, 4 * 2 ** 20
#: Noted occurrences in a window of documents.
WINDOW = 500_000
#: A list is short if it holds at most this share of a window's documents.
SHORT = 1 / 16

#: Letters and digits of ASCII, A-Z in lower case, and all bytes beyond ASCII; the rest separates terms.
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """All terms of a text in UTF-8, in order; a null text has none."""
    return text.translate(_TERM_BYTES).split() if text else []


@dataclass(frozen=True)
class Queries:
    """A block of queries: their ids, and the numbers of each one's terms."""

    ids: pa.Array
    wanted: list[np.ndarray]
    vocabulary: dict[bytes, int]

    @classmethod
    def of_table(cls, rows: pa.Table) -> Queries:
        vocabulary: dict[bytes, int] = {}
        wanted = [np.array(sorted({vocabulary.setdefault(t, len(vocabulary)) for text in texts for t in terms(text)}),
                           np.int64) for texts in rows["texts"].to_pylist()]
        return cls(rows["item_id"].combine_chunks(), wanted, vocabulary)


def _occurrences(vocabulary: dict[bytes, int], text_bytes: int):
    """Task that notes length and query terms of every document."""
    def count(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        cut = [terms(t) for t in texts]
        size = np.array([len(c) for c in cut], np.int64)
        known = np.fromiter((vocabulary.get(t, -1) for c in cut for t in c), np.int64, size.sum())
        place = np.repeat(np.arange(len(texts)), size) * max(1, len(vocabulary)) + known
        found, times = np.unique(place[known >= 0], return_counts=True)
        row, term = np.divmod(found, max(1, len(vocabulary)))
        return size, np.bincount(row, minlength=len(texts)), term, times

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = np.nan_to_num(batch.column(2).to_numpy(zero_copy_only=False).astype(float))
            part = (length.cumsum() // text_bytes).astype(np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
            for a, b in zip(cuts, cuts[1:], strict=False):
                size, per_row, term, times = count(batch.column(1).slice(a, b - a).to_pylist())
                offsets = pa.array(np.r_[0, per_row.cumsum()], pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(v, pa.int32())) for v in (term, times)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(size), *lists],
                                                 names=["doc_id", "size", "terms", "times"])
    return run


def _holders(count: int):
    """Task that counts the documents holding each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(count, np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten().to_numpy(), minlength=count)
        term = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(held[term])], names=["term", "held"])
    return run


def best_in_window(lists: list[tuple[np.ndarray, np.ndarray]], width: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a window, and their scores, that may score ``least`` or more.

    Each list holds the documents with one term, ascending, and what the term
    adds to their scores.  No document that scores ``least`` or more is missing,
    and every score returned is complete.
    """
    lists = sorted(lists, key=lambda found: len(found[0]))
    short = sum(len(documents) <= width * SHORT for documents, _ in lists)
    sums = np.zeros(width, np.int64)
    for documents, worth in lists[:short]:
        sums[documents] += worth
    held = np.flatnonzero(sums)
    merged = [(held, sums[held]), *lists[short:]]
    merged = sorted(((int(worth.max()), documents, worth) for documents, worth in merged if len(documents)),
                    key=lambda found: found[0])
    # Documents that are only in the first lists, whose largest values together stay below, are out.
    reach = np.cumsum([0] + [most for most, _, _ in merged])
    skipped = int(np.searchsorted(reach[1:], max(1, least), side="left"))
    scores = np.zeros(width, np.int64)
    for _, documents, worth in merged[skipped:]:
        scores[documents] += worth
    open_ = np.flatnonzero(scores)
    for i in range(skipped - 1, -1, -1):
        open_ = open_[scores[open_] + reach[i + 1] >= least]
        _, documents, worth = merged[i]
        at = np.minimum(np.searchsorted(documents, open_), len(documents) - 1)
        scores[open_] += np.where(documents[at] == open_, worth[at], 0)
    open_ = open_[scores[open_] >= max(1, least)]
    return open_, scores[open_]


def _search(queries: Queries, weight: np.ndarray, documents: int, words: int, top: int,
            window: int):
    """Task that returns the best documents among its own for each query."""
    wanted, ids = queries.wanted, queries.ids
    nobody = np.zeros(0, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(nobody, nobody)] * len(wanted)  # ids and scores, best first

        def look(doc_id: np.ndarray, size: np.ndarray, per_row: np.ndarray, term: np.ndarray, times: np.ndarray):
            row = np.repeat(np.arange(len(doc_id)), per_row)
            norm = 10 + 90 * size * documents // words
            worth = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * norm[row]))
            order = np.argsort(term, kind="stable")
            row, worth = row[order], worth[order]
            start = np.searchsorted(term[order], np.arange(len(weight) + 1))
            for q, numbers in enumerate(wanted):
                lists = [(row[a:b], worth[a:b]) for t in numbers if weight[t]
                         for a, b in [(start[t], start[t + 1])] if b > a]
                if not lists:
                    continue
                held, score = best[q]
                found, gained = best_in_window(lists, len(doc_id), int(score[-1]) if len(score) == top else 1)
                if len(found):
                    held, score = np.r_[held, doc_id[found]], np.r_[score, gained]
                    first = np.lexsort((held, -score))[:top]
                    best[q] = held[first], score[first]

        for batch in batches:
            doc_id = batch.column(0).to_numpy(zero_copy_only=False)
            size = batch.column(1).to_numpy()
            per_row = batch.column(2).value_lengths().to_numpy()
            term = batch.column(2).flatten().to_numpy().astype(np.int64)
            times = batch.column(3).flatten().to_numpy().astype(np.int64)
            ends = per_row.cumsum()
            cuts = [0, *(np.flatnonzero(np.diff(ends // window)) + 1), len(doc_id)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                inside = slice(ends[a] - per_row[a], ends[b - 1])
                look(doc_id[a:b], size[a:b], per_row[a:b], term[inside], times[inside])
        item = np.repeat(np.arange(len(best)), [len(d) for d, _ in best])
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(item)), *(pa.array(np.concatenate([b[i] for b in best] or [nobody]), pa.int64())
                                         for i in (0, 1))], names=["item_id", "doc_id", "score"])
    return run


def _search_block(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    spark, text_bytes = docs.sparkSession, TEXT_BYTES
    result = "item_id long, doc_id long, score long"
    vocabulary = spark.sparkContext.broadcast(queries.vocabulary)
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", F.col("text").cast("binary").alias("text"),
                                                    F.octet_length("text").alias("bytes"))
    noted = materialize(texts.mapInArrow(
        lambda batches: _occurrences(vocabulary.value, text_bytes)(batches),
        "doc_id long, size long, terms array<int>, times array<int>").where("size > 0"), "occurrences")
    documents, words = noted.agg(F.count(F.lit(1)), F.sum("size")).first()
    if not documents:
        return spark.createDataFrame([], result)
    held = noted.select("terms").mapInArrow(_holders(len(queries.vocabulary)), "term long, held long").groupBy(
        "term").agg(F.sum("held").alias("held")).toArrow()  # one row per term of the queries
    weight = np.zeros(len(queries.vocabulary), np.int64)
    weight[held["term"].to_numpy()] = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
                                       for n in held["held"].to_pylist()]
    # Documents without any query term can't score.
    return noted.where("size(terms) > 0").mapInArrow(_search(queries, weight, documents, words, top, WINDOW), result)


def search(docs: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` documents for each query, best first.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and
    ``text``; other columns are ignored.  A term adds more to the score the
    rarer it is among the documents and the more often the document holds it,
    less so in documents longer than the mean.  Each distinct term of a query
    counts once.  Equal scores are ranked by ``doc_id``, and documents without a
    score above 0 are left out.

    Null and empty texts have no terms.  Rows that share a document id are
    documents of their own; those without an id are left out.  Rows that share
    an item id are one query with the terms of all.  Queries are searched for in
    blocks of about ``QUERY_BYTES``, one pass over the documents for each.
    """
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // QUERY_BYTES
    found = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).groupBy("item_id").agg(
            F.collect_set(F.col("text").cast("binary")).alias("texts")).orderBy("item_id").toArrow()
        part = _search_block(docs, Queries.of_table(rows), top)
        found = part if found is None else found.unionByName(part)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "item_id", "rank", "doc_id", "score")
