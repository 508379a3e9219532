"""Quality classifier: boosted histogram trees over statistics of the text.

Trees are grown with numpy on a bounded sample of labelled documents.  The
fitted model is a few small arrays, which tasks apply to whole batches: every
document steps down all trees at once, one array lookup per level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names of the statistics in the order of the feature array.
FEATURES = (
    "log_bytes", "log_words", "word_bytes", "upper", "digit", "space", "newline", "comma_period",
    "exclamation_question", "quote_bracket", "markup", "other_punctuation", "control", "beyond_ascii",
    "distinct_words", "distinct_lines", "line_words", "distinct_bytes",
)
_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b",.", b"!?", b"\"'()[]{}", b"#*$%&|<>",
            b"-_/\\:;=+@^~`", bytes(i for i in range(32) if i != 10) + b"\x7f", bytes(range(128, 256)))
_CLASS_OF = np.zeros((256, len(_CLASSES)))
for _k, _members in enumerate(_CLASSES):
    _CLASS_OF[list(_members), _k] = 1


def text_statistics(texts: list[str | None]) -> np.ndarray:
    """One row of ``FEATURES`` per text; a null text counts as empty."""
    out = np.zeros((len(texts), len(FEATURES)))
    for row, text in zip(out, texts, strict=True):
        raw = (text or "").encode()
        if not raw:
            continue
        counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
        words, lines = raw.split(), [x for x in raw.split(b"\n") if x]
        n = max(1, len(words))
        row[0], row[1], row[2] = np.log1p(len(raw)), np.log1p(len(words)), len(raw) / n
        row[3:14] = counts @ _CLASS_OF / len(raw)
        # Distinct words fall with length, so relate them to the root of the word count.
        row[14] = len(set(words)) / n ** 0.9
        row[15] = len(set(lines)) / max(1, len(lines))
        row[16] = np.log1p(n / max(1, len(lines)))
        row[17] = np.count_nonzero(counts)
    return out


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of one depth, stored level by level in flat arrays.

    Node ``k`` of a tree sends a row to ``2k + 1``, or to ``2k + 2`` if its
    feature exceeds the threshold.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.bias)
        if len(self.feature):
            trees, rows = np.arange(len(self.feature)), np.arange(len(x))[:, None]
            node = np.zeros((len(x), len(trees)), np.int64)
            inner = self.feature.shape[1]
            while node.size and node[0, 0] < inner:
                right = x[rows, self.feature[trees, node]] > self.threshold[trees, node]
                node = 2 * node + 1 + right
            total = total + self.leaf[trees, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 60, depth: int = 4, rate: float = 0.15,
              bins: int = 64, l2: float = 1.0) -> Trees:
    """Gradient boosting on the logistic loss with feature histograms.

    Labels of one kind, or none, give a constant score.
    """
    prior = (y.sum() + 1) / (len(y) + 2)
    bias = float(np.log(prior / (1 - prior)))
    inner, leaves = 2 ** depth - 1, 2 ** depth
    if len(np.unique(y)) < 2:
        return Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves)), bias)
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T, strict=True)], axis=1)
    slot = binned + np.arange(x.shape[1]) * bins
    total = np.full(len(y), bias)
    feature, threshold = np.zeros((rounds, inner), int), np.full((rounds, inner), np.inf)
    leaf = np.zeros((rounds, leaves))
    for t in range(rounds):
        p = 1 / (1 + np.exp(-total))
        grad, curve = p - y, p * (1 - p)
        node = np.zeros(len(y), int)
        for level in range(depth):
            width, base = 2 ** level, 2 ** level - 1
            cell = ((node - base)[:, None] * (x.shape[1] * bins) + slot).ravel()
            shape = (width, x.shape[1], bins)
            size = width * x.shape[1] * bins
            g = np.bincount(cell, np.repeat(grad, x.shape[1]), size).reshape(shape).cumsum(axis=2)
            h = np.bincount(cell, np.repeat(curve, x.shape[1]), size).reshape(shape).cumsum(axis=2)
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + l2) + (g_all - g) ** 2 / (h_all - h + l2) - g_all ** 2 / (h_all + l2)
            gain[(h < 1) | (h_all - h < 1)] = 0
            gain = gain[:, :, :-1].reshape(width, -1)
            best = gain.argmax(axis=1)
            f, b = np.divmod(best, bins - 1)
            split = gain[np.arange(width), best] > 1e-6
            feature[t, base:base + width] = f
            threshold[t, base:base + width] = np.where(split, edges[f, b], np.inf)
            at = node - base
            node = 2 * node + 1 + (x[np.arange(len(y)), f[at]] > threshold[t, node])
        at = node - inner
        leaf[t] = -rate * np.bincount(at, grad, leaves) / (np.bincount(at, curve, leaves) + l2)
        total += leaf[t][at]
    return Trees(feature, threshold, leaf, bias)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, by the CRC-32 of the id's digits."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def _statistics_column(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in texts:
        x = text_statistics(batch.column(1).to_pylist())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(x), pa.list_(pa.float64()))], names=["y", "x"])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 20_000) -> Trees:
    """Fit on at most ``sample`` labelled documents outside the held-out fifth.

    The sample is the ``sample`` smallest hashes of ids, so reruns agree.  Only
    its ids are broadcast, and only its features reach the driver.  Rows with
    a null label are left out.
    """
    chosen = labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id"))).select(
        "doc_id", F.col(label).cast("double").alias("y")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("y", "text").mapInArrow(
        _statistics_column, "y double, x array<double>").toArrow()
    x = np.array(rows["x"].to_pylist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort((*x.T, rows["y"].to_numpy()))  # sums do not depend on the order of arrival
    return fit_trees(x[order], rows["y"].to_numpy()[order])


def score(docs: DataFrame, model: Trees, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 from ``threshold`` on) to every document.

    Only the text decides.  Null and empty texts get the score that the trees
    give to an empty text.
    """
    @F.pandas_udf("double")
    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(text_statistics(texts.tolist())))

    scored = docs.withColumn("score", apply(F.coalesce(F.col("text"), F.lit(""))))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
