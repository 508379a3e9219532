"""Toxic language: a linear-chain conditional random field that tags offending words.

Every word is either clean or offending.  Its spelling speaks for one or the
other, and so does the tag of the word before.  Forward and backward sums over a
text give the probability that each word offends; they make the score of the
document and the places of the offending words.

Labels say only whether a whole document is toxic.  Words are labelled from them
first: a regression over the spellings in each document tells what sets toxic
documents apart, and the words that carry most of it are taken as offending.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
#: Lengths of the word beginnings that count as spellings, besides the whole word.
PREFIXES = (3, 4, 5, 6, 7)
#: Characters of text tagged at once.
TEXT = 2 ** 21

_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_RESULT = pa.struct([("score", pa.float64()), ("spans", pa.list_(_SPAN))])


def spellings(word: str) -> list[str]:
    """What a word looks like: itself and its beginnings, in lower case."""
    word = word.lower()
    return [word + "$", *(word[:n] for n in PREFIXES if len(word) >= n)]


def _walk(start: float, step, *columns: np.ndarray) -> np.ndarray:
    """Every state of ``state = step(state, *row)`` over the rows of ``columns``.

    The chain is cut into pieces that move at once, each from the last state of
    the piece before.  That is unknown at first, so pieces whose start was
    wrong are walked again.  States soon forget where they started, so few are.
    """
    n = len(columns[0])
    width = max(1, int(np.sqrt(n)))
    pieces = -(-n // width)
    cut = [np.pad(c, (0, pieces * width - n)).reshape(pieces, width).T.copy() for c in columns]
    out, begin = np.full((width, pieces), np.nan), np.full(pieces, start)
    wrong = np.arange(pieces)
    while len(wrong):
        state, everywhere = begin[wrong], len(wrong) == pieces
        for i in range(width):
            state = step(state, *[c[i] if everywhere else c[i, wrong] for c in cut])
            if (state == out[i, wrong]).all():
                break  # the rest is as before
            out[i, wrong] = state
        after = np.r_[start, out[-1, :-1]]
        wrong, begin = np.flatnonzero(after != begin), after
    return out.T.ravel()[:n]


def marginals(evidence: np.ndarray, first: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each word offends, and that it does so together with the word before.

    ``evidence`` are the log-odds of each word by itself, ``stay`` is added after
    an offending word, and ``first`` marks the words that begin a text.
    """
    if not len(evidence):
        return np.zeros(0), np.zeros(0)
    odds = np.exp(np.clip(evidence, -30, 30))
    tie = np.where(first, 1.0, np.exp(stay))

    def ahead(before, odds, tie):  # share of the paths up to a word in which it offends
        weight = odds * (1 + before * (tie - 1))
        return weight / (1 + weight)

    def back(after, odds, tie):  # paths that follow an offending word, for each that follows a clean one
        return (1 + odds * tie * after) / (1 + odds * after)

    forward = _walk(0.0, ahead, odds, tie)
    backward = np.r_[_walk(1.0, back, odds[:0:-1], tie[:0:-1])[::-1], 1.0] if len(odds) > 1 else np.ones(1)
    before, weight = np.r_[0.0, forward[:-1]], odds * backward
    both = before * weight * tie
    pair = np.where(first, 0, both / ((1 - before) * (1 + weight) + before + both))
    return forward * backward / (1 - forward + forward * backward), pair


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


class _Steps:
    """Gradient steps whose size adapts to each weight (Adam)."""

    def __init__(self, size: int, rate: float):
        self.rate, self.mean, self.square, self.n = rate, np.zeros(size), np.zeros(size), 0

    def __call__(self, gradient: np.ndarray) -> np.ndarray:
        self.n += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient ** 2 - self.square)
        return self.rate * self.mean / (1 - 0.9 ** self.n) / (np.sqrt(self.square / (1 - 0.99 ** self.n)) + 1e-8)


def label_words(doc: np.ndarray, features: np.ndarray, count: int, toxic: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Which words of toxic documents offend: those that carry most of what sets the document apart.

    ``doc`` is each word's document, ``features`` its spellings as numbers below
    ``count`` (padded with ``count``), and ``toxic`` the label of each document.
    """
    inside = np.unique((doc[:, None] * (count + 1) + features).ravel())
    row, feature = np.divmod(inside, count + 1)
    row, feature = row[feature < count], feature[feature < count]
    weight, bias, move = np.zeros(count + 1), 0.0, _Steps(count + 1, 0.05)
    for _ in range(rounds):
        off = _logistic(np.bincount(row, weight[feature], len(toxic)) + bias) - toxic
        gradient = np.bincount(feature, off[row], count + 1) + 0.5 * weight
        gradient[count] = off.sum()
        weight -= move(gradient)
        bias, weight[count] = weight[count] + bias, 0.0
    share = weight[features].sum(axis=1)
    most = np.zeros(len(toxic))
    np.maximum.at(most, doc, share)
    # Documents labelled toxic for no word of theirs have many weak words and no strong one.
    usual = np.median(most[toxic == 1])
    return toxic[doc].astype(bool) & (share >= np.maximum(0.5 * most[doc], 0.2 * usual))


@dataclass(frozen=True)
class Tagger:
    """A fitted field: evidence of each spelling, ties between words, and how marginals make a score."""

    weights: dict[str, float]
    bias: float
    stay: float
    scale: np.ndarray

    def evidence(self, word: str) -> float:
        return self.bias + sum(self.weights.get(s, 0.0) for s in spellings(word))


def summary(offending: np.ndarray, doc: np.ndarray, docs: int) -> np.ndarray:
    """Per document: 1, and the log-odds of its offending words as one number.

    It is the length of the vector of all odds, on a log scale: a little more
    than that of the worst word, and hardly more for many clean words.
    """
    chance = np.clip(offending, 1e-12, 1 - 1e-6)
    odds = np.bincount(doc, (chance / (1 - chance)) ** 2, docs)
    return np.stack([np.ones(docs), np.log(odds + 1e-12) / 2], axis=1)


def fit(texts: list[str], toxic: np.ndarray, rounds: int = 60) -> Tagger:
    """Learn from whole documents and their labels; labels of one kind, or none, give a constant score."""
    prior = (toxic.sum() + 1) / (len(toxic) + 2)
    constant = Tagger({}, -30.0, 0.0, np.array([np.log(prior / (1 - prior)), 0.0]))
    if len(np.unique(toxic)) < 2:
        return constant
    number: dict[str, int] = {}
    known: dict[str, list[int]] = {}
    words, size = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        found = WORD.findall(text)
        size[i] = len(found)
        for word in found:
            if word not in known:
                row = [number.setdefault(s, len(number)) for s in spellings(word)]
                known[word] = row + [-1] * (1 + len(PREFIXES) - len(row))
        words += [known[w] for w in found]
    count = len(number)
    if not count:
        return constant
    features = np.array(words, np.int32)
    del words
    features[features < 0] = count
    doc = np.repeat(np.arange(len(texts)), size)
    first = np.r_[True, doc[1:] != doc[:-1]]
    truth = label_words(doc, features, count, toxic)
    together = (truth[1:] & truth[:-1] & ~first[1:]).sum()

    # Spellings, then the bias, then the tie to an offending word before.
    weight, move = np.zeros(count + 2), _Steps(count + 2, 0.2)
    weight[count] = -4.0
    for _ in range(rounds):
        own = weight[:count + 1].copy()
        own[count] = 0.0
        offending, pair = marginals(own[features].sum(axis=1) + weight[count], first, weight[count + 1])
        off = offending - truth
        gradient = np.zeros(count + 2)
        for column in features.T:
            gradient[:count + 1] += np.bincount(column, off, count + 1)
        gradient[count], gradient[count + 1] = off.sum(), pair.sum() - together
        weight -= move(gradient + 0.1 * weight)

    x = summary(offending, doc, len(texts))
    scale = np.zeros(2)
    for _ in range(30):  # Newton steps of a small logistic regression
        p = _logistic(x @ scale)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        scale -= np.linalg.solve(curve, x.T @ (p - toxic) + 0.1 * scale)
    kept = {s: float(weight[i]) for s, i in number.items() if abs(weight[i]) > 0.05}
    return Tagger(kept, float(weight[count]), float(weight[count + 1]), scale)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, by the CRC-32 of the id's digits."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame, sample: int = 2000, characters: int = 6_000_000) -> Tagger:
    """Fit on at most ``sample`` documents of each label outside the held-out quarter.

    They are the ones with the smallest hashes of ids, as many as hold
    ``characters`` together, so reruns agree.  Rows with a null label are left out.
    """
    usable = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select(
        "doc_id", F.col("toxic").cast("double").alias("toxic"), F.xxhash64("doc_id").alias("_order"))
    chosen = [usable.where(F.col("toxic") == y).orderBy("_order", "doc_id").limit(sample) for y in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").withColumn(
        "_end", F.sum(F.length("text")).over(Window.orderBy("_order", "doc_id", "text")))
    table = rows.where(F.col("_end") <= characters).orderBy("_order", "doc_id", "text").select(
        "text", "toxic").toArrow()
    return fit([t or "" for t in table["text"].to_pylist()], table["toxic"].to_numpy())


class _Evidence(dict):
    """Evidence of the words met so far."""

    def __init__(self, model: Tagger):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) > 200_000:
            self.clear()
        self[word] = found = self.model.evidence(word)
        return found


def tag_texts(texts: list[str], model: Tagger, known: _Evidence | None = None) -> tuple[np.ndarray, list[list[dict]]]:
    """Score of each text, and start and end of every run of offending words, in characters."""
    known = _Evidence(model) if known is None else known
    cut = [WORD.findall(t) for t in texts]
    doc = np.repeat(np.arange(len(texts)), [len(c) for c in cut])
    evidence = np.fromiter((known[w] for c in cut for w in c), float, len(doc))
    first = np.r_[True, doc[1:] != doc[:-1]][:len(doc)]
    offending, _ = marginals(evidence, first, model.stay)
    score = _logistic(summary(offending, doc, len(texts)) @ model.scale)
    spans: list[list[dict]] = [[] for _ in texts]
    start = np.searchsorted(doc, np.arange(len(texts)))
    for i in np.unique(doc[offending >= 0.5]):
        previous = -2
        for at, word in enumerate(WORD.finditer(texts[i])):
            if offending[start[i] + at] >= 0.5:
                if previous == at - 1:
                    spans[i][-1]["end"] = word.end()
                else:
                    spans[i].append({"start": word.start(), "end": word.end()})
                previous = at
    return score, spans


def groups_of(lengths: Iterable[int], most: int) -> list[slice]:
    """Consecutive rows of at most ``most`` characters together; a longer row stands alone."""
    out, start, total, end = [], 0, 0, 0
    for end, length in enumerate(lengths, 1):
        if total + length > most and end - 1 > start:
            out.append(slice(start, end - 1))
            start, total = end - 1, 0
        total += length
    return [*out, slice(start, end)] if end else out


def score(docs: DataFrame, model: Tagger, threshold: float = 0.3) -> DataFrame:
    """Add ``score``, ``predicted`` (1 from ``threshold`` on) and ``spans`` to every document.

    ``spans`` lists start and end of the offending passages, in characters from
    0, the end not included.  Only the text decides; a null text counts as empty.
    Existing columns of these names are replaced.
    """
    def tag(column: pa.Array) -> pa.Array:
        texts, known, scores, spans = column.to_pylist(), _Evidence(model), [], []
        for rows in groups_of(map(len, texts), TEXT):
            found, places = tag_texts(texts[rows], model, known)
            scores.append(found)
            spans += places
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(scores or [np.zeros(0)])), pa.array(spans, pa.list_(_SPAN))], fields=list(_RESULT))

    tagger = F.arrow_udf(tag, "score double, spans array<struct<start int, end int>>")
    tagged = docs.withColumn("_tags", tagger(F.coalesce(F.col("text"), F.lit(""))))
    return tagged.withColumns({"score": F.col("_tags.score"), "spans": F.col("_tags.spans"),
                               "predicted": (F.col("_tags.score") >= threshold).cast("int")}).drop("_tags")
