"""Byte-pair encoding and decoding with a given vocabulary file.

Encodes as the ``tokenizers`` library does for BPE files with a word-end mark:
the file's own normalizer and splitter cut a text into pieces, and the merges
run here, over all new pieces of a batch at once.  An index holds, for every
mergeable pair, all places where it stands.  The pair of the lowest rank is
merged everywhere, the neighbouring pairs enter the index, and so on upwards,
which gives every piece the merges it would get alone.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from itertools import pairwise, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

#: Encoded blank-separated chunks that a task remembers before it starts anew.
REMEMBERED = 350_000
#: Characters of text that a task encodes at once.
AT_ONCE = 2_000_000


class PairMerger:
    """Applies the merges of one vocabulary to many pieces at once."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.vocab = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.size = len(self.vocab)
        left = np.array([self.vocab[a] for a, _ in pairs], np.int64)
        right = np.array([self.vocab[b] for _, b in pairs], np.int64)
        self.left, self.right = left, right
        self.merged = np.array([self.vocab[a + b] for a, b in pairs], np.int64)
        order = np.argsort(left * self.size + right, kind="stable")
        self.keys, self.ranks = (left * self.size + right)[order], order
        # Token of each character inside a piece and at its end, -1 for none.
        self.symbols = np.full((2, 1 + max(ord(t[0]) for t in self.vocab) + 1), -1, np.int64)
        for t, i in self.vocab.items():
            if len(t) == 1:
                self.symbols[0][ord(t)] = i
            elif len(t) == 1 + len(self.suffix) and t.endswith(self.suffix):
                self.symbols[1][ord(t[0])] = i

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, -1 where they do not merge."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], -1)

    def encode(self, pieces: list[str]) -> list[bytes]:
        """Packed token ids of each piece; symbols outside the vocabulary vanish."""
        if not pieces:
            return []
        codes = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        codes = np.minimum(codes, self.symbols.shape[1] - 1)
        symbols = self.symbols[0][codes]
        symbols[ends - 1] = self.symbols[1][codes[ends - 1]]
        piece = np.repeat(np.arange(len(pieces)), np.diff(ends, prepend=0))[symbols >= 0]
        symbols = symbols[symbols >= 0]
        # One empty place (-1) after every piece keeps pairs inside it.
        token = np.full(len(symbols) + len(pieces) + 1, -1, np.int64)
        place = np.arange(len(symbols)) + piece
        token[place] = symbols
        after, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)
        after[-1], before[0] = len(token) - 1, len(token) - 1  # the last place is always empty

        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(places: np.ndarray) -> None:
            """Put the mergeable pairs that start at these places into the index."""
            follow = token[after[places]]
            ranks = np.where((token[places] >= 0) & (follow >= 0), self.rank(token[places], follow), -1)
            places, ranks = places[ranks >= 0], ranks[ranks >= 0]
            if not len(places):
                return
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for i, j in pairwise(cuts):
                r = int(ranks[i])
                if r not in index:
                    index[r] = []
                    heapq.heappush(active, r)
                index[r].append(places[i:j])

        enter(place)
        while active:
            r = heapq.heappop(active)
            a, b, new = self.left[r], self.right[r], self.merged[r]
            at = np.sort(np.concatenate(index.pop(r)))
            at = at[(token[at] == a) & (token[after[at]] == b) & np.r_[True, at[1:] != at[:-1]]]
            if a == b and len(at) > 1:  # in a run such as aaaa, merge from the left without overlap
                linked = np.r_[False, after[at[:-1]] == at[1:]]
                first = np.maximum.accumulate(np.where(linked, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - first) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            beyond = after[gone]
            token[at], token[gone] = new, -2
            after[at], before[beyond] = beyond, at
            enter(np.concatenate([at, before[at]]))
        alive = token >= 0
        ids = token[alive].astype("<u4").tobytes()
        lengths = np.bincount(np.cumsum(token == -1)[alive], minlength=len(pieces))
        stops = (4 * np.cumsum(lengths[:len(pieces)])).tolist()
        return [ids[i:j] for i, j in pairwise([0, *stops])]


class Encoder:
    """Encodes texts with a vocabulary file's rules, remembering chunks already seen.

    No piece reaches over a blank, so texts are cut at blanks into chunks
    first, and every distinct chunk is encoded once.
    """

    def __init__(self, spec_text: str):
        spec = json.loads(spec_text)
        self.merger = PairMerger(spec)
        library = Tokenizer.from_str(spec_text)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in spec["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.chunks: dict[bytes, bytes] = {}

    def pieces(self, chunks: list[str]) -> tuple[list[str], np.ndarray]:
        """Pieces of chunks in order, and the number of the chunk that each is from.

        The chunks pass the library's normalizer and splitter joined by spaces.
        """
        text = self.normalizer.normalize_str(" ".join(chunks))
        cut = self.splitter.pre_tokenize_str(text)
        spaces = np.cumsum(np.frombuffer(text.encode("utf-32-le"), "<u4") == 32)
        starts = np.fromiter((start for _, (start, _) in cut), np.int64, len(cut))
        return [piece for piece, _ in cut], spaces[starts] if len(cut) else starts

    def learn(self, chunks: set[bytes]) -> None:
        """Encode chunks that are not remembered yet."""
        new = chunks.difference(self.chunks)
        if len(self.chunks) + len(new) > REMEMBERED:
            self.chunks.clear()
            new = chunks
        # A chunk of English letters is one piece as it stands, in lower case.
        letters = [c for c in new if c.isalpha()]
        other = [c.decode() for c in new if not c.isalpha()]
        # Chunks with an unusual blank inside come out as several words, so each goes alone.
        odd = [c for c in other if not c.isascii() and OTHER_BLANK.search(c)]
        alone = set(odd)
        plain = [c for c in other if c not in alone]
        cut, owner = self.pieces(plain)
        for i, chunk in enumerate(odd, len(plain)):
            more, _ = self.pieces([chunk])
            cut += more
            owner = np.r_[owner, np.full(len(more), i, np.int64)]
        whole = [c.lower().decode() for c in letters]
        distinct = list({*cut, *whole})
        ids = dict(zip(distinct, self.merger.encode(distinct), strict=True))
        self.chunks.update(zip(letters, map(ids.__getitem__, whole), strict=True))
        stops = np.cumsum(np.bincount(owner, minlength=len(other))).tolist()
        coded = [ids[p] for p in cut]
        for chunk, (i, j) in zip(plain + odd, pairwise([0, *stops]), strict=True):
            self.chunks[chunk.encode()] = b"".join(coded[i:j])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        # Every other part is a special token if the text holds any.
        parts = [self.cut.split(t) if self.special and "<|" in t else [t] for t in texts]
        cut = [[x.encode().split() for x in some[::2]] for some in parts]
        self.learn(set().union(*(x for some in cut for x in some)))
        known = self.chunks.__getitem__
        return [b"".join([b"".join(map(known, chunks)) + (self.special[after] if after else b"")
                          for chunks, after in zip_longest(some, special[1::2])])
                for some, special in zip(cut, parts, strict=True)]


#: Blanks other than those at which bytes.split() cuts.
OTHER_BLANK = re.compile(r"[^\S\x20\x09-\x0D]")


def _slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``AT_ONCE`` characters, one row at least."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > AT_ONCE:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def read_vocabulary(path: str) -> str:
    """Text of a ``tokenizers`` JSON file, to hand to :func:`encode` and :func:`decode`."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Replace column ``text`` by ``token_ids`` (packed unsigned 32-bit integers) and ``n_tokens``.

    Whole texts are encoded; a null or empty text has no tokens.  Strings of
    special tokens in a text become those tokens.  Other columns pass through,
    but for earlier ones named ``token_ids`` or ``n_tokens``.
    """
    rest = [c for c in docs.columns if c not in (text, "token_ids", "n_tokens")]
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    source = docs.select(*[F.col(f"`{c}`") for c in rest], F.coalesce(F.col(text), F.lit("")).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            texts = batch.column(len(rest)).to_pylist()
            for i, j in _slices(texts):
                ids = encoder.encode(texts[i:j])
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(i, j - i) for c in batch.columns[:-1]), pa.array(ids, pa.binary()),
                     pa.array([len(x) // 4 for x in ids], pa.int64())], names=[*rest, "token_ids", "n_tokens"])

    schema = StructType([*source.drop("_text").schema, StructField("token_ids", BinaryType()),
                         StructField("n_tokens", LongType())])
    return source.mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded``, the text that the library makes of ``token_ids``.

    A vocabulary file without a decoder joins its tokens with spaces; a file
    with one is refused, since its rules would differ.
    """
    if json.loads(vocabulary).get("decoder"):
        raise ValueError("only vocabularies without a decoder are supported")
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    source = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec = json.loads(shared.value)
        token = {i: t for t, i in spec["model"]["vocab"].items()} | {
            t["id"]: t["content"] for t in spec["added_tokens"]}
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("token_ids"))
            texts = [" ".join([token[i] for i in np.frombuffer(x.as_py() or b"", "<u4").tolist()]) for x in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, "decoded"])

    return source.mapInArrow(run, StructType([*source.schema, StructField("decoded", StringType())]))
