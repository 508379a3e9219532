"""Near-duplicate documents by MinHash banding with exact confirmation.

1. Every text becomes its set of hashed word runs (shingles) and a signature:
   the smallest value of the set under each of many universal hash functions.
2. Documents with the same set form a class, and one member stands for it.
3. Classes that agree in a whole band of the signature meet in a bucket.
   Those whose signatures are alike there form a cluster of candidates.
4. Within a cluster, the full sets are compared; the components of the links
   confirmed so are the groups.

Buckets and clusters are compared in blocks of bounded size.  Tasks return the
links that connect what belongs together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.components import connected_components, join_labels
from sensorlake.llm.storage import materialize

#: With 25 bands of 5 minima, 5 in 100,000 pairs of similarity 0.8 share no band, and 5 in 10 million at 0.85.
BANDS, ROWS = 25, 5
#: Members of a bucket or cluster in one block, and shingles of a cluster in one block.
BLOCK, BLOCK_ITEMS = 1000, 500_000

_ODD = np.random.default_rng(20240229).integers(0, 2 ** 63, (2, BANDS * ROWS), np.uint64)
_FACTOR, _SHIFT = _ODD[0] | np.uint64(1), _ODD[1]
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _PRIME
    return (x ^ (x >> np.uint64(29))) * _PRIME


def shingles(text: str, length: int) -> np.ndarray:
    """Distinct 64-bit hashes of all runs of ``length`` words, sorted.

    A-Z count as a-z.  A text with fewer words is one run; one without words
    has an empty set.
    """
    words = text.encode().lower().split()
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    run = min(length, len(codes))
    if not run:
        return codes
    total = np.full(len(codes) - run + 1, run, np.uint64)
    for i in range(run):
        total = _mix(total + codes[i:len(codes) - run + 1 + i])
    return np.unique(total)


def signature(items: np.ndarray) -> np.ndarray:
    """Smallest value of a non-empty set under each hash function (upper 32 bits)."""
    least = np.full(len(_FACTOR), np.iinfo(np.uint64).max)
    for i in range(0, len(items), 2048):
        part = _FACTOR[:, None] * items[None, i:i + 2048] + _SHIFT[:, None]
        least = np.minimum(least, part.min(axis=1))
    return least >> np.uint64(32)


def _sign(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, marks, bands = [], [], [], []
            for text in batch.column(1):
                items = shingles(text.as_py() or "", length)
                sizes.append(len(items))
                prints.append(np.array([items.sum(), _mix(items).sum()], np.uint64).tobytes())
                if not len(items):
                    marks.append(None)
                    bands.append(None)
                    continue
                least = signature(items)
                marks.append(least.astype(np.uint8).tobytes())
                key = np.arange(BANDS, dtype=np.uint64)
                for part in least.reshape(BANDS, ROWS).T:
                    key = _mix(key + part)
                bands.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                 pa.array(marks, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "print", "marks", "bands"])
    return run


def _sets(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py() or "", length).view(np.int64) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))],
                                             names=["doc_id", "items"])
    return run


def _marks_alike(percent: int):
    """Links within a bucket of rows (task, doc_id, n_shingles, marks) whose similarity may suffice.

    Signatures estimate it; five standard deviations are allowed.
    """
    s, n = percent / 100, BANDS * ROWS
    need = n * s - 5 * np.sqrt(n * s * (1 - s))

    def found(rows: pa.Table) -> np.ndarray:
        size = rows["n_shingles"].to_numpy()
        marks = np.frombuffer(b"".join(rows["marks"].to_pylist()), np.uint8).reshape(-1, n)
        step = max(1, 2_000_000 // marks.size)
        same = np.concatenate([np.count_nonzero(marks[i:i + step, None] == marks[None], axis=-1)
                               for i in range(0, len(marks), step)])
        return (same >= need) & (100 * np.minimum(size[:, None], size) >= percent * np.maximum(size[:, None], size))
    return found


def _sets_alike(percent: int):
    """Links within a cluster of rows (task, doc_id, items), from the sizes of all intersections."""
    def found(rows: pa.Table) -> np.ndarray:
        items = rows["items"].combine_chunks()
        size = np.diff(items.offsets.to_numpy())
        _, code, count = np.unique(items.flatten().to_numpy(), return_inverse=True, return_counts=True)
        shared = count[code] > 1  # what one document alone has is in no intersection
        column = (np.cumsum(count > 1) - 1)[code[shared]]
        row = np.repeat(np.arange(len(size)), size)[shared]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(size), len(size)))
        width = max(64, 8_000_000 // len(size))
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            i, j = np.searchsorted(column, (low, low + width))
            part = np.zeros((len(size), min(width, int(column[-1]) + 1 - low)), np.float32)
            part[row[i:j], column[i:j] - low] = 1
            common += part @ part.T
        return 100 * common >= percent * (size[:, None] + size - common)
    return found


def _connect(found_in):
    """Task over rows sorted by ``task``: links (a, b) that connect what ``found_in`` links."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def links(rows: pa.Table) -> pa.RecordBatch:
        task, ids = rows["task"].to_numpy(), rows["doc_id"].to_numpy()
        edge = np.r_[0, np.flatnonzero(task[1:] != task[:-1]) + 1, len(task)].tolist()
        pairs = [(ids[:0], ids[:0])]
        for i, j in pairwise(edge):
            if j - i > 1:
                found = found_in(rows.slice(i, j - i))
                np.fill_diagonal(found, False)
                pairs.append(join_labels(found, ids[i:j], ids[i:j]))
        a, b = (np.concatenate(side) for side in zip(*pairs, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            task = held["task"].to_numpy()
            if len(task) and task[0] != task[-1]:  # the last task's rows may go on in the next batch
                full = int(np.searchsorted(task, task[-1]))
                yield links(held.slice(0, full))
                held = held.slice(full)
        if held is not None and held.num_rows:
            yield links(held)
    return run


def _linked(rows: DataFrame, found_in) -> DataFrame:
    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(
        _connect(found_in), "a long, b long")


def _in_blocks(rows: DataFrame, key: str, blocks: str) -> DataFrame:
    """Add ``task``, one for every pair of blocks of a key; a row goes to all pairs with its own block."""
    spread = rows.withColumn("_own", F.pmod(F.xxhash64("doc_id"), F.col(blocks))).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), F.col(blocks) - 1)))
    return spread.withColumn("task", F.xxhash64(
        key, F.least("_own", "_other"), F.greatest("_own", "_other"))).drop("_own", "_other")


def _buckets(classes: DataFrame) -> DataFrame:
    """Rows (task, doc_id) of all buckets that hold more than one class."""
    seats = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = seats.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "band", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    return _in_blocks(seats.join(shared, "band"), "band", "blocks").select("task", "doc_id")


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Reads ``doc_id`` and ``text`` and returns one row for each row read:
    ``doc_id, n_shingles, component_id`` (the smallest id reachable over
    links) and ``kept`` (true for that id's own row).  Null, empty and blank
    texts have no shingles and link with nothing.  Rows without an id are in no
    group: they have no component and are kept.
    """
    texts = docs.select("doc_id", "text")
    signed = materialize(texts.mapInArrow(
        _sign(length), "doc_id long, n_shingles long, print binary, marks binary, bands array<long>"), "signatures")
    whole = signed.where("n_shingles > 0")
    classes = whole.groupBy("print", "n_shingles").agg(F.min("doc_id").alias("first"))
    member = whole.join(classes, ["print", "n_shingles"]).select("doc_id", "first", "n_shingles", "marks", "bands")
    one_each = materialize(member.where("doc_id = first").drop("first"), "classes")
    rows = _buckets(one_each).join(one_each.select("doc_id", "n_shingles", "marks"), "doc_id")
    clusters = connected_components(_linked(rows, _marks_alike(percent))).withColumnRenamed("id", "doc_id")
    clusters = clusters.join(one_each.select("doc_id", "n_shingles"), "doc_id")
    blocks = clusters.groupBy("component").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK), F.ceil(F.sum("n_shingles") / BLOCK_ITEMS)).alias("blocks"))
    placed = materialize(clusters.join(blocks, "component").select("doc_id", "component", "blocks"), "clusters")

    sets = materialize(texts.join(placed.select("doc_id"), "doc_id").mapInArrow(
        _sets(length), "doc_id long, items array<long>"), "sets")
    tasks = _in_blocks(placed, "component", "blocks").select("task", "doc_id")
    groups = connected_components(_linked(tasks.join(sets, "doc_id"), _sets_alike(percent)))

    top = whole.join(classes, ["print", "n_shingles"]).select("doc_id", "first").join(
        groups.withColumnRenamed("id", "first"), "first", "left").groupBy("doc_id").agg(
        F.min(F.coalesce("component", "first")).alias("component_id"))
    return signed.select("doc_id", "n_shingles").join(top, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")).withColumn(
        "kept", F.col("component_id").eqNullSafe(F.col("doc_id")))
