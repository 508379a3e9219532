"""Shards of bounded size by extendible hashing.

A shard holds the documents whose hashed id starts with its bits.  Only a
shard over the byte limit splits, on one more bit, so sizes stay near the
limit and a growing corpus moves few documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.storage import materialize

#: Bits of the directory that one pass over the documents settles.
STEP = 12


def assign_shards(docs: DataFrame, limit: int) -> DataFrame:
    """``(doc_id, n_bytes, shard, shard_bytes)`` for every row.

    ``shard`` is a string of bits, empty for a single shard.  A null text has
    0 bytes.  Rows of one id cannot be parted, so only a shard of a single id
    may exceed ``limit``.
    """
    rows = materialize(docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.lpad(F.bin(F.xxhash64("doc_id")), 64, "0").alias("_bits")), "document-bytes")
    placed = []
    for settled in range(0, 64, STEP):
        deep = min(64, settled + STEP)
        cells = rows.groupBy(F.substring("_bits", 1, deep).alias("cell")).agg(
            F.sum("n_bytes").alias("n"), F.min("_bits").alias("lo"), F.max("_bits").alias("hi"))
        levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(settled), F.lit(deep)))).withColumn(
            "prefix", F.expr("substring(cell, 1, depth)"))
        node = Window.partitionBy("depth", "prefix")
        size = levels.withColumn("size", F.sum("n").over(node)).withColumn(
            "split", (F.col("size") > limit) & (F.min("lo").over(node) < F.max("hi").over(node)))
        # The shard of a cell is the first of its prefixes that need not split.
        directory = materialize(size.where("NOT split").groupBy("cell").agg(
            F.min_by(F.struct("prefix", "size"), "depth").alias("at")), "directory")
        keyed = rows.withColumn("cell", F.substring("_bits", 1, deep))
        placed.append(keyed.join(directory, "cell").select(
            "doc_id", "n_bytes", F.col("at.prefix").alias("shard"), F.col("at.size").alias("shard_bytes")))
        rows = keyed.join(directory, "cell", "left_anti").drop("cell")
        if rows.isEmpty():
            break
    out = placed[0]
    for more in placed[1:]:
        out = out.unionByName(more)
    return out


def write_shards(docs: DataFrame, path: str, limit: int) -> None:
    """Write the documents below ``path`` in one folder ``shard=b<bits>`` per shard.

    Rows without an id share a shard.  If the documents have a column ``shard``
    of their own, the folders' name gets underscores in front.
    """
    name = "shard"
    while name in map(str.lower, docs.columns):
        name = "_" + name
    shards = assign_shards(docs, limit).select(
        F.col("doc_id").alias("_id"), F.concat(F.lit("b"), "shard").alias(name)).distinct()
    placed = docs.join(shards, docs["doc_id"].eqNullSafe(shards["_id"])).drop(shards["_id"])
    placed.repartition(name).write.partitionBy(name).parquet(path)
