"""Connected components by alternating large-star and small-star steps.

Both steps only rewire links towards smaller ids, so the link table never
grows, and after about log(n) rounds every node is linked to the smallest id
of its component.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.storage import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest id next to it.

    Links may come out more than once.
    """
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    hub = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return both.join(hub, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them.

    Every link leads from a larger to a smaller id.  The one to the smallest
    neighbour stays, and the others hand their smaller end over to it.
    """
    hub = links.groupBy("u").agg(F.min("v").alias("m"))
    return links.join(hub, "u").select(
        F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
        F.col("m").alias("v")).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every id has one link to a smaller id that has none itself."""
    ends = links.select("u", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("v").alias("u"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    open_ids = ends.groupBy("u").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1")
    return open_ids.agg(F.count(F.lit(1))).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links`` (two id columns).

    ``component`` is the smallest id that can be reached.  Self-links and
    repeated links are fine; ids with nulls are dropped.
    """
    u, v = (F.col(c) for c in links.columns)
    links = materialize(links.where(u != v).select(
        F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct(), "links")
    while not _settled(links):
        links = materialize(_small_star(_large_star(links)), "links")
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())


def join_labels(found: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (id, smallest id) that connect all rows and columns of a table of links."""
    rows, cols = np.flatnonzero(found.any(axis=1)), np.flatnonzero(found.any(axis=0))
    if not len(rows):
        return a[:0], a[:0]
    found, a, b = found[np.ix_(rows, cols)], a[rows], b[cols]
    top, low, far = a, b, np.iinfo(np.int64).max
    while True:
        new_top = np.minimum(top, np.where(found, low, far).min(axis=1))
        new_low = np.minimum(low, np.where(found, new_top[:, None], far).min(axis=0))
        if (new_top == top).all() and (new_low == low).all():
            return np.r_[a, b], np.r_[top, low]
        top, low = new_top, new_low
