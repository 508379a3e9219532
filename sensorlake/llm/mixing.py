"""Mixing sources to target sizes by entropy balancing.

Of all mixes that meet a word count per source, the one closest to the corpus
in relative entropy takes a document of ``s`` words ``exp(l * s)`` times, at
most ``most`` times, with one multiplier ``l`` per source: to grow a source it
repeats long documents first, to shrink it it leaves them out first, as they
move the word count with the fewest changes.  The multipliers minimise a convex
dual.  Every Newton step adds up its gradient and curvature over the documents,
which are counted by size beforehand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.storage import materialize
from sensorlake.llm.text import word_count

#: Newton steps at most, and the share of a target that may be missing after them: rounding makes up for it.
NEWTON_STEPS, CLOSE = 40, 1e-4
SLICES = 4096


def source_key(source: Column) -> Column:
    """A never-null key of a source that sorts by code point, null last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source))


def weighted_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2),
                     share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target words per source (``key``, ``source_size``, ``target``).

    Sources in key order get the weights in turn and share ``share`` times
    all words in proportion.  A target stops at ``most`` times its source's
    words; what is cut off goes to the others by weight, until none is above.
    That end state is ``least(most * size, level * weight)`` for one level,
    found by filling sources in the order in which they reach their limit.
    """
    ranked = sizes.groupBy("key").agg(F.sum("size").alias("source_size")).withColumn(
        "_i", F.row_number().over(Window.orderBy("key")) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("_i") % len(weights) + 1).cast("int"))
    full = ranked.withColumn("_w", weight).withColumn("_cap", F.col("source_size") * float(most))
    order = Window.orderBy(F.col("_cap") / F.col("_w"), "key")
    filled = full.withColumns({
        "_capped": F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_cap"),
        "_open": F.sum("_w").over(order.rowsBetween(0, Window.unboundedFollowing)),
        "_all": F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding,
                                                            Window.unboundedFollowing)),
    }).withColumn("_level", (F.col("_all") * float(share) - F.col("_capped")) / F.col("_open"))
    # The first source that stays under its limit sets the level for all after it.
    level = F.first(F.when(F.col("_level") * F.col("_w") < F.col("_cap"), F.col("_level")),
                    ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return filled.withColumn("target", F.least(
        "_cap", F.coalesce(level * F.col("_w"), F.col("_cap")))).select("key", "source_size", "target")


def copy_rate(tilt: str, size: str, most: float) -> Column:
    """Copies of a document of a given size before rounding."""
    return F.least(F.exp(F.col(tilt) * F.col(size)), F.lit(float(most)))


def balanced_tilts(sizes: DataFrame, targets: DataFrame, most: float = 2.0) -> DataFrame:
    """Add ``tilt``, the multiplier of each source, by Newton's method on the dual.

    A step that would leave the range known to hold the solution is replaced by
    its middle.  Sources without words have no tilt.
    """
    counted = materialize(sizes.where("size > 0").groupBy("key", "size").agg(F.count(F.lit(1)).alias("n")), "size-counts")
    spread = counted.groupBy("key").agg(F.sum(F.col("n") * F.col("size") * F.col("size")).alias("_squares"))
    # One word more or less in every document already reaches the target, so the tilt lies between 0 and that.
    edge = F.log(F.col("target") / F.col("source_size"))
    state = targets.join(spread, "key").select(
        "key", "target", F.least(edge, F.lit(0.0)).alias("low"), F.greatest(edge, F.lit(0.0)).alias("high"),
        (edge * F.col("source_size") / F.col("_squares")).alias("tilt"), F.lit(1.0).alias("off"))
    for _ in range(NEWTON_STEPS):
        state = materialize(state, "tilts")
        if (state.agg(F.max("off")).first()[0] or 0.0) <= CLOSE:
            break
        words = F.col("n") * F.col("size") * copy_rate("tilt", "size", most)
        free = F.col("tilt") * F.col("size") < F.log(F.lit(float(most)))
        sums = counted.join(state.select("key", "tilt"), "key").groupBy("key").agg(
            F.sum(words).alias("_words"), F.sum(F.when(free, words * F.col("size")).otherwise(0.0)).alias("_curve"))
        over = F.col("_words") - F.col("target")
        state = state.join(sums, "key").withColumns({
            "low": F.when(over < 0, F.col("tilt")).otherwise(F.col("low")),
            "high": F.when(over > 0, F.col("tilt")).otherwise(F.col("high")),
            "off": F.abs(over) / F.col("target"), "_next": F.col("tilt") - F.try_divide(over, F.col("_curve"))})
        inside = F.col("_next").between(F.col("low"), F.col("high"))
        moved = F.when(F.col("off") <= CLOSE, F.col("tilt")).when(inside, F.col("_next")).otherwise(
            (F.col("low") + F.col("high")) / 2)
        # Rounded, so that the order in which sums were added up makes no difference.
        state = state.select("key", "target", "low", "high", F.round(moved, 12).alias("tilt"), "off")
    return targets.join(state.select("key", "tilt"), "key", "left")


def round_copies(sizes: DataFrame, tilted: DataFrame, most: float = 2.0) -> DataFrame:
    """Whole ``copies`` per document whose words meet each source's target.

    Every document gets the whole part of its rate.  One more copy goes to
    documents in the order of a hash of their id, divided by the rest of their
    rate, until the source's missing words are covered, to within half of the
    last document.  That order is cut into slices whose sums locate the last
    one; only that slice is sorted.
    """
    h = F.xxhash64("doc_id")
    rated = sizes.join(tilted, "key").withColumn(
        "_rate", F.when(F.col("size") > 0, copy_rate("tilt", "size", most)).otherwise(0.0))
    whole = F.floor(F.col("_rate") + 1e-9)
    rest = F.greatest(F.col("_rate") - whole, F.lit(0.0))
    turn = (F.pmod(h, F.lit(2 ** 40)) + 1) / F.lit(2.0 ** 40) / rest
    docs = materialize(rated.select("doc_id", "key", "size", "source_size", "target", whole.alias("_whole"), F.when(
        rest > 1e-9, turn).alias("_turn")).withColumn(
        "_slice", F.least(F.floor(F.col("_turn") * (SLICES // 4)), F.lit(SLICES)).cast("int")), "rates")
    need = docs.groupBy("key").agg((F.max("target") - F.sum(F.col("_whole") * F.col("size"))).alias("_need"))
    run = Window.partitionBy("key").orderBy("_slice")
    last = docs.where("_slice IS NOT NULL").groupBy("key", "_slice").agg(F.sum("size").alias("_words")).withColumn(
        "_end", F.sum("_words").over(run)).join(need, "key").where(F.col("_end") >= F.col("_need")).groupBy("key").agg(
        F.min("_slice").alias("_last"), F.min_by(F.col("_end") - F.col("_words"), "_slice").alias("_before"))
    joined = docs.join(need.join(last, "key", "left"), "key")
    # Without a last slice, all documents that have a turn get their copy.
    sure = joined.where("_slice IS NULL OR _last IS NULL OR _slice <> _last").withColumn("copies", F.col("_whole") + F.when(
        F.col("_slice").isNotNull() & (F.col("_need") > 0) & F.coalesce(F.col("_slice") < F.col("_last"), F.lit(True)),
        1).otherwise(0))
    order = Window.partitionBy("key").orderBy("_turn", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    split = joined.where("_slice = _last").withColumn(
        "_upto", F.col("_before") + F.sum("size").over(order) - F.col("size") / 2)
    split = split.withColumn("copies", F.col("_whole") + F.when(
        F.col("_upto") < F.col("_need"), 1).otherwise(0)).drop("_upto")
    return sure.unionByName(split).select(
        "doc_id", "size", "source_size", "target", F.col("copies").cast("long").alias("copies"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
        most: float = 2.0) -> DataFrame:
    """Copies to take of every document so that sources meet their targets.

    Reads ``doc_id``, ``text`` and ``source`` and returns ``doc_id, size,
    source_size, target, copies``, one row per input row.  A null text has
    size 0 and a null source is a source of its own, the last in order.
    Reruns over the same rows give the same mix.
    """
    sizes = materialize(docs.select("doc_id", source_key(F.col("source")).alias("key"),
                                    word_count(F.col("text")).alias("size")), "document-sizes")
    targets = materialize(weighted_targets(sizes, weights, share, most), "targets")
    return round_copies(sizes, balanced_tilts(sizes, targets, most), most)
