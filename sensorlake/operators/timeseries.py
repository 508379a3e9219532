"""Per-series time-series operators: rolling means, deltas, interpolation,
as-of lookups and robust daily means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.time import DAY_MS, HOUR_MS, is_whole_hour
from sensorlake.operators.common import is_valid_value, latest_by
from sensorlake.operators.replies import in_window, last_per_timestamp
from sensorlake.operators.sequences import trailing_window, with_previous


def rolling_24h_mean(samples: DataFrame) -> DataFrame:
    """Mean of the series' valid values timed in (t - 24h, t], at every sample t.

    A range over time, so missing hours shrink the window.  Partitions hold
    at most two days of one series.
    """
    ok = F.when(is_valid_value(F.col("value")), F.col("value"))
    out = trailing_window(samples.select("series_id", "sample_ts", "value"), "series_id",
                          "sample_ts", DAY_MS,
                          {"n_in_window": F.count(ok), "rolling_mean": F.avg(ok)})
    return out.select("series_id", "sample_ts", "n_in_window", "rolling_mean")


def consecutive_sample_delta(samples: DataFrame) -> DataFrame:
    """Time gap and value change from each sample's predecessor in the same series."""
    prev = with_previous(samples.select("series_id", "sample_ts", "value"), "series_id",
                         "sample_ts", ["value"])
    return prev.select(
        "series_id", "sample_ts", "prev_sample_ts",
        ((F.col("sample_ts") - F.col("prev_sample_ts")) / F.lit(float(HOUR_MS)))
        .alias("gap_hours"),
        (F.col("value") - F.col("prev_value")).alias("delta"),
    ).withColumnRenamed("prev_sample_ts", "prev_ts")


def missing_hour_interpolation(samples: DataFrame, max_gap_hours: int = 3) -> DataFrame:
    """Linear fill of gaps of 1..``max_gap_hours`` missing whole hours between valid values."""
    pts = samples.where(is_valid_value(F.col("value")) & is_whole_hour(F.col("sample_ts")))
    gaps = (
        with_previous(pts.select("series_id", "sample_ts", "value"), "series_id", "sample_ts",
                      ["value"])
        .select("series_id", F.col("sample_ts").alias("t1"), F.col("value").alias("v1"),
                F.col("prev_sample_ts").alias("t0"), F.col("prev_value").alias("v0"))
        .where((F.col("t1") - F.col("t0") > HOUR_MS)
               & (F.col("t1") - F.col("t0") <= (max_gap_hours + 1) * HOUR_MS))
    )
    filled = gaps.select(
        "series_id", "t0", "t1", "v0", "v1",
        F.explode(F.sequence(F.col("t0") + HOUR_MS, F.col("t1") - HOUR_MS,
                             F.lit(HOUR_MS).cast("bigint"))).alias("sample_ts"))
    return filled.select(
        "series_id", "sample_ts",
        (F.col("v0") + (F.col("v1") - F.col("v0")) * (F.col("sample_ts") - F.col("t0"))
         / (F.col("t1") - F.col("t0"))).alias("value"))


def latest_value_per_series(samples: DataFrame, as_of_ms: int) -> DataFrame:
    """Each series' most recent valid value measured at or before ``as_of_ms``."""
    eligible = samples.where(is_valid_value(F.col("value")) & (F.col("sample_ts") <= as_of_ms))
    return latest_by(eligible, ["series_id"], ["sample_ts"]).select("series_id", "sample_ts", "value")


# One pass of clipping on a state (kept values, passes, done): mean and
# population deviation of the kept values, then drop values further than
# three deviations from the mean.  transform(array(x), v -> ...) binds x once.
_CLIP_PASS = """
IF(st.done, st, element_at(transform(
  array(aggregate(st.kept, 0D, (a, x) -> a + x) / size(st.kept)), m ->
  element_at(transform(
    array(sqrt(aggregate(st.kept, 0D, (a, x) -> a + (x - m) * (x - m)) / size(st.kept))), sd ->
    element_at(transform(
      array(filter(st.kept, x -> abs(x - m) <= 3 * sd)), nk ->
      named_struct('kept', nk, 'passes', st.passes + 1, 'done', size(nk) = size(st.kept))
    ), 1)
  ), 1)
), 1))
"""


def iterative_outlier_clipping(replies: DataFrame) -> DataFrame:
    """Robust daily mean per series and run date by repeated 3-sigma clipping.

    Works inside each latest reply's row: the in-window samples (later
    element per timestamp) with valid values are clipped until a pass drops
    nothing; ``iterations`` counts passes including that last one.  Each
    pass removes at least one value or stops, so at most size+1 passes run.
    No shuffle beyond choosing the latest reply.
    """
    vals = F.transform(
        F.filter(last_per_timestamp(in_window(F.col("values"), F.col("run_date"))),
                 lambda s: is_valid_value(s["value"])),
        lambda s: s["value"])
    start = "named_struct('kept', vals, 'passes', 0, 'done', false)"
    clip = F.expr(f"aggregate(sequence(0, size(vals)), {start}, (st, i) -> {_CLIP_PASS})")
    return (
        replies.where(F.col("values").isNotNull())
        .select("series_id", "run_date", vals.alias("vals"))
        .where(F.size("vals") > 0)
        .select("series_id", "run_date", "vals", clip.alias("st"))
        .select(
            "series_id", "run_date",
            F.size("st.kept").cast("bigint").alias("n_kept"),
            (F.size("vals") - F.size("st.kept")).cast("bigint").alias("n_removed"),
            (F.aggregate("st.kept", F.lit(0.0), lambda a, x: a + x) / F.size("st.kept"))
            .alias("clipped_mean"),
            F.col("st.passes").cast("int").alias("iterations"),
        )
    )
