"""Expert reviews of samples, and averages without the samples they rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.time import DAY_MS
from sensorlake.operators.common import is_valid_value, latest_by
from sensorlake.operators.replies import in_window


def rejected_times(reviews: DataFrame) -> DataFrame:
    """The sample times that the latest review rejects, as one list per series and run date.

    A sample belongs to the run date whose window holds it: midnight itself
    ends a day.  So the lists are as short as a day has samples.
    """
    newest = reviews.groupBy("series_id", "sample_ts").agg(
        F.max_by("is_invalid", F.struct("flagged_at", "is_invalid")).alias("is_invalid"))
    day = F.date_from_unix_date((F.floor((F.col("sample_ts") - 1) / F.lit(DAY_MS)) + 1).cast("int"))
    return newest.where("is_invalid = 1").groupBy("series_id", day.alias("run_date")).agg(
        F.collect_list("sample_ts").alias("rejected"))


def validated_averages(fetches: DataFrame, phenomena: DataFrame, reviews: DataFrame) -> DataFrame:
    """Daily means per station and phenomenon with and without rejected samples.

    The latest reply of a series and day counts; ``phenomena`` names each
    series' phenomenon.  Verdicts are looked up inside each reply, which leaves
    sums and counts: only these are compared for the latest and joined further.
    Only values that are neither null nor NaN count.
    """
    judged = fetches.join(rejected_times(reviews), ["series_id", "run_date"], "left").select(
        "series_id", "run_date", "fetched_at", "station_id", F.coalesce("rejected", F.array().cast("array<bigint>")).alias("rejected"),
        F.filter(in_window(F.col("values"), F.col("run_date")), lambda s: is_valid_value(s["value"])).alias("samples"))
    kept = F.filter("samples", lambda s: ~F.array_contains("rejected", s["timestamp"]))
    add = lambda samples: F.aggregate(samples, F.lit(0.0), lambda total, s: total + s["value"])
    per_reply = judged.select("series_id", "run_date", "fetched_at", "station_id", F.size("samples").alias("n"),
                              add("samples").alias("total"), F.size(kept).alias("n_kept"), add(kept).alias("kept"))
    latest = latest_by(per_reply, ["series_id", "run_date"], ["fetched_at"]).where("n > 0")
    return latest.join(phenomena, "series_id").groupBy("run_date", "station_id", "phenomenon_id").agg(
        F.sum("n").alias("n_values"), F.sum(F.col("n") - F.col("n_kept")).alias("n_rejected"),
        F.try_divide(F.sum("total"), F.sum("n")).alias("provisional_mean"),
        F.try_divide(F.sum("kept"), F.sum("n_kept")).alias("validated_mean"))
