"""Aggregates over the in-window samples of the latest replies.

Inputs are ``station_samples`` rows (series_id, station_id, run_date,
fetched_at, phenomenon_id, sample_ts, value).  All aggregates are algebraic
or sketch-based, so Spark combines them on the map side before shuffling;
a station that carries a large share of the samples is reduced per task
first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.time import utc_hour_of_day, utc_month
from sensorlake.operators.common import is_valid_value, latest_by
from sensorlake.operators.replies import in_window, series_phenomena

MAIN_POLLUTANTS = (("pm10", 5), ("pm25", 6001), ("no2", 8), ("co2", 71), ("so2", 1))
PERCENTILE_ACCURACY = 10_000


def valid(samples: DataFrame) -> DataFrame:
    return samples.where(is_valid_value(F.col("value")))


def station_daily_stats(samples: DataFrame) -> DataFrame:
    """Per run date, station and phenomenon: counts of samples, nulls and NaN, min, max, mean."""
    v = F.col("value")
    ok = F.when(is_valid_value(v), v)
    return samples.groupBy("run_date", "station_id", "phenomenon_id").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count(F.when(v.isNull(), 1)).alias("n_null"),
        F.count(F.when(F.isnan(v), 1)).alias("n_nan"),
        F.min(ok).alias("min_value"),
        F.max(ok).alias("max_value"),
        F.avg(ok).alias("mean_value"),
    )


def station_daily_means(samples: DataFrame) -> DataFrame:
    """(run_date, station_id, phenomenon_id, mean_value) over valid values only."""
    return valid(samples).groupBy("run_date", "station_id", "phenomenon_id").agg(
        F.avg("value").alias("mean_value"))


def daily_means_of_replies(fetches: DataFrame, details: DataFrame) -> DataFrame:
    """``station_daily_means`` from the replies themselves.

    Each reply becomes the sum and count of its valid values before the latest
    is chosen, so no sample is shuffled.
    """
    values = F.filter(in_window(F.col("values"), F.col("run_date")), lambda s: is_valid_value(s["value"]))
    totals = fetches.select("series_id", "run_date", "fetched_at", "station_id", F.size(values).alias("n"),
                            F.aggregate(values, F.lit(0.0), lambda total, s: total + s["value"]).alias("total"))
    return (latest_by(totals, ["series_id", "run_date"], ["fetched_at"]).where("n > 0")
            .join(series_phenomena(details), "series_id").groupBy("run_date", "station_id", "phenomenon_id")
            .agg((F.sum("total") / F.sum("n")).alias("mean_value")))


def phenomenon_daily_network_avg(samples: DataFrame) -> DataFrame:
    """Per run date and phenomenon: mean of station daily means and mean of all values."""
    per_station = valid(samples).groupBy("run_date", "phenomenon_id", "station_id").agg(
        F.sum("value").alias("s"), F.count(F.lit(1)).alias("n"))
    return per_station.groupBy("run_date", "phenomenon_id").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.avg(F.col("s") / F.col("n")).alias("mean_of_station_means"),
        (F.sum("s") / F.sum("n")).alias("mean_of_samples"),
    )


def pollutant_pair_correlation(samples: DataFrame, a: int = 5, b: int = 6001) -> DataFrame:
    """Per station, Pearson correlation of phenomena ``a`` and ``b`` over shared timestamps."""
    pairs = (
        valid(samples).where(F.col("phenomenon_id").isin(a, b))
        .groupBy("station_id", "sample_ts").agg(
            F.avg(F.when(F.col("phenomenon_id") == a, F.col("value"))).alias("va"),
            F.avg(F.when(F.col("phenomenon_id") == b, F.col("value"))).alias("vb"))
        .where(F.col("va").isNotNull() & F.col("vb").isNotNull())
    )
    stats = pairs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.corr("va", "vb").alias("r"),
        (F.min("va") == F.max("va")).alias("flat_a"),
        (F.min("vb") == F.max("vb")).alias("flat_b"),
    ).where(F.col("n_pairs") >= 2)
    return stats.select(
        "station_id", "n_pairs",
        F.when(F.col("flat_a") | F.col("flat_b"), F.lit(None).cast("double"))
        .otherwise(F.col("r")).alias("correlation"))


def station_day_wide(samples: DataFrame) -> DataFrame:
    """Per run date and station, daily means of the five main pollutants side by side."""
    ids = [pid for _, pid in MAIN_POLLUTANTS]
    return (
        valid(samples).where(F.col("phenomenon_id").isin(*ids))
        .groupBy("run_date", "station_id").agg(*[
            F.avg(F.when(F.col("phenomenon_id") == pid, F.col("value"))).alias(name)
            for name, pid in MAIN_POLLUTANTS])
    )


def threshold_exceedance_hours(samples: DataFrame, phenomenon_id: int = 5,
                               threshold: float = 50.0) -> DataFrame:
    """Per run date and station, hours whose mean value of a phenomenon exceeds a threshold."""
    hourly = (valid(samples).where(F.col("phenomenon_id") == phenomenon_id)
              .groupBy("run_date", "station_id", "sample_ts").agg(F.avg("value").alias("v")))
    return hourly.groupBy("run_date", "station_id").agg(
        F.count(F.lit(1)).alias("valid_hours"),
        F.count(F.when(F.col("v") > F.lit(threshold), 1)).alias("exceed_hours"),
        F.max("v").alias("max_value"),
    )


def station_monthly_avg(samples: DataFrame) -> DataFrame:
    """Per station, phenomenon and UTC month: value count, contributing days and mean."""
    return (
        valid(samples).withColumn("month", utc_month(F.col("sample_ts")))
        .groupBy("station_id", "phenomenon_id", "month").agg(
            F.count(F.lit(1)).alias("n_values"),
            F.count_distinct("run_date").alias("n_days"),
            F.avg("value").alias("mean_value"))
    )


def mart_rollup(samples: DataFrame) -> DataFrame:
    """Counts and means at station-day, phenomenon-day, phenomenon and overall level.

    One grouping-sets aggregate computes all four levels in a single shuffle.
    """
    agg = valid(samples).groupingSets(
        [["run_date", "station_id", "phenomenon_id"], ["run_date", "phenomenon_id"],
         ["phenomenon_id"], []],
        "run_date", "station_id", "phenomenon_id",
    ).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.avg("value").alias("mean_value"),
        F.grouping_id().alias("_gid"),
    )
    level = (F.when(F.col("_gid") == 0, "station_day").when(F.col("_gid") == 2, "phenomenon_day")
             .when(F.col("_gid") == 6, "phenomenon").otherwise("all"))
    return agg.select(level.alias("level"), "run_date", "station_id", "phenomenon_id",
                      "n_values", "mean_value")


def top_stations_per_pollutant_day(samples: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations with the highest daily mean per run date and phenomenon.

    A ``row_number() <= k`` filter lets Spark keep only k candidates per
    group and task before the shuffle.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("run_date", "phenomenon_id").orderBy(
        F.col("mean_value").desc(), F.col("station_id").asc())
    return (
        station_daily_means(samples).withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("run_date", "phenomenon_id", "rank", "station_id", "mean_value")
    )


def hourly_network_profile(samples: DataFrame) -> DataFrame:
    """Per phenomenon and UTC hour of day: value count, station count and mean."""
    return (
        valid(samples).withColumn("hour", utc_hour_of_day(F.col("sample_ts")))
        .groupBy("phenomenon_id", "hour").agg(
            F.count(F.lit(1)).alias("n_values"),
            F.count_distinct("station_id").alias("n_stations"),
            F.avg("value").alias("mean_value"))
    )


def approx_distinct_series_per_day(samples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of series with a valid value, per run date and phenomenon."""
    return valid(samples).groupBy("run_date", "phenomenon_id").agg(
        F.approx_count_distinct("series_id", rsd).alias("n_series"))


def approx_network_quantiles(samples: DataFrame,
                             accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per phenomenon and UTC month."""
    q = F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy)
    return (
        valid(samples).withColumn("month", utc_month(F.col("sample_ts")))
        .groupBy("phenomenon_id", "month")
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
        .select("phenomenon_id", "month", "n_values", F.col("q")[0].alias("p05"),
                F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))
    )


def approx_daily_percentiles(samples: DataFrame,
                             accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th percentile per run date, station and phenomenon."""
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return (
        valid(samples).groupBy("run_date", "station_id", "phenomenon_id")
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
        .select("run_date", "station_id", "phenomenon_id", "n_values",
                F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )


def station_hour_wide(samples: DataFrame) -> DataFrame:
    """Per run date, station and sample hour, the five main pollutants side by side."""
    ids = [pid for _, pid in MAIN_POLLUTANTS]
    return (
        valid(samples).where(F.col("phenomenon_id").isin(*ids))
        .groupBy("run_date", "station_id", "sample_ts").agg(*[
            F.avg(F.when(F.col("phenomenon_id") == pid, F.col("value"))).alias(name)
            for name, pid in MAIN_POLLUTANTS])
    )
