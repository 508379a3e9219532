"""Reply quality: completeness, repeated deliveries, late or missing replies,
orphans and rule-based quarantine of samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.text import id_as_long
from sensorlake.functions.time import DAY_MS, HOUR_MS, is_whole_hour
from sensorlake.operators.common import is_valid_value, latest_by
from sensorlake.operators.replies import in_window, latest_replies, valid_samples
from sensorlake.operators.sequences import latest_series_days

EXPECTED_HOURLY_SAMPLES = 24


def series_completeness_daily(fetches: DataFrame) -> DataFrame:
    """Per series and run date: how many of the 24 hourly values the latest reply delivered.

    Counted inside the row (distinct in-window timestamps with a valid
    value), so no sample is exploded.
    """
    latest = latest_replies(fetches)
    kept = F.filter(in_window(F.col("values"), F.col("run_date")),
                    lambda s: is_valid_value(s["value"]))
    present = F.coalesce(F.size(F.array_distinct(F.transform(kept, lambda s: s["timestamp"]))),
                         F.lit(0)).cast("bigint")
    return latest.select(
        "series_id", "run_date", F.col("status").alias("latest_status"),
        F.when(F.col("values").isNull(), F.lit(0).cast("bigint")).otherwise(present)
        .alias("present"),
    ).withColumn("completeness", F.col("present") / F.lit(float(EXPECTED_HOURLY_SAMPLES)))


def all_deliveries(fetches: DataFrame) -> DataFrame:
    """Every element of every reply with values: (series_id, run_date, fetched_at, pos, sample_ts, value).

    Replies are dealt out by series before they become rows, so that what
    compares the deliveries of one series needs no shuffle of samples.
    """
    return (
        fetches.where(F.col("values").isNotNull()).select("series_id", "run_date", "fetched_at", "values")
        .repartition("series_id")
        .select("series_id", "run_date", "fetched_at", F.posexplode("values").alias("pos", "s"))
        .select("series_id", "run_date", "fetched_at", "pos",
                F.col("s.timestamp").alias("sample_ts"), F.col("s.value").alias("value"))
    )


def duplicate_samples_report(fetches: DataFrame) -> DataFrame:
    """Samples delivered at least twice, with how many distinct values the deliveries carry.

    Null counts as a value and NaN equals NaN.  Only replies whose span of
    time meets another's of the series, or that repeat a time themselves, can
    hold such samples; all others are left out before samples become rows.
    """
    times = F.col("values.timestamp")
    spans = fetches.where(F.col("values").isNotNull()).select(
        "series_id", "run_date", "fetched_at", "values", F.array_min(times).alias("_from"), F.array_max(times).alias("_to"),
        (F.exists(times, lambda t: t.isNull()) | (F.size(F.array_distinct(times)) < F.size(times))).alias("_repeats"))
    w = Window.partitionBy("series_id").orderBy("_from")
    earlier = F.max("_to").over(w.rowsBetween(Window.unboundedPreceding, -1))
    meeting = spans.withColumns({"_earlier": earlier, "_next": F.lead("_from").over(w)}).where(
        F.col("_repeats") | (F.col("_earlier") >= F.col("_from")) | (F.col("_next") <= F.col("_to")))
    per_value = all_deliveries(meeting).groupBy("series_id", "sample_ts", "value").agg(
        F.count(F.lit(1)).alias("n"), F.min("fetched_at").alias("first"),
        F.max("fetched_at").alias("last"))
    return (
        per_value.groupBy("series_id", "sample_ts").agg(
            F.sum("n").alias("deliveries"),
            F.count(F.lit(1)).alias("distinct_values"),
            F.min("first").alias("first_fetched_at"),
            F.max("last").alias("last_fetched_at"))
        .where(F.col("deliveries") >= 2)
    )


def sample_dedup_latest_fetch(fetches: DataFrame) -> DataFrame:
    """One value per series and sample time, from the latest reply that delivered it."""
    latest = latest_by(all_deliveries(fetches), ["series_id", "sample_ts"], ["fetched_at", "pos"])
    return latest.select("series_id", "sample_ts", "value", "fetched_at", "run_date")


def late_fetch_report(fetches: DataFrame, lateness_hours: float = 24.0) -> DataFrame:
    """Series-days whose first usable reply came after the next day's run plus a grace period."""
    first = fetches.groupBy("series_id", "run_date").agg(
        F.min(F.when(F.col("values").isNotNull(), F.col("fetched_at"))).alias("first_ok_at"))
    due_us = (F.unix_date("run_date").cast("bigint") + 1) * F.lit(DAY_MS * 1000)
    late_us = F.unix_micros("first_ok_at") - due_us
    return (
        first.where(F.col("first_ok_at").isNull()
                    | (late_us > F.lit(int(lateness_hours * HOUR_MS * 1000))))
        .select("series_id", "run_date", "first_ok_at",
                (late_us / F.lit(float(HOUR_MS * 1000))).alias("hours_late"))
    )


def listed_series(details: DataFrame) -> DataFrame:
    """Distinct (station_id, fetched_on, series_id text) over every record page and retry."""
    return (details.select("station_id", "fetched_on",
                           F.explode("timeseries.series_id").alias("series_text"))
            .distinct())


def orphan_fetches(fetches: DataFrame, details: DataFrame) -> DataFrame:
    """Replies for series the named station's records did not list on that run date."""
    listed = listed_series(details)
    orphans = fetches.join(
        listed,
        (fetches["station_id"] == listed["station_id"])
        & (fetches["run_date"] == listed["fetched_on"])
        & (fetches["series_id"].cast("string") == listed["series_text"]),
        "left_anti")
    return orphans.groupBy("series_id", "station_id", "run_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.coalesce(F.size("values"), F.lit(0))).cast("bigint").alias("n_samples"))


def series_without_fetch(walk: DataFrame, fetches: DataFrame) -> DataFrame:
    """Walked series whose latest reply is missing or has no values, per run date."""
    walked = walk.select("listed_on", "station_id", "series_id").distinct()
    replies = latest_replies(fetches).select(
        F.col("series_id").alias("_sid"), F.col("run_date").alias("listed_on"),
        "status", F.col("values").isNull().alias("failed"))
    joined = walked.withColumn("_sid", id_as_long(F.col("series_id"))).join(
        replies, ["_sid", "listed_on"], "left")
    reason = (F.when(F.col("status").isNull(), F.lit("no_reply"))
              .when(F.col("failed"), F.lit("failed_reply")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(F.col("listed_on").alias("run_date"), "station_id", "series_id", "reason",
                    F.col("status").alias("last_status")))


def sample_validation(samples: DataFrame) -> DataFrame:
    """Each sample with ``accepted`` and the first broken rule as ``reason``.

    Rules in order: null_value, nan_value, off_hour (not on a whole UTC
    hour), negative.
    """
    v = F.col("value")
    reason = (F.when(v.isNull(), F.lit("null_value"))
              .when(F.isnan(v), F.lit("nan_value"))
              .when(~is_whole_hour(F.col("sample_ts")), F.lit("off_hour"))
              .when(v < 0, F.lit("negative")))
    return samples.withColumn("reason", reason).withColumn("accepted", reason.isNull())


def stuck_sensor_runs(fetches: DataFrame, min_length: int = 6) -> DataFrame:
    """Runs of at least ``min_length`` hourly samples with exactly the same value.

    Runs are found inside each reply.  Of the short ones only the first and the
    last of a day can go on in another, so these and the long ones are all that
    is joined up across days.
    """
    days = latest_series_days(fetches, valid_samples(F.col("values"), F.col("run_date")))
    sample = F.col("samples")

    def goes_on(i: Column) -> Column:
        return ((sample[i]["timestamp"] - sample[i - 1]["timestamp"] == HOUR_MS)
                & (sample[i]["value"] == sample[i - 1]["value"]))

    starts = F.filter(F.sequence(F.lit(0), F.size("samples") - 1), lambda i: F.when(i == 0, True).otherwise(~goes_on(i)))
    ends = F.transform("starts", lambda s, k: F.coalesce(F.get("starts", k + 1), F.size("samples")) - 1)
    runs = F.transform(F.arrays_zip("starts", "ends"), lambda r: F.struct(
        sample[r["starts"]]["timestamp"].alias("run_start"), sample[r["ends"]]["timestamp"].alias("run_end"),
        (r["ends"] - r["starts"] + 1).alias("n"), sample[r["starts"]]["value"].alias("value")))
    open_or_long = F.filter("runs", lambda r, k: (r["n"] >= min_length) | (k == 0) | (k == F.size("runs") - 1))
    parts = (days.withColumn("starts", starts).withColumn("ends", ends).select("series_id", runs.alias("runs"))
             .select("series_id", F.inline(open_or_long)))
    w = Window.partitionBy("series_id").orderBy("run_start")
    same = (F.col("run_start") - F.lag("run_end").over(w) == HOUR_MS) & (F.col("value") == F.lag("value").over(w))
    return (
        parts.withColumn("_new", F.when(same, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(w))
        .groupBy("series_id", "_run").agg(
            F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"),
            F.sum("n").alias("run_length"), F.first("value").alias("value"))
        .where(F.col("run_length") >= min_length)
        .select("series_id", "run_start", "run_end", "run_length", "value")
    )


def gap_islands(fetches: DataFrame) -> DataFrame:
    """Runs of missing whole hours between each series' first and last valid value.

    A valid value sits on a whole hour and is neither null nor NaN; each gap
    between consecutive valid hours is one island.
    """
    valid = F.filter(in_window(F.col("values"), F.col("run_date")),
                     lambda s: is_valid_value(s["value"]) & is_whole_hour(s["timestamp"]))
    days = latest_series_days(fetches, F.array_sort(F.array_distinct(F.transform(valid, lambda s: s["timestamp"]))))
    hours = F.when(F.col("before").isNull(), F.col("samples")).otherwise(F.array_prepend("samples", F.col("before")))
    gaps = F.filter(F.transform("hours", lambda h, i: F.struct(h.alias("start"), F.get("hours", i + 1).alias("end"))),
                    lambda g: g["end"] - g["start"] > HOUR_MS)
    return (
        days.select("series_id", hours.alias("hours")).select("series_id", F.inline(gaps))
        .select("series_id", (F.col("start") + HOUR_MS).alias("gap_start"), (F.col("end") - HOUR_MS).alias("gap_end"),
                ((F.col("end") - F.col("start")) / HOUR_MS - 1).cast("bigint").alias("hours"))
    )


def fetch_status_daily(fetches: DataFrame) -> DataFrame:
    """Per run date: replies, series, failed replies, retried series and series never served.

    A series is retried when it has more than one reply for the run date,
    and never served when none of its replies carries values.
    """
    per_series = fetches.groupBy("run_date", "series_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("values").isNull(), 1)).alias("failed"),
        F.count(F.when(F.col("values").isNotNull(), 1)).alias("served"))
    return per_series.groupBy("run_date").agg(
        F.sum("n").alias("n_replies"),
        F.count(F.lit(1)).alias("n_series"),
        F.sum("failed").alias("n_failed_replies"),
        F.count(F.when(F.col("n") > 1, 1)).alias("n_retried_series"),
        F.count(F.when(F.col("served") == 0, 1)).alias("n_unserved_series"))


def series_revisions(fetches: DataFrame) -> DataFrame:
    """Per series and run date with two or more served replies: what the last one revised.

    The first and the last reply with values are compared on the in-window
    sample times both deliver (one element per time, the later in reply
    order); a sample is revised when its value differs (null and NaN compare
    equal to themselves).  The comparison runs inside the joined row through
    a map lookup, with no further shuffle.
    """
    from sensorlake.operators.replies import last_per_timestamp
    served = fetches.where(F.col("values").isNotNull())
    first = latest_by(served, ["series_id", "run_date"], [F.col("fetched_at").asc()]).select(
        "series_id", "run_date", F.col("fetched_at").alias("first_fetched_at"),
        F.col("values").alias("v1"))
    last = latest_by(served, ["series_id", "run_date"], ["fetched_at"]).select(
        "series_id", "run_date", F.col("fetched_at").alias("last_fetched_at"),
        F.col("values").alias("v2"))
    pairs = first.join(last, ["series_id", "run_date"]).where(
        F.col("first_fetched_at") < F.col("last_fetched_at"))
    old = last_per_timestamp(in_window(F.col("v1"), F.col("run_date")))
    new = F.map_from_entries(F.transform(
        last_per_timestamp(in_window(F.col("v2"), F.col("run_date"))),
        lambda s: F.struct(s["timestamp"], s["value"])))
    elems = pairs.select("series_id", "run_date", "first_fetched_at", "last_fetched_at",
                         new.alias("_new"), F.explode_outer(old).alias("_s"))
    compared = elems.withColumn("_in", F.map_contains_key("_new", F.col("_s.timestamp")))
    a = F.col("_s.value")
    b = F.element_at("_new", F.col("_s.timestamp"))
    revised = F.col("_in") & ~a.eqNullSafe(b)
    both_valid = F.col("_in") & is_valid_value(a) & is_valid_value(b)
    return compared.groupBy("series_id", "run_date", "first_fetched_at", "last_fetched_at").agg(
        F.count(F.when(F.col("_in"), 1)).alias("n_compared"),
        F.count(F.when(revised, 1)).alias("n_revised"),
        F.max(F.when(both_valid, F.abs(b - a))).alias("max_abs_revision"))
