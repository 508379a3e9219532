"""Sample replies: the latest reply per series and run date, and its samples.

Most reports read "the samples": for every series and run date the reply
with the latest ``fetched_at``; if its value list is not null, the elements
timed inside the run date's window (00:00 UTC minus 23 hours to 00:00 UTC,
both ends included).  A series' phenomenon comes from the latest station
record that lists it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.text import id_as_long
from sensorlake.functions.time import DEFAULT_WINDOW_MS, window_bounds
from sensorlake.operators.common import is_valid_value, latest_by, to_date


def latest_replies(fetches: DataFrame, run_date: str | None = None) -> DataFrame:
    """One row per ``(series_id, run_date)``: the reply with the latest ``fetched_at``.

    Rows equal in ``series_id`` and ``fetched_at`` are copies, so no tie is left.
    """
    if run_date is not None:
        fetches = fetches.where(F.col("run_date") == to_date(run_date))
    return latest_by(fetches, ["series_id", "run_date"], ["fetched_at"])


def in_window(values: Column, run_date: Column, end_ms: int | None = None,
              duration_ms: int = DEFAULT_WINDOW_MS) -> Column:
    """The elements of a sample list inside the run date's window, in reply order."""
    lo, hi = window_bounds(run_date, end_ms, duration_ms)
    return F.filter(values, lambda s: s["timestamp"].between(lo, hi))


def last_per_timestamp(values: Column) -> Column:
    """One element per timestamp: the later one in reply order wins.

    Done inside the row, so it needs no shuffle: the elements are sorted by
    timestamp with later positions first, zipped with the previous element's
    timestamp, and the first element of each timestamp is kept.  Cost is a
    sort of the reply's elements.  The result is in timestamp order.
    """
    tagged = F.transform(values, lambda s, i: F.struct(
        s["timestamp"].alias("timestamp"), (-i).alias("order"), s["value"].alias("value")))
    ordered = F.sort_array(tagged)
    stamps = F.transform(ordered, lambda s: s["timestamp"])
    previous = F.slice(F.concat(F.array(F.lit(None).cast("bigint")), stamps), 1, F.size(stamps))
    pairs = F.arrays_zip(ordered.alias("cur"), previous.alias("prev"))
    kept = F.filter(pairs, lambda z: z["prev"].isNull() | (z["prev"] != z["cur"]["timestamp"]))
    return F.transform(kept, lambda z: F.struct(z["cur"]["timestamp"].alias("timestamp"),
                                                z["cur"]["value"].alias("value")))


def valid_samples(values: Column, run_date: Column) -> Column:
    """The in-window elements with a valid value in time order, one per timestamp."""
    return F.filter(last_per_timestamp(in_window(values, run_date)), lambda s: is_valid_value(s["value"]))


def reply_samples(replies: DataFrame, dedup: bool = False, end_ms: int | None = None,
                  duration_ms: int = DEFAULT_WINDOW_MS,
                  keep: tuple[str, ...] = ("series_id", "station_id", "run_date", "fetched_at")
                  ) -> DataFrame:
    """Explode replies into one row per in-window sample.

    Output columns: ``keep`` plus ``sample_ts`` and ``value``.  With
    ``dedup`` a timestamp held twice in one reply keeps its later element.
    Replies with null values give no rows.
    """
    values = in_window(F.col("values"), F.col("run_date"), end_ms, duration_ms)
    if dedup:
        values = last_per_timestamp(values)
    return (
        replies.where(F.col("values").isNotNull())
        .select(*keep, F.explode(values).alias("_s"))
        .select(*keep, F.col("_s.timestamp").alias("sample_ts"), F.col("_s.value").alias("value"))
    )


def series_phenomena(details: DataFrame) -> DataFrame:
    """``(series_id BIGINT, phenomenon_id BIGINT)``: the phenomenon of each listed series.

    Taken from the latest-fetched station record that lists the series (ties
    broken by station, page and position so the choice is deterministic).
    The aggregate is partial, so a series listed by very many records is
    reduced on the map side.
    """
    entries = details.select("fetched_at", "station_id", "page",
                             F.posexplode("timeseries").alias("pos", "ts"))
    return (
        entries.select(
            id_as_long(F.col("ts.series_id")).alias("series_id"),
            id_as_long(F.col("ts.phenomenon.id")).alias("phenomenon_id"),
            F.struct("fetched_at", "station_id", "page", "pos").alias("_order"))
        .where(F.col("series_id").isNotNull())
        .groupBy("series_id")
        .agg(F.max_by("phenomenon_id", "_order").alias("phenomenon_id"))
    )


def station_samples(fetches: DataFrame, details: DataFrame, dedup: bool = False,
                    phenomenon_id: int | None = None) -> DataFrame:
    """In-window samples of the latest replies with their series' phenomenon, of all phenomena or one.

    Columns: series_id, station_id, run_date, fetched_at, phenomenon_id,
    sample_ts, value.  The phenomenon is attached per reply, before the
    explode, so the join moves one row per series-day rather than per sample.
    It comes before the choice of the latest reply, which then finds each
    series' replies together.  Unlisted series are dropped.
    """
    phenomena = series_phenomena(details)
    if phenomenon_id is not None:
        phenomena = phenomena.where(F.col("phenomenon_id") == phenomenon_id)
    replies = latest_replies(fetches.join(phenomena, "series_id"))
    return reply_samples(replies, dedup=dedup,
                         keep=("series_id", "station_id", "run_date", "fetched_at",
                               "phenomenon_id"))
