"""Epoch-millisecond helpers.  All arithmetic is on UTC epoch values, so the
results do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
# The API is asked for the 23 hours that end at the run date's midnight.
DEFAULT_WINDOW_MS = 23 * HOUR_MS


def day_start_ms(run_date: Column) -> Column:
    """00:00 UTC of a DATE column, in epoch milliseconds."""
    return F.unix_date(run_date).cast("bigint") * F.lit(DAY_MS)


def window_bounds(run_date: Column, end_ms: int | None = None,
                  duration_ms: int = DEFAULT_WINDOW_MS) -> tuple[Column, Column]:
    """(low, high) epoch-ms bounds of a run date's sample window, both inclusive."""
    hi = F.lit(end_ms).cast("bigint") if end_ms is not None else day_start_ms(run_date)
    return hi - F.lit(duration_ms), hi


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to TIMESTAMP, keeping the milliseconds."""
    return F.timestamp_millis(ms)


def utc_datetime_text(ms: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, milliseconds truncated.

    Built from the UTC calendar day and the time of day, so it is the same
    whatever the session time zone is.
    """
    day = F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).cast("int"))
    secs = F.pmod(F.floor(ms / F.lit(1000)), F.lit(86_400))
    return F.format_string(
        "%s %02d:%02d:%02d",
        F.date_format(day, "yyyy-MM-dd"),
        (secs / 3600).cast("int"),
        (F.pmod(secs, F.lit(3600)) / 60).cast("int"),
        F.pmod(secs, F.lit(60)).cast("int"),
    )


def utc_month(ms: Column) -> Column:
    """UTC calendar month ``yyyy-MM`` of an epoch-ms instant."""
    return F.date_format(F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).cast("int")), "yyyy-MM")


def utc_hour_of_day(ms: Column) -> Column:
    """UTC hour of day, 0..23, of an epoch-ms instant."""
    return F.pmod(F.floor(ms / F.lit(HOUR_MS)), F.lit(24)).cast("int")


def is_whole_hour(ms: Column) -> Column:
    return F.pmod(ms, F.lit(HOUR_MS)) == 0
