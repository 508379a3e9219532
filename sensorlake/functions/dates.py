"""Run-date validation."""

from __future__ import annotations

import datetime as _dt
import re

_RUN_DATE = re.compile(r"\d{4}-\d{2}-\d{2}")


def validate_run_date(value: str) -> str:
    """Return ``value`` if it is a real ``yyyy-MM-dd`` date, else raise.

    Run dates name storage folders and warehouse tables, so anything else
    (``2023-11-2``, ``2023-02-30``, SQL fragments) is rejected before any I/O.
    """
    if not isinstance(value, str) or not _RUN_DATE.fullmatch(value):
        raise ValueError(f"run date must be yyyy-MM-dd, got {value!r}")
    try:
        _dt.date.fromisoformat(value)
    except ValueError as err:
        raise ValueError(f"run date is not a calendar date: {value!r}") from err
    return value


def date_range(first: str, last: str) -> list[str]:
    """Every run date from ``first`` to ``last``, both included."""
    lo = _dt.date.fromisoformat(validate_run_date(first))
    hi = _dt.date.fromisoformat(validate_run_date(last))
    if hi < lo:
        raise ValueError(f"empty date range {first}..{last}")
    return [(lo + _dt.timedelta(days=i)).isoformat() for i in range((hi - lo).days + 1)]
