"""Order-insensitive comparison of Spark rows with DuckDB rows."""

import datetime as dt
import math

import duckdb

TABLES = ("station_catalog", "station_details", "series_fetches", "raw_documents",
          "published_daily_avg", "validation_flags")


def duckdb_rows(sql, tables_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.sql(sql).fetchall()


def _norm(v):
    if v is None:
        return ("0",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.6g}"), v)
    if isinstance(v, dt.datetime):
        if v.tzinfo:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if hasattr(v, "asDict"):
        return ("s",) + tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, dict):
        return ("s",) + tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return ("a",) + tuple(_norm(x) for x in v)
    return ("v", v)


def _close(x, y):
    if x == y:
        return True
    if isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y):
        if len(x) == 3 and x[0] == "f" and y[0] == "f":
            return math.isclose(x[2], y[2], rel_tol=1e-7, abs_tol=1e-9)
        return all(_close(p, q) for p, q in zip(x, y))
    return False


def same_rows(left, right):
    """True when both row lists hold the same rows, floats to 1e-7 relative."""
    a = sorted(tuple(_norm(x) for x in r) for r in left)
    b = sorted(tuple(_norm(x) for x in r) for r in right)
    return len(a) == len(b) and all(_close(p, q) for p, q in zip(a, b))
