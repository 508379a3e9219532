"""Runs one date's jobs from the command line and keeps a log of them.

    python -m sensorlake.jobs --date 2024-03-15 --tables /data/api --lake s3a://bucket/lake

The jobs are ``ingest``, ``transform``, ``create-datamarts`` and ``egress``, in
this order; one starts only if the one before it succeeded.  The log of the
date, ``read_log``, is stored after every job, so it is there whatever
happens next.  The exit status is 1 if a job failed and 2 if the arguments are
wrong, which is found out before anything is read.
"""

from __future__ import annotations

import argparse
import logging
import sys
import time
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sensorlake.functions.dates import validate_run_date
from sensorlake.plans import daily
from sensorlake.session import use_utc
from sensorlake.sources.snapshots import PartedTable
from sensorlake.sources.tables import ApiTables

LOG = T.StructType([
    T.StructField("step", T.IntegerType()),
    T.StructField("job", T.StringType()),
    T.StructField("succeeded", T.BooleanType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("error", T.StringType()),
    T.StructField("messages", T.ArrayType(T.StringType())),
])


class _Messages(logging.Handler):
    """Collects what the library logs during one job."""

    def __init__(self):
        super().__init__(logging.INFO)
        self.lines: list[str] = []

    def emit(self, record: logging.LogRecord) -> None:
        self.lines.append(f"{record.levelname} {record.getMessage()}")


def _log_table(spark: SparkSession, lake_root: str) -> PartedTable:
    return PartedTable(spark, f"{lake_root}/logs")


def read_log(spark: SparkSession, lake_root: str, run_date: str) -> DataFrame:
    """The log of a date's last run, one row per job that started."""
    return _log_table(spark, lake_root).read(LOG, [run_date]).drop("date")


def _store_log(spark: SparkSession, lake_root: str, run_date: str, rows: list[dict]) -> None:
    table = _log_table(spark, lake_root)
    version = table.new_version()
    entries = pa.table({f.name: [r[f.name] for r in rows] for f in LOG.fields})
    spark.createDataFrame(entries, LOG).coalesce(1).write.parquet(table.folder(version, run_date))
    table.publish(version, [run_date])


def day_jobs(spark: SparkSession, tables_dir: str, run_date: str, lake_root: str) -> dict[str, Callable[[], int]]:
    """A date's jobs in order; each returns how many rows it handled.

    That is the number of walked series for the ingest, and of rows written for
    the others.
    """
    days = [run_date]
    return {
        "ingest": lambda: daily.ingest_days(ApiTables(spark, tables_dir), days, lake_root, all_or_nothing=True).series,
        "transform": lambda: daily.clean_days(spark, days, lake_root),
        "create-datamarts": lambda: daily.mart_days(spark, days, lake_root),
        "egress": lambda: daily.publish_days(spark, days, lake_root, daily.default_warehouse(spark, lake_root)),
    }


def run_jobs(spark: SparkSession, jobs: dict[str, Callable[[], int]], lake_root: str, run_date: str) -> bool:
    """Run ``jobs`` until one fails, storing the log after each; whether all succeeded."""
    library, rows = logging.getLogger("sensorlake"), []
    for step, (name, job) in enumerate(jobs.items(), 1):
        messages, level, began = _Messages(), library.level, time.monotonic()
        library.addHandler(messages)
        library.setLevel(logging.INFO)
        row = {"step": step, "job": name, "succeeded": True, "n_rows": None, "error": None}
        try:
            row["n_rows"] = job()
        except Exception as error:
            row |= {"succeeded": False, "error": f"{type(error).__name__}: {error}"}
        finally:
            library.removeHandler(messages)
            library.setLevel(level)
        rows.append(row | {"seconds": time.monotonic() - began, "messages": messages.lines})
        _store_log(spark, lake_root, run_date, rows)
        if not row["succeeded"]:
            print(f"{run_date}: {name} failed: {row['error']}", file=sys.stderr)
            return False
    return True


def main(arguments: list[str] | None = None) -> int:
    """Run the jobs that the arguments name; returns the exit status."""
    parser = argparse.ArgumentParser(prog="sensorlake.jobs", description="Run one date's jobs and keep their log.")
    parser.add_argument("--date", required=True, type=validate_run_date, help="run date, yyyy-MM-dd")
    parser.add_argument("--tables", required=True, help="folder of the API tables")
    parser.add_argument("--lake", required=True, help="folder of the lake's layers, shared by all executors")
    parser.add_argument("--job", action="append", choices=("ingest", "transform", "create-datamarts", "egress"),
                        help="run only this job (may be repeated)")
    chosen = parser.parse_args(arguments)
    spark = use_utc(SparkSession.builder.appName(f"sensorlake {chosen.date}").getOrCreate())
    lake_root = chosen.lake.rstrip("/")
    jobs = day_jobs(spark, chosen.tables, chosen.date, lake_root)
    if chosen.job:
        jobs = {name: job for name, job in jobs.items() if name in chosen.job}
    return 0 if run_jobs(spark, jobs, lake_root, chosen.date) else 1


def day_run_log(spark: SparkSession, tables_dir: str, run_date: str = daily.DEFAULT_RUN_DATE,
                lake_root: str | None = None) -> DataFrame:
    """Run a date's jobs as the command line does and return their log."""
    root = daily.lake_folder(spark, lake_root)
    main(["--date", run_date, "--tables", tables_dir, "--lake", root])
    return read_log(spark, root, run_date).drop("messages")


if __name__ == "__main__":
    sys.exit(main())
