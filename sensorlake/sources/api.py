"""Fetching from the station API on executors, with a ledger of all replies.

Requests are rows ``(kind, target_id, path)``.  They are sent in batches, and
every reply, good or bad, is appended to the ledger, a folder of Parquet files,
before the next batch goes out.  What is still to be sent follows from the
ledger alone: requests without a good reply and with attempts left.  A fetch
that stopped therefore goes on where it was, and an answered request is never
sent again.

Whatever is built from replies reads them from the ledger, so a plan that is
evaluated twice does not fetch twice.
"""

from __future__ import annotations

import datetime as _dt
import logging
import time
import urllib.error
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions.dates import validate_run_date
from sensorlake.functions.keys import series_data_path, station_list_path, station_record_path
from sensorlake.operators import api_documents
from sensorlake.operators.common import latest_by

log = logging.getLogger("sensorlake")

Transport = Callable[[str, float], tuple[int, str]]
#: Sends requests (with their ``attempt``) and returns one row of ``REPLY`` for each.
Send = Callable[[DataFrame], DataFrame]

REPLY = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("target_id", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),  # null unless the reply is good
    T.StructField("fetched_at", T.TimestampType()),
])
_REQUEST = ["kind", "target_id"]
#: Requests sent before their replies are recorded: what a stop can lose at most.
BATCH = 20_000


class FetchFailed(RuntimeError):
    """Requests stayed unanswered after all attempts."""


def http_transport(url: str, timeout_s: float) -> tuple[int, str]:
    """GET ``url``; returns (status, body text)."""
    try:
        with urllib.request.urlopen(url, timeout=timeout_s) as reply:
            return reply.status, reply.read().decode("utf-8")
    except urllib.error.HTTPError as error:
        return error.code, ""


def http_sender(base_url: str, transport: Transport = http_transport, timeout_s: float = 30.0,
                concurrency: int | None = None) -> Send:
    """Send requests to ``base_url`` from as many tasks as the cluster has cores, or ``concurrency``."""
    def call(batches):
        for pdf in batches:
            rows = []
            for kind, target, path, attempt in zip(pdf["kind"], pdf["target_id"], pdf["path"], pdf["attempt"]):
                try:
                    status, body = transport(base_url + path, timeout_s)
                except Exception as error:  # no reply at all: recorded without a status
                    log.warning("%s: %r", path, error)
                    status, body = None, None
                at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
                rows.append((kind, target, 0, attempt, status, body if status == 200 else None, at))
            out = pd.DataFrame(rows, columns=REPLY.fieldNames())
            yield out.astype({"status": "Int32"})

    def send(requests: DataFrame) -> DataFrame:
        # A stated number of partitions is kept; Spark would merge a small request table into one task.
        tasks = concurrency or requests.sparkSession.sparkContext.defaultParallelism
        return requests.repartition(tasks).mapInPandas(call, REPLY)
    return send


def replies(spark: SparkSession, ledger: str) -> DataFrame:
    """All replies recorded in a ledger."""
    return spark.read.schema(REPLY).parquet(ledger)


def _progress(ledger: DataFrame) -> DataFrame:
    """Per request: attempts so far, the last status and whether a good reply came."""
    return ledger.groupBy(*_REQUEST).agg(
        F.max("attempt").alias("n_attempts"), F.max_by("status", "attempt").alias("status"),
        F.bool_or(F.col("body").isNotNull()).alias("answered"))


def fetch(requests: DataFrame, send: Send, ledger: str, attempts: int = 3, quota: int | None = None,
          backoff_s: float = 1.0, batch: int = BATCH) -> int:
    """Send every request until its first good reply, at most ``attempts`` times; returns how many are left.

    Replies are recorded in ``ledger``, and those already there count: calling
    again after a stop sends only what is left.  ``quota`` ends the call after
    that many replies.  Before a repeated attempt the job waits ``backoff_s``
    longer than before the last.
    """
    spark = requests.sparkSession
    spark.createDataFrame([], REPLY).write.mode("append").parquet(ledger)  # readable before the first reply
    requests = requests.select(*_REQUEST, "path").distinct()
    waited = 1
    while True:
        known = _progress(replies(spark, ledger))
        left = requests.join(known, _REQUEST, "left").where(
            ~F.coalesce("answered", F.lit(False)) & (F.coalesce("n_attempts", F.lit(0)) < attempts)).select(
            *_REQUEST, "path", (F.coalesce("n_attempts", F.lit(0)) + 1).alias("attempt"))
        open_, soonest = left.agg(F.count(F.lit(1)), F.min("attempt")).first()
        if not open_ or quota == 0:
            return open_
        if soonest > waited:
            waited = soonest
            time.sleep(backoff_s * (soonest - 1))
        size = min(batch, open_ if quota is None else quota)
        # First attempts go out before repeated ones.
        send(left.orderBy("attempt", *_REQUEST).limit(size) if size < open_ else left).select(
            *REPLY.fieldNames()).write.mode("append").parquet(ledger)
        quota = None if quota is None else quota - min(size, open_)


def fetch_report(requests: DataFrame, ledger: str) -> DataFrame:
    """``(kind, target_id, n_attempts, status, answered, body)`` of every request, null where never sent."""
    recorded = replies(requests.sparkSession, ledger)
    good = latest_by(recorded.where("body IS NOT NULL"), _REQUEST, ["attempt"]).select(*_REQUEST, "body")
    return requests.select(*_REQUEST).distinct().join(_progress(recorded), _REQUEST, "left").join(
        good, _REQUEST, "left").withColumns({
            "n_attempts": F.coalesce("n_attempts", F.lit(0)), "answered": F.coalesce("answered", F.lit(False))})


def series_report(requests: DataFrame, ledger: str) -> DataFrame:
    """How each series' samples were fetched: attempts, last status, whether answered, and samples received."""
    samples = F.from_json("body", "struct<values:array<variant>>")["values"]
    return fetch_report(requests, ledger).select(
        F.col("target_id").alias("series_id"), "n_attempts", "status", "answered",
        F.coalesce(F.size(samples), F.lit(0)).alias("n_samples"))


def _complete(requests: DataFrame, send: Send, ledger: str, attempts: int, backoff_s: float) -> DataFrame:
    """All good replies to ``requests``; raises ``FetchFailed`` if one is missing."""
    fetch(requests, send, ledger, attempts, backoff_s=backoff_s)
    found = replies(requests.sparkSession, ledger)
    missing = requests.join(found.where("body IS NOT NULL"), _REQUEST, "left_anti")
    if examples := [r.path for r in missing.limit(5).collect()]:
        raise FetchFailed(f"{missing.count()} requests unanswered after {attempts} attempts, such as {examples}")
    return found.where("body IS NOT NULL")


def series_requests(series_ids: DataFrame, run_date: str) -> DataFrame:
    """Requests for one run date's samples of the series in column ``target_id``."""
    return series_ids.select(F.lit("series").alias("kind"), "target_id",
                             series_data_path(F.col("target_id"), F.lit(run_date)).alias("path")).distinct()


def fetch_day(spark: SparkSession, send: Send, run_date: str, ledger_root: str, attempts: int = 3,
              backoff_s: float = 1.0) -> DataFrame:
    """All replies for one run date: the station list, every listed station, every listed series.

    Each round is recorded under ``ledger_root`` before the next one's requests
    are read from it.  Calling again with the same folder after a stop sends
    only what is unanswered; a new folder fetches anew.
    """
    validate_run_date(run_date)
    first = spark.range(1).select(F.lit("list").alias("kind"), F.lit("").alias("target_id"),
                                  station_list_path().alias("path"))
    listing = _complete(first, send, f"{ledger_root}/list", attempts, backoff_s)
    stations = api_documents.listed_stations(listing).select(F.col("station").alias("target_id")).distinct()
    records = _complete(
        stations.select(F.lit("station").alias("kind"), "target_id",
                        station_record_path(F.col("target_id")).alias("path")),
        send, f"{ledger_root}/stations", attempts, backoff_s)
    series = api_documents.record_entries(records).select(F.col("series_id").alias("target_id"))
    data = _complete(series_requests(series, run_date), send, f"{ledger_root}/series", attempts, backoff_s)
    return listing.unionByName(records).unionByName(data)
