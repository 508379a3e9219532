"""The daily batch: ingest, clean, mart and publish, for one day or a range.

Stages share data only through storage: the raw layer (JSON lines), the
clean and mart layers (Parquet) and the warehouse.  Each stage replaces the
day it writes and nothing else, so rerunning a day is safe.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.dates import date_range, validate_run_date
from sensorlake.functions.keys import WAREHOUSE_TABLE_PREFIX, warehouse_table_name
from sensorlake.operators import api_documents
from sensorlake.operators import clean as clean_ops
from sensorlake.operators import ingest as ingest_ops
from sensorlake.operators.inventory import field_inventory
from sensorlake.operators.marts import station_daily_avg as daily_avg
from sensorlake.operators.records import ingest_walk
from sensorlake.schemas import DIMENSIONS, MART, MART_KEYS
from sensorlake.session import shared_root, use_utc
from sensorlake.sources import api, lake
from sensorlake.sources.tables import ApiTables
from sensorlake.sources.warehouse import Warehouse

log = logging.getLogger("sensorlake")

DEFAULT_RUN_DATE = "2024-03-15"
# Default day for jobs that read the raw archive.
DEFAULT_ARCHIVE_DATE = "2024-02-26"


class DayFailed(RuntimeError):
    """A run date cannot be processed; nothing was written for it."""


def lake_folder(spark: SparkSession, lake_root: str | None) -> str:
    """The lake's folder: the given one, or one in the cluster's shared folder."""
    return shared_root(spark, lake_root, "lake")


def default_warehouse(spark: SparkSession, lake_root: str, warehouse: Warehouse | None = None) -> Warehouse:
    """The given warehouse, or one of Parquet tables in the lake."""
    return warehouse or Warehouse(spark, root=f"{lake_root}/warehouse")


# ---- ingest -------------------------------------------------------------------

#: Replies of a day that stay together when they are dealt out; a task takes several such groups.
REPLIES = 5_000


def ingest_documents(tables: ApiTables, run_date: str | None = None,
                     days: tuple[str, str] | None = None) -> DataFrame:
    """The walk with replies attached, for one run date or a range of them."""
    catalog, details, fetches = tables.station_catalog, tables.station_details, tables.series_fetches
    n_days = 1
    if run_date is not None:
        fetches = fetches.where(F.col("run_date") == F.lit(run_date).cast("date"))
    if days is not None:
        n_days = len(date_range(*days))
        lo, hi = (F.lit(d).cast("date") for d in days)
        catalog = catalog.where(F.col("listed_on").between(lo, hi))
        details = details.where(F.col("fetched_on").between(lo, hi))
        fetches = fetches.where(F.col("run_date").between(lo, hi))
    # Which series survive depends on these fields only.
    keys = details.withColumn("timeseries", F.transform("timeseries", lambda t: F.struct(
        t["series_id"].alias("series_id"), *[F.struct(t[d]["id"].alias("id")).alias(d) for d in ("feature", "category")])))
    last = ingest_ops.last_walked(ingest_walk(catalog, keys, run_date))
    groups = max(1, -(-fetches.count() // (REPLIES * n_days)))
    return ingest_ops.survivors_and_replies(ingest_walk(catalog, details, run_date), last, fetches, groups)


def _raw_result(raw: DataFrame) -> DataFrame:
    """Raw layer lines in the shape of an ingest result."""
    b = F.col("body")
    return raw.select(
        "doc_key", F.col("date"),
        b["properties"]["id"].alias("station_id"),
        b["properties"]["label"].alias("station_label"),
        b["geometry"]["coordinates"].alias("coordinates"),
        "series_id",
        *[b["properties"]["timeseries"][d].alias(d) for d in DIMENSIONS],
        b["properties"]["timeseries"]["values"].alias("values"),
    )


def ingest_day(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE,
               lake_root: str | None = None) -> DataFrame:
    """Build one run date's raw documents from the API tables and store them.

    Fails the day, writing nothing, when a walked series has no reply or a
    reply without values.  Logs the listed stations and walked series
    before duplicate keys are removed.  Returns the stored documents.
    """
    validate_run_date(run_date)
    use_utc(spark)
    root = lake_folder(spark, lake_root)
    tables = ApiTables(spark, tables_dir)
    n_stations = ingest_ops.catalog_entries(tables.station_catalog, run_date).count()
    log.info("ingest %s: %d stations listed", run_date, n_stations)
    ingest_days(tables, [run_date], root, all_or_nothing=True)
    return _raw_result(lake.read_raw(spark, root, [run_date]))


@dataclass(frozen=True)
class Ingested:
    """What the ingest of some days handled."""

    series: int
    failed: dict[str, int]  # days left without documents, and how many series lacked a reply


def ingest_days(tables: ApiTables, days: list[str], root: str, all_or_nothing: bool = False) -> Ingested:
    """Store the raw documents of ``days``, in one job for all of them.

    A day with a walked series that lacks a usable reply is left without
    documents; with ``all_or_nothing`` it raises ``DayFailed`` before anything
    is written.
    """
    day = F.date_format("listed_on", "yyyy-MM-dd")
    if len(days) == 1:
        walked = ingest_documents(tables, days[0])
    else:
        walked = ingest_documents(tables, days=(min(days), max(days))).where(day.isin(days))
    walked = walked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = walked.groupBy(day.alias("day")).agg(
            F.count(F.lit(1)).alias("series"), F.count_if(~F.col("reply_ok")).alias("failed")).collect()
        done = Ingested(sum(r.series for r in stats), {r.day: r.failed for r in stats if r.failed})
        log.info("ingest of %d days: %d series walked", len(days), done.series)
        if done.failed:
            message = "walked series without a usable reply: " + ", ".join(
                f"{n} on {d}" for d, n in sorted(done.failed.items()))
            if all_or_nothing:
                raise DayFailed(message)
            log.warning(message)
        good = walked.where(~day.isin(list(done.failed))) if done.failed else walked
        lake.write_raw(ingest_ops.encode_documents(ingest_ops.raw_documents_of_walk(good)), root, days)
    finally:
        walked.unpersist()
    return done


def ingest_replies(replies: DataFrame, run_date: str, lake_root: str) -> DataFrame:
    """Store one run date's raw documents from API replies, keeping every field of theirs.

    Fails the day, writing nothing, when a walked series has no reply or one
    without values.  Returns ``(doc_key, series_id, body)``, the body as JSON text.
    """
    validate_run_date(run_date)
    spark = use_utc(replies.sparkSession)
    walked = api_documents.walked_series(replies, run_date).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        series, failed = walked.agg(F.count(F.lit(1)), F.count_if(~F.col("answered"))).first()
        log.info("ingest %s: %d series walked", run_date, series)
        if failed:
            raise DayFailed(f"{run_date}: {failed} walked series lack a usable reply")
        lake.write_raw(api_documents.documents(walked, run_date), lake_root, [run_date])
    finally:
        walked.unpersist()
    line = F.from_json("line", "doc_key string, series_id string", {"mode": "FAILFAST"})
    return lake.read_raw_lines(spark, lake_root, [run_date]).select(
        line.alias("head"), api_documents.body_of_line(F.col("line")).alias("body")).select("head.*", "body")


def ingest_day_from_api(spark: SparkSession, base_url: str, run_date: str,
                        lake_root: str | None = None, transport=api.http_transport,
                        concurrency: int | None = None, fetch_id: str | None = None) -> DataFrame:
    """Fetch one run date from the station API on executors, then ingest it.

    Replies are recorded under ``{lake}/landing``.  A fetch that stopped goes on
    where it was if its ``fetch_id`` is given again (the log names it); by
    default everything is fetched anew.
    """
    validate_run_date(run_date)
    use_utc(spark)
    root = lake_folder(spark, lake_root)
    fetch_id = fetch_id or uuid.uuid4().hex
    log.info("ingest %s: fetch id %s", run_date, fetch_id)
    replies = api.fetch_day(spark, api.http_sender(base_url, transport, concurrency=concurrency), run_date,
                            f"{root}/landing/date={run_date}/fetch={fetch_id}")
    return ingest_replies(replies, run_date, root)


def raw_json_encode(spark: SparkSession, tables_dir: str,
                    run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """One run date's raw documents as JSON text with explicit nulls and unknown fields."""
    validate_run_date(run_date)
    use_utc(spark)
    walked = ingest_documents(ApiTables(spark, tables_dir), run_date)
    return ingest_ops.encode_documents(
        ingest_ops.raw_documents_of_walk(walked)).select("doc_key", "body")


# ---- clean --------------------------------------------------------------------

def current_documents(tables: ApiTables, run_date: str | None = None) -> DataFrame:
    """Current archive versions (of one run date), parsed."""
    docs = tables.raw_documents
    if run_date is not None:
        docs = clean_ops.documents_of_day(docs, run_date)
    return clean_ops.parse_bodies(clean_ops.archive_current_versions(docs))


def _with_reason(docs: DataFrame) -> DataFrame:
    """Documents whose body does not parse are set aside; whatever else they hold, the others are cleaned."""
    return docs.withColumn("reason", F.when(~F.col("parsed"), F.lit("unparsable")))


def _report_rejects(counts: dict[str, int], what: str) -> None:
    if counts[lake.SET_ASIDE]:
        log.warning("%s: %d documents set aside", what, counts[lake.SET_ASIDE])


def clean_day(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_ARCHIVE_DATE,
              lake_root: str | None = None) -> DataFrame:
    """Flatten one run date's current raw documents into the clean layer.

    A body that does not parse gives no rows: the document is set aside and
    reported (``lake.read_rejected``), and the others are cleaned.  An empty
    day still writes a readable empty table.  Returns the stored clean rows.
    """
    validate_run_date(run_date)
    use_utc(spark)
    root = lake_folder(spark, lake_root)
    docs = _with_reason(current_documents(ApiTables(spark, tables_dir), run_date))
    counts, _ = lake.write_clean(clean_ops.clean_and_rejected(docs), root, [run_date])
    _report_rejects(counts, run_date)
    return lake.read_clean(spark, root, [run_date])


def clean_days(spark: SparkSession, days: list[str], root: str) -> int:
    """Clean the stored raw documents of ``days``; returns the clean rows written.

    The raw layer keeps a day's documents in few files, so its clean rows are
    written as they are parsed, without a shuffle.
    """
    docs = lake.read_raw(spark, root, days).select(
        F.col("date").alias("run_date"), "doc_key", F.lit(None).cast("long").alias("version_id"),
        F.col("line").alias("body"), F.col("body").alias("doc"), F.lit(None).cast("string").alias("reason"))
    return lake.write_clean(clean_ops.clean_and_rejected(docs, "run_date"), root, days)[0][lake.CLEANED]


def mart_days(spark: SparkSession, days: list[str], root: str) -> int:
    """Average the clean rows of ``days`` into the mart; returns the rows written."""
    return lake.write_mart(daily_avg(lake.read_clean(spark, root, days), by_date=len(days) > 1), root, days)


def publish_days(spark: SparkSession, days: list[str], root: str, warehouse: Warehouse) -> int:
    """Replace the warehouse tables of ``days`` by their mart rows; returns the rows they hold."""
    mart = lake.read_mart(spark, root, days)
    table = F.concat(F.lit(WAREHOUSE_TABLE_PREFIX), F.translate("date", "-", "_"))
    names = [warehouse_table_name(d) for d in days]
    warehouse.replace_tables(warehouse_rows(mart.withColumn("table", table), "table"), names)
    return warehouse.read_tables(names).count()


def mart_day(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_ARCHIVE_DATE,
             lake_root: str | None = None) -> DataFrame:
    """Clean the day, then average its clean rows per station and phenomenon into the mart."""
    root = lake_folder(spark, lake_root)
    clean_day(spark, tables_dir, run_date, root)
    mart_days(spark, [run_date], root)
    return lake.read_mart(spark, root, [run_date]).select(*MART.fieldNames())


def warehouse_rows(mart: DataFrame, *keep: str) -> DataFrame:
    """Mart rows under the warehouse's declared names and types; DATETIME is null."""
    return mart.select(
        F.col("coordinate_x").alias("COORDINATE_X"),
        F.col("coordinate_y").alias("COORDINATE_Y"),
        F.col("station_label").alias("STATION_LABEL"),
        F.col("phenomenon_label").alias("PHENOMENON_LABEL"),
        F.lit(None).cast("timestamp").alias("DATETIME"),
        F.col("average_measurement").alias("AVERAGE_MEASUREMENT"),
        F.col("phenomenon_id").alias("PHENOMENON_ID"),
        F.col("station_id").alias("STATION_ID"),
        *keep,
    )


def egress_day(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_ARCHIVE_DATE,
               lake_root: str | None = None, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish one run date's mart to ``AVG_STATION_MEASUREMENT_yyyy_MM_dd``.

    The table is created if missing and its rows replaced.  Returns the
    table's contents after the write.
    """
    table = warehouse_table_name(run_date)
    root = lake_folder(spark, lake_root)
    mart_day(spark, tables_dir, run_date, root)
    wh = default_warehouse(spark, root, warehouse)
    wh.replace_table(warehouse_rows(lake.read_mart(spark, root, [run_date])), table)
    return wh.read_table(table)


# ---- whole archive ----------------------------------------------------------------

#: Stored versions of documents that one task of an archive job takes; each becomes up to 24 wide rows.
DOCUMENTS = 2_000


def _archive_in_order(tables: ApiTables) -> DataFrame:
    """Current versions of the whole archive, parsed, in the order of their keys.

    Keys begin with the date, so each task holds few dates.  The number of
    tasks follows the number of documents: however well their text compresses,
    the rows of one task fit its memory.
    """
    docs = tables.raw_documents
    ordered = docs.repartitionByRange(max(1, -(-docs.count() // DOCUMENTS)), "doc_key")
    return clean_ops.parse_bodies(clean_ops.archive_current_versions(ordered))


def _archive_rows(tables: ApiTables) -> DataFrame:
    """Clean rows and rejected documents of the whole archive, with the ``run_date`` of their keys."""
    docs = _with_reason(_archive_in_order(tables)).withColumn(
        "run_date", clean_ops.run_date_of_key(F.col("doc_key")))
    return clean_ops.clean_and_rejected(docs, "run_date")


def station_daily_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily average per station and phenomenon over every date of the raw archive.

    Dates with an unparsable current body are left out.  The archive is parsed
    once: sums of all dates are stored, then those of failed dates dropped.
    """
    use_utc(spark)
    sums = _archive_rows(ApiTables(spark, tables_dir)).groupBy("run_date", "outcome", "date", *MART_KEYS).agg(
        F.sum("measurement_value").alias("total"), F.count("measurement_value").alias("n")).checkpoint()
    failed = [r.run_date for r in sums.where("outcome = 'rejected'").select("run_date").distinct().collect()]
    return sums.where(~F.col("run_date").isin(failed)).groupBy("date", *MART_KEYS).agg(
        F.try_divide(F.sum("total"), F.sum("n")).alias("average_measurement"))


def clean_rebuild_from_raw(spark: SparkSession, tables_dir: str,
                           lake_root: str | None = None) -> DataFrame:
    """Rebuild the clean layer for every run date held in the raw archive.

    A date with an unparsable current body fails: it is reported, its clean
    layer stays as it was, and the other dates are replaced.  One whose
    documents hold no samples becomes an empty day.  The archive is parsed and
    written once; only then are the dates that did not fail made current.
    """
    use_utc(spark)
    root = lake_folder(spark, lake_root)
    tables = ApiTables(spark, tables_dir)
    days = {r[0] for r in tables.raw_documents.select(
        clean_ops.run_date_of_key(F.col("doc_key"))).distinct().collect()}
    _, version = lake.write_clean(_archive_rows(tables), root, sorted(days), publish=False)
    failed = lake.days_with_rejects(spark, root, version)
    if failed:
        log.warning("clean rebuild: %d dates failed: %s", len(failed), sorted(failed))
    rebuilt = sorted(days - failed)
    lake.layer(spark, root, lake.CLEAN_LAYER).publish(version, rebuilt)
    return lake.read_clean(spark, root, rebuilt)


def raw_archive_current_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every archived document and its number of versions."""
    use_utc(spark)
    return clean_ops.archive_versions_report(ApiTables(spark, tables_dir).raw_documents)


def raw_document_validation(spark: SparkSession, tables_dir: str,
                            lake_root: str | None = None) -> DataFrame:
    """Check every current raw document and clean the ones that pass.

    Valid documents go to the clean layer.  The others are set aside with
    their reason beside the clean rows of their day (``lake.read_rejected``).
    The result lists every document.
    """
    use_utc(spark)
    root = lake_folder(spark, lake_root)
    tables = ApiTables(spark, tables_dir)
    checked = clean_ops.validate_documents(_archive_in_order(tables)).withColumn(
        "run_date", clean_ops.run_date_of_key(F.col("doc_key")))
    days = {r[0] for r in tables.raw_documents.select(
        clean_ops.run_date_of_key(F.col("doc_key"))).distinct().collect()}
    counts, _ = lake.write_clean(clean_ops.clean_and_rejected(checked, "run_date"), root, sorted(days))
    _report_rejects(counts, "validation")
    rejected = lake.read_rejected(spark, root, sorted(days)).select("doc_key", "reason")
    newest = F.max_by("version_id", F.struct("landed_at", "version_id")).alias("version_id")
    return tables.raw_documents.groupBy("doc_key").agg(newest).join(rejected, "doc_key", "left").select(
        "doc_key", "version_id", F.col("reason").isNull().alias("valid"), "reason")


def raw_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field that occurs in the raw archive, older versions included, with its JSON types and dates."""
    docs = ApiTables(spark, tables_dir).raw_documents
    return field_inventory(docs.select(clean_ops.run_date_of_key(F.col("doc_key")).alias("date"), "body"))
