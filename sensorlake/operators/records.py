"""Station listings and station records, and the ingest walk over them.

The daily ingest walks the station listing in listing order and, for every
entry, the series of that station's expanded record in record order.  The
walk fixes which document wins a shared raw key, so its order is carried as
columns (``list_pos`` and ``series_pos``) instead of relying on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.keys import raw_object_key
from sensorlake.operators.common import latest_by, to_date


def catalog_entries(catalog: DataFrame, run_date: str | None = None) -> DataFrame:
    """Distinct listing entries ``(listed_on, list_pos)``; whole-row repeats count once.

    A station listed at two positions keeps both entries.
    """
    if run_date is not None:
        catalog = catalog.where(F.col("listed_on") == to_date(run_date))
    return catalog.dropDuplicates(["listed_on", "list_pos"])


def station_records(details: DataFrame, run_date: str | None = None) -> DataFrame:
    """A station's record for a day: per page, the reply with the latest ``fetched_at``.

    A station's pages of a day are dealt out together, so what follows per station and day moves no record again.
    """
    if run_date is not None:
        details = details.where(F.col("fetched_on") == to_date(run_date))
    return latest_by(details.repartition("station_id", "fetched_on"), ["station_id", "fetched_on", "page"], ["fetched_at"])


def record_series(records: DataFrame) -> DataFrame:
    """One row per series entry of each record, in page order then array order.

    ``series_pos`` is the 0-based position in that combined order: a page
    starts where the series of the pages before it end.
    """
    before = (Window.partitionBy("station_id", "fetched_on").orderBy("page")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (
        records.withColumn("_offset", F.coalesce(F.sum(F.size("timeseries")).over(before), F.lit(0)))
        .select("station_id", "fetched_on", "fetched_at", "page", "station_label", "geometry",
                "extra", "_offset", F.posexplode("timeseries").alias("_pos", "ts"))
        .select("station_id", "fetched_on", "fetched_at", "page", "station_label", "geometry",
                "extra", (F.col("_offset") + F.col("_pos")).cast("int").alias("series_pos"),
                F.col("ts.series_id").alias("series_id"), "ts")
    )


def series_map_explode(details: DataFrame, run_date: str) -> DataFrame:
    """Each station record of ``run_date`` as one row per listed series."""
    rows = record_series(station_records(details, run_date))
    return rows.select(
        "station_id", "series_pos", "series_id",
        F.col("ts.feature.id").alias("feature_id"),
        F.col("ts.phenomenon.id").alias("phenomenon_id"),
        F.col("ts.phenomenon.label").alias("phenomenon_label"),
        F.col("ts.category.id").alias("category_id"),
    )


def ingest_walk(catalog: DataFrame, details: DataFrame, run_date: str | None = None) -> DataFrame:
    """Every series the ingest walks: listing entries joined to their records' series.

    Rows carry ``listed_on``, ``list_pos``, ``series_pos`` and the raw document
    key.  Without ``run_date`` every listed day is walked.  The listing side is
    one row per entry, so Spark broadcasts it when its measured size is under
    the broadcast threshold and falls back to a shuffle join otherwise.
    """
    entries = catalog_entries(catalog, run_date).select("listed_on", "list_pos", "station_id")
    series = record_series(station_records(details, run_date))
    walk = entries.join(
        series.withColumnRenamed("fetched_on", "listed_on"), ["listed_on", "station_id"]
    )
    day = F.date_format("listed_on", "yyyy-MM-dd")
    return walk.withColumn(
        "doc_key", raw_object_key(day, F.col("ts.feature.id"), F.col("ts.category.id"))
    )
