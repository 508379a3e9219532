"""The API tables: what the sensor network's endpoints returned.

``station_catalog`` holds the daily station listings, ``station_details`` the
expanded station records, ``series_fetches`` the sample replies,
``raw_documents`` the versioned raw archive, ``published_daily_avg`` the
warehouse contents and ``validation_flags`` expert reviews of samples.  Each
is a Parquet table named ``<name>.parquet`` (a file or a folder of files)
under one directory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators.replies import latest_replies

TABLES = ("station_catalog", "station_details", "series_fetches", "raw_documents",
          "published_daily_avg", "validation_flags")


@dataclass(frozen=True)
class ApiTables:
    """Lazily opened API tables under ``root``."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(f"unknown table {name!r}")
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    @property
    def station_catalog(self) -> DataFrame:
        return self.table("station_catalog")

    @property
    def station_details(self) -> DataFrame:
        return self.table("station_details")

    @property
    def series_fetches(self) -> DataFrame:
        return self.table("series_fetches")

    @property
    def raw_documents(self) -> DataFrame:
        return self.table("raw_documents")

    @property
    def published_daily_avg(self) -> DataFrame:
        return self.table("published_daily_avg")

    @property
    def validation_flags(self) -> DataFrame:
        return self.table("validation_flags")


@dataclass(frozen=True)
class StoredReplies(ApiTables):
    """The API tables with the latest replies kept in a table of their own.

    ``series_fetches`` then holds one reply per series and run date, in buckets
    by series and sorted by series and day.  Reports take this object in place
    of the folder: what they do per series needs no shuffle of replies.
    """

    name: str = ""

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.name) if name == "series_fetches" else super().table(name)


def store_latest_replies(tables: ApiTables, name: str, path: str, buckets: int) -> StoredReplies:
    """Write the latest reply of every series and run date as table ``name`` at ``path``.

    Choose ``buckets`` so that each holds about as much as a shuffle partition
    should.  A later session opens the table with ``open_latest_replies``.
    """
    replies = latest_replies(tables.series_fetches)
    # One task per bucket makes one sorted file per bucket.
    (replies.repartition(buckets, "series_id").write.bucketBy(buckets, "series_id").sortBy("series_id", "run_date")
     .option("path", path).mode("errorifexists").saveAsTable(name))
    return StoredReplies(tables.spark, tables.root, name)


def open_latest_replies(tables: ApiTables, name: str, path: str, buckets: int) -> StoredReplies:
    """Name the stored replies at ``path`` in this session's catalog."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tables.spark.read.parquet(path).schema)
    tables.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY (series_id) "
                     f"SORTED BY (series_id, run_date) INTO {int(buckets)} BUCKETS LOCATION '{path}'")
    return StoredReplies(tables.spark, tables.root, name)
