"""Report jobs over the API tables.

Each job takes ``(spark, tables_dir)`` plus keyword parameters and returns a
DataFrame.  Jobs that read "the samples" use the in-window samples of the
latest reply per series and run date (see ``sensorlake.operators.replies``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.dates import validate_run_date
from sensorlake.functions.time import epoch_ms_to_timestamp, utc_datetime_text
from sensorlake.operators import measures, quality, stations, timeseries
from sensorlake.operators import clean as clean_ops
from sensorlake.operators import ingest as ingest_ops
from sensorlake.operators import records as record_ops
from sensorlake.operators.replies import in_window, last_per_timestamp, latest_replies, reply_samples, station_samples
from sensorlake.plans.daily import DEFAULT_RUN_DATE, ingest_documents, lake_folder
from sensorlake.session import use_utc
from sensorlake.sources import lake
from sensorlake.sources.snapshots import PartedTable
from sensorlake.sources.tables import ApiTables

# 2024-04-15 00:00 UTC, the default instant for as-of lookups.
DEFAULT_AS_OF_MS = 1_713_139_200_000


def _tables(spark: SparkSession, tables_dir: str | ApiTables) -> ApiTables:
    """The tables of a folder; reports also take opened tables, such as stored replies."""
    use_utc(spark)
    return tables_dir if isinstance(tables_dir, ApiTables) else ApiTables(spark, tables_dir)


def _samples(spark: SparkSession, tables_dir: str, dedup: bool = False) -> DataFrame:
    t = _tables(spark, tables_dir)
    return station_samples(t.series_fetches, t.station_details, dedup=dedup)


def _series_samples(spark: SparkSession, tables_dir: str, dedup: bool = True) -> DataFrame:
    """Samples without the phenomenon lookup (for per-series reports)."""
    t = _tables(spark, tables_dir)
    return reply_samples(latest_replies(t.series_fetches), dedup=dedup)


# ---- ingest building blocks, one run date -----------------------------------------

def station_catalog_scan(spark, tables_dir, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The stations of one listing in listing order, repeated positions kept."""
    validate_run_date(run_date)
    return stations.station_catalog_scan(_tables(spark, tables_dir).station_catalog, run_date)


def series_map_explode(spark, tables_dir, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Each station record of one run date as one row per listed series."""
    validate_run_date(run_date)
    return record_ops.series_map_explode(_tables(spark, tables_dir).station_details, run_date)


def series_values_join(spark, tables_dir, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Every listed series of one run date with its latest reply, marked ok or not."""
    validate_run_date(run_date)
    t = _tables(spark, tables_dir)
    rows = record_ops.record_series(record_ops.station_records(t.station_details, run_date))
    rows = rows.select("station_id", "series_pos", "series_id",
                       F.col("fetched_on").alias("listed_on"))
    joined = ingest_ops.attach_replies(rows, t.series_fetches, run_date)
    return joined.select("station_id", "series_pos", "series_id", "status", "values", "reply_ok")


def time_window_filter(spark, tables_dir, run_date: str = DEFAULT_RUN_DATE,
                       end_ms: int | None = None, duration_ms: int | None = None) -> DataFrame:
    """Every reply of one run date with values, cut to the samples inside the window."""
    from sensorlake.functions.time import DEFAULT_WINDOW_MS
    from sensorlake.operators.replies import in_window
    validate_run_date(run_date)
    t = _tables(spark, tables_dir)
    return (t.series_fetches.where((F.col("run_date") == F.lit(run_date).cast("date"))
                                   & F.col("values").isNotNull())
            .select("series_id", "fetched_at", "status",
                    in_window(F.col("values"), F.col("run_date"), end_ms,
                              DEFAULT_WINDOW_MS if duration_ms is None else duration_ms).alias("values")))


def raw_key_last_wins(spark, tables_dir, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Per raw document key of one run date: the winning series and how many competed."""
    validate_run_date(run_date)
    t = _tables(spark, tables_dir)
    walk = record_ops.ingest_walk(t.station_catalog, t.station_details, run_date)
    return ingest_ops.key_candidates(walk)


def ingest_counts(spark, tables_dir, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Listed stations, walked series and distinct document keys of one run date."""
    validate_run_date(run_date)
    t = _tables(spark, tables_dir)
    return ingest_ops.ingest_counts(t.station_catalog, t.station_details, run_date)


def fetch_requests_build(spark, tables_dir, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The API requests one run date needs."""
    validate_run_date(run_date)
    t = _tables(spark, tables_dir)
    return ingest_ops.fetch_requests(t.station_catalog, t.station_details, run_date)


def phenomenon_filter(spark, tables_dir, run_date: str = DEFAULT_RUN_DATE,
                      phenomena: tuple[int, ...] = stations.DEFAULT_PHENOMENA) -> DataFrame:
    """One run date's listed series restricted to chosen phenomena."""
    validate_run_date(run_date)
    return stations.phenomenon_filter(_tables(spark, tables_dir).station_details, run_date,
                                      phenomena)


def stations_near_filter(spark, tables_dir, run_date: str = DEFAULT_RUN_DATE,
                         lon: float = 4.35, lat: float = 50.85,
                         radius_km: float = 50.0) -> DataFrame:
    """Stations of one listing within a radius of a point (default: 50 km of Brussels)."""
    validate_run_date(run_date)
    return stations.stations_near(_tables(spark, tables_dir).station_catalog, run_date,
                                  lon, lat, radius_km)


# ---- whole-table reports ------------------------------------------------------------

def datetime_string(spark, tables_dir) -> DataFrame:
    """Every distinct sample time as UTC text and as a timestamp."""
    t = _tables(spark, tables_dir)
    ts = (t.series_fetches.where(F.col("values").isNotNull())
          .select(F.explode("values.timestamp").alias("sample_ts")).distinct())
    return ts.select("sample_ts", utc_datetime_text(F.col("sample_ts")).alias("datetime_text"),
                     epoch_ms_to_timestamp(F.col("sample_ts")).alias("datetime"))


def key_collision_report(spark, tables_dir) -> DataFrame:
    """Raw keys shared by several series on any run date, and the samples lost to them."""
    t = _tables(spark, tables_dir)
    walked = ingest_ops.attach_replies(
        record_ops.ingest_walk(t.station_catalog, t.station_details), t.series_fetches)
    from sensorlake.operators.replies import in_window
    n_in = F.when(F.col("reply_ok"), F.size(in_window(F.col("values"), F.col("listed_on"))))
    per_series = walked.select("listed_on", "doc_key", "series_id", "list_pos", "series_pos",
                               F.coalesce(n_in, F.lit(0)).alias("n"))
    winners = ingest_ops.key_winners(per_series).select(
        "doc_key", F.col("series_id").alias("winner_series_id"))
    shared = per_series.groupBy("listed_on", "doc_key").agg(
        F.count_distinct("series_id").alias("n_series")).where(F.col("n_series") >= 2)
    losers = (per_series.join(shared.select("doc_key"), "doc_key", "left_semi")
              .join(winners, "doc_key")
              .where(F.col("series_id") != F.col("winner_series_id"))
              .groupBy("doc_key", "series_id").agg(F.max("n").alias("n")))
    lost = losers.groupBy("doc_key").agg(
        F.array_sort(F.collect_list("series_id")).alias("lost_series"),
        F.sum("n").cast("bigint").alias("lost_samples"))
    return (shared.join(winners, "doc_key").join(lost, "doc_key")
            .select(F.col("listed_on").alias("run_date"), "doc_key", "winner_series_id",
                    "lost_series", "lost_samples"))


def orphan_fetches(spark, tables_dir) -> DataFrame:
    """Replies for series that the named station's records did not list on the run date."""
    t = _tables(spark, tables_dir)
    return quality.orphan_fetches(t.series_fetches, t.station_details)


def series_without_fetch(spark, tables_dir) -> DataFrame:
    """Walked series without a usable reply, per run date: the reasons ingest days fail."""
    t = _tables(spark, tables_dir)
    walk = record_ops.ingest_walk(t.station_catalog, t.station_details)
    return quality.series_without_fetch(walk, t.series_fetches)


def series_completeness_daily(spark, tables_dir) -> DataFrame:
    """Per series and run date: how many of the 24 hourly values the latest reply delivered."""
    return quality.series_completeness_daily(_tables(spark, tables_dir).series_fetches)


def duplicate_samples_report(spark, tables_dir) -> DataFrame:
    """Samples delivered more than once across replies, and whether the deliveries disagree."""
    return quality.duplicate_samples_report(_tables(spark, tables_dir).series_fetches)


def sample_dedup_latest_fetch(spark, tables_dir) -> DataFrame:
    """One value per series and sample time, from the most recent reply that delivered it."""
    return quality.sample_dedup_latest_fetch(_tables(spark, tables_dir).series_fetches)


def late_fetch_report(spark, tables_dir, lateness_hours: float = 24.0) -> DataFrame:
    """Series-days whose first usable reply came after the next day's run plus a grace period, or never."""
    return quality.late_fetch_report(_tables(spark, tables_dir).series_fetches, lateness_hours)


#: Replies whose samples one task stores in the clean layer, each up to 24 wide rows.
REPLIES = 20_000


def sample_validation_quarantine(spark, tables_dir, lake_root: str | None = None) -> DataFrame:
    """Accept or quarantine every sample by rule.

    Accepted samples replace their run dates in the clean layer.  The others go
    to the table ``{lake}/quarantine`` with the first rule they broke.  The
    latest replies are chosen once and stored in ``{lake}/latest_replies``;
    everything else is read from there.  Samples become rows where they are
    written, so that only replies are shuffled.
    """
    root = lake_folder(spark, lake_root)
    tables = _tables(spark, tables_dir)
    # dealt out by series, replies meet both their later versions and the record of their series
    latest = latest_replies(tables.series_fetches.repartition("series_id"))
    replies = latest.where(F.col("values").isNotNull()).join(
        clean_ops.series_records(tables.station_details).hint("merge"), "series_id", "left").select(
        "series_id", "station_id", "run_date", "fetched_at", "record",
        last_per_timestamp(in_window(F.col("values"), F.col("run_date"))).alias("values"))
    held = PartedTable(spark, f"{root}/latest_replies", "part")
    version = held.new_version()
    replies.write.parquet(held.folder(version, "all"))
    held.publish(version, ["all"])
    stored = held.read_version(replies.schema, version).drop("part")

    def checked(of: DataFrame, *keep: str) -> DataFrame:
        return quality.sample_validation(reply_samples(of, keep=("series_id", "station_id", "run_date", "fetched_at", *keep)))

    samples = checked(stored)
    quarantine = PartedTable(spark, f"{root}/quarantine", "accepted")
    version = quarantine.new_version()
    samples.where(~F.col("accepted")).select(
        "series_id", "sample_ts", "value", "reason", "station_id", "run_date", "fetched_at").write.parquet(
        quarantine.folder(version, "false"))
    quarantine.publish(version, ["false"])
    days = sorted(r.day for r in samples.where("accepted").select(
        F.date_format("run_date", "yyyy-MM-dd").alias("day")).distinct().collect())
    dealt = stored.repartitionByRange(max(1, -(-stored.count() // REPLIES)), "run_date", "record.ts.phenomenon.id", "station_id")
    lake.write_clean(clean_ops.clean_rows_of_samples(checked(dealt, "record").where("accepted")), root, days)
    return samples.select("series_id", "sample_ts", "value", "accepted", "reason")


def stuck_sensor_detection(spark, tables_dir, min_length: int = 6) -> DataFrame:
    """Runs of at least ``min_length`` hourly samples with exactly the same value."""
    return quality.stuck_sensor_runs(_tables(spark, tables_dir).series_fetches, min_length)


def gap_islands_per_series(spark, tables_dir) -> DataFrame:
    """Runs of missing whole hours between each series' first and last valid value."""
    return quality.gap_islands(_tables(spark, tables_dir).series_fetches)


def rolling_24h_mean(spark, tables_dir) -> DataFrame:
    """Trailing 24-hour mean of valid values at every sample of every series."""
    return timeseries.rolling_24h_mean(_series_samples(spark, tables_dir))


def consecutive_sample_delta(spark, tables_dir) -> DataFrame:
    """Time gap and value change from each sample's predecessor in its series."""
    return timeseries.consecutive_sample_delta(_series_samples(spark, tables_dir))


def missing_hour_interpolation(spark, tables_dir, max_gap_hours: int = 3) -> DataFrame:
    """Linear fill of short gaps in hourly series between surrounding valid values."""
    return timeseries.missing_hour_interpolation(_series_samples(spark, tables_dir),
                                                 max_gap_hours)


def latest_value_per_series(spark, tables_dir, as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Each series' most recent valid value measured at or before ``as_of_ms``."""
    return timeseries.latest_value_per_series(_series_samples(spark, tables_dir), as_of_ms)


def iterative_outlier_clipping(spark, tables_dir) -> DataFrame:
    """Robust daily mean per series by repeated three-sigma clipping."""
    t = _tables(spark, tables_dir)
    return timeseries.iterative_outlier_clipping(latest_replies(t.series_fetches))


def station_daily_stats(spark, tables_dir) -> DataFrame:
    """Per run date, station and phenomenon: sample, null and NaN counts, min, max and mean."""
    return measures.station_daily_stats(_samples(spark, tables_dir))


def phenomenon_daily_network_avg(spark, tables_dir) -> DataFrame:
    """Network-wide daily level per phenomenon: mean of station means and mean of samples."""
    return measures.phenomenon_daily_network_avg(_samples(spark, tables_dir))


def pollutant_pair_correlation(spark, tables_dir, a: int = 5, b: int = 6001) -> DataFrame:
    """Per station, Pearson correlation of two phenomena over the hours both were measured."""
    return measures.pollutant_pair_correlation(_samples(spark, tables_dir), a, b)


def station_day_wide(spark, tables_dir) -> DataFrame:
    """Per run date and station, daily means of the five main pollutants side by side."""
    return measures.station_day_wide(_samples(spark, tables_dir))


def threshold_exceedance_hours(spark, tables_dir, phenomenon_id: int = 5,
                               threshold: float = 50.0) -> DataFrame:
    """Per run date and station, hours at which a phenomenon exceeded a threshold."""
    return measures.threshold_exceedance_hours(_samples(spark, tables_dir), phenomenon_id,
                                               threshold)


def station_monthly_avg(spark, tables_dir) -> DataFrame:
    """Monthly mean of each phenomenon at each station over the whole reply span."""
    return measures.station_monthly_avg(_samples(spark, tables_dir))


def mart_rollup(spark, tables_dir) -> DataFrame:
    """Sample counts and means at station-day, phenomenon-day, phenomenon and overall level."""
    return measures.mart_rollup(_samples(spark, tables_dir))


def top_stations_per_pollutant_day(spark, tables_dir, k: int = 10) -> DataFrame:
    """The ``k`` stations with the highest daily mean per phenomenon and run date."""
    return measures.top_stations_per_pollutant_day(_samples(spark, tables_dir), k)


def hourly_network_profile(spark, tables_dir) -> DataFrame:
    """Average daily cycle of each phenomenon across the network by UTC hour."""
    return measures.hourly_network_profile(_samples(spark, tables_dir))


def approx_distinct_series_per_day(spark, tables_dir) -> DataFrame:
    """Approximate count of series delivering valid values, per run date and phenomenon."""
    return measures.approx_distinct_series_per_day(_samples(spark, tables_dir))


def approx_network_quantiles(spark, tables_dir) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per phenomenon and month."""
    return measures.approx_network_quantiles(_samples(spark, tables_dir))


def approx_daily_percentiles(spark, tables_dir) -> DataFrame:
    """Approximate median and 95th percentile per station, phenomenon and run date."""
    return measures.approx_daily_percentiles(_samples(spark, tables_dir))


def local_day_avg(spark, tables_dir, tz: str = "Europe/Brussels") -> DataFrame:
    """Averages per station, phenomenon and calendar day in time zone ``tz``."""
    from sensorlake.operators.marts import local_day_avg as local_avg
    return local_avg(_samples(spark, tables_dir), tz)


# ---- station listings ---------------------------------------------------------------

def station_relocation_report(spark, tables_dir) -> DataFrame:
    """Each change of a station's listed position, with the distance moved."""
    return stations.station_relocations(_tables(spark, tables_dir).station_catalog)


def station_label_conflicts(spark, tables_dir) -> DataFrame:
    """Stations whose labels vary only cosmetically versus stations really renamed."""
    return stations.station_label_conflicts(_tables(spark, tables_dir).station_catalog)


def station_dimension_history(spark, tables_dir) -> DataFrame:
    """Versioned station dimension with a validity range per label and position."""
    return stations.station_dimension_history(_tables(spark, tables_dir).station_catalog)


def station_phenomenon_coverage(spark, tables_dir) -> DataFrame:
    """Which phenomena each station offers, with series counts and listed days."""
    return stations.station_phenomenon_coverage(_tables(spark, tables_dir).station_details)


def series_listing_changes(spark, tables_dir) -> DataFrame:
    """Series each station adds or drops from one record day to the next."""
    return stations.series_listing_changes(_tables(spark, tables_dir).station_details)


# ---- spatial -------------------------------------------------------------------------

def station_nearest_neighbors(spark, tables_dir, k: int = 3) -> DataFrame:
    """For every station, its ``k`` nearest other stations by great-circle distance."""
    from sensorlake.operators.spatial import nearest_neighbors
    pos = stations.current_positions(_tables(spark, tables_dir).station_catalog)
    nn = nearest_neighbors(pos.withColumnRenamed("station_id", "id"), k)
    return nn.select(F.col("id").alias("station_id"), "rank", "neighbor_id", "distance_km")


def spatial_idw_estimate(spark, tables_dir, radius_km: float = 50.0) -> DataFrame:
    """Each station's daily mean next to an inverse-distance estimate from its neighbours."""
    from sensorlake.operators.spatial import idw_estimates
    t = _tables(spark, tables_dir)
    means = measures.daily_means_of_replies(t.series_fetches, t.station_details)
    return idw_estimates(means, stations.current_positions(t.station_catalog), radius_km)


def pollution_episode_components(spark, tables_dir, phenomenon_id: int = 5,
                                 threshold: float = 50.0, radius_km: float = 25.0) -> DataFrame:
    """Stations exceeding a threshold on the same day, grouped into connected episodes."""
    from sensorlake.operators.spatial import connected_components, pairs_within
    t = _tables(spark, tables_dir)
    means = measures.daily_means_of_replies(t.series_fetches, t.station_details)
    exceed = (means.where((F.col("phenomenon_id") == phenomenon_id)
                          & (F.col("mean_value") > threshold))
              .join(stations.current_positions(t.station_catalog), "station_id")
              .select("run_date", F.col("station_id").alias("id"), "x", "y").checkpoint())  # read several times below
    links = pairs_within(exceed, exceed, radius_km, keys=("run_date",)).select(
        "run_date", F.col("l_id").alias("src"), F.col("r_id").alias("dst"))
    labels = connected_components(exceed.select("run_date", "id"), links, "run_date")
    sizes = labels.groupBy("run_date", "label").agg(F.count(F.lit(1)).alias("episode_size"))
    return labels.join(sizes, ["run_date", "label"]).select(
        "run_date", F.col("id").alias("station_id"), F.col("label").alias("episode_id"),
        "episode_size")


# ---- models --------------------------------------------------------------------------

# Reviews before 2024-04-16 00:00 UTC train the classifier; later ones test it.
CLASSIFIER_CUTOFF_MS = 1_713_225_600_000


def next_day_avg_forecast(spark, tables_dir, first_day: str = "2024-03-08",
                          last_day: str = "2024-04-30") -> DataFrame:
    """Forecast each station's next-day mean of each phenomenon from earlier days."""
    from sensorlake.operators.models import next_day_forecast
    stats = measures.station_daily_stats(_samples(spark, tables_dir))
    return next_day_forecast(stats.select("run_date", "station_id", "phenomenon_id",
                                          "mean_value"), first_day, last_day)


def station_profile_clustering(spark, tables_dir, phenomenon_id: int = 5,
                               k: int = 4) -> DataFrame:
    """Cluster stations by their average daily cycle of a pollutant."""
    from sensorlake.operators.models import profile_clusters
    t = _tables(spark, tables_dir)
    return profile_clusters(station_samples(t.series_fetches, t.station_details, phenomenon_id=phenomenon_id),
                            phenomenon_id, k)


def invalid_sample_classifier(spark, tables_dir, lake_root: str | None = None) -> DataFrame:
    """Score every valid sample with the probability that a reviewer rejects it.

    The model is trained on reviews before 2024-04-16, evaluated on later
    ones (the area under the ROC curve is logged and stored beside the
    model) and kept under ``{lake}/models/invalid_sample``.
    """
    from sensorlake.operators.models import invalid_scores
    from sensorlake.operators.replies import valid_samples
    from sensorlake.operators.sequences import latest_series_days
    root = lake_folder(spark, lake_root)
    t = _tables(spark, tables_dir)
    days = latest_series_days(t.series_fetches, valid_samples(F.col("values"), F.col("run_date")))
    scored, auc = invalid_scores(days, t.validation_flags, CLASSIFIER_CUTOFF_MS,
                                        f"{root}/models/invalid_sample")
    spark.createDataFrame([(float(auc),)], "held_out_auc double").write.mode("overwrite").json(
        f"{root}/models/invalid_sample_metrics")
    return scored


def missing_value_imputation_model(spark, tables_dir, radius_km: float = 25.0) -> DataFrame:
    """Estimates for every missing or invalid hourly value, days whose latest reply failed included.

    Series without any valid value get none.
    """
    from sensorlake.operators.common import is_valid_value
    from sensorlake.operators.models import hourly_slots, impute_missing_hours, near_means
    t = _tables(spark, tables_dir)
    replies = latest_replies(t.series_fetches)
    samples = station_samples(t.series_fetches, t.station_details, dedup=True).where(
        is_valid_value(F.col("value")))
    near = near_means(samples, replies, stations.current_positions(t.station_catalog), radius_km)
    return impute_missing_hours(hourly_slots(replies), samples, near=near)


def fetch_status_daily(spark, tables_dir) -> DataFrame:
    """Per run date: how many replies failed, how many series needed retries or never succeeded."""
    return quality.fetch_status_daily(_tables(spark, tables_dir).series_fetches)


def series_revision_report(spark, tables_dir) -> DataFrame:
    """Samples that a later re-fetch of a series-day revised, with the size of the change."""
    return quality.series_revisions(_tables(spark, tables_dir).series_fetches)


def station_hour_wide_export(spark, tables_dir) -> DataFrame:
    """Hourly values of the five main pollutants side by side per station."""
    return measures.station_hour_wide(_samples(spark, tables_dir))
