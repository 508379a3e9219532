"""Reports over replies move lists or sums between tasks, not samples as rows."""

import datetime as dt

import pytest

from sensorlake.operators.measures import daily_means_of_replies
from sensorlake.operators.quality import duplicate_samples_report, sample_dedup_latest_fetch
from sensorlake.operators.replies import station_samples
from sensorlake.operators.reviews import validated_averages

END, HOUR, DAY = 1_700_611_200_000, 3_600_000, dt.date(2023, 11, 22)


@pytest.fixture()
def fetches(spark):
    # made-up replies: series 1 is fetched twice, series 2 repeats a time, series 3 measures something else
    def reply(series, hour, *samples):
        return (series, 7, DAY, dt.datetime(2023, 11, 22, hour), [(END + h * HOUR, v) for h, v in samples])
    rows = [reply(1, 1, (-1, 2.0), (0, 4.0)), reply(1, 2, (0, 6.0)), reply(2, 1, (-2, 1.0), (-2, 3.0), (0, None)),
            reply(3, 1, (0, 50.0))]
    return spark.createDataFrame(rows, "series_id long, station_id long, run_date date, fetched_at timestamp, "
                                       "values array<struct<timestamp:long,value:double>>")


@pytest.fixture()
def details(spark):
    # made-up station record
    row = (dt.datetime(2023, 11, 22), 7, 0, [("1", ("5",)), ("2", ("5",)), ("3", ("8",))])
    return spark.createDataFrame([row], "fetched_at timestamp, station_id long, page int, "
                                        "timeseries array<struct<series_id:string,phenomenon:struct<id:string>>>")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_deliveries(fetches):
    report, latest = duplicate_samples_report(fetches), sample_dedup_latest_fetch(fetches)
    for df in (report, latest):  # plans print the last step first
        plan = _plan(df)
        assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")
    assert sorted((r.series_id, r.sample_ts - END, r.deliveries, r.distinct_values) for r in report.collect()) == [
        (1, 0, 2, 2), (2, -2 * HOUR, 2, 2)]
    assert sorted((r.series_id, r.value) for r in latest.where("value is not null").collect()) == [
        (1, 2.0), (1, 6.0), (2, 3.0), (3, 50.0)]


def test_replies_are_summed_before_they_move(spark, fetches, details):
    means = daily_means_of_replies(fetches, details)
    phenomena = spark.createDataFrame([(1, 5), (2, 5), (3, 8)], "series_id long, phenomenon_id long")
    reviews = spark.createDataFrame([(1, END, dt.datetime(2023, 12, 1), 1)],
                                    "series_id long, sample_ts long, flagged_at timestamp, is_invalid int")
    validated = validated_averages(fetches, phenomena, reviews)
    assert _plan(means).rindex("aggregate(") > _plan(means).index("Exchange hashpartitioning(series_id")
    assert _plan(validated).rindex("aggregate(") > _plan(validated).index("Window")
    assert {r.phenomenon_id: r.mean_value for r in means.collect()} == {5: 10 / 3, 8: 50.0}
    assert {r.phenomenon_id: (r.n_values, r.n_rejected, r.provisional_mean, r.validated_mean)
            for r in validated.collect()} == {5: (3, 1, 10 / 3, 2.0), 8: (1, 0, 50.0, 50.0)}


def test_samples_of_one_phenomenon(fetches, details):
    assert [r.value for r in station_samples(fetches, details, phenomenon_id=8).collect()] == [50.0]
