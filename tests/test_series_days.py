"""Reports on the order of a series' samples shuffle replies once, and join up what crosses midnight."""

import datetime as dt
from sensorlake.operators.quality import gap_islands, stuck_sensor_runs

END, HOUR, DAY = 1_700_611_200_000, 3_600_000, dt.date(2023, 11, 22)


def _replies(spark):
    # made-up replies: a value stuck over midnight, a revised day, and a day without a reply
    def reply(day, fetched, *samples):
        return (1, DAY + dt.timedelta(day), dt.datetime(2023, 12, fetched), [(END + h * HOUR, v) for h, v in samples])
    rows = [reply(0, 1, (-2, 5.0), (-1, 7.0), (0, 7.0)), reply(1, 1, (1, 1.0)),
            reply(1, 2, (1, 7.0), (2, 7.0), (3, 8.0), (5, float("nan"))), reply(3, 1, (49, 8.0))]
    return spark.createDataFrame(
        rows, "series_id long, run_date date, fetched_at timestamp, values array<struct<timestamp:long,value:double>>")


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_runs_and_gaps_across_days(spark):
    runs, gaps = stuck_sensor_runs(_replies(spark), 3), gap_islands(_replies(spark))
    assert _shuffles(runs) == _shuffles(gaps) == 1
    assert [tuple(r) for r in runs.collect()] == [(1, END - HOUR, END + 2 * HOUR, 4, 7.0)]
    assert [tuple(r) for r in gaps.collect()] == [(1, END + 4 * HOUR, END + 48 * HOUR, 45)]
