"""Physical plans keep the properties the jobs rely on at scale."""

import os

from sensorlake.plans import reports


def _plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_day_filter_reaches_the_scan_and_latest_pick_limits_before_shuffle(
        spark, data_dir, capsys):
    df = reports.series_values_join(spark, os.path.join(data_dir, "sf0.001"), "2024-03-15")
    text = _plan(df, capsys)
    assert "EqualTo(run_date,2024-03-15)" in text
    assert "EqualTo(fetched_on,2024-03-15)" in text
    assert "WindowGroupLimit" in text


def test_station_aggregates_combine_before_the_shuffle(spark, data_dir, capsys):
    text = _plan(reports.station_daily_stats(spark, os.path.join(data_dir, "sf0.001")), capsys)
    assert "partial_avg" in text and "partial_count" in text
