"""Jobs without reference SQL, checked against brute force in Python or
against their stated tolerances."""

import math
import os
from collections import defaultdict

import pytest

from sensorlake.operators.timeseries import iterative_outlier_clipping
from sensorlake.plans import reports


def _tables(data_dir, scale="sf0.001"):
    return os.path.join(data_dir, scale)


def _clip(values):
    kept, passes = list(values), 0
    while True:
        passes += 1
        m = sum(kept) / len(kept)
        sd = math.sqrt(sum((x - m) ** 2 for x in kept) / len(kept))
        nxt = [x for x in kept if abs(x - m) <= 3 * sd]
        if len(nxt) == len(kept):
            return kept, passes
        kept = nxt


def test_clipping_matches_brute_force(spark):
    # made-up replies: a flat day, one spike, and duplicate timestamps
    rows = [
        (1, "2024-03-02", [(1709254800000 + i * 3600000, float(v)) for i, v in
                           enumerate([10, 11, 9, 10, 12, 10, 11, 9, 10, 500, 10, 11])]),
        (2, "2024-03-02", [(1709330400000, 5.0), (1709330400000, 7.0), (1709326800000, None),
                           (1709323200000, float("nan"))]),
    ]
    df = spark.createDataFrame(
        [(s, d, v) for s, d, v in rows],
        "series_id bigint, run_date string, values array<struct<timestamp:bigint,value:double>>"
    ).selectExpr("series_id", "cast(run_date as date) as run_date", "values")
    got = {r.series_id: r for r in iterative_outlier_clipping(df).collect()}
    kept, passes = _clip([10, 11, 9, 10, 12, 10, 11, 9, 10, 500, 10, 11])
    assert got[1].n_kept == len(kept) and got[1].iterations == passes
    assert got[1].clipped_mean == pytest.approx(sum(kept) / len(kept))
    # the later of two elements with one timestamp counts; null and NaN are not valid
    assert got[2].n_kept == 1 and got[2].clipped_mean == 7.0


def test_approx_distinct_within_tolerance(spark, data_dir):
    tables = _tables(data_dir, "sf0.01")
    approx = {(r.run_date, r.phenomenon_id): r.n_series
              for r in reports.approx_distinct_series_per_day(spark, tables).collect()}
    samples = reports._samples(spark, tables).where("value IS NOT NULL AND NOT isnan(value)")
    from pyspark.sql import functions as F
    exact = {(r.run_date, r.phenomenon_id): r.n for r in
             samples.groupBy("run_date", "phenomenon_id")
             .agg(F.count_distinct("series_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_quantiles_rank_tolerance(spark, data_dir):
    tables = _tables(data_dir, "sf0.01")
    got = reports.approx_network_quantiles(spark, tables).collect()
    samples = reports._samples(spark, tables).where("value IS NOT NULL AND NOT isnan(value)")
    from pyspark.sql import functions as F
    from sensorlake.functions.time import utc_month
    values = defaultdict(list)
    for r in samples.select("phenomenon_id", utc_month(F.col("sample_ts")).alias("m"),
                            "value").collect():
        values[(r.phenomenon_id, r.m)].append(r.value)
    for r in got:
        vals = sorted(values[(r.phenomenon_id, r.month)])
        n = len(vals)
        assert r.n_values == n
        for q, p in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == p]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n) + 1


def test_forecast_beats_persistence(spark, data_dir):
    tables = _tables(data_dir, "sf0.01")
    fc = reports.next_day_avg_forecast(spark, tables)
    stats = reports.station_daily_stats(spark, tables).where("mean_value IS NOT NULL")
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    w = Window.partitionBy("station_id", "phenomenon_id").orderBy("run_date")
    actual = stats.select("run_date", "station_id", "phenomenon_id", "mean_value",
                          F.lag("mean_value").over(w).alias("prev"))
    ev = (fc.join(actual, ["run_date", "station_id", "phenomenon_id"])
          .where("run_date BETWEEN '2024-04-21' AND '2024-04-30' AND prev IS NOT NULL"))
    r = ev.agg(F.avg(F.abs(F.col("forecast") - F.col("mean_value"))).alias("model"),
               F.avg(F.abs(F.col("prev") - F.col("mean_value"))).alias("persist")).first()
    assert r.model <= 0.9 * r.persist


def test_last_per_timestamp_keeps_later_element(spark):
    from pyspark.sql import functions as F
    from sensorlake.operators.replies import last_per_timestamp
    # made-up sample lists: repeated times, a null value, an empty and a null list
    df = spark.createDataFrame(
        [([(1, 1.0), (2, 2.0), (1, 3.0), (3, None), (2, 5.0)],), ([],), (None,)],
        "values array<struct<timestamp:bigint,value:double>>")
    got = [r[0] for r in df.select(last_per_timestamp(F.col("values")).alias("v")).collect()]
    assert [tuple(x) for x in got[0]] == [(1, 3.0), (2, 5.0), (3, None)]
    assert got[1] == [] and got[2] is None
