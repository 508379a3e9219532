"""A hand-built run date that exercises the edges of ingest, clean and mart.

All station names, ids and values below are made up for the test.
"""

import datetime as dt

import pytest

from sensorlake.plans import daily

RUN = "2023-11-22"
END_MS = 1_700_611_200_000  # 2023-11-22 00:00 UTC
H = 3_600_000

# station, label, coordinates, [(series, phenomenon, category, samples)]
STATIONS = [
    (101, "North", [4.25, 51.25, float("nan")], [
        (9001, 5, 5, [(-24, 999.0), (-23, 10.0), (-1, None), (0, 20.0), (1, 999.0)]),
        (9003, 8, 8, [(0, 100.0)]),
        (9002, 8, 8, [(0, 40.0)]),
    ]),
    (102, "Liège", [5.5, 50.625], [
        (9004, 5, 5, [(-1, None), (0, None)]),
        (9005, 1, 1, []),
        (9006, 8, 8, [(-1, 1.0), (0, 2.0)]),
        (9007, 8, 80, [(0, -9.0)]),
    ]),
    (103, "Idle", [3.0, 51.0, 12.0], []),
]


def _dim(kind, ident):
    return {"id": str(ident), "label": f"{kind} {ident}"}


def test_malformed_date_is_rejected_before_reading(spark):
    for bad in ("2023-11-2", "2023-02-30", "2023-11-22'; drop table x"):
        with pytest.raises(ValueError):
            daily.ingest_day(spark, "/nonexistent", bad, lake_root="/nonexistent")
