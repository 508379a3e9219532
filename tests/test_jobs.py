"""The command line: order of the jobs, exit status, and a log that survives failures."""

import os
import subprocess
import sys

import pytest

from sensorlake import jobs
from sensorlake.plans import daily

RUN = daily.DEFAULT_RUN_DATE


def test_failures_end_the_run_and_are_logged(spark, data_dir, scratch, capsys):
    arguments = ["--date", RUN, "--tables", f"{scratch}/nowhere", "--lake", scratch]
    assert jobs.main(arguments) == 1
    row, = jobs.read_log(spark, scratch, RUN).collect()
    assert (row.step, row.job, row.succeeded, row.n_rows) == (1, "ingest", False, None) and "nowhere" in row.error

    def broken():
        raise ValueError("no rows today")  # made up for the test
    assert not jobs.run_jobs(spark, {"one": lambda: 5, "two": broken, "three": lambda: 6}, scratch, RUN)
    log = jobs.read_log(spark, scratch, RUN).orderBy("step").collect()
    assert [(r.job, r.n_rows, r.error) for r in log] == [("one", 5, None), ("two", None, "ValueError: no rows today")]


def test_a_malformed_date_is_rejected_before_any_read(scratch):
    run = subprocess.run([sys.executable, "-m", "sensorlake.jobs", "--date", "2024-3-15", "--tables", "x", "--lake",
                          scratch], capture_output=True, text=True, cwd=os.path.dirname(os.path.dirname(__file__)))
    assert run.returncode == 2 and "date" in run.stderr
    assert os.listdir(scratch) == []
    with pytest.raises(SystemExit):
        jobs.main(["--date", "2024-02-30", "--tables", "x", "--lake", scratch])
