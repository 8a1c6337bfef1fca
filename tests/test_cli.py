"""The command-line runner."""

import tempfile

from clicktally.__main__ import available_jobs, main

from tests.conftest import data_dir


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "daily_counters" in listed and "consumer_lag" in listed
    assert not {"parsed_log", "line_clicks"} & set(listed)
    assert set(listed) == set(available_jobs())


def test_runs_a_job_and_writes_it(spark):
    out = tempfile.mkdtemp(prefix="cli-") + "/daily"
    assert main(["daily_category_clicks", data_dir("sf0.001"), out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["day", "category_id", "clicks"]
    assert written.count() > 0
