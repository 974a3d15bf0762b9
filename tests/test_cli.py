import os

import pytest

from auditlens.__main__ import available_jobs, main


def test_runner_lists_every_job():
    names = available_jobs()
    assert {"account_creation", "detect_day", "alert_feed", "compact_logs"} <= set(names)


def test_runner_writes_a_job_result(spark, sf0001, workdir):
    out = os.path.join(workdir, "bucket_weakening")
    assert main(["bucket_weakening", sf0001, "--out", out, "--format", "parquet"]) == 0
    assert spark.read.parquet(out).columns[:2] == ["dt", "eventTime"]


def test_runner_rejects_a_day_for_jobs_without_one(sf0001):
    with pytest.raises(SystemExit):
        main(["account_creation", sf0001, "--day", "2026/09/19"])
