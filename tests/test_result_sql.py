"""Each job with a plain-SQL statement of its result must agree with it exactly."""

import pytest

from auditlens import result_sql
from auditlens.plans import jobs
from tests.compare import assert_same

NAMES = sorted(n for n in result_sql.available() if hasattr(jobs, n))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, sf001, result_sql.statement(name))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same(df, odd_dir, result_sql.statement(name))
