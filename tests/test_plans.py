"""Plan shape: no job pairs rows without an equality key, and none runs Python per row."""

import inspect

import pytest

from auditlens.plans import jobs

# Jobs that write tables as they run are checked through the transforms they
# call; the rest are planned here as they are.
WRITING = {
    "alert_feed",
    "merge_findings",
    "write_findings_csv",
    "detect_day",
    "detect_backfill",
    "flatten_events",
    "quarantine_bad_logs",
    "compact_logs",
    "dedupe_redelivered_events",
    "creation_chains",
    "role_assumption_paths",
    "principal_behaviour_clusters",
}
PURE = sorted(
    n
    for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in WRITING
)
FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", PURE)
def test_plan_has_no_pairwise_join_or_python(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_detections_read_only_needed_columns(spark, sf0001):
    plan = jobs.bucket_weakening(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(eventSource), EqualTo(eventSource,s3.amazonaws.com)" in plan
    assert "resources" not in plan.split("ReadSchema:")[1].split("\n")[0]
