"""Estimating and learning jobs, checked against brute force over the sample tables."""

import math

from pyspark.sql import functions as F

from auditlens.functions.identity import principal
from auditlens.operators import clusters, detections, sketches
from auditlens.sources import tables


def _events(spark, folder):
    return tables.trail_events(spark, folder)


def test_approx_distinct_ips_within_tolerance(spark, sf001):
    events = _events(spark, sf001)
    approx = {(r.dt, r.principal): (r.calls, r.approx_ips) for r in sketches.approx_distinct_ips(events).collect()}
    exact = (
        events.groupBy("dt", principal().alias("principal"))
        .agg(F.count(F.lit(1)).alias("calls"), F.countDistinct("sourceIPAddress").alias("ips"))
        .collect()
    )
    assert len(approx) == len(exact)
    for r in exact:
        calls, est = approx[(r.dt, r.principal)]
        assert calls == r.calls
        tolerance = 1 if r.ips < 20 else 0.05 * r.ips
        assert abs(est - r.ips) <= tolerance


def test_api_quantiles_rank_error(spark, sf001):
    events = _events(spark, sf001)
    daily = (
        events.groupBy("dt", principal().alias("principal"), "eventSource", "eventName")
        .agg(F.count(F.lit(1)).alias("c"))
        .toPandas()
    )
    got = sketches.approx_api_quantiles(events).toPandas()
    assert len(got) == daily.groupby(["eventSource", "eventName"], dropna=False).ngroups
    for _, row in got.iterrows():
        mask = (daily.eventSource == row.eventSource) & (daily.eventName == row.eventName)
        values = sorted(daily[mask].c)
        n = len(values)
        assert row.groups == n
        slack = max(1, math.floor(0.01 * n))
        for p, q in ((50, row.p50), (90, row.p90), (99, row.p99)):
            exact_rank = math.ceil(p / 100 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= slack


def test_heavy_hitters_keep_their_limits_with_more_callers_than_tracked(spark):
    # Made-up traffic: 60,000 callers with one call each around three busy ones, and calls without a caller.
    n = 200_000
    busy = "CASE WHEN id < 2000 THEN 'one-percent' WHEN id < 3780 THEN 'just-below' WHEN id < 43780 THEN 'hot' WHEN id < 100000 THEN NULL ELSE concat('u', id % 60000) END"
    rows = spark.range(0, n, 1, 8).selectExpr("'2026/09/19' AS dt", f"named_struct('userName', {busy}, 'arn', CAST(NULL AS STRING)) AS userIdentity")
    got = {r.principal: r for r in sketches.heavy_hitter_principals(rows.repartition(16)).collect()}
    assert set(got) == {"one-percent", "hot"}
    assert all(r.day_rows == n for r in got.values())
    assert abs(got["one-percent"].est_calls - 2000) <= n // 1000 and abs(got["hot"].est_calls - 40000) <= n // 1000


def test_burst_threshold_baseline_matches_brute_force(spark, sf001):
    events = _events(spark, sf001)
    groups = detections.discovery_buckets(events).where(F.col("bucket_start").isNotNull()).toPandas()
    got = {r.dt: r for r in sketches.burst_threshold_baseline(events).collect()}

    def disc(values, p):
        values = sorted(values)
        return values[math.ceil(p * len(values)) - 1]

    for day, part in list(groups.groupby("dt")) + [(None, groups)]:
        row = got[day]
        assert row.buckets == len(part)
        assert (row.p50, row.p90, row.p99) == tuple(disc(part.distinct_apis, p) for p in (0.5, 0.9, 0.99))


def test_behaviour_clusters_cover_every_principal(spark, sf001):
    events = _events(spark, sf001)
    out = clusters.principal_behaviour_clusters(events).toPandas()
    principals = events.select(principal().alias("p")).where("p IS NOT NULL").distinct().count()
    assert len(out) == principals and out.principal.is_unique
    assert (out.distance >= 0).all()
    assert out.groupby("cluster").principal.count().to_dict() == out.groupby("cluster").peers.first().to_dict()
