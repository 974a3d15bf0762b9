"""Bounded-memory estimates for very large trails: distinct addresses, call-count
quantiles, heavy hitters and burst-threshold percentiles.

Every estimate is a mergeable aggregate (HyperLogLog++, Greenwald-Khanna
summaries, frequent-items sketches), so partial results combine map-side and no
group is ever materialised in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.identity import principal
from auditlens.operators.detections import discovery_buckets


def approx_distinct_ips(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per principal and day, calls (exact) and distinct source addresses (HyperLogLog++).

    At ``rsd`` 0.01 the sketch keeps 2^14 registers; small counts are
    answered by linear counting and are practically exact.
    """
    e = events.select("dt", principal().alias("principal"), "sourceIPAddress")
    return e.groupBy("dt", "principal").agg(
        F.count(F.lit(1)).alias("calls"),
        F.approx_count_distinct("sourceIPAddress", rsd).cast("long").alias("approx_ips"),
    )


def approx_api_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per API, quantiles of how many times a principal calls it in a day.

    Daily counts are exact (map-side combined); their quantiles come from
    ``percentile_approx``, whose rank error is at most 1/``accuracy`` of the
    number of daily counts.
    """
    daily = events.groupBy("dt", principal().alias("principal"), "eventSource", "eventName").agg(
        F.count(F.lit(1)).alias("_calls")
    )
    q = F.percentile_approx("_calls", [0.5, 0.9, 0.99], accuracy)
    return (
        daily.groupBy("eventSource", "eventName")
        .agg(F.count(F.lit(1)).alias("groups"), q.alias("_q"))
        .select(
            "eventSource",
            "eventName",
            "groups",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
        )
    )


def heavy_hitter_principals(events: DataFrame, min_share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Per day, the principals making at least ``min_share`` of all calls, with estimated counts.

    A frequent-items sketch per day keeps at most ``tracked`` callers, however
    many there are, and sketches of several tasks merge. It never counts a
    caller too low, and too high by at most 3.5 / (4/3 * ``tracked``) of the
    day's calls (0.03 % here). So every caller with that share is reported,
    and none that is below it by more than the error. With fewer callers than
    ``tracked`` the counts are exact. Calls without a principal count in the
    day total only.
    """
    most = int(1.1 / min_share) + 2  # no more callers can have that share, even as estimated
    top = F.call_function("approx_top_k", principal(), F.lit(most), F.lit(tracked))
    days = events.groupBy("dt").agg(F.count(F.lit(1)).alias("day_rows"), top.alias("_top"))
    return (
        days.select("dt", "day_rows", F.inline("_top"))
        .where(F.col("item").isNotNull() & (F.col("count") >= F.lit(min_share) * F.col("day_rows")))
        .select("dt", F.col("item").alias("principal"), F.col("count").alias("est_calls"), "day_rows")
    )


def burst_threshold_baseline(events: DataFrame) -> DataFrame:
    """Percentiles of distinct read APIs per (principal, address, bucket) group, per day
    and over all days (the row with NULL dt), to set the discovery threshold.

    The values are small integers bounded by the API vocabulary, so the exact
    discrete percentile keeps one counter per distinct value and is as cheap
    as an estimate.
    """
    groups = discovery_buckets(events).where(F.col("bucket_start").isNotNull())

    def pct(p: float):
        return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY distinct_apis)").cast("long")

    return groups.rollup("dt").agg(
        F.count(F.lit(1)).alias("buckets"),
        pct(0.5).alias("p50"),
        pct(0.9).alias("p90"),
        pct(0.99).alias("p99"),
    )
