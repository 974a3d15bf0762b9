"""Jobs over time order: trail sequences, blind windows, sessions, login guessing,
background pollers, sliding bursts and events recorded after a stop.

No window here orders a whole key. Where a group can be as large as a hot
caller's or a shared trail's whole history (trail sequences, sessions, poll
gaps), time is first cut into buckets so each task sees one bucket of one
key, and only one summary row per bucket crosses bucket edges. Range
conditions (sign-ins after failures, events after a stop) are equi-joins on
time buckets with a range residual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions.identity import principal
from auditlens.functions.time import bucket_start, event_time, seconds_between
from auditlens.operators.detections import (
    DISCOVERY_NOISE_NAMES,
    DISCOVERY_NOISE_SOURCES,
    burst_aggregates,
    burst_label,
    discovery_reads,
    logging_impairment,
    trail_control_events,
)
from auditlens.operators.ordering import first_later_match, with_neighbours
from auditlens.operators.profiles import console_logins


def trail_event_sequence(events: DataFrame) -> DataFrame:
    """Every trail-control call with its previous and next call on the same trail,
    across days. Ordering runs per (trail, hour) with links between hours, so a
    busy shared trail is never sorted in one task."""
    kept = trail_control_events(events)
    out = with_neighbours(kept, ["trail_name"], "event_time", "eventId", ["event_time", "eventName"])
    return out.select(
        "dt",
        "event_time",
        "eventName",
        "trail_name",
        F.col("prev_eventName").alias("prev_event"),
        F.col("prev_event_time").alias("prev_time"),
        F.col("next_eventName").alias("next_event"),
        F.col("next_event_time").alias("next_time"),
        seconds_between("prev_event_time", "event_time").alias("seconds_since_prev"),
        seconds_between("event_time", "next_event_time").alias("seconds_until_next"),
    )


def trail_blind_windows(events: DataFrame) -> DataFrame:
    """For every logging stop, the first later restart or deletion of that trail on
    any day: an upper bound of the window in which calls went unrecorded."""
    kept = trail_control_events(events).where(
        F.col("event_time").isNotNull() & F.col("trail_name").isNotNull()
    )
    is_end = F.col("eventName").isin("StartLogging", "DeleteTrail")
    found = first_later_match(kept, ["trail_name"], "event_time", "eventId", is_end, ["eventName"], "_end")
    stops = found.where(F.col("eventName") == "StopLogging")
    return stops.select(
        "trail_name",
        F.col("event_time").alias("stop_time"),
        "actor",
        F.col("_end.eventName").alias("end_event"),
        F.col("_end._time").alias("end_time"),
        seconds_between("event_time", F.col("_end._time")).alias("blind_seconds"),
    )


def logging_after_stop(events: DataFrame, default_window_s: int = 3600, bucket_seconds: int = 300) -> DataFrame:
    """For each logging stop, the events still recorded after it, up to the next call
    on that trail (or an hour when none follows).

    Events are counted per instant and per clock bucket, and running totals over
    the buckets say how many came before each. The events of a window are the
    difference of two totals, so only the buckets where it begins and ends are
    looked into, however long it is and however many windows overlap. The
    running totals need one row per bucket of history, whatever the traffic.
    """
    stops = (
        logging_impairment(events)
        .where((F.col("eventName") == "StopLogging") & F.col("event_time").isNotNull())
        .select(
            "dt",
            "trail_name",
            F.col("event_time").alias("stop_time"),
            F.coalesce(
                "next_trail_event_time",
                F.col("event_time") + F.make_dt_interval(secs=F.lit(default_window_s)),
            ).alias("window_end"),
        )
    )
    edges = stops.select(F.explode(F.array("stop_time", "window_end")).alias("edge")).distinct()
    until = _events_until(events, edges, bucket_seconds)
    at_stop = until.select(F.col("edge").alias("stop_time"), F.col("seen").alias("_before"))
    at_end = until.select(F.col("edge").alias("window_end"), F.col("seen").alias("_seen"), F.col("latest").alias("_latest"))
    after = F.col("_seen") - F.col("_before")
    out = (
        stops.join(at_stop, "stop_time")
        .join(at_end, "window_end")
        .withColumn("events_after", after)
        .withColumn("last_event_time", F.when(after > 0, F.col("_latest")))
    )
    return out.select(
        "dt",
        "trail_name",
        "stop_time",
        "window_end",
        "events_after",
        "last_event_time",
        seconds_between("stop_time", "last_event_time").alias("seconds_recorded_after"),
    )


def _events_until(events: DataFrame, edges: DataFrame, bucket_seconds: int) -> DataFrame:
    """For each instant ``edge``, how many events there are up to it (``seen``) and the time of the last one (``latest``)."""

    def bucket(ts: str) -> Column:
        return F.floor(F.unix_seconds(ts) / bucket_seconds).alias("_bucket")

    instants = events.select(event_time().alias("t")).where(F.col("t").isNotNull()).groupBy("t").agg(F.count(F.lit(1)).alias("n"))
    instants = instants.select("t", "n", bucket("t"))
    edges = edges.select("edge", bucket("edge"))
    # Buckets of edges without events are added, so that every edge finds its total.
    empty = edges.select("_bucket", F.lit(0).cast("long").alias("n"), F.lit(None).cast("timestamp").alias("t"))
    totals = instants.select("_bucket", "n", "t").unionByName(empty).groupBy("_bucket").agg(F.sum("n").alias("n"), F.max("t").alias("t"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    running = totals.select("_bucket", F.sum("n").over(earlier).alias("_n"), F.max("t").over(earlier).alias("_t"))
    within = edges.join(instants, "_bucket").where(F.col("t") <= F.col("edge")).groupBy("edge").agg(F.sum("n").alias("n"), F.max("t").alias("t"))
    return (
        edges.join(running, "_bucket")
        .join(within, "edge", "left")
        .select(
            "edge",
            (F.coalesce("_n", F.lit(0)) + F.coalesce("n", F.lit(0))).alias("seen"),
            F.coalesce("t", "_t").alias("latest"),
        )
    )


def principal_sessions(events: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Cut each principal's activity into sessions separated by more than ``gap_s`` of silence.

    No gap inside a bucket of ``gap_s`` seconds can exceed ``gap_s``, so a
    session can only start at the first call of a bucket. Buckets are
    summarised first (map-side), sessions are found by a window over one
    row per active bucket, and calls are then aggregated per session. A hot
    principal's calls are never sorted in one task.
    """
    e = events.select(
        principal().alias("principal"),
        event_time().alias("t"),
        "eventName",
        "sourceIPAddress",
        "errorCode",
    ).where(F.col("principal").isNotNull() & F.col("t").isNotNull())
    e = e.withColumn("_bucket", F.floor(F.unix_seconds("t") / gap_s))
    buckets = e.groupBy("principal", "_bucket").agg(F.min("t").alias("_first"), F.max("t").alias("_last"))
    order = Window.partitionBy("principal").orderBy("_bucket")
    prev_last = F.lag("_last").over(order)
    starts = buckets.withColumn(
        "_is_start",
        prev_last.isNull() | ((F.unix_micros("_first") - F.unix_micros(prev_last)) > gap_s * 1_000_000),
    ).withColumn(
        "session_start",
        F.max(F.when(F.col("_is_start"), F.col("_first"))).over(
            order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    mapping = starts.select("principal", "_bucket", "session_start")
    return (
        e.join(mapping, ["principal", "_bucket"])
        .groupBy("principal", "session_start")
        .agg(
            F.max("t").alias("session_end"),
            F.count(F.lit(1)).alias("calls"),
            F.size(F.collect_set("eventName")).cast("long").alias("distinct_apis"),
            F.countDistinct("sourceIPAddress").cast("long").alias("distinct_ips"),
            F.count("errorCode").alias("errors"),
        )
        .select("principal", "session_start", "session_end", "calls", "distinct_apis", "distinct_ips", "errors")
    )


def login_after_failures(events: DataFrame, window_s: int = 600, min_failures: int = 3) -> DataFrame:
    """Successful console sign-ins preceded by at least ``min_failures`` failed ones of
    the same principal within ``window_s`` seconds before it.

    A range join on time buckets of ``window_s``: a success in bucket b can only
    see failures of buckets b-1 and b, so the join is an equi-join on
    (principal, bucket) with a time residual and no principal is ordered
    whole. Identical successes are folded with a count before the join.
    """
    logins = console_logins(events).where(F.col("t").isNotNull() & F.col("principal").isNotNull())
    bucket = F.floor(F.unix_seconds("t") / window_s)
    succ = (
        logins.where(~F.col("failed"))
        .groupBy("dt", "t", "principal", "sourceIPAddress")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_b", F.explode(F.array(bucket, bucket - 1)))
    )
    fails = logins.where(F.col("failed")).select(
        F.col("principal").alias("_fp"), F.col("t").alias("_ft"), F.col("sourceIPAddress").alias("_fip"), bucket.alias("_fb")
    )
    cond = (
        (succ["principal"] == fails["_fp"])
        & (succ["_b"] == fails["_fb"])
        & (fails["_ft"] >= succ["t"] - F.make_dt_interval(secs=F.lit(window_s)))
        & (fails["_ft"] < succ["t"])
    )
    counted = (
        succ.join(fails, cond, "left")
        .groupBy("dt", "t", "principal", "sourceIPAddress", "_n")
        .agg(F.count("_ft").alias("failures"), F.countDistinct("_fip").cast("long").alias("failure_ips"))
        .where(F.col("failures") >= min_failures)
    )
    return counted.withColumn("_rep", F.explode(F.array_repeat(F.lit(1), F.col("_n").cast("int")))).select(
        "dt",
        F.col("t").alias("login_time"),
        "principal",
        "sourceIPAddress",
        F.col("failures").cast("long").alias("failures"),
        "failure_ips",
    )


def access_denied_bursts(events: DataFrame, min_denied: int = 5, bucket_seconds: int = 300) -> DataFrame:
    """Principals collecting many permission denials from one address within a bucket."""
    e = events.where(F.col("errorCode").isin("AccessDenied", "UnauthorizedOperation")).select(
        "dt",
        principal().alias("principal"),
        "sourceIPAddress",
        event_time().alias("t"),
        "eventName",
        "eventSource",
    ).where(F.col("t").isNotNull())
    names = F.collect_set("eventName")
    return (
        e.groupBy("dt", "principal", "sourceIPAddress", bucket_start("t", bucket_seconds).alias("bucket_start"))
        .agg(
            F.count(F.lit(1)).alias("denied"),
            F.size(names).cast("long").alias("distinct_apis"),
            F.size(F.collect_set("eventSource")).cast("long").alias("distinct_services"),
            F.array_join(F.array_sort(names), ", ").alias("apis"),
        )
        .where(F.col("denied") >= min_denied)
    )


def sliding_discovery_burst(
    events: DataFrame,
    window_s: int = 300,
    slide_s: int = 60,
    min_apis: int = 3,
    noise_sources=DISCOVERY_NOISE_SOURCES,
    noise_names=DISCOVERY_NOISE_NAMES,
) -> DataFrame:
    """Discovery bursts in windows of ``window_s`` sliding by ``slide_s``, across days,
    so a burst straddling a bucket edge is not split."""
    reads = discovery_reads(events, noise_sources, noise_names).select(
        principal().alias("principal"),
        "sourceIPAddress",
        event_time().alias("t"),
        "eventName",
        "eventSource",
    ).where(F.col("t").isNotNull())
    win = F.window("t", f"{window_s} seconds", f"{slide_s} seconds")
    grouped = reads.groupBy(win.alias("w"), "principal", "sourceIPAddress").agg(*burst_aggregates())
    return (
        grouped.where(F.col("distinct_apis") >= min_apis)
        .withColumn("assessment", burst_label())
        .select(
            F.col("w.start").alias("window_start"),
            "principal",
            "sourceIPAddress",
            "call_count",
            "distinct_apis",
            "distinct_services",
            "apis_called",
            "assessment",
        )
    )


def _gaps_between_distinct_times(times: DataFrame, keys: list[str], bucket_seconds: int = 3600) -> DataFrame:
    """Whole-second gaps between consecutive distinct times of each key group.

    Times are bucketed by hour so the ordering window holds one hour of one
    group; gaps across bucket edges come from a window over one summary row
    per bucket.
    """
    d = times.distinct().withColumn("_b", F.floor(F.unix_seconds("t") / bucket_seconds))
    inner = Window.partitionBy(*keys, "_b").orderBy("t")
    within = d.select(*keys, seconds_between(F.lag("t").over(inner), F.col("t")).alias("gap")).where(
        F.col("gap").isNotNull()
    )
    edges = d.groupBy(*keys, "_b").agg(F.min("t").alias("_first"), F.max("t").alias("_last"))
    outer = Window.partitionBy(*keys).orderBy("_b")
    across = edges.select(*keys, seconds_between(F.lag("_last").over(outer), F.col("_first")).alias("gap")).where(
        F.col("gap").isNotNull()
    )
    return within.unionByName(across)


def noise_candidate_mining(events: DataFrame, min_calls: int = 10, max_median_gap: int = 120) -> DataFrame:
    """Background pollers: read-only APIs a principal calls at least ``min_calls`` times a
    day at a lower-median gap of at most ``max_median_gap`` seconds."""
    keys = ["dt", "principal", "eventSource", "eventName"]
    e = events.where(F.col("readOnly") == "true").select(
        "dt", principal().alias("principal"), "eventSource", "eventName", event_time().alias("t")
    ).where(F.col("t").isNotNull() & F.col("principal").isNotNull())
    counts = e.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("calls"), F.countDistinct("t").cast("long").alias("distinct_times")
    ).where(F.col("calls") >= min_calls)
    busy = e.join(counts.select(*keys), keys, "left_semi")
    gaps = _gaps_between_distinct_times(busy.select(*keys, "t"), keys)
    medians = gaps.groupBy(*keys).agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gap)").cast("long").alias("median_gap")
    )
    return (
        counts.join(medians, keys)
        .where(F.col("median_gap") <= max_median_gap)
        .select(*keys, "calls", "median_gap", "distinct_times")
    )
