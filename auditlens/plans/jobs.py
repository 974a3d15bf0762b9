"""One entry point per job: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the trail tables as Parquet datasets
(``trail_events``, ``log_bodies``, ``log_deliveries``, ``noise_rules``).
Each function reads what it needs and returns the job's result without
collecting it. Jobs that also write a table (alerts, compaction, findings
files) write under a fresh folder of the cluster's checkpoint root and
return what they report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlens.operators import (
    clusters,
    delivery,
    flatten,
    graphs,
    history,
    investigations,
    profiles,
    sequences,
    sketches,
)
from auditlens.operators import detections as det
from auditlens.plans import alerts, changed_days, compaction, pack, tuning
from auditlens.session import fresh_folder
from auditlens.sinks import csv_text
from auditlens.sources import raw_logs, tables


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.trail_events(spark, data_dir)


# The six detections.


def account_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """T1136.003: new users, roles, login profiles, access keys and service-linked roles."""
    return det.account_creation(_events(spark, data_dir))


def privilege_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """T1098: permission grants, each paired with every earlier same-day creation of its target
    by the same actor.
    """
    return det.privilege_escalation(_events(spark, data_dir))


def logging_impairment(spark: SparkSession, data_dir: str) -> DataFrame:
    """T1562.008: trail tampering, and for each stop the time to the next event of any kind on
    that trail the same day.
    """
    return det.logging_impairment(_events(spark, data_dir))


def discovery_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    """T1580: a principal calling many distinct read APIs from one address within a
    clock-aligned bucket. Buckets tumble, so a burst across a boundary is split.
    """
    return det.discovery_burst(_events(spark, data_dir))


def auth_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """T1078.004: failed or MFA-less console logins, session requests and credential errors,
    each with the earliest time that day of its (principal, address).
    """
    return det.auth_anomalies(_events(spark, data_dir))


def bucket_weakening(spark: SparkSession, data_dir: str) -> DataFrame:
    """T1562.001: storage bucket protections removed or changed. Identity is not checked, so
    calls made through services are reported too.
    """
    return det.bucket_weakening(_events(spark, data_dir))


# Profiles.


def region_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per day and serving region, with callers, writes, errors and services."""
    return profiles.region_usage_daily(_events(spark, data_dir))


def principal_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each principal's day: volume, reads and writes, errors, breadth, first and last call."""
    return profiles.principal_daily_profile(_events(spark, data_dir))


def api_usage_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per API and UTC hour, with errors and distinct callers."""
    return profiles.api_usage_hourly(_events(spark, data_dir))


def error_code_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed calls per day, service and error code, with their share of the service's calls."""
    return profiles.error_code_breakdown(_events(spark, data_dir))


def identity_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which caller-identity fields each identity type carries, per day."""
    return profiles.identity_shape_profile(_events(spark, data_dir))


def assumed_role_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily use of each assumed role: sessions (distinct keys), calls, addresses, errors, writes."""
    return profiles.assumed_role_usage(_events(spark, data_dir))


def service_caller_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls services make on the account's behalf, per day, invoking service and API."""
    return profiles.service_caller_activity(_events(spark, data_dir))


def root_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every call made with the account's root identity."""
    return profiles.root_account_activity(_events(spark, data_dir))


def mfa_less_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write calls from sessions not authenticated with MFA, per principal, day and service."""
    return profiles.mfa_less_writes(_events(spark, data_dir))


def console_login_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Console sign-ins per principal and day: attempts, failures, MFA-less successes, addresses."""
    return profiles.console_login_daily(_events(spark, data_dir))


def shared_source_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses used by two or more principals on a day."""
    return profiles.shared_source_ips(_events(spark, data_dir))


def activity_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every principal's calls per address and clock-aligned bucket, unfiltered."""
    return profiles.activity_buckets(_events(spark, data_dir))


def access_key_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each access key's first and last use, owners, addresses, failures and active days."""
    return profiles.access_key_usage(_events(spark, data_dir))


def misfiled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events stored under a day folder other than their own UTC call date."""
    return profiles.misfiled_events(_events(spark, data_dir))


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and day, the defects that silently hide findings."""
    return profiles.data_quality_summary(_events(spark, data_dir))


def request_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which top-level request keys each API sends; text that is not a JSON object counts once
    under a NULL key.
    """
    return profiles.request_schema_drift(_events(spark, data_dir))


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events recorded more than once: copies, objects, days and content variants."""
    return profiles.duplicate_event_report(_events(spark, data_dir))


def top_apis_per_principal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each principal's most-called APIs over the whole history (the top list is the feature)."""
    return profiles.top_apis_per_principal(_events(spark, data_dir))


def policy_grant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily permission grants per policy, with targets, actors, failures and a flag for broad
    managed policies.
    """
    return profiles.policy_grant_summary(_events(spark, data_dir))


def principal_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last time each principal was seen from each address over the whole history."""
    return profiles.principal_first_seen(_events(spark, data_dir))


# Time order and sequences.


def trail_event_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trail-control call with its previous and next call on the same trail, across days.
    Ordering runs per (trail, hour) with links between hours, so a busy shared trail is
    never sorted in one task.
    """
    return sequences.trail_event_sequence(_events(spark, data_dir))


def trail_blind_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every logging stop, the first later restart or deletion of that trail on any day: an
    upper bound of the window in which calls went unrecorded.
    """
    return sequences.trail_blind_windows(_events(spark, data_dir))


def logging_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each logging stop, the events still recorded after it, up to the next call on that
    trail (or an hour when none follows).
    """
    return sequences.logging_after_stop(_events(spark, data_dir))


def principal_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut each principal's activity into sessions separated by more than ``gap_s`` of silence."""
    return sequences.principal_sessions(_events(spark, data_dir))


def login_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful console sign-ins preceded by at least ``min_failures`` failed ones of the
    same principal within ``window_s`` seconds before it.
    """
    return sequences.login_after_failures(_events(spark, data_dir))


def access_denied_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principals collecting many permission denials from one address within a bucket."""
    return sequences.access_denied_bursts(_events(spark, data_dir))


def sliding_discovery_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discovery bursts in windows of ``window_s`` sliding by ``slide_s``, across days, so a
    burst straddling a bucket edge is not split.
    """
    return sequences.sliding_discovery_burst(_events(spark, data_dir))


def noise_candidate_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Background pollers: read-only APIs a principal calls at least ``min_calls`` times a day
    at a lower-median gap of at most ``max_median_gap`` seconds.
    """
    return sequences.noise_candidate_mining(_events(spark, data_dir))


# History.


def first_use_of_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """An established principal calling an API it did not call in the previous week."""
    return history.first_use_of_api(_events(spark, data_dir))


def burst_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute buckets whose API breadth is far above the principal's own past week."""
    return history.burst_zscore(_events(spark, data_dir))


def new_source_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authentication findings from an address the principal used on none of the previous
    ``lookback_days`` days.
    """
    return history.new_source_ip(_events(spark, data_dir))


def new_user_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principals starting to use a client string after their first active day."""
    return history.new_user_agent(_events(spark, data_dir))


def escalation_across_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each IAM grant paired with the latest earlier creation of its target by the same actor
    on any day, closing the midnight gap of the daily detection.
    """
    return history.escalation_across_days(_events(spark, data_dir))


def identity_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each created IAM user's timeline: creation, first key, first grant, deletion."""
    return history.identity_lifecycle(_events(spark, data_dir))


def short_lived_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users created and deleted again within ``window_s`` seconds."""
    return history.short_lived_users(history.identity_lifecycle(_events(spark, data_dir)))


def bucket_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per storage bucket over all days: how often and how severely protections were weakened."""
    return history.bucket_change_history(_events(spark, data_dir))


def api_transition_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each call by how unusual the step from the principal's previous API is."""
    return history.api_transition_rarity(_events(spark, data_dir))


# Graphs, sketches and clusters.


def creation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each user's creator while the creator is itself a created user."""
    return graphs.creation_chains(history.identity_lifecycle(_events(spark, data_dir)))


def role_assumption_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roles each IAM user can reach through chains of observed assumptions, with the fewest
    hops. Breadth-first, one join per hop; a pair is final the first round it is reached.
    """
    return graphs.role_assumption_paths(_events(spark, data_dir))


def approx_distinct_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per principal and day, calls (exact) and distinct source addresses (HyperLogLog++)."""
    return sketches.approx_distinct_ips(_events(spark, data_dir))


def approx_api_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per API, quantiles of how many times a principal calls it in a day."""
    return sketches.approx_api_quantiles(_events(spark, data_dir))


def heavy_hitter_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the principals making at least ``min_share`` of all calls."""
    return sketches.heavy_hitter_principals(_events(spark, data_dir))


def burst_threshold_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of distinct read APIs per (principal, address, bucket) group, per day and
    over all days (the row with NULL dt), to set the discovery threshold.
    """
    return sketches.burst_threshold_baseline(_events(spark, data_dir))


def principal_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal, its peer group, distance to the group's centre, group size and an outlier
    flag (beyond ``outlier_sigmas`` deviations of the group's distances, or in a group of
    one).
    """
    return clusters.principal_behaviour_clusters(_events(spark, data_dir))


# Delivery.


def delivery_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and day, how late objects arrive after the calls they record."""
    return delivery.delivery_lag_profile(_events(spark, data_dir), tables.log_deliveries(spark, data_dir))


def dedupe_redelivered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per eventId: the copy from the earliest-delivered object, with copy counts."""
    events = _events(spark, data_dir)
    kept_path = fresh_folder(spark, "kept-copies")
    delivery.dedupe_redelivered_events(events, tables.log_deliveries(spark, data_dir)).write.parquet(kept_path)
    kept = spark.read.parquet(kept_path)
    delivery.deduplicated_events(events, kept).write.parquet(fresh_folder(spark, "deduplicated-events"))
    return kept


def late_arrival_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and detection, findings a run right after midnight would miss."""
    return delivery.late_arrival_impact(_events(spark, data_dir), tables.log_deliveries(spark, data_dir))


# Alerts, tuning, reports and the pack.


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every finding of the six detections, on every day, as one alert table."""
    feed = alerts.alert_feed(_events(spark, data_dir))
    path = fresh_folder(spark, "alert-feed")
    alerts.write_alert_feed(feed, path)
    return spark.read.schema(feed.schema).parquet(path).select(*alerts.ALERT_COLUMNS)


def alert_rollup_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per day, detection and severity, with distinct principals and time span."""
    return alerts.alert_rollup_daily(alerts.alert_feed(_events(spark, data_dir)))


def principal_alert_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and principal, alerts by severity, detections fired and a weighted triage score."""
    return alerts.principal_alert_score(alerts.alert_feed(_events(spark, data_dir)))


def merge_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every day, then rerun the latest days, into a fresh durable table."""
    events = _events(spark, data_dir)
    path = fresh_folder(spark, "findings")
    days = sorted(r["dt"] for r in events.select("dt").distinct().collect())
    alerts.merge_days(spark, events, path, reversed(days))
    alerts.merge_days(spark, events, path, days[-3:])
    return alerts.read_findings_table(spark, path)


def noise_tuning_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily finding counts of discovery_burst and auth_anomalies untuned, with the shipped
    defaults, and with the enabled rules of the tuning table.
    """
    return tuning.noise_tuning_compare(_events(spark, data_dir), tables.noise_rules(spark, data_dir))


def write_findings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV lines of the six detections for every day of ``events``."""
    lines = csv_text.write_findings_csv(_events(spark, data_dir))
    csv_text.write_lines(lines, fresh_folder(spark, "findings-csv"))
    return lines


def hunt_changed_days(spark: SparkSession, data_dir: str, findings: str | None = None) -> DataFrame:
    """Every daily run over the days that got new log objects, with the findings each one added or withdrew.

    The folder ``findings`` keeps the findings and the log of runs; a later call goes on from there.
    """
    folder = findings or fresh_folder(spark, "hunt")
    return changed_days.hunt_changed_days(_events(spark, data_dir), tables.log_deliveries(spark, data_dir), folder)


def open_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Security changes that nobody has undone by the end of the log."""
    return investigations.open_exposures(_events(spark, data_dir))


def role_session_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each assumed-role session did, and the caller who had opened it."""
    return investigations.role_session_attribution(_events(spark, data_dir))


def correlate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of several techniques that share a caller or address within an hour, as one incident each."""
    return investigations.correlate_incidents(alerts.alert_feed(_events(spark, data_dir)))


def detect_day_from_raw(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """The pack for one day, read straight from its stored gzip files, with unreadable files and bad records counted."""
    return pack.detect_day_from_raw(spark, tables.log_objects(spark, data_dir), fresh_folder(spark, "day-findings"), day)


def detect_day(spark: SparkSession, data_dir: str, day: str | None = None, findings: str | None = None) -> DataFrame:
    """Run the pack on one ``yyyy/MM/dd`` day, today in UTC by default, write its findings
    files under the folder ``findings`` and report rows and bytes per detection."""
    return pack.detect_day(
        spark,
        _events(spark, data_dir),
        tables.log_deliveries(spark, data_dir),
        findings or fresh_folder(spark, "findings-day"),
        day,
    )


def detect_backfill(spark: SparkSession, data_dir: str, findings: str | None = None) -> DataFrame:
    """Run the pack for every day of ``events`` and write the files under the folder ``findings``."""
    return pack.detect_backfill(
        spark,
        _events(spark, data_dir),
        tables.log_deliveries(spark, data_dir),
        findings or fresh_folder(spark, "findings-backfill"),
    )


# Raw logs.


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per record; the request JSON is parsed once per row."""
    flat = flatten.flatten_events(_events(spark, data_dir))
    path = fresh_folder(spark, "flat-events")
    flatten.write_flat(flat, path)
    return spark.read.schema(flat.schema).parquet(path).select(*flat.columns)


def quarantine_bad_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw objects into ``table_path`` (partitioned by region and day) and write every
    undecodable object or malformed record next to it, so no bad input is silently lost.
    """
    bodies = tables.log_bodies(spark, data_dir)
    target = compaction.decode_with_quarantine(bodies, fresh_folder(spark, "decoded-events"))
    return spark.read.parquet(target)


def compact_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact both inputs into ``path`` and report what each partition holds."""
    return compaction.compact_logs(
        spark, _events(spark, data_dir), tables.log_bodies(spark, data_dir), fresh_folder(spark, "compacted")
    )


def decode_log_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows of raw objects given as (log_key, body) text."""
    return raw_logs.decode_log_bodies(tables.log_bodies(spark, data_dir))


