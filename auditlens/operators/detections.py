"""The six daily detections, each mapped to a MITRE ATT&CK technique.

Every detection is a transform ``DataFrame -> DataFrame`` over the trail event
table. Days are independent: each join, window and aggregate carries ``dt``
in its keys, so a frame holding many days gives exactly the union of the
per-day results, and Spark spreads the days over the cluster. The literal
lists below are the shipped defaults; exclusions and thresholds are keyword
arguments because they are meant to be tuned to an account's own traffic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.identity import has_no_invoker, is_human_caller, principal
from auditlens.functions.json import json_scalar, parsed, variant_scalar
from auditlens.functions.time import bucket_start, event_time, seconds_between
from auditlens.operators.ordering import with_neighbours

# Creation calls that add a principal or a credential (T1136.003).
ACCOUNT_CREATION_NAMES = (
    "CreateUser",
    "CreateRole",
    "CreateLoginProfile",
    "CreateAccessKey",
    "CreateServiceLinkedRole",
)

# Calls that grant permissions to a user, role or group (T1098).
GRANT_NAMES = (
    "AttachUserPolicy",
    "AttachRolePolicy",
    "AttachGroupPolicy",
    "PutUserPolicy",
    "PutRolePolicy",
    "PutGroupPolicy",
    "AddUserToGroup",
    "UpdateAssumeRolePolicy",
)

# Trail-control calls (T1562.008).
TRAIL_CONTROL_NAMES = (
    "StopLogging",
    "StartLogging",
    "DeleteTrail",
    "UpdateTrail",
    "PutEventSelectors",
    "RemoveTags",
)

# Background services and console pollers excluded from discovery bursts (T1580).
DISCOVERY_NOISE_SOURCES = (
    "cloudshell.amazonaws.com",
    "health.amazonaws.com",
    "notifications.amazonaws.com",
    "athena.amazonaws.com",
    "glue.amazonaws.com",
)
DISCOVERY_NOISE_NAMES = (
    "SendHeartBeat",
    "GetEnvironmentStatus",
    "PutCredentials",
    "GetAccountColor",
    "GetAccountPlanState",
    "ListDomains",
    "GetAccountInformation",
)

# Sign-in and session calls, and credential errors, watched for T1078.004.
AUTH_NAMES = ("ConsoleLogin", "AssumeRole", "GetSessionToken", "GetFederationToken", "SwitchRole")
AUTH_ERROR_CODES = (
    "AccessDenied",
    "UnauthorizedOperation",
    "InvalidClientTokenId",
    "SignatureDoesNotMatch",
)
AUTH_NOISE_NAMES = ("GetAccountColor", "GetAccountInformation", "DescribeEventAggregates")

# Storage protection changes and their labels (T1562.001), in label order.
BUCKET_WEAKENING_LABELS = (
    ("DeleteBucketPublicAccessBlock", "CRITICAL - public access block removed"),
    ("PutBucketPublicAccessBlock", "HIGH - public access block modified"),
    ("PutBucketPolicy", "HIGH - bucket policy rewritten"),
    ("DeleteBucketPolicy", "HIGH - bucket policy removed"),
    ("PutBucketAcl", "MEDIUM - bucket ACL changed"),
    ("DeleteBucketEncryption", "HIGH - encryption disabled"),
    ("PutBucketLogging", "MEDIUM - access logging changed"),
    ("DeleteBucketLifecycle", "LOW - lifecycle removed"),
)


def _label_chain(cases: Sequence[tuple[Column, str]], otherwise: str | None) -> Column:
    """First matching case wins; ``otherwise`` when none matches."""
    expr = None
    for cond, label in cases:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise)) if otherwise is not None else expr


def account_creation(events: DataFrame) -> DataFrame:
    """T1136.003: new users, roles, login profiles, access keys and service-linked roles.

    Only direct calls by a typed, non-service identity count; failed calls are
    kept because an attempt is itself a signal.
    """
    kept = events.where(
        (F.col("eventSource") == "iam.amazonaws.com")
        & F.col("eventName").isin(*ACCOUNT_CREATION_NAMES)
        & is_human_caller()
    ).withColumn("_rp", parsed("requestParameters"))
    return kept.select(
        "dt",
        "eventTime",
        "eventName",
        F.col("userIdentity.userName").alias("actor"),
        F.col("userIdentity.arn").alias("actor_arn"),
        variant_scalar(F.col("_rp"), "userName").alias("target_user"),
        variant_scalar(F.col("_rp"), "roleName").alias("target_role"),
        "sourceIPAddress",
        "errorCode",
    )


def grant_events(events: DataFrame) -> DataFrame:
    """Permission grants by direct human callers, with target and policy."""
    kept = events.where(
        (F.col("eventSource") == "iam.amazonaws.com")
        & F.col("eventName").isin(*GRANT_NAMES)
        & is_human_caller()
    ).withColumn("_rp", parsed("requestParameters"))
    return kept.select(
        "dt",
        event_time().alias("grant_time"),
        "eventName",
        F.col("userIdentity.userName").alias("actor"),
        F.coalesce(
            variant_scalar(F.col("_rp"), "userName"),
            variant_scalar(F.col("_rp"), "roleName"),
            variant_scalar(F.col("_rp"), "groupName"),
        ).alias("target"),
        variant_scalar(F.col("_rp"), "policyArn").alias("policy_arn"),
        "sourceIPAddress",
    )


def user_creations(events: DataFrame) -> DataFrame:
    """IAM ``CreateUser`` calls by any identity, keyed by actor and created name."""
    return events.where(
        (F.col("eventSource") == "iam.amazonaws.com") & (F.col("eventName") == "CreateUser")
    ).select(
        F.col("dt").alias("c_dt"),
        F.col("userIdentity.userName").alias("c_actor"),
        json_scalar("requestParameters", "userName").alias("c_target"),
        event_time().alias("created_time"),
    )


def escalation_label(window_s: int = 300) -> Column:
    arn = F.col("policy_arn")
    gap = F.col("seconds_after_creation")
    return _label_chain(
        [
            (arn.contains("AdministratorAccess"), "HIGH - admin policy"),
            (arn.contains("PowerUserAccess"), "HIGH - power user"),
            (arn.contains("IAMFullAccess"), "HIGH - IAM control"),
            (F.col("created_time").isNotNull() & (gap <= window_s), f"MEDIUM - escalated within {window_s // 60}m of creation"),
        ],
        "LOW - review",
    )


PRIVILEGE_ESCALATION_COLUMNS = [
    "dt",
    "grant_time",
    "eventName",
    "actor",
    "target",
    "policy_arn",
    "sourceIPAddress",
    "created_time",
    "seconds_after_creation",
    "assessment",
]


def privilege_escalation(events: DataFrame, window_s: int = 300) -> DataFrame:
    """T1098: permission grants, each paired with every earlier same-day creation
    of its target by the same actor.

    This is a left equi-join on (dt, target, actor) with a time residual, not
    an as-of join: two earlier creations give two rows. The window only
    changes the label.
    """
    grants = grant_events(events)
    creations = user_creations(events)
    cond = (
        (grants["dt"] == creations["c_dt"])
        & (grants["target"] == creations["c_target"])
        & (grants["actor"] == creations["c_actor"])
        & (creations["created_time"] <= grants["grant_time"])
    )
    joined = grants.join(creations, cond, "left").withColumn(
        "seconds_after_creation", seconds_between("created_time", "grant_time")
    )
    return joined.withColumn("assessment", escalation_label(window_s)).select(
        *PRIVILEGE_ESCALATION_COLUMNS
    )


def trail_control_events(events: DataFrame) -> DataFrame:
    """Direct trail-control calls with the trail name as written in the request."""
    return events.where(
        (F.col("eventSource") == "cloudtrail.amazonaws.com")
        & F.col("eventName").isin(*TRAIL_CONTROL_NAMES)
        & has_no_invoker()
    ).select(
        "dt",
        "eventId",
        event_time().alias("event_time"),
        "eventName",
        F.col("userIdentity.userName").alias("actor"),
        json_scalar("requestParameters", "name").alias("trail_name"),
        "sourceIPAddress",
        "errorCode",
    )


def trail_label() -> Column:
    name = F.col("eventName")
    return _label_chain(
        [
            (name == "DeleteTrail", "CRITICAL - trail destroyed"),
            (name == "StopLogging", "HIGH - logging disabled"),
            (name == "PutEventSelectors", "MEDIUM - capture scope changed"),
            (name == "UpdateTrail", "MEDIUM - trail reconfigured"),
        ],
        "INFO",
    )


LOGGING_IMPAIRMENT_COLUMNS = [
    "dt",
    "event_time",
    "eventName",
    "actor",
    "trail_name",
    "sourceIPAddress",
    "errorCode",
    "next_trail_event_time",
    "next_trail_event",
    "seconds_until_next",
    "assessment",
]


def logging_impairment(events: DataFrame) -> DataFrame:
    """T1562.008: trail tampering, and for each stop the time to the next event
    of any kind on that trail the same day.

    The gap is an upper bound on the blind window: a stop takes effect only
    after some seconds. Names are compared as written; calls without a name
    share one group. Ordering runs per (day, trail, hour), so one busy trail
    is never sorted in a single task.
    """
    kept = trail_control_events(events)
    out = (
        with_neighbours(kept, ["dt", "trail_name"], "event_time", "eventId", ["event_time", "eventName"], prev=False)
        .withColumnRenamed("next_event_time", "next_trail_event_time")
        .withColumnRenamed("next_eventName", "next_trail_event")
        .withColumn(
            "seconds_until_next",
            F.when(
                F.col("eventName") == "StopLogging",
                seconds_between("event_time", "next_trail_event_time"),
            ),
        )
        .withColumn("assessment", trail_label())
    )
    return out.select(*LOGGING_IMPAIRMENT_COLUMNS)


def discovery_reads(
    events: DataFrame,
    noise_sources: Sequence[str] = DISCOVERY_NOISE_SOURCES,
    noise_names: Sequence[str] = DISCOVERY_NOISE_NAMES,
) -> DataFrame:
    """Read-only calls by direct human callers, minus background pollers."""
    cond = (
        (F.col("readOnly") == "true")
        & is_human_caller()
        & F.col("eventSource").isNotNull()
        & F.col("eventName").isNotNull()
    )
    if noise_sources:
        cond = cond & ~F.col("eventSource").isin(*noise_sources)
    if noise_names:
        cond = cond & ~F.col("eventName").isin(*noise_names)
    return events.where(cond)


def burst_label() -> Column:
    apis = F.col("distinct_apis")
    return _label_chain(
        [
            ((apis >= 8) & (F.col("distinct_services") >= 4), "HIGH - broad enumeration"),
            (apis >= 5, "MEDIUM - multi-service recon"),
        ],
        "LOW",
    )


def burst_aggregates() -> list[Column]:
    """Per-group measures of a burst; sets are bounded by the API vocabulary."""
    names = F.collect_set("eventName")
    return [
        F.count(F.lit(1)).alias("call_count"),
        F.size(names).cast("long").alias("distinct_apis"),
        F.size(F.collect_set("eventSource")).cast("long").alias("distinct_services"),
        F.array_join(F.array_sort(names), ", ").alias("apis_called"),
    ]


DISCOVERY_BURST_COLUMNS = [
    "dt",
    "bucket_start",
    "principal",
    "sourceIPAddress",
    "call_count",
    "distinct_apis",
    "distinct_services",
    "apis_called",
    "assessment",
]


def discovery_buckets(
    events: DataFrame,
    bucket_seconds: int = 300,
    noise_sources: Sequence[str] = DISCOVERY_NOISE_SOURCES,
    noise_names: Sequence[str] = DISCOVERY_NOISE_NAMES,
) -> DataFrame:
    """All (dt, principal, address, bucket) groups of discovery reads, unthresholded."""
    reads = discovery_reads(events, noise_sources, noise_names).select(
        "dt",
        principal().alias("principal"),
        "sourceIPAddress",
        bucket_start(event_time(), bucket_seconds).alias("bucket_start"),
        "eventName",
        "eventSource",
    )
    return reads.groupBy("dt", "bucket_start", "principal", "sourceIPAddress").agg(*burst_aggregates())


def discovery_burst(
    events: DataFrame,
    bucket_seconds: int = 300,
    min_apis: int = 3,
    noise_sources: Sequence[str] = DISCOVERY_NOISE_SOURCES,
    noise_names: Sequence[str] = DISCOVERY_NOISE_NAMES,
) -> DataFrame:
    """T1580: a principal calling many distinct read APIs from one address within a
    clock-aligned bucket. Buckets tumble, so a burst across a boundary is split.
    """
    groups = discovery_buckets(events, bucket_seconds, noise_sources, noise_names)
    return (
        groups.where(F.col("distinct_apis") >= min_apis)
        .withColumn("assessment", burst_label())
        .select(*DISCOVERY_BURST_COLUMNS)
    )


def auth_label() -> Column:
    name = F.col("eventName")
    err = F.col("errorCode")
    mfa = F.col("console_mfa")
    return _label_chain(
        [
            ((name == "ConsoleLogin") & err.isNotNull(), "HIGH - failed console login"),
            ((name == "ConsoleLogin") & (mfa.isNull() | (mfa == "No")), "HIGH - console login without MFA"),
            (err.isin("InvalidClientTokenId", "SignatureDoesNotMatch"), "MEDIUM - invalid credential use"),
            (err == "AccessDenied", "LOW - denied, may be benign"),
        ],
        "INFO",
    )


AUTH_ANOMALIES_COLUMNS = [
    "dt",
    "event_time",
    "eventName",
    "principal",
    "principal_type",
    "sourceIPAddress",
    "errorCode",
    "mfa",
    "console_mfa",
    "ip_first_seen_today",
    "assessment",
]


def auth_events(
    events: DataFrame,
    noise_names: Sequence[str] = AUTH_NOISE_NAMES,
    extra_error_noise: Sequence[str] = (),
) -> DataFrame:
    """Sign-ins, session requests and credential errors made directly by a caller."""
    cond = (
        (F.col("eventName").isin(*AUTH_NAMES) | F.col("errorCode").isin(*AUTH_ERROR_CODES))
        & has_no_invoker()
        & F.col("eventName").isNotNull()
    )
    if noise_names:
        cond = cond & ~F.col("eventName").isin(*noise_names)
    if extra_error_noise:
        cond = cond & ~F.coalesce(F.col("errorCode").isin(*extra_error_noise), F.lit(False))
    return events.where(cond).select(
        "dt",
        event_time().alias("event_time"),
        "eventName",
        principal().alias("principal"),
        F.col("userIdentity.type").alias("principal_type"),
        "sourceIPAddress",
        "errorCode",
        F.col("userIdentity.sessionContext.attributes.mfaAuthenticated").alias("mfa"),
        json_scalar("additionalEventData", "MFAUsed").alias("console_mfa"),
    )


def auth_anomalies(events: DataFrame, noise_names: Sequence[str] = AUTH_NOISE_NAMES) -> DataFrame:
    """T1078.004: failed or MFA-less console logins, session requests and credential
    errors, each with the earliest time that day of its (principal, address).

    First-seen is an aggregate joined back on equal keys, so a NULL principal
    or address never matches and gets NULL. Partial aggregation keeps a hot
    caller from landing whole in one task; adaptive execution splits skewed
    join partitions.
    """
    return _with_first_seen(auth_events(events, noise_names)).select(*AUTH_ANOMALIES_COLUMNS)


def _with_first_seen(auth: DataFrame) -> DataFrame:
    first_seen = auth.groupBy(
        F.col("dt").alias("f_dt"),
        F.col("principal").alias("f_principal"),
        F.col("sourceIPAddress").alias("f_ip"),
    ).agg(F.min("event_time").alias("ip_first_seen_today"))
    cond = (
        (auth["dt"] == first_seen["f_dt"])
        & (auth["principal"] == first_seen["f_principal"])
        & (auth["sourceIPAddress"] == first_seen["f_ip"])
    )
    return auth.join(first_seen, cond, "left").withColumn("assessment", auth_label())


BUCKET_WEAKENING_COLUMNS = [
    "dt",
    "eventTime",
    "eventName",
    "eventSource",
    "sourceIPAddress",
    "userAgent",
    "errorCode",
    "bucket_name",
    "assessment",
]


def bucket_weakening(events: DataFrame) -> DataFrame:
    """T1562.001: storage bucket protections removed or changed. Identity is not
    checked, so calls made through services are reported too.
    """
    names = [n for n, _ in BUCKET_WEAKENING_LABELS]
    label = _label_chain([(F.col("eventName") == n, lbl) for n, lbl in BUCKET_WEAKENING_LABELS], "INFO")
    return events.where(
        (F.col("eventSource") == "s3.amazonaws.com") & F.col("eventName").isin(*names)
    ).select(
        "dt",
        "eventTime",
        "eventName",
        "eventSource",
        "sourceIPAddress",
        "userAgent",
        "errorCode",
        json_scalar("requestParameters", "bucketName").alias("bucket_name"),
        label.alias("assessment"),
    )


@dataclass(frozen=True)
class Detection:
    """A registered detection: its name, ATT&CK technique and transform."""

    name: str
    technique: str
    run: Callable[[DataFrame], DataFrame]
    time_column: str
    order: tuple[tuple[str, bool], ...]


# The pack, in run order. ``order`` is how findings are listed in reports:
# (column, descending).
DETECTIONS: tuple[Detection, ...] = (
    Detection("account_creation", "T1136.003", account_creation, "eventTime", (("eventTime", False),)),
    Detection("privilege_escalation", "T1098", privilege_escalation, "grant_time", (("grant_time", False),)),
    Detection("logging_impairment", "T1562.008", logging_impairment, "event_time", (("event_time", False),)),
    Detection(
        "discovery_burst",
        "T1580",
        discovery_burst,
        "bucket_start",
        (("distinct_apis", True), ("bucket_start", False)),
    ),
    Detection("auth_anomalies", "T1078.004", auth_anomalies, "event_time", (("event_time", False),)),
    Detection("bucket_weakening", "T1562.001", bucket_weakening, "eventTime", (("eventTime", False),)),
)

DETECTION_BY_NAME = {d.name: d for d in DETECTIONS}
