"""Grouped profiles of trail activity: volumes, breadth, errors and data quality.

Most of these are single-pass aggregations; the repeat checks first find
candidates with a narrow count and compare whole rows only for those. Counts
and min/max combine map-side before the shuffle, so a hot caller (an
automation user making a tenth of all calls) never lands whole in one task. Distinct counts over small vocabularies
(API names, services) use ``size(collect_set)``, which also combines map-side;
distinct counts over open-ended values (principals, addresses) use
``countDistinct``, which Spark plans as an exact two-level aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions.identity import principal
from auditlens.functions.json import is_json_object, is_valid_json, json_string, parsed, variant_scalar
from auditlens.functions.time import (
    bucket_start,
    dt_date,
    event_time,
    hour_start,
    is_iso8601,
    utc_date,
    utc_date_text,
)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _vocab_count(c: str | Column) -> Column:
    """Exact distinct count of a value from a small vocabulary (API names, services)."""
    return F.size(F.collect_set(c)).cast("long")


def _long(c: Column) -> Column:
    return c.cast("long")


def region_usage_daily(events: DataFrame) -> DataFrame:
    """Calls per day and serving region, with callers, writes, errors and services."""
    return events.groupBy("dt", "awsRegion").agg(
        F.count(F.lit(1)).alias("calls"),
        _long(F.countDistinct(principal())).alias("principals"),
        _count_if(F.col("readOnly") == "false").alias("write_calls"),
        F.count("errorCode").alias("errors"),
        _vocab_count("eventSource").alias("services"),
    )


def principal_daily_profile(events: DataFrame) -> DataFrame:
    """Each principal's day: volume, reads and writes, errors, breadth, first and last call."""
    e = events.select(
        "dt",
        principal().alias("principal"),
        "readOnly",
        "errorCode",
        "eventName",
        "eventSource",
        "sourceIPAddress",
        event_time().alias("t"),
    )
    return e.groupBy("dt", "principal").agg(
        F.count(F.lit(1)).alias("calls"),
        _count_if(F.col("readOnly") == "true").alias("read_calls"),
        _count_if(F.col("readOnly") == "false").alias("write_calls"),
        F.count("errorCode").alias("errors"),
        _vocab_count("eventName").alias("distinct_apis"),
        _vocab_count("eventSource").alias("distinct_services"),
        _long(F.countDistinct("sourceIPAddress")).alias("distinct_ips"),
        F.min("t").alias("first_call"),
        F.max("t").alias("last_call"),
    )


def api_usage_hourly(events: DataFrame) -> DataFrame:
    """Calls per API and UTC hour, with errors and distinct callers."""
    e = events.select(
        hour_start(event_time()).alias("hour"),
        "eventSource",
        "eventName",
        "errorCode",
        principal().alias("principal"),
    ).where(F.col("hour").isNotNull())
    return e.groupBy("hour", "eventSource", "eventName").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count("errorCode").alias("errors"),
        _long(F.countDistinct("principal")).alias("principals"),
    )


def error_code_breakdown(events: DataFrame) -> DataFrame:
    """Failed calls per day, service and error code, with their share of the service's calls.

    One aggregation over (dt, service, errorCode) includes the successful calls
    as the NULL code; the per-service total is then a window over that small
    aggregate, not a second pass over the events.
    """
    by_code = events.groupBy("dt", "eventSource", "errorCode").agg(
        F.count(F.lit(1)).alias("rows"),
        _long(F.countDistinct(principal())).alias("principals"),
        _vocab_count("eventName").alias("apis"),
    )
    total = F.sum("rows").over(Window.partitionBy("dt", "eventSource"))
    return (
        by_code.withColumn("share", F.col("rows") / total)
        .where(F.col("errorCode").isNotNull())
        .select("dt", "eventSource", "errorCode", "rows", "principals", "apis", "share")
    )


def identity_shape_profile(events: DataFrame) -> DataFrame:
    """Which caller-identity fields each identity type carries, per day."""
    ui = F.col("userIdentity")
    return events.groupBy("dt", F.col("userIdentity.type").alias("identity_type")).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(ui.isNull()).alias("null_identity"),
        F.count("userIdentity.userName").alias("with_user_name"),
        F.count("userIdentity.arn").alias("with_arn"),
        F.count("userIdentity.invokedBy").alias("with_invoked_by"),
        F.count("userIdentity.accessKeyId").alias("with_access_key"),
        F.count("userIdentity.sessionContext.sessionIssuer").alias("with_session_issuer"),
    )


def assumed_role_usage(events: DataFrame) -> DataFrame:
    """Daily use of each assumed role: sessions (distinct keys), calls, addresses, errors, writes."""
    return (
        events.where(F.col("userIdentity.type") == "AssumedRole")
        .groupBy("dt", F.col("userIdentity.sessionContext.sessionIssuer.userName").alias("role"))
        .agg(
            _long(F.countDistinct("userIdentity.accessKeyId")).alias("sessions"),
            F.count(F.lit(1)).alias("calls"),
            _long(F.countDistinct("sourceIPAddress")).alias("distinct_ips"),
            F.count("errorCode").alias("errors"),
            _count_if(F.col("readOnly") == "false").alias("write_calls"),
        )
    )


def service_caller_activity(events: DataFrame) -> DataFrame:
    """Calls services make on the account's behalf, per day, invoking service and API."""
    return (
        events.where(F.col("userIdentity.invokedBy").isNotNull())
        .groupBy("dt", F.col("userIdentity.invokedBy").alias("invoked_by"), "eventSource", "eventName")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count("errorCode").alias("errors"),
            _count_if(F.col("userIdentity.type") == "AWSService").alias("service_type_rows"),
        )
    )


def root_account_activity(events: DataFrame) -> DataFrame:
    """Every call made with the account's root identity."""
    return events.where(F.col("userIdentity.type") == "Root").select(
        "dt",
        event_time().alias("event_time"),
        "eventSource",
        "eventName",
        "sourceIPAddress",
        "userAgent",
        "errorCode",
        F.col("userIdentity.sessionContext.attributes.mfaAuthenticated").alias("mfa"),
        F.col("readOnly").alias("read_only"),
    )


def mfa_less_writes(events: DataFrame) -> DataFrame:
    """Write calls from sessions not authenticated with MFA, per principal, day and service."""
    e = events.where(
        (F.col("readOnly") == "false")
        & (F.col("userIdentity.sessionContext.attributes.mfaAuthenticated") == "false")
    ).select("dt", principal().alias("principal"), "eventSource", "eventName", "errorCode", event_time().alias("t"))
    return e.groupBy("dt", "principal", "eventSource").agg(
        F.count(F.lit(1)).alias("calls"),
        _vocab_count("eventName").alias("apis"),
        F.count("errorCode").alias("failed"),
        F.min("t").alias("first_call"),
        F.max("t").alias("last_call"),
    )


def console_logins(events: DataFrame) -> DataFrame:
    """Console sign-ins with a failure flag and the sign-in's MFA answer.

    A sign-in failed when it has an error code or its response says
    ``{"ConsoleLogin": "Failure"}``; some failed sign-ins lack the code.
    """
    failed = F.col("errorCode").isNotNull() | F.coalesce(
        json_string("responseElements", "ConsoleLogin") == "Failure", F.lit(False)
    )
    return events.where(F.col("eventName") == "ConsoleLogin").select(
        "dt",
        event_time().alias("t"),
        principal().alias("principal"),
        "sourceIPAddress",
        failed.alias("failed"),
        json_string("additionalEventData", "MFAUsed").alias("console_mfa"),
    )


def console_login_daily(events: DataFrame) -> DataFrame:
    """Console sign-ins per principal and day: attempts, failures, MFA-less successes, addresses."""
    logins = console_logins(events)
    no_mfa = ~F.col("failed") & (F.col("console_mfa").isNull() | (F.col("console_mfa") == "No"))
    return logins.groupBy("dt", "principal").agg(
        F.count(F.lit(1)).alias("logins"),
        _count_if(F.col("failed")).alias("failed"),
        _count_if(no_mfa).alias("succeeded_without_mfa"),
        _long(F.countDistinct("sourceIPAddress")).alias("distinct_ips"),
        F.min("t").alias("first_login"),
        F.max("t").alias("last_login"),
    )


def shared_source_ips(events: DataFrame, min_principals: int = 2) -> DataFrame:
    """Addresses used by two or more principals on a day."""
    e = events.select("dt", "sourceIPAddress", principal().alias("principal"), "errorCode").where(
        F.col("sourceIPAddress").isNotNull() & F.col("principal").isNotNull()
    )
    return (
        e.groupBy("dt", "sourceIPAddress")
        .agg(
            _long(F.countDistinct("principal")).alias("principals"),
            F.count(F.lit(1)).alias("calls"),
            F.count("errorCode").alias("errors"),
        )
        .where(F.col("principals") >= min_principals)
    )


def activity_buckets(events: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Every principal's calls per address and clock-aligned bucket, unfiltered."""
    e = events.select(
        "dt",
        principal().alias("principal"),
        "sourceIPAddress",
        bucket_start(event_time(), bucket_seconds).alias("bucket_start"),
        "eventName",
        "eventSource",
        "readOnly",
        "errorCode",
    )
    return e.groupBy("dt", "principal", "sourceIPAddress", "bucket_start").agg(
        F.count(F.lit(1)).alias("calls"),
        _vocab_count("eventName").alias("distinct_apis"),
        _vocab_count("eventSource").alias("distinct_services"),
        _count_if(F.col("readOnly") == "true").alias("read_calls"),
        F.count("errorCode").alias("errors"),
    )


def access_key_usage(events: DataFrame) -> DataFrame:
    """Each access key's first and last use, owners, addresses, failures and active days."""
    key = F.col("accessKeyId")
    e = events.where(F.col("userIdentity.accessKeyId").isNotNull()).select(
        F.col("userIdentity.accessKeyId").alias("accessKeyId"),
        event_time().alias("t"),
        principal().alias("principal"),
        "sourceIPAddress",
        "errorCode",
        "dt",
    )
    kind = (
        F.when(key.startswith("AKIA"), "long-term").when(key.startswith("ASIA"), "temporary").otherwise("other")
    )
    return (
        e.groupBy("accessKeyId")
        .agg(
            F.min("t").alias("first_used"),
            F.max("t").alias("last_used"),
            F.count(F.lit(1)).alias("calls"),
            _long(F.countDistinct("principal")).alias("principals"),
            _long(F.countDistinct("sourceIPAddress")).alias("distinct_ips"),
            F.count("errorCode").alias("errors"),
            _long(F.countDistinct("dt")).alias("days"),
        )
        .select(
            "accessKeyId",
            kind.alias("key_kind"),
            "first_used",
            "last_used",
            "calls",
            "principals",
            "distinct_ips",
            "errors",
            "days",
        )
    )


def misfiled_events(events: DataFrame) -> DataFrame:
    """Events stored under a day folder other than their own UTC call date."""
    t = event_time()
    e = events.select(
        "eventId",
        "eventTime",
        utc_date_text(t).alias("event_date"),
        "dt",
        "region",
        "log_key",
        F.date_diff(dt_date("dt"), utc_date(t)).cast("long").alias("days_off"),
    )
    return e.where(F.col("event_date").isNotNull() & (F.col("event_date") != F.col("dt")))


def data_quality_summary(events: DataFrame) -> DataFrame:
    """Per region and day, the defects that silently hide findings.

    Rows are equal when the SHA-256 digests of all their columns are. Copies of
    an event have its id too, so one move of ids, digests and flags brings both
    kinds of repeats together, and whole rows stay where they are.
    """
    t = event_time()
    rp = F.col("requestParameters")
    content = F.to_json(F.struct(*events.columns), {"ignoreNullFields": "false"})
    defects = {
        "bad_time": ~is_iso8601("eventTime"),
        "null_identity": F.col("userIdentity").isNull() | F.col("userIdentity.type").isNull(),
        "null_source_ip": F.col("sourceIPAddress").isNull(),
        "misfiled": F.coalesce(t.isNotNull() & (utc_date_text(t) != F.col("dt")), F.lit(False)),
        "bad_json": rp.isNotNull() & ~F.coalesce(is_valid_json(rp), F.lit(True)),
    }
    day = ["region", "dt"]
    flags = events.select(*day, "eventId", F.unhex(F.sha2(content, 256)).alias("_digest"), *[c.cast("byte").alias(n) for n, c in defects.items()])
    sums = [F.sum(n).alias(n) for n in defects]
    per_row = flags.repartition(*day, "eventId").groupBy(*day, "eventId", "_digest").agg(F.count(F.lit(1)).alias("rows"), *sums)
    per_event = per_row.groupBy(*day, "eventId").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("_distinct"), *sums)
    return per_event.groupBy(*day).agg(
        F.sum("rows").alias("rows"),
        *sums[:3],
        (F.sum("rows") - F.sum("_distinct")).alias("repeated_rows"),
        (F.sum("rows") - F.count("eventId")).alias("repeated_ids"),
        *sums[3:],
    )


def request_schema_drift(events: DataFrame) -> DataFrame:
    """Which top-level request keys each API sends; text that is not a JSON object
    counts once under a NULL key."""
    rp = F.col("requestParameters")
    keys = F.when(is_json_object(rp), F.array_distinct(F.json_object_keys(rp))).otherwise(
        F.array(F.lit(None).cast("string"))
    )
    e = events.where(rp.isNotNull()).select(
        "eventSource", "eventName", "dt", F.explode(keys).alias("json_key")
    )
    return e.groupBy("eventSource", "eventName", "json_key").agg(
        F.count(F.lit(1)).alias("rows"),
        _long(F.countDistinct("dt")).alias("days"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Events recorded more than once: copies, objects, days and content variants.

    Ids with several rows are found from a narrow count per eventId; only
    their rows are then grouped by full content (without file and folder) to
    count variants, so the wide shuffle covers the repeats, not the table.
    """
    per_id = events.groupBy("eventId").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("log_key").cast("long").alias("objects"),
        F.countDistinct("dt").cast("long").alias("days"),
    ).where(F.col("copies") > 1)
    content = [c for c in events.columns if c not in ("log_key", "dt")]
    repeated = events.join(per_id.select("eventId"), "eventId", "left_semi")
    variants = repeated.select(*content).distinct().groupBy("eventId").agg(F.count(F.lit(1)).alias("variants"))
    return per_id.join(variants, "eventId").select("eventId", "copies", "objects", "days", "variants")


def top_apis_per_principal(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Each principal's most-called APIs over the whole history (the top list is the feature).

    Counting happens per (principal, API) with map-side combining; the ranking
    window then sees one row per API a principal used, never its raw calls.
    """
    counts = (
        events.select(principal().alias("principal"), "eventName")
        .where(F.col("principal").isNotNull())
        .groupBy("principal", "eventName")
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    w = Window.partitionBy("principal").orderBy(F.desc("calls"), F.asc("eventName"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= top_n)
        .select("principal", "rank", "eventName", "calls")
    )


def principal_first_seen(events: DataFrame) -> DataFrame:
    """First and last time each principal was seen from each address over the whole history."""
    e = events.select(
        principal().alias("principal"),
        "sourceIPAddress",
        event_time().alias("t"),
        "dt",
        "eventId",
        "eventName",
    ).where(F.col("principal").isNotNull() & F.col("sourceIPAddress").isNotNull() & F.col("t").isNotNull())
    return e.groupBy("principal", "sourceIPAddress").agg(
        F.min("t").alias("first_seen"),
        F.max("t").alias("last_seen"),
        F.count(F.lit(1)).alias("calls"),
        _long(F.countDistinct("dt")).alias("days"),
        F.min(F.struct("t", "eventId", "eventName"))["eventName"].alias("first_event"),
    )


# Managed policies that grant broad control, compared without case.
PRIVILEGED_POLICY_NAMES = ("administratoraccess", "poweruseraccess", "iamfullaccess")


def policy_grant_summary(events: DataFrame) -> DataFrame:
    """Daily permission grants per policy, with targets, actors, failures and a flag
    for broad managed policies.

    Policy ARNs arrive in mixed case (``administratoraccess``), which
    case-sensitive checks miss, so they are grouped lower-cased; grants without
    a policy ARN (inline policies, group membership) form the NULL group.
    """
    from auditlens.operators.detections import GRANT_NAMES

    rp = parsed("requestParameters")
    e = events.where(
        (F.col("eventSource") == "iam.amazonaws.com") & F.col("eventName").isin(*GRANT_NAMES)
    ).select(
        "dt",
        F.lower(variant_scalar(rp, "policyArn")).alias("policy"),
        F.coalesce(
            variant_scalar(rp, "userName"), variant_scalar(rp, "roleName"), variant_scalar(rp, "groupName")
        ).alias("target"),
        principal().alias("actor"),
        "errorCode",
    )
    name = F.substring_index(F.col("policy"), "/", -1)
    return e.groupBy("dt", "policy").agg(
        F.count(F.lit(1)).alias("grants"),
        _long(F.countDistinct("target")).alias("targets"),
        _long(F.countDistinct("actor")).alias("actors"),
        F.count("errorCode").alias("failed"),
    ).select(
        "dt",
        "policy",
        "grants",
        "targets",
        "actors",
        "failed",
        F.coalesce(name.isin(*PRIVILEGED_POLICY_NAMES), F.lit(False)).alias("privileged"),
    )
