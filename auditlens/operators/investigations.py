"""Jobs that turn single calls and alerts into cases: what is still exposed, who was behind a role, what belongs together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions.identity import principal
from auditlens.functions.json import parsed, variant_scalar
from auditlens.functions.time import event_time
from auditlens.operators.graphs import connected_components

#: Calls that attach a policy or weaken a resource, by the request key that names the resource, and what undoes them.
POLICY_HOLDERS = (("User", "userName"), ("Role", "roleName"), ("Group", "groupName"))
BUCKET_PROTECTIONS = ("PublicAccessBlock", "Policy", "Encryption", "Lifecycle")


def exposure_rules() -> list[tuple[str, str, str, bool, bool]]:
    """(eventName, exposure it concerns, request key of the resource, whether it names one policy, whether it opens)."""
    rules = []
    for holder, key in POLICY_HOLDERS:
        exposure = f"Attach{holder}Policy"
        rules += [(exposure, exposure, key, True, True), (f"Detach{holder}Policy", exposure, key, True, False), (f"Delete{holder}", exposure, key, False, False)]
    for opening, closing in (("StopLogging", "StartLogging"), ("DeleteTrail", "CreateTrail")):
        rules += [(opening, opening, "name", False, True), (closing, opening, "name", False, False)]
    for protection in BUCKET_PROTECTIONS:
        exposure = f"DeleteBucket{protection}"
        rules += [(exposure, exposure, "bucketName", False, True)]
        rules += [(closing, exposure, "bucketName", False, False) for closing in (f"PutBucket{protection}", "DeleteBucket")]
    return rules


def open_exposures(events: DataFrame) -> DataFrame:
    """Policies still attached, trails still stopped and bucket protections still missing at the end of the log.

    An exposure is open when it was opened after everything that closes it.
    Closings are first reduced to the latest one per resource, so each opening
    meets at most two rows: the latest closing of its policy, and the latest one
    of its whole resource.
    """
    spark = events.sparkSession
    rules = spark.createDataFrame(exposure_rules(), "eventName string, exposure string, key string, one_policy boolean, opens boolean")
    names = sorted({rule[0] for rule in exposure_rules()})
    calls = events.where(F.col("errorCode").isNull() & F.col("eventName").isin(names)).select(
        "eventName", event_time().alias("t"), principal().alias("principal"), parsed("requestParameters").alias("request")
    )

    def text(key: str) -> Column:
        value = F.try_variant_get("request", f"$.{key}", "variant")
        return F.when(F.schema_of_variant(value) == "STRING", variant_scalar(F.col("request"), key))

    trail = F.when(text("name").startswith("arn:"), F.substring_index(text("name"), "/", -1)).otherwise(text("name"))
    resource = F.when(F.col("key") == "name", trail)
    for _, key in (*POLICY_HOLDERS, ("Bucket", "bucketName")):
        resource = resource.when(F.col("key") == key, text(key))
    known = (
        calls.where("t is not null").join(F.broadcast(rules), "eventName")
        .select("exposure", resource.alias("resource"), F.when(F.col("one_policy"), text("policyArn")).alias("policy_arn"), "one_policy", "opens", "t", "principal")
        .where("resource is not null and (policy_arn is not null or not one_policy)")
    )
    closings = known.where("not opens")
    latest = closings.where("one_policy").groupBy("exposure", "resource", "policy_arn").agg(F.max("t").alias("detached"))
    whole = closings.where("not one_policy").groupBy("exposure", "resource").agg(F.max("t").alias("closed"))
    first = F.min(F.struct("t", F.col("principal").isNull().alias("unnamed"), "principal"))
    return (
        known.where("opens").join(latest, ["exposure", "resource", "policy_arn"], "left").join(whole, ["exposure", "resource"], "left")
        .where("(detached is null or t > detached) and (closed is null or t > closed)")
        .groupBy("exposure", "resource", "policy_arn").agg(first.alias("first"), F.count("*").alias("openings"))
        .select("exposure", "resource", "policy_arn", F.col("first.t").alias("opened_at"), F.col("first.principal").alias("opened_by"), "openings")
    )


def role_session_attribution(events: DataFrame, max_age_s: int = 43200, bucket_s: int = 3600) -> DataFrame:
    """What each assumed-role session did, and which caller had opened it.

    A call belongs to the latest opening of its role and session at or before it,
    if that isn't older than ``max_age_s``. Openings are looked up inside time
    buckets, and one row per bucket carries the latest opening on to the next
    ones, so a session that makes most of all calls is never sorted in one task.
    """
    time = event_time().alias("t")
    assumed = events.where((F.col("eventSource") == "sts.amazonaws.com") & (F.col("eventName") == "AssumeRole") & F.col("errorCode").isNull())
    request = assumed.select(time, principal().alias("by"), parsed("requestParameters").alias("request"))

    def text(key: str) -> Column:
        value = F.try_variant_get("request", f"$.{key}", "variant")
        return F.when(F.schema_of_variant(value) == "STRING", variant_scalar(F.col("request"), key))

    openings = (
        request.select(F.concat(F.substring_index(text("roleArn"), "/", -1), F.lit("/"), text("roleSessionName")).alias("session"), "t", "by")
        .where("session is not null and t is not null").groupBy("session", "t").agg(F.min("by").alias("by"))
    )
    arn = F.col("userIdentity.arn")
    calls = events.where((F.col("userIdentity.type") == "AssumedRole") & arn.isNotNull()).select(
        F.when(arn.contains(":assumed-role/"), F.substring_index(arn, ":assumed-role/", -1)).alias("session"),
        time, arn.alias("session_arn"), "eventName", "readOnly", "errorCode",
    ).where("t is not null")

    bucket = F.floor(F.unix_seconds("t") / bucket_s).alias("bucket")
    both = calls.select("*", bucket, F.lit(None).cast("struct<t: timestamp, by: string>").alias("opened")).unionByName(
        openings.select("session", "t", bucket, F.struct("t", "by").alias("opened")), allowMissingColumns=True
    )
    # Of calls and openings at the same time, all calls see the openings.
    so_far = Window.partitionBy("session", "bucket").orderBy(F.unix_micros("t")).rangeBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("session").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("session", "bucket").agg(F.max("opened").alias("last")).select("session", "bucket", F.max("last").over(earlier).alias("before"))
    found = (
        both.withColumn("within", F.max("opened").over(so_far)).where("session_arn is not null")
        .join(carried, ["session", "bucket"], "left").withColumn("opening", F.coalesce("within", "before"))
    )
    fresh = F.unix_micros("t") - F.unix_micros("opening.t") <= max_age_s * 1_000_000
    return (
        found.withColumn("opening", F.when(fresh, F.col("opening")))
        .groupBy("session_arn", F.col("opening.t").alias("opened_at"), F.col("opening.by").alias("opened_by"))
        .agg(
            F.count("*").alias("calls"),
            F.count_if(F.col("readOnly") == "false").alias("write_calls"),
            F.count("errorCode").alias("errors"),
            F.size(F.collect_set("eventName")).cast("long").alias("distinct_apis"),
            F.max("t").alias("last_call"),
        )
    )


def correlate_incidents(alerts: DataFrame, gap_s: int = 3600) -> DataFrame:
    """Incidents: alerts of at least two techniques, connected by a shared caller or address within ``gap_s`` seconds.

    Alerts with the same caller in one time slot as long as the gap are linked
    anyway, so each slot of a caller or address is one node. A node is linked to
    the next slot's if the gap between them allows it, and an alert links its
    caller's node to its address's. So links grow with the alerts, not with
    their pairs, however many alerts share a caller.
    """
    micros, step = F.unix_micros("alert_time"), gap_s * 1_000_000
    slot = F.floor(micros / step)

    def node(kind: str, column: str) -> Column:
        return F.when(F.col(column).isNotNull(), F.struct(F.lit(kind).alias("kind"), F.col(column).alias("value"), slot.alias("slot")))

    kept = alerts.where("alert_time is not null and coalesce(severity not in ('LOW', 'INFO'), true)").select(
        "alert_time", "principal", "sourceIPAddress", "technique", "severity", node("caller", "principal").alias("caller"), node("address", "sourceIPAddress").alias("address")
    )
    nodes = kept.select(F.explode(F.array("caller", "address")).alias("node"), micros.alias("at")).where("node is not null")
    spans = nodes.groupBy("node").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    following = spans.select(F.struct("node.kind", "node.value", (F.col("node.slot") - 1).alias("slot")).alias("node"), F.col("node").alias("next"), F.col("first").alias("next_first"))
    links = spans.join(following, "node").where(F.col("next_first") - F.col("last") <= step).select(F.col("node").alias("a"), F.col("next").alias("b"))
    links = links.unionByName(kept.where("caller is not null and address is not null").select(F.col("caller").alias("a"), F.col("address").alias("b")))
    incident = connected_components(links).select(F.col("node").alias("start"), "component")
    rank = F.create_map(*[F.lit(x) for pair in (("CRITICAL", 3), ("HIGH", 2), ("MEDIUM", 1)) for x in pair])
    techniques = F.array_sort(F.collect_set("technique"))
    return (
        kept.withColumn("start", F.coalesce("caller", "address")).where("start is not null").join(incident, "start", "left")
        .groupBy(F.coalesce("component", "start").alias("incident"))
        .agg(
            F.min("alert_time").alias("first_alert"),
            F.max("alert_time").alias("last_alert"),
            F.count("*").alias("alerts"),
            F.countDistinct("principal").alias("principals"),
            F.countDistinct("sourceIPAddress").alias("addresses"),
            F.array_join(techniques, ", ").alias("techniques"),
            F.max_by("severity", rank[F.col("severity")]).alias("severity"),
            F.size(techniques).alias("kinds"),
        )
        .where("kinds >= 2").drop("incident", "kinds")
    )
