"""Flat, typed view of trail records: parsed time, caller identity, read-only flag and
the request keys the detections use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.identity import principal
from auditlens.functions.json import json_scalar, parsed, variant_scalar
from auditlens.functions.time import event_time

REQUEST_KEYS = (
    ("user_name", "userName"),
    ("role_name", "roleName"),
    ("group_name", "groupName"),
    ("policy_arn", "policyArn"),
    ("trail_name", "name"),
    ("bucket_name", "bucketName"),
)


def flatten_events(events: DataFrame) -> DataFrame:
    """One typed row per record; the request JSON is parsed once per row."""
    e = events.withColumn("_rp", parsed("requestParameters"))
    ro = F.col("readOnly")
    return e.select(
        "eventId",
        "dt",
        "region",
        event_time().alias("event_time"),
        "eventSource",
        "eventName",
        principal().alias("principal"),
        F.col("userIdentity.type").alias("principal_type"),
        F.col("userIdentity.invokedBy").alias("invoked_by"),
        F.col("userIdentity.sessionContext.attributes.mfaAuthenticated").alias("mfa"),
        "sourceIPAddress",
        F.when(ro == "true", F.lit(True)).when(ro == "false", F.lit(False)).alias("read_only"),
        "errorCode",
        *[variant_scalar(F.col("_rp"), key).alias(name) for name, key in REQUEST_KEYS],
        json_scalar("additionalEventData", "MFAUsed").alias("console_mfa"),
    )


def write_flat(flat: DataFrame, path: str, files_per_day: int = 8) -> None:
    """Write the flat table partitioned by day, replacing the days it holds.

    Rows are spread over ``files_per_day`` writers per day by a hash of their
    id, so each day becomes a few files written in parallel instead of one
    file per input task.
    """
    salt = F.pmod(F.xxhash64("eventId"), F.lit(files_per_day))
    (
        flat.repartition("dt", salt)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt")
        .parquet(path)
    )
