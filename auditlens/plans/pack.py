"""The detection pack: run all six detections for a day (or every day), write each
findings file, and report rows found and bytes scanned per detection."""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlens.operators.delivery import first_deliveries
from auditlens.operators.detections import (
    ACCOUNT_CREATION_NAMES,
    AUTH_ERROR_CODES,
    AUTH_NAMES,
    BUCKET_WEAKENING_LABELS,
    DETECTIONS,
    GRANT_NAMES,
    TRAIL_CONTROL_NAMES,
)
from auditlens.session import accept_repeated_keys, fresh_folder
from auditlens.sinks.csv_text import findings_lines, write_findings, write_lines
from auditlens.sources import raw_logs

log = logging.getLogger(__name__)

DAY_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("detection", T.StringType()),
        T.StructField("technique", T.StringType()),
        T.StructField("rows_found", T.LongType()),
        T.StructField("bytes_scanned", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


# Columns any detection reads; the day's rows are kept with these only.
DETECTION_COLUMNS = [
    "dt",
    "eventId",
    "eventTime",
    "eventSource",
    "eventName",
    "userIdentity",
    "sourceIPAddress",
    "userAgent",
    "errorCode",
    "requestParameters",
    "additionalEventData",
    "readOnly",
    "log_key",
]


def detection_rows(events: DataFrame) -> DataFrame:
    """Rows some detection can keep: the union of their row filters, pushed to the scan."""
    name = F.col("eventName")
    source = F.col("eventSource")
    cond = (
        ((source == "iam.amazonaws.com") & name.isin("CreateUser", *ACCOUNT_CREATION_NAMES, *GRANT_NAMES))
        | ((source == "cloudtrail.amazonaws.com") & name.isin(*TRAIL_CONTROL_NAMES))
        | (F.col("readOnly") == "true")
        | name.isin(*AUTH_NAMES)
        | F.col("errorCode").isin(*AUTH_ERROR_CODES)
        | ((source == "s3.amazonaws.com") & name.isin(*[n for n, _ in BUCKET_WEAKENING_LABELS]))
    )
    return events.where(cond).select(*DETECTION_COLUMNS)


def today_utc() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y/%m/%d")


def bytes_scanned(events: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per day: sum over the day's distinct object keys of each key's largest size."""
    keys = events.select("dt", "log_key").distinct()
    sizes = first_deliveries(deliveries).select("log_key", "size_bytes")
    return keys.join(sizes, "log_key", "left").groupBy("dt").agg(
        F.sum("size_bytes").cast("long").alias("bytes_scanned")
    )


def detect_day(
    spark: SparkSession,
    events: DataFrame,
    deliveries: DataFrame,
    out_root: str,
    day: str | None = None,
    detections=DETECTIONS,
    scanned_bytes: int | None = None,
) -> DataFrame:
    """Run the pack on one ``yyyy/MM/dd`` day (default: today, UTC).

    Bytes scanned come from the delivery notifications of the day's objects,
    or from ``scanned_bytes`` when the caller measured the objects it read.

    The day's rows are read once, narrowed to the rows and columns some
    detection can use, and kept for all six detections. Each
    detection writes ``<out_root>/<yyyy-MM-dd>/<name>.csv`` (a header-only file
    when it finds nothing; a rerun replaces it). A failing detection is
    reported as FAILED and the others still run.
    """
    day = day or today_utc()
    day_all = events.where(F.col("dt") == day)
    day_events = detection_rows(day_all).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if scanned_bytes is not None:
            total_bytes = scanned_bytes
        else:
            scanned = bytes_scanned(day_all.select("dt", "log_key"), deliveries).collect()
            total_bytes = scanned[0]["bytes_scanned"] if scanned else 0
        rows = []
        for d in detections:
            try:
                findings = d.run(day_events).persist()
                write_findings(findings, d, out_root, day)
                found = findings.count()
                findings.unpersist()
                rows.append((d.name, d.technique, found, total_bytes, "SUCCEEDED"))
            except Exception as exc:  # reported per detection; the pack carries on
                log.warning("detection %s failed for %s: %s", d.name, day, exc)
                rows.append((d.name, d.technique, None, total_bytes, "FAILED"))
        return spark.createDataFrame(rows, DAY_SUMMARY_SCHEMA)
    finally:
        day_events.unpersist()


def detect_backfill(
    spark: SparkSession,
    events: DataFrame,
    deliveries: DataFrame,
    out_root: str,
    detections=DETECTIONS,
) -> DataFrame:
    """Run the pack for every day of ``events``.

    Detections keep ``dt`` in all their keys, so one run per detection covers
    every day and each day's findings equal a single-day run. Files land in
    ``<out_root>/day=<yyyy-MM-dd>/detection=<name>/``; a rerun replaces the
    files of the days it covers. Each detection is written by its own job, so
    one failing detection is reported and the rest still run; if that job
    fails, the detection is rerun day by day and only the failing days are
    reported as FAILED.
    """
    days = events.select("dt").distinct()
    scanned = bytes_scanned(events, deliveries)
    parts = []
    for d in detections:
        base = days.join(scanned, "dt", "left").select(
            "dt", F.lit(d.name).alias("detection"), F.lit(d.technique).alias("technique"), "bytes_scanned"
        )
        try:
            findings = d.run(events)
            write_lines(findings_lines(d, findings, days), out_root)
            counts = findings.groupBy("dt").agg(F.count(F.lit(1)).alias("rows_found"))
            status = F.lit("SUCCEEDED")
        except Exception as exc:  # isolate the failing days; the pack carries on
            log.warning("detection %s failed in backfill, retrying day by day: %s", d.name, exc)
            counts = _day_by_day(spark, d, events, out_root)
            status = F.when(F.col("rows_found").isNull(), F.lit("FAILED")).otherwise(F.lit("SUCCEEDED"))
        parts.append(
            base.join(counts, "dt", "left").select(
                "dt",
                "detection",
                "technique",
                F.when(status == "SUCCEEDED", F.coalesce("rows_found", F.lit(0))).cast("long").alias("rows_found"),
                "bytes_scanned",
                status.alias("status"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _day_by_day(spark: SparkSession, detection, events: DataFrame, out_root: str) -> DataFrame:
    """Run one detection per day after an all-days run failed; failed days get NULL counts."""
    results = []
    for row in events.select("dt").distinct().collect():
        day = row["dt"]
        day_events = events.where(F.col("dt") == day)
        try:
            findings = detection.run(day_events).persist()
            write_lines(findings_lines(detection, findings, day_events.select("dt").distinct()), out_root)
            results.append((day, findings.count()))
            findings.unpersist()
        except Exception as exc:  # reported as a failed day
            log.warning("detection %s failed for %s: %s", detection.name, day, exc)
            results.append((day, None))
    return spark.createDataFrame(results, "dt string, rows_found long")


def detect_day_from_raw(
    spark: SparkSession,
    objects: DataFrame,
    out_root: str,
    day: str | None = None,
    regions: Sequence[str] = raw_logs.DEFAULT_REGIONS,
    detections=DETECTIONS,
) -> DataFrame:
    """Run the pack on one day straight from its stored gzip files, and count the input that could hide findings.

    ``objects`` has ``log_key`` and ``content``, from ``raw_logs.stored_day`` or a
    table of stored files; only those of the day and regions are opened. Adds
    two columns to the summary of ``detect_day``: ``unreadable_files`` (empty, cut
    off, not gzip, not valid JSON or without records) and ``bad_records`` (records
    of the other files whose identity or time is malformed). Their readable
    fields still reach the detections.

    Each file is opened once: the records are kept under the session's checkpoint
    folder for the counts and all detections, so a lost executor changes neither.
    """
    accept_repeated_keys(spark)
    day = day or today_utc()
    wanted = [F.col("log_key").contains(f"/CloudTrail/{region}/{day}/") for region in regions]
    files = objects.where(reduce(or_, wanted, F.lit(False)))
    opened = files.select("log_key", F.octet_length("content").alias("bytes"), raw_logs.record_texts(raw_logs.unzipped("content")).alias("records"))
    kept = fresh_folder(spark, "raw-day")
    opened.write.parquet(kept)
    opened = spark.read.schema(opened.schema).parquet(kept)
    files_read = opened.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.count_if(F.col("records").isNull())).first()
    records = opened.select("log_key", F.posexplode("records").alias("record_index", "record"))
    bad = records.where(F.size(raw_logs.record_problems("record")) > 0).count()
    summary = detect_day(spark, raw_logs.decode_records(records), None, out_root, day, detections, scanned_bytes=files_read[0])
    return summary.select(
        "detection", "technique", "rows_found", "bytes_scanned", F.lit(files_read[1]).cast("long").alias("unreadable_files"),
        F.lit(bad).cast("long").alias("bad_records"), "status",
    )
