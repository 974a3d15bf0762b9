"""Compaction of decoded and raw log records into one columnar table.

Small gzip objects make listing and task start-up dominate at scale. The
compacted table is Parquet partitioned by ``region`` and ``dt``, so later
jobs prune to the days and regions they need and read only their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.schema import EVENT_COLUMNS
from auditlens.sources.raw_logs import decode_log_bodies, quarantine_bad_logs


def all_records(events: DataFrame, bodies: DataFrame) -> DataFrame:
    """Decoded rows plus the records decoded from raw objects, in table column order."""
    return events.select(*EVENT_COLUMNS).unionByName(decode_log_bodies(bodies).select(*EVENT_COLUMNS))


def write_compacted(
    records: DataFrame, path: str, files_per_partition: int = 8, max_records_per_file: int = 5_000_000
) -> None:
    """Write records partitioned by region and day; rerun days are replaced, never appended.

    Rows are spread over ``files_per_partition`` writers per (region, day) by a
    hash of their id, so a busy day is written by several tasks rather than
    one, while a quiet day still becomes a few files instead of thousands.
    Size ``files_per_partition`` to about a day's bytes / 256 MB on a cluster.
    Within each file rows are sorted by service and API, so Parquet row-group
    statistics let the detections' pushed-down filters (one service, a few
    API names) skip most row groups.
    """
    salt = F.pmod(F.xxhash64("eventId", "log_key"), F.lit(files_per_partition))
    (
        records.repartition("region", "dt", salt)
        .sortWithinPartitions("region", "dt", "eventSource", "eventName")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("region", "dt")
        .parquet(path)
    )


def compaction_summary(spark: SparkSession, path: str) -> DataFrame:
    """Rows and distinct objects per written (region, dt) partition, read back from the table."""
    return (
        spark.read.parquet(path)
        .groupBy("region", "dt")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("log_key").cast("long").alias("objects"))
    )


def compact_logs(spark: SparkSession, events: DataFrame, bodies: DataFrame, path: str) -> DataFrame:
    """Compact both inputs into ``path`` and report what each partition holds."""
    write_compacted(all_records(events, bodies), path)
    return compaction_summary(spark, path)


def write_quarantine(bodies: DataFrame, table_path: str) -> str:
    """Write the problem list next to a decoded table, as ``<table>_quarantine``."""
    target = table_path.rstrip("/") + "_quarantine"
    quarantine_bad_logs(bodies).write.mode("overwrite").parquet(target)
    return target


def decode_with_quarantine(bodies: DataFrame, table_path: str) -> str:
    """Decode raw objects into ``table_path`` (partitioned by region and day) and
    write every undecodable object or malformed record next to it, so no bad
    input is silently lost."""
    write_compacted(decode_log_bodies(bodies), table_path)
    return write_quarantine(bodies, table_path)
