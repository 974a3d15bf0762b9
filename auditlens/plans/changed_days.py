"""The daily hunt over just those days that received new log objects.

Every run has a version of the findings of each day it covers. Versions are
kept, so what a rerun added or withdrew can be told, and the newest version of
each day together make up the current findings. All runs that are due are
worked out in one pass: a day's rows are read once and go into each of its
versions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlens.operators.delivery import first_deliveries
from auditlens.plans.alerts import ALERT_COLUMNS, alert_feed
from auditlens.plans.pack import detection_rows
from auditlens.sources.raw_logs import existing_folders

DAY_S = 86400
RUN_COLUMNS = ("run_time", "dt", "new_objects", "findings", "added", "withdrawn")


def run_after(arrival: Column, hour: int) -> Column:
    """The first daily run, at ``hour`` UTC, after an arrival; an object that arrives with a run waits for the next one."""
    since = F.floor((F.unix_seconds(arrival) - hour * 3600) / DAY_S)
    return F.timestamp_seconds((since + 1) * DAY_S + hour * 3600)


def _stored(spark: SparkSession, folder: str) -> DataFrame | None:
    return spark.read.parquet(folder) if existing_folders(spark, [folder]) else None


def hunt_changed_days(events: DataFrame, deliveries: DataFrame, table: str, until: Column | None = None, hour: int = 1) -> DataFrame:
    """Makes all daily runs that are due, up to the time ``until`` (all arrivals by default), and returns the log of all runs so far.

    A run covers each ``dt`` with an object that arrived in the 24 hours before
    it, and hunts through the day's rows that had arrived by then. The log has one
    row per run and day: new objects, findings, and how many of them were added
    or withdrawn since the day's last version, repeats counted. Rows of objects
    without a notification are left out.

    ``table`` is a folder for the findings and the log. The log is written last,
    and a run counts as made once it is there. So a stop at any point leaves runs
    to be made again, with the same result, and none is skipped or made twice.
    """
    spark = events.sparkSession
    log, findings = f"{table.rstrip('/')}/runs", f"{table.rstrip('/')}/findings"
    done = _stored(spark, log)
    last = done.agg(F.max("run_time")).first()[0] if done is not None else None

    arrived = first_deliveries(deliveries).select("log_key", run_after(F.col("first_delivered_at"), hour).alias("run_time"))
    if until is not None:
        arrived = arrived.where(F.col("run_time") <= until)
    objects = events.select("dt", "log_key").distinct().join(arrived, "log_key")
    due = objects if last is None else objects.where(F.col("run_time") > F.lit(last))
    covered = due.groupBy("run_time", "dt").agg(F.count("*").alias("new_objects")).persist()
    days = [row.dt for row in covered.select("dt").distinct().collect()]
    if days:
        _write_versions(events.where(F.col("dt").isin(days)), arrived, covered, findings)
        _log(spark, covered, findings, last).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(log)
    covered.unpersist()
    runs = _stored(spark, log)
    return runs.select(*RUN_COLUMNS) if runs is not None else covered.select("run_time", "dt", *[F.lit(0).cast("long").alias(c) for c in RUN_COLUMNS[2:]])


def _write_versions(events: DataFrame, arrived: DataFrame, covered: DataFrame, folder: str) -> None:
    """Findings of every day and run in ``covered``. Detections keep ``dt`` in all keys, so a day's versions go through them side by side as days of their own."""
    versions = covered.select("dt", F.col("run_time").alias("version"))
    rows = detection_rows(events).join(arrived, "log_key").join(F.broadcast(versions), "dt").where("run_time <= version")
    named = rows.withColumn("dt", F.concat_ws("@", "dt", F.unix_seconds("version"))).drop("version", "run_time")
    found = alert_feed(named).withColumn("run_time", F.timestamp_seconds(F.substring_index("dt", "@", -1).cast("long")))
    found = found.withColumn("dt", F.substring_index("dt", "@", 1)).withColumn("run_date", F.date_format("run_time", "yyyy-MM-dd"))
    found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(folder)


def _log(spark: SparkSession, covered: DataFrame, folder: str, last: datetime | None) -> DataFrame:
    """The log's rows for the runs in ``covered``: each version is compared with the day's one before."""
    stored = spark.read.parquet(folder)
    versions = covered.select("dt", "run_time", "new_objects")
    if last is not None:  # the newest version from earlier runs
        before = spark.read.parquet(folder.removesuffix("findings") + "runs").where(F.col("run_time") <= F.lit(last))
        before = before.join(covered.select("dt").distinct(), "dt", "left_semi").groupBy("dt").agg(F.max("run_time").alias("run_time"))
        versions = versions.unionByName(before.withColumn("new_objects", F.lit(None).cast("long")))
    steps = versions.withColumn("next", F.lead("run_time").over(Window.partitionBy("dt").orderBy("run_time")))
    found = stored.join(F.broadcast(steps), ["dt", "run_time"])
    # Each finding counts for its own version and against the next one; what is left over was added or withdrawn.
    counted = found.select(*ALERT_COLUMNS, "run_time", F.lit(1).alias("change"), F.lit(1).alias("here")).unionByName(
        found.where("next is not null").select(*ALERT_COLUMNS, F.col("next").alias("run_time"), F.lit(-1).alias("change"), F.lit(0).alias("here"))
    )
    changes = counted.groupBy(*ALERT_COLUMNS, "run_time").agg(F.sum("change").alias("change"), F.sum("here").alias("here"))
    sums = changes.groupBy("run_time", "dt").agg(
        F.sum("here").alias("findings"), F.sum(F.greatest("change", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("withdrawn")
    )
    return covered.join(sums, ["run_time", "dt"], "left").na.fill(0).withColumn("run_date", F.date_format("run_time", "yyyy-MM-dd"))


def current_findings(spark: SparkSession, table: str) -> DataFrame:
    """The alerts of the newest version of every day."""
    newest = spark.read.parquet(f"{table.rstrip('/')}/runs").groupBy("dt").agg(F.max("run_time").alias("run_time"))
    return spark.read.parquet(f"{table.rstrip('/')}/findings").join(F.broadcast(newest), ["dt", "run_time"]).select(*ALERT_COLUMNS)
