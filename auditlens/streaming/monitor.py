"""Continuous delivery monitoring and exactly-once ingestion of arriving log objects."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from auditlens.functions.time import bucket_start, event_time, seconds_between
from auditlens.sources.raw_logs import KEY_FOLDER_PATTERN, decode_log_bodies, existing_folders
from auditlens.schema import EVENT_COLUMNS


def key_day(log_key: F.Column) -> F.Column:
    """The ``yyyy/MM/dd`` folder inside an object key; fixed for the object,
    unlike the day a notification may carry."""
    return F.regexp_extract(log_key, KEY_FOLDER_PATTERN, 2)


def _new_first_notifications(batch: DataFrame, seen_root: str, batch_id: int) -> DataFrame:
    """This batch's keys not seen in earlier batches, with their earliest notification.

    Seen keys are stored partitioned by the day folder inside the key, which
    never changes for an object (a repeated notification may name another
    day), so only the key days present in this batch are read back.
    """
    spark = batch.sparkSession
    firsts = (
        batch.groupBy("log_key")
        .agg(F.min_by(F.struct("region", "dt", "delivered_at"), "delivered_at").alias("_f"))
        .select("log_key", "_f.region", "_f.dt", "_f.delivered_at", key_day(F.col("log_key")).alias("key_day"))
    )
    if not existing_folders(spark, [seen_root]):
        return firsts  # nothing recorded yet; any other fault stops the batch
    days = [r["key_day"] for r in firsts.select("key_day").distinct().collect()]
    recorded = T.StructType([firsts.schema["log_key"], T.StructField("batch_id", T.LongType()), firsts.schema["key_day"]])
    earlier = (
        spark.read.schema(recorded).parquet(seen_root)
        .where((F.col("batch_id") < batch_id) & F.col("key_day").isin(*days))
        .select("log_key")
    )
    return firsts.join(earlier, "log_key", "left_anti")


def key_stats(events: DataFrame) -> DataFrame:
    """Per object key: its rows and the latest parseable call time among them."""
    return events.groupBy("log_key").agg(
        F.count(F.lit(1)).alias("records"), F.max(event_time()).alias("latest_time")
    )


def delivery_lag_monitor(
    deliveries: DataFrame,
    events: Callable[[], DataFrame],
    state: str,
    sink: str,
    checkpoint: str,
    bucket_seconds: int = 300,
    available_now: bool = True,
) -> StreamingQuery:
    """Objects, records and worst lag per region and arrival bucket, kept current.

    Only a key's first notification counts and only keys with trail rows are
    monitored. The feed is read in arrival order, so the first notification
    of a key in the feed is its earliest (within a batch the earliest is
    taken). Each batch calls ``events`` for the rows there are by then, and
    records its new keys with their counts under ``batch_id=<n>``. It then
    rebuilds the arrival days it touched from all recorded keys.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = _new_first_notifications(batch, state, batch_id)
        new = new.join(key_stats(events().join(new.select("log_key"), "log_key", "left_semi")), "log_key")
        new = new.withColumn("arrival_bucket", bucket_start("delivered_at", bucket_seconds)).withColumn(
            "arrival_day", F.date_format(F.col("arrival_bucket"), "yyyy-MM-dd")
        )
        new.write.mode("overwrite").partitionBy("key_day", "arrival_day").parquet(f"{state}/batch_id={batch_id}")
        touched = [r["arrival_day"] for r in new.select("arrival_day").distinct().collect()]
        if not touched:
            return
        keys = spark.read.parquet(state).where(
            (F.col("batch_id") <= batch_id) & F.col("arrival_day").isin(*touched)
        )
        lag = seconds_between("latest_time", "delivered_at")
        rollup = (
            keys.groupBy("region", "arrival_bucket", "arrival_day")
            .agg(
                F.count(F.lit(1)).alias("objects"),
                F.sum("records").cast("long").alias("records"),
                F.max(lag).alias("max_lag"),
            )
        )
        (
            rollup.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("arrival_day")
            .parquet(sink)
        )

    writer = deliveries.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_new_files(
    deliveries: DataFrame,
    events: Callable[[], DataFrame],
    bodies: Callable[[], DataFrame],
    table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each newly notified object's records to ``table`` exactly once.

    An object's records are its decoded rows plus the records decoded from
    its raw body. Each batch calls ``events`` and ``bodies`` for the tables as
    they are then, so objects that arrive after the start are read too. Repeated notifications of an ingested key add nothing; a
    batch replayed after a failure overwrites its own ``batch_id=<n>`` output.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        new = _new_first_notifications(batch, f"{table}/keys", batch_id).select("log_key", "key_day")
        new.write.mode("overwrite").partitionBy("key_day").parquet(f"{table}/keys/batch_id={batch_id}")
        days = [r["key_day"] for r in new.select("key_day").distinct().collect()]
        new = new.select("log_key")
        # An object's rows carry its own folder day, so only those days are read.
        day_events = events().where(F.col("dt").isin(*days))
        recs = day_events.join(new, "log_key", "left_semi").select(*EVENT_COLUMNS).unionByName(
            decode_log_bodies(bodies().join(new, "log_key", "left_semi")).select(*EVENT_COLUMNS)
        )
        recs.write.mode("overwrite").parquet(f"{table}/records/batch_id={batch_id}")

    writer = deliveries.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_summary(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """Per notified key: folder, first arrival, notifications and ingested records."""
    notes = deliveries.groupBy("log_key").agg(
        F.min_by(F.struct("region", "dt"), "delivered_at").alias("_f"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.count(F.lit(1)).alias("notifications"),
    )
    per_key = records.groupBy("log_key").agg(F.count(F.lit(1)).alias("_records"))
    return notes.join(per_key, "log_key", "left").select(
        "log_key",
        F.col("_f.region").alias("region"),
        F.col("_f.dt").alias("dt"),
        "first_delivered_at",
        "notifications",
        F.coalesce("_records", F.lit(0)).cast("long").alias("records"),
    )
