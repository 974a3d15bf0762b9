"""Discovery bursts in sliding windows, kept current while calls arrive.

Calls are first counted in panes as long as one slide. A window is the sum of
its panes, so a call is stored once or twice and not once per window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditlens.functions.identity import principal
from auditlens.functions.time import bucket_start, event_time
from auditlens.operators.detections import DISCOVERY_NOISE_NAMES, DISCOVERY_NOISE_SOURCES, burst_label, discovery_reads

CALLER = ["principal", "sourceIPAddress"]


def _hour(ts: Column | str) -> Column:
    return F.floor(F.unix_seconds(ts) / 3600)


def _union_of_sets(column: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(column)))


def sliding_bursts_stream(
    stream: DataFrame,
    root: str,
    checkpoint: str,
    window_s: int = 300,
    slide_s: int = 60,
    min_apis: int = 3,
    noise_sources=DISCOVERY_NOISE_SOURCES,
    noise_names=DISCOVERY_NOISE_NAMES,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a query that keeps ``<root>/findings`` equal to ``sliding_discovery_burst`` over all calls so far.

    ``<root>/panes`` is the state: per pane, caller and address a call count
    and the sets of APIs and services. It is filed by the hour in which a
    window begins, and a pane that windows of two hours share is filed under
    both. A batch adds its own panes and works out the windows of only those
    hours that it has calls for, from their own folders. An hour whose calls
    have all arrived is final and is never read again, yet a call counts
    however late it comes. A batch that is repeated after a stop writes the
    same folders once more. ``window_s`` is a multiple of ``slide_s`` and at
    most an hour. Calls without a valid time are left out; a caller or
    address of NULL forms a group.
    """
    back = window_s - slide_s
    starts = F.transform(F.sequence(F.lit(0), F.lit(back), F.lit(slide_s)), lambda s: F.timestamp_seconds(F.unix_seconds("pane") - s))

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        reads = discovery_reads(batch, noise_sources, noise_names).select(
            bucket_start(event_time(), slide_s).alias("pane"), principal().alias("principal"), "sourceIPAddress", "eventName", "eventSource"
        )
        panes = reads.where(F.col("pane").isNotNull()).groupBy("pane", *CALLER).agg(
            F.count(F.lit(1)).alias("calls"), F.collect_set("eventName").alias("names"), F.collect_set("eventSource").alias("sources")
        )
        hours = F.array_distinct(F.array(_hour("pane"), _hour(F.timestamp_seconds(F.unix_seconds("pane") - back))))
        filed = panes.select("*", F.explode(hours).alias("hour"), F.lit(batch_id).alias("batch_id")).persist()
        touched = sorted(r["hour"] for r in filed.select("hour").distinct().collect())
        _replace(filed, ["hour", "batch_id"], f"{root}/panes")
        filed.unpersist()
        if not touched:
            return
        kept = spark.read.option("basePath", f"{root}/panes").parquet(*[f"{root}/panes/hour={h}" for h in touched])
        windows = (
            kept.where(F.col("batch_id") <= batch_id)
            .withColumn("window_start", F.explode(starts))
            .where(_hour("window_start") == F.col("hour"))
            .groupBy("hour", "window_start", *CALLER)
            .agg(F.sum("calls").alias("call_count"), _union_of_sets("names").alias("names"), _union_of_sets("sources").alias("sources"))
            .withColumn("distinct_apis", F.size("names").cast("long"))
            .withColumn("distinct_services", F.size("sources").cast("long"))
            .where(F.col("distinct_apis") >= min_apis)
        )
        apis = F.array_join(F.array_sort("names"), ", ").alias("apis_called")
        columns = ["hour", "window_start", *CALLER, "call_count", "distinct_apis", "distinct_services", apis, burst_label().alias("assessment")]
        _replace(windows.select(*columns), ["hour"], f"{root}/findings")

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _replace(rows: DataFrame, folders: list[str], path: str) -> None:
    """Write the rows over just those folders that they belong to."""
    rows.repartition("hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(path)
