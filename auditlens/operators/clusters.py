"""Behavioural peer groups of principals, to find identities unlike their peers.

Each principal becomes a feature vector: its share of calls per service, its
read, write and error ratios, and the log of its call volume and of its
API, address and active-day breadth. Vectors are standardised and grouped
with Spark ML k-means; a principal far from its group's centre, or alone in
its group, is flagged.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions.identity import principal
from auditlens.session import ensure_checkpoint_dir


def behaviour_features(events: DataFrame) -> tuple[DataFrame, list[str]]:
    """One row per principal with numeric behaviour features."""
    e = events.select(
        principal().alias("principal"),
        "eventSource",
        "eventName",
        "readOnly",
        "errorCode",
        "sourceIPAddress",
        "dt",
    ).where(F.col("principal").isNotNull())
    totals = e.groupBy("principal").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("readOnly") == "true", 1)).alias("_reads"),
        F.count(F.when(F.col("readOnly") == "false", 1)).alias("_writes"),
        F.count("errorCode").alias("_errors"),
        F.size(F.collect_set("eventName")).alias("_apis"),
        F.countDistinct("sourceIPAddress").alias("_ips"),
        F.countDistinct("dt").alias("_days"),
    )
    per_service = (
        e.where(F.col("eventSource").isNotNull())
        .groupBy("principal")
        .pivot("eventSource")
        .agg(F.count(F.lit(1)))
        .na.fill(0)
    )
    services = [c for c in per_service.columns if c != "principal"]
    feats = totals.join(per_service, "principal", "left")
    share_cols = []
    for i, s in enumerate(services):
        name = f"_svc{i}"
        feats = feats.withColumn(name, F.coalesce(F.col(f"`{s}`"), F.lit(0)) / F.col("calls"))
        share_cols.append(name)
    feats = (
        feats.withColumn("_read_ratio", F.col("_reads") / F.col("calls"))
        .withColumn("_write_ratio", F.col("_writes") / F.col("calls"))
        .withColumn("_error_ratio", F.col("_errors") / F.col("calls"))
        .withColumn("_log_calls", F.log1p("calls"))
        .withColumn("_log_apis", F.log1p("_apis"))
        .withColumn("_log_ips", F.log1p("_ips"))
        .withColumn("_log_days", F.log1p("_days"))
    )
    numeric = share_cols + ["_read_ratio", "_write_ratio", "_error_ratio", "_log_calls", "_log_apis", "_log_ips", "_log_days"]
    return feats.select("principal", "calls", *numeric), numeric


def principal_behaviour_clusters(events: DataFrame, k: int = 6, outlier_sigmas: float = 3.0, seed: int = 7) -> DataFrame:
    """Principal, its peer group, distance to the group's centre, group size and an
    outlier flag (beyond ``outlier_sigmas`` deviations of the group's distances, or
    in a group of one)."""
    feats, numeric = behaviour_features(events)
    # One row per principal: small, and reused by the scaler, the count, the
    # k-means passes and the final assignment, so it is materialised once.
    ensure_checkpoint_dir(events.sparkSession)
    feats = feats.checkpoint(eager=True)
    vec = VectorAssembler(inputCols=numeric, outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    n = scaled.count()
    k_eff = max(1, min(k, n))
    if k_eff < 2:
        clustered = scaled.withColumn("cluster", F.lit(0))
        centers = None
    else:
        model = KMeans(k=k_eff, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
        clustered = model.transform(scaled)
        centers = model.clusterCenters()
    if centers is None:
        dist = F.lit(0.0)
    else:
        from pyspark.ml.functions import vector_to_array

        arr = vector_to_array(F.col("features"))
        center_arr = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
        chosen = F.element_at(center_arr, F.col("cluster") + 1)
        dist = F.sqrt(
            F.aggregate(
                F.arrays_zip(arr.alias("a"), chosen.alias("b")),
                F.lit(0.0),
                lambda acc, z: acc + (z["a"] - z["b"]) * (z["a"] - z["b"]),
            )
        )
    w = Window.partitionBy("cluster")
    out = (
        clustered.withColumn("distance", dist)
        .withColumn("peers", F.count(F.lit(1)).over(w))
        .withColumn("_mean", F.avg("distance").over(w))
        .withColumn("_std", F.coalesce(F.stddev_pop("distance").over(w), F.lit(0.0)))
    )
    outlier = (F.col("peers") == 1) | (F.col("distance") > F.col("_mean") + F.lit(outlier_sigmas) * F.col("_std"))
    return out.select(
        "principal",
        F.col("cluster").cast("long").alias("cluster"),
        "calls",
        F.col("distance").cast("double").alias("distance"),
        F.col("peers").cast("long").alias("peers"),
        outlier.alias("outlier"),
    )
