"""Columnar tables of a trail data folder.

A data folder holds one Parquet dataset per table: ``trail_events`` (decoded
records), ``log_bodies`` (raw objects not yet decoded), ``log_objects`` (files
as stored, compressed and possibly damaged), ``log_deliveries``
(arrival notifications) and ``noise_rules`` (analyst tuning list).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.session import accept_repeated_keys


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a data folder. Column pruning and filters reach the scan."""
    accept_repeated_keys(spark)
    return spark.read.parquet(table_path(data_dir, name))


def trail_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trail_events")


def log_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_bodies")


def log_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored gzip files as (log_key, content) rows, content in bytes."""
    return read_table(spark, data_dir, "log_objects").withColumn("content", F.unbase64("content"))


def log_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_deliveries")


def noise_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "noise_rules")


def register_table(events: DataFrame, name: str = "trail_events") -> str:
    """Make the events queryable by name in Spark SQL for this session."""
    events.createOrReplaceTempView(name)
    return name
