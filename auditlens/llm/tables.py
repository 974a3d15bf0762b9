"""Tables between the steps of a job, and gapless numbers for rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from auditlens.llm import text
from auditlens.session import fresh_folder

RUN_BITS = 15
FILTER_BITS = 24


def saved(frame: DataFrame, purpose: str) -> DataFrame:
    """The frame written to the session's shared checkpoint folder and read again, so that a lost executor costs no earlier step."""
    spark: SparkSession = frame.sparkSession
    path = fresh_folder(spark, purpose)
    frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def identified(frame: DataFrame, purpose: str) -> DataFrame:
    """The frame, saved, with a number ``row`` that no other row has."""
    return saved(frame.withColumn("row", F.monotonically_increasing_id()), purpose)


def folded(docs: DataFrame) -> Column:
    """All columns as one struct ``document``, so that no helper column can clash with their names."""
    return F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in docs.columns]).alias("document")


def unfolded(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from the struct that ``folded`` made of them."""
    return rows.select(*[F.col("document").getField(c).alias(c) for c in docs.columns])


def numbered(rows: DataFrame, group: str, name: str) -> DataFrame:
    """Rows with a number from 0 without gaps inside their group, in the order of ``row``.

    Rows are counted in runs of neighbouring row numbers, and each run starts
    where the ones before it end, so a group of any size is numbered by many tasks.
    """
    run = F.shiftright("row", RUN_BITS).alias("_run")
    earlier = Window.partitionBy(group).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(group, run).count().select(group, "_run", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, "_run").orderBy("row")
    return (
        rows.withColumn("_run", run)
        .join(starts, [group, "_run"])
        .withColumn(name, F.col("_start") + F.row_number().over(within) - 1)
        .drop("_run", "_start")
    )


def hash_filter(frame: DataFrame, column: str, size: int = FILTER_BITS) -> np.ndarray:
    """A filter of 2 ** ``size`` bits (2 MB) over a column of 64-bit hashes, whatever its number of rows.

    It marks the low bits of each hash, so it lets all of these values pass and
    most others not. The more values, the less it holds back.
    """
    bit = F.col(column).bitwiseAND((1 << size) - 1) + 1
    maps = frame.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros((1 << size) // 8, np.uint8)
    for bucket, bits in maps.collect():
        out[(bucket - 1) * len(bits) : bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def passes(column: Column | str, bits: np.ndarray) -> Column:
    """Whether a 64-bit hash may be among those that the filter was made of."""

    @arrow_udf("boolean")
    def among(values: pa.Array) -> pa.Array:
        return pa.array(text.in_filter(values.to_numpy(zero_copy_only=False), bits))

    return among(column)
