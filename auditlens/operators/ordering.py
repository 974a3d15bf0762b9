"""Previous and next rows within a key, without ordering a whole key in one task.

A window ``PARTITION BY key ORDER BY time`` sends every row of a key to one
task, so a key holding a large share of the rows (a shared trail, an
automation user) becomes one huge sorted partition. Here rows are ordered
inside (key, time bucket) groups instead; the first and last row of each
bucket are summarised, and a window over one summary row per bucket links
each bucket to its neighbours. Rows with a NULL time sort after all others,
in a bucket of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NULL_TIME_BUCKET = 2**62


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(right, cond, how).drop(*[f"_r_{k}" for k in keys])


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_col: str,
    fields: Sequence[str],
    bucket_seconds: int = 3600,
    prev: bool = True,
    next: bool = True,
) -> DataFrame:
    """Add ``prev_<field>`` and ``next_<field>`` columns.

    Rows of each key are ordered by ``time_col`` (NULL last), then
    ``tie_col`` (NULL last), then the fields themselves, so the order is
    total except between identical rows, whose neighbours are interchangeable.
    """
    keys = list(keys)
    bucket = F.when(F.col(time_col).isNull(), F.lit(_NULL_TIME_BUCKET)).otherwise(
        F.floor(F.unix_seconds(time_col) / bucket_seconds)
    )
    d = df.withColumn("_nb_bucket", bucket)
    order_cols = [F.asc_nulls_last(time_col), F.asc_nulls_last(tie_col)] + [F.asc_nulls_first(f) for f in fields]
    inner = Window.partitionBy(*keys, "_nb_bucket").orderBy(*order_cols)
    payload = F.struct(*[F.col(f).alias(f) for f in fields])
    if prev:
        d = d.withColumn("_nb_prev", F.lag(payload).over(inner))
    if next:
        d = d.withColumn("_nb_next", F.lead(payload).over(inner))

    sort_key = F.struct(
        F.col(tie_col).isNull().alias("_tn"),
        F.col(tie_col).alias("_t"),
        *[F.col(f).alias(f"_f{i}") for i, f in enumerate(fields)],
    )
    keyed = F.struct(F.col(time_col).alias("_time"), sort_key.alias("_k"), payload.alias("_p"))
    edges = d.groupBy(*keys, "_nb_bucket").agg(F.min(keyed).alias("_first"), F.max(keyed).alias("_last"))
    outer = Window.partitionBy(*keys).orderBy("_nb_bucket")
    links = edges.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys],
        F.col("_nb_bucket").alias("_r__nb_bucket"),
        F.lag(F.col("_last._p")).over(outer).alias("_carry_prev"),
        F.lead(F.col("_first._p")).over(outer).alias("_carry_next"),
    )
    joined = _null_safe_join(d, links, keys + ["_nb_bucket"], "left")
    out = joined
    for f in fields:
        if prev:
            out = out.withColumn(f"prev_{f}", F.coalesce(F.col("_nb_prev"), F.col("_carry_prev"))[f])
        if next:
            out = out.withColumn(f"next_{f}", F.coalesce(F.col("_nb_next"), F.col("_carry_next"))[f])
    return out.drop("_nb_bucket", "_nb_prev", "_nb_next", "_carry_prev", "_carry_next")


def first_later_match(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_col: str,
    is_match: Column,
    fields: Sequence[str],
    out_col: str,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Add ``out_col``: the first row of the same key matching ``is_match`` with a
    strictly later (non-NULL) time, ordered by time then ``tie_col``, as a struct
    of (time, tie, fields). Rows with a NULL time get NULL.

    Inside a bucket a range window finds the match; across buckets a window
    over one summary row per bucket gives the earliest match of any later bucket.
    """
    keys = list(keys)
    d = df.withColumn("_fm_bucket", F.floor(F.unix_seconds(time_col) / bucket_seconds))
    cand = F.when(
        is_match & F.col(time_col).isNotNull(),
        F.struct(
            F.col(time_col).alias("_time"),
            F.col(tie_col).alias("_tie"),
            *[F.col(f).alias(f) for f in fields],
        ),
    )
    d = d.withColumn("_fm_cand", cand)
    later_in_bucket = (
        Window.partitionBy(*keys, "_fm_bucket")
        .orderBy(F.unix_micros(time_col))
        .rangeBetween(1, Window.unboundedFollowing)
    )
    d = d.withColumn("_fm_inner", F.min("_fm_cand").over(later_in_bucket))
    per_bucket = d.groupBy(*keys, "_fm_bucket").agg(F.min("_fm_cand").alias("_fm_min"))
    later_buckets = Window.partitionBy(*keys).orderBy("_fm_bucket").rowsBetween(1, Window.unboundedFollowing)
    links = per_bucket.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys],
        F.col("_fm_bucket").alias("_r__fm_bucket"),
        F.min("_fm_min").over(later_buckets).alias("_fm_outer"),
    )
    joined = _null_safe_join(d, links, keys + ["_fm_bucket"], "left")
    result = F.when(F.col(time_col).isNotNull(), F.coalesce("_fm_inner", "_fm_outer"))
    return joined.withColumn(out_col, result).drop("_fm_bucket", "_fm_cand", "_fm_inner", "_fm_outer")
