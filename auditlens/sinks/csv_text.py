"""Findings rendered as CSV text lines in the saved-report format.

Every non-null value is wrapped in double quotes with inner quotes doubled;
NULL is an empty, unquoted field, so it stays distinct from an empty string.
Timestamps print as ``yyyy-MM-dd HH:mm:ss.SSS UTC``. Spark's CSV writer
cannot express that mix (it quotes NULLs too under ``quoteAll``), so lines
are built as text and written with the text writer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlens.functions.time import format_utc
from auditlens.operators.detections import DETECTIONS, Detection


def _field(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.TimestampType):
        text = format_utc(c)
    elif isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("true")).when(~c, F.lit("false"))
    else:
        text = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(quoted, F.lit(""))


def csv_line(df: DataFrame, columns: list[str]) -> Column:
    return F.concat_ws(",", *[_field(df, c) for c in columns])


def header_line(columns: list[str]) -> str:
    """Column names, each quoted like a value."""
    return ",".join('"' + c.replace('"', '""') + '"' for c in columns)


def _order_columns(detection: Detection) -> list[Column]:
    out = []
    for name, desc in detection.order:
        out.append(F.desc_nulls_last(name) if desc else F.asc_nulls_last(name))
    return out


def findings_lines(detection: Detection, findings: DataFrame, days: DataFrame) -> DataFrame:
    """Header and finding lines of one detection for every day in ``days``.

    Line numbers come from a window per day over that day's findings, which
    are few; the header is line 0 and exists even for a day without findings.
    """
    columns = [c for c in findings.columns if c != "dt"]
    lined = findings.select("dt", *columns, csv_line(findings, columns).alias("_line"))
    # Ties in the report order are broken on the line text, so reruns number lines alike.
    w = Window.partitionBy("dt").orderBy(*_order_columns(detection), F.asc("_line"))
    body = lined.select(
        "dt",
        F.lit(detection.name).alias("detection"),
        F.row_number().over(w).cast("long").alias("line_no"),
        F.col("_line").alias("line"),
    )
    header = days.select(
        "dt",
        F.lit(detection.name).alias("detection"),
        F.lit(0).cast("long").alias("line_no"),
        F.lit(header_line(columns)).alias("line"),
    )
    return header.unionByName(body)


def write_findings_csv(events: DataFrame) -> DataFrame:
    """CSV lines of the six detections for every day of ``events``."""
    days = events.select("dt").distinct()
    parts = [findings_lines(d, d.run(events), days) for d in DETECTIONS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def day_folder_name(dt: Column) -> Column:
    """``yyyy/MM/dd`` as the report folder name ``yyyy-MM-dd``."""
    return F.regexp_replace(dt, "/", "-")


def write_lines(lines: DataFrame, root: str) -> None:
    """Write lines as one CSV file per day and detection.

    Layout: ``<root>/day=<yyyy-MM-dd>/detection=<name>/part-*.csv``; each file
    starts with its header line. Rerunning replaces only the days and
    detections present in ``lines``.
    """
    (
        lines.withColumn("day", day_folder_name(F.col("dt")))
        .repartition("day", "detection")
        .sortWithinPartitions("day", "detection", "line_no")
        .select("day", "detection", "line")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "detection")
        .text(root)
    )


def write_findings(findings: DataFrame, detection: Detection, root: str, day: str) -> str:
    """Write one detection's findings of one ``yyyy/MM/dd`` day as a quoted CSV file.

    The file lands in ``<root>/<yyyy-MM-dd>/<name>.csv`` (a Spark folder with
    one part file); it holds the header alone when there are no findings, and
    a rerun replaces it. Findings of one day are few, so they are ordered and
    written by one task.
    """
    spark = findings.sparkSession
    days = spark.createDataFrame([(day,)], "dt string")
    lines = findings_lines(detection, findings.where(F.col("dt") == day), days)
    target = f"{root.rstrip('/')}/{day.replace('/', '-')}/{detection.name}.csv"
    lines.orderBy("line_no").select("line").coalesce(1).write.mode("overwrite").text(target)
    return target
