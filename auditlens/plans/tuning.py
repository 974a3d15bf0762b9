"""Noise tuning: how exclusion lists change the findings of the two tunable detections.

The analyst tuning table holds one rule per row (detection, field, value,
enabled). Rules are applied as anti-joins against the events rather than
collected into literal lists, so the table never passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.identity import has_no_invoker
from auditlens.operators.detections import (
    AUTH_ERROR_CODES,
    AUTH_NAMES,
    auth_anomalies,
    discovery_burst,
    discovery_reads,
)

TUNED_FIELDS = ("eventSource", "eventName", "errorCode")


def active_rules(rules: DataFrame, detection: str) -> DataFrame:
    """Enabled rules of one detection, values trimmed; empty values and repeats dropped."""
    value = F.regexp_replace(F.col("value"), r"(?U)^\s+|\s+$", "")
    name = F.lower(F.regexp_replace(F.col("detection"), r"(?U)^\s+|\s+$", ""))
    return (
        rules.where((F.col("enabled") == F.lit(True)) & (name == detection) & F.col("field").isin(*TUNED_FIELDS))
        .select("field", value.alias("value"))
        .where(F.col("value") != "")
        .distinct()
    )


def exclude_by_rules(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Drop events whose eventSource, eventName or errorCode equals an active rule value.

    NULL values never match a rule.
    """
    out = events
    for field in TUNED_FIELDS:
        values = rules.where(F.col("field") == field).select(F.col("value").alias("_rule_value"))
        out = out.join(values, out[field] == values["_rule_value"], "left_anti")
    return out


def _counts(findings: DataFrame, days: DataFrame, name: str, col: str) -> DataFrame:
    per_day = findings.groupBy("dt").agg(F.count(F.lit(1)).alias(col))
    return days.join(per_day, "dt", "left").select(
        "dt", F.lit(name).alias("detection"), F.coalesce(col, F.lit(0)).cast("long").alias(col)
    )


def noise_tuning_compare(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Daily finding counts of discovery_burst and auth_anomalies untuned, with the
    shipped defaults, and with the enabled rules of the tuning table."""
    days = events.select("dt").distinct()
    # Rules are applied after each detection's own row filter, so the
    # anti-joins see only candidate rows, never the whole table.
    auth_candidates = events.where(
        (F.col("eventName").isin(*AUTH_NAMES) | F.col("errorCode").isin(*AUTH_ERROR_CODES)) & has_no_invoker()
    )
    variants = {
        "discovery_burst": (
            discovery_burst(events, noise_sources=(), noise_names=()),
            discovery_burst(events),
            discovery_burst(
                exclude_by_rules(discovery_reads(events, (), ()), active_rules(rules, "discovery_burst")),
                noise_sources=(),
                noise_names=(),
            ),
        ),
        "auth_anomalies": (
            auth_anomalies(events, noise_names=()),
            auth_anomalies(events),
            auth_anomalies(exclude_by_rules(auth_candidates, active_rules(rules, "auth_anomalies")), noise_names=()),
        ),
    }
    parts = []
    for name, (untuned, default, ruled) in variants.items():
        parts.append(
            _counts(untuned, days, name, "rows_untuned")
            .join(_counts(default, days, name, "rows_default"), ["dt", "detection"])
            .join(_counts(ruled, days, name, "rows_rules"), ["dt", "detection"])
        )
    return parts[0].unionByName(parts[1])
