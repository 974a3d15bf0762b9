import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from auditlens.operators import investigations as inv

START = dt.datetime(2026, 9, 19, 10)


def at(seconds):
    return (START + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%SZ")


def when(seconds):
    return START + dt.timedelta(seconds=seconds)


def found(frame, *columns):
    """Rows with times as plain UTC values."""
    times = [F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias(c) if t == "timestamp" else F.col(c) for c, t in frame.dtypes]
    return {tuple(r) for r in frame.select(*times).select(*columns).collect()}


def incidents_of_all_pairs(alerts, gap):
    groups = [{i} for i in range(len(alerts))]
    for (i, a), (j, b) in itertools.combinations(enumerate(alerts), 2):
        shared = (a[1] is not None and a[1] == b[1]) or (a[2] is not None and a[2] == b[2])
        if shared and abs(a[0] - b[0]) <= gap:
            one, two = (next(g for g in groups if k in g) for k in (i, j))
            if one is not two:
                groups.remove(two)
                one |= two
    out = []
    for group in groups:
        rows = [alerts[i] for i in group]
        kinds = sorted({r[3] for r in rows})
        if len(kinds) > 1:
            level = next((s for s in ("CRITICAL", "HIGH", "MEDIUM") if s in {r[4] for r in rows}), None)
            out.append((at(min(r[0] for r in rows)), at(max(r[0] for r in rows)), len(rows), len({r[1] for r in rows} - {None}), len({r[2] for r in rows} - {None}), ", ".join(kinds), level))
    return sorted(out, key=str)


def test_incidents_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(9)  # made-up alerts: random ones, and a chain in which every alert is exactly one gap after the last
    alerts = [
        (draw.randrange(0, 400_000, 100), draw.choice(["a", "b", "c", "d", None]), draw.choice([*"123456", None]), draw.choice(["T1", "T2", "T3"]), draw.choice(["HIGH", "MEDIUM", "CRITICAL", None]))
        for _ in range(150)
    ]
    alerts += [(500_000 + 3600 * i, "chain", None, f"T{i % 2}", None) for i in range(60)] + [(900_000, "late", None, "T1", None), (903_601, "late", None, "T2", None)]
    alerts += alerts[:5]
    rows = [(when(t), p, a, k, s) for t, p, a, k, s in alerts] + [(None, "a", "1", "T9", "HIGH"), (when(100), "a", "1", "T9", "LOW"), (when(100), "a", "1", "T9", "INFO")]
    table = spark.createDataFrame([(r[0].replace(tzinfo=dt.timezone.utc) if r[0] else None, *r[1:]) for r in rows], "alert_time timestamp, principal string, sourceIPAddress string, technique string, severity string")
    got = inv.correlate_incidents(table)
    times = [F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss'Z'") for c in ("first_alert", "last_alert")]
    out = got.select(*times, "alerts", "principals", "addresses", "techniques", "severity").collect()
    assert sorted(map(tuple, out), key=str) == incidents_of_all_pairs(alerts, 3600)
    assert inv.correlate_incidents(table.limit(0)).collect() == []
