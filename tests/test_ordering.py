"""The bucketed neighbour helpers against a brute-force sort, on random rows with a
hot key, NULL times, NULL keys and ties."""

import datetime as dt
import random

from pyspark.sql import functions as F

from auditlens.operators.ordering import first_later_match, with_neighbours

BASE = dt.datetime(2026, 9, 19)


def _rows(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.5 else rnd.choice(["a", "b", None])
        t = None if rnd.random() < 0.05 else BASE + dt.timedelta(seconds=rnd.randint(0, 4 * 3600))
        rows.append((key, t, f"id{rnd.randint(0, 300):04d}", rnd.choice(["Start", "Stop", "Update"])))
    return rows


def _sort_key(r):
    key, t, eid, name = r
    return (t is None, t or BASE, eid, name)


def test_with_neighbours_matches_sorting(spark):
    for seed in (1, 2):
        rows = _rows(seed)
        df = spark.createDataFrame(rows, "k string, t timestamp, eid string, name string")
        got = with_neighbours(df, ["k"], "t", "eid", ["t", "name"], bucket_seconds=600).collect()
        expect = {}
        for key in {r[0] for r in rows}:
            part = sorted((r for r in rows if r[0] == key), key=_sort_key)
            for i, r in enumerate(part):
                prev = (part[i - 1][1], part[i - 1][3]) if i else (None, None)
                nxt = (part[i + 1][1], part[i + 1][3]) if i + 1 < len(part) else (None, None)
                expect.setdefault(r, []).append((prev, nxt))
        seen = {}
        for g in got:
            r = (g.k, g.t, g.eid, g.name)
            seen.setdefault(r, []).append(((g.prev_t, g.prev_name), (g.next_t, g.next_name)))
        assert {k: sorted(v, key=repr) for k, v in seen.items()} == {k: sorted(v, key=repr) for k, v in expect.items()}


def test_first_later_match_matches_scan(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, "k string, t timestamp, eid string, name string")
    got = first_later_match(df, ["k"], "t", "eid", F.col("name") == "Start", ["name"], "_m", bucket_seconds=600).collect()
    for g in got:
        if g.t is None:
            assert g._m is None
            continue
        later = sorted(
            (r for r in rows if r[0] == g.k and r[0] is not None and r[1] is not None and r[1] > g.t and r[3] == "Start"),
            key=_sort_key,
        )
        if g.k is None:
            later = sorted((r for r in rows if r[0] is None and r[1] is not None and r[1] > g.t and r[3] == "Start"), key=_sort_key)
        want = (later[0][1], later[0][2]) if later else None
        assert (None if g._m is None else (g._m._time, g._m._tie)) == want
