import gzip
import json
import os

from pyspark.sql import functions as F

from auditlens.operators.detections import DETECTION_BY_NAME
from auditlens.plans import compaction
from auditlens.sinks import csv_text
from auditlens.sources import raw_logs, tables
from tests.compare import normalize


def _bodies(spark):
    # Made-up raw objects: one good, one with a string identity, one cut off.
    good = {
        "Records": [
            {
                "eventID": "r1",
                "eventTime": "2026-09-19T10:00:00Z",
                "eventSource": "iam.amazonaws.com",
                "eventName": "CreateUser",
                "readOnly": False,
                "sourceIPAddress": "192.0.2.1",
                "userIdentity": {"type": "IAMUser", "userName": "admin"},
                "requestParameters": {"userName": "new"},
                "resources": [{"ARN": "arn:aws:iam::0:user/new", "accountId": "0", "type": "AWS::IAM::User"}],
            },
            {"eventID": "r2", "eventTime": "n/a", "userIdentity": "AIDAEXAMPLE", "eventName": "ListUsers"},
        ]
    }
    key = "AWSLogs/0/CloudTrail/us-east-1/2026/09/19/0_CloudTrail_us-east-1_20260919T1000Z_a.json.gz"
    bad_key = "AWSLogs/0/CloudTrail/us-east-1/2026/09/19/0_CloudTrail_us-east-1_20260919T1005Z_b.json.gz"
    return [(key, json.dumps(good)), (bad_key, '{"Records": [{"eventID": "r3"')]


def test_decode_and_quarantine(spark):
    bodies = spark.createDataFrame(_bodies(spark), "log_key string, body string")
    rows = {r.eventId: r for r in raw_logs.decode_log_bodies(bodies).collect()}
    assert set(rows) == {"r1", "r2"}
    r1 = rows["r1"]
    assert (r1.readOnly, r1.sourceIPAddress, r1.userIdentity.userName, r1.resources[0].arn) == (
        "false",
        "192.0.2.1",
        "admin",
        "arn:aws:iam::0:user/new",
    )
    assert json.loads(r1.requestParameters) == {"userName": "new"}
    assert (r1.region, r1.dt) == ("us-east-1", "2026/09/19")
    assert rows["r2"].userIdentity is None
    problems = sorted(
        ((r.log_key[-9:], r.record_index, r.reason, r.detail) for r in raw_logs.quarantine_bad_logs(bodies).collect()),
        key=repr,
    )
    assert problems == sorted(
        [
            ("b.json.gz", None, "invalid_json", None),
            ("a.json.gz", 1, "bad_event_time", "n/a"),
            ("a.json.gz", 1, "identity_not_object", "AIDAEXAMPLE"),
        ],
        key=repr,
    )


def test_gzip_files_round_trip_and_missing_days(spark, workdir):
    root = os.path.join(workdir, "AWSLogs", "0", "CloudTrail")
    for key, body in _bodies(spark):
        path = os.path.join(workdir, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with gzip.open(path, "wt") as f:
            f.write(body)
    from_files = raw_logs.read_partitions(spark, root, ["us-east-1", "ap-southeast-2"], ["2026/09/18", "2026/09/19"])
    bodies = spark.createDataFrame(_bodies(spark), "log_key string, body string")
    assert normalize(map(tuple, from_files.collect())) == normalize(map(tuple, raw_logs.decode_log_bodies(bodies).collect()))
    by_range = raw_logs.read_partitions(spark, root, ["us-east-1"], start_dt="2026/09/18", end_dt="2026/09/20")
    assert by_range.count() == from_files.count()
    empty = raw_logs.read_partitions(spark, root, ["eu-west-1"], ["2026/09/19"])
    assert empty.count() == 0 and empty.columns == from_files.columns


def test_csv_lines_quote_values_and_keep_nulls_bare(spark):
    df = spark.createDataFrame(
        [("2026/09/19", 'a "q", b', None, "", " pad\nnew")], "dt string, x string, y string, z string, w string"
    )
    line = df.select(csv_text.csv_line(df, ["x", "y", "z", "w"])).first()[0]
    assert line == '"a ""q"", b",,""," pad\nnew"'


def test_findings_csv_has_header_for_empty_days(spark, sf0001):
    events = tables.trail_events(spark, sf0001)
    d = DETECTION_BY_NAME["bucket_weakening"]
    days = events.select("dt").distinct()
    lines = csv_text.findings_lines(d, d.run(events.where(F.lit(False))), days)
    assert lines.count() == days.count()
    assert {r.line for r in lines.collect()} == {
        '"eventTime","eventName","eventSource","sourceIPAddress","userAgent","errorCode","bucket_name","assessment"'
    }


def test_compaction_rerun_replaces_days(spark, sf0001, workdir):
    events = tables.trail_events(spark, sf0001)
    bodies = tables.log_bodies(spark, sf0001)
    path = os.path.join(workdir, "compacted")
    first = normalize(map(tuple, compaction.compact_logs(spark, events, bodies, path).collect()))
    second = normalize(map(tuple, compaction.compact_logs(spark, events, bodies, path).collect()))
    assert first == second
    total = events.count() + raw_logs.decode_log_bodies(bodies).count()
    assert spark.read.parquet(path).count() == total


def test_detect_day_writes_files_reruns_and_reports_failures(spark, sf0001, workdir):
    from auditlens.operators.detections import DETECTIONS, Detection
    from auditlens.plans import pack

    events = tables.trail_events(spark, sf0001)
    deliveries = tables.log_deliveries(spark, sf0001)

    def broken(df):
        return df.select(F.col("no_such_column"))

    detections = list(DETECTIONS) + [Detection("broken", "T0000", broken, "eventTime", (("eventTime", False),))]
    for _ in range(2):
        out = {r.detection: r for r in pack.detect_day(spark, events, deliveries, workdir, "2026/09/19", detections).collect()}
    assert out["broken"].status == "FAILED" and out["broken"].rows_found is None
    for d in DETECTIONS:
        row = out[d.name]
        assert row.status == "SUCCEEDED"
        lines = spark.read.text(os.path.join(workdir, "2026-09-19", f"{d.name}.csv")).collect()
        assert len(lines) == row.rows_found + 1
        assert lines[0].value.startswith('"')
    assert len({r.bytes_scanned for r in out.values()}) == 1


def test_backfill_reports_a_failing_day_and_runs_the_rest(spark, sf0001, workdir):
    from auditlens.operators.detections import DETECTION_BY_NAME, Detection
    from auditlens.plans import pack

    events = tables.trail_events(spark, sf0001)
    deliveries = tables.log_deliveries(spark, sf0001)
    good = DETECTION_BY_NAME["bucket_weakening"]
    bad_day = good.run(events).agg(F.min("dt")).first()[0]

    def fails_on_one_day(df):
        # raise_error fires only when a row of the bad day is evaluated
        return good.run(df).withColumn(
            "assessment", F.when(F.col("dt") == bad_day, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("assessment"))
        )

    flaky = Detection("flaky", "T0000", fails_on_one_day, "eventTime", (("eventTime", False),))
    out = pack.detect_backfill(spark, events, deliveries, workdir, [good, flaky]).collect()
    by = {(r.detection, r.dt): r for r in out}
    assert by[("flaky", bad_day)].status == "FAILED" and by[("flaky", bad_day)].rows_found is None
    for (det, day), r in by.items():
        if det == "bucket_weakening" or day != bad_day:
            assert r.status == "SUCCEEDED"
            assert r.rows_found == by[("bucket_weakening", day)].rows_found


def test_day_pack_from_raw_folders(spark, sf0001, workdir):
    from auditlens.plans import pack

    bodies = tables.log_bodies(spark, sf0001)
    day = raw_logs.decode_log_bodies(bodies).agg(F.min("dt")).first()[0]
    raw_root = os.path.join(workdir, "raw")
    for row in bodies.collect():
        if f"/{day}/" not in row.log_key:
            continue
        path = os.path.join(raw_root, row.log_key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with gzip.open(path, "wt") as f:
            f.write(row.body)
    trail_root = os.path.join(raw_root, os.path.dirname(os.path.dirname(os.path.dirname(os.path.dirname(
        os.path.dirname(bodies.first().log_key))))))
    got = {r.detection: r for r in pack.detect_day_from_raw(
        spark, raw_logs.stored_day(spark, trail_root, day), os.path.join(workdir, "out"), day).collect()}
    decoded = raw_logs.decode_log_bodies(bodies).where(F.col("dt") == day)
    from auditlens.operators.detections import DETECTIONS

    for d in DETECTIONS:
        assert got[d.name].status == "SUCCEEDED"
        assert got[d.name].rows_found == d.run(decoded).count()
    sizes = sum(os.path.getsize(os.path.join(r, f)) for r, _, fs in os.walk(raw_root) for f in fs)
    assert got["account_creation"].bytes_scanned == sizes
