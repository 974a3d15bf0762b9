import gzip
import json
import os

from auditlens.plans import pack
from auditlens.sources import raw_logs

DAY = "2026/09/19"


def key(name, region="us-east-1", day=DAY):
    return f"AWSLogs/111122223333/CloudTrail/{region}/{day}/{name}.json.gz"


def created(event_id, **changes):
    """A made-up record of a new user."""
    record = {
        "eventID": event_id, "eventTime": "2026-09-19T05:00:00Z", "eventSource": "iam.amazonaws.com", "eventName": "CreateUser",
        "userIdentity": {"type": "IAMUser", "userName": "ana", "arn": "arn:aws:iam::111122223333:user/ana"},
        "requestParameters": {"userName": "new"}, "readOnly": False,
    }
    return json.dumps({k: v for k, v in (record | changes).items() if v != "absent"})


def body(*records):
    return '{"Records":[' + ",".join(records) + "]}"


def zipped(text):
    return gzip.compress(text.encode())


# One made-up file for each kind of damage, and readable ones around them.
READABLE = {
    "plain": zipped(body(created("1"), created("2"))),
    "members": zipped(body(created("3"))[:40]) + zipped(body(created("3"))[40:]),
    "no-records": zipped(body()),
    "bad-records": zipped(body(created("4", userIdentity="root"), created("5", eventTime="yesterday"), created("6", eventTime="absent", userIdentity=7), created("7"))),
    "repeated-key": zipped(body(created("8").replace('"userName": "new"', '"userName": "old", "userName": "new"'))),
}
DAMAGED = {
    "empty": b"",
    "not-gzip": body(created("20")).encode(),
    "cut-gzip": zipped(body(created("21")))[:-20],
    "cut-json": zipped(body(created("22"))[:-9]),
    "more-text": zipped(body(created("23")) + " -- end"),
    "closed-early": zipped(body(created("24")) + "] more"),
    "single-quotes": zipped("{'Records':[]}"),
    "records-missing": zipped('{"records":[]}'),
    "records-no-array": zipped('{"Records":{}}'),
    "not-text": gzip.compress(b'{"Records":["\xff"]}'),
}


def objects(spark):
    rows = [(key(name), content) for name, content in (READABLE | DAMAGED).items()]
    rows += [(key("other-region", "eu-central-1"), b"x"), (key("other-day", day="2026/09/20"), b"x")]
    return spark.createDataFrame(rows, "log_key string, content binary")


def test_damaged_files_and_bad_records_are_counted(spark, workdir):
    out = {r.detection: r for r in pack.detect_day_from_raw(spark, objects(spark), workdir, DAY).collect()}
    assert len(out) == 6
    for row in out.values():
        assert row.status == "SUCCEEDED"
        assert row.bytes_scanned == sum(len(c) for c in (READABLE | DAMAGED).values())
        assert (row.unreadable_files, row.bad_records) == (len(DAMAGED), 3)
    assert out["account_creation"].rows_found == 6  # "4" and "6" have no typed caller


def test_stored_files_give_the_same_summary(spark, workdir):
    root = os.path.join(workdir, "AWSLogs/111122223333/CloudTrail")
    for row in objects(spark).collect():
        path = os.path.join(workdir, row.log_key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as file:
            file.write(row.content)
    stored = raw_logs.stored_day(spark, root, DAY)
    assert stored.count() == len(READABLE | DAMAGED)
    from_files = pack.detect_day_from_raw(spark, stored, f"{workdir}/a", DAY).collect()
    assert from_files == pack.detect_day_from_raw(spark, objects(spark), f"{workdir}/b", DAY).collect()
    assert raw_logs.read_logs(spark, root).count() == 8


def test_a_day_without_folders_has_no_findings(spark, workdir):
    out = pack.detect_day_from_raw(spark, raw_logs.stored_day(spark, workdir, DAY), f"{workdir}/out", DAY).collect()
    assert [(r.rows_found, r.bytes_scanned, r.unreadable_files, r.bad_records, r.status) for r in out] == [(0, 0, 0, 0, "SUCCEEDED")] * 6


def test_damage_is_quarantined(spark):
    texts = objects(spark).select("log_key", raw_logs.unzipped("content").alias("body")).where("body is not null")
    found = {(r.log_key.split("/")[-1], r.record_index, r.reason, r.detail) for r in raw_logs.quarantine_bad_logs(texts).collect()}
    bad = {(f"{n}.json.gz", None, "invalid_json", None) for n in ("empty", "cut-json", "more-text", "closed-early", "single-quotes", "records-missing", "records-no-array")}
    assert found == bad | {
        ("bad-records.json.gz", 0, "identity_not_object", "root"), ("bad-records.json.gz", 1, "bad_event_time", "yesterday"),
        ("bad-records.json.gz", 2, "identity_not_object", "7"), ("bad-records.json.gz", 2, "bad_event_time", None),
    }
