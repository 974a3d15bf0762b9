import datetime as dt

from pyspark.sql import functions as F

from auditlens.functions import bucket_start, event_time, format_utc, json_scalar, utc_date_text


def test_json_scalar_returns_only_scalars(spark):
    cases = [
        ('{"userName": "a"}', "a"),
        ('{"userName": {"x": 1}}', None),
        ('{"userName": [1]}', None),
        ('{"userName": null}', None),
        ('{"UserName": "b"}', None),
        ('{"userName": "c"', None),
        ('{"userName": true}', "true"),
        ('{"userName": 7}', "7"),
        ('{"userName": "{\\"a\\": 1}"}', '{"a": 1}'),
        ('{"userName": ""}', ""),
        ('{"userName": " padded\\t"}', " padded\t"),
        ("[1, 2]", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "j string")
    got = [r[0] for r in df.select(json_scalar("j", "userName")).collect()]
    assert got == [want for _, want in cases]


def test_event_time_is_strict_and_utc(spark):
    cases = [
        ("2026-09-19T16:04:32Z", dt.datetime(2026, 9, 19, 16, 4, 32)),
        ("2026-09-19T16:04:32.250Z", dt.datetime(2026, 9, 19, 16, 4, 32, 250000)),
        ("2026-09-20T02:04:32+10:00", dt.datetime(2026, 9, 19, 16, 4, 32)),
        ("2026-02-30T00:00:00Z", None),
        ("n/a", None),
        ("", None),
        ("1758000000", None),
        ("2026-09-19 16:04:32Z", None),
        ("2026-09-19T16:04:32", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(event_time("t")).collect()]
    assert got == [want for _, want in cases]


def test_buckets_dates_and_printing_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
        df = spark.createDataFrame([("2026-09-19T23:58:01.5Z",)], "t string").select(event_time("t").alias("ts"))
        row = df.select(
            format_utc("ts").alias("p"),
            utc_date_text("ts").alias("d"),
            F.unix_seconds(bucket_start("ts")).alias("b"),
        ).first()
        assert row.p == "2026-09-19 23:58:01.500 UTC"
        assert row.d == "2026/09/19"
        assert row.b == int(dt.datetime(2026, 9, 19, 23, 55, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
