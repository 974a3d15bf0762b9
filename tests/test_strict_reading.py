"""Malformed text must not pass as valid, and one odd field must not hide a record."""

import json

from pyspark.sql import functions as F

from auditlens.functions.json import is_valid_json, json_scalar
from auditlens.functions.time import is_iso8601
from auditlens.operators.graphs import role_assumption_paths
from auditlens.sources.raw_logs import decode_log_bodies

KEY = "AWSLogs/1/CloudTrail/us-east-1/2026/09/19/a.json.gz"


def test_json_followed_by_other_text_is_not_valid(spark):
    # Made-up texts, deliberately broken.
    texts = {'{"a": 1}': True, '{"a": 1} junk': False, '{"a": 1}] junk': False, '{"a": 1}, 2': False, '{"a": 1}, "b": 2': False, "": False, "[1, 2]": True, '{"a": 1': False}
    given = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = given.select("t", is_valid_json("t").alias("ok"), json_scalar("t", "a").alias("a")).collect()
    assert {r.t: r.ok for r in rows} == texts
    assert {r.t for r in rows if r.a is not None} == {'{"a": 1}'}


def test_time_with_trailing_newline_is_malformed(spark):
    row = spark.range(1).select(is_iso8601(F.lit("2026-09-19T01:02:03Z\n")), is_iso8601(F.lit("2026-09-19T01:02:03Z"))).first()
    assert tuple(row) == (False, True)


def test_repeated_request_key_keeps_the_caller(spark):
    record = '{"eventID": "e", "userIdentity": {"type": "IAMUser", "userName": "ann"}, "requestParameters": {"k": 1, "k": 2}}'
    odd = '{"eventID": "f", "eventName": "X", "userIdentity": "ann"}'
    body = f'{{"Records": [{record}, {odd}]}}'
    rows = decode_log_bodies(spark.createDataFrame([(KEY, body)], "log_key string, body string")).collect()
    assert [(r.eventId, r.userIdentity and r.userIdentity.userName) for r in rows] == [("e", "ann"), ("f", None)]
