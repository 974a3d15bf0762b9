"""Round trips and held-out checks for jobs whose result has no SQL statement."""

import json
import random

from pyspark.sql import functions as F
from auditlens.operators.detections import DETECTION_BY_NAME
from auditlens.sinks import csv_text
from auditlens.sources import tables

RAW_NAMES = {"eventId": "eventID", "requestId": "requestID"}
JSON_TEXT = ("requestParameters", "responseElements", "additionalEventData", "serviceEventDetails")


def _parse_line(line):
    fields, i = [], 0
    while i <= len(line):
        if i < len(line) and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if line[j] == '"' and j + 1 < len(line) and line[j + 1] == '"':
                    buf.append('"')
                    j += 2
                elif line[j] == '"':
                    break
                else:
                    buf.append(line[j])
                    j += 1
            fields.append("".join(buf))
            i = j + 2
        else:
            j = line.find(",", i)
            j = len(line) if j < 0 else j
            fields.append(None if j == i else line[i:j])
            i = j + 1
    return fields


def test_csv_lines_parse_back_to_the_findings(spark, sf001):
    events = tables.trail_events(spark, sf001)
    d = DETECTION_BY_NAME["bucket_weakening"]
    findings = d.run(events)
    lines = csv_text.findings_lines(d, findings, events.select("dt").distinct()).where(F.col("line_no") > 0)
    parsed = sorted((r.dt, *_parse_line(r.line)) for r in lines.collect())
    expected = sorted(tuple(r) for r in findings.collect())
    assert [tuple(p) for p in parsed] == expected
