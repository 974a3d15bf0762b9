"""Column expressions shared by every job: JSON scalars, event times, identities."""

from auditlens.functions.identity import (
    has_no_invoker,
    is_human_caller,
    principal,
)
from auditlens.functions.json import is_valid_json, json_scalar, json_string, request_param
from auditlens.functions.time import (
    bucket_start,
    event_time,
    format_utc,
    hour_start,
    is_iso8601,
    seconds_between,
    utc_date_text,
)

__all__ = [
    "bucket_start",
    "event_time",
    "format_utc",
    "has_no_invoker",
    "hour_start",
    "is_human_caller",
    "is_iso8601",
    "is_valid_json",
    "json_scalar",
    "json_string",
    "principal",
    "request_param",
    "seconds_between",
    "utc_date_text",
]
