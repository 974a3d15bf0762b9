"""Event-time handling.

``eventTime`` is ISO-8601 text in the logs, normally ``yyyy-MM-ddTHH:mm:ssZ``
but sometimes with a fraction, a ``+hh:mm`` offset or junk. Only the strict
form ``yyyy-MM-ddTHH:mm:ss[.fraction](Z|+hh:mm|-hh:mm)`` with a real date and
time is accepted; anything else becomes NULL rather than failing the job.

All derived values (buckets, hours, UTC dates, printed text) are computed
from epoch seconds, so they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO8601_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso8601(text: Column | str = "eventTime") -> Column:
    """True when the text is a strict ISO-8601 instant with a real date and time."""
    t = _col(text)
    return F.coalesce(t.rlike(ISO8601_PATTERN) & F.try_to_timestamp(t).isNotNull(), F.lit(False))


def event_time(text: Column | str = "eventTime") -> Column:
    """Parse ISO-8601 event time text to a UTC timestamp; NULL when malformed."""
    t = _col(text)
    return F.when(t.rlike(ISO8601_PATTERN), F.try_to_timestamp(t))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero, as long."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return (micros / F.lit(1_000_000)).cast("long")


def bucket_start(ts: Column | str, seconds: int = 300) -> Column:
    """Start of the clock-aligned UTC bucket of ``seconds`` holding ``ts``; NULL stays NULL."""
    s = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))


def hour_start(ts: Column | str) -> Column:
    """``ts`` truncated to the UTC hour."""
    return bucket_start(ts, 3600)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of ``ts`` as a DateType, independent of the session zone."""
    s = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(s / F.lit(86400)).cast("int"))


def utc_date_text(ts: Column | str) -> Column:
    """UTC date of ``ts`` written ``yyyy/MM/dd``, the form of the ``dt`` folders."""
    return F.date_format(utc_date(ts), "yyyy/MM/dd")


def dt_date(dt: Column | str = "dt") -> Column:
    """The ``yyyy/MM/dd`` folder text as a DateType."""
    return F.to_date(_col(dt), "yyyy/MM/dd")


def format_utc(ts: Column | str) -> Column:
    """Print a timestamp as ``yyyy-MM-dd HH:mm:ss.SSS UTC`` whatever the session zone."""
    t = _col(ts)
    secs = F.unix_seconds(t)
    day = F.date_format(utc_date(t), "yyyy-MM-dd")
    sod = F.pmod(secs, F.lit(86400))
    millis = F.pmod(F.floor(F.unix_micros(t) / F.lit(1000)), F.lit(1000))
    clock = F.format_string(
        "%02d:%02d:%02d.%03d",
        (sod / 3600).cast("int"),
        (F.pmod(sod, F.lit(3600)) / 60).cast("int"),
        F.pmod(sod, F.lit(60)).cast("int"),
        millis.cast("int"),
    )
    return F.when(t.isNotNull(), F.concat(day, F.lit(" "), clock, F.lit(" UTC")))
