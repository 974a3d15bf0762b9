"""Raw trail log objects: decoding, gzip file reads and the quarantine of bad input.

A trail delivers gzip JSON objects ``{"Records": [...]}`` under
``.../CloudTrail/<region>/<yyyy>/<MM>/<dd>/``. Each object is decoded in two
steps, both on executors: the envelope is parsed with every record kept as
its raw JSON text, then each record is parsed on its own. A record with an
odd field (``userIdentity`` given as a string, say) loses only that field,
and a cut-off object is reported instead of silently vanishing.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from auditlens.functions.time import is_iso8601
from auditlens.schema import (
    EVENT_COLUMNS,
    RAW_RECORD_SCHEMA,
    RAW_RESOURCES,
    TLS_DETAILS,
)
from auditlens.session import accept_repeated_keys

#: Regions a trail's day is read from unless others are named: home, and the one global services log to.
DEFAULT_REGIONS = ("ap-southeast-2", "us-east-1")
ENVELOPE_SCHEMA = "array<struct<Records: array<string>, end: boolean>>"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
KEY_FOLDER_PATTERN = r"/CloudTrail/([^/]+)/(\d{4}/\d{2}/\d{2})/"


def record_texts(body: Column | str) -> Column:
    """The JSON text of each record of an object; NULL when it isn't valid JSON or lacks a ``Records`` array.

    The object is parsed as the first of two array elements. The second one is
    only reached if the object's text ends where its value does.
    """
    both = F.from_json(F.concat(F.lit("["), body, F.lit(',{"end":true}]')), ENVELOPE_SCHEMA, STRICT_JSON)
    return F.when((F.size(both) == 2) & both[1]["end"], both[0]["Records"])


def records(bodies: DataFrame) -> DataFrame:
    """(log_key, record_index, record) for every record of every decodable object.

    Objects that are not valid JSON or lack a ``Records`` array yield nothing.
    """
    return bodies.select("log_key", F.posexplode(record_texts("body")).alias("record_index", "record"))


def decode_records(recs: DataFrame) -> DataFrame:
    """Turn raw record text into rows of the event table's schema.

    Raw spellings (``eventID``, ``requestID``, ``resources[].ARN``) are mapped
    to the table's names; ``readOnly`` becomes ``'true'``/``'false'``; nested
    request and response objects stay JSON text. ``region`` and ``dt`` come
    from the object key's folder.
    """
    r = recs.select("log_key", F.from_json("record", RAW_RECORD_SCHEMA).alias("r"))
    resources = F.transform(
        F.from_json(F.col("r.resources"), RAW_RESOURCES),
        lambda x: F.struct(x["ARN"].alias("arn"), x["accountId"].alias("accountId"), x["type"].alias("type")),
    )
    cols = {
        "eventId": F.col("r.eventID"),
        "requestId": F.col("r.requestID"),
        "resources": resources,
        "tlsDetails": F.from_json(F.col("r.tlsDetails"), TLS_DETAILS),
        "region": F.regexp_extract("log_key", KEY_FOLDER_PATTERN, 1),
        "dt": F.regexp_extract("log_key", KEY_FOLDER_PATTERN, 2),
        "log_key": F.col("log_key"),
    }
    return r.select(*[cols.get(c, F.col(f"r.{c}")).alias(c) for c in EVENT_COLUMNS])


def decode_log_bodies(bodies: DataFrame) -> DataFrame:
    """Event rows of raw objects given as (log_key, body) text."""
    return decode_records(records(bodies))


def record_problems(record: Column | str) -> Column:
    """What is wrong with a record's identity and time, as an array of (reason, detail); empty when nothing is."""
    whole = F.try_parse_json(record)

    def field(name: str) -> tuple[Column, Column, Column]:
        value = F.try_variant_get(whole, f"$.{name}", "variant")
        return value, F.schema_of_variant(value), F.try_variant_get(value, "$", "string")

    _, identity_kind, identity = field("userIdentity")
    _, time_kind, time = field("eventTime")
    bad_identity = identity_kind.isNotNull() & (identity_kind != "VOID") & ~identity_kind.startswith("OBJECT")
    bad_time = time_kind.isNull() | (time_kind != "STRING") | ~is_iso8601(time)
    found = F.array(
        F.when(bad_identity, F.struct(F.lit("identity_not_object").alias("reason"), identity.alias("detail"))),
        F.when(bad_time, F.struct(F.lit("bad_event_time").alias("reason"), time.alias("detail"))),
    )
    return F.array_compact(found)


def quarantine_bad_logs(bodies: DataFrame) -> DataFrame:
    """One row per problem: undecodable objects, and records whose identity is not an
    object or whose time is missing or not strict ISO-8601."""
    accept_repeated_keys(bodies.sparkSession)
    opened = bodies.select("log_key", record_texts("body").alias("records"))
    nothing = F.lit(None)
    invalid = opened.where("records is null").select(
        "log_key", nothing.cast("long").alias("record_index"), F.lit("invalid_json").alias("reason"), nothing.cast("string").alias("detail")
    )
    recs = opened.select("log_key", F.posexplode("records").alias("record_index", "record"))
    problems = recs.select("log_key", F.col("record_index").cast("long").alias("record_index"), F.inline(record_problems("record")))
    return invalid.unionByName(problems)


def _unzipped(content: bytes | None) -> str | None:
    try:
        return gzip.decompress(content or b"").decode()
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return None


@arrow_udf(T.StringType())
def unzipped(contents: pa.Array) -> pa.Array:
    """Text of each gzip file, of all its members; NULL when it is cut off, damaged or not gzip. An empty file is empty text."""
    return pa.array((_unzipped(c) for c in contents.to_pylist()), pa.string())


def _key_from_path(path: Column) -> Column:
    """Object key from a file URI: the part from ``AWSLogs/`` on, else the whole path."""
    return F.when(path.contains("AWSLogs/"), F.regexp_extract(path, r"(AWSLogs/.*)$", 1)).otherwise(path)


def stored_objects(spark: SparkSession, paths: str | Sequence[str], file_pattern: str = "*.json.gz") -> DataFrame:
    """(log_key, content) of log files as they are stored.

    ``paths`` are files or folders; folders are searched recursively for
    names matching ``file_pattern``. Recursive listing of folders is far
    cheaper than expanding wildcard globs on the driver, and Spark lists
    many folders in parallel. Spark passes over empty files, so these are added
    from the list of names.
    """
    accept_repeated_keys(spark)
    paths = [paths] if isinstance(paths, str) else list(paths)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", file_pattern).load(paths)
    key = _key_from_path(F.col("path")).alias("log_key")
    names = spark.createDataFrame([(name,) for name in files.inputFiles()], "path string").select(key)
    empty = names.join(files.select(key), "log_key", "left_anti").select("log_key", F.lit(b"").alias("content"))
    return files.select(key, "content").unionByName(empty)


def stored_day(spark: SparkSession, root: str, day: str, regions: Iterable[str] = DEFAULT_REGIONS) -> DataFrame:
    """Stored files of one ``yyyy/MM/dd`` day under a trail's ``CloudTrail`` folder; missing folders are skipped."""
    folders = existing_folders(spark, day_folders(root, regions, [day]))
    return stored_objects(spark, folders) if folders else spark.createDataFrame([], "log_key string, content binary")


def read_log_files(spark: SparkSession, paths: str | Sequence[str], file_pattern: str = "*.json.gz") -> DataFrame:
    """(log_key, body, object_bytes) of gzip JSON log files; ``body`` is NULL when a file can't be decompressed."""
    files = stored_objects(spark, paths, file_pattern)
    return files.select("log_key", unzipped("content").alias("body"), F.octet_length("content").cast("long").alias("object_bytes"))


def read_logs(spark: SparkSession, paths: str | Sequence[str], file_pattern: str = "*.json.gz") -> DataFrame:
    """Event rows of gzip JSON log files or folders of them."""
    return decode_log_bodies(read_log_files(spark, paths, file_pattern))


def day_folders(root: str, regions: Iterable[str], days: Iterable[str]) -> list[str]:
    """``<root>/<region>/<yyyy>/<MM>/<dd>`` for every region and ``yyyy/MM/dd`` day."""
    return [f"{root.rstrip('/')}/{r}/{d}" for r in regions for d in days]


def existing_folders(spark: SparkSession, folders: Iterable[str]) -> list[str]:
    """Folders that exist; a metadata call per folder on the driver."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for folder in folders:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        if path.getFileSystem(conf).exists(path):
            out.append(folder)
    return out


def days_between(start_dt: str, end_dt: str) -> list[str]:
    """Every ``yyyy/MM/dd`` day from ``start_dt`` to ``end_dt``, both included."""
    import datetime as _dt

    start = _dt.datetime.strptime(start_dt, "%Y/%m/%d").date()
    end = _dt.datetime.strptime(end_dt, "%Y/%m/%d").date()
    return [(start + _dt.timedelta(days=i)).strftime("%Y/%m/%d") for i in range((end - start).days + 1)]


def read_partitions(
    spark: SparkSession,
    root: str,
    regions: Iterable[str],
    days: Iterable[str] | None = None,
    start_dt: str | None = None,
    end_dt: str | None = None,
) -> DataFrame:
    """Event rows of the given regions and days under a trail's ``CloudTrail`` folder.

    Days are a list of ``yyyy/MM/dd`` or an inclusive range. Only the
    requested day folders are listed and read (partition pruning before the
    scan). Missing folders are skipped; when none exists the result is an
    empty frame of the event schema.
    """
    from auditlens.schema import EVENT_SCHEMA

    if days is None:
        if start_dt is None or end_dt is None:
            raise ValueError("give days, or start_dt and end_dt")
        days = days_between(start_dt, end_dt)
    folders = existing_folders(spark, day_folders(root, regions, days))
    if not folders:
        return spark.createDataFrame([], EVENT_SCHEMA)
    return read_logs(spark, folders)
