"""Exact deduplication of a growing corpus by a stateful stream.

Arriving documents are reduced to a digest, an id and the place of their
content. A streaming aggregation keeps one entry per digest in the RocksDB
state store and never expires it, so a copy is recognised however much later
it arrives, also after a restart. Texts whose digest was seen before are then
compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm.tables import folded, hash_filter, passes, saved, unfolded
from auditlens.session import fresh_folder

#: State on disk, in stores that are closed after each batch and take no space ahead of their data.
STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def arrivals(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Digest, id, content locator and text of each document of a frame read from files.

    The locator is the file and the row's position in it. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("position"))
    return docs.select(digest(text).alias("digest"), "doc_id", place.alias("locator"), text.alias("text"))


def remember(arrived: DataFrame, folder: str, state: str) -> None:
    """Take all arrivals in ``folder`` that are new into the keyed state kept under ``state``.

    ``arrived`` gives the session and the columns. Each digest keeps its number
    of documents, the largest id and where that document's content lies. A
    later call, also after a failure, goes on where the last one ended.
    """
    spark = arrived.sparkSession
    before = {key: spark.conf.get(key, None) for key in STORE}
    for key, value in STORE.items():
        spark.conf.set(key, value)
    try:
        entries = (
            spark.readStream.schema(arrived.schema).parquet(folder).groupBy("digest")
            .agg(F.count("*").alias("copies"), F.max(F.struct("doc_id", "locator")).alias("kept"))
        )
        stream = entries.writeStream.outputMode("update").format("noop").option("checkpointLocation", state)
        stream.trigger(availableNow=True).start().awaitTermination()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def remembered(spark: SparkSession, state: str) -> DataFrame:
    """The state's entries: ``digest``, ``copies`` and ``kept`` (id and locator)."""
    store = spark.read.format("statestore").load(state)
    return store.select("key.digest", F.col("value.count").alias("copies"), F.col("value.max").alias("kept"))


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of ``docs`` with the group of equal texts it belongs to.

    ``docs`` must be read straight from files, whose rows the stream's state
    points to. Columns: ``doc_id``, ``locator``, ``digest``, ``keep_id`` (largest
    id of the group), ``group_size`` and ``kept``. Exactly one row of a group is
    kept, also when rows repeat an id or have none: of equal ids the one with
    the last locator. Null texts are equal to empty ones. An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    folder, state = fresh_folder(spark, "arrivals"), fresh_folder(spark, "digests")
    documents = arrivals(docs, digest)
    documents.drop("text").write.parquet(folder)
    arrived = spark.read.schema(documents.drop("text").schema).parquet(folder)
    remember(arrived, folder, state)
    seen = saved(remembered(spark, state).where("copies > 1"), "hits")

    # Copies of one text leave one row per task, so a text that fills a third of the table is no burden.
    repeated = hash_filter(seen.select(F.xxhash64("digest").alias("hash")), "hash")
    hits = documents.withColumn("hash", F.xxhash64("digest")).where(passes("hash", repeated)).join(seen.select("digest"), "digest", "left_semi")
    same = F.min("text") == F.max("text")
    clashes = saved(hits.groupBy("digest").agg(same.alias("same")).where("not same").select("digest"), "clashes")
    result = arrived.join(seen, "digest", "left")
    if not clashes.isEmpty():  # different texts under one digest: group these by the text itself
        clashing = documents.join(clashes, "digest", "left_semi")
        groups = clashing.groupBy("text").agg(F.count("*").alias("copies"), F.max(F.struct("doc_id", "locator")).alias("kept"))
        apart = clashing.join(groups, "text").select(result.columns)
        result = result.join(clashes, "digest", "left_anti").unionByName(apart)
    return result.select(
        "doc_id",
        "locator",
        "digest",
        F.when(F.col("kept").isNull(), F.col("doc_id")).otherwise(F.col("kept.doc_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("locator") == F.col("kept.locator"), F.lit(True)).alias("kept"),
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts. All columns stay as they are."""
    dropped = exact_duplicates(docs).where("not kept").select("locator.file", "locator.position")
    placed = docs.select(folded(docs), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("position"))
    return unfolded(placed.join(dropped, ["file", "position"], "left_anti"), docs)


def document_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every document."""
    return exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
