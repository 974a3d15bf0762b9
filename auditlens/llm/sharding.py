"""Spreading records over weighted shards by rendezvous hashing.

Every shard draws a number from a hash of the record's key and its own number,
stretched by its weight, and the largest draw takes the record. A new shard
can only win records for itself, so growing from n to n + 1 equal shards moves
one record in n + 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.llm.tables import identified, numbered


def rendezvous_shard(key: Column | str, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins the key. Shards with weight 0 win nothing; a null key is a key like any other."""

    def draw(shard: int, weight: float) -> Column:
        fraction = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.lit(float(weight)) / F.log(fraction)).alias("draw"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*[draw(i, w) for i, w in enumerate(weights) if w > 0]))["shard"]


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """One row per document with its shard and its place there.

    ``shard`` follows from ``doc_id`` and the shard count alone (``law`` is
    ``key``), so rows that repeat an id share a shard, and so do all rows
    without an id. ``slot`` numbers the rows of a shard from 0 without gaps,
    ``size`` is the text's UTF-8 bytes plus 1 (a null text has none) and
    ``grown_shard`` is the shard after adding one more.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard("doc_id", [1.0] * shards).alias("shard"),
        rendezvous_shard("doc_id", [1.0] * (shards + 1)).alias("grown_shard"),
    )
    slots = numbered(identified(placed, "shards"), "shard", "slot")
    return slots.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
