"""Joining documents whose sets of word n-grams overlap almost completely.

Texts become sets of hashed shingles, and similar sets share a signature. One
of a larger set is made of a few shingles, each the first of the set in an order
of its own. Sets with one passage in common seldom agree on all of them, however
many have it. Similar sets often do, and there are so many signatures that they
miss each other no more often than two 64-bit hashes are equal by chance.

Small sets are put in one order: rare shingles first, then frequent ones. Two
similar ones must share a signature from its beginning. A rare shingle is a
signature on its own. Frequent shingles are dealt to classes and only pairs from
one class are signatures, for which the prefix is extended by one shingle a
class; so a common phrase alone brings no documents together. All signatures
hold for one class of set sizes, as similar sets have similar sizes.

Documents with a common signature are compared by a 512-bit parity sketch,
which rules out most pairs without ever ruling out a link, and then by their
sets.
"""

from __future__ import annotations

import functools
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from auditlens.llm import text
from auditlens.llm.components import components
from auditlens.llm.tables import folded, hash_filter, passes, saved, unfolded

COUNTERS = 20
#: Counters that are passed on together.
BLOCK = 1 << 14
#: Standard deviations by which a counter stands out when it holds a frequent shingle.
STANDS_OUT = 5
#: Sets with more shingles are large.
SMALL = 64
#: Bytes of text that most small sets come from.
SHORT = 20 * SMALL
#: Highest chance that two similar large sets have no signature in common.
MISSED = 1e-15
#: Bits of the filter over shared signatures, as a power of two.
SHARED_BITS = 26
WORDS = 8
SET = f"struct<set_id: bigint, n: int, signatures: array<bigint>, {', '.join(f's{i}: bigint' for i in range(WORDS))}>"


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``width`` words, hashed and sorted. A shorter text is one shingle, one without words none."""
    each, starts = text.word_hashes(texts)
    runs, firsts = text.grams(each, starts, width)
    for word, end, first, last in zip(starts[:-1], starts[1:], firsts[:-1], firsts[1:], strict=True):
        if first < last or word == end:
            yield np.unique(runs[first:last])
        else:
            yield np.array([xxhash.xxh3_64_intdigest(each[word:end].tobytes())], np.uint64)


def _tally(width: int):
    """Counts shingles and passes all counters on in compressed blocks, which take far less room than a row for each."""

    def tally(batches):
        totals = np.zeros(1 << COUNTERS, np.int64)
        for batch in batches:
            for part in text.slices(batch["text"]):
                for shingles in shingle_sets(part, width):
                    np.add.at(totals, (shingles >> np.uint64(64 - COUNTERS)).astype(np.int64), 1)
        blocks = [zlib.compress(own.tobytes(), 1) for own in totals.reshape(-1, BLOCK)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int64()), pa.array(blocks)], ["block", "counts"])

    return tally


def _summed(batches):
    totals = {}
    for batch in batches:
        for block, counts in zip(batch["block"].to_pylist(), batch["counts"].to_pylist(), strict=True):
            totals[block] = totals.get(block, 0) + np.frombuffer(zlib.decompress(counts), np.int64)
    for block, counts in totals.items():
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BLOCK) + block * BLOCK), pa.array(counts)], ["counter", "count"])


def frequent_counters(docs: DataFrame, width: int) -> np.ndarray:
    """Which counters hold a frequent shingle.

    All shingles of short documents are counted, on a fixed number of counters.
    Rare ones spread evenly, so a counter far above the mean has a frequent one.
    Longer documents seldom have small sets, whose signatures alone depend on it.
    """
    blocks = docs.select("text").where(F.octet_length("text") <= SHORT).mapInArrow(_tally(width), "block bigint, counts binary").repartition("block")
    counts = saved(blocks.mapInArrow(_summed, "counter bigint, count bigint"), "counters")
    mean = (counts.agg(F.sum("count")).first()[0] or 0) / (1 << COUNTERS)
    out = np.zeros(1 << COUNTERS, bool)
    high = counts.where(F.col("count") > mean + STANDS_OUT * max(1.0, mean**0.5)).select("counter").toPandas()
    out[high["counter"].to_numpy(np.int64)] = True
    return out


@functools.cache
def orders(percent: int) -> np.ndarray:
    """Factors that each put shingles in another order, with a row for each signature."""
    alike = percent / 100
    each = max(1, min(4, int(math.log(0.5) / math.log(alike)))) if percent < 100 else 4
    count = math.ceil(math.log(MISSED) / math.log1p(-(alike**each))) if percent < 100 else 1
    return (text.mixed(np.arange(1, count * each + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32).reshape(count, each) | np.uint32(1)


def firsts(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures made of the shingles that come first in several orders.

    Two sets have the same first shingle with a chance that is their Jaccard similarity.
    """
    factors, short = orders(percent), (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(factors.size, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 1024):
        np.minimum(least, (factors.reshape(-1, 1) * short[start : start + 1024]).min(axis=1), out=least)
    found = np.arange(len(factors), dtype=np.uint64)
    for column in least.reshape(factors.shape).T:
        found = text.mixed(text.mixed(found) + column)
    return found


def signatures(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a sorted set, of which any other set with a Jaccard similarity of ``percent`` has one too."""
    n = len(shingles)
    large = firsts(shingles, percent) if n > SMALL else shingles[:0]
    # A set that is a little larger than small ones can be similar to one of them.
    return np.concatenate([large, prefixes(shingles, frequent, percent)]) if percent * n <= 100 * SMALL else large


def prefixes(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Signatures from the beginning of a small set, rare shingles first."""
    n = len(shingles)
    if 100 * n < percent * (n + 1):
        return shingles[:0]  # too small for any other set to be similar
    needed = n - -(-percent * n // 100) + 1
    common = frequent[(shingles >> np.uint64(64 - COUNTERS)).astype(np.int64)]
    rare, rest = shingles[~common], shingles[common]
    if len(rare) >= needed:
        return rare[:needed]
    found = [rare]
    # The number of classes follows from the size; sets near a change of it serve partners on both sides.
    for level in range((percent * n // 100).bit_length(), (100 * n // percent).bit_length() + 1):
        classes = max(1, (1 << level) // 16)
        own = (text.mixed(rest) % np.uint64(classes)).astype(np.int64)
        first = np.zeros(len(rest), bool)
        first[np.unique(own, return_index=True)[1]] = True
        end = int(np.searchsorted(np.cumsum(~first), needed - len(rare))) + 1
        order = np.argsort(own[:end], kind="stable")
        own, prefix, gap = own[:end][order], rest[:end][order], 1
        while gap < len(prefix) and (same := own[gap:] == own[:-gap]).any():
            found.append(text.mixed(text.mixed(prefix[:-gap][same]) + prefix[gap:][same] + np.uint64(level)))
            gap += 1
    return np.concatenate(found)


def by_size(found: np.ndarray, n: int, percent: int) -> np.ndarray:
    """Signatures of a set of ``n`` shingles, each bound to a class of sizes, so that sets of very different sizes don't meet.

    A class spans twice the ratio that the sizes of similar sets can have. A
    set whose larger partners may be in the next class has signatures for both.
    """
    span = 2 * math.log(100 / percent) or 1.0
    classes = {int(math.log(size) / span) for size in (n, 100 * n / percent) if n}
    return np.concatenate([found[:0], *(text.mixed(found + np.uint64(c)) for c in sorted(classes))])


def _odd(shingles: np.ndarray, bits: int) -> np.ndarray:
    """For each of ``bits`` classes of shingles whether the set has an odd number of them.

    Two sets differ in at least as many shingles as their sketches differ in places.
    """
    return np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1


def _described(texts: pa.Array, frequent: np.ndarray, width: int, percent: int) -> pa.Array:
    ids, sizes, found, counts = [], [], [], [0]
    sketches = np.zeros((len(texts), 64 * WORDS), np.uint8)
    for i, shingles in enumerate(shingle_sets(texts, width)):
        ids.append(xxhash.xxh3_64_intdigest(shingles.tobytes()))
        sizes.append(len(shingles))
        found.append(by_size(signatures(shingles, frequent, percent), len(shingles), percent))
        counts.append(counts[-1] + len(found[-1]))
        sketches[i] = _odd(shingles, 64 * WORDS)
    packed = np.packbits(sketches, axis=1).view(np.int64)
    flat = np.concatenate(found) if found else np.zeros(0, np.uint64)
    columns = {"set_id": np.array(ids, np.uint64).view(np.int64), "n": pa.array(sizes, pa.int32()), "signatures": pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.array(flat.view(np.int64)))}
    return text.struct(columns | {f"s{i}": np.ascontiguousarray(packed[:, i]) for i in range(WORDS)})


def _similar(overlap: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (a + b - overlap)


def _place() -> Column:
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")


def described(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Set id, size, signatures and sketch of each document, with its id and a hash of its place in the files."""
    frequent = frequent_counters(docs, width)

    @arrow_udf(SET)
    def describe(texts: pa.Array) -> pa.Array:
        return text.by_slices(lambda part: _described(part, frequent, width, percent))(texts)

    return saved(docs.select("doc_id", _place().alias("place"), describe("text").alias("set")).select("doc_id", "place", "set.*"), "sets")


def _verified(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``, ``place_a``, ``place_b``) whose sets are similar, as links ``a``, ``b``."""

    @arrow_udf("array<bigint>")
    def shingled(texts: pa.Array) -> pa.Array:
        return pa.array([s.view(np.int64) for part in text.slices(texts) for s in shingle_sets(part, width)], pa.list_(pa.int64()))

    needed = pairs.select(F.explode(F.array("place_a", "place_b")).alias("place"))
    chosen = docs.select("text", _place().alias("place")).where(passes("place", hash_filter(needed, "place")))
    sets = saved(chosen.select("place", shingled("text").alias("shingles")), "shingles")
    one, two = (sets.select(F.col("place").alias(f"place_{x}"), F.col("shingles").alias(f"shingles_{x}")) for x in "ab")
    overlap = F.size(F.array_intersect("shingles_a", "shingles_b"))
    both = pairs.join(one, "place_a").join(two, "place_b")
    return both.where(_similar(overlap, F.size("shingles_a"), F.size("shingles_b"), percent)).select("a", "b")


def _among(column: str, bits: np.ndarray) -> Column:
    """The hashes of each list that may be among those that the filter was made of."""

    @arrow_udf("array<bigint>")
    def among(lists: pa.Array) -> pa.Array:
        values, ends = lists.flatten(), lists.offsets.to_numpy()
        inside = text.in_filter(values.to_numpy(), bits)
        counts = np.concatenate([[0], np.cumsum(inside)])[ends - ends[0]]
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), values.filter(pa.array(inside)))

    return among(column)


def _apart(left: DataFrame, found: DataFrame | None) -> DataFrame:
    """Members of the signatures whose sets left don't all belong together yet."""
    columns = left.columns
    if found is not None:
        left = left.join(found.withColumnRenamed("node", "set_id").withColumnRenamed("component", "_new"), "set_id", "left").withColumn("component", F.coalesce("_new", "set_id")).drop("_new")
    left = saved(left.select(columns), "members")
    apart = left.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return saved(left.join(apart.select("signature"), "signature", "left_semi"), "members")


def linked_sets(sets: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``node`` and ``component`` of all sets that a chain of links leads to a smaller set id from.

    In each round some sets of every signature, the pivots, are compared with
    all others that share it, and leave. A signature is done when the sets
    left all belong together, so a large group of near copies needs few
    comparisons a set, while no link between groups is missed. Most signatures
    are done after the first round, which has one pivot each and moves ids
    alone; sketches travel with the sets only in later ones.
    """
    sketch = [f"s{i}" for i in range(WORDS)]
    sets = sets.where("n > 0")
    shared = sets.select(F.explode("signatures").alias("signature")).groupBy("signature").count().where("count > 1")
    # Documents with equal sets share all signatures, but count as one set from here on.
    live = sets.select(F.explode(_among("signatures", hash_filter(shared, "signature", SHARED_BITS))).alias("signature"), "set_id").distinct()
    live = saved(live.withColumn("component", F.col("set_id")), "members")
    pivots = live.groupBy("signature").agg(F.min("set_id").alias("pivot"), F.count("*").alias("size")).where("size > 1")
    met = saved(live.join(pivots, "signature").where("set_id <> pivot"), "met")
    needed = hash_filter(met.select(F.explode(F.array("set_id", "pivot")).alias("set_id")), "set_id")
    short = sets.where(passes("set_id", needed)).groupBy("set_id").agg(F.min(F.struct("place", "n", *sketch)).alias("set"))
    short = saved(short.select("set_id", "set.*"), "nodes")

    def near(rows: DataFrame) -> DataFrame:
        """Pairs of a set and its pivot ``p`` that may be similar, by their sketches."""
        differ = sum((F.bit_count(F.col(s).bitwiseXOR(F.col(f"p.{s}"))) for s in sketch), F.lit(0))
        most = (F.col("n") + F.col("p.n") - differ) / 2  # shingles that the two can have in common
        ends = F.array_sort(F.array(F.struct("set_id", "place"), F.struct("p.set_id", "p.place")))
        similar = rows.where(_similar(F.least(most, "n", "p.n"), F.col("n"), F.col("p.n"), percent))
        return saved(similar.select(ends.alias("e")).distinct().selectExpr("e[0].set_id a", "e[1].set_id b", "e[0].place place_a", "e[1].place place_b"), "pairs")

    pairs = near(met.select("set_id", "pivot").distinct().join(short, "set_id").join(short.select(F.col("set_id").alias("pivot"), F.struct(*short.columns).alias("p")), "pivot"))
    found = None if pairs.isEmpty() else components(_verified(pairs, docs, width, percent))
    live = _apart(met.where("size > 2").select("signature", "set_id", "component"), found)
    live, slots = saved(live.join(short, "set_id"), "members"), 8
    while not live.isEmpty():
        slot = F.pmod(F.xxhash64("set_id", F.lit(slots)), F.lit(slots)).alias("slot")
        fields = [c for c in live.columns if c != "signature"]
        pivots = live.groupBy("signature", slot).agg(F.min(F.struct(*fields)).alias("p")).drop("slot")
        pairs = near(live.join(pivots, "signature").where(F.col("component") != F.col("p.component")))
        if not pairs.isEmpty():
            links = _verified(pairs, docs, width, percent)
            # What is connected so far counts as links to the smallest member, so earlier links needn't be followed again.
            found = components(links if found is None else links.unionByName(found.toDF("a", "b")))
        live = _apart(live.join(pivots.select("signature", F.col("p.set_id").alias("set_id")), ["signature", "set_id"], "left_anti"), found)
        slots *= 32
    return found if found is not None else sets.select(F.col("set_id").alias("node"), F.col("set_id").alias("component")).limit(0)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``place``.

    Documents link when their sets of lower-cased ``width``-word shingles have
    a Jaccard similarity of at least ``percent`` in a hundred;
    ``component_id`` is the smallest id reachable over links, the own one
    included. Texts without words, and null ones, link with nothing. Null ids
    are passed over unless a component has no other. ``docs`` must be read
    straight from files.
    """
    sets = described(docs, width, percent)
    groups = linked_sets(sets, docs, width, percent)
    joined = sets.select("doc_id", "place", "n", "set_id").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    joined = joined.withColumn("component", F.coalesce("component", "set_id"))
    least = joined.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("least"), F.count("*").alias("size")).where("size > 1")
    first = F.when((F.col("n") > 0) & F.col("size").isNotNull(), F.col("least")).otherwise(F.col("doc_id"))
    return joined.join(least, "component", "left").select("doc_id", F.col("n").cast("long").alias("n_shingles"), first.alias("component_id"), "place", F.when(F.col("n") > 0, F.col("component")).alias("component"))


def document_components(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document."""
    return near_duplicates(docs, width, percent).select("doc_id", "n_shingles", "component_id")


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component: the smallest id, and of equal ones the first by place. All columns stay as they are."""
    rows = near_duplicates(docs, width, percent).where("component IS NOT NULL")
    keep = rows.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "place")).alias("keep"), F.count("*").alias("size")).where("size > 1")
    dropped = rows.join(keep, "component").where("place <> keep.place").select("place")
    return unfolded(docs.select(folded(docs), _place().alias("place")).join(dropped, "place", "left_anti"), docs)
