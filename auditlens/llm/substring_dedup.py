"""Removing passages that several documents share.

Of every few neighbouring runs of words, the one with the smallest hash is a
chunk (winnowing). The choice depends on these words alone, so a copied passage
has the chunks of its original, and one that is long enough has at least one.
Chunks with the same digest are copies of the first one. Copies that follow each
other as their originals do form a passage, which then grows at both ends as long
as the words agree.

Only what stays in the original is taken out of the copy, so every passage that
goes is still whole in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from auditlens.llm import text
from auditlens.llm.tables import folded, hash_filter, passes, saved

BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
#: Bits of the filter over repeated chunks, as a power of two: 8 MB, which tells tens of millions of chunks from others.
REPEATED_BITS = 26
CLEAN = "struct<text: string, removed: array<struct<start: int, end: int>>>"
RANGES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


class Chunks(NamedTuple):
    """All chunks of several texts, one after the other."""

    high: np.ndarray  # 128-bit digests, in two halves
    low: np.ndarray
    begins: np.ndarray  # number of each chunk's first word
    ends: np.ndarray  # and of the one after its last
    firsts: np.ndarray  # where each text's chunks start
    words: pa.DictionaryArray
    starts: np.ndarray  # where each text's words start


def chunk_words(least_words: int) -> int:
    """Words in a chunk, so that any ``least_words`` words have as many neighbouring runs as one chunk is chosen from."""
    return (least_words + 1) // 2


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest (``best``) of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def chosen(hashes: np.ndarray, whole: np.ndarray, width: int) -> np.ndarray:
    """Places of the hashes that are the smallest of ``width`` neighbours, in any of the windows that ``whole`` marks.

    Words that repeat over and over have many equal smallest ones. Of these, the first, the last and one in every ``width`` count.
    """
    edge = np.zeros(width - 1, np.uint64)
    least = np.where(whole, sliding(np.minimum, hashes, width), np.uint64(0))
    at = np.flatnonzero(sliding(np.maximum, np.concatenate([edge, least, edge]), width) == hashes)
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (hashes[at[1:]] != hashes[at[:-1]]) | (np.diff(at) >= width)
    step = (at - at[new[:-1]][np.cumsum(new[:-1]) - 1]) // width
    return at[new[:-1] | new[1:] | (np.diff(step, prepend=0) != 0)]


def chunks(texts: pa.Array, size: int) -> Chunks:
    found, starts = text.words(texts)
    if len(found) < 2 * size - 1:
        return Chunks(*[np.zeros(0, np.uint64)] * 2, *[np.zeros(0, np.int64)] * 2, np.zeros(len(starts), np.int64), found, starts)
    each = [xxhash.xxh3_128_intdigest(w) for w in text.objects(found.dictionary.cast(pa.binary()))]
    halves = np.array([(h >> 64, h & (1 << 64) - 1) for h in each], np.uint64)[text.codes(found)].T

    def digest(half: np.ndarray, base: int) -> np.ndarray:
        """Sums of word hashes times powers of the base give the hash of any run in one step."""
        powers, inverse = (np.cumprod(np.full(len(half), b, np.uint64)) for b in (base, pow(base, -1, 1 << 64)))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(half * powers)])
        return text.mixed((total[size:] - total[:-size]) * inverse[: len(half) - size + 1])

    high, low = map(digest, halves, BASES)
    stop = np.repeat(starts[1:], np.diff(starts))  # where each word's text ends
    needed = 2 * size - 1
    begins = chosen(high, np.arange(needed, len(found) + 1) <= stop[: len(found) - needed + 1], size)
    return Chunks(high[begins], low[begins], begins, begins + size, np.searchsorted(begins, starts), found, starts)


def digests(column: Column | str, size: int) -> Column:
    """One half of the digest of each of a text's chunks."""

    def found(texts: pa.Array) -> pa.Array:
        cut = chunks(texts, size)
        return pa.ListArray.from_arrays(pa.array(cut.firsts.astype(np.int32)), pa.array(cut.high.view(np.int64)))

    @arrow_udf("array<bigint>")
    def hashes(texts: pa.Array) -> pa.Array:
        return text.by_slices(found)(texts)

    return hashes(column)


def candidates(column: Column | str, repeated: np.ndarray, size: int) -> Column:
    """Each text's chunks that may occur again, with the number of their first word.

    ``repeated`` is a filter made by ``hash_filter`` of the digests that occur more than once.
    """

    def found(texts: pa.Array) -> pa.Array:
        cut = chunks(texts, size)
        at = np.flatnonzero(text.in_filter(cut.high, repeated))
        owner = np.searchsorted(cut.firsts, at, "right") - 1
        each = text.struct({"high": cut.high[at].view(np.int64), "low": cut.low[at].view(np.int64), "start": (cut.begins[at] - cut.starts[owner]).astype(np.int32)})
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(at, cut.firsts).astype(np.int32)), each)

    @arrow_udf("array<struct<high: bigint, low: bigint, start: int>>")
    def repeats(texts: pa.Array) -> pa.Array:
        return text.by_slices(found)(texts)

    return repeats(column)


def runs(copies: list[dict], size: int) -> Iterator[dict]:
    """Copied chunks of one text, with those as one that follow each other as their first occurrences do."""
    copies.sort(key=lambda chunk: chunk["start"])
    at = 0
    while at < len(copies):
        begin = end = copies[at]
        at += 1
        while at < len(copies) and copies[at]["start"] <= end["start"] + size and copies[at]["source"] == end["source"]:
            if copies[at]["source_start"] - end["source_start"] != copies[at]["start"] - end["start"]:
                break
            end = copies[at]
            at += 1
        yield {**begin, "end": end["start"] + size, "source_end": end["source_start"] + size}


def surroundings(held: DataFrame, places: DataFrame, size: int) -> DataFrame:
    """``places`` (``row``, ``start``, ``end``) with as many words ``before`` and ``after`` them as can agree without another chunk."""

    @arrow_udf("array<struct<start: int, end: int, before: string, after: string>>")
    def around(texts: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for number, wanted in enumerate(places.to_pylist()):
            found, _ = text.words(texts.slice(number, 1))
            word, codes = text.objects(found.dictionary), text.codes(found)
            sides = [(codes[max(p["start"] - size + 1, 0) : p["start"]], codes[p["end"] : p["end"] + size - 1]) for p in wanted]
            out.append([{**p, "before": " ".join([word[c] for c in a]), "after": " ".join([word[c] for c in b])} for p, (a, b) in zip(wanted, sides, strict=True)])
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("before", pa.string()), ("after", pa.string())])))

    of_row = saved(places.distinct().groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("places")), "places")
    texts = held.select("row", "text").where(among_rows(of_row))
    return saved(texts.join(of_row, "row").select("row", F.inline(around("text", "places"))), "surroundings")


def among_rows(rows: DataFrame) -> Column:
    """Whether ``row`` may be one of ``rows``, so that most other texts need not travel to be joined with these."""
    return passes(F.xxhash64("row"), hash_filter(rows.select(F.xxhash64("row").alias("hash")), "hash"))


def agreeing(a: str, b: str, backwards: bool = False) -> int:
    """How many words two texts share from their start on, or backwards from their end."""
    step = -1 if backwards else 1
    return sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(a.split(" ")[::step], b.split(" ")[::step], strict=False))) if a and b else 0


@arrow_udf(T.StructType([T.StructField("left", T.IntegerType()), T.StructField("right", T.IntegerType())]))
def growth(before: pa.Array, source_before: pa.Array, after: pa.Array, source_after: pa.Array) -> pa.Array:
    """How many words before and after a copy agree with those around its original."""
    left = [agreeing(a, b, backwards=True) for a, b in zip(text.objects(before), text.objects(source_before), strict=True)]
    right = [agreeing(a, b) for a, b in zip(text.objects(after), text.objects(source_after), strict=True)]
    return text.struct({"left": pa.array(left, pa.int32()), "right": pa.array(right, pa.int32())})


def joined_ranges(ranges: list[dict]) -> Iterator[dict]:
    """The ranges in order, with those that overlap or touch as one."""
    last = None
    for each in sorted(ranges, key=lambda r: r["start"]):
        if last and each["start"] <= last["end"]:
            last["end"] = max(last["end"], each["end"])
            continue
        if last:
            yield last
        last = dict(each)
    if last:
        yield last


def staying(passage: dict, going: list[dict] | None, least_words: int) -> Iterator[dict]:
    """The parts of a passage whose original stays, where ``going`` are the ranges that may be taken out of the original's text."""
    shift = passage["start"] - passage["source_start"]
    at = passage["start"]
    last = {"start": passage["end"], "end": passage["end"]}
    for other in [*sorted(({"start": g["start"] + shift, "end": g["end"] + shift} for g in going or ()), key=lambda g: g["start"]), last]:
        end = min(other["start"], passage["end"])
        if end - at >= least_words:
            yield {"start": at, "end": end}
        at = max(at, other["end"])


def word_bounds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The first byte of every word, and the one after its last, in the texts' data buffer."""
    at = text.bounds(texts)
    raw = text.data(texts)[at[0] : at[-1]]
    visible = (raw > 0x20) | (raw < 9) | ((raw > 13) & (raw < 0x20))
    begins, ends = visible.copy(), visible.copy()
    begins[1:] &= ~visible[:-1]
    ends[:-1] &= ~visible[1:]
    full = at[1:] > at[:-1]
    for marks, edge in ((begins, at[:-1][full] - at[0]), (ends, at[1:][full] - at[0] - 1)):
        marks[edge] = visible[edge]
    return np.flatnonzero(begins) + at[0], np.flatnonzero(ends) + 1 + at[0]


def _without(texts: pa.Array, found: pa.Array) -> pa.Array:
    """Texts without the given ranges of words, and those ranges in bytes."""
    left, spans = [], []
    for number, ranges in enumerate(found.to_pylist()):
        value, gone = texts[number].as_py(), []
        if ranges:
            one = texts.slice(number, 1)
            begins, ends = word_bounds(one)
            raw, base, at, kept = value.encode(), text.bounds(one)[0], 0, []
            for word in sorted(ranges, key=lambda r: r["start"]):
                start, end = int(begins[word["start"]] - base), int(ends[word["end"] - 1] - base)
                if end <= at:
                    continue
                if gone and start < at:  # passages from two places can overlap
                    gone.append({"start": gone.pop()["start"], "end": end})
                    at = end
                    continue
                kept.append(raw[at:start])
                gone.append({"start": start, "end": end})
                at = end
            value = b"".join([*kept, raw[at:]]).decode()
        left.append(value)
        spans.append(gone)
    return text.struct({"text": pa.array(left, pa.string()), "removed": pa.array(spans, RANGES)})


def repeated_passages(held: DataFrame, least_words: int) -> DataFrame:
    """``row`` and the ranges of words (``gone``) to take out, for rows with an id (``row``), ``doc_id`` and ``text``."""
    size = chunk_words(least_words)
    each = held.select(F.explode(digests("text", size)).alias("digest"))
    repeated = hash_filter(each.groupBy("digest").count().where("count > 1"), "digest", REPEATED_BITS)
    found = saved(held.select("doc_id", "row", F.inline(candidates("text", repeated, size))), "chunks")
    first = found.groupBy("high", "low").agg(F.min(F.struct("doc_id", "row", "start")).alias("first"), F.count("*").alias("copies"))
    matched = found.drop("doc_id").join(first.where("copies > 1").drop("copies"), ["high", "low"]).where("row <> first.row or start <> first.start")

    @arrow_udf("array<struct<start: int, end: int, source: bigint, source_start: int, source_end: int>>")
    def joined(repeats: pa.Array) -> pa.Array:
        fields = [("start", pa.int32()), ("end", pa.int32()), ("source", pa.int64()), ("source_start", pa.int32()), ("source_end", pa.int32())]
        return pa.array([list(runs(copies, size)) for copies in repeats.to_pylist()], pa.list_(pa.struct(fields)))

    of_row = matched.groupBy("row").agg(F.collect_list(F.struct("start", F.col("first.row").alias("source"), F.col("first.start").alias("source_start"))).alias("copies"))
    whole = saved(of_row.select("row", F.inline(joined("copies"))), "runs")
    originals = whole.select("source", "source_start", "source_end")
    near = surroundings(held, whole.select("row", "start", "end").union(originals), size)
    beside = whole.join(near, ["row", "start", "end"]).join(near.toDF(*originals.columns, "source_before", "source_after"), originals.columns)
    grown = beside.withColumn("more", growth("before", "source_before", "after", "source_after"))
    found_passages = grown.selectExpr("row", "start - more.left AS start", "end + more.right AS end", "source", "source_start - more.left AS source_start")
    copies = saved(found_passages, "copies").where(F.col("end") - F.col("start") >= least_words)

    @arrow_udf("array<struct<start: int, end: int>>")
    def merged(ranges: pa.Array) -> pa.Array:
        return pa.array([list(joined_ranges(r)) for r in ranges.to_pylist()], RANGES)

    of_source = copies.groupBy(F.col("row").alias("source")).agg(F.collect_list(F.struct("start", "end")).alias("going"))
    going = of_source.select("source", merged("going").alias("going"))

    @arrow_udf("array<struct<start: int, end: int>>")
    def safe(copy: pa.Array, going: pa.Array) -> pa.Array:
        out = [list(staying(c, g, least_words)) for c, g in zip(copy.to_pylist(), going.to_pylist(), strict=True)]
        return pa.array(out, RANGES)

    kept = copies.join(going, "source", "left").select("row", F.explode(safe(F.struct("start", "end", "source_start"), "going")).alias("part"))
    return kept.groupBy("row").agg(F.collect_list("part").alias("gone"))


def _cleaned(docs: DataFrame, least_words: int) -> DataFrame:
    """Each row of ``docs`` as ``document``, and ``clean``: its text without repeated passages, and their byte ranges."""
    held = saved(docs.select(folded(docs), F.monotonically_increasing_id().alias("row")), "documents")
    gone = saved(repeated_passages(held.select("row", "document.doc_id", "document.text"), least_words), "passages")

    @arrow_udf(CLEAN)
    def without(texts: pa.Array, found: pa.Array) -> pa.Array:
        return _without(texts, found)

    touched = among_rows(gone)
    changed = held.where(touched).join(gone, "row", "left").select("document", without("document.text", "gone").alias("clean"))
    same = held.where(~touched).select("document", F.struct(F.col("document.text").alias("text"), F.array().alias("removed")).cast(CLEAN).alias("clean"))
    return changed.union(same)


def _own_columns(docs: DataFrame, names: list[str]) -> list[Column]:
    return [F.col("clean.text").alias(c) if c == "text" else F.col("document").getField(c).alias(c) for c in names]


def without_repeated_passages(docs: DataFrame, least_words: int = 25) -> DataFrame:
    """``docs`` as ``remove_repeated_passages`` cleans it, with its own columns alone."""
    return _cleaned(docs, least_words).select(*_own_columns(docs, docs.columns))


def remove_repeated_passages(docs: DataFrame, least_words: int = 25) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and ``removed``: their byte ranges in the old text.

    A passage is repeated when its words, ``least_words`` or more, occur in the
    same order earlier, by ``doc_id`` (null first) and place in the table; the
    earlier one stays, whole. White space between words may differ. A text that repeats a few words over and over
    is no copy of itself and stays.

    Null texts stay null, and other columns stay as they are, whatever their
    names; a column named ``removed`` is replaced. Of equal rows the first keeps
    its text. Very long texts are read whole. An empty table gives an empty one.
    """
    columns = _own_columns(docs, [c for c in docs.columns if c.lower() != "removed"])
    return _cleaned(docs, least_words).select(*columns, F.col("clean.removed").alias("removed"))
