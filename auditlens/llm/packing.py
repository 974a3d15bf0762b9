"""Packing tokenised documents into training sequences with a grouping genetic algorithm.

Documents are dealt at random to blocks. In every block a few islands each
evolve a small population of packings: a child takes whole well-filled
sequences from one parent, keeps those of the other parent that need no
document twice, and puts the documents left over where they fit best. Between
epochs the best packing of an island moves on to the next one.

Documents of equal length are interchangeable, so the islands work on lengths;
documents take their places afterwards.
"""

from __future__ import annotations

import functools
import random
import zlib
from array import array
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from auditlens.llm import text
from auditlens.llm.tables import identified, saved

#: Token ids of words that a process remembers before it starts afresh.
REMEMBERED = 3_000_000
#: Words encoded at once. The tokenizer keeps text and places of each token meanwhile, which take far more memory than its id.
AT_ONCE = 10_000
PIECE = "array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>"
Packing = list[tuple[int, ...]]


class Encoder:
    """Encodes the parts of texts, and remembers them, as most words come again."""

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_file(file)
        self.line_end = self.tokenizer.token_to_id("Ċ")
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.flat, self.ends = array("I"), array("q", [0])

    def ids(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all remembered parts in a row, and where there the ids of each of ``parts`` begin and end."""
        if len(self.flat) > REMEMBERED:
            self.forget()
        words = text.objects(parts)
        new = pa.array([w for w in words if w not in self.known], pa.string())
        # Words without white space inside stay the same words in a list with one a line, which is encoded at once.
        plain = pc.match_substring_regex(new, r"^ ?[^\pZ\pC]+$")
        listed, others = text.objects(new.filter(plain)), text.objects(new.filter(pc.invert(plain)))
        for start in range(0, len(listed), AT_ONCE):
            some = listed[start : start + AT_ONCE]
            ids = np.array(self.tokenizer.encode("\n".join([*some, ""]), add_special_tokens=False).ids, np.uint32)
            breaks = np.flatnonzero(ids == self.line_end)
            self._add(some, np.delete(ids, breaks), breaks - np.arange(len(breaks)))
        if others:
            each = [self.tokenizer.encode(w, add_special_tokens=False).ids for w in others]
            self._add(others, np.array([i for ids in each for i in ids], np.uint32), np.cumsum([len(ids) for ids in each]))
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        ends = np.array(self.ends)
        return np.array(self.flat), ends[at], ends[at + 1]

    def _add(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.ends.frombytes((ends + len(self.flat)).astype(np.int64).tobytes())
        self.flat.frombytes(ids.tobytes())


@functools.cache
def encoder(file: str) -> Encoder:
    return Encoder(file)


def between_tokens(raw: np.ndarray) -> np.ndarray:
    """Marks places that byte-level BPE always splits at: before a space that begins a word, on both sides of a lone line end, and between a letter and a comma or full stop.

    Bytes that may begin a Unicode space are left alone.
    """
    visible = ((raw > 0x20) & (raw < 0x7F)) | ((raw > 0xC2) & (raw < 0xE0)) | (raw > 0xE3)
    marks = np.zeros(len(raw), bool)
    marks[:-1] = (raw[:-1] == 0x20) & visible[1:]
    letter = ((raw | 0x20) >= 0x61) & ((raw | 0x20) <= 0x7A)
    marks[1:] |= ((raw[1:] == 0x2C) | (raw[1:] == 0x2E)) & letter[:-1]
    alone = np.flatnonzero((raw[1:-1] == 0x0A) & (raw[:-2] > 0x20) & (raw[:-2] < 0x7F) & visible[2:]) + 1
    marks[alone] = marks[alone + 1] = True
    return marks


def _ids(texts: pa.Array, file: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and where each text's ids start."""
    parts, starts = text.parts(texts, between_tokens)
    parts = parts.dictionary_encode()
    flat, begins, ends = encoder(file).ids(parts.dictionary)
    codes = text.codes(parts)
    sizes = (ends - begins)[codes]
    places = np.concatenate([[0], np.cumsum(sizes)])
    return flat[np.arange(places[-1]) + np.repeat(begins[codes] - places[:-1], sizes)], places[starts]


def _pieces(texts: pa.Array, file: str, end: int, most: int) -> pa.Array:
    ids, starts = _ids(texts, file)
    rows, counts = [], [0]
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        own = np.append(ids[a:b], np.uint32(end)).astype("<u4")
        cuts = [0, *range(len(own) % most or most, len(own) + 1, most)] if len(own) > most else [0, len(own)]
        rows += [(i, s, e - s, zlib.crc32(own[s:e])) for i, (s, e) in enumerate(zip(cuts, cuts[1:], strict=False))]
        counts.append(len(rows))
    piece, start, length, crc = zip(*rows, strict=True) if rows else ((), (), (), ())
    columns = {"piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(crc, pa.int64())}
    return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), text.struct(columns))


def token_pieces(column: Column | str, file: str, end: int, most: int) -> Column:
    """Each text's ids and the id ``end``, cut into pieces of ``most`` ids when there are more; the first may be shorter."""

    @arrow_udf(PIECE)
    def cut(texts: pa.Array) -> pa.Array:
        return text.by_slices(lambda part: _pieces(part, file, end, most))(texts)

    return cut(column)


class OpenSequences:
    """Sequences by the room left in them; finds the fullest one that still takes a document."""

    def __init__(self, room: int):
        self.most, self.by_room, self.rooms = room, [[] for _ in range(room + 1)], 0

    def add(self, lengths: list[int], room: int) -> None:
        self.by_room[room].append(lengths)
        self.rooms |= 1 << room

    def best_fit(self, length: int) -> None:
        fitting = self.rooms >> length
        room = (fitting & -fitting).bit_length() - 1 + length if fitting else self.most
        lengths = self.by_room[room].pop() if fitting else []
        if fitting and not self.by_room[room]:
            self.rooms ^= 1 << room
        lengths.append(length)
        self.add(lengths, room - length)

    def packing(self) -> Packing:
        return [tuple(lengths) for same in self.by_room for lengths in same]


def child(giver: Packing, taker: Packing, supply: Counter, most: int, chance: random.Random) -> Packing:
    """Well-filled sequences of ``giver``, those of ``taker`` that need no document twice, and the rest best-fitted."""
    left, packing = supply.copy(), OpenSequences(most)
    full = sorted(giver, key=sum, reverse=True)[: max(1, len(giver) // 2)]
    chosen = [s for s in full if chance.random() < 0.7]
    for sequence in [*chosen, *sorted(taker, key=sum, reverse=True)[: -max(1, len(taker) // 20)]]:
        for n in sequence:
            left[n] -= 1
        if min(map(left.__getitem__, sequence)) >= 0:
            packing.add(list(sequence), most - sum(sequence))
        else:
            for n in sequence:
                left[n] += 1
    for length in sorted(left.elements(), reverse=True):
        packing.best_fit(length)
    return packing.packing()


def worth(packing: Packing) -> tuple[int, int]:
    """Smaller is better: few sequences, then full ones."""
    return len(packing), -sum(sum(s) ** 2 for s in packing)


def evolve(supply: Counter, settlers: Iterable[Packing], most: int, seed: int, children: int = 12, size: int = 4) -> Packing:
    """The best packing an island finds, starting from the ``settlers`` or else from best-fit packings.

    It ends early when no packing can have fewer sequences.
    """
    chance, people = random.Random(seed), sorted((worth(p), p) for p in settlers)
    lengths = sorted(supply.elements(), reverse=True)
    least = -(-sum(lengths) // most)
    for turn in range(len(people), size + children):
        if people and people[0][0][0] == least:
            break
        if turn < size:
            packing = OpenSequences(most)
            noise = turn * most / 50
            for length in sorted(lengths, key=lambda n: n + chance.random() * noise, reverse=True):
                packing.best_fit(length)
            new = packing.packing()
        else:
            (_, giver), (_, taker) = chance.sample(people, 2)
            new = child(giver, taker, supply, most, chance)
        people = sorted([*people, (worth(new), new)])[:size]
    return people[0][1]


def pack_lengths(lengths: DataFrame, most: int, islands: int = 3, epochs: int = 2) -> DataFrame:
    """Packings of the blocks in ``lengths`` (``block``, ``length``, ``count``): ``block`` and ``sequences``, lists of lengths."""

    def settle(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        supply = Counter(dict(zip(rows["length"].tolist(), rows["count"].tolist(), strict=True)))
        return found(key, evolve(supply, [], most, hash(key)))

    def meet(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        settlers = sorted([tuple(int(n) for n in s) for s in packing] for packing in rows["sequences"])
        supply = Counter(n for s in settlers[0] for n in s)
        return found(key, evolve(supply, settlers, most, hash(key) + len(settlers)))

    def found(key: tuple, packing: Packing) -> pd.DataFrame:
        return pd.DataFrame({"block": [key[0]], "island": [key[1]], "size": [len(packing)], "sequences": [packing]})

    schema = "block bigint, island int, size int, sequences array<array<int>>"
    copies = F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island")
    best = lengths.select("*", copies).groupBy("block", "island").applyInPandas(settle, schema)
    for _ in range(epochs - 1):
        moved = F.explode(F.array("island", (F.col("island") + 1) % islands)).alias("island")
        best = best.select("block", moved, "sequences").groupBy("block", "island").applyInPandas(meet, schema)
    return best.groupBy("block").agg(F.min_by("sequences", F.struct("size", "island")).alias("sequences"))


def pack_documents(docs: DataFrame, file: str, end: int = 2, most: int = 1024, block: int = 4096) -> DataFrame:
    """Every document's pieces and their places in sequences of at most ``most`` tokens.

    ``file`` holds the tokenizer; null texts count as empty, so every row has
    at least the closing id ``end``. Returns ``doc_id``, ``piece``, ``start``,
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. About ``block``
    pieces are packed together, and only whole pieces of ``most`` tokens get a
    sequence of their own. Rows that repeat an id are packed each on its own.
    """
    pieces = identified(docs.select("doc_id", F.inline(token_pieces("text", file, end, most))), "pieces")
    blocks = max(1, pieces.where(F.col("length") < most).count() // block)
    alone = pieces.where(F.col("length") == most).select("*", (-F.col("row") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    shared = pieces.where(F.col("length") < most).withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
    packings = saved(pack_lengths(shared.groupBy("block", "length").count(), most), "packings")

    before = F.expr("transform(lengths, (n, i) -> struct(bigint(n) AS length, aggregate(slice(lengths, 1, i), 0L, (a, b) -> a + b) AS offset))")
    places = packings.select("block", F.posexplode("sequences").alias("sequence", "lengths")).select("block", "sequence", F.inline(before))
    rank = F.row_number().over(Window.partitionBy("block", "length").orderBy("row")).alias("rank")
    turn = F.row_number().over(Window.partitionBy("block", "length").orderBy("sequence", "offset")).alias("rank")
    sequence = F.shiftleft("block", 24) + F.col("sequence")
    placed = shared.select("*", rank).join(places.select("*", turn), ["block", "length", "rank"]).withColumn("sequence_id", sequence)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return alone.select(columns).unionByName(placed.select(columns))
