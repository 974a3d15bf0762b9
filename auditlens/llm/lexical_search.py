"""Ranked lexical search of a query set in one scan of all documents.

The terms of all queries go into one Aho-Corasick automaton. Each has a guard
on both sides, as have the words of the scanned text, so only whole words
match, and neighbours share the guard between them. The scan counts term
frequencies straight from the text; no index of documents is kept. A first
scan gathers the corpus counts, a second one scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from auditlens.llm import text
from auditlens.llm.ranking import Best, best_of_tasks
from auditlens.llm.tables import saved

#: Each byte of a text as the automaton sees it: letters in lower case, anything that ends a term as a space.
FOLDED = bytes(b if b >= 128 or chr(b).isalnum() else ord(" ") for b in bytes(range(256)).lower())
#: Items that one pair of scans serves at most, and bytes of their texts (a longer item has its own).
BLOCK_ITEMS, BLOCK_BYTES = 2048, 8 << 20
SCAN_BYTES = 1 << 20
#: Stands for a null id, so that it comes last.
NO_ID = np.iinfo(np.int64).max


class Queries(NamedTuple):
    """A block of items: their ids, and for each term the items that have it."""

    ids: list[int | None]
    automaton: ahocorasick.Automaton
    items: np.ndarray  # of the first term, then of the second, ...
    starts: np.ndarray  # where each term's items start


def blocks(items: Iterable[Row]) -> Iterator[dict[int | None, set[bytes]]]:
    """Terms by item id, in blocks of bounded size. Rows come ordered by id; those with the same id are one item."""
    block, size = {}, 0
    for item_id, body in items:
        if item_id not in block and (len(block) == BLOCK_ITEMS or size > BLOCK_BYTES):
            yield block
            block, size = {}, 0
        block.setdefault(item_id, set()).update((body or "").encode().translate(FOLDED).split())
        size += len(body or "")
    if block:
        yield block


def queries(block: dict[int | None, set[bytes]]) -> Queries:
    having: dict[bytes, list[int]] = {}
    for number, terms in enumerate(block.values()):
        for term in terms:
            having.setdefault(term, []).append(number)
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(having):
        automaton.add_word(f" {term.decode('latin-1')} ", number)
    automaton.make_automaton()
    starts = np.cumsum([0, *map(len, having.values())])
    return Queries(list(block), automaton, np.array([i for found in having.values() for i in found], np.int64), starts)


class Counts(NamedTuple):
    """Term frequencies in a run of documents: one entry per document and query term in it."""

    document: np.ndarray
    term: np.ndarray
    frequency: np.ndarray
    lengths: np.ndarray  # number of terms of each document, whether queried or not


def counted(texts: pa.Array, automaton: ahocorasick.Automaton) -> Counts:
    each = texts.cast(pa.binary()).to_pylist()
    folded = b" ".join([b"", *each, b""]).translate(FOLDED)
    starts = np.cumsum([0, *(len(t) + 1 for t in each)])
    solid = np.frombuffer(folded, np.uint8) != ord(" ")
    lengths = text.sums(solid[1:] & ~solid[:-1], starts)
    if not len(automaton):
        return Counts(*[np.zeros(0, np.int64)] * 3, lengths)
    # In Latin-1 every byte is one character, so places in the string are places in the bytes.
    hits = np.fromiter(automaton.iter(folded.decode("latin-1")), [("end", np.int64), ("term", np.int64)])
    document = np.searchsorted(starts, hits["end"] - 1, "right") - 1
    pairs, frequency = np.unique(document * len(automaton) + hits["term"], return_counts=True)
    return Counts(*np.divmod(pairs, len(automaton)), frequency, lengths)


def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Ids and texts of all documents, in runs of bounded size."""
    for batch in batches:
        at = 0
        for part in text.slices(batch.column("text"), SCAN_BYTES):
            yield batch.column("doc_id").slice(at, len(part)), part
            at += len(part)


def corpus_counts(docs: DataFrame, shared: Broadcast[Queries]) -> tuple[int, int, np.ndarray]:
    """The number of documents with a term, of all their terms, and of documents with each query term."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value.automaton
        having, totals = np.zeros(len(automaton), np.int64), np.zeros(2, np.int64)
        for _, texts in runs(batches):
            found = counted(texts, automaton)
            having += np.bincount(found.term, minlength=len(automaton))
            totals += np.count_nonzero(found.lengths), found.lengths.sum()
        full = np.flatnonzero(having)
        numbers = np.concatenate([[-2, -1], full])
        yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(np.concatenate([totals, having[full]]))], ["term", "count"])

    sums = dict(docs.select("doc_id", "text").mapInArrow(count, "term long, count long").groupBy("term").agg(F.sum("count")).collect())
    return sums.get(-2, 0), sums.get(-1, 0), np.array([sums.get(t, 0) for t in range(len(shared.value.automaton))], np.int64)


def scores(found: Counts, block: Queries, documents: int, terms: int, weights: np.ndarray) -> np.ndarray:
    """The score of each document of a run (rows) for each item of a block (columns), in whole numbers."""
    length = 50 + 50 * found.lengths * documents // max(terms, 1)
    worth = weights[found.term] * (1_000_000_000 * found.frequency // (1000 * found.frequency + 20 * length[found.document]))
    many = np.diff(block.starts)[found.term]
    at = np.arange(many.sum()) + np.repeat(block.starts[found.term] - np.cumsum(many) + many, many)
    out = np.zeros(len(found.lengths) * len(block.ids), np.int64)
    np.add.at(out, np.repeat(found.document * len(block.ids), many) + block.items[at], np.repeat(worth, many))
    return out.reshape(-1, len(block.ids))


def search_block(docs: DataFrame, block: Queries, most: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(block)
    documents, terms, having = corpus_counts(docs, shared)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in having.tolist()], np.int64)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        best = Best(len(block.ids), most, 1)
        for ids, texts in runs(batches):
            found = scores(counted(texts, block.automaton), block, documents, terms, weights)
            document, item = np.nonzero(found >= best.least)
            best.add(item, found[document, item], ids.fill_null(NO_ID).to_numpy()[document])
        item, score, number = best.rows()
        columns = [pa.array([block.ids[i] for i in item.tolist()], pa.int64()), pa.array(number, mask=number == NO_ID), pa.array(score)]
        yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "item_id long, doc_id long, score long")
    return best_of_tasks(found, most, ["item_id"], "doc_id").select("item_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """The ``most`` documents (``doc_id``, ``text``) that match each item (``item_id``, ``text``) best.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``. A term is a
    run of ASCII letters and digits and of any characters beyond ASCII; A to Z
    are lower-cased. Scores grow with a term's frequency, less so in long
    documents, and with its rarity; all but the rarity is whole-number
    arithmetic, so every run gives the same ranks.

    Null and empty texts have no terms: such documents are never found and
    such items have no rows. Texts are read whole, whatever their length. Equal
    scores are ordered by ``doc_id``, null last. Documents that repeat an id are
    ranked one by one; items that repeat one are a single item with the terms of
    all. Other columns are ignored.
    """
    rows = items.select(F.col("item_id").cast("long"), "text").orderBy("item_id").toLocalIterator()
    found = [search_block(docs, queries(block), most) for block in blocks(rows)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    if len(found) > 1:
        found = [saved(part, "ranked") for part in found]
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out
