"""Counting a text's tokens by byte-pair merging, without making token ids.

A text of n symbols that takes m merges has n - m tokens. Merges are found as
the vocabulary's encoder finds them: of all adjacent pairs whose joined piece
is in the vocabulary, the one of lowest rank goes first, the leftmost on a tie.
The symbols form a linked list and the pairs a heap, so a long word costs
O(n log n).
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from auditlens.llm import text

SPACE = "▁"
KNOWN_WORDS = 400_000


def tokens_after_merging(symbols: str, rank: dict[str, int]) -> int:
    """Number of pieces left when no adjacent pair can be merged.

    A single character outside the vocabulary counts one token per UTF-8 byte.
    """
    n = count = len(symbols)
    after, before, found = list(range(1, n + 1)), list(range(-1, n)), rank.get
    # A heap entry holds the pair's rank, first symbol and joined length, so that the smallest is the next merge.
    heap = [r << 48 | i << 8 | 2 for i, r in enumerate(map(found, map(str.__add__, symbols, symbols[1:]))) if r is not None]
    heapq.heapify(heap)
    while heap:
        pair = heapq.heappop(heap)
        i = pair >> 8 & 0xFFFFFFFFFF
        j = after[i]
        if not 0 < j < n or (end := after[j]) - i != pair & 0xFF:
            continue  # one of its symbols has been merged since
        after[i], after[j] = end, 0
        count -= 1
        if end < n:
            before[end] = i
            if (r := found(symbols[i : after[end]])) is not None:
                heapq.heappush(heap, r << 48 | i << 8 | after[end] - i)
        if i and (r := found(symbols[before[i] : end])) is not None:
            heapq.heappush(heap, r << 48 | before[i] << 8 | end - before[i])
    if symbols.isascii():
        return count
    return count + sum(len(c.encode()) - 1 for i, c in enumerate(symbols) if after[i] == i + 1 and c not in rank)


@functools.cache
def vocabulary(model_file: str) -> tuple[dict[str, int], np.ndarray]:
    """Of a byte-fallback BPE model: the rank of each piece that words can merge into, with plain spaces, and which two bytes stand side by side in any piece."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ordinary = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    rank = {model.id_to_piece(i).replace(SPACE, " "): round(-model.get_score(i)) for i in ordinary}
    joined = np.zeros((256, 256), bool)
    joined[:, 0x80:0xC0] = True  # never cut inside a character
    for piece in map(str.encode, rank):
        joined[list(piece[:-1]), list(piece[1:])] = True
    return rank, joined


@functools.cache
def _known(model_file: str) -> dict[str, int]:
    return {}


def spaced(texts: pa.Array) -> pa.Array:
    """Texts as the encoder reads them: with a space before the first word, and a plain one for each space symbol."""
    full = pc.greater(pc.binary_length(texts), 0)
    return pc.replace_substring(pc.if_else(full, pc.binary_join_element_wise(" ", texts, ""), ""), SPACE, " ")


def apart(model_file: str) -> Callable[[np.ndarray], np.ndarray]:
    """Marks the places between two bytes that no piece holds side by side. No merge crosses them."""
    _, joined = vocabulary(model_file)

    def cut(raw: np.ndarray) -> np.ndarray:
        marks = np.zeros(len(raw), bool)
        marks[1:] = ~joined[raw[:-1], raw[1:]]
        return marks

    return cut


def _counts(texts: pa.Array, model_file: str) -> pa.Array:
    (rank, _), known = vocabulary(model_file), _known(model_file)
    found, starts = text.parts(spaced(texts), apart(model_file))
    parts = found.dictionary_encode()
    if len(known) > KNOWN_WORDS:
        known.clear()
    each = np.zeros(len(parts.dictionary), np.int64)
    for i, part in enumerate(text.objects(parts.dictionary)):
        count = known.get(part)
        if count is None:
            count = tokens_after_merging(part, rank)
            if len(part) < 40:
                known[part] = count
        each[i] = count
    return pa.array(text.sums(each[text.codes(parts)], starts))


def token_count(column: Column | str, model_file: str) -> Column:
    """Tokens of each text as the sentencepiece BPE model in ``model_file`` splits it; 0 for null and empty texts."""

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return text.by_slices(lambda part: _counts(part, model_file))(texts)

    return count(column)


def with_token_counts(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    Null texts count as empty. Repeated rows are counted each on its own; other
    columns of the input don't matter.
    """
    counted = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), token_count("text", model_file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
