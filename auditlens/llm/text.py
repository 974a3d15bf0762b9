"""Vectorised text splitting inside Arrow batches.

Texts are cut on their UTF-8 bytes, whole batches at a time, and work that
depends on a word alone (hashing, encoding) is done once per distinct word of
the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 3 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def filled(texts: pa.Array) -> pa.Array:
    """The texts with nulls as empty texts."""
    return pc.fill_null(texts, "") if texts.null_count else texts


def bounds(texts: pa.Array) -> np.ndarray:
    """Byte offsets of the texts in their data buffer, one more than there are texts."""
    if not len(texts):
        return np.zeros(1, np.int64)
    return np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def data(texts: pa.Array) -> np.ndarray:
    """The data buffer behind the texts, as bytes."""
    buffer = texts.buffers()[2] if len(texts) else None
    return np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)


def slices(texts: pa.Array, most: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """The texts in runs of about ``most`` bytes, so that memory follows the longest text and not the batch.

    Memory that a run has freed goes back to the machine before the next one.
    """
    texts = filled(texts)
    at = bounds(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(at, at[start] + most, "right")) - 1)
        yield texts.slice(start, end - start)
        pa.default_memory_pool().release_unused()
        start = end


def by_slices(work: Callable[[pa.Array], pa.Array]) -> Callable[[pa.Array], pa.Array]:
    """``work`` on a batch of texts, run slice by slice."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([work(part) for part in slices(texts)] or [work(texts)])

    return run


def words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Words between ASCII white space: all words of all texts, and where each text's words start."""
    lists = pc.ascii_split_whitespace(texts)
    flat = pc.list_flatten(lists)
    full = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    counts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(full)])[counts]
    return flat.filter(pa.array(full)).dictionary_encode(), starts


def objects(values: pa.Array) -> list:
    """The texts or byte strings as Python objects, made all at once, which takes a tenth of the time of ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def hashes(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each text."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, objects(values.cast(pa.binary()))), np.uint64, len(values))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, with A to Z in lower case, and where each text's words start."""
    found, starts = words(texts)
    return hashes(pc.ascii_lower(found.dictionary))[codes(found)], starts


def codes(encoded: pa.DictionaryArray) -> np.ndarray:
    return encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit values, so that sums and products of hashes spread evenly."""
    values = (values ^ (values >> np.uint64(32))) * _ODD
    return (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def grams(word_hashes: np.ndarray, starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words that lie within one text, and where each text's runs start.

    A text with fewer words has no run.
    """
    lengths = np.maximum(np.diff(starts) - n + 1, 0)
    firsts = np.concatenate([[0], np.cumsum(lengths)])
    at = np.arange(firsts[-1]) + np.repeat(starts[:-1] - firsts[:-1], lengths)
    out = np.zeros(len(at), np.uint64)
    for k in range(n):
        out = mixed(out + word_hashes[at + k])
    return out, firsts


def parts(texts: pa.Array, cut: Callable[[np.ndarray], np.ndarray]) -> tuple[pa.Array, np.ndarray]:
    """Texts cut before each byte that ``cut`` marks: all parts, and where each text's parts start.

    ``cut`` sees the bytes of all texts, one after the other; marks on a text's
    last byte, whose neighbour belongs to the next text, are ignored.
    """
    at, raw = bounds(texts), data(texts)
    marks = cut(raw[at[0] : at[-1]])
    full = at[1:] > at[:-1]
    marks[at[1:][full] - 1 - at[0]] = False
    marks[at[:-1][full] - at[0]] = True
    begins = np.flatnonzero(marks) + at[0]
    offsets = np.append(begins, at[-1]).astype(np.int32)
    each = pa.StringArray.from_buffers(len(begins), pa.py_buffer(offsets), texts.buffers()[2] if len(texts) else None)
    return each, np.searchsorted(begins, at)


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of each text's values, or how many are true."""
    if values.dtype == bool:
        return np.diff(np.searchsorted(np.flatnonzero(values), starts))
    return np.diff(np.concatenate([[0], np.cumsum(values)])[starts])


def struct(columns: dict[str, Iterable]) -> pa.StructArray:
    return pa.StructArray.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], list(columns))


def in_filter(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which of the 64-bit values may be among those that a filter of ``tables.hash_filter`` was made of."""
    at = values.view(np.uint64) & np.uint64(8 * len(bits) - 1)
    return bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1
