"""Scoring texts by prediction by partial matching.

The model is a trie of byte contexts learnt from the training documents. A
byte is predicted in the longest context seen before; when the byte is new
there, the model escapes to the next shorter context, where symbols already
ruled out no longer count (method D with exclusion: half a count of each
symbol seen goes to the escape). A text's score is the
log10 probability of its words and its end.

Neither the trie nor the word counts ever travel as a whole. Documents are
taken in blocks of neighbouring rows, and a block gets the numbers for the
words and byte strings that occur in it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.llm import text
from auditlens.llm.tables import saved

ORDER = 5
BLOCK_ROWS = 8192
#: Marks word hashes, so that none equals the number of a byte string.
WORD = np.uint64(1 << 62)
END = text.hashes(pa.array([""]))[0] | WORD
SCORES = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case, with an end after each text's, and where each text's tokens start."""
    each, starts = text.word_hashes(texts)
    return np.insert(each | WORD, starts[1:], END), starts + np.arange(len(starts))


def strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of each text, the number made of the ``ORDER`` bytes before it and itself.

    Texts are read in lower case with one space between words and a line end
    after the last; line ends also stand before the first.
    """
    found, starts = text.words(texts)
    flat = pc.ascii_lower(found.dictionary).take(found.indices)
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), flat), " ")
    padded = pc.binary_join_element_wise("\n" * ORDER, joined, "\n", "")
    at, raw = text.bounds(padded), text.data(padded).astype(np.uint64)
    out = np.zeros(len(raw), np.uint64)
    for k in range(ORDER + 1):
        out[k:] |= raw[: len(raw) - k] << np.uint64(8 * k)
    inside = np.ones(len(raw), bool)
    for k in range(ORDER):
        inside[at[:-1] + k] = False
    inside[at[-1] :] = False
    return out[inside], at - ORDER * np.arange(len(at))


def _counted(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(values, return_inverse=True)
    return distinct, np.bincount(at, counts, len(distinct)).astype(np.int64)


def _in_block(texts: pa.Array, training: np.ndarray, kinds: Sequence[Callable] = (tokens, strings)) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct tokens and byte strings of the texts, each with its count in training texts."""
    done = 0
    for part in text.slices(texts):
        own = training[done : done + len(part)]
        done += len(part)
        for values, starts in (kind(part) for kind in kinds):
            encoded = pa.array(values).dictionary_encode()
            taught = np.repeat(own, np.diff(starts))
            yield encoded.dictionary.to_numpy(), np.bincount(text.codes(encoded)[taught], minlength=len(encoded.dictionary))


def _seen(batches):
    """Rows of ``block``, ``key`` and ``count``; rows of one block come one after the other."""
    held: dict[int, list] = {}

    def rows(block: int) -> pa.RecordBatch:
        values, counts = map(np.concatenate, zip(*held.pop(block), strict=True))
        keys, sums = _counted(values, counts)
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), block)), pa.array(keys.view(np.int64)), pa.array(sums)], ["block", "key", "count"])

    for batch in batches:
        blocks, training = (batch[c].to_numpy(zero_copy_only=False) for c in ("block", "training"))
        for begin, end in _runs(blocks):
            block = int(blocks[begin])
            for other in [b for b in held if b != block]:
                yield rows(other)
            held.setdefault(block, []).extend(_in_block(batch["text"].slice(begin, end - begin), training[begin:end]))
    for block in list(held):
        yield rows(block)


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    edges = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(values)] if len(values) else [0]
    return zip(edges[:-1], edges[1:], strict=True)


def log_probabilities(grams: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 of the probability of each byte string's last byte after the ones before it.

    ``grams`` must hold all strings that share the two bytes before the last
    one, ``counts`` says how often each was seen in training, and ``pairs``
    counts all two-byte strings there. A byte never seen anywhere shares what
    the last escape leaves with the other unseen ones.
    """
    taught, seen = grams[counts > 0], counts[counts > 0]
    out, open_, above = np.zeros(len(grams)), np.ones(len(grams), bool), None
    for k in range(ORDER, -1, -1):
        if k >= 2:
            strings_, c = _counted(taught & np.uint64((1 << 8 * (k + 1)) - 1), seen)
        else:
            table = pairs if k == 1 else pairs.sum(axis=0, keepdims=True)
            strings_, c = np.flatnonzero(table).astype(np.uint64), table[table > 0]
        contexts, n = _counted(strings_ >> np.uint64(8), c)
        _, kinds = _counted(strings_ >> np.uint64(8), np.ones(len(c)))
        own = grams & np.uint64((1 << 8 * (k + 1)) - 1)
        at, known = _find(contexts, own >> np.uint64(8))
        total, fresh = np.where(known, n[at], 0) if len(n) else np.zeros(len(own)), np.where(known, kinds[at], 0) if len(n) else np.zeros(len(own))
        if above is not None and len(above[0]):
            # Symbols seen after the longer context can't follow any more.
            longer, longer_strings, longer_kinds = above
            place, _ = _find(strings_, longer_strings & np.uint64((1 << 8 * (k + 1)) - 1))
            _, gone = _counted(longer_strings >> np.uint64(8), c[place])
            up, escaped = _find(longer, (grams & np.uint64((1 << 8 * (k + 2)) - 1)) >> np.uint64(8))
            total, fresh = total - np.where(escaped, gone[up], 0), fresh - np.where(escaped, longer_kinds[up], 0)
        place, here = _find(strings_, own)
        hit = open_ & here
        out[hit] += np.log10((c[place][hit] - 0.5) / total[hit]) if hit.any() else 0
        open_ &= ~here
        pass_on = open_ & (fresh > 0)
        out[pass_on] += np.log10(fresh[pass_on] / 2 / total[pass_on])
        above = contexts, strings_, kinds
    out[open_] -= np.log10(256 - np.count_nonzero(pairs.sum(axis=0)))
    return out


def _find(among: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in a sorted array, and whether it does."""
    if not len(among):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return at, among[at] == values


def _predictions(totals: DataFrame) -> DataFrame:
    """``key`` and ``value``, the log10 probability, of every byte string; subtries that share two bytes are worked out together."""
    grams = totals.where(~_is_word())
    pairs = np.zeros((256, 256), np.int64)
    for pair, count in grams.groupBy(F.col("key").bitwiseAND(0xFFFF).alias("pair")).agg(F.sum("count")).collect():
        pairs[pair >> 8, pair & 0xFF] = count

    def predict(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows["key"].to_numpy()
        return pd.DataFrame({"key": keys, "value": log_probabilities(keys.view(np.uint64), rows["count"].to_numpy(), pairs)})

    return grams.groupBy(F.shiftright("key", 8).bitwiseAND(0xFFFF)).applyInPandas(predict, "key bigint, value double")


def _is_word() -> Column:
    return F.col("key").bitwiseAND(int(WORD)) != 0


def _scored(docs: pa.Table, known: pa.Table, n: int, v: int) -> pa.Table:
    """Scores of one block. Words that no other block has are counted here."""
    keys, values = known["key"].to_numpy().view(np.uint64), known["value"].to_numpy()
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    texts, held = pa.array([], pa.string()) if not len(docs) else docs["text"].combine_chunks(), docs["held_out"].to_numpy()
    own = [(k, c) for k, c in _in_block(texts, ~held, [tokens]) if len(k)]
    here, counts = _counted(*map(np.concatenate, zip(*own, strict=True))) if own else (keys[:0], keys[:0])
    out: list[list[np.ndarray]] = []
    for part in text.slices(texts):
        found, starts = tokens(part)
        encoded = pa.array(found).dictionary_encode()
        distinct, codes = encoded.dictionary.to_numpy(), text.codes(encoded)
        at, elsewhere = _find(keys, distinct)
        c = np.where(elsewhere, values[at] if len(values) else 0, counts[_find(here, distinct)[0]])
        base = np.log10((c + 0.5) / (n + 0.5 * (v + 1)))
        bytes_, firsts = strings(part)
        encoded = pa.array(bytes_).dictionary_encode()
        logs = values[_find(keys, encoded.dictionary.to_numpy())[0]][text.codes(encoded)]
        out.append([np.diff(starts), text.sums((c > 0)[codes], starts), np.add.reduceat(base[codes], starts[:-1]), np.add.reduceat(logs, firsts[:-1])])
    n_tokens, n_known, base_score, score = (np.concatenate(c) for c in zip(*out, strict=True)) if out else [np.zeros(0)] * 4
    columns = [docs["doc_id"], docs["held_out"], n_tokens, n_known, np.full(len(docs), n), base_score, score]
    types = [pa.int64(), pa.bool_(), *[pa.int64()] * 3, pa.float64(), pa.float64()]
    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return pa.table([c if isinstance(c, pa.ChunkedArray) else pa.array(c.astype(t.to_pandas_dtype())) for c, t in zip(columns, types, strict=True)], names)


def score_documents(docs: DataFrame, fold: int = 1, folds: int = 5) -> DataFrame:
    """One row per row of ``docs`` with its log10 probability under the model, and under a model of single words.

    Documents whose id, as text, has a CRC-32 of ``fold`` modulo ``folds`` are
    ``held_out``; the others, and those without an id, teach both models.
    ``n_tokens`` counts words and the end, ``n_known`` those seen in training
    and ``train_tokens`` all tokens there. ``base_score`` sums
    log10((c + 0.5) / (N + 0.5 (V + 1))) over the tokens. Null texts count as
    empty. ``docs`` must be read straight from files.
    """
    held = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds == fold
    block = F.xxhash64("_metadata.file_path", F.floor(F.col("_metadata.row_index") / BLOCK_ROWS))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), held.alias("held_out"), block.alias("block"))
    seen = saved(rows.select("text", "block", (~F.col("held_out")).alias("training")).mapInArrow(_seen, "block bigint, key bigint, count bigint"), "seen")
    totals = saved(seen.groupBy("key").agg(F.sum("count").alias("count"), (F.min("block") < F.max("block")).alias("shared")), "totals")
    n, v = totals.where(_is_word() & (F.col("count") > 0)).agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    words = totals.where(_is_word() & F.col("shared")).select("key", F.col("count").cast("double").alias("value"))
    known = seen.select("block", "key").join(words.unionByName(_predictions(totals)), "key").distinct()

    def score(own: pa.Table, needed: pa.Table) -> pa.Table:
        return _scored(own, needed, n, v)

    return rows.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(score, SCORES)
