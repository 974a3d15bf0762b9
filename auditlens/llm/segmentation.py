"""The n best ways to spell a text with the pieces of a sentencepiece vocabulary.

All pieces that match a word form a lattice. A forward Viterbi pass finds the
best score up to every place in it. An A-star search then runs backward from
the end; the forward scores are exact estimates of what is left, so complete
spellings come out in order, best first. A text's best spellings combine those
of its words.
"""

from __future__ import annotations

import functools
import heapq
import math
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from auditlens.llm import text
from auditlens.llm.token_counts import KNOWN_WORDS, SPACE, apart, spaced, vocabulary

Spelling = tuple[float, tuple[int, ...]]


class Pieces:
    """Ids and scores of a vocabulary's pieces.

    A byte-pair vocabulary has ranks in place of probabilities; by Zipf's law
    a piece's log probability falls with the logarithm of its rank. Characters
    outside the vocabulary are spelled in bytes, each scored as the last rank.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.rank, _ = vocabulary(model_file)
        self.found = {p: (model.piece_to_id(p.replace(" ", SPACE)), -math.log(r + 2.7)) for p, r in self.rank.items()}
        self.single = {p for p in self.found if len(p) == 1}
        self.matches = ahocorasick.Automaton()
        for piece, (i, score) in self.found.items():
            self.matches.add_word(piece, (len(piece), score, (i,)))
        self.matches.make_automaton()
        self.byte = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_score = -math.log(len(self.rank) + 2.7)
        spelled = {self.byte[b]: bytes([b]) for b in range(256)} | {i: p.encode() for p, (i, _) in self.found.items()}
        each = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.bytes, self.sizes = np.frombuffer(b"".join(each), np.uint8), np.array([len(p) for p in each])
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.known: dict[str, list[Spelling]] = {}

    def best(self, word: str, n: int) -> list[Spelling]:
        """The ``n`` best spellings of a word, or all if there are fewer."""
        size = len(word)
        forward, edges = [0.0] + [-math.inf] * size, [[] for _ in range(size + 1)]
        hits = list(self.matches.iter(word))
        if not self.single.issuperset(word):
            hits += [(i, self._in_bytes(c)) for i, c in enumerate(word) if c not in self.single]
            hits.sort()
        for last, (length, score, ids) in hits:
            start, end = last + 1 - length, last + 1
            edges[end].append((start, score, ids))
            if (reached := forward[start] + score) > forward[end]:
                forward[end] = reached
        # Every open entry stands for at least one spelling that is just as good as estimated, so n of them are enough.
        queue, out = [(-forward[size], size, 0.0, ())], []
        while queue:
            _, at, behind, ids = queue.pop(0)
            if not at:
                out.append((behind, ids))
                continue
            queue += [(-(forward[start] + score + behind), start, behind + score, own + ids) for start, score, own in edges[at]]
            queue.sort()
            del queue[n - len(out) :]
        return out

    def _in_bytes(self, character: str) -> tuple[int, float, tuple[int, ...]]:
        raw = character.encode()
        return 1, self.byte_score * len(raw), tuple(self.byte[b] for b in raw)

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids spell; the space before the first word is dropped."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        places = np.arange(sizes.sum()) + np.repeat(self.begins[ids] - ends + sizes, sizes)
        return self.bytes[places].tobytes()[1:].decode()


@functools.cache
def pieces(model_file: str) -> Pieces:
    return Pieces(model_file)


def combined(losses: list[list[float]], n: int) -> list[tuple[float, dict[int, int]]]:
    """The ``n`` cheapest choices of one spelling a word: total loss, and each word that doesn't take its best one."""
    words = sorted((own[1], i) for i, own in enumerate(losses) if len(own) > 1)[: n - 1]
    queue, out = [(0.0, 0, ())], []
    while queue and len(out) < n:
        loss, first, taken = heapq.heappop(queue)
        out.append((loss, dict(taken)))
        if taken and taken[-1][1] + 1 < len(losses[taken[-1][0]]):
            word, k = taken[-1]
            heapq.heappush(queue, (loss - losses[word][k] + losses[word][k + 1], first, (*taken[:-1], (word, k + 1))))
        for at in range(first, len(words)):
            heapq.heappush(queue, (loss + words[at][0], at + 1, (*taken, (words[at][1], 1))))
    return out


def spellings(texts: pa.Array, model_file: str, n: int) -> Iterator[list[tuple[float, np.ndarray]]]:
    """For each text its ``n`` best spellings: score and ids. An empty text has one, without ids."""
    model = pieces(model_file)
    if len(model.known) > KNOWN_WORDS // 2:
        model.known.clear()
    parts, starts = text.parts(spaced(texts), apart(model_file))
    encoded = parts.dictionary_encode()
    best = []
    for word in text.objects(encoded.dictionary):
        if (own := model.known.get(word)) is None:
            own = model.best(word, n)
            if len(word) < 40:
                model.known[word] = own
        best.append(own)
    second = np.array([own[0][0] - own[1][0] if len(own) > 1 else np.inf for own in best])
    score = np.array([own[0][0] for own in best])
    sizes = np.array([len(own[0][1]) for own in best], np.int64)
    flat = np.fromiter((i for own in best for i in own[0][1]), np.int32, sizes.sum())
    begins = np.cumsum(sizes) - sizes
    codes = text.codes(encoded)
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        own = codes[a:b]
        ends = np.concatenate([[0], np.cumsum(sizes[own])])
        ids = flat[np.arange(ends[-1]) + np.repeat(begins[own] - ends[:-1], sizes[own])]
        loss = second[own]
        near = np.sort(np.argpartition(loss, n - 2)[: n - 1] if len(own) >= n > 1 else np.arange(len(own)))
        found, total = [], float(score[own].sum())
        for extra, other in combined([[best[own[i]][0][0] - s for s, _ in best[own[i]]] for i in near], n):
            changed, at = [], 0
            for word, k in sorted(other.items()):
                i = near[word]
                changed += [ids[at : ends[i]], np.array(best[own[i]][k][1], np.int32)]
                at = ends[i + 1]
            found.append((total - extra, np.concatenate([*changed, ids[at:]]) if changed else ids))
        yield found


def best_ids(column: Column | str, model_file: str, n: int) -> Column:
    """The ``n`` best spellings of each text, best first: ``score`` and ``ids``."""
    kind = pa.list_(pa.struct([("score", pa.float64()), ("ids", pa.list_(pa.int32()))]))

    @arrow_udf("array<struct<score: double, ids: array<int>>>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([[{"score": s, "ids": i} for s, i in found] for part in text.slices(texts) for found in spellings(part, model_file, n)], kind)

    return encode(column)


def decoded(column: Column | str, model_file: str) -> Column:
    """The texts that lists of ids spell."""

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([pieces(model_file).decode(np.array(own.as_py() or [], np.int32)) for own in ids], pa.string())

    return decode(column)


def ranked_spellings(docs: DataFrame, model_file: str, n: int = 4) -> DataFrame:
    """A row for each of the ``n`` best spellings of every document.

    ``place`` counts from 0, the best; ``score`` is the sum of log
    probabilities, ``ids_crc32`` the checksum of the ids as little-endian
    32-bit numbers, and ``restored`` says whether they decode to the text,
    where the space symbol stands for a space. ``ids`` has the ids themselves.
    Null texts count as empty and have one spelling, without tokens.
    """
    fields = {"place": pa.int32(), "score": pa.float64(), "n_tokens": pa.int64(), "ids_crc32": pa.int64(), "restored": pa.bool_(), "ids": pa.list_(pa.int32())}

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pieces(model_file)
        for batch in batches:
            doc = 0
            for part in text.slices(batch["text"]):  # one batch for each, as ids take more room than the text
                rows, owners = [], []
                plain = text.objects(pc.replace_substring(part, SPACE, " "))
                for value, found in zip(plain, spellings(part, model_file, n), strict=True):
                    rows += [(i, score, len(ids), zlib.crc32(ids.astype("<u4")), model.decode(ids) == value, ids) for i, (score, ids) in enumerate(found)]
                    owners += [doc] * len(found)
                    doc += 1
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), fields.values(), strict=True)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(owners)), *columns], ["doc_id", *fields])

    own = docs.select("doc_id", "text")
    kind = own.schema["doc_id"].dataType.simpleString()
    return own.mapInArrow(rank, f"doc_id {kind}, place int, score double, n_tokens bigint, ids_crc32 bigint, restored boolean, ids array<int>")
