"""Hard negatives by an exact search in a tree of split points.

The tree follows Brin's geometric near-neighbour access tree: each node has
several split points, and a vector goes to the child of the nearest one. For
every split point and every sibling subtree the node stores the range of
distances between them. A search for scores inside a window is a search inside
a ring around the query; a subtree whose range can't meet that ring, seen from
any split point, is left out. What remains is compared vector by vector.

Inner products become distances by one more component, which gives all
vectors the same length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.llm.ranking import Best, best_of_tasks
from auditlens.llm.tables import saved

#: The tree's split points are chosen among so many vectors at most; all vectors are then put into it.
SAMPLE = 20_000
FANOUT = 8
LEAF_ROWS = 4096
#: Anchors that one pass over all vectors serves, and sizes of the blocks that are multiplied at a time.
PASS_ANCHORS = 16_384
ANCHOR_TILE, ROW_TILE = 1024, 512
#: Share of a vector's length by which rings are widened against rounding.
SLACK = 1e-6


def whole(vectors: pa.Array, width: int) -> np.ndarray:
    """One row per vector: 256 times each component, rounded down. Short vectors are filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(256 * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


def levelled(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with one more component, which makes each ``longest`` long."""
    rest = np.maximum(longest**2 - (vectors**2).sum(1), 0)
    return np.column_stack([vectors, np.sqrt(rest)])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


class Node(NamedTuple):
    points: np.ndarray  # split points
    below: list[int]  # for each of them the node under it, or the leaf as -1 - leaf


class Tree:
    """Split points, the way to every leaf, and the ranges of distances once all vectors were seen."""

    def __init__(self, sample: np.ndarray, leaf_size: float) -> None:
        self.nodes: list[Node] = []
        self.ways: list[list[tuple[int, int]]] = []
        self._grow(sample, max(leaf_size, 2 * FANOUT), [])
        self.nearest = np.full((len(self.nodes), FANOUT, FANOUT), np.inf)
        self.farthest = np.full((len(self.nodes), FANOUT, FANOUT), -np.inf)

    def _grow(self, sample: np.ndarray, leaf_size: float, way: list[tuple[int, int]]) -> int:
        chosen = [0] if len(sample) else []
        if len(sample) > leaf_size:  # each split point is the vector farthest from those before it
            gap = distances(sample[:1], sample)[0]
            while len(chosen) < FANOUT and gap.max() > 1:
                chosen.append(int(gap.argmax()))
                gap = np.minimum(gap, distances(sample[chosen[-1:]], sample)[0])
        if len(chosen) < 2:
            self.ways.append(way)
            return -len(self.ways)
        number, node = len(self.nodes), Node(sample[chosen], [])
        self.nodes.append(node)
        nearest = distances(sample, node.points).argmin(1)
        for child in range(len(chosen)):
            node.below.append(self._grow(sample[nearest == child], leaf_size, [*way, (number, child)]))
        return number

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector. Ranges are widened to take them in."""
        leaves = np.zeros(len(vectors), np.int64)
        waiting = [(0, np.arange(len(vectors)))] if self.nodes and len(vectors) else []
        while waiting:
            number, rows = waiting.pop()
            gaps = distances(vectors[rows], self.nodes[number].points)
            nearest = gaps.argmin(1)
            for child in np.unique(nearest):
                inside, n = nearest == child, gaps.shape[1]
                self.nearest[number, :n, child] = np.minimum(self.nearest[number, :n, child], gaps[inside].min(0))
                self.farthest[number, :n, child] = np.maximum(self.farthest[number, :n, child], gaps[inside].max(0))
                below = self.nodes[number].below[child]
                if below < 0:
                    leaves[rows[inside]] = -1 - below
                else:
                    waiting.append((below, rows[inside]))
        return leaves

    def meets(self, leaf: int, gaps: list[np.ndarray], inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
        """Which queries may find something in a leaf between ``inner`` and ``outer`` away; ``gaps`` are their distances to each node's split points."""
        alive = np.ones(len(inner), bool)
        for number, child in self.ways[leaf]:
            gap = gaps[number]
            near, far = self.nearest[number, : gap.shape[1], child], self.farthest[number, : gap.shape[1], child]
            least = np.maximum(near - gap, gap - far).max(1)
            alive &= (least <= outer) & ((gap + far).min(1) >= inner)
        return alive


class Anchors(NamedTuple):
    """Anchors of one pass, and for each the windows of scores that it looks for."""

    number: np.ndarray
    label: np.ndarray
    vector: np.ndarray
    lowest: np.ndarray  # anchors x windows
    highest: np.ndarray


def search(rows: DataFrame, tree: Tree, longest: float, anchors: Anchors, same_label: bool, most: int) -> DataFrame:
    """The ``most`` best rows in each window of each anchor: ``window`` (counted through all anchors), ``id``, ``score``, ``rank``."""
    width, windows = anchors.vector.shape[1], anchors.lowest.shape[1]
    shared = rows.sparkSession.sparkContext.broadcast((tree, anchors))

    def ring(vectors: np.ndarray, score: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum((vectors**2).sum(1) + longest**2 - 2 * score, 0))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, anchors = shared.value
        tiles = []
        for at in range(0, len(anchors.number), ANCHOR_TILE):
            part = Anchors(*(column[at : at + ANCHOR_TILE] for column in anchors))
            level = np.column_stack([part.vector, np.zeros(len(part.vector))])
            gaps = [distances(level, node.points) for node in tree.nodes]
            tiles.append((at, part, gaps, Best(part.lowest.size, most, part.lowest.ravel())))
        for batch in batches:
            leaf, number, label = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("leaf", "id", "label"))
            vectors = whole(batch.column("vector"), width)
            cuts = np.union1d(np.flatnonzero(np.diff(leaf)) + 1, np.arange(0, len(leaf), ROW_TILE))
            for start, end in zip(cuts, [*cuts[1:], len(leaf)], strict=True):
                for _, part, gaps, best in tiles:
                    least, highest = best.least.reshape(-1, windows), part.highest.max(1)
                    floor = least.min(1)
                    inner, outer = ring(part.vector, highest) - SLACK * longest, ring(part.vector, floor) + SLACK * longest
                    alive = np.flatnonzero(tree.meets(leaf[start], gaps, inner, outer) & (floor <= highest))
                    score = part.vector[alive] @ vectors[start:end].T
                    fits = (score >= floor[alive, None]) & (score <= highest[alive, None])
                    fits &= (part.label[alive, None] == label[start:end]) == same_label
                    a, r = np.nonzero(fits)
                    value, a, r = score[a, r], alive[a], r + start
                    for window in range(windows):
                        take = (value >= least[a, window]) & (value <= part.highest[a, window]) & (number[r] != part.number[a])
                        best.add(a[take] * windows + window, value[take], number[r[take]])
        for at, _, _, best in tiles:
            group, score, number = best.rows()
            yield pa.RecordBatch.from_arrays([pa.array(group + at * windows), pa.array(number), pa.array(score)], ["window", "id", "score"])

    return best_of_tasks(rows.mapInArrow(run, "window long, id long, score long"), most, ["window"], "id")


def indexed(rows: DataFrame, width: int, longest: float) -> tuple[DataFrame, Tree]:
    """All rows with their ``leaf``, saved leaf by leaf, and the tree with its ranges."""
    count = rows.count()
    # Ordered by a hash, so the sample is the same in every run.
    sample = rows.select("vector").orderBy(F.xxhash64("id")).limit(SAMPLE).toArrow()["vector"].combine_chunks()
    tree = Tree(levelled(whole(sample, width), longest), len(sample) * LEAF_ROWS / max(count, 1))
    schema = "id long, label long, vector array<double>, leaf int"

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.place(levelled(whole(batch.column("vector"), width), longest))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf, pa.int32())], [*batch.schema.names, "leaf"])

    def ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree.place(levelled(whole(batch.column("vector"), width), longest))
        cell = np.flatnonzero(np.isfinite(tree.nearest))
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(tree.nearest.ravel()[cell]), pa.array(tree.farthest.ravel()[cell])], ["cell", "near", "far"])

    # Ranges of rows, not hashes, so that a leaf with very many equal vectors is shared among tasks.
    placed = saved(rows.mapInArrow(place, schema).repartitionByRange("leaf", "id").sortWithinPartitions("leaf", "id"), "vectors")
    if tree.nodes:
        found = rows.mapInArrow(ranges, "cell long, near double, far double").groupBy("cell").agg(F.min("near"), F.max("far"))
        for cell, near, far in found.collect():
            tree.nearest.flat[cell], tree.farthest.flat[cell] = near, far
    return placed, tree


def anchor_passes(anchors: DataFrame, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of the anchors, as many at a time as one pass serves."""
    waiting: list[tuple[int, int, np.ndarray]] = []

    def block() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        number, label, vectors = zip(*waiting, strict=True)
        return np.array(number), np.array(label), whole(pa.array(vectors, pa.list_(pa.float64())), width)

    for number, label, vector in anchors.select("id", "label", "vector").toLocalIterator():
        waiting.append((number, label, np.array(vector)))
        if len(waiting) == PASS_ANCHORS:
            yield block()
            waiting.clear()
    if waiting:
        yield block()


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95
) -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that score almost as high.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``. A score is the inner
    product with the anchor, in whole numbers: 256 times each component, rounded
    down. An anchor's positives are the ``positives`` best other rows of its
    label; the negatives of a positive are the ``negatives`` best rows of other
    labels that score between ``least_percent`` and ``most_percent`` of it.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. The search is exact while scores
    stay below 2^53.

    Of equal scores the smaller id comes first. Rows with a null id, label or
    vector, or a null, infinite or undefined component, take no part. Of rows
    that repeat an id one is used, the one with the smallest label and vector.
    Shorter vectors count as filled up with zeros. Without anchors, or without
    rows of two labels, the result is empty. Other columns are ignored.
    """
    spark = vectors.sparkSession
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    row = F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector"), is_anchor.alias("anchor"))
    known = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
    rows = saved(known.groupBy(F.col("vec_id").cast("long").alias("id")).agg(F.min(row).alias("row")).select("id", "row.*"), "vectors")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.floor(256 * x) * F.floor(256 * x))
    width, square = rows.agg(F.max(F.size("vector")), F.max(length)).first()
    empty = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    if width is None:
        return empty
    longest = float(np.sqrt(square))
    table, tree = indexed(rows.drop("anchor"), width, longest)
    parts = []
    for number, label, vector in anchor_passes(rows.where("anchor"), width):
        everything = np.full((2, len(number), 1), 2.0**53) * [[[-1]], [[1]]]
        near = search(table, tree, longest, Anchors(number, label, vector, *everything), True, positives).toPandas()
        place = near["window"].to_numpy(), near["rank"].to_numpy() - 1
        ids, score = np.zeros((2, len(number), positives), np.int64)
        lowest, highest = np.ones((len(number), positives)), np.zeros((len(number), positives))  # a window without a positive holds nothing
        ids[place], score[place] = near["id"], near["score"]
        lowest[place], highest[place] = -(-least_percent * near["score"] // 100), most_percent * near["score"] // 100
        found = search(table, tree, longest, Anchors(number, label, vector, lowest, highest), False, negatives)
        pairs = pa.table({"window": np.arange(ids.size), "anchor_id": np.repeat(number, positives), "positive_id": ids.ravel(), "positive_score": score.ravel()})
        joined = found.join(F.broadcast(spark.createDataFrame(pairs)), "window")
        parts.append(saved(joined.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "negatives"))
    out = empty
    for part in parts:
        out = out.unionByName(part)
    return out
