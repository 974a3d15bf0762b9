"""The main text of web pages, chosen by boosted trees over the nodes of each page.

Every node gets a score for holding main text. Scores that are right one by
one can still contradict each other, such as a paragraph kept in a dropped
sidebar. So the choice is made for the page as a whole: of all choices in which
a kept node's ancestors are kept too, the most probable one is taken.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm import text
from auditlens.llm.page_layouts import MARK, Layout
from auditlens.llm.page_tree import Pages
from auditlens.session import fresh_folder

#: Made-up pages to learn from: half tell what names are evidence of, half train the trees.
TRAINING_PAGES = 1200
READ_BYTES = 2 << 20


class Trees(NamedTuple):
    """Boosted trees as arrays, one row per tree; a leaf has no feature and leads to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Log odds of each row."""
        total, rows = np.zeros(len(features)), np.arange(len(features))
        for feature, threshold, left, right, value in zip(*self[:5], strict=True):
            at = np.zeros(len(features), np.int64)
            for _ in range(self.depth):
                at = np.where(features[rows, feature[at]] <= threshold[at], left[at], right[at])
            total += value[at]
        return 2 * total


class Model(NamedTuple):
    evidence: dict[str, float]
    trees: Trees


def marked(pages: Pages) -> np.ndarray:
    """Which nodes hold main text. The marks are taken out of the texts."""
    main = np.array([MARK in t for t in pages.text])
    pages.text = [t.replace(MARK, "") for t in pages.text]
    total = np.concatenate([[0], np.cumsum(main)])
    return total[pages.end] > total[:-1]


def learnt_evidence(seeds: Iterable[int]) -> dict[str, float]:
    """For each element name and word of a naming attribute, the log odds that such elements hold main text."""
    pages = Pages({})
    for seed in seeds:
        pages.add(Layout(seed).html(), naming=True)
    kept, all_ = Counter(), Counter()
    for words, main in zip(pages.named, marked(pages), strict=True):
        all_.update(words)
        kept.update(words if main else ())
    return {word: math.log((kept[word] + 1) / (n - kept[word] + 1)) for word, n in all_.items()}


def as_arrays(spark: SparkSession, model: GBTClassificationModel) -> Trees:
    """The fitted trees, read from the form that Spark saves them in."""
    folder = fresh_folder(spark, "page-model")
    model.save(folder)
    nodes = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*").toPandas()
    shape = len(model.treeWeights), int(nodes["id"].max()) + 1
    feature, left, right = np.zeros((3, *shape), np.int64)
    threshold, value = np.zeros((2, *shape))
    for node in nodes.itertuples():
        at, inner = (node.treeID, node.id), node.leftChild >= 0
        value[at] = node.prediction * model.treeWeights[node.treeID]
        left[at], right[at] = (node.leftChild, node.rightChild) if inner else (node.id, node.id)
        if inner:
            feature[at], threshold[at] = node.split["featureIndex"], node.split["leftCategoriesOrThreshold"][0]
    return Trees(feature, threshold, left, right, value, model.getMaxDepth())


def fit(spark: SparkSession, pages: int = TRAINING_PAGES) -> Model:
    """A model trained on made-up pages; the same in every run."""
    evidence = learnt_evidence(range(pages // 2))
    examples = Pages(evidence)
    for seed in range(pages // 2, pages):
        examples.add(Layout(seed).html())
    main = marked(examples)
    features = examples.features()
    table = pa.table({"x": pa.FixedSizeListArray.from_arrays(features.ravel(), features.shape[1]).cast(pa.list_(pa.float64())), "label": main.astype(float)})
    rows = spark.createDataFrame(table).select(array_to_vector("x").alias("features"), "label")
    return Model(evidence, as_arrays(spark, GBTClassifier(maxIter=8, maxDepth=5, stepSize=0.5, seed=1).fit(rows)))


def chosen(pages: Pages, scores: np.ndarray) -> np.ndarray:
    """The most probable choice of nodes in which no kept node has a dropped ancestor.

    From the deepest nodes up, each adds to its parent what keeping it and the
    best choice below it gains, if that is a gain at all.
    """
    parent, depth, gain = np.array(pages.parent), np.array(pages.depth), scores.copy()
    order = np.argsort(depth, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
    for level in levels[:0:-1]:
        np.add.at(gain, parent[level], np.maximum(gain[level], 0))
    keep = gain > 0
    for level in levels[1:]:
        keep[level] &= keep[parent[level]]
    return keep


def extracted(html: Iterable[str], model: Model) -> list[str]:
    """The main text of each page."""
    pages = Pages(model.evidence)
    for page in html:
        pages.add(page)
    if not pages.first:
        return []
    keep = chosen(pages, model.trees.scores(pages.features()))
    ends = [*pages.first[1:], len(keep)]
    return [" ".join(pages.text[i] for i in np.flatnonzero(keep[a:b]) + a if pages.text[i]) for a, b in zip(pages.first, ends, strict=True)]


def main_texts(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """The article of each page (``page_id``, ``url``, ``html``), without menus, notices, adverts, forms, comments and the like.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``, one row per row. White
    space inside a block becomes one space, and blocks are joined by one.
    Without ``model``, one is trained first.

    A null or empty page, and one without main text, has an empty text. Pages are
    read whole, whatever their length, also when tags are missing or cut off.
    Repeated rows stay repeated. Other columns are ignored.
    """
    spark = pages.sparkSession
    shared = spark.sparkContext.broadcast(model or fit(spark))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in text.slices(batch.column("html"), READ_BYTES):
                found = extracted(part.to_pylist(), shared.value)
                ids = batch.slice(at, len(part))
                columns = [ids.column("page_id"), ids.column("url"), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])
                at += len(part)

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(read, "page_id long, url string, text string, n_chars long")
