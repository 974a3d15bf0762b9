import numpy as np
import pytest
from pyspark.sql import functions as F

from auditlens.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, embedding array<float>, id string, leaf int"


def plain(rows, every, positives=5, negatives=3):
    """The same search, comparing every anchor with every row."""
    rows = {i: (label, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for i, label, v in rows}
    out = []
    for a, (label, vector) in rows.items():
        if a % every:
            continue
        scored = sorted((-int(vector @ v), i, l) for i, (l, v) in rows.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [(n, s) for s, n, l in scored if l != label and 50 * -p <= 100 * -s <= 95 * -p][:negatives]
            out += [(a, positive, k, n, -p, -s) for k, (n, s) in enumerate(fit, 1)]
    return sorted(out)


def made_up(count, width=6, seed=3):
    """Made-up vectors in loose clusters, with exact copies and opposite ones among them."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(12, width))
    vectors = centres[draw.integers(12, size=count)] + 0.2 * draw.normal(size=(count, width))
    vectors[::9], vectors[1::11] = vectors[0], -vectors[0]
    return [(i, int(draw.integers(4)), v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]


def mined(spark, rows, every=10, **settings):
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, mining.hard_negatives(frame, F.col("vec_id") % every == 0, **settings).collect()))


def test_equals_a_comparison_of_all_pairs(spark, monkeypatch):
    for name, value in {"LEAF_ROWS": 30, "PASS_ANCHORS": 25, "ANCHOR_TILE": 10, "ROW_TILE": 16}.items():
        monkeypatch.setattr(mining, name, value)
    rows = made_up(400)
    assert mined(spark, rows) == plain(rows, 10)


def test_odd_rows_take_no_part_and_repeats_count_once(spark):
    rows = made_up(60)
    odd = [(None, 1, [1.0] * 6), (70, None, [1.0] * 6), (80, 1, None), (90, 1, [None] * 6), (100, 2, [float("nan")] * 6), (110, 2, [float("inf")] * 6)]
    assert mined(spark, rows + odd + rows[:20]) == plain(rows, 10)
    assert mined(spark, []) == [] and mined(spark, odd) == [] and mined(spark, rows, every=1000) == plain(rows, 1000)


@pytest.mark.parametrize("window", [(0.0, 0.5), (0.4, 0.9), (1.5, 3.0)])
def test_leaves_that_are_left_out_hold_nothing_in_the_ring(window):
    vectors = np.array([v for _, _, v in made_up(800)])
    longest = float(np.sqrt((vectors**2).sum(1).max()))
    level = mining.levelled(vectors, longest)
    tree = mining.Tree(level * 100, 40)
    leaves = tree.place(level * 100)
    queries = np.column_stack([vectors[:50], np.zeros(50)]) * 100
    gaps = [mining.distances(queries, node.points) for node in tree.nodes]
    base = mining.distances(queries, level * 100).min(1)
    inner, outer = base + 100 * window[0], base + 100 * window[1]
    far = mining.distances(queries, level * 100)
    left_out = 0
    for leaf in range(len(tree.ways)):
        alive = tree.meets(leaf, gaps, inner - 1e-3, outer + 1e-3)
        hit = ((far >= inner[:, None]) & (far <= outer[:, None]) & (leaves == leaf)).any(1)
        assert not (hit & ~alive).any()
        left_out += (~alive).sum()
    assert left_out > 0
