"""Hard negatives against scoring all rows. All vectors are made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.llm import negatives
from spendlens.llm.negatives import cover_tree, hard_negatives

COLUMNS = "vec_id long, embedding array<double>, label int, row string, anchor string"


def mined(rows, is_anchor, n_positives=5, n_negatives=10):
    usable = [(i, v, label) for i, v, label, *_ in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    result = []
    for a, (anchor_id, x, label) in enumerate(usable):
        if not is_anchor(anchor_id):
            continue
        scored = [(-sum(p * q for p, q in zip(x, y)), i, b, other) for b, (i, y, other) in enumerate(usable) if b != a]
        scored.sort(key=lambda s: s[:3])
        for score, positive, _, _ in [s for s in scored if s[3] == label][:n_positives]:
            fitting = [s for s in scored if s[3] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:n_negatives]
            result += [(anchor_id, positive, rank, s[1], -score, -s[0]) for rank, s in enumerate(fitting, 1)]
    return sorted(result)


def vectors(seed, n, width):
    rnd = np.random.default_rng(seed)
    middles = rnd.normal(size=(6, width)) * 60
    points = np.floor(middles[rnd.integers(6, size=n)] + rnd.normal(size=(n, width)) * 20)
    return [(i, [float(x) for x in point], int(rnd.integers(4)), "x", None) for i, point in enumerate(points)]


@pytest.mark.parametrize("width", [2, 12])
def test_negatives_match_scoring_all_rows(spark, monkeypatch, width):
    monkeypatch.setattr(negatives, "PACK_ANCHORS", 7)
    rows = vectors(width, 900, width)
    rows += [(1_000 + i, rows[5][1], i % 3, None, "y") for i in range(40)]  # equal vectors, so equal scores
    rows += [(2_000, None, 1, "", ""), (2_010, rows[0][1], None, "", ""), (None, rows[0][1], 1, "", "")]
    rows += [(2_020, [math.nan] * width, 1, "", ""), (2_030, [math.inf] + [0.0] * (width - 1), 2, "", "")]
    rows += [(2_040, [None] * width, 1, "", ""), (2_050, [0.0] * width, 1, "", ""), (2_060, [], 1, "", ""), (2_070, [9.0], 1, "", "")]
    random.Random(1).shuffle(rows)
    items = spark.createDataFrame(rows, COLUMNS).repartition(3)
    found = hard_negatives(items, F.col("vec_id") % 10 == 0)
    expected = mined(rows, lambda i: i % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 1_000


def test_tables_without_anchors_or_rows(spark):
    items = spark.createDataFrame(vectors(1, 30, 3), COLUMNS)
    assert hard_negatives(items, F.lit(False)).collect() == []
    assert hard_negatives(items.limit(0), F.lit(True)).collect() == []


def test_radii_cover_all_rows_below_a_node():
    points = np.array([row[1] for row in vectors(3, 2_000, 5)])
    order, nodes = cover_tree(points)
    assert sorted(order) == list(range(2_000))
    long = negatives._augmented(points)
    for center, radius, first, last in zip(nodes["center"], nodes["radius"], nodes["item_from"], nodes["item_to"]):
        assert np.linalg.norm(long[order[first:last]] - long[center], axis=1).max() <= radius + 1e-9
    leaves = nodes["child_from"] == nodes["child_to"]
    assert (nodes["item_to"] - nodes["item_from"])[leaves].sum() == 2_000 and leaves.sum() > 20


def test_a_search_leaves_far_nodes_closed():
    points = np.array([row[1] for row in vectors(4, 4_000, 3)])
    order, nodes = cover_tree(points)
    place = np.empty(len(order), int)
    place[order] = np.arange(len(order))
    nodes["center"] = place[nodes["center"]]
    block = negatives.Block({"row": order, "vector": points[order].ravel(), **nodes})
    seen = []
    bounds = block._bounds
    block._bounds = lambda query, size, opened: seen.append(len(opened)) or bounds(query, size, opened)
    rows, scores = block.search(points[0], np.ones(4_000, bool), np.array([[-np.inf, np.inf]]), 10)[0]
    assert sorted(scores)[-10:] == sorted(points @ points[0])[-10:]
    assert sum(seen) < 0.7 * len(nodes["center"])
