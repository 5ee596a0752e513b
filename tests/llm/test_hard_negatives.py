"""Hard negatives equal those of a search over all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from slowship.llm.hard_negatives import mine_hard_negatives
from slowship.llm.hyperplane_tree import Tree

SCHEMA = "vec_id long, embedding array<float>, label int"


def by_hand(rows, every, positives=5, negatives=5):
    """All scores of every anchor, sorted and cut."""
    sound = [(i, np.floor(np.array(v, np.float32).astype(float) * 256), x) for i, v, x in rows
             if i is not None and x is not None and v is not None and None not in v and np.isfinite(v).all()]
    found = []
    for at, (anchor, vector, label) in enumerate(sound):
        if anchor % every:
            continue
        scored = sorted((-int(vector @ v), i, x == label) for j, (i, v, x) in enumerate(sound) if j != at)
        for score, positive, _ in [s for s in scored if s[2]][:positives]:
            near = [s for s in scored if not s[2] and -80 * score <= -100 * s[0] <= -100 * score][:negatives]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(near, 1)]
    return sorted(found)


def mined(spark, rows, every, **settings):
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("anchor_id", F.lit("x"))
    return sorted(map(tuple, mine_hard_negatives(frame, F.col("vec_id") % every == 0, **settings).collect()))


@pytest.mark.parametrize("width, spread", [(2, 0.02), (16, 0.3)])
def test_equals_search_over_all_rows(spark, width, spread):
    random = np.random.default_rng(width)
    centres = random.normal(size=(12, width))
    values = centres[random.integers(0, 12, 900)] + spread * random.normal(size=(900, width))
    rows = [(i, v.tolist(), int(x)) for i, (v, x) in enumerate(zip(values.astype(np.float32), random.integers(0, 3, 900)))]
    assert mined(spark, rows, 10, leaf_rows=40, splits=4) == by_hand(rows, 10)


def test_odd_rows(spark):
    rows = [(i, [1.0, 0.5], i % 2) for i in range(0, 40)]  # ties throughout
    rows += [(0, [1.0, 0.5], 0)] * 3 + [(5, [0.9, 0.5], 1)] * 2  # repeated ids
    rows += [(50, None, 1), (60, [None, 1.0], 1), (70, [float("nan"), 1.0], 0), (80, [float("inf"), 1.0], 0), (None, [1.0, 1.0], 0),
             (90, [1.0, 1.0], None), (100, [-1.0, -1.0], 0), (110, [0.0, 0.0], 1)]
    assert mined(spark, rows, 10, leaf_rows=8, splits=3) == by_hand(rows, 10)
    assert mined(spark, [], 10) == []
    assert mined(spark, [(10, [], 1), (11, [1.0], 1)], 10) == []  # no row of another label


def test_far_subtrees_are_not_read():
    random = np.random.default_rng(0)
    vectors = np.floor(256 * np.repeat(np.eye(8), 100, 0) + random.normal(size=(800, 8)))
    tree = Tree(vectors[random.permutation(800)], 800, leaf_rows=100, splits=8)
    leaf = tree.leaves(vectors)
    for x in np.unique(leaf):
        tree.widen(x, tree.ranges(x, vectors[leaf == x]))
    opened = []

    def read(x):
        opened.append(x)
        yield np.flatnonzero(leaf == x), np.zeros((leaf == x).sum(), int), vectors[leaf == x]

    query = vectors[:1]
    scores, ids = tree.search(query, np.full((1, 1), -np.inf), np.full((1, 1), np.inf), 5, read, lambda labels: (labels == 0)[None])
    assert scores[0, 0].tolist() == sorted((vectors @ query[0]).tolist())[:-6:-1]
    assert len(opened) < len(np.unique(leaf)) / 2
