"""Decision trees of several depth limits from one fit.

A tree grows level by level, and a split doesn't depend on the depth limit, so a
deep tree holds every shallower one with the same other settings.  A node that was
cut off predicts the class with the greatest weight among its training rows.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAF = "leaf"


@dataclass(frozen=True)
class CutTree:
    """``model`` cut at some depth; ``classes`` holds the class for each of its leaves, in the model's order."""
    model: DecisionTreeClassificationModel
    classes: tuple[float, ...]
    prediction: str = "prediction"

    def transform(self, rows: DataFrame) -> DataFrame:
        classes = F.expr(f"array({', '.join(f'{c!r}D' for c in self.classes)})")
        return self.model.transform(rows).withColumn(self.prediction, F.get(classes, F.col(LEAF).cast("int")))


def leaf_paths(description: str) -> list[list[int]]:
    """For each leaf, the numbers of the nodes from the root to it, read from a model's ``toDebugString``."""
    lines = [re.match(r"( *)(If|Else|Predict)", line) for line in description.splitlines()[1:] if line.strip()]
    top, path, found = len(lines[0][1]), [0], []
    for number, line in enumerate(lines, 1):
        path = path[:len(line[1]) - top + 1]
        if line[2] == "Predict":
            found.append(path)
        else:  # each branch leads to a node of its own
            path = [*path, number]
    return found


def cut_tree(model: DecisionTreeClassificationModel, train: DataFrame, depths: Sequence[int], label: str = "label",
             weight: str = "weight") -> list[CutTree]:
    """The trees of the given ``depths`` that ``model``, fitted on ``train`` with at least the greatest, holds."""
    model = model.setLeafCol(LEAF)
    paths = leaf_paths(model.toDebugString)
    # One row for each leaf and class.
    weights = model.transform(train).groupBy(LEAF, label).agg(F.sum(weight).alias("weight")).collect()
    trees = []
    for depth in depths:
        node = [path[min(depth, len(path) - 1)] for path in paths]
        total = defaultdict(lambda: defaultdict(float))
        for row in weights:
            total[node[int(row[LEAF])]][row[label]] += row["weight"]
        best = {n: min(classes, key=lambda c: (-round(classes[c], 9), c)) for n, classes in total.items()}
        trees.append(CutTree(model, tuple(float(best[n]) for n in node)))
    return trees
