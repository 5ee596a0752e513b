"""Models: logistic regression against a NumPy Newton solution, trees on
separable data, the feature layout, save and load, and the grid search."""

import os

import numpy as np
import pytest

from slowship import settings


def _newton_logistic(x, y, w, c, iters=100):
    """Minimise sum w logloss + (|b|^2 + c^2) / (2C), intercept unpenalised."""
    n, k = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    beta = np.zeros(k + 1)
    pen = np.ones(k + 1) / c
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xa @ beta))
        grad = xa.T @ (w * (p - y)) + pen * beta
        hess = (xa * (w * p * (1 - p))[:, None]).T @ xa + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    return beta


def _frame(spark):
    rows = [(1.0, "a", 0), (2.0, "b", 1), (None, None, 0), (10.0, "b", 1), (3.0, "a", 0), (4.0, "b", 1)]
    return spark.createDataFrame(rows, "x double, s string, is_long_delivery int")


def test_scoring_without_a_champion_is_an_error(spark, sf0001, tmp_path):
    from slowship.plans import modeling
    with pytest.raises(RuntimeError):
        modeling.score_with_champion(spark, str(tmp_path), modeling.read_table(spark, sf0001, "scoring_requests"))


def _made_up_moments(spark):
    rng = np.random.default_rng(31)
    rows = [(i // 400, None if i % 9 == 0 else float(x), float(rng.integers(5)), "abc"[rng.integers(3)], int(x + rng.normal() > 0.4))
            for i, x in enumerate(rng.normal(size=1200).round(2))]
    return rows, spark.createDataFrame(rows, "position long, x double, z double, s string, is_long_delivery int").repartition(3)


def test_training_rows_come_from_one_cleaning(spark, sf0001, monkeypatch):
    from pyspark.sql import DataFrameWriter
    from slowship.plans import modeling
    written, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **k: written.append(os.path.basename(path)) or write(self, path, *a, **k))
    assert modeling.training_rows(spark, sf0001).count() > 0
    assert written == ["raw", "rows"]
