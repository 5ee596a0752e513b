"""Exact quantiles: compared with NumPy's linear interpolation on varied inputs."""

import numpy as np
import pytest

from slowship.operators.explore import box_stats, value_counts

PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]


def test_box_quartiles_over_several_ranges(spark):
    rng = np.random.default_rng(5)
    groups = {0: rng.normal(size=5000), 1: rng.integers(0, 4, 3000), 2: np.array([1.0, 2.0]), 3: np.array([5.0])}
    df = spark.createDataFrame([(g, float(x)) for g, xs in groups.items() for x in xs], "g int, x double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = box_stats(value_counts(df, ["x"], "g"), "g")
        rows = {r.g: r for r in found.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for g, xs in groups.items():
        assert rows[g].n == len(xs)
        assert [rows[g].q1, rows[g].median, rows[g].q3] == pytest.approx(list(np.quantile(xs, [0.25, 0.5, 0.75])), rel=1e-12)
    # That aggregate would hold all distinct values of a class in one task.
    assert "percentile(" not in found._jdf.queryExecution().optimizedPlan().toString()
