"""Exploratory statistics: the tables behind the usual EDA figures.

Each statistic is a partial-plus-final aggregate over the data; per-column
results are computed in one pass by unpivoting the columns (``stack``) and
grouping by column name, so a task pre-aggregates before any shuffle.  The
side tables joined back in (per-column min, max, quartiles) hold one row per
column or per (column, class): proven small, so they are broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slowship.operators.ordering import top_k
from slowship.session import run_dir


def unpivot(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (),
            name: str = "column_name", value: str = "value") -> DataFrame:
    """Long form: one row per input row and column, values cast to double."""
    return df.select(*keep, F.inline(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols])))


def monthly_counts(df: DataFrame, time_col: str) -> DataFrame:
    """Rows per 'yyyy-MM' of ``time_col``; null times form their own group."""
    return (df.groupBy(F.date_format(F.col(time_col), "yyyy-MM").alias("month"))
            .agg(F.count("*").alias("orders")))


def rates_by(df: DataFrame, dims: Sequence[str], target: str, value_type: str) -> DataFrame:
    """Per dimension and non-null value: mean of the non-null targets
    (``slow_rate``) and group size including null targets (``rows``).

    One scan: grouping sets over the dimensions."""
    sets = [[d] for d in dims]
    g = df.groupingSets(sets, *dims).agg(
        F.avg(target).alias("slow_rate"), F.count("*").alias("rows"),
        F.grouping_id().alias("_gid"))
    n = len(dims)
    parts = []
    for i, d in enumerate(dims):
        # grouping_id has a 0 bit for the grouped column (first column = highest bit).
        gid = (2 ** n - 1) - 2 ** (n - 1 - i)
        parts.append(F.when((F.col("_gid") == gid) & F.col(d).isNotNull(), F.struct(
            F.lit(d).alias("dimension"), F.col(d).cast(value_type).alias("value"))))
    out = g.select(F.coalesce(*parts).alias("_k"), "slow_rate", "rows").where(F.col("_k").isNotNull())
    return out.select("_k.dimension", "_k.value", "slow_rate", F.col("rows").cast("long"))


def top_segments(df: DataFrame, dims: Sequence[str], target: str, min_rows: int, k: int) -> DataFrame:
    """Per dimension, the ``k`` groups of at least ``min_rows`` rows with the
    highest target mean; ties by value, null means last; ``rank`` 1..k."""
    rates = rates_by(df, dims, target, "string").where(F.col("rows") >= min_rows)
    ranked = top_k(rates, k, [F.col("slow_rate").desc_nulls_last(), F.col("value").asc()],
                   partition_by=["dimension"])
    return ranked.select("dimension", "value", "slow_rate", "rows", F.col("rank").cast("int"))


def value_counts(df: DataFrame, cols: Sequence[str], by: str) -> DataFrame:
    """Rows per (column_name, ``by``, value) over the non-null, non-NaN values of ``cols``.

    Histograms, densities and box statistics all follow exactly from this much
    smaller table, so it is written once to the shared folder and read back."""
    long = unpivot(df, cols, keep=[by]).where(F.col("value").isNotNull() & ~F.isnan("value"))
    path = run_dir(df.sparkSession, "value_counts")
    long.groupBy("column_name", by, "value").agg(F.count("*").alias("n")).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _col_stats(counted: DataFrame) -> DataFrame:
    """One row per column: n, lo, hi and the sample standard deviation sd."""
    ends = counted.groupBy("column_name").agg(F.sum("n").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"),
                                              (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"))
    off = F.col("value") - F.col("mean")
    squares = counted.select("column_name", "value", F.col("n").alias("k")).join(F.broadcast(ends), "column_name").groupBy("column_name").agg(
        F.sum(off * off * F.col("k")).alias("squares"))
    return ends.join(squares, "column_name").select(
        "column_name", "n", "lo", "hi", F.when((F.col("n") > 1) & (F.col("lo") < F.col("hi")), F.sqrt(F.col("squares") / F.nullif(F.col("n") - 1, F.lit(0))))
        .otherwise(0.0).alias("sd"))


def histograms(counted: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width histograms over each column's min..max, from ``value_counts``.

    Bin k of ``bins`` covers ``[lo + (k-1) w, lo + k w)``, the last bin also
    holding the maximum; a value on an inner edge goes to the upper bin.  A
    constant column uses ``[v - 0.5, v + 0.5]``.  Empty bins are kept.
    """
    ends = counted.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    lo = F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo"))
    hi = F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi"))
    edges = ends.select("column_name", lo.alias("b_lo"), ((hi - lo) / bins).alias("b_w"))
    # One row per column: a proven size, broadcast.
    joined = counted.join(F.broadcast(edges), "column_name")
    v, b_lo, b_w = F.col("value"), F.col("b_lo"), F.col("b_w")
    # Bin by comparing with the same edge expressions the output reports.
    bin_no = F.lit(1)
    for j in range(1, bins):
        bin_no = bin_no + F.when(v >= b_lo + F.lit(j) * b_w, 1).otherwise(0)
    counts = joined.groupBy("column_name", bin_no.alias("bin")).agg(F.sum("n").alias("count"))
    grid = edges.select("column_name", "b_lo", "b_w",
                        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select("column_name", F.col("bin").cast("int"),
                    (F.col("b_lo") + (F.col("bin") - 1) * F.col("b_w")).alias("lower"),
                    (F.col("b_lo") + F.col("bin") * F.col("b_w")).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def _kernel_partials(points: int):
    """Per partition and column: the sum over values of n exp(-z^2 / 2) at each grid point."""
    def run(batches):
        import numpy as np
        import pandas as pd
        sums = {}
        for pdf in batches:
            for (column, lo, hi, h), rows in pdf.groupby(["column_name", "lo", "hi", "h"]):
                x = lo + np.arange(points) * (hi - lo) / (points - 1)
                for part in np.array_split(rows[["value", "n"]].to_numpy(float), len(rows) // 4096 + 1):
                    terms = part[:, 1] @ np.exp(-((x - part[:, :1]) / h) ** 2 / 2)
                    sums[column] = sums.get(column, 0) + terms
        for column, terms in sums.items():
            yield pd.DataFrame({"column_name": column, "point": np.arange(1, points + 1), "k": terms})
    return run


def kernel_densities(counted: DataFrame, points: int = 200, bins: int = 30) -> DataFrame:
    """Gaussian kernel density of each column on ``points`` grid points from
    min to max, from ``value_counts``; bandwidth ``s n^(-1/5)`` (Scott's rule with the
    sample standard deviation).  ``scaled_count`` rescales the density to a
    ``bins``-bin histogram of the same data.  Columns with under two values
    or zero spread give no rows.

    Each task adds the terms of its distinct values up with NumPy, so the shuffle
    holds ``points`` sums per column and task.
    """
    stats = (_col_stats(counted).where((F.col("n") >= 2) & (F.col("sd") > 0))
             .withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))))
    joined = counted.join(F.broadcast(stats.select("column_name", "lo", "hi", "h")), "column_name")
    sums = (joined.select("column_name", "value", "n", "lo", "hi", "h")
            .mapInPandas(_kernel_partials(points), "column_name string, point int, k double")
            .groupBy("column_name", "point").agg(F.sum("k").alias("_k")))
    norm = math.sqrt(2 * math.pi)
    out = sums.join(F.broadcast(stats), "column_name")
    x_out = F.col("lo") + (F.col("point") - 1) * (F.col("hi") - F.col("lo")) / (points - 1)
    density = F.col("_k") / (F.col("n") * F.col("h") * F.lit(norm))
    return out.select("column_name", F.col("point").cast("int"), x_out.alias("x"),
                      density.alias("density"),
                      (density * F.col("n") * (F.col("hi") - F.col("lo")) / bins).alias("scaled_count"))


def _quartiles(counted: DataFrame, by: str) -> DataFrame:
    """``total`` and the array ``q`` of exact, interpolated quartiles per column and class of ``by``.

    Values are counted up within ranges, one task each, so no task holds all values of a class."""
    keys = ["column_name", by]
    path = run_dir(counted.sparkSession, "value_ranges")
    counted.repartitionByRange(*keys, "value").withColumn("range", F.spark_partition_id()).write.parquet(path)
    ranges = counted.sparkSession.read.parquet(path)
    whole = Window.partitionBy(*keys)
    # One row per range and (column, class) in it: a proven size, broadcast.
    sizes = ranges.groupBy(*keys, "range").agg(F.sum("n").alias("size")).select(
        *keys, "range", F.sum("size").over(whole).alias("total"),
        (F.sum("size").over(whole.orderBy("range")) - F.col("size")).alias("before"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(*keys, "range").orderBy("value"))
    ranked = ranges.join(F.broadcast(sizes), [*keys, "range"]).select(*keys, "value", "total", upto.alias("upto"))
    places = [F.lit(p) * (F.col("total") - 1) for p in (0.25, 0.5, 0.75)]
    found = ranked.groupBy(*keys, "total").agg(*[
        F.min(F.when(F.col("upto") > side(place), F.col("value"))).alias(f"{name}{i}")
        for i, place in enumerate(places) for name, side in (("low", F.floor), ("high", F.ceil))])
    return found.select(*keys, "total", F.array(*[
        F.col(f"low{i}") + (place - F.floor(place)) * (F.col(f"high{i}") - F.col(f"low{i}")) for i, place in enumerate(places)]).alias("q"))


def box_stats(counted: DataFrame, by: str) -> DataFrame:
    """Box-plot statistics per column and class of ``by``, from ``value_counts``: exact
    quartiles, whiskers at the furthest values within 1.5 IQR, and the outlier count."""
    rows = counted.where(F.col(by).isNotNull())
    q = _quartiles(rows, by)
    iqr = F.col("q")[2] - F.col("q")[0]
    v = F.col("value")
    # One row per (column, class): a proven size, broadcast.
    fences = rows.join(F.broadcast(q), ["column_name", by]).groupBy("column_name", by).agg(
        F.first("total").alias("total"), F.first("q").alias("q"),
        F.min(F.when(v >= F.col("q")[0] - 1.5 * iqr, v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("q")[2] + 1.5 * iqr, v)).alias("whisker_high"))
    out = (v < F.col("whisker_low")) | (v > F.col("whisker_high"))
    return rows.join(F.broadcast(fences), ["column_name", by]).groupBy("column_name", by).agg(
        F.first("total").cast("long").alias("n"), F.first("q").alias("q"), F.first("whisker_low").alias("whisker_low"),
        F.first("whisker_high").alias("whisker_high"), F.sum(F.when(out, F.col("n")).otherwise(0)).cast("long").alias("outliers")).select(
        "column_name", by, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
        "whisker_low", "whisker_high", "outliers")


def _gram_partials(k: int):
    """Per partition: Z^T Z of Z = [x, m, x^2] (x: values with nulls as 0,
    m: not-null masks), emitted as (i, j, value) rows."""
    def run(batches):
        import numpy as np
        import pandas as pd
        acc = np.zeros((3 * k, 3 * k))
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan)
            m = ~np.isnan(x)
            x = np.where(m, x, 0.0)
            z = np.hstack([x, m.astype("float64"), x * x])
            acc += z.T @ z
        i, j = np.indices(acc.shape)
        yield pd.DataFrame({"i": i.ravel().astype("int32"), "j": j.ravel().astype("int32"),
                            "v": acc.ravel()})
    return run


def correlations(df: DataFrame, cols: Sequence[str], zero_var: float = 1e-12) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` over rows where
    both are non-null; null under two such rows or when either column is
    constant on them.

    All pairwise-complete sums are blocks of one Gram matrix: with ``x`` the
    values (nulls as 0) and ``m`` the not-null masks, ``m^T m`` counts rows
    with both values, ``x^T m`` and ``(x^2)^T m`` sum one column over rows
    where the other is present, and ``x^T x`` sums products.  Each task
    computes its partial Gram matrix with NumPy (``mapInPandas``) and Spark
    sums the ``(3k)^2`` cells by cell, so the shuffle is a few thousand
    numbers per task.  Values are first shifted by their column minimum
    (a scalar subquery per column) so sums of squares do not cancel.
    """
    cols = list(cols)
    k = len(cols)
    mins = df.select(F.struct(*[F.min(F.col(c).cast("double")).alias(c) for c in cols])).scalar()
    shifted = df.select(*[(F.col(c).cast("double") - F.coalesce(mins[c], F.lit(0.0))).alias(c)
                          for c in cols])
    cells = (shifted.mapInPandas(_gram_partials(k), "i int, j int, v double")
             .groupBy("i", "j").agg(F.sum("v").alias("v")))
    g = cells.agg(F.map_from_entries(F.collect_list(F.struct(
        (F.col("i") * (3 * k) + F.col("j")).alias("key"), F.col("v")))).alias("g"))

    def idx(i: int, j: int) -> int:
        return i * 3 * k + j

    # One row per ordered pair, holding the Gram cells it needs.
    pairs = g.select("g", F.inline(F.array(*[F.struct(
        F.lit(ca).alias("column_a"), F.lit(cb).alias("column_b"),
        F.lit(idx(k + a, k + b)).alias("i_n"), F.lit(idx(a, k + b)).alias("i_sx"),
        F.lit(idx(b, k + a)).alias("i_sy"), F.lit(idx(2 * k + a, k + b)).alias("i_sxx"),
        F.lit(idx(2 * k + b, k + a)).alias("i_syy"), F.lit(idx(a, b)).alias("i_sxy"))
        for a, ca in enumerate(cols) for b, cb in enumerate(cols)])))
    vals = pairs.select("column_a", "column_b", *[
        F.col("g")[F.col(f"i_{c}")].alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")])
    n, sx, sy = F.col("n"), F.col("sx"), F.col("sy")
    moments = vals.select(
        "column_a", "column_b", "n", "sxx", "syy",
        (F.col("sxx") - sx * sx / n).alias("vx"), (F.col("syy") - sy * sy / n).alias("vy"),
        (F.col("sxy") - sx * sy / n).alias("cov"))
    vx, vy = F.col("vx"), F.col("vy")
    ok = (n >= 2) & (vx > F.lit(zero_var) * F.col("sxx")) & (vy > F.lit(zero_var) * F.col("syy"))
    corr = F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("cov") / F.sqrt(vx * vy))))
    return moments.select("column_a", "column_b", corr.alias("correlation"))


def top_missing(df: DataFrame, cols: Sequence[str], k: int) -> DataFrame:
    """The ``k`` columns with the highest null share (above 0), ties by name."""
    wide = df.groupBy().agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in cols])
    long = wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing_ratio")) for c in cols])))
    ranked = top_k(long.where(F.col("missing_ratio") > 0), k,
                   [F.col("missing_ratio").desc(), F.col("column_name").asc()])
    return ranked.select("column_name", "missing_ratio", F.col("rank").cast("int"))


def overview(df: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> DataFrame:
    """One row: rows, column counts by kind, and duplicate share of full rows."""
    stats = df.groupBy().agg(
        F.count("*").alias("rows"),
        F.count_distinct(F.struct(*[F.col(c) for c in df.columns])).alias("distinct_rows"))
    return stats.select(
        F.col("rows").cast("long"), F.lit(len(df.columns)).alias("columns"),
        F.lit(len(numeric)).alias("numeric_columns"), F.lit(len(text)).alias("categorical_columns"),
        F.coalesce(F.try_divide(F.col("rows") - F.col("distinct_rows"), F.col("rows")),
                   F.lit(0.0)).alias("duplicate_ratio"))


def label_shares(df: DataFrame, target: str) -> DataFrame:
    """Rows and share per target value (null is a value), whole table."""
    counts = df.groupBy(target).agg(F.count("*").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(target, F.col("rows").cast("long"), (F.col("rows") / total).alias("share"))
