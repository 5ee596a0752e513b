"""Accumulated training table and drift against earlier batches.

The accumulated table after batch ``b`` holds, per key, the last arrival up
to ``b``: the row of the latest batch holding the key and, within it, the
latest in feed order.  It is a view over appended batch partitions, computed
with a ``max_by`` aggregate, so a key that arrives very often is pre-combined
in every task instead of being sorted in one.

Drift compares each batch with the accumulated table *before* it, for every
batch at once.  Rather than rebuilding that table per batch, each arrival
contributes a delta -- its own values, minus the values of the key's previous
arrival that it replaces -- and exclusive running sums of the per-batch
deltas give count, sum and sum of squares of the table before each batch.
The running sums are two-level (blocks of batches, then batches within a
block), so no window runs over every batch in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_batches(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Union by column name; columns absent on one side become null."""
    return history.unionByName(batch, allowMissingColumns=True)


#: Share of a sum of squares that counts as a rounding error.
ROUNDING = 1e-12


def batch_number(batch_col: str = "batch_id") -> Column:
    """Numeric part of a ``batch_0001``-style id (orders batches numerically)."""
    return F.regexp_extract(F.col(batch_col), r"(\d+)$", 1).cast("long")


def upsert_latest(rows: DataFrame, key: str, cols: Sequence[str], batch_col: str = "batch_id",
                  position: str = "position") -> DataFrame:
    """Latest arrival per ``key``: greatest (batch number, position).

    ``cols`` are the value columns kept; the winner's ``batch_col`` is kept too.
    Re-running over the same batches gives the same table, and a replayed
    batch (same rows, same positions) changes nothing.
    """
    order = F.struct(batch_number(batch_col).alias("b"), F.col(position).alias("p"))
    payload = F.struct(*[F.col(c) for c in cols if c != key], F.col(batch_col))
    latest = rows.groupBy(key).agg(F.max_by(payload, order).alias("_w"))
    return latest.select(key, *[F.col(f"_w.{c}").alias(c) for c in cols if c != key],
                         F.col(f"_w.{batch_col}").alias(batch_col)).select(*cols, batch_col)


def arrival_spans(rows: DataFrame, key: str, cols: Sequence[str], batch_col: str = "batch_id",
                  position: str = "position") -> DataFrame:
    """The last arrival of each ``key`` in each batch, with its ``batch_no`` and the
    batch number ``replaced_in``, where the key arrives next (null for the latest)."""
    values = F.struct(*[F.col(c) for c in cols if c != key], batch_col)
    last = rows.withColumn("batch_no", batch_number(batch_col)).groupBy(key, "batch_no").agg(F.max_by(values, position).alias("_v"))
    following = F.lead("batch_no").over(Window.partitionBy(key).orderBy("batch_no"))
    return last.withColumn("replaced_in", following).select(key, "_v.*", "batch_no", "replaced_in").select(*cols, batch_col, "batch_no", "replaced_in")


def as_of(spans: DataFrame, batch: int) -> DataFrame:
    """The accumulated table after ``batch``: a filter on ``arrival_spans``, so many states come from one table."""
    return spans.where((F.col("batch_no") <= batch) & (F.col("replaced_in").isNull() | (F.col("replaced_in") > batch))).drop("batch_no", "replaced_in")


def exclusive_running_sums(df: DataFrame, order_col: str, cols: Sequence[str],
                           block: int = 4096) -> DataFrame:
    """Add ``<c>__before``: the sum of ``c`` over rows with a smaller
    ``order_col`` (one row per distinct ``order_col`` expected).

    Two-level: block totals get a running sum over blocks (one row per
    block), rows get a running sum within their block (one window partition
    per block).
    """
    blk = F.floor(F.col(order_col) / block)
    with_blk = df.withColumn("_blk", blk)
    totals = with_blk.groupBy("_blk").agg(*[F.sum(c).alias(f"_bt_{c}") for c in cols])
    over_blocks = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_blk", *[F.coalesce(F.sum(f"_bt_{c}").over(over_blocks), F.lit(0))
                                     .alias(f"_bo_{c}") for c in cols])
    within = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = with_blk.join(totals, "_blk", "left")
    for c in cols:
        out = out.withColumn(f"{c}__before",
                             F.col(f"_bo_{c}") + F.coalesce(F.sum(c).over(within), F.lit(0)))
    return out.drop("_blk", *[f"_bo_{c}" for c in cols])


def arrival_deltas(rows: DataFrame, key: str, value_cols: Sequence[str],
                   batch_col: str = "batch_id", position: str = "position",
                   shifts: dict | None = None) -> DataFrame:
    """Per batch: change in (non-null count, sum, sum of squares) of each
    value column of the accumulated table caused by that batch's arrivals,
    plus the change in row count.  Columns: ``batch_no`` and
    ``d_rows``, ``d_n_<c>``, ``d_s_<c>``, ``d_q_<c>``.
    """
    order = F.struct(F.col(position).alias("p"))
    # Values are shifted by the column minimum (one scalar each) so sums of
    # squares do not cancel catastrophically; a constant column gives 0.
    # Deltas meant to be summed with deltas of other runs need fixed shifts.
    if shifts is None:
        mins = rows.select(F.struct(*[F.min(F.col(c).cast("double")).alias(c)
                                      for c in value_cols])).scalar()
        shifts = {c: F.coalesce(mins[c], F.lit(0.0)) for c in value_cols}
    else:
        shifts = {c: F.lit(float(shifts.get(c, 0.0))) for c in value_cols}
    payload = F.struct(*[(F.col(c).cast("double") - shifts[c]).alias(c) for c in value_cols])
    # Latest row of each key within each batch.
    per_batch = (rows.withColumn("batch_no", batch_number(batch_col))
                 .groupBy(key, "batch_no").agg(F.max_by(payload, order).alias("_v")))
    # The arrival it replaces: the key's previous batch (a per-key window,
    # bounded by the number of batches a key appears in).
    prev = F.lag("_v").over(Window.partitionBy(key).orderBy("batch_no"))
    linked = per_batch.withColumn("_p", prev)
    deltas = [F.when(F.col("_p").isNull(), F.lit(1)).otherwise(F.lit(0)).alias("d_rows")]
    for c in value_cols:
        new, old = F.col(f"_v.{c}"), F.col(f"_p.{c}")
        deltas += [
            (new.isNotNull().cast("long") - F.coalesce(old.isNotNull().cast("long"), F.lit(0))).alias(f"d_n_{c}"),
            (F.coalesce(new, F.lit(0.0)) - F.coalesce(old, F.lit(0.0))).alias(f"d_s_{c}"),
            (F.coalesce(new * new, F.lit(0.0)) - F.coalesce(old * old, F.lit(0.0))).alias(f"d_q_{c}"),
        ]
    sums = [F.sum(f"d_{k}").alias(f"d_{k}") for k in
            ["rows", *[f"{t}_{c}" for c in value_cols for t in ("n", "s", "q")]]]
    out = linked.select("batch_no", *deltas).groupBy("batch_no").agg(*sums)
    return out.select("*", *[shifts[c].alias(f"shift_{c}") for c in value_cols])


def reference_stats(rows: DataFrame, key: str, value_cols: Sequence[str],
                    batch_col: str = "batch_id", position: str = "position") -> DataFrame:
    """Per batch number: count, mean and sample standard deviation of each
    value column over the accumulated table of all *earlier* batches.

    Columns: ``batch_no``, ``ref_rows``, and per column ``ref_n_<c>``,
    ``ref_mean_<c>``, ``ref_std_<c>``.
    """
    return stats_before(arrival_deltas(rows, key, value_cols, batch_col, position), value_cols)


def stats_before(d: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """``reference_stats`` from the deltas ``d`` of all batches."""
    cols = ["d_rows", *[f"d_{t}_{c}" for c in value_cols for t in ("n", "s", "q")]]
    run = exclusive_running_sums(d, "batch_no", cols)
    out = [F.col("batch_no"), F.col("d_rows__before").alias("ref_rows")]
    for c in value_cols:
        n = F.col(f"d_n_{c}__before")
        s = F.col(f"d_s_{c}__before")
        q = F.col(f"d_q_{c}__before")
        mean = F.when(n > 0, s / n + F.col(f"shift_{c}"))
        squares = q - s * s / n
        # What is left of equal values after the subtraction is rounding, not spread.
        var = F.when(n > 1, F.when(squares > ROUNDING * q, squares / (n - 1)).otherwise(F.lit(0.0)))
        out += [n.alias(f"ref_n_{c}"), mean.alias(f"ref_mean_{c}"), F.sqrt(var).alias(f"ref_std_{c}")]
    return run.select(*out)
