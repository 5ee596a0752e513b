"""Global order, fixed-size batches, time-series folds and top-k.

A gap-free position over a whole table is the one place where a naive plan
(``row_number()`` over an unpartitioned window) funnels every row through a
single task.  ``ordered_index`` instead range-partitions the rows on the full
sort key (Spark samples the key, so a hot time value is split further by the
tie-break columns), sorts within each partition and numbers rows there.  The
numbered rows are checkpointed to the shared checkpoint folder, which pins the
partition layout, and each partition's offset is the row count of all earlier
partitions -- a table with one row per partition, broadcast back.  The result
does not depend on file order or partitioning, and survives lost executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slowship.functions.scalar import format_id
from slowship.session import checkpoint_root


def _sort_keys(time_col: str, key_col: str, tie_cols: Sequence[str]) -> list[Column]:
    return ([F.col(time_col).asc_nulls_last(), F.col(key_col).asc_nulls_first()]
            + [F.col(c).asc_nulls_first() for c in tie_cols])


def ordered_index(df: DataFrame, time_col: str, key_col: str,
                  tie_cols: Sequence[str] = (), name: str = "position",
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based place of each row in the total order
    (time ascending, nulls last; key ascending, nulls first; then
    ``tie_cols`` ascending, nulls first).

    Rows equal in every sort column are interchangeable, so any numbering of
    them gives the same table.  Runs one job (the checkpoint) when called.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _sort_keys(time_col, key_col, tie_cols)
    numbered = (df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    # One row per partition: a proven size, so it is broadcast.
    counts = numbered.groupBy("_pid").agg(F.count("*").alias("_cnt"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + local).cast("long"))
            .drop("_pid", "_mid", "_off"))


def time_sort(df: DataFrame, time_col: str, key_col: str) -> DataFrame:
    """Rows in time order (nulls last), ties by key: for writing a sorted
    copy at a sink.  Plans as a range-partitioned sort; nothing upstream
    needs the order, so it belongs only right before a write."""
    return df.orderBy(F.col(time_col).asc_nulls_last(), F.col(key_col).asc_nulls_first())


def assign_batches(df: DataFrame, time_col: str, key_col: str, size: int,
                   tie_cols: Sequence[str] = (), position: str = "position",
                   batch_col: str = "batch_id", prefix: str = "batch_",
                   width: int = 4) -> DataFrame:
    """Count-based tumbling window: batch ``floor(position / size) + 1`` of
    the total order, named ``prefix`` plus the zero-padded number.  Every
    batch holds ``size`` rows except possibly the last."""
    indexed = ordered_index(df, time_col, key_col, tie_cols, name=position)
    return indexed.withColumn(
        batch_col, format_id(prefix, F.floor(F.col(position) / F.lit(size)) + 1, width))


def time_series_folds(df: DataFrame, position: str, n_splits: int = 4) -> DataFrame:
    """Expanding-window folds over rows numbered 0..n-1 by ``position``.

    With ``t = n div (k + 1)``, fold ``i`` tests positions
    ``[n - (k - i) t, n - (k - i - 1) t)`` and trains on all earlier ones.
    Adds ``fold`` and ``role`` ('train' or 'test'), one row per use.
    Raises ``ValueError`` when there are fewer than ``k + 1`` rows.
    """
    n = df.count()
    k = n_splits
    if n < k + 1:
        raise ValueError(f"time-series folds need at least {k + 1} rows, got {n}")
    t = n // (k + 1)
    p = F.col(position)
    uses = []
    for i in range(k):
        start = n - (k - i) * t
        end = n - (k - i - 1) * t
        uses.append(F.when(p < start, F.struct(F.lit(i).alias("fold"), F.lit("train").alias("role")))
                    .when(p < end, F.struct(F.lit(i).alias("fold"), F.lit("test").alias("role"))))
    return (df.withColumn("_use", F.explode(F.filter(F.array(*uses), lambda u: u.isNotNull())))
            .withColumn("fold", F.col("_use.fold")).withColumn("role", F.col("_use.role"))
            .drop("_use"))


def top_k(df: DataFrame, k: int, order: Sequence[Column], partition_by: Sequence[str] = (),
          rank_col: str | None = "rank") -> DataFrame:
    """First ``k`` rows by ``order``, per group of ``partition_by`` if given.

    Without groups this plans as ``TakeOrderedAndProject`` (a per-task top-k
    then one merge).  With groups the input is expected to be an aggregate
    with one row per segment, so each window partition is small.
    """
    if not partition_by:
        out = df.orderBy(*order).limit(k)
        if rank_col:
            # The limited result has at most k rows, so one window is cheap.
            out = out.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
        return out
    w = Window.partitionBy(*partition_by).orderBy(*order)
    ranked = df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    if rank_col:
        return ranked.withColumnRenamed("_r", rank_col)
    return ranked.drop("_r")
