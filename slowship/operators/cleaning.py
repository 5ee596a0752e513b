"""Batch cleaning: drop repeated rows, drop sparse optional columns, fill gaps.

Cleaning decisions depend on statistics of each de-duplicated batch (null
shares, medians).  They are computed by one aggregate per batch and joined
back by ``batch_id``; since de-duplication, the statistics and the join all
cluster on the batch id, the rows are shuffled once, by batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slowship import settings


def dedup_batches(df: DataFrame, cols: Sequence[str], by: str = "batch_id",
                  position: str | None = "position") -> DataFrame:
    """Keep one copy of rows equal in every column of ``cols`` within a batch.

    The copy kept is the first in feed order (smallest ``position``), so a
    later distinct row of the same key still counts as the later arrival.
    The grouping key contains the batch id, so the shuffle clusters by batch
    and each task only compares rows of its own batches.
    """
    keys = [by, *cols]
    if position is None:
        return df.select(*keys).dropDuplicates()
    return df.groupBy(*keys).agg(F.min(position).alias(position))


def column_kinds(df: DataFrame, cols: Sequence[str]) -> tuple[list[str], list[str], list[str]]:
    """Split ``cols`` into (numeric, text, time) by their Spark types."""
    types = {f.name: f.dataType for f in df.schema.fields}
    num = [c for c in cols if isinstance(types[c], T.NumericType)]
    txt = [c for c in cols if isinstance(types[c], T.StringType)]
    tim = [c for c in cols if c not in num and c not in txt]
    return num, txt, tim


def batch_cleaning_stats(dedup: DataFrame, cols: Sequence[str], by: str = "batch_id",
                         required: Sequence[str] = settings.REQUIRED_COLUMNS,
                         drop_ratio: float = settings.DROP_COLUMNS_MISSING_RATIO,
                         absent: Sequence[str] = ()) -> DataFrame:
    """One row per batch of de-duplicated rows: ``rows_after``, and per
    column ``<c>__null_share``, ``<c>__dropped`` and, for numeric columns,
    ``<c>__median`` (exact; 0 when the batch has no value).  Columns that the
    input is ``absent`` of count as dropped, required or not.

    Batches hold a bounded number of rows, so the exact ``percentile`` of a
    batch is held in memory per batch.
    """
    num, _, _ = column_kinds(dedup, cols)
    aggs = [F.count("*").alias("rows_after")]
    for c in cols:
        aggs.append(F.avg(F.col(c).isNull().cast("double")).alias(f"{c}__null_share"))
    for c in num:
        aggs.append(F.percentile(F.col(c).cast("double"), 0.5).alias(f"{c}__med"))
    stats = dedup.groupBy(by).agg(*aggs)
    for c in cols:
        dropped = F.lit(True) if c in absent else (F.col(f"{c}__null_share") > drop_ratio) & F.lit(c not in required)
        stats = stats.withColumn(f"{c}__dropped", dropped)
    for c in num:
        stats = stats.withColumn(f"{c}__median", F.coalesce(F.col(f"{c}__med"), F.lit(0.0))).drop(f"{c}__med")
    return stats


def apply_cleaning(dedup: DataFrame, stats: DataFrame, cols: Sequence[str], by: str = "batch_id",
                   fill_text: str = settings.CATEGORICAL_FILL_VALUE,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Cleaned rows: a dropped column is null, text gaps take ``fill_text``,
    numeric gaps the batch median (numbers come out as DOUBLE), time
    columns are left as they are.  ``keep`` lists extra columns carried through."""
    num, txt, tim = column_kinds(dedup, cols)
    joined = dedup.join(stats, by, "inner")
    out = []
    for c in cols:
        dropped = F.col(f"{c}__dropped")
        if c in num:
            val = F.coalesce(F.col(c).cast("double"), F.col(f"{c}__median"))
            out.append(F.when(~dropped, val).cast("double").alias(c))
        elif c in txt:
            out.append(F.when(~dropped, F.coalesce(F.col(c), F.lit(fill_text))).alias(c))
        else:
            out.append(F.when(~dropped, F.col(c)).alias(c))
    return joined.select(*out, by, *keep)


def clean_batches(batches: DataFrame, cols: Sequence[str], by: str = "batch_id",
                  position: str | None = "position",
                  required: Sequence[str] = settings.REQUIRED_COLUMNS,
                  drop_ratio: float = settings.DROP_COLUMNS_MISSING_RATIO,
                  fill_text: str = settings.CATEGORICAL_FILL_VALUE,
                  absent: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Clean every batch; returns (cleaned rows, per-batch statistics).

    The input is first clustered by batch so de-duplication, statistics and
    the join back reuse one shuffle.
    """
    clustered = batches.repartition(by)
    dedup = dedup_batches(clustered, cols, by, position)
    stats = batch_cleaning_stats(dedup, cols, by, required, drop_ratio, absent)
    keep = [position] if position else []
    return apply_cleaning(dedup, stats, cols, by, fill_text, keep), stats


def sparse_column_decisions(stats: DataFrame, cols: Sequence[str], by: str = "batch_id") -> DataFrame:
    """One row per batch and column: null share after de-duplication and
    whether the column is dropped."""
    structs = [F.struct(F.lit(c).alias("column_name"),
                        F.col(f"{c}__null_share").alias("null_share"),
                        F.col(f"{c}__dropped").alias("dropped")) for c in cols]
    return stats.select(by, F.inline(F.array(*structs)))


def fill_values(stats: DataFrame, batches: DataFrame, cols: Sequence[str], by: str = "batch_id",
                fill_text: str = settings.CATEGORICAL_FILL_VALUE) -> DataFrame:
    """One row per batch and kept column: the value that replaces its nulls
    (text: ``fill_text``; numbers: the batch median; time: none)."""
    num, txt, _ = column_kinds(batches, cols)
    structs = []
    for c in cols:
        text_fill = F.lit(fill_text) if c in txt else F.lit(None).cast("string")
        num_fill = F.col(f"{c}__median") if c in num else F.lit(None).cast("double")
        structs.append(F.when(~F.col(f"{c}__dropped"), F.struct(
            F.lit(c).alias("column_name"), text_fill.alias("text_fill"),
            num_fill.alias("numeric_fill"))))
    return stats.select(by, F.inline(F.filter(F.array(*structs), lambda s: s.isNotNull())))


def dropped_list(cols: Sequence[str], pick=lambda c: True, kept: bool = False):
    """Array column: names of ``cols`` that are dropped (or kept) in the
    batch, in table order, restricted by ``pick``."""
    items = [F.when(F.col(f"{c}__dropped") != F.lit(kept), F.lit(c)) for c in cols if pick(c)]
    if not items:
        return F.array().cast("array<string>")
    return F.filter(F.array(*items), lambda x: x.isNotNull())
