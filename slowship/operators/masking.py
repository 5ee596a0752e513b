"""Exact-size, seeded masking: blank out exactly ``floor(n * rate)`` values per column.

Rows are ranked per column by a seeded 64-bit hash of (seed, column, row
id), ties broken by the row id, and the ``k`` lowest are masked.  Picking
the ``k`` lowest of ``n`` without a global sort: rows are counted per hash
bucket (the top bits of the hash; a small table), a running sum over buckets
finds the one bucket that holds rank ``k``, rows of lower buckets are all
taken, and only the rows of that one bucket are ranked.  Hash buckets are
uniform, so no bucket is hot whatever the data looks like.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_BITS = 16


def _score(seed: int, column: str, row_id: str) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(column), F.col(row_id))


def _bucket(score: Column) -> Column:
    # Top bits of the signed hash, with the sign bit flipped so that bucket
    # order follows signed score order.
    return F.shiftrightunsigned(score, 64 - _BUCKET_BITS).bitwiseXOR(F.lit(1 << (_BUCKET_BITS - 1)))


def _cut(scored: DataFrame, bucket: str, k: int) -> tuple[Column, Column]:
    """(bucket holding rank k, rows in all lower buckets), as scalar subqueries."""
    counts = scored.groupBy(bucket).agg(F.count("*").alias("_c"))
    # At most 2^16 buckets: a global running sum over them is cheap.
    before = F.coalesce(F.sum("_c").over(
        Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bounds = counts.select(bucket, before.alias("_before"), "_c")
    cut = bounds.where((F.col("_before") < k) & (F.col("_before") + F.col("_c") >= k))
    return cut.select(bucket).scalar(), cut.select("_before").scalar()


def lowest_k_flags(df: DataFrame, scores: dict[str, Column], tie: str, k: int) -> DataFrame:
    """For each (flag name, score) add the boolean flag: the row is among the
    ``k`` lowest rows by (score, ``tie``).  ``tie`` must be unique per row."""
    scored = df
    for name, score in scores.items():
        scored = scored.withColumn(f"{name}__s", score).withColumn(f"{name}__b", _bucket(F.col(f"{name}__s")))
    cuts = {name: _cut(scored, f"{name}__b", k) for name in scores}
    in_any_cut = F.lit(False)
    for name, (cut_b, _) in cuts.items():
        in_any_cut = in_any_cut | (F.col(f"{name}__b") == cut_b)
    # Rows outside every boundary bucket are decided by bucket alone; only
    # the boundary buckets' rows are ranked, each bucket in one window partition.
    rest = scored.where(~in_any_cut)
    special = scored.where(in_any_cut)
    for name, (cut_b, cut_before) in cuts.items():
        b = F.col(f"{name}__b")
        rest = rest.withColumn(name, b < cut_b)
        rank = F.row_number().over(Window.partitionBy(b).orderBy(f"{name}__s", tie))
        special = special.withColumn(name, F.when(b == cut_b, rank + cut_before <= k)
                                     .otherwise(b < cut_b))
    helpers = [c for name in scores for c in (f"{name}__s", f"{name}__b")]
    return rest.unionByName(special).drop(*helpers)


def mask_values(df: DataFrame, cols: Sequence[str], rate: float, seed: int,
                row_id: str) -> DataFrame:
    """Null out exactly ``floor(n * rate)`` values of each column in ``cols``.

    Each column draws its own rows (they may hit values already null);
    ``row_id`` must be unique per row.  ``rate <= 0`` changes nothing.  The
    choice depends only on the seed and the data.
    """
    if rate <= 0:
        return df
    n = df.count()
    k = min(int(n * rate), n)
    if k == 0:
        return df
    flags = {f"_mask_{c}": _score(seed, c, row_id) for c in cols}
    out = lowest_k_flags(df, flags, row_id, k)
    for c in cols:
        out = out.withColumn(c, F.when(~F.col(f"_mask_{c}"), F.col(c)))
    return out.drop(*flags)
