"""Lookup joins: attach attributes of a dimension to each row of a fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(left: DataFrame, right: DataFrame, key: str, cols: Sequence[str],
                null_safe: bool = False, broadcast_right: bool = False) -> DataFrame:
    """Left outer join of ``left`` to ``cols`` of ``right`` on ``key``.

    ``right`` is pruned to the key and the wanted columns before the join.
    With ``null_safe`` a null key matches a null key.  ``broadcast_right``
    should only be set for a dimension of fixed, known size; otherwise the
    planner and AQE choose between broadcast and sort-merge from runtime
    sizes and split skewed keys.
    """
    r = right.select(F.col(key).alias("_rk"), *cols)
    if broadcast_right:
        r = F.broadcast(r)
    lk = left[key]
    cond = lk.eqNullSafe(r["_rk"]) if null_safe else lk == r["_rk"]
    return left.join(r, cond, "left").drop("_rk")
