"""Per-key rollups: modal values, order-line and payment summaries.

All rollups are single ``groupBy`` aggregates, so Spark runs them as a
map-side partial aggregate followed by one shuffle on the key; a key that
holds a large share of rows is pre-combined in every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mode_of(col: str) -> Column:
    """Most frequent non-null value in the group; the smallest on ties;
    null when the group has no value.  Used inside per-key aggregates whose
    groups are small (the lines or payments of one order)."""
    return F.mode(F.col(col), True)


def group_mode(df: DataFrame, by: Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """Modal non-null value of ``col`` per group (smallest on ties), for
    groups of any size: value counts are aggregated first, so no task ever
    holds a group's full value list.  Groups without values are absent."""
    name = name or col
    counted = (df.where(F.col(col).isNotNull())
               .groupBy(*by, col).agg(F.count("*").alias("_n")))
    best = F.min_by(F.col(col), F.struct((-F.col("_n")).alias("neg_n"), F.col(col).alias("v")))
    return counted.groupBy(*by).agg(best.alias(name))


def item_rollup(lines: DataFrame, key: str = "order_id") -> DataFrame:
    """One row per order: lines, price and freight sums (0 when all are
    null), modal category and modal seller state."""
    return lines.groupBy(key).agg(
        F.count("*").alias("items_count"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("price_sum"),
        F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("freight_value_sum"),
        mode_of("product_category_name_english").alias("product_category_name_english"),
        mode_of("seller_state").alias("seller_state"),
    )


def payment_rollup(payments: DataFrame, key: str = "order_id") -> DataFrame:
    """One row per order: payments, value sum (0 when all are null), modal
    payment type and largest instalment count."""
    return payments.groupBy(key).agg(
        F.count("*").alias("payments_count"),
        F.coalesce(F.sum("payment_value"), F.lit(0.0)).alias("payment_value_sum"),
        mode_of("payment_type").alias("payment_type_main"),
        F.max("payment_installments").alias("payment_installments_max"),
    )
