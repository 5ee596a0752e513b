"""Declared schemas of the marketplace tables and a strict reader.

Each table is read with its declared schema, never an inferred one, so a
file whose types drift fails loudly instead of silently changing a result.
A missing table is an error.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

_METRICS = T.StructType([
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
])


def _schema(ddl: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in ddl])


S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()

FEED_SCHEMA = _schema([
    ("order_id", S), ("customer_id", S), ("order_status", S),
    ("order_purchase_timestamp", S), ("customer_state", S), ("seller_state", S),
    ("product_category_name_english", S), ("items_count", L), ("price_sum", D),
    ("freight_value_sum", D), ("payments_count", L), ("payment_value_sum", D),
    ("payment_type_main", S), ("payment_installments_max", I),
    ("same_state_flag", I), ("purchase_month", I), ("purchase_dayofweek", I),
    ("purchase_hour", I), ("is_weekend", I), ("delivery_time_days", D),
    ("is_long_delivery", I),
])

SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema([
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ]),
    "order_lines": _schema([
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", D), ("freight_value", D),
    ]),
    "payments": _schema([
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D),
    ]),
    "customers": _schema([
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S),
    ]),
    "sellers": _schema([
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S),
        ("seller_state", S),
    ]),
    "products": _schema([
        ("product_id", S), ("product_category_name", S), ("product_name_length", I),
        ("product_description_length", I), ("product_photos_qty", I),
        ("product_weight_g", I), ("product_length_cm", I), ("product_height_cm", I),
        ("product_width_cm", I),
    ]),
    "category_names": _schema([
        ("product_category_name", S), ("product_category_name_english", S),
    ]),
    "delivery_records": FEED_SCHEMA,
    "record_arrivals": _schema([
        ("arrival_id", L), ("arrived_at", TS), ("order_id", S), ("order_purchase_timestamp", S), ("is_long_delivery", I),
    ]),
    "scoring_requests": _schema([f for f in [(x.name, x.dataType) for x in FEED_SCHEMA]
                                 if f[0] not in ("delivery_time_days", "is_long_delivery")]),
    "model_versions": _schema([
        ("registry", S), ("version", S), ("batch_id", S), ("model_type", S),
        ("model_params", S), ("validation_metrics", _METRICS),
        ("training_metrics", _METRICS), ("rows", L), ("feature_count", I),
        ("created_at", TS),
    ]),
}

SOURCE_TABLES = ["shop_orders", "order_lines", "payments", "customers", "sellers",
                 "products", "category_names"]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet file or folder per table)."""
    return os.path.join(root, f"{name}.parquet")


def absent_columns(spark: SparkSession, path: str, schema: T.StructType) -> tuple[str, ...]:
    """Columns of ``schema`` that the files at ``path`` don't hold; reading with the schema makes them null."""
    held = set(spark.read.parquet(path).columns)
    return tuple(c for c in schema.names if c not in held)


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema.

    Raises ``FileNotFoundError`` when the table is absent, for local paths and
    for any Hadoop file system alike.
    """
    path = table_path(root, name)
    try:
        return spark.read.schema(schema or SCHEMAS[name]).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            raise FileNotFoundError(f"table {name!r} not found at {path}") from err
        raise
