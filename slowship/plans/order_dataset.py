"""Order dataset: seven marketplace tables flattened into one labelled row per
delivered order.

Plan shape (one composed DataFrame plan):

* products get their English category (a 61-row dictionary, broadcast);
* order lines get that category and their seller's state, then roll up to
  one row per order (partial aggregate, one shuffle on ``order_id``);
* payments roll up to one row per order the same way;
* orders get their customer's state (joined on ``customer_id``) and both
  rollups (joined on ``order_id``, so the rollups' partitioning is reused);
  rolling up before joining keeps lines and payments from multiplying;
* delivered orders with a non-negative duration are kept, labelled against
  the exact 0.75 quantile of their durations, and projected to 21 columns.

The quantile needs two passes over the durations, which follow from the orders
alone, so no join runs more than once.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowship import settings
from slowship.functions.scalar import calendar_features, duration_days, equality_flag
from slowship.operators.joins import lookup_join
from slowship.operators.ordering import top_k
from slowship.operators.quantiles import exact_quantiles
from slowship.operators.rollups import item_rollup, payment_rollup
from slowship.session import run_dir
from slowship.sources.tables import SOURCE_TABLES, read_table

ORDER_DATASET_COLUMNS = list(settings.FEED_COLUMNS)


def load_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read the seven source tables with declared schemas; any missing one is an error."""
    return {name: read_table(spark, root, name) for name in SOURCE_TABLES}


# ---------------------------------------------------------------- operators

def translate_categories(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Each product with its English category name (null when unmapped or null).

    The dictionary has one row per source name and does not grow with the
    data, so it is broadcast.
    """
    return lookup_join(products.select("product_id", "product_category_name"),
                       category_names, "product_category_name",
                       ["product_category_name_english"], broadcast_right=True)


def enrich_order_lines(lines: DataFrame, products: DataFrame, category_names: DataFrame,
                       sellers: DataFrame) -> DataFrame:
    """Each order line with its product's English category and seller's state."""
    cats = translate_categories(products, category_names)
    with_cat = lookup_join(lines.select("order_id", "order_item_id", "product_id", "seller_id",
                                        "price", "freight_value"),
                           cats, "product_id", ["product_category_name_english"])
    return lookup_join(with_cat, sellers, "seller_id", ["seller_state"])


def orders_with_customer_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order with its customer's state as stored (null if no customer matches)."""
    return lookup_join(orders.select("order_id", "customer_id", "order_status",
                                     "order_purchase_timestamp"),
                       customers, "customer_id", ["customer_state"])


def order_line_rollup(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per order id of the order lines: count, sums and modes."""
    lines = enrich_order_lines(tables["order_lines"], tables["products"],
                               tables["category_names"], tables["sellers"])
    return item_rollup(lines)


def order_payment_rollup(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per order id of the payments: count, value sum, mode, max."""
    return payment_rollup(tables["payments"])


def attach_rollups(orders: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``orders`` with the customer's state and both rollups joined by key.

    Orders without lines or payments keep nulls there; rollups of orders
    absent from ``orders`` drop out.  Filtering ``orders`` first keeps the
    joins to the rows that matter.
    """
    with_state = lookup_join(orders, tables["customers"], "customer_id", ["customer_state"])
    return (with_state.join(order_line_rollup(tables), "order_id", "left")
            .join(order_payment_rollup(tables), "order_id", "left"))


def orders_with_rollups(tables: dict[str, DataFrame]) -> DataFrame:
    """Each order with its customer state and both rollups."""
    orders = tables["shop_orders"].select("order_id", "customer_id", "order_status",
                                          "order_purchase_timestamp")
    return attach_rollups(orders, tables).select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "customer_state", "items_count", "price_sum", "freight_value_sum",
        "product_category_name_english", "seller_state", "payments_count",
        "payment_value_sum", "payment_type_main", "payment_installments_max")


def delivery_durations(orders: DataFrame) -> DataFrame:
    """Delivered orders with their delivery time in fractional days, keeping
    only non-negative durations (exactly 0 is kept)."""
    d = duration_days("order_purchase_timestamp", "order_delivered_customer_date")
    return (orders.withColumn("delivery_time_days", d)
            .where(F.col("order_delivered_customer_date").isNotNull()
                   & (F.col("delivery_time_days") >= 0)))


def quantile_threshold(df: DataFrame, col: str, q: float) -> DataFrame:
    """One row, column ``threshold``: the exact linearly interpolated quantile."""
    return exact_quantiles(df, col, [q], names=["threshold"]).select("threshold")


def label_above(df: DataFrame, col: str, threshold: DataFrame, label: str) -> DataFrame:
    """Add ``threshold`` (from a one-row table, evaluated once as a scalar
    subquery) and ``label`` = 1 when ``col`` is strictly above it, else 0."""
    thr = threshold.select("threshold").scalar()
    return (df.withColumn("threshold", thr)
            .withColumn(label, (F.col(col) > F.col("threshold")).cast("int")))


def label_slow_deliveries(durations: DataFrame, q: float = settings.LONG_DELIVERY_QUANTILE) -> DataFrame:
    """Each kept order labelled 1 when slower than the ``q`` quantile of all kept durations."""
    thr = quantile_threshold(durations, "delivery_time_days", q)
    return (label_above(durations, "delivery_time_days", thr, "is_long_delivery")
            .select("order_id", "delivery_time_days", "threshold", "is_long_delivery"))


def purchase_calendar_features(tables: dict[str, DataFrame]) -> DataFrame:
    """Calendar parts of the purchase time and the same-state flag, per order."""
    base = orders_with_customer_state(tables["shop_orders"], tables["customers"])
    states = order_line_rollup(tables).select("order_id", "seller_state")
    cal = calendar_features("order_purchase_timestamp")
    return (base.join(states, "order_id", "left")
            .select("order_id", *[c.alias(n) for n, c in cal.items()],
                    equality_flag("customer_state", "seller_state").alias("same_state_flag")))


def unlabelled_order_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Delivered orders with every feature and their duration, before labelling."""
    cal = calendar_features("order_purchase_timestamp")
    kept = delivery_durations(tables["shop_orders"].select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_delivered_customer_date"))
    return (attach_rollups(kept, tables)
            .withColumn("same_state_flag", equality_flag("customer_state", "seller_state"))
            .withColumn("purchase_month", cal["purchase_month"])
            .withColumn("purchase_dayofweek", cal["purchase_dayofweek"])
            .withColumn("purchase_hour", cal["purchase_hour"])
            .withColumn("is_weekend", cal["is_weekend"]))


def slow_threshold(tables: dict[str, DataFrame], q: float = settings.LONG_DELIVERY_QUANTILE) -> DataFrame:
    """The label's threshold (one row), from the orders alone."""
    return quantile_threshold(delivery_durations(tables["shop_orders"]), "delivery_time_days", q)


def label_order_rows(rows: DataFrame, threshold: DataFrame) -> DataFrame:
    """Unlabelled rows with their label, in the 21-column layout."""
    return label_above(rows, "delivery_time_days", threshold, "is_long_delivery").select(*ORDER_DATASET_COLUMNS)


def build_order_dataset(tables: dict[str, DataFrame],
                        q: float = settings.LONG_DELIVERY_QUANTILE) -> DataFrame:
    """The whole order dataset as one lazy plan (see the module notes)."""
    return label_order_rows(unlabelled_order_rows(tables), slow_threshold(tables, q))


def order_dataset_metadata(dataset: DataFrame, threshold: DataFrame) -> DataFrame:
    """One row: target column, label threshold, row count and column list."""
    rows = dataset.groupBy().agg(F.count("*").alias("rows")).scalar()
    return threshold.select(
        F.lit(settings.TARGET_COLUMN).alias("target_column"),
        F.col("threshold").alias("delivery_time_q75_days"),
        rows.cast("long").alias("rows"),
        F.array(*[F.lit(c) for c in dataset.columns]).alias("columns"))


def segment_rates(df: DataFrame, dim: str, target: str) -> DataFrame:
    """Per non-null value of ``dim``: mean of the non-null targets and group size."""
    return (df.where(F.col(dim).isNotNull()).groupBy(dim)
            .agg(F.avg(target).alias("slow_rate"), F.count("*").alias("orders")))


def slow_delivery_regions(dataset: DataFrame, min_rows: int = settings.MIN_SEGMENT_ROWS,
                          k: int = settings.TOP_SEGMENTS) -> DataFrame:
    """Customer states with at least ``min_rows`` orders, ranked by slow share."""
    rates = segment_rates(dataset, "customer_state", settings.TARGET_COLUMN)
    top = top_k(rates.where(F.col("orders") >= min_rows), k,
                [F.col("slow_rate").desc_nulls_last(), F.col("customer_state").asc()])
    return top.select("customer_state", "slow_rate", "orders", F.col("rank").cast("int"))


# ------------------------------------------------------------- job functions

def write_order_dataset(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str,
                        q: float = settings.LONG_DELIVERY_QUANTILE) -> tuple[DataFrame, DataFrame]:
    """Build the dataset and write it with its metadata record.

    Returns the written dataset and metadata, read back.
    """
    # The threshold is one number: evaluate it once for the labels and the record.
    value = slow_threshold(tables, q).first()
    thr = spark.createDataFrame([(value["threshold"] if value else None,)], "threshold double")
    dataset = label_order_rows(unlabelled_order_rows(tables), thr)
    data_path = os.path.join(out_dir, "order_dataset")
    dataset.write.mode("overwrite").parquet(data_path)
    written = spark.read.parquet(data_path)
    meta = order_dataset_metadata(written, thr)
    meta_path = os.path.join(out_dir, "order_dataset_metadata")
    meta.coalesce(1).write.mode("overwrite").json(meta_path)
    return written, spark.read.schema(meta.schema).json(meta_path)


def build_order_dataset_job(spark: SparkSession, root: str) -> DataFrame:
    """Build, write and return the order dataset from the tables under ``root``."""
    dataset, _ = write_order_dataset(spark, load_sources(spark, root), run_dir(spark, "order_dataset"))
    return dataset


def order_dataset_metadata_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the order dataset and return its metadata record."""
    _, meta = write_order_dataset(spark, load_sources(spark, root), run_dir(spark, "order_dataset"))
    return meta


def slow_delivery_regions_job(spark: SparkSession, root: str,
                              min_rows: int = settings.MIN_SEGMENT_ROWS) -> DataFrame:
    """Customer states ranked by slow-delivery share, from the source tables."""
    return slow_delivery_regions(build_order_dataset(load_sources(spark, root)), min_rows)


def translate_categories_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_sources(spark, root)
    return translate_categories(t["products"], t["category_names"])


def enrich_order_lines_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_sources(spark, root)
    return enrich_order_lines(t["order_lines"], t["products"], t["category_names"], t["sellers"])


def orders_with_customer_state_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_sources(spark, root)
    return orders_with_customer_state(t["shop_orders"], t["customers"])


def order_line_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return order_line_rollup(load_sources(spark, root))


def order_payment_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return order_payment_rollup(load_sources(spark, root))


def orders_with_rollups_job(spark: SparkSession, root: str) -> DataFrame:
    return orders_with_rollups(load_sources(spark, root))


def delivery_durations_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_durations(read_table(spark, root, "shop_orders")).select(
        "order_id", "order_purchase_timestamp", "order_delivered_customer_date",
        "delivery_time_days")


def label_slow_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    return label_slow_deliveries(delivery_durations(read_table(spark, root, "shop_orders")))


def purchase_calendar_features_job(spark: SparkSession, root: str) -> DataFrame:
    return purchase_calendar_features(load_sources(spark, root))


def seller_delivery_performance(tables: dict[str, DataFrame],
                                q: float = settings.LONG_DELIVERY_QUANTILE) -> DataFrame:
    """Per seller: delivered orders it shipped lines for, its lines in them,
    the share of those orders that were slow and their mean delivery days.

    An order counts once per seller however many lines it holds.  Lines are
    reduced to distinct (seller, order) pairs by a partial aggregate before
    the join, so the marketplace's own store, which ships a large share of
    all lines, is combined in every task rather than in one.
    """
    orders = build_order_dataset(tables, q).select("order_id", "is_long_delivery", "delivery_time_days")
    pairs = (tables["order_lines"].groupBy("seller_id", "order_id")
             .agg(F.count("*").alias("lines")))
    joined = pairs.join(orders, "order_id", "inner")
    per_seller = joined.groupBy("seller_id").agg(
        F.count("*").alias("orders"), F.sum("lines").alias("lines"),
        F.avg("is_long_delivery").alias("slow_rate"),
        F.avg("delivery_time_days").alias("mean_delivery_days"))
    return (lookup_join(per_seller, tables["sellers"], "seller_id", ["seller_state"])
            .select("seller_id", "seller_state", F.col("orders").cast("long"),
                    F.col("lines").cast("long"), "slow_rate", "mean_delivery_days"))


def seller_delivery_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return seller_delivery_performance(load_sources(spark, root))


def approx_delivery_threshold(durations: DataFrame, q: float = settings.LONG_DELIVERY_QUANTILE,
                              accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate label threshold for very large data.

    ``percentile_approx`` keeps a bounded summary per task, so the whole
    computation is one partial-plus-final aggregate; its rank error is at
    most ``n / accuracy``.  ``positives`` counts durations strictly above it.
    """
    stats = durations.groupBy().agg(
        F.count("delivery_time_days").alias("n"),
        F.percentile_approx("delivery_time_days", q, accuracy).alias("threshold_approx"))
    thr = stats.select("threshold_approx").scalar()
    positives = durations.groupBy().agg(
        F.count_if(F.col("delivery_time_days") > thr).alias("positives")).scalar()
    return stats.select(F.col("n").cast("long"), "threshold_approx",
                        positives.cast("long").alias("positives"))


def approx_delivery_threshold_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_delivery_threshold(delivery_durations(read_table(spark, root, "shop_orders")))


def metadata_as_json(meta_row) -> str:
    """The metadata record as JSON text, as stored beside the dataset."""
    return json.dumps(meta_row.asDict(recursive=True), default=str)


# ------------------------------------------------------------ oracle SQL
# DuckDB SQL over the source tables, registered as views under their names.

_MODE_SQL = """
(SELECT {key}, arg_min({col}, struct_pack(n := -n, v := {col})) AS {alias}
   FROM (SELECT {key}, {col}, count(*) AS n FROM {src} WHERE {col} IS NOT NULL GROUP BY ALL)
  GROUP BY {key})
"""

ENRICH_ORDER_LINES_SQL = """
SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, l.price, l.freight_value,
       c.product_category_name_english, s.seller_state
  FROM order_lines l
  LEFT JOIN products p ON l.product_id = p.product_id
  LEFT JOIN category_names c ON p.product_category_name = c.product_category_name
  LEFT JOIN sellers s ON l.seller_id = s.seller_id
"""

TRANSLATE_CATEGORIES_SQL = """
SELECT p.product_id, p.product_category_name, c.product_category_name_english
  FROM products p LEFT JOIN category_names c ON p.product_category_name = c.product_category_name
"""

ORDERS_WITH_CUSTOMER_STATE_SQL = """
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, c.customer_state
  FROM shop_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id
"""

ORDER_LINE_ROLLUP_SQL = f"""
WITH el AS ({ENRICH_ORDER_LINES_SQL})
SELECT a.order_id, a.items_count, a.price_sum, a.freight_value_sum,
       m1.product_category_name_english, m2.seller_state
  FROM (SELECT order_id, count(*) AS items_count, coalesce(sum(price), 0) AS price_sum,
               coalesce(sum(freight_value), 0) AS freight_value_sum
          FROM el GROUP BY order_id) a
  LEFT JOIN {_MODE_SQL.format(key="order_id", col="product_category_name_english",
                              alias="product_category_name_english", src="el")} m1 USING (order_id)
  LEFT JOIN {_MODE_SQL.format(key="order_id", col="seller_state", alias="seller_state",
                              src="el")} m2 USING (order_id)
"""

ORDER_PAYMENT_ROLLUP_SQL = f"""
SELECT a.order_id, a.payments_count, a.payment_value_sum, m.payment_type_main,
       a.payment_installments_max
  FROM (SELECT order_id, count(*) AS payments_count,
               coalesce(sum(payment_value), 0) AS payment_value_sum,
               max(payment_installments) AS payment_installments_max
          FROM payments GROUP BY order_id) a
  LEFT JOIN {_MODE_SQL.format(key="order_id", col="payment_type", alias="payment_type_main",
                              src="payments")} m USING (order_id)
"""

ORDERS_WITH_ROLLUPS_SQL = f"""
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.customer_state,
       i.items_count, i.price_sum, i.freight_value_sum, i.product_category_name_english,
       i.seller_state, p.payments_count, p.payment_value_sum, p.payment_type_main,
       p.payment_installments_max
  FROM ({ORDERS_WITH_CUSTOMER_STATE_SQL}) o
  LEFT JOIN ({ORDER_LINE_ROLLUP_SQL}) i USING (order_id)
  LEFT JOIN ({ORDER_PAYMENT_ROLLUP_SQL}) p USING (order_id)
"""

DELIVERY_DURATIONS_SQL = """
SELECT order_id, order_purchase_timestamp, order_delivered_customer_date,
       date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date)
         / 86400000000.0 AS delivery_time_days
  FROM shop_orders
 WHERE order_delivered_customer_date IS NOT NULL
   AND date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) >= 0
"""

LABEL_SLOW_DELIVERIES_SQL = f"""
WITH d AS ({DELIVERY_DURATIONS_SQL}),
     t AS (SELECT quantile_cont(delivery_time_days, 0.75) AS threshold FROM d)
SELECT d.order_id, d.delivery_time_days, t.threshold,
       CAST(d.delivery_time_days > t.threshold AS INTEGER) AS is_long_delivery
  FROM d, t
"""

PURCHASE_CALENDAR_FEATURES_SQL = f"""
SELECT o.order_id,
       month(o.order_purchase_timestamp) AS purchase_month,
       isodow(o.order_purchase_timestamp) - 1 AS purchase_dayofweek,
       hour(o.order_purchase_timestamp) AS purchase_hour,
       CASE WHEN isodow(o.order_purchase_timestamp) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
       coalesce(CAST(o.customer_state = i.seller_state AS INTEGER), 0) AS same_state_flag
  FROM ({ORDERS_WITH_CUSTOMER_STATE_SQL}) o
  LEFT JOIN ({ORDER_LINE_ROLLUP_SQL}) i USING (order_id)
"""

BUILD_ORDER_DATASET_SQL = f"""
WITH r AS ({ORDERS_WITH_ROLLUPS_SQL}),
     d AS ({DELIVERY_DURATIONS_SQL}),
     j AS (SELECT r.*, d.delivery_time_days FROM r JOIN d USING (order_id)),
     t AS (SELECT quantile_cont(delivery_time_days, 0.75) AS threshold FROM j)
SELECT j.order_id, j.customer_id, j.order_status, j.order_purchase_timestamp, j.customer_state,
       j.seller_state, j.product_category_name_english, j.items_count, j.price_sum,
       j.freight_value_sum, j.payments_count, j.payment_value_sum, j.payment_type_main,
       j.payment_installments_max,
       coalesce(CAST(j.customer_state = j.seller_state AS INTEGER), 0) AS same_state_flag,
       month(j.order_purchase_timestamp) AS purchase_month,
       isodow(j.order_purchase_timestamp) - 1 AS purchase_dayofweek,
       hour(j.order_purchase_timestamp) AS purchase_hour,
       CASE WHEN isodow(j.order_purchase_timestamp) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
       j.delivery_time_days,
       CAST(j.delivery_time_days > t.threshold AS INTEGER) AS is_long_delivery
  FROM j, t
"""

ORDER_DATASET_METADATA_SQL = f"""
WITH b AS ({BUILD_ORDER_DATASET_SQL})
SELECT 'is_long_delivery' AS target_column,
       quantile_cont(delivery_time_days, 0.75) AS delivery_time_q75_days,
       count(*) AS rows,
       {ORDER_DATASET_COLUMNS!r}::VARCHAR[] AS columns
  FROM b
"""

SLOW_DELIVERY_REGIONS_SQL = f"""
WITH b AS ({BUILD_ORDER_DATASET_SQL}),
     g AS (SELECT customer_state, avg(is_long_delivery) AS slow_rate, count(*) AS orders
             FROM b WHERE customer_state IS NOT NULL GROUP BY customer_state
           HAVING count(*) >= 100)
SELECT customer_state, slow_rate, orders,
       CAST(row_number() OVER (ORDER BY slow_rate DESC NULLS LAST, customer_state) AS INTEGER) AS rank
  FROM g
 ORDER BY rank
 LIMIT 15
"""

SELLER_DELIVERY_PERFORMANCE_SQL = f"""
WITH b AS ({BUILD_ORDER_DATASET_SQL}),
     p AS (SELECT seller_id, order_id, count(*) AS lines FROM order_lines GROUP BY seller_id, order_id)
SELECT p.seller_id, s.seller_state, count(*) AS orders, CAST(sum(p.lines) AS BIGINT) AS lines,
       avg(b.is_long_delivery) AS slow_rate, avg(b.delivery_time_days) AS mean_delivery_days
  FROM p JOIN b USING (order_id) LEFT JOIN sellers s ON p.seller_id = s.seller_id
 GROUP BY p.seller_id, s.seller_state
"""
