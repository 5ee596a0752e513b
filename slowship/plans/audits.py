"""Audits of what comes in: source tables, late arrivals, feed batches fit for training,
scoring requests, and what was known of a seller when an order was placed."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slowship import settings
from slowship.functions.scalar import parse_feed_time
from slowship.operators.accumulate import batch_number
from slowship.operators.ordering import assign_batches, ordered_index
from slowship.plans.feed import CleanedFeed, clean_feed, feed_batches, parsed_view, read_feed, write_batches
from slowship.plans.feed_sql import PARSE_TIME, ACCUMULATE_LATEST_ORDERS_SQL, ASSIGN_BATCHES_SQL
from slowship.plans.modeling import training_rows
from slowship.plans.order_dataset import delivery_durations
from slowship.session import run_dir, state_dir
from slowship.sources.accumulated import AccumulatedTable
from slowship.sources.tables import read_table

COLS = settings.FEED_COLUMNS
TARGET = settings.TARGET_COLUMN
TIME = settings.TIME_COLUMN

# ------------------------------------------------------------ source tables

#: Checked table -> references that must exist: check name, own column, table and column referred to.
REFERENCES = {
    "shop_orders": [("order_without_customer", "customer_id", "customers", "customer_id"),
                    ("order_without_lines", "order_id", "order_lines", "order_id"),
                    ("order_without_payments", "order_id", "payments", "order_id")],
    "order_lines": [("line_without_order", "order_id", "shop_orders", "order_id"),
                    ("line_without_product", "product_id", "products", "product_id"),
                    ("line_without_seller", "seller_id", "sellers", "seller_id")],
    "payments": [("payment_without_order", "order_id", "shop_orders", "order_id")],
    "products": [("category_without_translation", "product_category_name", "category_names", "product_category_name")],
}
REPEATS = {"order_lines": "repeated_line", "payments": "repeated_payment"}


def source_integrity_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Count the rows of the source tables that break a reference, a date order or are
    repeated.  Null refers to nothing; one row per check."""
    tables: dict[str, DataFrame] = {}

    def table(name: str) -> DataFrame:
        return tables.setdefault(name, read_table(spark, root, name))

    parts = []
    for name, references in REFERENCES.items():
        rows, checks = table(name), []
        for check, column, other, key in references:
            known = table(other).select(F.col(key).alias(column)).where(F.col(column).isNotNull()).distinct().withColumn(check, F.lit(True))
            rows = rows.join(known, column, "left")
            checks.append((check, F.count_if(F.col(check).isNull())))
        if name == "shop_orders":
            checks.append(("delivered_before_purchase", F.count_if(F.col("order_delivered_customer_date") < F.col(TIME))))
        counts = rows.agg(F.count("*").alias("rows"), *[c.alias(n) for n, c in checks])
        parts.append(_checks(counts, name, [n for n, _ in checks]))
        if name in REPEATS:
            copies = table(name).groupBy(*table(name).columns).agg(F.count("*").alias("n"))
            parts.append(_checks(copies.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias(REPEATS[name])),
                                 name, [REPEATS[name]]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _checks(counts: DataFrame, table: str, names: list[str]) -> DataFrame:
    return counts.select(F.inline(F.array(*[F.struct(
        F.lit(n).alias("check_name"), F.lit(table).alias("table_name"), F.col("rows").cast("long").alias("rows"),
        F.col(n).cast("long").alias("violations")) for n in names])))


def _audit_sql() -> str:
    parts = [f"""SELECT '{check}' AS check_name, '{name}' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {other} o WHERE o.{key} = t.{column})) AS violations FROM {name} t"""
             for name, references in REFERENCES.items() for check, column, other, key in references]
    parts += [f"""SELECT '{check}', '{name}', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) FROM {name}"""
              for name, check in REPEATS.items()]
    parts.append("""SELECT 'delivered_before_purchase', 'shop_orders', count(*),
       count(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp) FROM shop_orders""")
    return "\nUNION ALL\n".join(parts)


SOURCE_INTEGRITY_AUDIT_SQL = _audit_sql()

# ------------------------------------------------------------ late arrivals


def late_arrival_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per batch in order of arrival: rows older than all of the batch before, and orders
    that came again, with the same or another label."""
    rows = assign_batches(read_table(spark, root, "record_arrivals"), "arrived_at", "arrival_id", settings.BATCH_SIZE)
    path = os.path.join(run_dir(spark, "arrivals"), "rows")
    before = Window.partitionBy("order_id").orderBy("position")
    (rows.withColumn("time", parse_feed_time(TIME)).withColumn("number", batch_number())
     .withColumn("again", F.row_number().over(before) > 1)
     .withColumn("changed", F.col("again") & ~F.lag(TARGET).over(before).eqNullSafe(F.col(TARGET)))
     .select("batch_id", "number", "order_id", "time", "again", "changed").write.parquet(path))
    rows = spark.read.parquet(path)
    latest = rows.groupBy((F.col("number") + 1).alias("number")).agg(F.max("time").alias("previous_latest"))
    return rows.join(latest, "number", "left").groupBy("batch_id").agg(
        F.count("*").alias("rows"), F.first("previous_latest").alias("previous_latest"),
        F.count_if(F.col("time") < F.col("previous_latest")).alias("late_rows"),
        F.count_distinct(F.when(F.col("again"), F.col("order_id"))).alias("resent_orders"),
        F.count_distinct(F.when(F.col("changed"), F.col("order_id"))).alias("changed_label_orders"))


LATE_ARRIVAL_REPORT_SQL = f"""
WITH a AS (SELECT *, row_number() OVER (ORDER BY arrived_at, arrival_id) - 1 AS position, {PARSE_TIME} AS t FROM record_arrivals),
     b AS (SELECT *, position // 5000 + 1 AS number, row_number() OVER o > 1 AS again,
                  row_number() OVER o > 1 AND lag({TARGET}) OVER o IS DISTINCT FROM {TARGET} AS changed
             FROM a WINDOW o AS (PARTITION BY order_id ORDER BY position)),
     m AS (SELECT number + 1 AS number, max(t) AS previous_latest FROM b GROUP BY 1)
SELECT printf('batch_%04d', b.number) AS batch_id, count(*) AS rows, any_value(previous_latest) AS previous_latest,
       count(*) FILTER (WHERE t < previous_latest) AS late_rows,
       count(DISTINCT order_id) FILTER (WHERE again) AS resent_orders,
       count(DISTINCT order_id) FILTER (WHERE changed) AS changed_label_orders
  FROM b LEFT JOIN m ON m.number = b.number GROUP BY b.number
"""

# ------------------------------------------------------------ training gate


def gate_batches(batches: DataFrame, folder: str, state: str) -> DataFrame:
    """Set rows without a readable time or with an unknown label aside, judge what is left of
    each batch, and accumulate the acceptable batches.

    Quarantined rows with their reasons and the accumulated table of cleaned rows last
    below ``state``; both hold what the latest run found in each batch, so a batch
    that is rejected now leaves the table.  ``folder`` takes the copies of this run.
    """
    spark = batches.sparkSession
    label = F.col(TARGET)
    reasons = F.filter(F.array(F.when(parse_feed_time(TIME).isNull(), F.lit("invalid_time")),
                               F.when(label.isNotNull() & ~label.isin(*settings.ALLOWED_TARGET_VALUES), F.lit("invalid_target"))),
                       lambda r: r.isNotNull())
    batches.withColumn("reasons", reasons).write.parquet(os.path.join(folder, "rows"))
    rows = spark.read.parquet(os.path.join(folder, "rows"))
    write_batches(rows.where(F.size("reasons") > 0), os.path.join(state, "quarantine"))
    left = rows.where(F.size("reasons") == 0).drop("reasons")
    sizes = rows.groupBy("batch_id").agg(F.count("*").alias("rows"), F.count_if(F.size("reasons") > 0).alias("quarantined_rows"))
    rest = parsed_view(left).groupBy("batch_id").agg(
        F.count("*").alias("left"), F.count_distinct(F.struct(*COLS)).alias("distinct"),
        F.filter(F.array(*[F.when(F.avg(F.col(c).isNull().cast("double")) > settings.MAX_MISSING_RATIO, F.lit(c)) for c in COLS]),
                 lambda c: c.isNotNull()).alias("high_missing_columns"))
    share = F.coalesce((F.col("left") - F.col("distinct")) / F.col("left"), F.lit(0.0))
    accept = F.coalesce((share <= settings.MAX_DUPLICATE_RATIO) & (F.size("high_missing_columns") == 0), F.lit(False))
    sizes.join(rest, "batch_id", "left").select(
        "batch_id", "rows", "quarantined_rows", share.alias("duplicate_ratio"),
        F.coalesce("high_missing_columns", F.array().cast("array<string>")).alias("high_missing_columns"),
        accept.alias("is_acceptable"), F.when(accept, F.col("distinct")).otherwise(F.lit(0)).cast("long").alias("accepted_rows")
    ).write.parquet(os.path.join(folder, "verdicts"))
    verdicts = spark.read.parquet(os.path.join(folder, "verdicts"))
    cleaned: CleanedFeed = clean_feed(left.join(verdicts.where("is_acceptable").select("batch_id"), "batch_id"))
    gated_table(state).load(cleaned.rows, verdicts)
    return verdicts


def gated_table(state: str) -> AccumulatedTable:
    """The accumulated table of acceptable batches below ``state``."""
    return AccumulatedTable(os.path.join(state, "accumulated"), settings.KEY_COLUMN, COLS)


def accept_or_quarantine_batches_job(spark: SparkSession, root: str) -> DataFrame:
    return gate_batches(feed_batches(read_feed(spark, root)), run_dir(spark, "gate"), state_dir(spark, "gate", root))


_HIGH = ", ".join(f"CASE WHEN avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0 END) FILTER (WHERE ok) > {settings.MAX_MISSING_RATIO} THEN '{c}' END" for c in COLS)
ACCEPT_OR_QUARANTINE_BATCHES_SQL = f"""
WITH r AS (SELECT *, {PARSE_TIME} IS NOT NULL AND coalesce({TARGET} IN (0, 1), TRUE) AS ok FROM ({ASSIGN_BATCHES_SQL})),
     g AS (SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE NOT ok) AS quarantined_rows, count(*) FILTER (WHERE ok) AS n,
                  count(DISTINCT ({", ".join(COLS)})) FILTER (WHERE ok) AS d,
                  list_filter([{_HIGH}], lambda x: x IS NOT NULL) AS high_missing_columns
             FROM r GROUP BY 1)
SELECT batch_id, rows, quarantined_rows, CASE WHEN n = 0 THEN 0.0 ELSE (n - d) / n END AS duplicate_ratio, high_missing_columns,
       n > 0 AND (n - d) / n <= 0.05 AND len(high_missing_columns) = 0 AS is_acceptable,
       CASE WHEN n > 0 AND (n - d) / n <= 0.05 AND len(high_missing_columns) = 0 THEN d ELSE 0 END AS accepted_rows
  FROM g
"""

# ------------------------------------------------------------ scoring requests


def scoring_drift(scoring: DataFrame, training: DataFrame) -> DataFrame:
    """Per model feature: how far the mean of ``scoring`` lies from that of ``training``, in
    standard deviations, or which share of its values ``training`` doesn't hold."""
    def moments(rows: DataFrame, prefix: str) -> DataFrame:
        columns = [F.struct(F.lit(c).alias("column_name"), F.avg(c).alias(f"{prefix}_mean"), F.stddev_samp(c).alias(f"{prefix}_std"),
                            (F.min(c) == F.max(c)).alias(f"{prefix}_constant")) for c in settings.MODEL_NUMERIC_FEATURES]
        return rows.agg(F.array(*columns).alias("m")).select(F.inline("m"))

    mean, std = F.col("reference_mean"), F.when(F.col("reference_constant"), F.col("reference_std") * 0).otherwise(F.col("reference_std"))
    numeric = moments(scoring, "scoring").join(moments(training, "reference"), "column_name").select(
        "column_name", "scoring_mean", "reference_mean", std.alias("reference_std"),
        F.when(std.isNull() | (std == 0), F.lit(0.0)).otherwise(F.abs(F.col("scoring_mean") - mean) / F.nullif(std, F.lit(0.0))).alias("standardized_shift"),
        F.lit(None).cast("double").alias("unseen_share"))

    def values(rows: DataFrame) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in settings.MODEL_CATEGORICAL_FEATURES]
        return rows.select(F.inline(F.array(*pairs))).groupBy("column_name", "value").agg(F.count("*").alias("n"))

    known = values(training).select("column_name", "value", F.lit(True).alias("seen"))
    counts = values(scoring).join(known, ["column_name", "value"], "left").groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNotNull() & F.col("seen").isNull(), F.col("n")).otherwise(0)).alias("unseen"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("all"))
    names = scoring.sparkSession.createDataFrame([(c,) for c in settings.MODEL_CATEGORICAL_FEATURES], "column_name string")
    none: list[Column] = [F.lit(None).cast("double").alias(c) for c in ("scoring_mean", "reference_mean", "reference_std", "standardized_shift")]
    return numeric.unionByName(names.join(counts, "column_name", "left").select(
        "column_name", *none, F.coalesce(F.try_divide("unseen", "all"), F.lit(0.0)).alias("unseen_share")))


def scoring_feature_drift_job(spark: SparkSession, root: str) -> DataFrame:
    return scoring_drift(read_table(spark, root, "scoring_requests"), training_rows(spark, root))


def _scoring_drift_sql() -> str:
    numeric = "\nUNION ALL\n".join(f"""SELECT '{c}' AS column_name, s AS scoring_mean, r AS reference_mean, d AS reference_std,
       CASE WHEN d IS NULL OR d = 0 THEN 0.0 ELSE abs(s - r) / d END AS standardized_shift, NULL::DOUBLE AS unseen_share
  FROM (SELECT avg({c}) AS s FROM scoring_requests), (SELECT avg({c}) AS r, stddev_samp({c}) AS d FROM tr)""" for c in settings.MODEL_NUMERIC_FEATURES)
    text = "\nUNION ALL\n".join(f"""SELECT '{c}', NULL, NULL, NULL, NULL,
       coalesce(avg(CASE WHEN {c} IN (SELECT {c} FROM tr WHERE {c} IS NOT NULL) THEN 0.0 ELSE 1.0 END), 0.0)
  FROM scoring_requests WHERE {c} IS NOT NULL""" for c in settings.MODEL_CATEGORICAL_FEATURES)
    return f"WITH tr AS (SELECT * FROM ({ACCUMULATE_LATEST_ORDERS_SQL}) WHERE {TARGET} IN (0, 1))\n{numeric}\nUNION ALL\n{text}"


SCORING_FEATURE_DRIFT_SQL = _scoring_drift_sql()

# ------------------------------------------------------------ sellers as known at purchase


def seller_history(orders: DataFrame, lines: DataFrame, block: int = 100_000) -> DataFrame:
    """For each order and seller, the seller's deliveries that ended before the purchase.

    Deliveries and purchases of a seller form one time line.  The lines of all
    sellers are numbered one after the other and cut into blocks of ``block`` rows;
    blocks are added up first and each is walked on its own, so no task holds the
    whole line of a busy seller.
    """
    pairs = lines.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    bought = pairs.join(orders.select("order_id", TIME), "order_id")
    done = pairs.join(delivery_durations(orders).select("order_id", "order_delivered_customer_date", "delivery_time_days"), "order_id")
    # At equal times a purchase comes first: only earlier deliveries count.
    events = bought.select("seller_id", F.col(TIME).alias("at"), F.lit(0).alias("n"), F.lit(None).cast("double").alias("days"), "order_id").unionByName(
        done.select("seller_id", F.col("order_delivered_customer_date").alias("at"), F.lit(1).alias("n"), F.col("delivery_time_days").alias("days"), "order_id"))
    events = ordered_index(events, "seller_id", "at", ["n", "order_id"]).withColumn("block", F.floor(F.col("position") / block))
    delivered = F.when(F.col("n") == 1, F.col("at"))
    earlier = Window.partitionBy("seller_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = events.groupBy("seller_id", "block").agg(F.sum("n").alias("n"), F.sum("days").alias("days"), F.max(delivered).alias("last")).select(
        "seller_id", "block", F.sum("n").over(earlier).alias("n0"), F.sum("days").over(earlier).alias("days0"), F.max("last").over(earlier).alias("last0"))
    so_far = Window.partitionBy("seller_id", "block").orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = lambda c: F.coalesce(c, F.lit(0))
    counted = events.select("*", F.sum("n").over(so_far).alias("n1"), F.sum("days").over(so_far).alias("days1"),
                            F.max(delivered).over(so_far).alias("last1")).where("n = 0").join(blocks, ["seller_id", "block"])
    total = zero(F.col("n0")) + F.col("n1")
    return counted.select("order_id", "seller_id", F.col("at").alias(TIME), total.cast("long").alias("prior_deliveries"),
                          F.when(total > 0, (zero(F.col("days0")) + zero(F.col("days1"))) / F.nullif(total, F.lit(0))).alias("prior_mean_days"),
                          F.coalesce("last1", "last0").alias("last_delivery"))


def seller_history_at_purchase_job(spark: SparkSession, root: str) -> DataFrame:
    return seller_history(read_table(spark, root, "shop_orders"), read_table(spark, root, "order_lines"))


SELLER_HISTORY_AT_PURCHASE_SQL = """
WITH p AS (SELECT DISTINCT order_id, seller_id FROM order_lines),
     d AS (SELECT p.seller_id, order_delivered_customer_date AS at,
                  epoch_us(order_delivered_customer_date - order_purchase_timestamp) / 86400000000.0 AS days
             FROM p JOIN shop_orders USING (order_id) WHERE order_delivered_customer_date >= order_purchase_timestamp)
SELECT o.order_id, p.seller_id, o.order_purchase_timestamp, count(d.at) AS prior_deliveries, avg(d.days) AS prior_mean_days,
       max(d.at) AS last_delivery
  FROM shop_orders o JOIN p USING (order_id)
  LEFT JOIN d ON d.seller_id = p.seller_id AND d.at < o.order_purchase_timestamp
 GROUP BY ALL
"""
