"""Exploratory report of the delivery dataset.

Every job reads the whole feed as stored (repeated rows included) with the
purchase time parsed strictly, and returns the table behind one figure or
figure set of the report.  ``exploration_report`` runs them all and returns
one long table of (section, item, metric, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowship import settings
from slowship.operators import explore
from slowship.plans.feed import parsed_view, read_feed

TIME = settings.TIME_COLUMN
TARGET = settings.TARGET_COLUMN
HIST_COLUMNS = ["price_sum", "freight_value_sum", "items_count", "delivery_time_days"]
BOX_COLUMNS = ["price_sum", "freight_value_sum"]
CALENDAR_DIMENSIONS = ["purchase_month", "purchase_dayofweek", "same_state_flag"]
SEGMENT_DIMENSIONS = ["customer_state", "seller_state", "product_category_name_english"]


def dataset(spark: SparkSession, root: str) -> DataFrame:
    """The delivery feed as the checks see it: time parsed, NaN missing."""
    return parsed_view(read_feed(spark, root))


def monthly_order_counts(df: DataFrame) -> DataFrame:
    return explore.monthly_counts(df, TIME).select("month", F.col("orders").cast("long"))


def slow_rate_by_calendar(df: DataFrame) -> DataFrame:
    return explore.rates_by(df, CALENDAR_DIMENSIONS, TARGET, "int")


def top_slow_segments(df: DataFrame, min_rows: int = settings.MIN_SEGMENT_ROWS,
                      k: int = settings.TOP_SEGMENTS) -> DataFrame:
    return explore.top_segments(df, SEGMENT_DIMENSIONS, TARGET, min_rows, k)


def counted(df: DataFrame) -> DataFrame:
    """Rows per value of the plotted columns and label."""
    return explore.value_counts(df, HIST_COLUMNS, TARGET)


def numeric_histograms(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    return explore.histograms(counts or counted(df), settings.HISTOGRAM_BINS)


def numeric_densities(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    return explore.kernel_densities(counts or counted(df), settings.DENSITY_POINTS, settings.HISTOGRAM_BINS)


def box_stats_by_label(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    counts = counts or counted(df)
    return explore.box_stats(counts.where(F.col("column_name").isin(BOX_COLUMNS)), TARGET)


def numeric_correlations(df: DataFrame) -> DataFrame:
    return explore.correlations(df, settings.NUMERIC_COLUMNS)


def top_missing_columns(df: DataFrame) -> DataFrame:
    return explore.top_missing(df, settings.FEED_COLUMNS, settings.TOP_MISSING)


def dataset_overview(df: DataFrame) -> DataFrame:
    return explore.overview(df.select(*settings.FEED_COLUMNS), settings.NUMERIC_COLUMNS,
                            settings.TEXT_COLUMNS)


def label_counts(df: DataFrame) -> DataFrame:
    return explore.label_shares(df, TARGET)


def _long(section: str, df: DataFrame, item_cols: list[str], metrics: list[str]) -> DataFrame:
    item = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in item_cols]) \
        if item_cols else F.lit("")
    return df.select(F.lit(section).alias("section"), item.alias("item"), F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])))


def exploration_report(df: DataFrame) -> DataFrame:
    """All sections of the report as one long table (section, item, metric, value)."""
    counts = counted(df)
    parts = [
        _long("monthly_order_counts", monthly_order_counts(df), ["month"], ["orders"]),
        _long("label_counts", label_counts(df), [TARGET], ["rows", "share"]),
        _long("slow_rate_by_calendar", slow_rate_by_calendar(df), ["dimension", "value"],
              ["slow_rate", "rows"]),
        _long("top_slow_segments", top_slow_segments(df), ["dimension", "value"],
              ["slow_rate", "rows", "rank"]),
        _long("numeric_histograms", numeric_histograms(df, counts), ["column_name", "bin"],
              ["lower", "upper", "count"]),
        _long("numeric_densities", numeric_densities(df, counts), ["column_name", "point"],
              ["x", "density", "scaled_count"]),
        _long("box_stats_by_label", box_stats_by_label(df, counts), ["column_name", TARGET],
              ["n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"]),
        _long("numeric_correlations", numeric_correlations(df), ["column_a", "column_b"],
              ["correlation"]),
        _long("top_missing_columns", top_missing_columns(df), ["column_name"],
              ["missing_ratio", "rank"]),
        _long("dataset_overview", dataset_overview(df), [],
              ["rows", "columns", "numeric_columns", "categorical_columns", "duplicate_ratio"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _job(fn):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(dataset(spark, root))
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = fn.__doc__
    return run


monthly_order_counts_job = _job(monthly_order_counts)
slow_rate_by_calendar_job = _job(slow_rate_by_calendar)
top_slow_segments_job = _job(top_slow_segments)
numeric_histograms_job = _job(numeric_histograms)
numeric_densities_job = _job(numeric_densities)
box_stats_by_label_job = _job(box_stats_by_label)
numeric_correlations_job = _job(numeric_correlations)
top_missing_columns_job = _job(top_missing_columns)
dataset_overview_job = _job(dataset_overview)
label_counts_job = _job(label_counts)
exploration_report_job = _job(exploration_report)


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over delivery_records, stating what each job returns.

_TIME_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_DATA = (f"(SELECT * REPLACE (CASE WHEN regexp_full_match({TIME}, '{_TIME_RE}') "
         f"THEN try_strptime({TIME}, '%Y-%m-%d %H:%M:%S') END AS {TIME}) FROM delivery_records)")

MONTHLY_ORDER_COUNTS_SQL = f"""
SELECT strftime({TIME}, '%Y-%m') AS month, count(*) AS orders FROM {_DATA} GROUP BY 1
"""

SLOW_RATE_BY_CALENDAR_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dimension, {d} AS value, avg({TARGET}) AS slow_rate, count(*) AS rows "
    f"FROM {_DATA} WHERE {d} IS NOT NULL GROUP BY {d}" for d in CALENDAR_DIMENSIONS)

TOP_SLOW_SEGMENTS_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"""SELECT dimension, value, slow_rate, rows,
               CAST(row_number() OVER (ORDER BY slow_rate DESC NULLS LAST, value) AS INTEGER) AS rank
          FROM (SELECT '{d}' AS dimension, {d} AS value, avg({TARGET}) AS slow_rate, count(*) AS rows
                  FROM {_DATA} WHERE {d} IS NOT NULL GROUP BY {d} HAVING count(*) >= 100)"""
    for d in SEGMENT_DIMENSIONS) + ") WHERE rank <= 15"

_LONG = "(" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c}::DOUBLE AS value, {TARGET} AS label FROM {_DATA} "
    f"WHERE {c} IS NOT NULL" for c in HIST_COLUMNS) + ")"

NUMERIC_HISTOGRAMS_SQL = f"""
WITH l AS {_LONG},
     s AS (SELECT column_name,
                  CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
                  CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
             FROM l GROUP BY column_name),
     e AS (SELECT column_name, lo, (hi - lo) / 30 AS w FROM s),
     b AS (SELECT l.column_name, 1 + ({" + ".join(f"CASE WHEN value >= lo + {j} * w THEN 1 ELSE 0 END" for j in range(1, 30))}) AS bin
             FROM l JOIN e USING (column_name)),
     g AS (SELECT column_name, lo, w, unnest(range(1, 31)) AS bin FROM e)
SELECT g.column_name, CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper,
       count(b.bin) AS count
  FROM g LEFT JOIN b ON g.column_name = b.column_name AND g.bin = b.bin
 GROUP BY ALL
"""

NUMERIC_DENSITIES_SQL = f"""
WITH l AS {_LONG},
     s AS (SELECT column_name, count(*) AS n, min(value) AS lo, max(value) AS hi,
                  stddev_samp(value) * pow(count(*), -0.2) AS h
             FROM l GROUP BY column_name HAVING count(*) >= 2 AND stddev_samp(value) > 0),
     g AS (SELECT column_name, n, lo, hi, h, unnest(range(1, 201)) AS point FROM s),
     k AS (SELECT g.column_name, g.point, any_value(g.n) AS n, any_value(g.lo) AS lo, any_value(g.hi) AS hi,
                  any_value(g.h) AS h,
                  sum(exp(-pow((g.lo + (g.point - 1) * (g.hi - g.lo) / 199 - l.value) / g.h, 2) / 2)) AS ksum
             FROM g JOIN l USING (column_name) GROUP BY g.column_name, g.point)
SELECT column_name, CAST(point AS INTEGER) AS point, lo + (point - 1) * (hi - lo) / 199 AS x,
       ksum / (n * h * sqrt(2 * pi())) AS density,
       ksum / (n * h * sqrt(2 * pi())) * n * (hi - lo) / 30 AS scaled_count
  FROM k
"""

NUMERIC_BOX_SQL_COLUMNS = BOX_COLUMNS

BOX_STATS_BY_LABEL_SQL = f"""
WITH l AS (SELECT * FROM {_LONG} WHERE column_name IN ('price_sum', 'freight_value_sum') AND label IS NOT NULL),
     q AS (SELECT column_name, label, count(*) AS n, quantile_cont(value, 0.25) AS q1,
                  quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
             FROM l GROUP BY column_name, label),
     w AS (SELECT q.column_name, q.label,
                  min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
                  max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS whisker_high
             FROM l JOIN q USING (column_name, label) GROUP BY q.column_name, q.label)
SELECT q.column_name, q.label AS {TARGET}, q.n, q.q1, q.median, q.q3, w.whisker_low, w.whisker_high,
       (SELECT count(*) FROM l WHERE l.column_name = q.column_name AND l.label = q.label
          AND (l.value < w.whisker_low OR l.value > w.whisker_high)) AS outliers
  FROM q JOIN w USING (column_name, label)
"""

NUMERIC_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
    f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) < 2 THEN NULL "
    f"WHEN var_pop({a}::DOUBLE) FILTER (WHERE {b} IS NOT NULL) = 0 "
    f"  OR var_pop({b}::DOUBLE) FILTER (WHERE {a} IS NOT NULL) = 0 THEN NULL "
    f"ELSE corr({a}::DOUBLE, {b}::DOUBLE) END AS correlation FROM {_DATA}"
    for a in settings.NUMERIC_COLUMNS for b in settings.NUMERIC_COLUMNS)

TOP_MISSING_COLUMNS_SQL = "SELECT column_name, missing_ratio, CAST(row_number() OVER (ORDER BY missing_ratio DESC, column_name) AS INTEGER) AS rank FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) AS missing_ratio FROM {_DATA}"
    for c in settings.FEED_COLUMNS) + ") WHERE missing_ratio > 0 QUALIFY rank <= 20"

DATASET_OVERVIEW_SQL = f"""
SELECT count(*) AS rows, 21 AS columns, 13 AS numeric_columns, 7 AS categorical_columns,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {_DATA}))) / count(*) END
         AS duplicate_ratio
  FROM {_DATA}
"""

LABEL_COUNTS_SQL = f"""
SELECT {TARGET}, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM {_DATA} GROUP BY 1
"""
