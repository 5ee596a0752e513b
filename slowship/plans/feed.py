"""The delivery feed consumed in fixed-size batches.

The feed arrives in purchase-time order and is cut into consecutive batches
of ``BATCH_SIZE`` rows.  Each batch is profiled, checked, cleaned, compared
with earlier batches and upserted into the accumulated training table.  In
batch mode every job here processes *all* batches at once, grouped by
``batch_id``; the streaming consumer (``slowship.streaming``) applies the
same operators to one micro-batch at a time.

Feed order: purchase time parsed strictly (junk text is a null time, placed
last), then ``order_id``, then the remaining columns in table order.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowship import settings
from slowship.functions.scalar import nan_as_null, parse_feed_time
from slowship.operators.accumulate import batch_number, reference_stats
from slowship.operators.cleaning import (
    clean_batches, column_kinds, dropped_list, fill_values,
    sparse_column_decisions,
)
from slowship.operators.masking import mask_values
from slowship.operators.ordering import assign_batches, ordered_index
from slowship.operators.profile import (
    approx_profile, categorical_cardinality, class_distribution, duplicate_counts,
    missing_ratio, numeric_profile,
)
from slowship.session import run_dir, state_dir
from slowship.sources.accumulated import AccumulatedTable
from slowship.sources.history import history_append
from slowship.sources.tables import FEED_SCHEMA, absent_columns, read_table, table_path

FEED = "delivery_records"
COLS = settings.FEED_COLUMNS
TIME = settings.TIME_COLUMN
KEY = settings.KEY_COLUMN
TARGET = settings.TARGET_COLUMN
TIE_COLUMNS = [c for c in COLS if c != KEY]


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """The delivery feed with its declared schema."""
    return read_table(spark, root, FEED)


def feed_batches(feed: DataFrame, size: int = settings.BATCH_SIZE) -> DataFrame:
    """Every feed row with its 0-based feed ``position`` and ``batch_id``;
    all input columns unchanged."""
    parsed = feed.withColumn("_t", parse_feed_time(TIME))
    return assign_batches(parsed, "_t", KEY, size, tie_cols=TIE_COLUMNS).drop("_t")


def parsed_view(batches: DataFrame) -> DataFrame:
    """Batches as the checks see them: the purchase time parsed (junk is
    null) and floating NaN counted as missing."""
    doubles = [f.name for f in batches.schema.fields
               if f.name in COLS and f.dataType.typeName() in ("double", "float")]
    out = batches.withColumn(TIME, parse_feed_time(TIME))
    for c in doubles:
        out = out.withColumn(c, nan_as_null(c))
    return out


@dataclass
class CleanedFeed:
    """Cleaned rows of every batch, the per-batch cleaning statistics, the
    rows before cleaning (as checked, and as received), and the feed columns
    that the input doesn't hold."""
    rows: DataFrame
    stats: DataFrame
    raw: DataFrame
    received: DataFrame
    absent: tuple[str, ...] = ()


def clean_feed(batches: DataFrame, absent: tuple[str, ...] = ()) -> CleanedFeed:
    """Clean every batch (see ``slowship.operators.cleaning``)."""
    parsed = parsed_view(batches)
    rows, stats = clean_batches(parsed, COLS, absent=absent)
    return CleanedFeed(rows=rows, stats=stats, raw=parsed, received=batches, absent=absent)


def _batched(spark: SparkSession, root: str) -> DataFrame:
    return parsed_view(feed_batches(read_feed(spark, root)))


def clean_staged(spark: SparkSession, root: str, folder: str) -> CleanedFeed:
    """The cleaned feed, worked out from a copy of its batches in ``folder``."""
    path = os.path.join(folder, "raw")
    feed_batches(read_feed(spark, root)).write.parquet(path)
    return clean_feed(spark.read.parquet(path).select(*COLS, "position", "batch_id"),
                      absent_columns(spark, table_path(root, FEED), FEED_SCHEMA))


def stage_feed(spark: SparkSession, root: str) -> CleanedFeed:
    """The feed cut into batches and cleaned, written once for this run and read back.

    Jobs that look at cleaned rows more than once compute from these copies
    instead of re-running ordering and cleaning for every branch of the plan.
    Each run has a folder of its own, so a result never changes when another run
    starts or the feed is replaced.
    """
    base = run_dir(spark, "feed")
    cleaned = clean_staged(spark, root, base)
    cleaned.stats.write.parquet(os.path.join(base, "stats"))
    cleaned.rows.write.parquet(os.path.join(base, "cleaned"))
    return CleanedFeed(
        rows=spark.read.parquet(os.path.join(base, "cleaned")).select(*COLS, "batch_id", "position"),
        stats=spark.read.parquet(os.path.join(base, "stats")), raw=cleaned.raw, received=cleaned.received,
        absent=cleaned.absent)


def recorded(spark: SparkSession, root: str, report: DataFrame, name: str, key: str = "batch_id") -> DataFrame:
    """``report``, worked out once, after adding it to the history ``name`` of the tables at ``root``.

    The history keeps records of earlier feeds; the result holds this run's only.
    """
    path = run_dir(spark, name)
    report.write.parquet(path)
    out = spark.read.parquet(path)
    history_append(out, os.path.join(state_dir(spark, "history", root), name), key=key)
    return out.select(*report.columns)


# ------------------------------------------------------------ profiles

def assign_batches_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_batches(read_feed(spark, root)).select(*COLS, "position", "batch_id")


def time_order_index_job(spark: SparkSession, root: str) -> DataFrame:
    orders = read_table(spark, root, "shop_orders").select(KEY, TIME)
    return ordered_index(orders, TIME, KEY).select(KEY, TIME, "position")


def numeric_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return numeric_profile(_batched(spark, root), settings.NUMERIC_COLUMNS, by=["batch_id"],
                           bounded_groups=True)


def categorical_cardinality_job(spark: SparkSession, root: str) -> DataFrame:
    return categorical_cardinality(_batched(spark, root), settings.TEXT_COLUMNS, by=["batch_id"],
                                   bounded_groups=True)


def missing_ratio_job(spark: SparkSession, root: str) -> DataFrame:
    return missing_ratio(_batched(spark, root), COLS, by=["batch_id"])


def duplicate_ratio_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_counts(_batched(spark, root), COLS, by=["batch_id"])


def batch_profiles(parsed: DataFrame) -> DataFrame:
    """One row per batch: size, columns, time range, duplicate share and
    the largest missing share over its columns."""
    miss = missing_ratio(parsed, COLS, by=["batch_id"]).groupBy("batch_id").agg(
        F.max("missing_ratio").alias("max_missing_ratio"))
    dup = duplicate_counts(parsed, COLS, by=["batch_id"]).select("batch_id", "duplicate_ratio")
    times = parsed.groupBy("batch_id").agg(F.count("*").alias("rows"),
                                           F.min(TIME).alias("time_min"), F.max(TIME).alias("time_max"))
    return (times.join(dup, "batch_id").join(miss, "batch_id")
            .select("batch_id", F.col("rows").cast("long"), F.lit(len(COLS)).alias("columns"),
                    "time_min", "time_max", "duplicate_ratio", "max_missing_ratio"))


def batch_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Profile every batch and append the profiles to the batch history."""
    return recorded(spark, root, batch_profiles(_batched(spark, root)), "batch_profile")


def class_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return class_distribution(_batched(spark, root), TARGET, by=["batch_id"])


def approx_batch_profile_job(spark: SparkSession, root: str) -> DataFrame:
    parsed = _batched(spark, root)
    other = [c for c in COLS if c not in settings.NUMERIC_COLUMNS]
    return approx_profile(parsed, settings.NUMERIC_COLUMNS, other, by=["batch_id"])


# ------------------------------------------------------------ quality

def invalid_target_counts(parsed: DataFrame, allowed=settings.ALLOWED_TARGET_VALUES) -> DataFrame:
    t = F.col(TARGET)
    return parsed.groupBy("batch_id").agg(
        F.count_if(t.isNotNull() & ~t.isin(*allowed)).cast("long").alias("invalid_target_count"))


def invalid_time_counts(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("batch_id").agg(
        F.count_if(F.col(TIME).isNull()).cast("long").alias("invalid_time_rows"))


def high_missing(parsed: DataFrame, limit: float = settings.MAX_MISSING_RATIO) -> DataFrame:
    return missing_ratio(parsed, COLS, by=["batch_id"]).where(F.col("missing_ratio") > limit)


def invalid_target_count_job(spark: SparkSession, root: str) -> DataFrame:
    return invalid_target_counts(_batched(spark, root))


def invalid_time_count_job(spark: SparkSession, root: str) -> DataFrame:
    return invalid_time_counts(_batched(spark, root))


def high_missing_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return high_missing(_batched(spark, root))


def _verdict(rows, missing_cols, high_cols, dup, bad_time, bad_target,
             max_dup: float = settings.MAX_DUPLICATE_RATIO):
    return ((rows > 0) & (F.size(missing_cols) == 0) & (F.size(high_cols) == 0)
            & (dup <= max_dup) & (bad_time == 0) & (bad_target == 0))


def quality_reports(cleaned: CleanedFeed, required=settings.REQUIRED_COLUMNS,
                    limit: float = settings.MAX_MISSING_RATIO) -> DataFrame:
    """Two rows per batch (stage 'raw' and 'cleaned'): size, columns present,
    absent required columns, columns above the missing limit (share
    descending, then name), duplicate share, unreadable times, invalid
    labels and the verdict."""
    raw = cleaned.raw
    t = F.col(TARGET)
    bad_target = F.count_if(t.isNotNull() & ~t.isin(*settings.ALLOWED_TARGET_VALUES))

    def high_list(prefix: str, present=None):
        items = []
        for c in COLS:
            share = F.col(f"{prefix}{c}")
            cond = share > limit if present is None else (share > limit) & present(c)
            items.append(F.when(cond, F.struct((-share).alias("neg"), F.lit(c).alias("name"))))
        arr = F.array_sort(F.filter(F.array(*items), lambda x: x.isNotNull()))
        return F.transform(arr, lambda x: x["name"])

    raw_aggs = [F.count("*").alias("rows"),
                F.count_distinct(F.struct(*[F.col(c) for c in COLS])).alias("distinct_rows"),
                F.count_if(F.col(TIME).isNull()).alias("invalid_time_rows"),
                bad_target.alias("invalid_target_count"),
                *[F.avg(F.col(c).isNull().cast("double")).alias(f"m_{c}") for c in COLS]]
    r = raw.groupBy("batch_id").agg(*raw_aggs)
    r_dup = F.coalesce(F.try_divide(F.col("rows") - F.col("distinct_rows"), F.col("rows")), F.lit(0.0))
    lacking = F.array(*[F.lit(c) for c in COLS if c in cleaned.absent and c in required]).cast("array<string>")
    raw_rep = r.select(
        "batch_id", F.lit("raw").alias("stage"), F.col("rows").cast("long"),
        F.lit(len(COLS) - len(cleaned.absent)).alias("columns"), lacking.alias("missing_columns"),
        high_list("m_", lambda c: F.lit(c not in cleaned.absent)).alias("high_missing_columns"), r_dup.alias("duplicate_ratio"),
        F.col("invalid_time_rows").cast("long"), F.col("invalid_target_count").cast("long"))

    rows = cleaned.rows
    c_aggs = [F.count("*").alias("rows"),
              F.count_distinct(F.struct(*[F.col(c) for c in COLS])).alias("distinct_rows"),
              F.count_if(F.col(TIME).isNull()).alias("invalid_time_rows"),
              bad_target.alias("invalid_target_count"),
              *[F.avg(F.col(c).isNull().cast("double")).alias(f"m_{c}") for c in COLS]]
    c = rows.groupBy("batch_id").agg(*c_aggs).join(cleaned.stats.select(
        "batch_id", *[f"{x}__dropped" for x in COLS]), "batch_id")

    def present(col: str):
        return ~F.col(f"{col}__dropped")

    c_dup = F.coalesce(F.try_divide(F.col("rows") - F.col("distinct_rows"), F.col("rows")), F.lit(0.0))
    kept = sum((F.when(present(x), 1).otherwise(0) for x in COLS), F.lit(0))
    missing = dropped_list(COLS, pick=lambda x: x in required)
    cleaned_rep = c.select(
        "batch_id", F.lit("cleaned").alias("stage"), F.col("rows").cast("long"),
        kept.cast("int").alias("columns"), missing.alias("missing_columns"),
        high_list("m_", present).alias("high_missing_columns"), c_dup.alias("duplicate_ratio"),
        F.col("invalid_time_rows").cast("long"), F.col("invalid_target_count").cast("long"))
    both = raw_rep.unionByName(cleaned_rep)
    return both.withColumn("is_acceptable", _verdict(
        F.col("rows"), F.col("missing_columns"), F.col("high_missing_columns"),
        F.col("duplicate_ratio"), F.col("invalid_time_rows"), F.col("invalid_target_count")))


def batch_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality reports of every batch, appended to the quality history."""
    return recorded(spark, root, quality_reports(stage_feed(spark, root)), "quality")


def schema_checks(cleaned: CleanedFeed, required=settings.REQUIRED_COLUMNS) -> DataFrame:
    """Per batch and feed column: required, still present after cleaning, and its type."""
    types = {f.name: f.dataType.simpleString().upper() for f in cleaned.rows.schema.fields}
    structs = [F.struct(F.lit(c).alias("column_name"), F.lit(c in required).alias("required"),
                        (~F.col(f"{c}__dropped")).alias("present"),
                        F.when(~F.col(f"{c}__dropped"), F.lit(types[c])).alias("data_type"))
               for c in COLS]
    return cleaned.stats.select("batch_id", F.inline(F.array(*structs)))


def schema_check_job(spark: SparkSession, root: str) -> DataFrame:
    return schema_checks(stage_feed(spark, root))


# ------------------------------------------------------------ cleaning

def drop_duplicate_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole feed with exact repeated rows collapsed to one."""
    return read_feed(spark, root).dropDuplicates()


def drop_sparse_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return sparse_column_decisions(stage_feed(spark, root).stats, COLS)


def fill_missing_values_job(spark: SparkSession, root: str) -> DataFrame:
    cleaned = stage_feed(spark, root)
    return fill_values(cleaned.stats, cleaned.raw, COLS)


def clean_batches_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows of every batch, as written to the cleaned copy per batch."""
    return stage_feed(spark, root).rows.select(*COLS, "batch_id")


def cleaning_reports(cleaned: CleanedFeed) -> DataFrame:
    """Per batch: rows before and after, duplicates removed, columns dropped
    and filled (table order) and nulls left in the cleaned batch."""
    num, txt, _ = column_kinds(cleaned.raw, COLS)
    before = cleaned.raw.groupBy("batch_id").agg(F.count("*").alias("rows_before"))
    nulls = cleaned.rows.join(cleaned.stats.select("batch_id", *[f"{c}__dropped" for c in COLS]),
                              "batch_id").groupBy("batch_id").agg(
        sum((F.count_if(F.col(c).isNull() & ~F.col(f"{c}__dropped")) for c in COLS), F.lit(0))
        .alias("remaining_missing_total"))
    return (cleaned.stats.join(before, "batch_id").join(nulls, "batch_id").select(
        "batch_id", F.col("rows_before").cast("long"), F.col("rows_after").cast("long"),
        (F.col("rows_before") - F.col("rows_after")).cast("long").alias("duplicates_removed"),
        dropped_list(COLS).alias("dropped_columns"),
        dropped_list(COLS, pick=lambda c: c in num, kept=True).alias("filled_numeric_columns"),
        dropped_list(COLS, pick=lambda c: c in txt, kept=True).alias("filled_categorical_columns"),
        F.col("remaining_missing_total").cast("long")))


def cleaning_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaning reports of every batch, appended to the cleaning history."""
    return recorded(spark, root, cleaning_reports(stage_feed(spark, root)), "cleaning")


# ------------------------------------------------------------ storage

def write_batches(df: DataFrame, path: str) -> None:
    """Write rows partitioned by ``batch_id``, replacing only the batches present.

    Dynamic partition overwrite makes the write idempotent per batch: a
    replayed batch replaces its own partition and leaves the others alone.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def archive_batches_job(spark: SparkSession, root: str) -> DataFrame:
    """Keep a raw and a cleaned copy of every batch in the feed's archive; report rows stored.

    A batch that is archived again replaces its own copies alone.
    """
    staged = stage_feed(spark, root)
    archive = state_dir(spark, "archive", root)
    write_batches(staged.received, os.path.join(archive, "raw"))
    write_batches(staged.rows, os.path.join(archive, "cleaned"))
    raw_n = staged.raw.groupBy("batch_id").agg(F.count("*").alias("raw_rows"))
    clean_n = staged.rows.groupBy("batch_id").agg(F.count("*").alias("cleaned_rows"))
    return raw_n.join(clean_n, "batch_id", "left").select(
        "batch_id", F.col("raw_rows").cast("long"),
        F.coalesce(F.col("cleaned_rows"), F.lit(0)).cast("long").alias("cleaned_rows"))


# ------------------------------------------------------------ accumulation and drift

def accumulate_latest_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Load all cleaned batches into the accumulated table of the feed; return the latest row of each order.

    The table lasts between runs.  A batch replaces its own rows alone, so a
    replay changes nothing.
    """
    table = AccumulatedTable(state_dir(spark, "accumulated", root), KEY, COLS)
    cleaned = clean_staged(spark, root, run_dir(spark, "accumulate"))
    table.load(cleaned.rows, cleaned.received)
    newest = cleaned.received.agg(F.max(batch_number())).first()[0]
    return table.latest(spark, newest or 0)


def target_drift(cleaned: CleanedFeed, ref: DataFrame | None = None) -> DataFrame:
    """Per batch: mean label, mean label of the accumulated table before it,
    and their absolute difference (0 for the first batch).  ``ref`` are the
    reference statistics, if they are known already."""
    cur = cleaned.rows.groupBy("batch_id").agg(F.avg(TARGET).alias("current_target_ratio"))
    ref = ref or reference_stats(cleaned.rows, KEY, [TARGET])
    out = cur.withColumn("batch_no", batch_number()).join(ref, "batch_no", "left")
    reference = F.coalesce(F.col(f"ref_mean_{TARGET}"), F.col("current_target_ratio"))
    return out.select("batch_id", "current_target_ratio", reference.alias("reference_target_ratio"),
                      F.abs(F.col("current_target_ratio") - reference).alias("target_ratio_change"))


def feature_drift(cleaned: CleanedFeed, cols=settings.DRIFT_COLUMNS, ref: DataFrame | None = None) -> DataFrame:
    """Per batch after the first and kept drift column: standardised shift of
    the batch mean against the accumulated table before it."""
    cur = cleaned.rows.groupBy("batch_id").agg(*[F.avg(c).alias(f"cur_{c}") for c in cols])
    ref = ref or reference_stats(cleaned.rows, KEY, cols)
    joined = (cur.withColumn("batch_no", batch_number())
              .join(ref, "batch_no", "inner")
              .join(cleaned.stats.select("batch_id", *[f"{c}__dropped" for c in cols]), "batch_id")
              .where(F.col("ref_rows") > 0))
    structs = []
    for c in cols:
        mean, std, now = F.col(f"ref_mean_{c}"), F.col(f"ref_std_{c}"), F.col(f"cur_{c}")
        shift = F.coalesce(F.try_divide(F.abs(now - mean), F.when(std > 0, std)), F.lit(0.0))
        structs.append(F.when(~F.col(f"{c}__dropped"), F.struct(
            F.lit(c).alias("column_name"), now.alias("current_mean"), mean.alias("reference_mean"),
            std.alias("reference_std"), shift.alias("standardized_shift"))))
    return joined.select("batch_id", F.inline(F.filter(F.array(*structs), lambda s: s.isNotNull())))


def target_drift_by_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """Target drift of every batch, appended to the drift history."""
    return recorded(spark, root, target_drift(stage_feed(spark, root)), "target_drift")


def feature_drift_by_batch_job(spark: SparkSession, root: str) -> DataFrame:
    return feature_drift(stage_feed(spark, root))


# ------------------------------------------------------------ masking

def mask_feature_values_job(spark: SparkSession, root: str, rate: float = 0.03,
                            seed: int = settings.RANDOM_SEED,
                            cols=("product_category_name_english", "payment_type_main",
                                  "freight_value_sum")) -> DataFrame:
    """A copy of the feed with exactly ``floor(n * rate)`` values of each
    chosen column blanked.  Rows are identified by their feed position, which
    is written once so the several passes of the selection reuse it."""
    staged = os.path.join(run_dir(spark, "mask"), "with_position")
    feed_batches(read_feed(spark, root)).select(*COLS, "position").write.parquet(staged)
    with_pos = spark.read.parquet(staged)
    return mask_values(with_pos, list(cols), rate, seed, "position").select(*COLS)
