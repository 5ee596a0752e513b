"""Reference SQL for the feed jobs, run by DuckDB over the same tables
(registered as views under their names).  Each constant states what the job
of the same name returns, written independently of the Spark plan, so the
tests can compare the two.  The SQL ranks, deduplicates and rebuilds the
accumulated table per batch by brute force; it is a check, not a design.
"""

from __future__ import annotations

from slowship import settings

COLS = settings.FEED_COLUMNS
NUM = settings.NUMERIC_COLUMNS
TXT = settings.TEXT_COLUMNS
REQ = settings.REQUIRED_COLUMNS
TIME = settings.TIME_COLUMN

_TIME_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
PARSE_TIME = (f"CASE WHEN regexp_full_match({TIME}, '{_TIME_RE}') "
          f"THEN try_strptime({TIME}, '%Y-%m-%d %H:%M:%S') END")
_TIES = ", ".join(f"{c} ASC NULLS FIRST" for c in COLS if c != "order_id")
_COLLIST = ", ".join(COLS)
_PCOLS = ", ".join(c if c != TIME else f"_t AS {TIME}" for c in COLS)

# Every feed row with its feed position and batch id (raw columns).
ASSIGN_BATCHES_SQL = f"""
SELECT {_COLLIST}, position, printf('batch_%04d', position // {settings.BATCH_SIZE} + 1) AS batch_id
  FROM (SELECT *, row_number() OVER (ORDER BY _t ASC NULLS LAST, order_id ASC NULLS FIRST, {_TIES}) - 1
                  AS position
          FROM (SELECT *, {PARSE_TIME} AS _t FROM delivery_records))
"""

# Batches with the purchase time parsed; the base of every per-batch check.
_PARSED = f"""
(SELECT {_PCOLS}, position, batch_id
   FROM (SELECT *, {PARSE_TIME} AS _t FROM ({ASSIGN_BATCHES_SQL})))
"""

TIME_ORDER_INDEX_SQL = """
SELECT order_id, order_purchase_timestamp,
       row_number() OVER (ORDER BY order_purchase_timestamp ASC NULLS LAST, order_id) - 1 AS position
  FROM shop_orders
"""


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


NUMERIC_PROFILE_SQL = f"WITH p AS {_PARSED}\n" + _union([
    f"SELECT batch_id, '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS std, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50, "
    f"quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max FROM p GROUP BY batch_id"
    for c in NUM])

CATEGORICAL_CARDINALITY_SQL = f"WITH p AS {_PARSED}\n" + _union([
    f"SELECT batch_id, '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values "
    f"FROM p GROUP BY batch_id" for c in TXT])

MISSING_RATIO_SQL = f"WITH p AS {_PARSED}\n" + _union([
    f"SELECT batch_id, '{c}' AS column_name, avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) "
    f"AS missing_ratio FROM p GROUP BY batch_id" for c in COLS])

_DISTINCT_PER_BATCH = f"(SELECT batch_id, count(*) AS distinct_rows FROM (SELECT DISTINCT batch_id, {_COLLIST} FROM p) GROUP BY batch_id)"

DUPLICATE_RATIO_SQL = f"""
WITH p AS {_PARSED}
SELECT r.batch_id, r.rows, d.distinct_rows, (r.rows - d.distinct_rows) / r.rows AS duplicate_ratio
  FROM (SELECT batch_id, count(*) AS rows FROM p GROUP BY batch_id) r
  JOIN {_DISTINCT_PER_BATCH} d USING (batch_id)
"""

BATCH_PROFILE_SQL = f"""
WITH p AS {_PARSED},
     m AS ({MISSING_RATIO_SQL.replace(f"WITH p AS {_PARSED}", "")})
SELECT r.batch_id, r.rows, 21 AS columns, r.time_min, r.time_max,
       (r.rows - d.distinct_rows) / r.rows AS duplicate_ratio, mm.max_missing_ratio
  FROM (SELECT batch_id, count(*) AS rows, min({TIME}) AS time_min, max({TIME}) AS time_max
          FROM p GROUP BY batch_id) r
  JOIN {_DISTINCT_PER_BATCH} d USING (batch_id)
  JOIN (SELECT batch_id, max(missing_ratio) AS max_missing_ratio FROM m GROUP BY batch_id) mm
       USING (batch_id)
"""

CLASS_DISTRIBUTION_SQL = f"""
WITH p AS {_PARSED}
SELECT batch_id, is_long_delivery, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY batch_id) AS share
  FROM p GROUP BY batch_id, is_long_delivery
"""

INVALID_TARGET_COUNT_SQL = f"""
WITH p AS {_PARSED}
SELECT batch_id, count(*) FILTER (WHERE is_long_delivery IS NOT NULL AND is_long_delivery NOT IN (0, 1))
       AS invalid_target_count
  FROM p GROUP BY batch_id
"""

INVALID_TIME_COUNT_SQL = f"""
WITH p AS {_PARSED}
SELECT batch_id, count(*) FILTER (WHERE {TIME} IS NULL) AS invalid_time_rows FROM p GROUP BY batch_id
"""

HIGH_MISSING_COLUMNS_SQL = f"""
SELECT * FROM ({MISSING_RATIO_SQL}) WHERE missing_ratio > {settings.MAX_MISSING_RATIO}
"""

DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM delivery_records"

# De-duplicated batches (first feed position kept) and their statistics.
_DEDUP = f"(SELECT batch_id, {_COLLIST}, min(position) AS position FROM p GROUP BY ALL)"
_STATS = ("(SELECT batch_id, count(*) AS rows_after, " + ", ".join(
    [f"avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) AS ns_{c}" for c in COLS]
    + [f"coalesce(quantile_cont({c}::DOUBLE, 0.5), 0.0) AS med_{c}" for c in NUM]
) + " FROM dd GROUP BY batch_id)")


def _dropped(c: str) -> str:
    return "FALSE" if c in REQ else f"(ns_{c} > {settings.DROP_COLUMNS_MISSING_RATIO})"


_CLEAN_BASE = f"WITH p AS {_PARSED}, dd AS {_DEDUP}, st AS {_STATS}\n"

DROP_SPARSE_COLUMNS_SQL = _CLEAN_BASE + _union([
    f"SELECT batch_id, '{c}' AS column_name, ns_{c} AS null_share, {_dropped(c)} AS dropped FROM st"
    for c in COLS])

FILL_MISSING_VALUES_SQL = _CLEAN_BASE + _union([
    f"SELECT batch_id, '{c}' AS column_name, "
    + (f"'{settings.CATEGORICAL_FILL_VALUE}'" if c in TXT else "NULL::VARCHAR") + " AS text_fill, "
    + (f"med_{c}" if c in NUM else "NULL::DOUBLE") + " AS numeric_fill "
    f"FROM st WHERE NOT {_dropped(c)}" for c in COLS])


def _clean_expr(c: str) -> str:
    if c in NUM:
        return f"CASE WHEN {_dropped(c)} THEN NULL ELSE coalesce(dd.{c}::DOUBLE, med_{c}) END AS {c}"
    if c in TXT:
        return (f"CASE WHEN {_dropped(c)} THEN NULL ELSE "
                f"coalesce(dd.{c}, '{settings.CATEGORICAL_FILL_VALUE}') END AS {c}")
    return f"dd.{c} AS {c}"


_CLEANED = ("(SELECT " + ", ".join(_clean_expr(c) for c in COLS)
            + ", batch_id, dd.position FROM dd JOIN st USING (batch_id))")

CLEAN_BATCHES_SQL = _CLEAN_BASE + f"SELECT {_COLLIST}, batch_id FROM {_CLEANED}"


def _list(cols: list[str]) -> str:
    items = ", ".join(f"CASE WHEN {cond} THEN '{c}' END" for c, cond in cols)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)" if cols else "[]::VARCHAR[]"


CLEANING_REPORT_SQL = _CLEAN_BASE + f"""
, cl AS {_CLEANED}
SELECT st.batch_id, b.rows_before, st.rows_after, b.rows_before - st.rows_after AS duplicates_removed,
       {_list([(c, _dropped(c)) for c in COLS])} AS dropped_columns,
       {_list([(c, f"NOT {_dropped(c)}") for c in NUM])} AS filled_numeric_columns,
       {_list([(c, f"NOT {_dropped(c)}") for c in TXT])} AS filled_categorical_columns,
       n.remaining AS remaining_missing_total
  FROM st
  JOIN (SELECT batch_id, count(*) AS rows_before FROM p GROUP BY batch_id) b USING (batch_id)
  JOIN (SELECT cl.batch_id, CAST(sum({" + ".join(f"CASE WHEN cl.{c} IS NULL AND NOT {_dropped(c)} THEN 1 ELSE 0 END" for c in COLS)}) AS BIGINT) AS remaining
          FROM cl JOIN st USING (batch_id) GROUP BY cl.batch_id) n USING (batch_id)
"""

_TYPES = {c: ("DOUBLE" if c in NUM else "TIMESTAMP_NTZ" if c == TIME else "STRING") for c in COLS}

SCHEMA_CHECK_SQL = _CLEAN_BASE + _union([
    f"SELECT batch_id, '{c}' AS column_name, {str(c in REQ).upper()} AS required, "
    f"NOT {_dropped(c)} AS present, CASE WHEN NOT {_dropped(c)} THEN '{_TYPES[c]}' END AS data_type FROM st"
    for c in COLS])


def _high_list(prefix: str, cond) -> str:
    items = ", ".join(
        f"CASE WHEN {prefix}{c} > {settings.MAX_MISSING_RATIO} AND {cond(c)} "
        f"THEN {{'neg': -{prefix}{c}, 'name': '{c}'}} END" for c in COLS)
    return f"list_transform(list_sort(list_filter([{items}], lambda x: x IS NOT NULL)), lambda x: x.name)"


_QUALITY_AGGS = ", ".join(
    ["count(*) AS rows",
     f"count(*) FILTER (WHERE {TIME} IS NULL) AS invalid_time_rows",
     "count(*) FILTER (WHERE is_long_delivery IS NOT NULL AND is_long_delivery NOT IN (0, 1)) AS invalid_target_count"]
    + [f"avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) AS m_{c}" for c in COLS])

BATCH_QUALITY_REPORT_SQL = _CLEAN_BASE + f"""
, cl AS {_CLEANED},
  ra AS (SELECT batch_id, {_QUALITY_AGGS} FROM p GROUP BY batch_id),
  rd AS (SELECT batch_id, count(*) AS distinct_rows FROM (SELECT DISTINCT batch_id, {_COLLIST} FROM p) GROUP BY batch_id),
  ca AS (SELECT batch_id, {_QUALITY_AGGS} FROM cl GROUP BY batch_id),
  cd AS (SELECT batch_id, count(*) AS distinct_rows FROM (SELECT DISTINCT batch_id, {_COLLIST} FROM cl) GROUP BY batch_id),
  rep AS (
    SELECT batch_id, 'raw' AS stage, rows, 21 AS columns, []::VARCHAR[] AS missing_columns,
           {_high_list("m_", lambda c: "TRUE")} AS high_missing_columns,
           (rows - distinct_rows) / rows AS duplicate_ratio, invalid_time_rows, invalid_target_count
      FROM ra JOIN rd USING (batch_id)
    UNION ALL
    SELECT batch_id, 'cleaned' AS stage, rows,
           {" + ".join(f"CASE WHEN {_dropped(c)} THEN 0 ELSE 1 END" for c in COLS)} AS columns,
           {_list([(c, _dropped(c)) for c in REQ])} AS missing_columns,
           {_high_list("m_", lambda c: f"NOT {_dropped(c)}")} AS high_missing_columns,
           (rows - distinct_rows) / rows AS duplicate_ratio, invalid_time_rows, invalid_target_count
      FROM ca JOIN cd USING (batch_id) JOIN st USING (batch_id))
SELECT *, rows > 0 AND len(missing_columns) = 0 AND len(high_missing_columns) = 0
          AND duplicate_ratio <= {settings.MAX_DUPLICATE_RATIO} AND invalid_time_rows = 0
          AND invalid_target_count = 0 AS is_acceptable
  FROM rep
"""

ARCHIVE_BATCHES_SQL = _CLEAN_BASE + """
SELECT b.batch_id, b.raw_rows, st.rows_after AS cleaned_rows
  FROM (SELECT batch_id, count(*) AS raw_rows FROM p GROUP BY batch_id) b JOIN st USING (batch_id)
"""

_BNO = "CAST(regexp_extract(batch_id, '([0-9]+)$', 1) AS BIGINT)"

ACCUMULATE_LATEST_ORDERS_SQL = _CLEAN_BASE + f"""
, cl AS {_CLEANED}
SELECT {", ".join(f"arg_max_null({c}, ({_BNO}, position)) AS {c}" if c != "order_id" else c for c in COLS)},
       arg_max_null(batch_id, ({_BNO}, position)) AS batch_id
  FROM cl GROUP BY order_id
"""

# For each batch b, the accumulated table over batches before b, rebuilt
# by brute force: one latest row per (b, order) among earlier batches.
_REFERENCE = f"""
, cl AS (SELECT *, {_BNO} AS bno FROM {_CLEANED}),
  bs AS (SELECT DISTINCT bno FROM cl),
  acc AS (SELECT bs.bno AS ref_for, cl.order_id,
                 {", ".join(f"arg_max_null(cl.{c}, (cl.bno, cl.position)) AS {c}" for c in NUM)}
            FROM bs JOIN cl ON cl.bno < bs.bno GROUP BY bs.bno, cl.order_id)
"""

TARGET_DRIFT_BY_BATCH_SQL = _CLEAN_BASE + _REFERENCE + """
SELECT c.batch_id, c.cur AS current_target_ratio, coalesce(r.ref, c.cur) AS reference_target_ratio,
       abs(c.cur - coalesce(r.ref, c.cur)) AS target_ratio_change
  FROM (SELECT batch_id, any_value(bno) AS bno, avg(is_long_delivery) AS cur FROM cl GROUP BY batch_id) c
  LEFT JOIN (SELECT ref_for, avg(is_long_delivery) AS ref FROM acc GROUP BY ref_for) r
         ON r.ref_for = c.bno
"""

FEATURE_DRIFT_BY_BATCH_SQL = _CLEAN_BASE + _REFERENCE + "\n" + _union([
    f"""SELECT c.batch_id, '{col}' AS column_name, c.cur AS current_mean, r.m AS reference_mean,
           r.s AS reference_std,
           CASE WHEN r.s IS NULL OR r.s = 0 THEN 0.0 ELSE abs(c.cur - r.m) / r.s END AS standardized_shift
      FROM (SELECT batch_id, any_value(bno) AS bno, avg({col}) AS cur FROM cl GROUP BY batch_id) c
      JOIN (SELECT ref_for, avg({col}) AS m, stddev_samp({col}) AS s FROM acc GROUP BY ref_for) r
        ON r.ref_for = c.bno
      JOIN st ON st.batch_id = c.batch_id
     WHERE NOT {_dropped(col)}""" for col in settings.DRIFT_COLUMNS])
