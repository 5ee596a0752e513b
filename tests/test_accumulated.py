"""The accumulated table between runs: replays, replaced batches, rejected batches and lost loads."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from slowship import settings
from slowship.operators.accumulate import arrival_spans, as_of, upsert_latest
from slowship.plans import audits, feed

SCHEMA = "order_id string, x long, batch_id string, position long"


def frame(spark, rows):
    return spark.createDataFrame([(o, x, f"batch_{b:04d}", p) for o, x, b, p in rows], SCHEMA)


def latest(table, spark, through=None):
    return sorted((r.order_id or "", r.x, int(r.batch_id[-4:])) for r in table.latest(spark, through).collect())


def test_spans_give_every_state(spark):
    rows = frame(spark, [("a", 1, 1, 0), ("a", 2, 1, 1), ("b", 3, 1, 2), ("a", 4, 3, 9), ("b", 5, 2, 5), (None, 6, 2, 6), (None, 7, 3, 8)])
    spans = arrival_spans(rows, "order_id", ["order_id", "x"])
    for batch in range(5):
        expected = upsert_latest(rows.where(F.substring("batch_id", -4, 4).cast("int") <= batch), "order_id", ["order_id", "x"])
        assert sorted(map(str, as_of(spans, batch).collect())) == sorted(map(str, expected.collect()))


@pytest.fixture(scope="module")
def records():
    return pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "delivery_records.parquet"))


def test_the_job_accumulates_a_feed_that_grows(spark, records, tmp_path):
    path = f"{tmp_path}/delivery_records.parquet"
    for size in (5200, 6000, 900):  # grows, then is replaced by a short one
        pq.write_table(records[:size], path)
        found = feed.accumulate_latest_orders_job(spark, str(tmp_path))
        expected = upsert_latest(feed.stage_feed(spark, str(tmp_path)).rows, "order_id", settings.FEED_COLUMNS)
        assert found.count() == expected.count() and found.exceptAll(expected).isEmpty()


def test_rejected_batches_stay_out(spark, records, tmp_path):
    rows = spark.createDataFrame(records[:10000].to_pylist(), feed.FEED_SCHEMA)
    batches = feed.feed_batches(rows)
    table = audits.gated_table(f"{tmp_path}/state")
    verdicts = audits.gate_batches(batches, f"{tmp_path}/run1", f"{tmp_path}/state")
    accepted = {r.batch_id for r in verdicts.where("is_acceptable").collect()}
    assert accepted == {r.batch_id for r in table.latest(spark).select("batch_id").distinct().collect()} and accepted
    emptied = batches.withColumn("payment_value_sum", F.when(F.col("batch_id") != "batch_0001", F.col("payment_value_sum"))).withColumn(
        "payments_count", F.when(F.col("batch_id") != "batch_0001", F.col("payments_count")))
    audits.gate_batches(emptied, f"{tmp_path}/run2", f"{tmp_path}/state")
    assert "batch_0001" not in {r.batch_id for r in table.latest(spark).select("batch_id").distinct().collect()}
