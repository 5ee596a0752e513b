"""Results of different runs and feeds stay apart; what the feed lacks is reported."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from slowship import settings
from slowship.functions.scalar import parse_feed_time
from slowship.operators.accumulate import reference_stats
from slowship.plans import feed


@pytest.fixture(scope="module")
def rows():
    return pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "delivery_records.parquet"))


def test_a_replaced_feed_replaces_the_results(spark, rows, tmp_path):
    path = f"{tmp_path}/delivery_records.parquet"
    pq.write_table(rows[:6000], path)
    cleaned = feed.clean_batches_job(spark, str(tmp_path))
    before = cleaned.count()
    assert feed.batch_profile_job(spark, str(tmp_path)).count() == feed.archive_batches_job(spark, str(tmp_path)).count() == 2
    pq.write_table(rows[:900], path)
    assert feed.batch_profile_job(spark, str(tmp_path)).count() == feed.archive_batches_job(spark, str(tmp_path)).count() == 1
    assert feed.cleaning_report_job(spark, str(tmp_path)).count() == 1
    assert cleaned.count() == before  # an earlier result is still readable


def test_an_absent_required_column_is_reported(spark, rows, tmp_path):
    pq.write_table(rows[:900].drop(["customer_state"]), f"{tmp_path}/delivery_records.parquet")
    reports = feed.batch_quality_report_job(spark, str(tmp_path)).collect()
    assert len(reports) == 2
    for r in reports:
        assert (r["missing_columns"], r["is_acceptable"]) == (["customer_state"], False)
        assert r["columns"] <= len(settings.FEED_COLUMNS) - 1 and "customer_state" not in r["high_missing_columns"]
    check = feed.schema_check_job(spark, str(tmp_path)).where("column_name = 'customer_state'").first()
    assert (check["required"], check["present"], check["data_type"]) == (True, False, None)


def test_a_constant_history_has_no_spread(spark):
    rows = [(f"o{i}", 0.3 if i < 1000 else 0.1, "batch_0001" if i < 1000 else "batch_0002", i) for i in range(1100)]
    stats = reference_stats(spark.createDataFrame(rows, "order_id string, x double, batch_id string, position long"), "order_id", ["x"])
    last = stats.where("batch_no = 2").first()
    assert last["ref_std_x"] == 0.0 and last["ref_mean_x"] == pytest.approx(0.3)


def test_a_time_with_a_line_break_is_unreadable(spark):
    texts = ["2022-01-05 10:00:00", "2022-01-05 10:00:00\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_feed_time(F.col("t")).isNull()).collect()
    assert [r[0] for r in rows] == [False, True]
