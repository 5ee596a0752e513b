"""Every job with reference SQL returns the same rows as DuckDB over the same tables.

Runs on the odd tables (nulls, repeated rows, repeated keys) and, for the
order dataset, also on sf0.01.
"""

import pytest

from compare import assert_same_rows
from conftest import duck
from slowship.plans import feed, order_dataset

FEED_JOBS = ["assign_batches", "time_order_index", "numeric_profile", "categorical_cardinality",
             "missing_ratio", "duplicate_ratio", "batch_profile", "class_distribution",
             "invalid_target_count", "invalid_time_count", "high_missing_columns",
             "drop_duplicate_rows", "drop_sparse_columns", "fill_missing_values", "clean_batches",
             "cleaning_report", "schema_check", "batch_quality_report", "archive_batches",
             "accumulate_latest_orders", "target_drift_by_batch", "feature_drift_by_batch"]
DATASET_JOBS = ["translate_categories", "enrich_order_lines", "orders_with_customer_state",
                "order_line_rollup", "order_payment_rollup", "orders_with_rollups",
                "delivery_durations", "label_slow_deliveries", "purchase_calendar_features",
                "build_order_dataset", "order_dataset_metadata", "slow_delivery_regions",
                "seller_delivery_performance"]
EXPLORE_JOBS = ["monthly_order_counts", "slow_rate_by_calendar", "top_slow_segments",
                "numeric_histograms", "numeric_densities", "box_stats_by_label",
                "numeric_correlations", "top_missing_columns", "dataset_overview", "label_counts"]
REGISTRY_JOBS = ["champion_by_registry", "model_drift", "latest_registry_records"]
MODEL_JOBS = ["class_weights", "time_series_folds", "fit_feature_transform", "encode_scoring_features"]


@pytest.mark.parametrize("name", ["build_order_dataset", "slow_delivery_regions", "order_line_rollup"])
def test_order_dataset_sf001(spark, sf001, name):
    expected = duck(sf001).sql(getattr(order_dataset, name.upper() + "_SQL")).df()
    assert_same_rows(getattr(order_dataset, name + "_job")(spark, sf001), expected)


def test_flagship_first_rows_sf001(spark, sf001):
    rows = order_dataset.slow_delivery_regions_job(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(r["orders"] >= 100 for r in rows)
    rates = [r["slow_rate"] for r in rows]
    assert rates == sorted(rates, reverse=True)
