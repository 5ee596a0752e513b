"""Edge cases of the operators on small hand-built frames."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slowship import settings
from slowship.functions.scalar import calendar_features, equality_flag, parse_feed_time
from slowship.operators.accumulate import reference_stats, upsert_latest
from slowship.operators.cleaning import batch_cleaning_stats
from slowship.operators.joins import lookup_join
from slowship.operators.masking import mask_values
from slowship.operators.ordering import ordered_index, time_series_folds
from slowship.operators.registry import champions, model_drift
from slowship.operators.rollups import group_mode, item_rollup, mode_of
from slowship.plans.order_dataset import label_slow_deliveries


def test_mode_smallest_on_ties_and_nulls_ignored(spark):
    df = spark.createDataFrame([(1, v) for v in ["b", "a", "b", "a", None, None, None]] + [(2, None)],
                               "k int, v string")
    by_agg = {r["k"]: r["m"] for r in df.groupBy("k").agg(mode_of("v").alias("m")).collect()}
    assert by_agg == {1: "a", 2: None}
    by_counts = {r["k"]: r["v"] for r in group_mode(df, ["k"], "v").collect()}
    assert by_counts == {1: "a"}


def test_item_rollup_null_prices_sum_to_zero(spark):
    lines = spark.createDataFrame([("o1", None, None, None, None), ("o1", None, None, None, None)],
                                  "order_id string, price double, freight_value double, "
                                  "product_category_name_english string, seller_state string")
    r = item_rollup(lines).collect()[0]
    assert (r["items_count"], r["price_sum"], r["freight_value_sum"]) == (2, 0.0, 0.0)
    orders = spark.createDataFrame([("o1",), ("o2",)], "order_id string")
    joined = {x["order_id"]: x["price_sum"] for x in orders.join(item_rollup(lines), "order_id", "left").collect()}
    assert joined == {"o1": 0.0, "o2": None}


def test_lookup_join_null_safe(spark):
    left = spark.createDataFrame([(None,), ("a",)], "k string")
    right = spark.createDataFrame([(None, "N"), ("a", "A")], "k string, v string")
    got = sorted((r["k"] or "", r["v"]) for r in lookup_join(left, right, "k", ["v"], null_safe=True).collect())
    assert got == [("", "N"), ("a", "A")]
    plain = {r["k"]: r["v"] for r in lookup_join(left, right, "k", ["v"]).collect()}
    assert plain == {None: None, "a": "A"}


def test_label_threshold_textbook_and_constant(spark):
    d = spark.createDataFrame([(f"o{i}", float(v)) for i, v in enumerate([1, 2, 3, 10])],
                              "order_id string, delivery_time_days double")
    rows = label_slow_deliveries(d).collect()
    assert {r["threshold"] for r in rows} == {4.75}
    assert sorted(r["delivery_time_days"] for r in rows if r["is_long_delivery"] == 1) == [10.0]
    c = spark.createDataFrame([(f"o{i}", 3.0) for i in range(5)], "order_id string, delivery_time_days double")
    assert sum(r["is_long_delivery"] for r in label_slow_deliveries(c).collect()) == 0


def test_mask_exact_count_and_laws(spark):
    rows = [(i, f"c{i % 7}" if i % 11 else None, float(i)) for i in range(150)]
    df = spark.createDataFrame(rows, "position long, cat string, x double")
    out = mask_values(df, ["cat", "x"], 0.03, 42, "position")
    got = {r["position"]: r for r in out.collect()}
    assert len(got) == 150
    before_null = sum(1 for r in rows if r[1] is None)
    after_null = sum(1 for r in got.values() if r["cat"] is None)
    assert 4 - before_null <= after_null - before_null <= 4
    assert sum(1 for r in got.values() if r["x"] is None) == 4
    for p, c, x in rows:
        if got[p]["cat"] is not None:
            assert got[p]["cat"] == c
        if got[p]["x"] is not None:
            assert got[p]["x"] == x
    again = {r["position"]: r["x"] for r in mask_values(df, ["cat", "x"], 0.03, 42, "position").collect()}
    assert again == {p: r["x"] for p, r in got.items()}
    assert mask_values(df, ["x"], 0.0, 42, "position") is df


def test_equality_and_calendar(spark):
    df = spark.createDataFrame([(None, None, dt.datetime(2024, 1, 1, 5)), ("a", "a", dt.datetime(2024, 1, 7, 23))],
                               "a string, b string, t timestamp_ntz")
    cal = calendar_features("t")
    r = df.select(equality_flag("a", "b").alias("eq"), *[c.alias(n) for n, c in cal.items()]).collect()
    assert (r[0]["eq"], r[0]["purchase_dayofweek"], r[0]["is_weekend"], r[0]["purchase_hour"]) == (0, 0, 0, 5)
    assert (r[1]["eq"], r[1]["purchase_dayofweek"], r[1]["is_weekend"], r[1]["purchase_month"]) == (1, 6, 1, 1)


def test_strict_time_parsing(spark):
    # Made-up purchase times for the test; all but the first and last are deliberately malformed.
    texts = ["2022-01-05 10:00:00", "2022-13-45 10:00:00", "2022-02-30 10:00:00", "2022-1-5 10:00:00",
             " 2022-01-05 10:00:00", "", "not available", "31/12/2022 09:15", None, "2024-02-29 23:59:59"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r["t"] for r in df.select(parse_feed_time("s").alias("t")).collect()]
    assert got[0] == dt.datetime(2022, 1, 5, 10) and got[-1] == dt.datetime(2024, 2, 29, 23, 59, 59)
    assert all(g is None for g in got[1:-1])


def test_cleaning_limits(spark):
    # 5 rows: a column with exactly 3/5 = 0.6 nulls is kept; above is dropped;
    # a required column is kept even when entirely null.
    rows = [("b1", 1.0 if i < 2 else None, None if i < 4 else 1.0, None, v)
            for i, v in enumerate([1.0, 2.0, 3.0, 10.0, None])]
    df = spark.createDataFrame(rows, "batch_id string, keep60 double, drop80 double, price_sum double, x double")
    cols = ["keep60", "drop80", "price_sum", "x"]
    s = batch_cleaning_stats(df, cols).collect()[0]
    assert s["keep60__null_share"] == pytest.approx(0.6) and s["keep60__dropped"] is False
    assert s["drop80__dropped"] is True
    assert s["price_sum__dropped"] is False and s["price_sum__median"] == 0.0
    assert s["x__median"] == pytest.approx(2.5)


def test_upsert_later_arrival_wins(spark):
    rows = spark.createDataFrame([
        ("o1", dt.datetime(2022, 5, 1), 1.0, "batch_0001", 10),
        ("o1", dt.datetime(2022, 1, 1), 0.0, "batch_0002", 3),
        ("o2", dt.datetime(2022, 1, 1), 1.0, "batch_0001", 1),
        ("o2", dt.datetime(2022, 1, 1), 0.0, "batch_0001", 2)],
        "order_id string, t timestamp_ntz, y double, batch_id string, position long")
    got = {r["order_id"]: (r["y"], r["batch_id"]) for r in upsert_latest(rows, "order_id", ["order_id", "t", "y"]).collect()}
    assert got == {"o1": (0.0, "batch_0002"), "o2": (0.0, "batch_0001")}


def test_reference_constant_or_single_row_history(spark):
    rows = spark.createDataFrame([
        ("o1", 0.1, "batch_0001", 0), ("o2", 0.1, "batch_0001", 1), ("o3", 5.0, "batch_0002", 2),
        ("o4", 7.0, "batch_0003", 3)], "order_id string, x double, batch_id string, position long")
    ref = {r["batch_no"]: r for r in reference_stats(rows, "order_id", ["x"]).collect()}
    assert ref[2]["ref_std_x"] == 0.0 and ref[2]["ref_mean_x"] == pytest.approx(0.1)
    one = spark.createDataFrame([("o1", 3.0, "batch_0001", 0), ("o2", 4.0, "batch_0002", 1)],
                                "order_id string, x double, batch_id string, position long")
    ref1 = {r["batch_no"]: r for r in reference_stats(one, "order_id", ["x"]).collect()}
    assert ref1[2]["ref_std_x"] is None and ref1[1]["ref_rows"] == 0


def test_ordered_index_matches_sort_and_ignores_partitioning(spark):
    import random
    rnd = random.Random(3)
    rows = [(dt.datetime(2022, 1, 1) + dt.timedelta(hours=rnd.randint(0, 50)) if rnd.random() > 0.1 else None,
             f"{rnd.randint(0, 30):02x}", rnd.randint(0, 3)) for _ in range(500)]
    df = spark.createDataFrame(rows, "t timestamp_ntz, k string, z int")
    want = sorted(rows, key=lambda r: (r[0] is None, r[0] or dt.datetime.min, r[1], r[2]))
    for parts in (1, 7):
        got = ordered_index(df.repartition(parts), "t", "k", ["z"], num_partitions=5).orderBy("position").collect()
        assert [r["position"] for r in got] == list(range(500))
        assert [(r["t"], r["k"], r["z"]) for r in got] == want


def test_folds_eleven_rows(spark):
    df = spark.range(11).withColumnRenamed("id", "position")
    got = time_series_folds(df, "position", 4).collect()
    tests = {f: sorted(r["position"] for r in got if r["fold"] == f and r["role"] == "test") for f in range(4)}
    assert tests == {0: [3, 4], 1: [5, 6], 2: [7, 8], 3: [9, 10]}
    for f in range(4):
        train = [r["position"] for r in got if r["fold"] == f and r["role"] == "train"]
        assert max(train) < min(tests[f])
    with pytest.raises(ValueError):
        time_series_folds(spark.range(4).withColumnRenamed("id", "position"), "position", 4)


def test_champion_latest_wins_ties_and_drift(spark):
    df = spark.createDataFrame([("r", "v001", 0.5), ("r", "v002", 0.5), ("r", "v003", None),
                                ("r", "v003", None), ("r", "v004", 0.4)],
                               "registry string, version string, f1 double")
    c = champions(df, F.col("f1")).collect()[0]
    assert (c["champion_version"], c["versions"], c["promotions"]) == ("v002", 4, 2)
    d = {r["version"]: r for r in model_drift(df, F.col("f1")).collect()}
    assert d["v001"]["metric_drop"] == 0.0 and d["v001"]["is_model_drift"] is False
    assert d["v003"]["metric_drop"] is None and d["v003"]["is_model_drift"] is False
    assert d["v004"]["metric_drop"] == pytest.approx(0.1) and d["v004"]["is_model_drift"] is True


def test_quality_verdict_limits_are_inclusive(spark):
    from slowship.plans.feed import _verdict
    empty = F.array().cast("array<string>")
    row = spark.range(1).select(
        _verdict(F.lit(20), empty, empty, F.lit(0.05), F.lit(0), F.lit(0)).alias("at_limit"),
        _verdict(F.lit(0), empty, empty, F.lit(0.0), F.lit(0), F.lit(0)).alias("no_rows"),
        _verdict(F.lit(20), empty, empty, F.lit(0.051), F.lit(0), F.lit(0)).alias("over")).first()
    assert (row["at_limit"], row["no_rows"], row["over"]) == (True, False, False)
    # A column missing exactly 0.35 of its values is not listed as too sparse.
    from slowship.plans.feed import high_missing
    rows = [("batch_0001",) + tuple(None if (c == "price_sum" and i < 7) else 1 for c in settings.FEED_COLUMNS)
            for i in range(20)]
    schema = "batch_id string, " + ", ".join(f"{c} int" for c in settings.FEED_COLUMNS)
    assert high_missing(spark.createDataFrame(rows, schema)).count() == 0


def test_invalid_target_and_time_counts(spark):
    from slowship.plans.feed import invalid_target_counts, invalid_time_counts
    # Made-up rows for the test: an invalid label and a deliberately unreadable time.
    df = spark.createDataFrame([("batch_0001", 0, "2022-01-01 00:00:00"), ("batch_0001", 1, "junk"),
                                ("batch_0001", 2, None), ("batch_0001", None, "2022-01-02 00:00:00")],
                               "batch_id string, is_long_delivery int, order_purchase_timestamp string")
    parsed = df.withColumn("order_purchase_timestamp", parse_feed_time("order_purchase_timestamp"))
    assert invalid_target_counts(parsed).first()["invalid_target_count"] == 1
    assert invalid_time_counts(parsed).first()["invalid_time_rows"] == 2
