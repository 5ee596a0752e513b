"""Approximate queries stay within their stated error bounds of the exact ones."""

import numpy as np

from slowship import settings
from slowship.plans import feed, order_dataset


def test_approx_profile_within_bounds(spark, odd):
    approx = {(r["batch_id"], r["column_name"]): r for r in feed.approx_batch_profile_job(spark, odd).collect()}
    parsed = feed._batched(spark, odd).toPandas()
    assert len(approx) == parsed["batch_id"].nunique() * len(settings.FEED_COLUMNS)
    for (bid, col), r in approx.items():
        values = parsed.loc[parsed["batch_id"] == bid, col].dropna()
        assert r["count"] == len(values)
        exact = values.nunique()
        assert abs(r["distinct_values"] - exact) <= 0.05 * exact + 1e-9
        if col in settings.NUMERIC_COLUMNS and len(values):
            v = np.sort(values.to_numpy(dtype=float))
            n = len(v)
            for q, got in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
                assert got in set(v)
                lo, hi = np.searchsorted(v, got, "left"), np.searchsorted(v, got, "right") - 1
                target = q * (n - 1)
                assert lo - 0.01 * n <= target <= hi + 0.01 * n
        else:
            assert r["q25"] is None and r["q50"] is None and r["q75"] is None


def test_approx_threshold_rank_bound(spark, sf001):
    r = order_dataset.approx_delivery_threshold_job(spark, sf001).first()
    d = np.sort(order_dataset.delivery_durations_job(spark, sf001).toPandas()["delivery_time_days"].to_numpy())
    n = len(d)
    assert r["n"] == n and r["threshold_approx"] in set(d)
    lo, hi = np.searchsorted(d, r["threshold_approx"], "left"), np.searchsorted(d, r["threshold_approx"], "right") - 1
    target = 0.75 * (n - 1)
    assert lo - 0.001 * n <= target <= hi + 0.001 * n
    assert r["positives"] == int((d > r["threshold_approx"]).sum())


def test_mask_job_laws(spark, odd):
    src = feed.read_feed(spark, odd).toPandas()
    out = feed.mask_feature_values_job(spark, odd).toPandas()
    n = len(src)
    k = int(n * 0.03)
    assert len(out) == n and list(out.columns) == settings.FEED_COLUMNS
    for c in ["product_category_name_english", "payment_type_main", "freight_value_sum"]:
        before, after = src[c].isna().sum(), out[c].isna().sum()
        assert k - before <= after - before <= k
    untouched = [c for c in settings.FEED_COLUMNS
                 if c not in ("product_category_name_english", "payment_type_main", "freight_value_sum")]
    def ordered(df):
        return df.sort_values(untouched, na_position="first").reset_index(drop=True)[untouched]
    assert ordered(src).fillna(-1).equals(ordered(out).fillna(-1))
