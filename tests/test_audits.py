"""Audit jobs against their reference SQL."""

import random
from datetime import datetime, timedelta

import pytest

from compare import assert_same_rows
from conftest import duck
from slowship.plans import audits
from slowship.plans.audits import seller_history

JOBS = ["source_integrity_audit", "late_arrival_report", "accept_or_quarantine_batches", "scoring_feature_drift", "seller_history_at_purchase"]


@pytest.mark.parametrize("name", JOBS)
def test_odd_tables(spark, odd, name):
    expected = duck(odd).sql(getattr(audits, name.upper() + "_SQL")).df()
    assert_same_rows(getattr(audits, name + "_job")(spark, odd), expected)


def test_seller_history_by_hand(spark):
    """A busy seller's line is cut into many blocks, some of them between equal times."""
    rng = random.Random(4)
    day = lambda n: datetime(2022, 1, 1) + timedelta(hours=12 * n)
    orders = [(f"o{i}", day(rng.randrange(60)), rng.choice([None, 1, 2, 9])) for i in range(300)] + [("none", None, None)]
    orders = [(o, at, at and wait and at + timedelta(hours=12 * wait)) for o, at, wait in orders]
    lines = [(o, s) for o, *_ in orders for s in rng.choices(["busy", "busy", "rare", None], k=2)]
    found = seller_history(
        spark.createDataFrame(orders, "order_id string, order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz"),
        spark.createDataFrame(lines, "order_id string, seller_id string"), block=7)
    got = {(r.order_id, r.seller_id): (r.prior_deliveries, r.prior_mean_days and round(r.prior_mean_days, 9), r.last_delivery) for r in found.collect()}
    expected = {}
    for o, at, _ in orders:
        for seller in {s for x, s in lines if x == o and s}:
            past = [(end, (end - start).total_seconds() / 86400) for x, start, end in orders if end and at and end < at and (x, seller) in lines]
            mean = round(sum(d for _, d in past) / len(past), 9) if past else None
            expected[o, seller] = (len(past), mean, max((e for e, _ in past), default=None))
    assert got == expected
