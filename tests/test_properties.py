"""Properties of the pricing and approval rules over generated inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from freshprice.operators import decisions as dec
from freshprice.operators.pricing import recommend_prices
from freshprice.sources.schemas import DECISIONS

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 5, 20, 6, 0, tzinfo=UTC)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

LEDGER = ("item_id string, store_id string, uom string, current_price decimal(15,2), stock decimal(23,3), "
          "shelf_life_hours long, sales_velocity_7d double")


@SLOW
@given(st.lists(st.tuples(st.integers(-10, 200), st.decimals("0.01", "500", places=2)), min_size=1, max_size=40))
def test_tier_discount_in_range_and_not_rising_with_hours(spark, rows):
    df = spark.createDataFrame(
        [(f"I{i}", "BE01", "ST", p, Decimal("1"), h, 5.0) for i, (h, p) in enumerate(rows)], LEDGER
    )
    out = sorted((r["hours_to_close"], r["discount_pct"], r["recommended_price"], r["current_price"])
                 for r in recommend_prices(df, AS_OF).collect())
    assert len(out) == sum(1 for h, _ in rows if h < 96)
    for h, d, price, current in out:
        assert 0.0 <= d <= 0.5
        assert price <= current
    discounts = [d for _, d, _, _ in out]
    assert all(a >= b for a, b in zip(discounts, discounts[1:]))


@SLOW
@given(st.lists(
    st.tuples(st.sampled_from(["A", "B", "", None]), st.sampled_from(["BE01", "be01", None]),
              st.integers(0, 3), st.sampled_from([Decimal("0.2"), Decimal("0.5"), Decimal("0.55"), None]),
              st.sampled_from([True, False, None]), st.sampled_from(["approve", "APPROVE", "reject", None])),
    min_size=1, max_size=40))
def test_one_queued_approval_per_key(spark, rows):
    data = [(i, AS_OF + dt.timedelta(hours=day * 24 + (i % 5)), action, item, store, disc, override, None)
            for i, (item, store, day, disc, override, action) in enumerate(rows)]
    out = dec.process_approvals(spark.createDataFrame(data, DECISIONS)).collect()
    assert len(out) == sum(1 for r in rows if r[5] == "approve")
    queued = [(r["store_id"], r["item_id"], r["valid_from"]) for r in out if r["status"] == "zmkd_queued"]
    assert len(queued) == len(set(queued))
    override = {i: rows[i][4] for i in range(len(rows))}
    for r in out:
        if r["status"] in ("zmkd_queued", "already_applied"):
            assert r["item_id"] and r["discount_pct"] is not None
            assert r["discount_pct"] <= Decimal("0.5") or override[r["decision_id"]] is True
        assert (r["condition_record"] is not None) == (r["status"] == "zmkd_queued")


def test_process_approvals_is_deterministic(spark, sf001):
    from freshprice.sources import tables

    a = dec.process_approvals(tables.decisions(spark, sf001)).collect()
    b = dec.process_approvals(tables.decisions(spark, sf001)).collect()
    assert sorted(a) == sorted(b)
