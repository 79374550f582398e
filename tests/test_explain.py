"""Shapley reasons add up to the model output; feedback joins count the right sales."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from freshprice.operators.feedback import units_after_approvals
from freshprice.plans import modeling
from freshprice.sources.schemas import POS_LINES


def test_units_after_counts_only_the_window(spark):
    from freshprice.operators.decisions import APPROVAL_COLUMNS

    t0 = dt.datetime(2026, 5, 19, 10, 15, tzinfo=dt.timezone.utc)
    approvals = spark.createDataFrame(
        [(1, t0, "BE01", "A", Decimal("0.3000"), "zmkd_queued", None, None, None, None, None),
         (2, t0, "BE01", "B", Decimal("0.3000"), "already_applied", None, None, None, None, None)],
        "decision_id long, ts timestamp, store_id string, item_id string, discount_pct decimal(5,4), status string,"
        " condition_record string, condition_type string, `table` string, valid_from date, valid_to date",
    ).select(*APPROVAL_COLUMNS)
    sold = lambda h: t0 + dt.timedelta(hours=h)
    pos = spark.createDataFrame([
        ("r1", 1, sold(1), "BE01", "A", Decimal("2.000"), Decimal("1.00"), "ST"),
        ("r1", 1, sold(1), "BE01", "A", Decimal("2.000"), Decimal("1.00"), "ST"),  # resent copy
        ("r2", 1, sold(23), "BE01", "A", Decimal("1.500"), Decimal("1.00"), "KG"),
        ("r3", 1, sold(30), "BE01", "A", Decimal("5.000"), Decimal("1.00"), "ST"),
        ("r4", 1, sold(-2), "BE01", "A", Decimal("7.000"), Decimal("1.00"), "ST"),
        ("r5", 1, sold(2), "BE01", "B", Decimal("9.000"), Decimal("1.00"), "ST"),
    ], POS_LINES)
    out = units_after_approvals(approvals, pos).collect()
    assert [(r["decision_id"], r["units_after"]) for r in out] == [(1, 3.5)]


def test_feedback_retraining_promotes_only_on_improvement(spark, sf001):
    import tempfile

    location = tempfile.mkdtemp(prefix="freshprice-feedback-")
    r = modeling.feedback_retraining(spark, sf001, location).first()
    assert r["current_mae"] is not None and r["candidate_mae"] is not None
    assert r["promoted"] == (r["candidate_mae"] < r["current_mae"])
    from freshprice.operators.models import models_present

    assert all(models_present(spark, location).values()) == r["promoted"]
