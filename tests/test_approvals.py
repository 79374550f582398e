"""Approval, outbox and reply jobs against their reference SQL, plus the write-back loop."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from freshprice.operators import decisions as d
from freshprice.plans import approvals
from freshprice.plans import reference_sql as sql
from freshprice.sources.schemas import DECISIONS, REPLIES
from freshprice.streaming import write_back

from tests.helpers import assert_same_rows

CASES = [
    (approvals.approval_processing, sql.APPROVAL_PROCESSING_SQL),
    (approvals.rejection_log, sql.REJECTION_LOG_SQL),
    (approvals.condition_outbox, sql.CONDITION_OUTBOX_SQL),
    (approvals.reply_reconciliation, sql.REPLY_RECONCILIATION_SQL),
    (approvals.approval_outcomes, sql.APPROVAL_OUTCOMES_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, query):
    assert_same_rows(job(spark, sf001), sf001, query)


@pytest.mark.parametrize("job,query", CASES[:1] + CASES[3:4], ids=["approvals_odd", "replies_odd"])
def test_job_matches_sql_on_odd_rows(spark, data_root, job, query):
    import os

    root = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, root), root, query)


def _t(sec):
    return dt.datetime(2026, 5, 20, 7, 0, sec, tzinfo=dt.timezone.utc)


def test_guardrail_and_dedupe_example(spark):
    rows = [
        (1, _t(0), "approve", "000000000000000001", None, Decimal("0.55"), None, None),
        (2, _t(1), "approve", "000000000000000001", None, Decimal("0.50"), None, None),
        (3, _t(2), "approve", "000000000000000001", None, Decimal("0.30"), None, None),
        (4, _t(3), "approve", "000000000000000001", None, Decimal("0.55"), None, None),
        (5, _t(4), "approve", "", None, Decimal("0.10"), None, None),
    ]
    out = {r["decision_id"]: r for r in d.process_approvals(spark.createDataFrame(rows, DECISIONS)).collect()}
    assert [out[i]["status"] for i in range(1, 6)] == [
        "manager_approval_required", "zmkd_queued", "already_applied", "manager_approval_required", "invalid",
    ]
    assert out[2]["store_id"] == "BE01" and len(out[2]["condition_record"]) == 10
    assert out[2]["valid_to"] == dt.date(2026, 5, 21) and out[3]["condition_record"] is None
    box = d.outbox(d.process_approvals(spark.createDataFrame(rows, DECISIONS))).collect()
    assert [(b["COND_VALUE"], b["VALID_FROM"], b["VALID_TO"]) for b in box] == [("50.00", "20260520", "20260521")]


def test_write_back_requeues_failed_keys(spark):
    item = "000000000000000007"
    rows = [
        (10, _t(0), "approve", item, "BE02", Decimal("0.30"), None, None),
        (11, _t(5), "approve", item, "BE02", Decimal("0.30"), None, None),
        (12, _t(9), "approve", item, "BE02", Decimal("0.30"), None, None),
    ]
    # Made-up ERP replies: the first record fails, the second is confirmed with a short number.
    replies = [
        (10, None, [("E", "VK", "001", "locked")]),
        (11, "12345", [("W", "VK", "002", "ok")]),
    ]
    out = d.write_back_loop(spark.createDataFrame(rows, DECISIONS), spark.createDataFrame(replies, REPLIES))
    got = {r["decision_id"]: r for r in out.collect()}
    assert [got[i]["status"] for i in (10, 11, 12)] == ["zmkd_queued", "zmkd_queued", "already_applied"]
    assert got[10]["erp_status"] == "failed" and got[10]["error_text"] == "VK/001: locked"
    assert got[11]["erp_status"] == "confirmed" and got[11]["confirmed_record"] == "0000012345"
    assert got[11]["attempt"] == 2


def test_live_approvals_are_settled_as_one_table(spark):
    rows = [(1, None, None, None, ["E"]), (2, "invalid", None, None, None), (3, None, 1, "7", []), (4, None, None, None, None)]
    known = spark.createDataFrame(rows, "decision_id long, guard string, ok int, rec_no string, errors array<string>")
    settled = write_back.settle(known.selectExpr("*", "'BE01' as store_id", "'a' as item_id", "date'2026-05-20' as day"))
    found = {r["decision_id"]: (r["status"], r["attempt"], r["rec_no"], r["errors"]) for r in settled.collect()}
    assert found == {
        1: ("failed", 1, None, ["E"]), 2: ("invalid", None, None, None),
        3: ("confirmed", 2, "7", []), 4: ("already_applied", None, None, None),
    }
