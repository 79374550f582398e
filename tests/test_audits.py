"""Change state, write-off and audit jobs against their reference SQL."""

from __future__ import annotations

import pytest

from freshprice.plans import audits
from freshprice.plans import reference_sql as sql

from tests.helpers import assert_same_rows, duckdb_rows

CASES = [
    (audits.current_stock_state, sql.CURRENT_STOCK_STATE_SQL),
    (audits.current_expiry_state, sql.CURRENT_EXPIRY_STATE_SQL),
    (audits.expired_on_shelf, sql.EXPIRED_ON_SHELF_SQL),
    (audits.markdown_exposure, sql.MARKDOWN_EXPOSURE_SQL),
    (audits.price_fallback_report, sql.PRICE_FALLBACK_REPORT_SQL),
    (audits.unit_conflicts, sql.UNIT_CONFLICTS_SQL),
    (audits.price_corrections, sql.PRICE_CORRECTIONS_SQL),
    (audits.daily_price_history, sql.DAILY_PRICE_HISTORY_SQL),
    (audits.feed_quality_report, sql.FEED_QUALITY_REPORT_SQL),
    (audits.late_arrivals, sql.LATE_ARRIVALS_SQL),
    (audits.price_batch_ingest, sql.PRICE_BATCH_INGEST_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, query):
    assert_same_rows(job(spark, sf001), sf001, query)


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_current_state_on_odd_rows(spark, data_root, root_name):
    import os

    root = os.path.join(data_root, root_name)
    assert_same_rows(audits.current_stock_state(spark, root), root, sql.CURRENT_STOCK_STATE_SQL)
    assert_same_rows(audits.current_expiry_state(spark, root), root, sql.CURRENT_EXPIRY_STATE_SQL)


def test_active_items_within_tolerance(spark, sf001):
    got = {r["store_id"]: (r["items_approx"], r["locations"]) for r in audits.active_items_approx(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, f"SELECT WERKS, count(DISTINCT MATNR), count(*) FROM ({sql.CURRENT_STOCK_ALL_SQL}) "
                                 "WHERE LABST > 0 GROUP BY 1")
    assert len(got) == len(rows)
    for store, items, locations in rows:
        approx, locs = got[store]
        assert locs == locations
        assert approx == items if items < 100 else abs(approx - items) <= 0.05 * items


def test_ledger_quartiles_within_rank_tolerance(spark, sf001):
    ledger = duckdb_rows(sf001, sql.FRESHNESS_LEDGER_SQL)
    cols, rows = ledger
    by_store = {}
    for r in rows:
        by_store.setdefault(r[cols.index("store_id")], []).append(r[cols.index("shelf_life_hours")])
    out = audits.ledger_hours_quantiles_approx(spark, sf001).collect()
    assert len(out) == len(by_store)
    for r in out:
        values = sorted(by_store[r["store_id"]])
        n = len(values)
        assert r["n"] == n and r["q1"] <= r["median"] <= r["q3"]
        tol = max(1, 0.01 * n)
        for p, v in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - p * n) for k in ranks) <= tol + 1


def test_daily_sold_items_within_tolerance(spark, sf001):
    got = {(r["store_id"], r["day"]): r for r in audits.daily_sold_items_approx(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, """
        SELECT store_id, sold_at::DATE, count(DISTINCT item_id), count(DISTINCT receipt_id),
               count(DISTINCT (receipt_id, line_no)) FROM pos_lines GROUP BY 1, 2""")
    assert len(got) == len(rows)
    for store, day, items, receipts, lines in rows:
        r = got[(store, day)]
        assert r["lines"] == lines
        for approx, exact in ((r["items_approx"], items), (r["receipts_approx"], receipts)):
            assert approx == exact if exact < 100 else abs(approx - exact) <= 0.05 * exact
