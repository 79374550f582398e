"""Small hand-built inputs with values worked out by hand from the pricing rules.

All rows here are made up for the tests; times are UTC and the refresh time
is 2026-05-20 06:00 unless a case says otherwise.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from freshprice.operators import changes, decisions as dec, features
from freshprice.operators.intraday import intraday_markdown
from freshprice.operators.ledger import freshness_ledger
from freshprice.operators.pricing import apply_guardrails, recommend_prices
from freshprice.sources.schemas import (
    DECISIONS, EXPIRY_CHANGES, ITEM_FEATURES, PRICE_CONDITIONS, REPLIES, STOCK_CHANGES,
)

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 5, 20, 6, 0, tzinfo=UTC)
TODAY = AS_OF.date()
T0 = dt.datetime(2026, 5, 19, 8, 0, tzinfo=UTC)


def stock_row(item, qty, op="I", uom="ST", ts=T0, store="BE01", loc="0001"):
    return ("100", item, store, loc, D(str(qty)), D("0"), D("0"), uom, op, ts, ts)


def expiry_row(item, days, op="I", bin_="A-01", ts=T0, store="BE01"):
    vfdat = (TODAY + dt.timedelta(days=days)).strftime("%Y%m%d")
    return ("100", "001", "001", bin_, item, store, vfdat, D("1"), "ST", op, ts, ts)


def price_row(item, price, batch_days_ago=0, doc=1, store="BE01", kind="PR00"):
    batch = (TODAY - dt.timedelta(days=batch_days_ago)).isoformat()
    amount = None if price is None else D(str(price))
    return (f"{doc:010d}", "000010", "001", "01", kind, amount, "EUR", "ST", "20260101", "99991231",
            item, store, "1000", "10", T0, batch)


def ledger_of(spark, stock, expiry, prices, as_of=AS_OF):
    return freshness_ledger(
        spark.createDataFrame(prices, PRICE_CONDITIONS), spark.createDataFrame(stock, STOCK_CHANGES),
        spark.createDataFrame(expiry, EXPIRY_CHANGES), as_of,
    )


PIPELINE = [  # item, days to expiry, stock, price, hours, age, pressure, risk, discount, new price, confidence
    ("SKU-001", 0, 17, "2.99", 18, 0, 5.6856, 0.95, 0.40, "1.79", 0.97),
    ("SKU-002", 0, 8, "3.49", 18, 0, 2.2923, 0.95, 0.40, "2.09", 0.97),
    ("SKU-003", 0, 24, "3.99", 18, 0, 6.0150, 0.95, 0.40, "2.39", 0.97),
    ("SKU-004", 1, 12, "4.49", 42, 1, 2.6726, 0.75, 0.30, "3.14", 0.89),
    ("SKU-005", 1, 31, "4.99", 42, 1, 6.2124, 0.75, 0.30, "3.49", 0.89),
    ("SKU-006", 1, 11, "5.49", 42, 1, 2.0036, 0.75, 0.30, "3.84", 0.89),
    ("SKU-007", 2, 14, "5.99", 66, 2, 2.3372, 0.55, 0.20, "4.79", 0.81),
    ("SKU-008", 2, 19, "6.49", 66, 2, 2.9276, 0.55, 0.20, "5.19", 0.81),
    ("SKU-009", 2, 22, "6.99", 66, 2, 3.1474, 0.55, 0.20, "5.59", 0.81),
    ("SKU-010", 2, 16, "7.49", 66, 2, 2.1362, 0.55, 0.20, "5.99", 0.81),
    ("SKU-011", 3, 18, "7.99", 90, 3, 2.2528, 0.20, 0.05, "7.59", 0.68),
    ("SKU-012", 3, 28, "8.49", 90, 3, 3.2980, 0.20, 0.05, "8.07", 0.68),
]


def test_insert_then_update_sums_but_current_state_keeps_latest(spark):
    later = T0 + dt.timedelta(hours=1)
    stock = [stock_row("A", 10, "I"), stock_row("A", 7, "U", ts=later)]
    ledger = ledger_of(spark, stock, [expiry_row("A", 1)], [price_row("A", "2.00")]).first()
    assert ledger["stock"] == D("17.000")
    current = changes.current_stock(spark.createDataFrame(stock, STOCK_CHANGES), AS_OF).first()
    assert current["LABST"] == D("7.000")


def test_insert_then_delete(spark):
    stock = [stock_row("A", 10, "I"), stock_row("A", 10, "D", ts=T0 + dt.timedelta(hours=1))]
    assert ledger_of(spark, stock, [expiry_row("A", 1)], [price_row("A", "2.00")]).first()["stock"] == D("10.000")
    assert changes.current_stock(spark.createDataFrame(stock, STOCK_CHANGES), AS_OF).count() == 0


def test_late_insert_older_than_delete_does_not_revive(spark):
    stock = [stock_row("A", 10, "D", ts=T0 + dt.timedelta(hours=2)), stock_row("A", 4, "I", ts=T0)]
    assert changes.current_stock(spark.createDataFrame(stock, STOCK_CHANGES)).count() == 0


def test_expired_bin_removes_item_and_units_split_rows(spark):
    expired = ledger_of(spark, [stock_row("A", 5)], [expiry_row("A", -1, bin_="1"), expiry_row("A", 2, bin_="2")],
                        [price_row("A", "1.00")])
    assert expired.count() == 0
    two = ledger_of(spark, [stock_row("A", 5, uom="ST"), stock_row("A", 2, uom="KG")], [expiry_row("A", 2)],
                    [price_row("A", "1.00")])
    assert sorted(r["uom"] for r in two.collect()) == ["KG", "ST"]


def test_price_fallbacks(spark):
    none = ledger_of(spark, [stock_row("A", 5)], [expiry_row("A", 2)], []).first()
    assert (str(none["current_price"]), none["price_history_7d"], none["stock_pressure"]) == ("3.49", 3.49, 1.0)
    old = ledger_of(spark, [stock_row("A", 5)], [expiry_row("A", 2)], [price_row("A", "5.00", 8)]).first()
    assert (str(old["current_price"]), old["price_history_7d"], old["stock_pressure"]) == ("5.00", 3.49, 1.0)
    both = ledger_of(spark, [stock_row("A", 5)], [expiry_row("A", 2)],
                     [price_row("A", "2.00", 7, doc=1), price_row("A", "9.00", 8, doc=2)]).first()
    assert both["price_history_7d"] == 2.0


def test_tier_boundaries(spark):
    hours = [23, 24, 47, 48, 71, 72, 95, 96]
    rows = [(f"I{h}", "BE01", "ST", D("1.00"), D("5"), h, 5.0) for h in hours]
    ledger = spark.createDataFrame(
        rows, "item_id string, store_id string, uom string, current_price decimal(15,2), stock decimal(23,3), "
              "shelf_life_hours long, sales_velocity_7d double")
    got = {r["item_id"]: r["discount_pct"] for r in recommend_prices(ledger, AS_OF).collect()}
    assert [got.get(f"I{h}") for h in hours] == [0.40, 0.30, 0.30, 0.20, 0.20, 0.05, 0.05, None]


def test_guardrails_on_out_of_range_discounts(spark):
    rows = [("a", D("1.00"), D("0.95"), D("0.55")), ("b", D("1.00"), D("0.95"), D("0.50")),
            ("c", D("1.00"), D("0.95"), D("0.04")), ("d", D("1.00"), D("0.95"), None),
            ("e", D("0.35"), D("0.75"), D("0.30"))]
    df = spark.createDataFrame(rows, "item_id string, current_price decimal(15,2), expiry_risk decimal(3,2), raw_discount decimal(5,4)")
    got = {r["item_id"]: r for r in apply_guardrails(df).collect()}
    assert (got["a"]["discount_pct"], got["a"]["manager_required"]) == (0.5, True)
    assert (got["b"]["discount_pct"], got["b"]["manager_required"]) == (0.5, False)
    assert not got["c"]["recommended"] and "d" not in got
    assert str(got["e"]["recommended_price"]) == "0.25"


UPLOAD_FIXTURE = [  # item, expiry, price, hours, discount, new price
    ("001", "2026-05-20", "3.49", 18, 0.40, "2.09"), ("002", "2026-05-20", "9.99", 18, 0.40, "5.99"),
    ("003", "2026-05-20", "2.89", 18, 0.40, "1.73"), ("004", "2026-05-21", "5.99", 42, 0.30, "4.19"),
    ("005", "2026-05-21", "2.49", 42, 0.30, "1.74"), ("006", "2026-05-21", "4.29", 42, 0.30, "3.00"),
    ("007", "2026-05-22", "3.99", 66, 0.20, "3.19"), ("008", "2026-05-22", "2.19", 66, 0.20, "1.75"),
    ("009", "2026-05-22", "3.79", 66, 0.20, "3.03"), ("010", "2026-05-23", "1.89", 90, 0.05, "1.80"),
    ("011", "2026-05-23", "4.49", 90, 0.05, "4.27"), ("012", "2026-05-23", "5.49", 90, 0.05, "5.22"),
]


INTRADAY = [  # item, price, stock, hours, discount, new price, confidence, risk
    ("001", "3.49", 17, 6, 0.20, "2.79", 0.75, 0.38), ("002", "9.99", 8, 3, None, None, None, None),
    ("003", "2.89", 24, 5, 0.30, "2.02", 0.82, 0.55), ("004", "5.99", 12, 7, 0.20, "4.79", 0.69, 0.24),
    ("005", "2.49", 31, 4, 0.30, "1.74", 0.86, 0.70),
]


def _feature_row(item, price=None, stock=None, hours=None, pressure=None, history=None, velocity=None):
    return (item, None, None, None if price is None else D(price), stock, hours,
            None if velocity is None else D(str(velocity)), None,
            None if pressure is None else D(str(pressure)), 17, None, history, None, None)


def test_intraday_fixture_and_boundaries(spark):
    rows = [_feature_row(i, p, s, h) for i, p, s, h, *_ in INTRADAY]
    rows += [_feature_row("b1", "1.00", 20, 8), _feature_row("b2", "1.00", 10, 7), _feature_row("b3", "1.00", 11, 3)]
    got = {r["item_id"]: r for r in intraday_markdown(spark.createDataFrame(rows, ITEM_FEATURES)).collect()}
    for item, _, _, _, disc, new, conf, risk in INTRADAY:
        r = got[item]
        assert r["recommended"] == (disc is not None)
        assert (r["discount_pct"], None if new is None else str(r["recommended_price"]), r["confidence"], r["expiry_risk"]) == (
            disc, new, conf, risk)
    assert not got["b1"]["recommended"] and not got["b2"]["recommended"]
    assert got["b3"]["discount_pct"] == 0.40 and got["b3"]["sales_velocity_7d"] == 4.0


TRAINING = [  # item, pressure, hours, expiry label, discount label
    ("002", 0.72, 3, 1, 0.356), ("008", 0.56, 3, 1, 0.308), ("005", 0.62, 4, 1, 0.306), ("006", 0.44, 4, 1, 0.252),
    ("003", 0.48, 5, 1, 0.244), ("010", 0.53, 5, 1, 0.259), ("001", 0.34, 6, 0, 0.182), ("007", 0.56, 6, 0, 0.248),
    ("011", 0.38, 6, 0, 0.194), ("004", 0.48, 7, 0, 0.204), ("009", 0.44, 7, 0, 0.192), ("012", 0.36, 7, 0, 0.168),
]


def test_training_labels_fixture(spark):
    rows = [_feature_row(i, "1.00", 10, h, p, [1.0] * 7) for i, p, h, *_ in TRAINING]
    frame = {r["item_id"]: r for r in features.training_frame(spark.createDataFrame(rows, ITEM_FEATURES)).collect()}
    for item, _, _, label, disc in TRAINING:
        assert frame[item]["expiry_label"] == label and frame[item]["discount_label"] == pytest.approx(disc, abs=1e-12)
    assert sum(r["discount_label"] for r in frame.values()) / 12 == pytest.approx(0.24275)


def test_price_history_mean(spark):
    rows = [_feature_row("a", history=[1.0, 2.0]), _feature_row("b", history=[]), _feature_row("c"),
            _feature_row("d", history=[1.0, None])]
    got = {r["item_id"]: r["price_history_mean"] for r in features.training_frame(spark.createDataFrame(rows, ITEM_FEATURES)).collect()}
    assert got == {"a": 1.5, "b": None, "c": None, "d": None}


def test_outbox_and_reply_edges(spark):
    rows = [(1, AS_OF, "approve", "A", "BE01", D("0.18"), None, None),
            (2, AS_OF, "approve", "B", "BE01", D("0.20"), None, None),
            (3, AS_OF, "approve", "C", "BE01", D("-0.05"), None, None)]
    approvals = dec.process_approvals(spark.createDataFrame(rows, DECISIONS))
    box = {r["decision_id"]: r for r in dec.outbox(approvals).collect()}
    assert (box[1]["COND_VALUE"], box[1]["VALID_FROM"], box[1]["VALID_TO"]) == ("18.00", "20260520", "20260521")
    assert box[3]["COND_VALUE"] == "-5.00"
    # Made-up ERP replies: a warning with a short number, and an error.
    replies = [(1, "12345", [("W", "VK", "100", "note")]), (2, None, [("E", "VK", "200", "locked"), ("E", None, "7", None)])]
    got = {r["decision_id"]: r for r in dec.reconcile(approvals, spark.createDataFrame(replies, REPLIES)).collect()}
    assert (got[1]["status"], got[1]["condition_record"]) == ("confirmed", "0000012345")
    assert (got[2]["status"], got[2]["error_text"]) == ("failed", "VK/200: locked; null/7: null")
    assert got[3]["status"] == "pending"


def test_item_only_key_keeps_one_approval_per_item(spark):
    rows = [(1, AS_OF, "approve", "A", "BE01", D("0.30"), None, None),
            (2, AS_OF + dt.timedelta(days=1), "approve", "A", "BE02", D("0.30"), None, None)]
    df = spark.createDataFrame(rows, DECISIONS)
    by_store_day = {r["decision_id"]: r["status"] for r in dec.process_approvals(df).collect()}
    by_item = {r["decision_id"]: r["status"] for r in dec.process_approvals(df, key=["item_id"]).collect()}
    assert by_store_day == {1: "zmkd_queued", 2: "zmkd_queued"}
    assert by_item == {1: "zmkd_queued", 2: "already_applied"}


def test_manager_worklist_drops_settled_keys(spark):
    def approve(i, item, share):
        return i, AS_OF + dt.timedelta(minutes=i), "approve", item, "BE01", D(share), False, None

    rows = [approve(1, "A", "0.55"), approve(2, "A", "0.30"), approve(3, "B", "0.30"), approve(4, "B", "0.20"),
            approve(5, "C", "0.30")]
    # Made-up replies of the ERP.
    replies = [(2, None, [("E", "V1", "001", "no price")]), (3, None, [("E", "V1", "001", "no price")]), (4, "12", [])]
    loop = dec.write_back_loop(spark.createDataFrame(rows, DECISIONS), spark.createDataFrame(replies, REPLIES), by_arrival=True)
    found = [r.asDict() for r in dec.open_issues(loop).collect()]
    assert [(r["item_id"], r["issue"], r["discount_pct"], r["requests"]) for r in found] == [("A", "failed", D("0.3000"), 2)]


def test_duplicate_count_tells_nulls_apart(spark):
    from freshprice.operators.reports import _duplicate_count

    rows = [("a", None, "x"), (None, "a", "x"), ("a", None, "x"), (None, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "p string, q string, r string")
    assert _duplicate_count(df, "t").first()["rows"] == 2


def test_late_arrival_boundaries(spark):
    from freshprice.operators.reports import late_changes

    six = dt.datetime(2026, 5, 18, 6, 0, tzinfo=UTC)
    rows = [
        stock_row("A", 1, ts=six),  # due at 06:00 the same day and landed then: on time
        ("100", "B", "BE01", "1", D("1"), D("0"), D("0"), "ST", "U", six + dt.timedelta(seconds=1),
         six + dt.timedelta(days=1)),  # due 05-19 06:00, landed exactly then: on time
        ("100", "C", "BE01", "1", D("1"), D("0"), D("0"), "ST", "U", six - dt.timedelta(hours=1),
         six + dt.timedelta(days=2, minutes=30)),  # due 05-18, landed after 05-20 06:00: missed 3
        ("100", "D", "BE01", "1", D("1"), D("0"), D("0"), "ST", "U", None, six),  # no change time: ignored
    ]
    out = late_changes(spark.createDataFrame(rows, STOCK_CHANGES), "stock_changes").collect()
    assert [(r["refresh_date"], r["late_rows"], r["missed_refreshes_max"]) for r in out] == [
        (dt.date(2026, 5, 18), 1, 3)]
    assert out[0]["max_delay_hours"] == pytest.approx(48.5)


def test_daily_price_history_in_effect_per_day(spark):
    from freshprice.operators.reports import daily_price_history

    rows = [price_row("A", "2.00", 10, doc=1), price_row("A", "3.00", 4, doc=2), price_row("A", "9.00", 0, doc=3),
            price_row("A", "4.00", 4, doc=5), price_row("B", "1.00", 3, doc=1, kind="ZMKD")]
    out = daily_price_history(spark.createDataFrame(rows, PRICE_CONDITIONS), AS_OF).collect()
    assert len(out) == 1
    # Days today-7 .. today-1: 2.00 until the batch four days ago, where document 5 wins the tie.
    assert out[0]["price_history_7d"] == [2.0, 2.0, 2.0, 4.0, 4.0, 4.0, 4.0] and out[0]["days_known"] == 7
