"""Alerts for the last hours against a replay of every moment, on changes made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

from freshprice.operators import last_hours as alerts_of
from freshprice.operators.last_hours import last_hours
from freshprice.sources.schemas import EXPIRY_CHANGES, STOCK_CHANGES

UTC = dt.timezone.utc
START = dt.datetime(2026, 5, 17, tzinfo=UTC)
AS_OF = dt.datetime(2026, 5, 20, 19, 30, tzinfo=UTC)


def _changes(seed):
    rng = random.Random(seed)
    when = lambda: START + dt.timedelta(minutes=rng.choice((15, 60)) * rng.randrange(95))
    stock, expiry = [], []
    for _ in range(70):
        ts = when()
        stock.append({"MANDT": "1", "MATNR": rng.choice("ab"), "WERKS": "S", "LGORT": rng.choice("12"), "LABST": Decimal(rng.randrange(20)),
                      "MEINH": rng.choice(["ST", "ST", None]), "_cdc_op": rng.choice(["I", "U", "U", "D", None]), "_cdc_ts": ts, "_ingest_ts": ts})
    for _ in range(30):
        ts = when()
        expiry.append({"MANDT": "1", "LGNUM": "1", "LGTYP": "1", "LGPLA": rng.choice("12"), "MATNR": rng.choice("ab"), "WERKS": "S",
                       "VFDAT": rng.choice(["20260517", "20260518", "20260519", "20260520", "20260520", "bad", None]),
                       "_cdc_op": rng.choice(["I", "U", "U", "D"]), "_cdc_ts": ts, "_ingest_ts": ts})
    return stock, expiry


def _replay(stock, expiry):
    """What holds at every quarter of an hour, at which all changes here happen."""
    rank = {"D": 0, "I": 1, "U": 2, None: 4}
    low = lambda v: (v is not None, v)

    def current(rows, key, order, t):
        found = {}
        for r in rows:
            if r["_cdc_ts"] <= t:
                k, o = tuple(r[c] for c in key), (r["_cdc_ts"], *[low(r.get(c)) for c in order], rank[r["_cdc_op"]])
                found[k] = max(found.get(k, (o, r)), (o, r), key=lambda x: x[0])
        return [r for _, r in found.values() if r["_cdc_op"] not in ("D", None)]

    found, t = {}, START
    while t <= AS_OF:
        if t.hour >= 16:
            levels = current(stock, ("MATNR", "LGORT"), ("LABST", "MEINH"), t)
            bins = current(expiry, ("MATNR", "LGPLA"), ("VFDAT",), t)
            for item, unit in {(r["MATNR"], r["MEINH"]) for r in levels}:
                total = sum(r["LABST"] for r in levels if (r["MATNR"], r["MEINH"]) == (item, unit))
                dates = [r["VFDAT"] for r in bins if r["MATNR"] == item and r["VFDAT"] not in (None, "bad")]
                if total > 10 and dates and min(dates) == t.strftime("%Y%m%d"):
                    share = "0.20" if t.hour < 18 else "0.30" if t.hour < 20 else "0.40"
                    found.setdefault((item, unit, t.date(), Decimal(share)), (t.replace(tzinfo=None), total))
        t += dt.timedelta(minutes=15)
    return found


def _found(rows):
    return {(r["item_id"], r["uom"], r["expiry_date"], r["discount_pct"]): (r["starts_at"].astimezone(UTC).replace(tzinfo=None), r["stock"])
            for r in rows.collect()}


def test_alerts_match_a_replay(spark):
    seen = 0
    for seed in range(5):
        stock, expiry = _changes(seed)
        want = _replay(stock, expiry)
        found = last_hours(spark.createDataFrame(stock, STOCK_CHANGES), spark.createDataFrame(expiry, EXPIRY_CHANGES), AS_OF)
        assert _found(found) == want
        seen += len(want)
    assert seen > 10


def test_tasks_grow_in_number_with_the_changes(spark, monkeypatch):
    stock, expiry = _changes(0)
    monkeypatch.setattr(alerts_of, "TASK_ROWS", 10)
    found = last_hours(spark.createDataFrame(stock, STOCK_CHANGES), spark.createDataFrame(expiry, EXPIRY_CHANGES), AS_OF)
    assert found.rdd.getNumPartitions() == 11
    assert _found(found) == _replay(stock, expiry)
