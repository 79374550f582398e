"""A ledger built from partial aggregates equals one built from the whole feeds, however they arrive."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from freshprice.streaming import keyed_tables

from tests.helpers import _pair_leftovers, normalise

USED = ["stock_changes", "expiry_changes", "price_conditions"]


def _deliver(spark, source, target, part, parts):
    """Add one of several parts of each feed as a new file."""
    for name in USED:
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        piece = rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(parts)) == part)
        piece.coalesce(1).write.mode("append").parquet(f"{target}/{name}.parquet")


def _assert_equal(found, wanted):
    found, wanted = (normalise(map(tuple, rows.collect())) for rows in (found, wanted))
    missing, extra = _pair_leftovers(wanted - found, found - wanted)
    assert wanted and not missing and not extra


def test_a_repeated_batch_that_wrote_the_whole_table(spark, workdir, monkeypatch):
    monkeypatch.setattr(keyed_tables, "WHOLE_EVERY", 2)
    total = lambda rows: rows.groupBy("k").agg({"v": "sum"}).toDF("k", "v")
    rows = spark.createDataFrame([(1, 10), (None, 1)], "k int, v long")
    for batch in (0, 1, 1, 2, 3, 3):
        keyed_tables.write_batch(rows, workdir, batch, total)
    found = total(keyed_tables.stored_rows(spark, workdir, rows.schema)).collect()
    assert {r["k"]: r["v"] for r in found} == {1: 40, None: 4}
