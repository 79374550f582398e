"""Partitioned tables: rerunning one day replaces only that day's partition."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from freshprice.plans import audits


def test_price_batch_rerun_replaces_only_its_date(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="freshprice-batches-"), "price_batches")
    audits.price_batch_ingest(spark, sf001, out)
    counts = {r["batch_date"]: r["count"] for r in spark.read.parquet(out).groupBy("batch_date").count().collect()}
    day = sorted(counts)[len(counts) // 2]
    # A resent batch for one date that now holds only its first ten rows.
    table = pq.read_table(os.path.join(sf001, "price_conditions.parquet"))
    one_day = table.filter(pc.equal(table["_batch_date"], str(day))).slice(0, 10)
    root = tempfile.mkdtemp(prefix="freshprice-resend-")
    pq.write_table(one_day, os.path.join(root, "price_conditions.parquet"))
    audits.price_batch_ingest(spark, root, out)
    after = {r["batch_date"]: r["count"] for r in spark.read.parquet(out).groupBy("batch_date").count().collect()}
    assert after[day] == 10
    assert {k: v for k, v in after.items() if k != day} == {k: v for k, v in counts.items() if k != day}
    assert spark.read.parquet(out).filter(F.col("batch_date") == F.lit(day)).count() == 10
