"""What a job's second run must keep, replace or still read."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from freshprice.operators.feedback import units_after_approvals
from freshprice.plans import audits
from freshprice.sources.upload_files import read_upload_files


def test_price_rejects_of_earlier_nights_stay(spark, sf0001, workdir):
    table = pq.read_table(os.path.join(sf0001, "price_conditions.parquet")).slice(0, 2)
    out = os.path.join(workdir, "batches")
    for night in (1, 2):
        root = os.path.join(workdir, str(night))
        os.makedirs(root)
        landed = pc.cast([dt.datetime(2026, 5, night)] * 2, table.schema.field("_ingest_ts").type)
        rows = table.set_column(table.schema.get_field_index("_ingest_ts"), "_ingest_ts", landed)
        rows = rows.set_column(rows.schema.get_field_index("_batch_date"), "_batch_date", pc.cast(["no date"] * 2, "string"))
        pq.write_table(rows, os.path.join(root, "price_conditions.parquet"))
        audits.price_batch_ingest(spark, root, out)
    assert spark.read.parquet(out + "_rejects").count() == 4


def _upload(spark, **fields):
    row = {"file_name": "a.csv", "store_id": "BE01", "line_no": 1, "item_id": "1", "name_fr": None, "name_nl": None,
           "current_price": "2.00", "stock": "3", "expiry_date": "2026-05-21", "sales_velocity_7d": None} | fields
    schema = ", ".join(f"{k} {'int' if k == 'line_no' else 'string'}" for k in row)
    return spark.createDataFrame([tuple(row.values())], schema).withColumn("received_at", F.lit("2026-05-20 06:00").cast("timestamp"))


def test_only_sales_after_the_approval_count(spark):
    at = dt.datetime(2026, 5, 19, 10, 50)
    approvals = spark.createDataFrame(
        [(1, "BE01", "7", at, 0.3, "zmkd_queued"), (2, "BE01", "8", at, 0.3, "zmkd_queued")],
        "decision_id long, store_id string, item_id string, ts timestamp, discount_pct double, status string")
    sales = [("a", at - dt.timedelta(minutes=50), "7", 5.0), ("b", at + dt.timedelta(hours=23), "7", 2.0),
             ("c", at - dt.timedelta(minutes=5), "8", 1.0)]
    pos = spark.createDataFrame([(r, 1, "BE01", i, t, q) for r, t, i, q in sales],
                                "receipt_id string, line_no int, store_id string, item_id string, sold_at timestamp, quantity double")
    assert {r["decision_id"]: r["units_after"] for r in units_after_approvals(approvals, pos).collect()} == {1: 2.0, 2: 0.0}


def test_upload_file_with_many_columns_quoted_breaks_and_encoded_store(spark, workdir):
    folder = os.path.join(workdir, "store_id=BE%2001")
    os.makedirs(folder)
    extra = ",".join(f"x{i}" for i in range(40))
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write(f'item_id,name_fr,{extra},current_price\n1,"Pain\nrond",{"," * 39},3.49\n')
    row = read_upload_files(spark, workdir).first()
    assert (row["store_id"], row["name_fr"], row["current_price"]) == ("BE 01", "Pain\nrond", "3.49")
    open(os.path.join(folder, "empty.csv"), "w").close()
    with pytest.raises(ValueError):
        read_upload_files(spark, workdir)
