"""Stored tables after repairs, failed writes and rewritten input."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from freshprice.plans import audits
from freshprice.sources.schemas import PRICE_CONDITIONS
from freshprice.sources.sinks import overwrite_partitions, read_newest, write_version
from freshprice.sources.upload_files import records
from freshprice.streaming import keyed_tables


def _feed(folder, name, rows):
    rows.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_covered_partitions_without_rows_are_emptied(spark, workdir):
    path = os.path.join(workdir, "t")
    days = spark.createDataFrame([("a b/c",), ("d",)], "day string")
    overwrite_partitions(spark.createDataFrame([(1, "a b/c"), (2, "d"), (3, "e")], "n int, day string"), path, ["day"])
    left = overwrite_partitions(spark.createDataFrame([(4, "d")], "n int, day string"), path, ["day"], covered=days)
    assert sorted(map(tuple, left.collect())) == [(3, "e"), (4, "d")]
    assert sorted(r["n"] for r in spark.read.parquet(path).collect()) == [3, 4]


def test_a_repaired_price_batch_loses_its_old_rejects(spark, workdir):
    def batch(*dates):
        landed = dt.datetime(2026, 5, 1, 3, tzinfo=dt.timezone.utc)
        rows = [{"KNUMV": str(i), "_batch_date": day, "_ingest_ts": landed} for i, day in enumerate(dates)]
        _feed(workdir, "price_conditions.parquet", spark.createDataFrame(rows, PRICE_CONDITIONS))
        out = os.path.join(workdir, "out")
        return audits.price_batch_ingest(spark, workdir, out).count(), spark.read.parquet(out + "_rejects").count()

    assert batch("2026-05-01", "2026-05-01", "first of May") == (2, 1)
    assert batch("2026-05-01", "2026-05-01", "2026-05-01") == (3, 0)


def test_readers_find_the_newest_complete_version(spark, workdir):
    for n in range(3):
        write_version(spark.range(n), workdir)
    # A write that failed half way left files but no mark.
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{workdir}/version=000004")
    assert read_newest(spark, workdir).count() == 2


def test_latest_rows_survive_writes_of_the_whole_table(spark, workdir, monkeypatch):
    monkeypatch.setattr(keyed_tables, "WHOLE_EVERY", 3)
    write, want = keyed_tables.write_changes(workdir, ["k"]), {}
    for batch in range(8):
        changed = {key: batch for key in (batch % 3, None, 10 + batch)}
        want |= changed
        rows = spark.createDataFrame(list(changed.items()), "k int, v int")
        for _ in range(1 + batch % 2):
            write(rows, batch)
    found = keyed_tables.read_latest(spark, workdir, ["k"], rows.schema)
    assert {r["k"]: r["v"] for r in found.collect()} == want and found.count() == len(want)
    assert sorted(os.listdir(os.path.join(workdir, "whole"))) == ["batch=2", "batch=5"]


def test_broken_quotes_cost_one_line_only():
    long = "x" * 200_000
    text = f'item_id,name,price\n1,"Pain\n2,Brood,3\n3,"two\nlines",4\n4,"{long}",5\n5,"Kaas\n'
    assert list(records(text)) == [
        ["item_id", "name", "price"], None, ["2", "Brood", "3"], ["3", "two\nlines", "4"], ["4", long, "5"], None,
    ]
