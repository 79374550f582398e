"""Session helpers: table locations per input root, UTC pinning and materialized tables."""

from __future__ import annotations

from freshprice.session import checkpoint_dir, ensure_utc, materialize, table_path, warehouse


def test_each_input_root_gets_its_own_namespace(spark):
    a, b = warehouse(spark, "/data/a"), warehouse(spark, "/data/b")
    assert a != b and warehouse(spark, "/data/a/") == a
    assert table_path(spark, "/data/a", "ledger") == f"{a}/ledger"


def test_checkpoint_folder_comes_from_the_session(spark):
    folder = checkpoint_dir(spark)
    assert folder and folder == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_feed_reads_pin_utc(spark, sf001):
    from freshprice.sources import tables

    spark.conf.set("spark.sql.session.timeZone", "Europe/Brussels")
    try:
        tables.decisions(spark, sf001)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        ensure_utc(spark)


def test_materialized_table_keeps_rows(spark):
    df = spark.range(100).withColumnRenamed("id", "n")
    again = materialize(df)
    assert sorted(r["n"] for r in again.collect()) == list(range(100))
    assert "Range" not in again._jdf.queryExecution().optimizedPlan().toString()
