"""Typed readers for the landed feeds.

A feed named ``name`` lives at ``<root>/<name>.parquet`` (a file or a folder of
parquet files).  Every reader applies the declared schema, so column pruning
and filters reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freshprice.session import ensure_utc
from freshprice.sources.schemas import FEEDS


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one feed with its declared schema (in a UTC session)."""
    ensure_utc(spark)
    return spark.read.schema(FEEDS[name]).parquet(feed_path(root, name))


def stock_changes(spark, root):
    return read_feed(spark, root, "stock_changes")


def expiry_changes(spark, root):
    return read_feed(spark, root, "expiry_changes")


def price_conditions(spark, root):
    return read_feed(spark, root, "price_conditions")


def upload_rows(spark, root):
    return read_feed(spark, root, "upload_rows")


def item_names(spark, root):
    return read_feed(spark, root, "item_names")


def item_features(spark, root):
    return read_feed(spark, root, "item_features")


def decisions(spark, root):
    return read_feed(spark, root, "decisions")


def replies(spark, root):
    return read_feed(spark, root, "replies")


def pos_lines(spark, root):
    return read_feed(spark, root, "pos_lines")


def goods_receipts(spark, root):
    return read_feed(spark, root, "goods_receipts")


def weather_obs(spark, root):
    return read_feed(spark, root, "weather_obs")
