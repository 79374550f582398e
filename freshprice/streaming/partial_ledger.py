"""What the freshness ledger needs of each feed, kept as partial aggregates.

Each file of a feed is read once, when it is new.  Its rows become sums, minima and maxima per item and
store, and a refresh merges these instead of scanning the feeds again.  None of them depends on the time
of the refresh, so the ledger can be built for any time, also an earlier one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshprice.config import BASE_PRICE_TYPE, POLICY, Policy
from freshprice.functions.dates import parse_iso_date, today_of
from freshprice.operators import ledger
from freshprice.operators.changes import live_changes
from freshprice.sources.schemas import FEEDS
from freshprice.streaming.keyed_tables import stored_rows, write_batch
from freshprice.streaming.sources import exists, read_stream, run

ITEM = ["item_id", "store_id"]
DAY_SCHEMA = "item_id string, store_id string, total decimal(25,2), n long, batch long, batch_date date"


def stock_part(rows: DataFrame) -> DataFrame:
    return ledger.stock_on_hand(live_changes(rows))


def merge_stock(parts: DataFrame) -> DataFrame:
    total = F.sum("stock").cast(parts.schema["stock"].dataType)
    return parts.groupBy(*ITEM, "uom").agg(total.alias("stock"), F.max("last_stock_update").alias("last_stock_update"))


def expiry_part(rows: DataFrame) -> DataFrame:
    return ledger.earliest_expiry(ledger.with_expiry_date(live_changes(rows)))


def merge_expiry(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*ITEM).agg(
        F.min("expiry_date").alias("expiry_date"), F.max("last_sled_update").alias("last_sled_update")
    )


def _base_prices(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("KSCHL") == BASE_PRICE_TYPE).select(
        F.col("MATNR").alias("item_id"), F.col("WERKS").alias("store_id"),
        parse_iso_date("_batch_date").alias("batch_date"), "KNUMV", "KPOSN", "STUNR", "ZAEHK", "KBETR",
    )


def price_part(rows: DataFrame) -> DataFrame:
    last = F.struct("batch_date", "KNUMV", "KPOSN", "STUNR", "ZAEHK", "KBETR")
    return _base_prices(rows).groupBy(*ITEM).agg(F.max(last).alias("latest"))


def merge_prices(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*ITEM).agg(F.max("latest").alias("latest"))


def price_days(rows: DataFrame) -> DataFrame:
    """Sum and number of an item's base prices per batch date, for means over any last days."""
    dated = _base_prices(rows).filter("batch_date is not null and KBETR is not null")
    return dated.groupBy(*ITEM, "batch_date").agg(
        F.sum("KBETR").cast("decimal(25,2)").alias("total"), F.count("*").alias("n")
    )


def _consume(spark: SparkSession, root: str, name: str, base: str, max_files: int | None,
             part: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame],
             aside: Callable[[DataFrame], DataFrame] | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Read the new files of a feed into its partial aggregates, and return these merged.

    What ``aside`` makes of the rows is stored too, per micro-batch and partitioned ``by`` columns.
    """
    path, checkpoint = f"{base}/{name}", f"{base}/_checkpoints/{name}"

    def write(rows: DataFrame, batch_id: int) -> None:
        if aside is not None:
            aside(rows).write.mode("overwrite").partitionBy(*by).parquet(f"{path}/aside/batch={batch_id}")
        write_batch(part(rows), path, batch_id, merge)

    stream = read_stream(spark, root, name, max_files, checkpoint)
    run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start())
    schema = part(spark.createDataFrame([], FEEDS[name])).schema
    return merge(stored_rows(spark, path, schema))


def refresh(spark: SparkSession, root: str, base: str, as_of=None, max_files: int | None = None,
            policy: Policy = POLICY) -> DataFrame:
    """The freshness ledger at ``as_of`` over all rows delivered so far; reads new files only.

    Expiry rows without a valid date are kept under ``expiry_changes/aside`` in ``base``.
    """
    stock = _consume(spark, root, "stock_changes", base, max_files, stock_part, merge_stock)
    expiry = _consume(spark, root, "expiry_changes", base, max_files, expiry_part, merge_expiry, ledger.quarantined_expiry)
    latest = _consume(spark, root, "price_conditions", base, max_files, price_part, merge_prices, price_days, ("batch_date",))
    days_path = f"{base}/price_conditions/aside"
    days = spark.read.schema(DAY_SCHEMA).parquet(days_path) if exists(spark, days_path) else spark.createDataFrame([], DAY_SCHEMA)
    recent = days.filter(F.col("batch_date") >= F.lit(today_of(as_of) - dt.timedelta(days=policy.trailing_days)))
    means = recent.groupBy(*ITEM).agg((F.sum("total").cast("double") / F.sum("n")).alias("trailing_mean"))
    # Missing item or store numbers are a group of their own here, as in the feeds.
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"m.{c}")) for c in ITEM]
    prices = latest.alias("l").join(means.alias("m"), same, "left").select(
        "l.item_id", "l.store_id", F.col("latest.KBETR").alias("latest_price"), "trailing_mean"
    )
    return ledger.assemble_ledger(expiry, stock, prices, as_of, policy)
