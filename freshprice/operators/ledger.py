"""The freshness ledger: one row per item, store and stock unit with price,
stock, hours to expiry and the six model features.

Each feed is reduced to item x store (x unit) before any join, so the joins
see aggregated rows only.  Both price figures come from one aggregation over
one scan of the price feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshprice.config import BASE_PRICE_TYPE, POLICY, Policy
from freshprice.functions.dates import hours_to_day_end, parse_compact_date, parse_iso_date, ts_lit, today_of
from freshprice.functions.money import dec
from freshprice.operators.changes import grouped, live_changes

LEDGER_COLUMNS = [
    "item_id", "store_id", "uom", "current_price", "stock", "shelf_life_hours", "inventory_age_days",
    "stock_pressure", "hour_of_day", "sales_velocity_7d", "weather_signal", "price_history_7d",
    "last_sled_update", "last_stock_update", "_silver_ts",
]


def with_expiry_date(expiry: DataFrame) -> DataFrame:
    return expiry.withColumn("expiry_date", parse_compact_date("VFDAT"))


def quarantined_expiry(expiry: DataFrame) -> DataFrame:
    """Live expiry rows whose VFDAT is not a valid yyyyMMdd date, with the reason."""
    return (
        with_expiry_date(live_changes(expiry))
        .filter(F.col("expiry_date").isNull())
        .withColumn("reason", F.lit("bad_expiry"))
    )


def earliest_expiry(expiry: DataFrame) -> DataFrame:
    """Per item and store: the earliest valid expiry date and the latest change time.

    Expects rows that already carry ``expiry_date``; rows without one are quarantined.
    """
    return (
        expiry.filter(F.col("expiry_date").isNotNull())
        .groupBy(F.col("MATNR").alias("item_id"), F.col("WERKS").alias("store_id"))
        .agg(F.min("expiry_date").alias("expiry_date"), F.max("_cdc_ts").alias("last_sled_update"))
    )


def stock_on_hand(stock: DataFrame) -> DataFrame:
    """Per item, store and unit: the sum of unrestricted stock and the latest change time."""
    return stock.groupBy(
        F.col("MATNR").alias("item_id"), F.col("WERKS").alias("store_id"), F.col("MEINH").alias("uom")
    ).agg(F.sum("LABST").alias("stock"), F.max("_cdc_ts").alias("last_stock_update"))


def price_summary(prices: DataFrame, as_of=None, policy: Policy = POLICY) -> DataFrame:
    """Per item and store, from base price rows only: the latest price and the trailing mean.

    The latest row has the newest batch date, ties to the greatest document
    key and amount.  The trailing mean covers batch dates from today - 7 on.
    """
    today = today_of(as_of)
    cutoff = today - dt.timedelta(days=policy.trailing_days)
    base = prices.filter(F.col("KSCHL") == F.lit(BASE_PRICE_TYPE)).withColumn(
        "batch_date", parse_iso_date("_batch_date")
    ).withColumnsRenamed({"MATNR": "item_id", "WERKS": "store_id"})
    recent = F.col("batch_date") >= F.lit(cutoff)
    return grouped(base, ["item_id", "store_id"]).agg(
        F.max(F.struct("batch_date", "KNUMV", "KPOSN", "STUNR", "ZAEHK", "KBETR")).alias("latest"),
        F.avg(F.when(recent, F.col("KBETR").cast("double"))).alias("trailing_mean"),
        F.max(F.when(recent, F.lit(1))).alias("has_recent"),
        F.count(F.lit(1)).alias("base_rows"),
    ).select(
        "item_id", "store_id",
        F.col("latest.KBETR").alias("latest_price"),
        F.col("latest.batch_date").alias("last_batch_date"),
        "trailing_mean", "has_recent", "base_rows",
    )


def assemble_ledger(expiry_agg: DataFrame, stock_agg: DataFrame, price_agg: DataFrame, as_of=None,
                    policy: Policy = POLICY, keep_all: bool = False) -> DataFrame:
    """Join the reduced feeds and derive the ledger features with the constant signals.

    With ``keep_all`` the sellable filter (hours > 0, stock > 0) is skipped and
    the price columns used by the reports are kept.
    """
    now = ts_lit(as_of)
    hours = hours_to_day_end(now, F.col("expiry_date"))
    mean = F.col("trailing_mean")
    fallback = dec(policy.fallback_price, 15, 2)
    df = (
        expiry_agg.join(stock_agg, ["item_id", "store_id"], "inner")
        .join(price_agg, ["item_id", "store_id"], "left")
        .withColumn("shelf_life_hours", hours)
        .withColumn("current_price", F.coalesce(F.col("latest_price"), fallback).cast("decimal(15,2)"))
        .withColumn("price_history_7d", F.coalesce(mean, fallback.cast("double")))
        .withColumn(
            "stock_pressure",
            F.when(mean.isNull() | (mean == 0), F.lit(1.0)).otherwise(F.col("stock").cast("double") / mean),
        )
        .withColumn("inventory_age_days", F.floor(F.col("shelf_life_hours") / F.lit(24)).cast("int"))
        .withColumn("hour_of_day", F.hour(now).cast("int"))
        .withColumn("sales_velocity_7d", F.lit(policy.ledger_velocity))
        .withColumn("weather_signal", F.lit(policy.ledger_weather))
        .withColumn("_silver_ts", now)
    )
    if keep_all:
        return df
    return sellable(df).select(*LEDGER_COLUMNS)


def sellable(ledger: DataFrame) -> DataFrame:
    """Rows with hours left and stock on hand."""
    return ledger.filter((F.col("shelf_life_hours") > 0) & (F.col("stock") > 0))


def freshness_ledger(prices: DataFrame, stock: DataFrame, expiry: DataFrame, as_of=None,
                     policy: Policy = POLICY, keep_all: bool = False) -> DataFrame:
    """The daily ledger from the three raw feeds (changes summed, not collapsed)."""
    expiry_agg = earliest_expiry(with_expiry_date(live_changes(expiry)))
    stock_agg = stock_on_hand(live_changes(stock))
    return assemble_ledger(expiry_agg, stock_agg, price_summary(prices, as_of, policy), as_of, policy, keep_all)
