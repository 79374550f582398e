"""Audit reports over the raw feeds: data-quality counts, late landings, unit
conflicts, silent price corrections, daily price history and price fallbacks.

All of them are aggregations with map-side combine; none collects a group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshprice.config import BASE_PRICE_TYPE
from freshprice.functions.dates import parse_compact_date, parse_iso_date, today_of
from freshprice.operators.changes import live_changes


def row_fingerprint(df: DataFrame) -> list:
    """A 128-bit fingerprint of the whole row: two 64-bit hashes over the columns in
    opposite orders.  Each column is hashed with its null flag, because the hash
    functions skip nulls and would otherwise confuse (null, 1) with (1, null).

    Grouping on 16 bytes instead of every column keeps the duplicate count's
    shuffle small on the widest feeds.
    """
    parts = [x for c in df.columns for x in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(*parts).alias("_fp1"), F.xxhash64(*reversed(parts)).alias("_fp2")]


def _feed_problems(df: DataFrame, feed: str, problems: dict) -> DataFrame:
    """Rows per problem (a row counts under each problem it has) and exact duplicates, in one scan.

    Rows are first grouped by a fingerprint of the whole row; equal rows share
    their problem flags, so each group carries its size and its flags, and a
    second aggregation over the (far fewer) groups sums them up.
    """
    groups = df.groupBy(*row_fingerprint(df)).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.max(F.coalesce(cond, F.lit(False)).cast("int")).alias(name) for name, cond in problems.items()],
    )
    totals = groups.agg(
        *[F.sum(F.col(name) * F.col("_n")).alias(name) for name in problems],
        F.sum(F.col("_n") - 1).alias("exact_duplicate"),
    )
    names = list(problems) + ["exact_duplicate"]
    stacked = totals.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("problem"), F.col(n).cast("long").alias("rows")) for n in names
    ])).alias("p"))
    return stacked.select(F.lit(feed).alias("feed"), "p.problem", "p.rows").filter(F.col("rows") > 0)


def _duplicate_count(df: DataFrame, feed: str) -> DataFrame:
    """Rows beyond the first among rows equal in every column."""
    return _feed_problems(df, feed, {}).filter(F.col("problem") == "exact_duplicate")


def _change_problems(quantity: str) -> dict:
    op = F.col("_cdc_op")
    return {
        "null_op": op.isNull(),
        "unknown_op": op.isNotNull() & ~op.isin("I", "U", "D"),
        "null_quantity": F.col(quantity).isNull(),
        "negative_quantity": F.col(quantity) < 0,
        "late": F.col("_cdc_ts").isNull()
        | (F.col("_ingest_ts") > F.col("_cdc_ts") + F.expr("INTERVAL 1 HOUR")),
    }


def feed_quality(stock: DataFrame, expiry: DataFrame, prices: DataFrame) -> DataFrame:
    """Problem row counts per feed, so bad input is visible before the refresh."""
    expiry_problems = _change_problems("ANZME")
    expiry_problems["bad_expiry"] = parse_compact_date("VFDAT").isNull()
    kschl, kbetr = F.col("KSCHL"), F.col("KBETR")
    price_problems = {
        "null_type": kschl.isNull(),
        "null_amount": kbetr.isNull(),
        "zero_base_price": (kschl == BASE_PRICE_TYPE) & (kbetr == 0),
        "null_item_or_store": F.col("MATNR").isNull() | F.col("WERKS").isNull(),
    }
    return (
        _feed_problems(stock, "stock_changes", _change_problems("LABST"))
        .unionByName(_feed_problems(expiry, "expiry_changes", expiry_problems))
        .unionByName(_feed_problems(prices, "price_conditions", price_problems))
    )


def _due_refresh(ts):
    """The first 06:00 UTC at or after ``ts``."""
    six = F.to_timestamp(F.to_date(ts)) + F.expr("INTERVAL 6 HOURS")
    return F.when(ts <= six, six).otherwise(six + F.expr("INTERVAL 1 DAY"))


def late_changes(changes: DataFrame, feed: str) -> DataFrame:
    """Changes that landed after the 06:00 refresh that should have seen them, per refresh day."""
    due = _due_refresh(F.col("_cdc_ts"))
    after = _due_refresh(F.col("_ingest_ts"))
    rows = (
        changes.filter(F.col("_cdc_ts").isNotNull())
        .select(due.alias("due"), F.col("_ingest_ts"), after.alias("after"))
        .filter(F.col("_ingest_ts") > F.col("due"))
    )
    delay = (F.unix_micros("_ingest_ts") - F.unix_micros("due")) / F.lit(3600.0 * 1e6)
    return rows.groupBy(F.to_date("due").alias("refresh_date")).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max(delay).alias("max_delay_hours"),
        F.max(F.datediff(F.to_date("after"), F.to_date("due"))).cast("int").alias("missed_refreshes_max"),
    ).select(F.lit(feed).alias("feed"), "refresh_date", "late_rows", "max_delay_hours", "missed_refreshes_max")


def unit_conflicts(stock: DataFrame) -> DataFrame:
    """Items kept in more than one unit at one store, with stock per unit."""
    per_unit = live_changes(stock).groupBy("MATNR", "WERKS", "MEINH").agg(
        F.count(F.lit(1)).alias("n"), F.sum("LABST").alias("s")
    )
    # A group holds one entry per unit of measure, so it stays tiny.
    per_item = per_unit.groupBy("MATNR", "WERKS").agg(
        F.count(F.lit(1)).alias("n_units"),
        F.sum("n").alias("rows"),
        F.array_sort(F.collect_list(F.struct(F.col("MEINH").alias("u"), F.col("s").alias("s")))).alias("units_sorted"),
    )
    return per_item.filter(F.col("n_units") >= 2).select(
        F.col("MATNR").alias("item_id"),
        F.col("WERKS").alias("store_id"),
        F.transform("units_sorted", lambda x: x["u"]).alias("units"),
        "rows",
        F.transform("units_sorted", lambda x: x["s"]).alias("stock_by_unit"),
    )


CONDITION_KEY = ["KNUMV", "KPOSN", "STUNR", "ZAEHK"]


def price_corrections(prices: DataFrame) -> DataFrame:
    """Conditions re-sent in a later batch with a different amount.

    One aggregation per condition key: the minimum of (batch date, amount)
    gives the first version, the maximum of (batch date, amount, column) gives
    the last version and the greatest value of each column among its rows.  A
    key's rows are its re-sends, so the set of amounts stays small.
    """
    rows = prices.filter(F.col("KBETR").isNotNull()).withColumn("batch_date", parse_iso_date("_batch_date"))
    dated = F.col("batch_date").isNotNull()
    last = lambda c: F.max(F.when(dated, F.struct("batch_date", "KBETR", F.col(c).alias("v")))).alias(f"_l_{c}")
    agg = rows.groupBy(*CONDITION_KEY).agg(
        F.size(F.collect_set("KBETR")).cast("long").alias("versions"),
        F.min(F.when(dated, F.struct("batch_date", "KBETR"))).alias("first"),
        last("KSCHL"), last("MATNR"), last("WERKS"),
    )
    return agg.filter(F.col("versions") >= 2).select(
        *CONDITION_KEY,
        F.col("_l_KSCHL.v").alias("KSCHL"), F.col("_l_MATNR.v").alias("MATNR"), F.col("_l_WERKS.v").alias("WERKS"),
        F.col("first.batch_date").alias("first_batch"), F.col("_l_KSCHL.batch_date").alias("last_batch"),
        F.col("first.KBETR").alias("first_amount"), F.col("_l_KSCHL.KBETR").alias("last_amount"), "versions",
    )


def daily_price_history(prices: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """The base price in effect on each of the last ``days`` days, oldest first."""
    today = today_of(as_of)
    base = prices.filter(
        (F.col("KSCHL") == BASE_PRICE_TYPE) & F.col("MATNR").isNotNull() & F.col("WERKS").isNotNull()
        & F.col("KBETR").isNotNull()
    ).withColumn("batch_date", parse_iso_date("_batch_date"))
    base = base.filter(F.col("batch_date") <= F.lit(today - dt.timedelta(days=1)))
    version = F.struct("batch_date", "KNUMV", "KPOSN", "STUNR", "ZAEHK", "KBETR")
    in_effect = [
        F.max(F.when(F.col("batch_date") <= F.lit(today - dt.timedelta(days=k)), version)).alias(f"d{k}")
        for k in range(days, 0, -1)
    ]
    agg = base.groupBy("MATNR", "WERKS").agg(*in_effect)
    history = F.array(*[F.col(f"d{k}.KBETR").cast("double") for k in range(days, 0, -1)])
    return agg.select(
        F.col("MATNR").alias("item_id"), F.col("WERKS").alias("store_id"),
        history.alias("price_history_7d"),
    ).withColumn("days_known", F.size(F.filter("price_history_7d", lambda x: x.isNotNull())).cast("int"))
