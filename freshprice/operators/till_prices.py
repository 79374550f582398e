"""What tills charged compared with the base prices in effect, and the part that markdowns explain.

Till lines are first reduced to sums per store, item and time of sale, so a best-selling item reaches
the joins as a few rows per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshprice.config import BASE_PRICE_TYPE
from freshprice.functions.dates import parse_iso_date

KEY = ["store_id", "item_id", "day"]


def priced_sales(pos: DataFrame) -> DataFrame:
    """Lines, units and revenue per store, item and time of sale; repeated lines count once."""
    lines = pos.dropna(subset=["item_id", "quantity", "unit_price"]).dropDuplicates(["receipt_id", "line_no"])
    sums = lines.groupBy("store_id", "item_id", "sold_at").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
    )
    return sums.withColumn("day", F.to_date("sold_at"))


def base_prices_on(days: DataFrame, prices: DataFrame) -> DataFrame:
    """The base price in effect for each store, item and day of ``days``; null before the first one.

    The window orders one item's days in one store, of which there are only as many as the feeds span.
    """
    base = prices.filter(F.col("KSCHL") == BASE_PRICE_TYPE).dropna(subset=["MATNR", "WERKS", "KBETR", "_batch_date"])
    base = base.withColumn("day", parse_iso_date("_batch_date")).filter(F.col("day").isNotNull())
    changes = base.groupBy(F.col("WERKS").alias("store_id"), F.col("MATNR").alias("item_id"), "day").agg(
        F.max(F.struct("KNUMV", "KPOSN", "STUNR", "ZAEHK", "KBETR"))["KBETR"].alias("price")
    )
    asked = days.select(*KEY, F.lit(None).cast(changes.schema["price"].dataType).alias("price"))
    timeline = asked.unionByName(changes).groupBy(*KEY).agg(F.max("price").alias("price"))
    so_far = Window.partitionBy("store_id", "item_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return timeline.select(*KEY, F.last("price", ignorenulls=True).over(so_far).alias("base_price"))


def markdown_days(approvals: DataFrame, reconciled: DataFrame) -> DataFrame:
    """From when on each store, item and day is under a confirmed markdown."""
    confirmed = reconciled.filter(F.col("status") == "confirmed").select("decision_id")
    days = F.explode(F.sequence("valid_from", "valid_to")).alias("day")
    marked = approvals.join(confirmed, "decision_id", "left_semi").select("store_id", "item_id", "ts", days)
    return marked.groupBy(*KEY).agg(F.min("ts").alias("marked_from"))


def price_variance(pos: DataFrame, prices: DataFrame, approvals: DataFrame, reconciled: DataFrame) -> DataFrame:
    """Per store and day: revenue, what it lacks to base prices, and how much of that markdowns explain.

    Lines without a base price are counted in ``n_lines`` and ``no_base_price`` and left out of the sums.
    """
    sales = priced_sales(pos)
    rows = sales.join(base_prices_on(sales, prices), KEY, "left").join(markdown_days(approvals, reconciled), KEY, "left")
    priced = F.col("base_price").isNotNull()
    variance = F.col("base_price") * F.col("units") - F.col("revenue")

    def total(value, condition):
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast("decimal(38,5)")

    return rows.groupBy("store_id", "day").agg(
        F.sum("n_lines").alias("n_lines"),
        F.coalesce(F.sum(F.when(~priced, F.col("n_lines"))), F.lit(0)).alias("no_base_price"),
        total(F.col("revenue"), priced).alias("revenue"),
        total(variance, priced).alias("price_variance"),
        total(variance, priced & (F.col("sold_at") >= F.col("marked_from"))).alias("approved_variance"),
    )
