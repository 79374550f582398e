"""Feedback from the shop floor: units sold after each accepted markdown.

Till lines are first reduced to units per store, item and time of sale, then joined to queued
approvals on store, item and day, so an item's whole history never meets all its approvals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def timed_units(pos: DataFrame) -> DataFrame:
    lines = pos.filter(F.col("item_id").isNotNull()).dropDuplicates(["receipt_id", "line_no"])
    units = lines.groupBy("store_id", "item_id", "sold_at").agg(F.sum("quantity").alias("units"))
    return units.withColumn("sale_day", F.to_date("sold_at"))


def units_after_approvals(approvals: DataFrame, pos: DataFrame, window_hours: int = 24) -> DataFrame:
    """Per queued approval: units sold after it, up to ``window_hours`` later; 0 if none were."""
    until = F.col("ts") + F.make_interval(hours=F.lit(window_hours))
    queued = approvals.filter(F.col("status") == "zmkd_queued").select(
        "decision_id", "store_id", "item_id", "ts", "discount_pct", until.alias("until"),
        F.explode(F.sequence(F.to_date("ts"), F.to_date(until))).alias("sale_day"),
    )
    a, u = queued.alias("a"), timed_units(pos).alias("u")
    same = [F.col(f"a.{c}") == F.col(f"u.{c}") for c in ("store_id", "item_id", "sale_day")]
    joined = a.join(u, [*same, F.col("sold_at") > F.col("ts"), F.col("sold_at") <= F.col("until")], "left")
    return joined.groupBy("decision_id", "a.store_id", "a.item_id", "discount_pct").agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("double").alias("units_after")
    )


def item_feedback(per_approval: DataFrame) -> DataFrame:
    return per_approval.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("approvals"), F.sum("units_after").alias("units_after")
    )
