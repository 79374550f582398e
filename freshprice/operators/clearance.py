"""Markdowns that clear the shelf: a model of units sold, asked what each discount would sell."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshprice.config import POLICY, Policy
from freshprice.functions.money import clip, dec, marked_down_price
from freshprice.operators.changes import grouped
from freshprice.operators.models import add_units

# Discounts tried, in steps of five percent.
STEP = 5
KEY = ["item_id", "store_id", "uom", "current_price", "stock", "hours_to_close"]


def with_discounts(past: DataFrame, settled: DataFrame, policy: Policy = POLICY) -> DataFrame:
    """Add the confirmed discount of each past row's store, item and day, 0 where there was none."""
    confirmed = settled.filter("status = 'confirmed'").select(
        "store_id", "item_id", F.to_date("ts").alias("snapshot_date"), F.col("discount_pct").alias("discount")
    )
    discount = clip(F.coalesce("discount", dec(0, 5, 4)), dec(0, 5, 4), dec(policy.max_discount, 5, 4)).cast("double")
    return past.join(confirmed, ["store_id", "item_id", "snapshot_date"], "left").withColumn("discount", discount)


def clearing_discounts(ledger: DataFrame, model: PipelineModel | None, policy: Policy = POLICY) -> DataFrame:
    """Per ledger row near expiry, the smallest discount at which ``model`` expects its stock to sell;
    if none does, the smallest of those that sell most.  Without a model the results are null."""
    near = ledger.filter(F.col("shelf_life_hours") < policy.horizon_hours).withColumnsRenamed(
        {"shelf_life_hours": "hours_to_close", "price_history_7d": "price_history_mean"}
    )
    if model is None:
        nothing = {"discount_pct": "double", "recommended_price": "decimal(15,2)", "expected_units": "double", "clears": "boolean"}
        return near.select(*KEY, *[F.lit(None).cast(kind).alias(name) for name, kind in nothing.items()])
    percents = F.sequence(F.lit(0), F.lit(int(policy.max_discount * 100)), F.lit(STEP))
    tried = near.withColumn("percent", F.explode(percents)).withColumn("discount", F.col("percent") / 100)
    units = F.col("units")
    best = grouped(add_units(tried, model), KEY).agg(
        F.min(F.when(units >= F.col("stock").cast("double"), F.struct("percent", "units"))).alias("enough"),
        F.max(F.struct("units", (-F.col("percent")).alias("less"))).alias("most"),
    )
    percent = F.coalesce("enough.percent", -F.col("most.less"))
    expected = F.greatest(F.coalesce("enough.units", "most.units"), F.lit(0.0))
    return best.withColumn("percent", percent).withColumn("expected_units", expected).select(
        *KEY, (F.col("percent") / 100).alias("discount_pct"),
        marked_down_price(F.col("current_price"), (F.col("percent").cast("decimal(3,0)") / 100).cast("decimal(3,2)")).alias("recommended_price"),
        "expected_units", (F.col("expected_units") >= F.col("stock").cast("double")).alias("clears"),
    )
