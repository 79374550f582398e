"""The tier pricing rules and the guardrails shared by every pricing policy.

Risk comes from hours left, the discount from risk, and the guardrails clip the
discount, price the item in decimal and decide the review flags.  All of it is
column arithmetic, so pricing never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshprice.config import POLICY, Policy
from freshprice.functions.dates import ts_lit, today_of
from freshprice.functions.money import dec, marked_down_price, round_half_up

RISK = "decimal(3,2)"


def risk_tier(hours: Column, policy: Policy = POLICY) -> Column:
    """Expiry risk by hours left: 0.95 below 24 h, 0.75 below 48 h, 0.55 below 72 h, else 0.20."""
    *tiers, (_, default) = policy.risk_tiers
    expr = None
    for limit, risk in tiers:
        cond = hours < F.lit(limit)
        expr = F.when(cond, dec(risk, 3, 2)) if expr is None else expr.when(cond, dec(risk, 3, 2))
    return expr.otherwise(dec(default, 3, 2))


def discount_tier(risk: Column, policy: Policy = POLICY) -> Column:
    """Raw discount by risk: 0.40 from 0.90, 0.30 from 0.70, 0.20 from 0.50, else 0.05."""
    *tiers, (_, default) = policy.discount_tiers
    expr = None
    for floor, disc in tiers:
        cond = risk >= dec(floor, 3, 2)
        expr = F.when(cond, dec(disc, 3, 2)) if expr is None else expr.when(cond, dec(disc, 3, 2))
    return expr.otherwise(dec(default, 3, 2))


def confidence_of(risk: Column, policy: Policy = POLICY) -> Column:
    """min(0.60 + 0.39 * risk, 0.99), half up to 2 places, on decimals; returned as double."""
    raw = dec(policy.confidence_base, 3, 2) + dec(policy.confidence_slope, 3, 2) * risk.cast("decimal(10,6)")
    return round_half_up(F.least(raw, dec(policy.confidence_cap, 3, 2)), 2, 5).cast("double")


def apply_guardrails(df: DataFrame, price: str = "current_price", risk: str = "expiry_risk",
                     raw_discount: str = "raw_discount", policy: Policy = POLICY) -> DataFrame:
    """Clip the raw discount and derive price, confidence and the two flags.

    Rows with a null raw discount are dropped.  ``manager_required`` looks at
    the raw value, ``recommended`` at the clipped one.
    """
    raw = F.col(raw_discount).cast("decimal(12,6)")
    clipped = F.least(F.greatest(raw, dec(0, 3, 2)), dec(policy.max_discount, 3, 2))
    return (
        df.filter(F.col(raw_discount).isNotNull())
        .withColumn("_disc", clipped)
        .withColumn("recommended_price", marked_down_price(F.col(price), F.col("_disc")))
        .withColumn("confidence", confidence_of(F.col(risk).cast("decimal(10,6)"), policy))
        .withColumn("manager_required", raw > dec(policy.max_discount, 3, 2))
        .withColumn("recommended", F.col("_disc") >= dec(policy.min_discount, 3, 2))
        .withColumn("discount_pct", F.col("_disc").cast("double"))
        .withColumn(risk, F.col(risk).cast("double"))
        .drop("_disc")
    )


def tier_priced(df: DataFrame, hours: str, policy: Policy = POLICY) -> DataFrame:
    """Add expiry_risk, discount_pct, recommended_price, confidence and flags by the tier rules."""
    return apply_guardrails(
        df.withColumn("expiry_risk", risk_tier(F.col(hours), policy))
        .withColumn("raw_discount", discount_tier(F.col("expiry_risk"), policy)),
        policy=policy,
    ).drop("raw_discount")


RECOMMENDATION_COLUMNS = [
    "item_id", "store_id", "uom", "current_price", "stock", "hours_to_close", "sales_velocity_7d",
    "expiry_risk", "discount_pct", "recommended_price", "confidence", "manager_required",
    "recommended", "_gold_ts", "recommendation_date",
]


def recommend_prices(ledger: DataFrame, as_of=None, policy: Policy = POLICY) -> DataFrame:
    """Tier-rule recommendations for ledger rows with fewer than 96 hours left."""
    near = ledger.filter(F.col("shelf_life_hours") < F.lit(policy.horizon_hours)).withColumnRenamed(
        "shelf_life_hours", "hours_to_close"
    )
    priced = tier_priced(near, "hours_to_close", policy)
    return priced.select(
        *[c for c in RECOMMENDATION_COLUMNS if c not in ("_gold_ts", "recommendation_date")],
        ts_lit(as_of).alias("_gold_ts"),
        F.lit(today_of(as_of)).alias("recommendation_date"),
    )
