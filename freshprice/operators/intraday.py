"""The hour-based intraday rule: items with few hours left and enough stock get
a 20 to 40 percent markdown with confidence and risk scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshprice.config import POLICY, Policy
from freshprice.functions.money import dec, marked_down_price

D = "decimal(30,12)"


def intraday_markdown(items: DataFrame, policy: Policy = POLICY) -> DataFrame:
    h = F.col("shelf_life_hours").cast(D)
    s = F.col("stock").cast(D)
    rec = F.coalesce((F.col("shelf_life_hours") < 8) & (F.col("stock") > 10), F.lit(False))
    disc = F.when(h < 4, dec("0.40", 3, 2)).when(h < 6, dec("0.30", 3, 2)).otherwise(dec("0.20", 3, 2))
    u = F.least((F.lit(8).cast(D) - h) / F.lit(8).cast(D), F.lit(1).cast(D))
    cap = dec("0.99", 3, 2)
    confidence = F.least(
        dec("0.60", 3, 2) + dec("0.28", 3, 2) * u + dec("0.12", 3, 2) * F.least(s / F.lit(25).cast(D), F.lit(1).cast(D)),
        cap,
    )
    risk = F.least(dec("0.6", 2, 1) * u + dec("0.4", 2, 1) * F.least(s / F.lit(30).cast(D), F.lit(1).cast(D)), cap)
    only = lambda c: F.when(rec, c)
    return items.select(
        "item_id",
        rec.alias("recommended"),
        only(disc.cast("double")).alias("discount_pct"),
        only(marked_down_price(F.col("current_price"), disc)).alias("recommended_price"),
        only(F.round(confidence, 2).cast("double")).alias("confidence"),
        only(F.round(risk, 2).cast("double")).alias("expiry_risk"),
        only(disc > dec(policy.max_discount, 3, 2)).alias("manager_required"),
        only(F.coalesce(F.col("sales_velocity_7d").cast("double"), F.lit(policy.intraday_velocity))).alias(
            "sales_velocity_7d"
        ),
    )
