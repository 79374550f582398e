"""The model feature table: training frame, labels, profiles and history reseed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

FEATURES = [
    "inventory_age_days", "stock_pressure", "hour_of_day", "sales_velocity_7d", "weather_signal",
    "price_history_mean",
]
RISK_FEATURE = "expiry_risk"


def price_history_mean(history: Column) -> Column:
    """Mean of the price history; null when the list is null, empty or holds a null."""
    total = F.aggregate(history, F.lit(0.0), lambda acc, x: acc + x)
    usable = (F.size(history) > 0) & ~F.exists(history, lambda x: x.isNull())
    return F.when(history.isNotNull() & usable, total / F.size(history))


def discount_label(pressure: Column, hours: Column) -> Column:
    """0.3 * pressure + 0.2 * (1 - hours / 10), clipped to [0, 0.5], in decimal arithmetic."""
    p = pressure.cast("decimal(20,10)")
    h = hours.cast("decimal(20,10)")
    raw = F.lit(0.3).cast("decimal(2,1)") * p + F.lit(0.2).cast("decimal(2,1)") * (F.lit(1) - h / F.lit(10))
    clipped = F.least(F.greatest(raw, F.lit(0).cast("decimal(2,1)")), F.lit(0.5).cast("decimal(2,1)"))
    return F.when(p.isNotNull() & h.isNotNull(), clipped.cast("double"))


def history_array(features: DataFrame) -> Column:
    """The price history as array<double>, parsing it when a feature table stores it as JSON text."""
    col = F.col("price_history_7d")
    if isinstance(features.schema["price_history_7d"].dataType, StringType):
        return F.from_json(col, "array<double>")
    return col


def training_frame(features: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Six features as doubles (nulls kept) with both labels, one row per feature row."""
    hours = F.col("shelf_life_hours")
    cols = [
        "item_id",
        *[F.col(c).cast("double").alias(c) for c in FEATURES[:-1]],
        price_history_mean(history_array(features)).alias("price_history_mean"),
        F.when(hours < 6, 1).otherwise(0).cast("int").alias("expiry_label"),
        discount_label(F.col("stock_pressure"), hours).alias("discount_label"),
    ]
    return features.select(*cols, *(keep or []))


def _by_feature(rows: DataFrame) -> DataFrame:
    """A row per feature and row of ``rows``: ``feature`` and its ``value``, null for NaN."""
    values = {f: F.col(f).cast("double") for f in FEATURES}
    pairs = [F.struct(F.lit(f).alias("feature"), F.when(~F.isnan(v), v).alias("value")) for f, v in values.items()]
    return rows.select(F.inline(F.array(*pairs)))


def skew(learned: DataFrame, priced: DataFrame) -> DataFrame:
    """Per feature: counts, missing values, mean and range on both sides, and the share of priced
    values outside the learned range."""
    value = F.col("value")

    def described(side: str) -> list[Column]:
        return [
            F.count("value").alias(f"{side}_n"), F.count(F.when(value.isNull(), 1)).alias(f"{side}_missing"),
            F.avg("value").alias(f"{side}_mean"), F.min("value").alias(f"{side}_min"), F.max("value").alias(f"{side}_max"),
        ]

    every = learned.sparkSession.createDataFrame([(f,) for f in FEATURES], "feature string")
    train = every.join(_by_feature(learned).groupBy("feature").agg(*described("train")), "feature", "left")
    outside = (value < F.col("train_min")) | (value > F.col("train_max"))
    scored = _by_feature(priced).join(F.broadcast(train), "feature").groupBy("feature").agg(
        *described("scored"), F.avg(outside.cast("double")).alias("outside_share")
    )
    return train.join(scored, "feature", "left").na.fill(0, ["train_n", "train_missing", "scored_n", "scored_missing"]).select(
        "feature", *(f"{side}_{c}" for side in ("train", "scored") for c in ("n", "missing", "mean", "min", "max")), "outside_share"
    )


def require_rows(df: DataFrame, what: str) -> DataFrame:
    if df.isEmpty():
        raise ValueError(f"{what} is empty")
    return df


def reseed_history(features: DataFrame, days: int = 7) -> DataFrame:
    """Rows without a price history get the current price repeated ``days`` times and no scores."""
    history = F.col("price_history_7d")
    need = (history.isNull() | (F.size(history) == 0)) & F.col("current_price").isNotNull()
    return (
        features.filter(need)
        .withColumn("price_history_7d", F.array_repeat(F.col("current_price").cast("double"), days))
        .withColumn("expiry_risk", F.lit(None).cast("decimal(5,4)"))
        .withColumn("discount_pct", F.lit(None).cast("decimal(5,4)"))
        .select(*features.columns)
    )


def upsert_by_item(current: DataFrame, new: DataFrame) -> DataFrame:
    """Insert or replace rows by item_id."""
    return current.join(new.select("item_id"), "item_id", "left_anti").unionByName(new).select(*current.columns)
