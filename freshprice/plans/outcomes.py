"""Jobs that learn from what happened to stock: rule and model risk against the tills, the effect of
markdowns, and markdowns just deep enough to clear the shelf.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshprice.functions.dates import as_date, today_of, ts_lit
from freshprice.operators import decisions as d
from freshprice.operators import metrics, outcomes
from freshprice.operators import models as mdl
from freshprice.operators.clearance import clearing_discounts, with_discounts
from freshprice.plans.signals import corrected_ledger_frame
from freshprice.session import STATE_VERSION, materialize, table_path
from freshprice.sources import tables

START, END = "2026-05-10", "2026-05-16"
# Mornings at the end of a range that the risk model doesn't learn from.
HELD_OUT_DAYS = 2


def _judged(spark: SparkSession, root: str, start, end) -> DataFrame:
    """Past rows with their outcome."""
    changes = outcomes.latest_by_morning(tables.stock_changes(spark, root), tables.expiry_changes(spark, root), start, end)
    return outcomes.with_outcome(outcomes.stock_near_expiry(*changes, end), tables.pos_lines(spark, root), start, end)


def _featured(spark: SparkSession, root: str, rows: DataFrame, start, end) -> DataFrame:
    return outcomes.with_features(
        materialize(rows), tables.price_conditions(spark, root), tables.pos_lines(spark, root), tables.weather_obs(spark, root),
        tables.goods_receipts(spark, root), start, end,
    )


def _settled(spark: SparkSession, root: str) -> DataFrame:
    return d.settled_approvals(tables.decisions(spark, root), tables.replies(spark, root))


def risk_backtest(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    """How often stock in each risk tier really outlasted its sales until expiry, and what was left."""
    return outcomes.observed_risk(_judged(spark, root, start, end))


OUTCOME_SCHEMA = (
    "n_train bigint, n_test bigint, positives bigint, negatives bigint, model_auc double, tier_auc double"
)


def outcome_risk_training(spark: SparkSession, root: str, start=START, end=END, location: str | None = None) -> DataFrame:
    """Train the risk classifier on whether stock outlasted its sales, and compare it with the tier
    rule on the last two mornings, which it doesn't learn from.  The model is saved."""
    location = location or table_path(spark, root, f"models-{STATE_VERSION}/outcome_risk")
    rows = _featured(spark, root, _judged(spark, root, start, end), start, end).withColumnRenamed("expiry_risk", "tier_risk")
    rows = materialize(rows.withColumn("expiry_label", F.col("outlasts").cast("int")))
    first_held_out = as_date(end) - dt.timedelta(days=HELD_OUT_DAYS - 1)
    train, test = rows.filter(F.col("snapshot_date") < first_held_out), rows.filter(F.col("snapshot_date") >= first_held_out)

    def counts(side: DataFrame) -> dict[int, int]:
        return {r["expiry_label"]: r["count"] for r in side.groupBy("expiry_label").count().collect()}

    learned, held_out = counts(train), counts(test)
    auc = lambda scored, score: metrics.roc_auc(scored, score, "expiry_label", held_out.get(1, 0), held_out.get(0, 0))
    model_auc = None
    if len(learned) == 2:
        model = mdl.fit_risk(train)
        model.write().overwrite().save(location)
        model_auc = auc(mdl.add_risk(test, model), "expiry_risk")
    values = (sum(learned.values()), sum(held_out.values()), held_out.get(1, 0), held_out.get(0, 0), model_auc, auc(test, "tier_risk"))
    return spark.createDataFrame([values], OUTCOME_SCHEMA)


def markdown_impact(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    """Leftovers at expiry of items that stores marked down, rejected or left alone."""
    judged = _featured(spark, root, _judged(spark, root, start, end), start, end)
    return outcomes.impact(judged, _settled(spark, root), tables.decisions(spark, root))


def clearance_markdowns(spark: SparkSession, root: str, as_of=None, location: str | None = None) -> DataFrame:
    """The smallest discount at which each expiring item is expected to sell out, by a model of the
    units sold on past days.  The model is saved."""
    location = location or table_path(spark, root, f"models-{STATE_VERSION}/units_sold")
    start, end = today_of(as_of) - dt.timedelta(days=10), today_of(as_of) - dt.timedelta(days=4)
    # The past mornings and today's ledger depend on the same few changes of each key.
    stock, expiry = map(materialize, outcomes.latest_by_morning(
        tables.stock_changes(spark, root), tables.expiry_changes(spark, root), start, end, as_of
    ))
    sold = tables.pos_lines(spark, root).filter(F.col("sold_at") < ts_lit(as_of))
    past = outcomes.with_outcome(outcomes.stock_near_expiry(stock, expiry, end), sold, start, end)
    past = materialize(with_discounts(_featured(spark, root, past, start, end), _settled(spark, root)))
    model = None
    if not past.isEmpty():
        model = mdl.fit_units(past)
        model.write().overwrite().save(location)
    return clearing_discounts(corrected_ledger_frame(spark, root, as_of, stock, expiry), model)


def markdown_reconciliation(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Confirmed markdowns beside those in the ERP's price feed: lost, changed, unconfirmed or agreed."""
    return d.compare_with_feed(_settled(spark, root), tables.price_conditions(spark, root), as_of)
