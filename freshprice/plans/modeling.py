"""Model jobs over the feature table: the training frame, label profiles, the
rule baseline, training, export, scoring, cross-validation, holdout metrics,
model-priced recommendations and the history reseed.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

from freshprice.config import POLICY
from freshprice.functions.dates import ts_lit, today_of
from freshprice.functions.money import marked_down_price
from freshprice.functions.ranking import global_rank
from freshprice.operators import decisions as dec_ops
from freshprice.operators import features as feat
from freshprice.operators import metrics as m
from freshprice.operators import models as mdl
from freshprice.operators.explain import top_reasons as explain
from freshprice.operators.feedback import item_feedback, units_after_approvals
from freshprice.operators.intraday import intraday_markdown as intraday_rule
from freshprice.operators.pricing import RECOMMENDATION_COLUMNS, risk_tier
from freshprice.plans.refresh import ledger_frame, recommendations_frame
from freshprice.session import STATE_VERSION, reliable_checkpoint, table_path
from freshprice.sources import tables
from freshprice.sources.sinks import overwrite_table, write_version


def model_location(spark: SparkSession, root: str) -> str:
    return table_path(spark, root, f"models-{STATE_VERSION}")


def frame_of(spark: SparkSession, root: str, keep=None) -> DataFrame:
    return feat.training_frame(tables.item_features(spark, root), keep)


def training_frame(spark: SparkSession, root: str) -> DataFrame:
    """Six features and both labels per feature row; an empty feature table is an error."""
    return feat.require_rows(frame_of(spark, root), "the feature table")


def _one_row(spark, values: dict, schema: StructType) -> DataFrame:
    return spark.createDataFrame([tuple(values[f.name] for f in schema.fields)], schema)


PROFILE_SCHEMA = StructType([
    StructField("n_rows", LongType()), StructField("positives", LongType()), StructField("negatives", LongType()),
    StructField("n_discount", LongType()), StructField("mean", DoubleType()), StructField("std", DoubleType()),
    StructField("min", DoubleType()), StructField("q1", DoubleType()), StructField("median", DoubleType()),
    StructField("q3", DoubleType()), StructField("max", DoubleType()),
])


def _profile_counts(frame: DataFrame) -> dict:
    y, d = F.col("expiry_label"), F.col("discount_label")
    r = frame.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(y == 1, 1)).alias("positives"),
        F.count(F.when(y == 0, 1)).alias("negatives"), F.count(d).alias("n_discount"),
        F.avg(d).alias("mean"), F.stddev_samp(d).alias("std"), F.min(d).alias("min"), F.max(d).alias("max"),
    ).first().asDict()
    return r


def label_profile(spark: SparkSession, root: str) -> DataFrame:
    """Class counts and the distribution of the discount label, with exact quartiles."""
    frame = frame_of(spark, root).persist()
    stats = _profile_counts(frame)
    q1, median, q3 = m.exact_quantiles(frame, "discount_label", [0.25, 0.5, 0.75])
    frame.unpersist()
    return _one_row(spark, {**stats, "q1": q1, "median": median, "q3": q3}, PROFILE_SCHEMA)


def label_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    """The label profile with sketch-based quartiles, for feature tables too large to sort."""
    frame = frame_of(spark, root)
    d, y = F.col("discount_label"), F.col("expiry_label")
    q = F.percentile_approx(d, [0.25, 0.5, 0.75], 10000)
    return frame.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(y == 1, 1)).alias("positives"),
        F.count(F.when(y == 0, 1)).alias("negatives"), F.count(d).alias("n_discount"),
        F.avg(d).alias("mean"), F.stddev_samp(d).alias("std"), F.min(d).alias("min"), q.alias("q"),
        F.max(d).alias("max"),
    ).select(
        "n_rows", "positives", "negatives", "n_discount", "mean", "std", "min",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "max",
    )


def intraday_markdown(spark: SparkSession, root: str) -> DataFrame:
    """The hour-based intraday rule over the feature table."""
    return intraday_rule(tables.item_features(spark, root))


CLASSIFIER_SCHEMA = StructType([
    StructField("n_rows", LongType()), StructField("positives", LongType()), StructField("negatives", LongType()),
    StructField("precision", DoubleType()), StructField("recall", DoubleType()), StructField("f1", DoubleType()),
    StructField("roc_auc", DoubleType()),
])


def rule_risk_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The tier rule's risk scored as a classifier of the expiry label: the baseline to beat."""
    frame = frame_of(spark, root, keep=["shelf_life_hours"]).filter(F.col("shelf_life_hours").isNotNull())
    scored = frame.select(
        F.col("expiry_label").alias("label"), risk_tier(F.col("shelf_life_hours")).cast("double").alias("score")
    ).withColumn("predicted", F.col("score") >= 0.5).persist()
    counts = m.classification_counts(scored)
    auc = m.roc_auc(scored, "score", positives=counts["positives"], negatives=counts["negatives"])
    scored.unpersist()
    return _one_row(spark, {**counts, "roc_auc": auc}, CLASSIFIER_SCHEMA)


RISK_FIT_SCHEMA = StructType([
    StructField("n_rows", LongType()), StructField("positives", LongType()), StructField("negatives", LongType()),
    StructField("accuracy", DoubleType()), StructField("risk_min", DoubleType()), StructField("risk_max", DoubleType()),
])


def risk_model_training(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Train and save the expiry-risk classifier; report in-sample fit."""
    location = location or model_location(spark, root)
    frame = feat.require_rows(frame_of(spark, root), "the feature table").persist()
    model = mdl.fit_risk(frame)
    model.write().overwrite().save(f"{location}/risk")
    scored = mdl.add_risk(frame, model)
    y, p = F.col("expiry_label"), F.col("expiry_risk")
    r = scored.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(y == 1, 1)).alias("positives"),
        F.count(F.when(y == 0, 1)).alias("negatives"),
        F.avg(F.when((p >= 0.5) == (y == 1), 1.0).otherwise(0.0)).alias("accuracy"),
        F.min(p).alias("risk_min"), F.max(p).alias("risk_max"),
    ).first().asDict()
    frame.unpersist()
    return _one_row(spark, r, RISK_FIT_SCHEMA)


DISCOUNT_FIT_SCHEMA = StructType([
    StructField("n_rows", LongType()), StructField("mae", DoubleType()), StructField("pred_min", DoubleType()),
    StructField("pred_max", DoubleType()), StructField("target_min", DoubleType()), StructField("target_max", DoubleType()),
])


def discount_model_training(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Train and save the discount regressor on six features plus in-sample risk."""
    location = location or model_location(spark, root)
    frame = feat.require_rows(frame_of(spark, root), "the feature table").persist()
    if mdl.models_present(spark, location)["risk"]:
        risk = PipelineModel.load(f"{location}/risk")
    else:
        risk = mdl.fit_risk(frame)
        risk.write().overwrite().save(f"{location}/risk")
    model = mdl.fit_discount(frame, risk)
    model.write().overwrite().save(f"{location}/discount")
    scored = mdl.score(frame.filter(F.col("discount_label").isNotNull()), risk, model)
    s = m.regression_summary(scored, "discount_label", "model_discount")
    frame.unpersist()
    return _one_row(spark, s, DISCOUNT_FIT_SCHEMA)


EXPORT_SCHEMA = StructType([
    StructField("model", StringType()), StructField("trained", BooleanType()), StructField("n_features", IntegerType()),
])


def model_export(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Load both saved models, or train and save both when either is missing."""
    location = location or model_location(spark, root)
    _, _, trained = mdl.load_or_train(frame_of(spark, root), location)
    rows = [("risk", trained, len(feat.FEATURES)), ("discount", trained, len(mdl.DISCOUNT_FEATURES))]
    return spark.createDataFrame(rows, EXPORT_SCHEMA)


def _models(spark, root, location):
    location = location or model_location(spark, root)
    risk, disc, _ = mdl.load_or_train(frame_of(spark, root), location)
    return risk, disc


def model_scoring(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Model-priced markdowns of at least five percent, most urgent first."""
    risk, disc = _models(spark, root, location)
    rows = frame_of(spark, root, keep=["current_price", "stock", "shelf_life_hours", F.col("sales_velocity_7d").cast("double").alias("velocity")])
    scored = mdl.score(rows, risk, disc).filter(F.col("model_discount") >= 0.05)
    d = F.col("model_discount")
    out = scored.select(
        "item_id",
        F.col("shelf_life_hours").cast("double").alias("hours_to_close"),
        "stock",
        F.col("velocity").alias("sales_velocity_7d"),
        F.round(F.col("expiry_risk"), 2).alias("expiry_risk"),
        F.round(d, 4).alias("discount_pct"),
        marked_down_price(F.col("current_price"), d.cast("decimal(30,18)")).alias("recommended_price"),
        F.round(F.least(F.lit(0.60) + F.lit(0.39) * F.col("expiry_risk"), F.lit(0.99)), 2).alias("confidence"),
        (d > 0.5).alias("manager_required"),
        F.lit(True).alias("recommended"),
    )
    ranked = global_rank(out, [F.col("hours_to_close").isNull(), F.col("hours_to_close"), F.col("item_id")], "_r")
    return ranked.select(
        "item_id", (F.col("_r") + 1).cast("int").alias("position"), "hours_to_close", "stock",
        "sales_velocity_7d", "expiry_risk", "discount_pct", "recommended_price", "confidence",
        "manager_required", "recommended",
    )


def model_queue_cards(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Model-priced markdowns shaped as device cards: ``item`` as in the store queue cards, and
    ``rec`` carrying the model's recommended flag, risk and velocity as well."""
    scored = model_scoring(spark, root, location)
    names = tables.item_features(spark, root).select("item_id", "name_fr", "name_nl", "current_price")
    rows = scored.join(names, "item_id", "left")
    item = F.struct(
        "item_id", F.coalesce("name_fr", "item_id").alias("name_fr"), F.coalesce("name_nl", "item_id").alias("name_nl"),
        F.col("current_price").cast("double").alias("current_price"), F.col("stock").cast("double").alias("stock"),
        "hours_to_close", "sales_velocity_7d",
    )
    rec = F.struct(
        "discount_pct", F.col("recommended_price").cast("double").alias("recommended_price"), "confidence",
        "manager_required", "recommended", "expiry_risk", "sales_velocity_7d",
    )
    return rows.select("position", item.alias("item"), rec.alias("rec"))


def with_folds(frame: DataFrame, k: int) -> DataFrame:
    """Fold = position in item-hash order modulo k: disjoint, sizes differ by at most one,
    and k equal to the row count leaves one row out per fold."""
    ranked = global_rank(frame, [F.xxhash64("item_id"), F.col("item_id")], "_rank")
    return ranked.withColumn("fold", F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop("_rank")


def _risk_cv_predictions(frame: DataFrame, k: int, parallelism: int = 4) -> DataFrame:
    data = with_folds(frame, k).persist()

    def fold(i):
        model = mdl.fit_risk(data.filter(F.col("fold") != i))
        return reliable_checkpoint(mdl.add_risk(data.filter(F.col("fold") == i), model).select(
            F.col("expiry_label").alias("label"), F.col("expiry_risk").alias("score")
        ))

    parts = mdl.run_folds(k, fold, parallelism)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("predicted", F.col("score") >= 0.5)


def _risk_cv_values(spark, root, k):
    pred = _risk_cv_predictions(frame_of(spark, root), k).persist()
    counts = m.classification_counts(pred)
    auc = m.roc_auc(pred, "score", positives=counts["positives"], negatives=counts["negatives"])
    pred.unpersist()
    return {**counts, "roc_auc": auc, "k": k}


CV_RISK_SCHEMA = StructType([StructField("k", IntegerType())] + CLASSIFIER_SCHEMA.fields)


def risk_cross_validation(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Out-of-fold precision, recall, F1 and ROC-AUC of the expiry-risk classifier."""
    return _one_row(spark, _risk_cv_values(spark, root, k), CV_RISK_SCHEMA)


def _discount_cv_values(spark, root, k, parallelism: int = 4, pseudo_labels: bool = False):
    frame = frame_of(spark, root).filter(F.col("discount_label").isNotNull())
    if pseudo_labels:
        # Each fold's classifier learns the full-data classifier's predicted classes instead of
        # the true labels (it has seen the held-out rows, so this leaks; kept for comparison).
        full = mdl.fit_risk(frame_of(spark, root))
        frame = mdl.add_risk(frame, full).withColumn(
            "expiry_label", (F.col("expiry_risk") >= 0.5).cast("int")
        ).drop("expiry_risk")
    data = with_folds(frame, k).persist()

    def fold(i):
        train = data.filter(F.col("fold") != i)
        risk = mdl.fit_risk(train)
        disc = mdl.fit_discount(train, risk)
        return reliable_checkpoint(mdl.score(data.filter(F.col("fold") == i), risk, disc).select(
            F.col("discount_label").alias("label"), F.col("model_discount").alias("prediction")
        ))

    parts = mdl.run_folds(k, fold, parallelism)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    s = m.regression_summary(out)
    data.unpersist()
    return {**s, "k": k}


CV_DISCOUNT_SCHEMA = StructType([
    StructField("k", IntegerType()), StructField("n_rows", LongType()), StructField("mae", DoubleType()),
    StructField("rmse", DoubleType()), StructField("margin_recovery", DoubleType()),
    StructField("target_min", DoubleType()), StructField("target_max", DoubleType()),
    StructField("pred_min", DoubleType()), StructField("pred_max", DoubleType()),
])


def discount_cross_validation(spark: SparkSession, root: str, k: int = 5, pseudo_labels: bool = False) -> DataFrame:
    """Out-of-fold MAE, RMSE and margin recovery of the discount regressor, with a per-fold risk model
    fitted on the other folds' true labels (or on full-data predictions with ``pseudo_labels``)."""
    return _one_row(spark, _discount_cv_values(spark, root, k, pseudo_labels=pseudo_labels), CV_DISCOUNT_SCHEMA)


EVAL_SCHEMA = StructType([
    StructField("model", StringType()), StructField("metric", StringType()), StructField("value", DoubleType()),
])


def model_evaluation(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Cross-validated metrics of both models in one long table."""
    risk = _risk_cv_values(spark, root, k)
    disc = _discount_cv_values(spark, root, k)
    rows = [("risk", name, None if risk[name] is None else float(risk[name]))
            for name in ("n_rows", "positives", "negatives", "precision", "recall", "f1", "roc_auc")]
    rows += [("discount", name, None if disc[name] is None else float(disc[name]))
             for name in ("n_rows", "mae", "rmse", "margin_recovery", "target_min", "target_max", "pred_min", "pred_max")]
    return spark.createDataFrame(rows, EVAL_SCHEMA)


HOLDOUT_SCHEMA = StructType([
    StructField("n_train", LongType()), StructField("n_test", LongType()),
    StructField("roc_auc", DoubleType()), StructField("mae", DoubleType()),
])


def holdout_split(frame: DataFrame, share: float = 0.2) -> DataFrame:
    """``holdout`` is true for round(share * n) rows chosen by item-id hash order; the same on every run."""
    n = frame.count()
    n_test = int(share * n + 0.5)
    ranked = global_rank(frame, [F.xxhash64("item_id"), F.col("item_id")], "_rank")
    return ranked.withColumn("holdout", F.col("_rank") < F.lit(n_test)).drop("_rank")


def holdout_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Train both models on 80 percent of items; ROC-AUC and MAE on the held-out 20 percent."""
    data = holdout_split(frame_of(spark, root)).persist()
    train, test = data.filter(~F.col("holdout")), data.filter(F.col("holdout"))
    risk = mdl.fit_risk(train)
    values = {"n_train": train.count(), "n_test": test.count(), **_test_values(test, risk, mdl.fit_discount(train, risk))}
    data.unpersist()
    return _one_row(spark, values, HOLDOUT_SCHEMA)


def _test_values(test: DataFrame, risk: PipelineModel, disc: PipelineModel) -> dict:
    """ROC-AUC of the risk model and MAE of the discount model on held-out rows."""
    scored = mdl.score(test, risk, disc).persist()
    auc = m.roc_auc(scored.select(F.col("expiry_label").alias("label"), F.col("expiry_risk").alias("score")), "score")
    mae = scored.filter(F.col("discount_label").isNotNull()).agg(
        F.avg(F.abs(F.col("model_discount") - F.col("discount_label")))
    ).first()[0]
    scored.unpersist()
    return {"roc_auc": auc, "mae": mae}


PROMOTION_SCHEMA = StructType([
    StructField("model", StringType()), StructField("metric", StringType()), StructField("current_value", DoubleType()),
    StructField("new_value", DoubleType()), StructField("promoted", BooleanType()),
])


def model_promotion(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Retrain both models on 80 percent of items; they replace the saved pair only if neither does
    worse than its predecessor on the other items and one does better, or if no pair was saved."""
    location = location or model_location(spark, root)
    data = holdout_split(frame_of(spark, root)).persist()
    train, test = data.filter(~F.col("holdout")), data.filter(F.col("holdout"))
    risk = mdl.fit_risk(train)
    disc = mdl.fit_discount(train, risk)
    new, current = _test_values(test, risk, disc), {}
    if all(mdl.models_present(spark, location).values()):
        current = _test_values(test, *mdl.load_models(location))

    def gain(metric: str, sign: int) -> float:
        values = new[metric], current[metric]
        change = 0.0 if None in values else sign * (values[0] - values[1])
        return change if abs(change) > 1e-9 else 0.0

    gains = [gain("roc_auc", 1), gain("mae", -1)] if current else [1.0]
    promoted = min(gains) >= 0 and max(gains) > 0
    if promoted:
        mdl.save_models(risk, disc, location)
    data.unpersist()
    rows = [(model, metric, current.get(metric), new[metric], promoted)
            for model, metric in (("risk", "roc_auc"), ("discount", "mae"))]
    return spark.createDataFrame(rows, PROMOTION_SCHEMA)


def model_markdowns(spark: SparkSession, root: str, as_of=None, location: str | None = None) -> DataFrame:
    """The morning recommendations with model scores in place of the tier tables; stored."""
    out = model_markdowns_frame(spark, root, as_of, location)
    return overwrite_table(out, table_path(spark, root, "model_recommendations")).select(*RECOMMENDATION_COLUMNS)


def _priced_rows(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The ledger rows that the models price, with their six features."""
    ledger = ledger_frame(spark, root, as_of).filter(F.col("shelf_life_hours") < POLICY.horizon_hours)
    return ledger.withColumn("price_history_mean", F.col("price_history_7d")).withColumn(
        "hour_of_day", F.col("hour_of_day").cast("double")
    ).withColumn("inventory_age_days", F.col("inventory_age_days").cast("double"))


def feature_skew(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The six features as the models learn them and as the ledger gives them for pricing.

    A feature whose priced values lie mostly outside the learned range is defined differently there.
    """
    return feat.skew(frame_of(spark, root), _priced_rows(spark, root, as_of))


def model_markdowns_frame(spark: SparkSession, root: str, as_of=None, location: str | None = None) -> DataFrame:
    risk, disc = _models(spark, root, location)
    scored = mdl.score(_priced_rows(spark, root, as_of), risk, disc)
    d = F.col("model_discount")
    out = scored.select(
        "item_id", "store_id", "uom", "current_price", "stock",
        F.col("shelf_life_hours").alias("hours_to_close"), "sales_velocity_7d", "expiry_risk",
        d.alias("discount_pct"),
        marked_down_price(F.col("current_price"), d.cast("decimal(30,18)")).alias("recommended_price"),
        F.round(F.least(F.lit(0.60) + F.lit(0.39) * F.col("expiry_risk"), F.lit(0.99)), 2).alias("confidence"),
        (F.col("raw_discount") > 0.5).alias("manager_required"),
        (d >= 0.05).alias("recommended"),
        ts_lit(as_of).alias("_gold_ts"),
        F.lit(today_of(as_of)).alias("recommendation_date"),
    )
    return out.select(*RECOMMENDATION_COLUMNS)


def model_vs_rule_markdowns(spark: SparkSession, root: str, as_of=None, location: str | None = None) -> DataFrame:
    """Tier-rule and model discounts side by side per ledger row, to review the models
    before they replace the tiers."""
    key = ["item_id", "store_id", "uom"]
    tier = recommendations_frame(spark, root, as_of).select(
        *key, "hours_to_close", F.col("discount_pct").alias("tier_discount"),
        F.col("recommended_price").alias("tier_price"),
    )
    model = model_markdowns_frame(spark, root, as_of, location).select(
        *key, F.col("discount_pct").alias("model_discount"), F.col("recommended_price").alias("model_price"),
        F.col("manager_required").alias("model_manager_required"),
    )
    # A null unit is a key value of its own, so the join is null-safe.
    cond = [tier[c].eqNullSafe(model[c]) for c in key]
    joined = tier.join(model, cond, "inner").select(
        *[tier[c] for c in key], "hours_to_close", "tier_discount", "model_discount", "tier_price",
        "model_price", "model_manager_required",
    )
    return joined.withColumn("discount_gap", F.col("model_discount") - F.col("tier_discount"))


def feature_history_reseed(spark: SparkSession, root: str) -> DataFrame:
    """Start a price history for rows without one and upsert them by item into a new snapshot.

    ``freshprice.sources.sinks.read_newest`` reads the last complete one.
    """
    current = tables.item_features(spark, root)
    new = feat.reseed_history(current)
    upserted = feat.upsert_by_item(current, new)
    written = write_version(upserted, table_path(spark, root, "feature_table"))
    sent, old, stored = new.count(), current.count(), written.count()
    if stored != old or stored < sent:
        raise RuntimeError(f"feature snapshot holds {stored} rows; expected {old} with {sent} reseeded")
    return written


def top_reasons(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Per scored item: Shapley values of the discount model and the three strongest reasons."""
    risk, disc = _models(spark, root, location)
    scored = mdl.score(frame_of(spark, root), risk, disc)
    return explain(scored, disc)


FEEDBACK_SCHEMA = StructType([
    StructField("feedback_approvals", LongType()), StructField("items_with_feedback", LongType()),
    StructField("units_after", DoubleType()), StructField("current_mae", DoubleType()),
    StructField("candidate_mae", DoubleType()), StructField("promoted", BooleanType()),
])


def feedback_retraining(spark: SparkSession, root: str, location: str | None = None,
                        window_hours: int = 24) -> DataFrame:
    """Weight items by units sold after their markdowns were approved, retrain, and promote
    the retrained models only when their held-out discount MAE beats that of the models in use.

    Those are the saved ones, which may have learned from held-out items and so are judged kindly;
    where none are saved, models trained without the weights stand in.
    """
    location = location or model_location(spark, root)
    approvals = dec_ops.process_approvals(tables.decisions(spark, root))
    per_approval = units_after_approvals(approvals, tables.pos_lines(spark, root), window_hours)
    fb = item_feedback(per_approval).persist()
    totals = fb.agg(F.sum("approvals").alias("a"), F.count(F.lit(1)).alias("i"), F.sum("units_after").alias("u")).first()
    frame = frame_of(spark, root).join(fb, "item_id", "left").withColumn(
        "weight", F.lit(1.0) + F.log1p(F.greatest(F.coalesce(F.col("units_after"), F.lit(0.0)), F.lit(0.0)))
    )
    data = holdout_split(frame).persist()
    train, test = data.filter(~F.col("holdout")), data.filter(F.col("holdout"))

    def holdout_mae(risk, disc):
        s = mdl.score(test.filter(F.col("discount_label").isNotNull()), risk, disc)
        return s.agg(F.avg(F.abs(F.col("model_discount") - F.col("discount_label")))).first()[0]

    if all(mdl.models_present(spark, location).values()):
        used_risk, used_disc = mdl.load_models(location)
    else:
        used_risk = mdl.fit_risk(train)
        used_disc = mdl.fit_discount(train, used_risk)
    current = holdout_mae(used_risk, used_disc)
    cand_risk = mdl.fit_risk(train, weight="weight")
    cand_disc = mdl.fit_discount(train, cand_risk, weight="weight")
    candidate = holdout_mae(cand_risk, cand_disc)
    promoted = current is not None and candidate is not None and candidate < current
    if promoted:
        # The pair that was judged, so that the next one is compared on items neither has learned from.
        mdl.save_models(cand_risk, cand_disc, location)
    data.unpersist()
    fb.unpersist()
    values = {
        "feedback_approvals": totals["a"] or 0, "items_with_feedback": totals["i"] or 0,
        "units_after": float(totals["u"] or 0.0), "current_mae": current, "candidate_mae": candidate,
        "promoted": bool(promoted),
    }
    return _one_row(spark, values, FEEDBACK_SCHEMA)
