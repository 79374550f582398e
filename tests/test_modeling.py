"""Feature-table jobs against reference SQL, and model jobs against their laws."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from freshprice.operators import models
from freshprice.plans import modeling, refresh
from freshprice.plans import reference_sql as sql

from tests.helpers import assert_same_rows, duckdb_rows

CASES = [
    (modeling.training_frame, sql.TRAINING_FRAME_SQL),
    (modeling.label_profile, sql.LABEL_PROFILE_SQL),
    (modeling.intraday_markdown, sql.INTRADAY_MARKDOWN_SQL),
    (modeling.rule_risk_metrics, sql.RULE_RISK_METRICS_SQL),
    (modeling.feature_skew, sql.FEATURE_SKEW_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, root_name, job, query):
    root = os.path.join(data_root, root_name)
    assert_same_rows(job(spark, root), root, query)


def test_label_profile_approx_within_rank_tolerance(spark, sf001):
    cols, rows = duckdb_rows(sf001, sql.TRAINING_FRAME_SQL)
    labels = sorted(r[cols.index("discount_label")] for r in rows if r[cols.index("discount_label")] is not None)
    n = len(labels)
    out = modeling.label_profile_approx(spark, sf001).first()
    assert out["min"] <= out["q1"] <= out["median"] <= out["q3"] <= out["max"]
    for p, v in ((0.25, out["q1"]), (0.5, out["median"]), (0.75, out["q3"])):
        ranks = [i + 1 for i, x in enumerate(labels) if x == pytest.approx(v)]
        assert ranks and min(abs(k - p * n) for k in ranks) <= max(1, 0.01 * n) + 1


@pytest.fixture(scope="module")
def model_dir():
    return tempfile.mkdtemp(prefix="freshprice-models-")


def test_risk_training_beats_constant_and_reloads(spark, sf001, model_dir):
    from pyspark.ml import PipelineModel

    from freshprice.operators import models as mdl

    r = modeling.risk_model_training(spark, sf001, model_dir).first()
    assert r["n_rows"] == r["positives"] + r["negatives"]
    assert r["accuracy"] >= max(r["positives"], r["negatives"]) / r["n_rows"]
    assert 0.0 <= r["risk_min"] <= r["risk_max"] <= 1.0
    frame = modeling.frame_of(spark, sf001)
    reloaded = PipelineModel.load(f"{model_dir}/risk")
    risks = [row["expiry_risk"] for row in mdl.add_risk(frame, reloaded).collect()]
    assert (min(risks), max(risks)) == pytest.approx((r["risk_min"], r["risk_max"]))


def test_discount_training_beats_constant(spark, sf001, model_dir):
    r = modeling.discount_model_training(spark, sf001, model_dir).first()
    cols, rows = duckdb_rows(sf001, sql.TRAINING_FRAME_SQL)
    y = [row[cols.index("discount_label")] for row in rows if row[cols.index("discount_label")] is not None]
    mean = sum(y) / len(y)
    assert r["mae"] < sum(abs(v - mean) for v in y) / len(y)
    assert 0.0 <= r["pred_min"] <= r["pred_max"] <= 0.5 and r["n_rows"] == len(y)


def test_export_trains_once_then_loads(spark, sf001):
    location = tempfile.mkdtemp(prefix="freshprice-export-")
    first = {r["model"]: r for r in modeling.model_export(spark, sf001, location).collect()}
    assert first["risk"]["trained"] and first["discount"]["trained"]
    assert first["risk"]["n_features"] == 6 and first["discount"]["n_features"] == 7
    scored_once = modeling.model_scoring(spark, sf001, location).collect()
    second = {r["model"]: r for r in modeling.model_export(spark, sf001, location).collect()}
    assert not second["risk"]["trained"] and not second["discount"]["trained"]
    assert modeling.model_scoring(spark, sf001, location).collect() == scored_once
    for r in scored_once:
        assert 0.05 <= r["discount_pct"] <= 0.5 and 0.6 <= r["confidence"] <= 0.99
        assert not r["manager_required"] and r["recommended"]
    assert sorted(r["position"] for r in scored_once) == list(range(1, len(scored_once) + 1))


def test_cross_validation_laws(spark, sf001):
    risk = modeling.risk_cross_validation(spark, sf001, k=3).first()
    assert risk["k"] == 3 and risk["n_rows"] == risk["positives"] + risk["negatives"]
    assert 0.0 <= risk["precision"] <= 1.0 and 0.0 <= risk["f1"] <= 1.0
    disc = modeling.discount_cross_validation(spark, sf001, k=3).first()
    assert disc["rmse"] >= disc["mae"] and 0.0 <= disc["pred_min"] <= disc["pred_max"] <= 0.5


def test_folds_are_near_equal_and_leave_one_out(spark, sf001):
    frame = modeling.frame_of(spark, sf001)
    n = frame.count()
    sizes = [r["count"] for r in modeling.with_folds(frame, 5).groupBy("fold").count().collect()]
    assert sum(sizes) == n and max(sizes) - min(sizes) <= 1
    loo = modeling.with_folds(frame, n).groupBy("fold").count()
    assert loo.count() == n and loo.agg(F.max("count")).first()[0] == 1


def test_holdout_split_is_stable_and_sized(spark, sf001):
    frame = modeling.frame_of(spark, sf001)
    n = frame.count()
    a = sorted(r["item_id"] for r in modeling.holdout_split(frame).filter("holdout").collect())
    b = sorted(r["item_id"] for r in modeling.holdout_split(frame).filter("holdout").collect())
    assert a == b and abs(len(a) - 0.2 * n) <= 0.01 * n + 1


def test_model_queue_cards_follow_scoring(spark, sf001):
    location = tempfile.mkdtemp(prefix="freshprice-cards-")
    scored = {r["item_id"]: r for r in modeling.model_scoring(spark, sf001, location).collect()}
    cards = modeling.model_queue_cards(spark, sf001, location).collect()
    assert len(cards) == len(scored)
    for c in cards:
        s = scored[c["item"]["item_id"]]
        assert c["position"] == s["position"] and c["rec"]["discount_pct"] == s["discount_pct"]
        assert c["rec"]["recommended"] and c["rec"]["expiry_risk"] == s["expiry_risk"]
        assert c["item"]["name_fr"] is not None


def test_evaluation_repeats_the_cross_validations(spark, sf0001):
    found = {(r["model"], r["metric"]): r["value"] for r in modeling.model_evaluation(spark, sf0001, k=2).collect()}
    risk = modeling.risk_cross_validation(spark, sf0001, k=2).first()
    disc = modeling.discount_cross_validation(spark, sf0001, k=2).first()
    for name in ("n_rows", "precision", "recall", "roc_auc"):
        assert found["risk", name] == pytest.approx(risk[name])
    for name in ("n_rows", "mae", "rmse"):
        assert found["discount", name] == pytest.approx(disc[name])


def test_new_models_replace_the_saved_pair_only_if_better(spark, sf0001):
    location = tempfile.mkdtemp(prefix="freshprice-promotion-")
    first, again = (modeling.model_promotion(spark, sf0001, location).collect() for _ in range(2))
    assert all(r["promoted"] and r["current_value"] is None for r in first)
    assert not any(r["promoted"] for r in again)
    held_out = modeling.holdout_metrics(spark, sf0001).first()
    assert held_out["n_train"] + held_out["n_test"] == modeling.frame_of(spark, sf0001).count()
    values = {r["metric"]: r["current_value"] for r in again}
    assert (values["roc_auc"], values["mae"]) == pytest.approx((held_out["roc_auc"], held_out["mae"]))


def test_feedback_keeps_better_saved_models(spark, sf0001):
    location = tempfile.mkdtemp(prefix="freshprice-feedback-")
    frame = modeling.frame_of(spark, sf0001)
    # Deep trees that have seen every item can't be beaten on some of them.
    params = models.TreeParams(trees=30, depth=6, learning_rate=0.3)
    risk = models.fit_risk(frame, params)
    models.save_models(risk, models.fit_discount(frame, risk, params), location)
    found = modeling.feedback_retraining(spark, sf0001, location).first()
    assert found["current_mae"] < found["candidate_mae"] and not found["promoted"]


def test_model_markdowns_price_the_ledger(spark, sf0001):
    location = tempfile.mkdtemp(prefix="freshprice-markdowns-")
    rows = modeling.model_markdowns(spark, sf0001, location=location).collect()
    ledger = refresh.freshness_ledger_job(spark, sf0001).filter("shelf_life_hours < 96").collect()
    assert sorted((r["item_id"], r["store_id"], str(r["uom"])) for r in rows) == sorted(
        (r["item_id"], r["store_id"], str(r["uom"])) for r in ledger)
    for r in rows:
        assert 0 <= r["discount_pct"] <= 0.5 and r["recommended_price"] <= r["current_price"]
        assert r["recommended"] == (r["discount_pct"] >= 0.05)
