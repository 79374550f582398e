"""Past mornings judged against the tills, compared with SQL that pairs rows with till lines."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from freshprice.operators import models as mdl
from freshprice.plans import outcomes
from freshprice.plans import reference_sql as sql

from tests.helpers import assert_same_rows, duckdb_rows

JOBS = [
    (outcomes.risk_backtest, sql.RISK_BACKTEST_SQL),
    (outcomes.markdown_impact, sql.MARKDOWN_IMPACT_SQL),
    (outcomes.markdown_reconciliation, sql.MARKDOWN_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_sql(spark, data_root, folder, job, query):
    root = os.path.join(data_root, folder)
    assert_same_rows(job(spark, root), root, query)


def test_features_are_those_of_each_morning(spark, data_root):
    root = os.path.join(data_root, "odd")
    judged = outcomes._judged(spark, root, outcomes.START, outcomes.END)
    rows = outcomes._featured(spark, root, judged, outcomes.START, outcomes.END)
    assert_same_rows(rows.withColumn("risk", F.col("expiry_risk")), root, sql.PAST_OUTCOMES_SQL)


def test_outcome_model_leaves_the_last_two_days_out(spark, sf001, workdir):
    location = os.path.join(workdir, "outcome")
    row = outcomes.outcome_risk_training(spark, sf001, location=location).first()
    cols, rows = duckdb_rows(sf001, sql.PAST_OUTCOMES_SQL)
    last = [r for r in rows if r[cols.index("snapshot_date")].day >= 15]
    positives = sum(r[cols.index("outlasts")] for r in last)
    assert (row["n_train"], row["n_test"]) == (len(rows) - len(last), len(last))
    assert (row["positives"], row["negatives"]) == (positives, len(last) - positives)
    assert 0 <= row["model_auc"] <= 1 and 0 <= row["tier_auc"] <= 1
    assert mdl.PipelineModel.load(location).stages


def test_clearance_takes_the_first_discount_that_sells_out(spark, sf001, workdir):
    location = os.path.join(workdir, "units")
    found = outcomes.clearance_markdowns(spark, sf001, location=location).collect()
    ledger = outcomes.corrected_ledger_frame(spark, sf001).filter("shelf_life_hours < 96").withColumnsRenamed(
        {"shelf_life_hours": "hours_to_close", "price_history_7d": "price_history_mean"}
    )
    tried = ledger.crossJoin(spark.range(11).select((F.col("id") * 5 / 100).alias("discount")))
    units = {}
    for r in mdl.add_units(tried, mdl.PipelineModel.load(location)).collect():
        units.setdefault((r["item_id"], r["store_id"], r["uom"]), []).append((r["discount"], r["units"]))
    assert len(found) == len(units)
    for r in found:
        options = sorted(units[r["item_id"], r["store_id"], r["uom"]])
        enough = [o for o in options if o[1] >= float(r["stock"])]
        discount, expected = enough[0] if enough else max(options, key=lambda o: (o[1], -o[0]))
        assert r["discount_pct"] == pytest.approx(discount) and r["expected_units"] == pytest.approx(max(expected, 0))
        assert r["clears"] == bool(enough)


def test_without_past_rows_nothing_is_learned(spark, sf001, workdir):
    row = outcomes.outcome_risk_training(spark, sf001, "2020-01-01", "2020-01-07", os.path.join(workdir, "none")).first()
    assert tuple(row) == (0, 0, 0, 0, None, None)
