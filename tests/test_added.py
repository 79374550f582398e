"""Audit queries that extend the core flows: expiry quarantine, sell-through, write-off value and model review."""

from __future__ import annotations

import pytest

from freshprice.plans import approvals, audits
from freshprice.plans import reference_sql as sql

from tests.helpers import assert_same_rows


@pytest.mark.parametrize("job,query", [
    (audits.expiry_quarantine, sql.EXPIRY_QUARANTINE_SQL),
    (approvals.markdown_sell_through, sql.MARKDOWN_SELL_THROUGH_SQL),
    (audits.write_off_value, sql.WRITE_OFF_VALUE_SQL),
    (approvals.till_price_variance, sql.TILL_PRICE_VARIANCE_SQL),
], ids=["expiry_quarantine", "markdown_sell_through", "write_off_value", "till_price_variance"])
def test_job_matches_sql(spark, sf001, job, query):
    assert_same_rows(job(spark, sf001), sf001, query)


def test_model_vs_rule_covers_every_tier_row(spark, sf001):
    import tempfile

    from freshprice.plans import modeling
    from freshprice.plans.refresh import recommendations_frame

    out = modeling.model_vs_rule_markdowns(spark, sf001, location=tempfile.mkdtemp(prefix="freshprice-cmp-"))
    assert out.count() == recommendations_frame(spark, sf001).count()
    bad = out.filter("model_discount < 0 OR model_discount > 0.5 OR discount_gap <> model_discount - tier_discount")
    assert bad.count() == 0
