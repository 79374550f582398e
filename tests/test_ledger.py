"""The freshness ledger and the morning refresh against their reference SQL."""

from __future__ import annotations

import importlib.resources as res

from freshprice.plans import refresh

from tests.helpers import assert_same_rows


def _sql(name: str) -> str:
    return res.files("freshprice.plans").joinpath(name).read_text()


def test_freshness_ledger_matches_sql(spark, sf001):
    assert_same_rows(refresh.freshness_ledger_job(spark, sf001), sf001, _sql("freshness_ledger.sql"))


def test_markdown_refresh_matches_sql(spark, sf001):
    from freshprice.plans.reference_sql import MARKDOWN_REFRESH_SQL

    assert_same_rows(refresh.markdown_refresh_job(spark, sf001), sf001, MARKDOWN_REFRESH_SQL)
