"""Approval jobs: guardrail and dedupe, rejections, the ERP outbox, reply
reconciliation, the daily decision funnel and the whole write-back loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshprice.operators import decisions as d
from freshprice.operators.feedback import units_after_approvals
from freshprice.operators.till_prices import price_variance
from freshprice.session import table_path
from freshprice.sources import tables
from freshprice.sources.sinks import append_new, overwrite_table


def approvals_frame(spark: SparkSession, root: str) -> DataFrame:
    return d.process_approvals(tables.decisions(spark, root))


def approval_processing(spark: SparkSession, root: str) -> DataFrame:
    """Guardrail every approval; the first valid one per store, item and day is queued.

    Stores the accepted keys and appends new confirmations.
    """
    approvals = overwrite_table(approvals_frame(spark, root), table_path(spark, root, "approvals"))
    overwrite_table(d.accepted_keys(approvals), table_path(spark, root, "accepted_keys"))
    append_new(approvals.filter(F.col("status") == "zmkd_queued"), table_path(spark, root, "confirmations"),
               ["decision_id"])
    return approvals


def rejection_log(spark: SparkSession, root: str) -> DataFrame:
    """Every rejection with its reason; new ones are appended to the rejections table."""
    rows = d.rejections(tables.decisions(spark, root))
    append_new(rows, table_path(spark, root, "rejections"), ["decision_id"])
    return rows


def condition_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Outbound condition records for queued approvals, written to the outbox table."""
    return overwrite_table(d.outbox(approvals_frame(spark, root)), table_path(spark, root, "outbox"))


def reply_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed, failed or pending per outbound record from the ERP replies."""
    return d.reconcile(approvals_frame(spark, root), tables.replies(spark, root))


def approval_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Daily decision funnel per store."""
    decisions = tables.decisions(spark, root)
    approvals = d.process_approvals(decisions)
    return d.outcomes(decisions, approvals, d.reconcile(approvals, tables.replies(spark, root)))


def decision_write_back(spark: SparkSession, root: str) -> DataFrame:
    """The whole approval loop, re-queuing keys whose records failed; stores the result."""
    return overwrite_table(
        d.write_back_loop(tables.decisions(spark, root), tables.replies(spark, root)),
        table_path(spark, root, "write_back"),
    )


def manager_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Markdowns a manager must act on: blocked for their size, or failed in the ERP and not mended since."""
    return d.open_issues(d.write_back_loop(tables.decisions(spark, root), tables.replies(spark, root), by_arrival=True))


def till_price_variance(spark: SparkSession, root: str) -> DataFrame:
    """Per store and day, the revenue tills gave up against base prices and the part of it that
    confirmed markdowns explain."""
    approvals = approvals_frame(spark, root)
    reconciled = d.reconcile(approvals, tables.replies(spark, root))
    return price_variance(tables.pos_lines(spark, root), tables.price_conditions(spark, root), approvals, reconciled)


def markdown_sell_through(spark: SparkSession, root: str, window_hours: int = 24) -> DataFrame:
    """Per store and day: queued markdowns, ERP confirmations and the units sold in the
    ``window_hours`` after each approval."""
    approvals = approvals_frame(spark, root)
    sold = units_after_approvals(approvals, tables.pos_lines(spark, root), window_hours)
    status = d.reconcile(approvals, tables.replies(spark, root)).select("decision_id", "status")
    queued = approvals.filter(F.col("status") == "zmkd_queued").select(
        "decision_id", "store_id", F.col("valid_from").alias("day")
    )
    rows = queued.join(sold.select("decision_id", "units_after"), "decision_id", "left").join(
        status, "decision_id", "left"
    )
    return rows.groupBy("store_id", "day").agg(
        F.count(F.lit(1)).alias("markdowns"),
        F.count(F.when(F.col("status") == "confirmed", 1)).alias("confirmed"),
        F.sum(F.coalesce("units_after", F.lit(0.0))).alias("units_after"),
    )
