"""The daily morning refresh: build and store the freshness ledger, then price
every item close to expiry with the tier rules and store the recommendations.

Each job takes the Spark session and the folder that holds the feeds, reads
the feeds with their declared schemas and returns its result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freshprice.config import POLICY
from freshprice.operators.ledger import (
    LEDGER_COLUMNS,
    freshness_ledger,
    quarantined_expiry,
)
from freshprice.operators.pricing import recommend_prices
from freshprice.session import table_path
from freshprice.sources import tables
from freshprice.sources.sinks import overwrite_table


def ledger_frame(spark: SparkSession, root: str, as_of=None, policy=POLICY) -> DataFrame:
    """The ledger as a lazy plan over the feeds, without writing anything."""
    return freshness_ledger(
        tables.price_conditions(spark, root),
        tables.stock_changes(spark, root),
        tables.expiry_changes(spark, root),
        as_of,
        policy,
    )


def recommendations_frame(spark: SparkSession, root: str, as_of=None, policy=POLICY) -> DataFrame:
    """Tier-rule recommendations as a lazy plan over the feeds."""
    return recommend_prices(ledger_frame(spark, root, as_of, policy), as_of, policy)


def write_ledger(spark: SparkSession, root: str, as_of=None, policy=POLICY) -> DataFrame:
    """Quarantine bad expiry rows, then build and store the ledger; returns the stored ledger."""
    overwrite_table(
        quarantined_expiry(tables.expiry_changes(spark, root)),
        table_path(spark, root, "expiry_quarantine"),
    )
    return overwrite_table(ledger_frame(spark, root, as_of, policy), table_path(spark, root, "ledger"))


def freshness_ledger_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Daily freshness ledger per item, store and unit, written to the ledger table."""
    return write_ledger(spark, root, as_of).select(*LEDGER_COLUMNS)


def markdown_refresh_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Store the ledger, then store tier-rule recommendations for rows under 96 hours."""
    ledger = write_ledger(spark, root, as_of)
    recs = recommend_prices(ledger, as_of)
    return overwrite_table(recs, table_path(spark, root, "recommendations"))
