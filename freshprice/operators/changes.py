"""Change-feed operators: live rows and the current version of each key.

The current version is found with an aggregate of ``max(struct(order..., payload...))``
per key rather than a ranking window: it is combined map-side before the
shuffle, so a key that holds a third of the feed still costs one small record
per partition instead of one huge sorted task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from freshprice.functions.dates import parse_compact_date, ts_lit


def live_changes(changes: DataFrame) -> DataFrame:
    """Drop delete markers and rows with a null operation; every other row counts."""
    return changes.filter(F.col("_cdc_op").isNotNull() & (F.col("_cdc_op") != F.lit("D")))


def op_rank(op: Column) -> Column:
    """Tie order of operations at equal times: D < I < U < other < null."""
    return (
        F.when(op == "D", 0).when(op == "I", 1).when(op == "U", 2)
        .when(op.isNull(), 4).otherwise(3)
    )


def grouped(rows: DataFrame, key: list[str]) -> GroupedData:
    """Group by ``key``, behind a hash of it.

    Aggregates of structs sort their rows.  The hash tells most rows apart at once, where keys are long
    texts that begin alike.
    """
    return rows.groupBy(F.xxhash64(*key).alias("_hash"), *key)


def latest_versions(changes: DataFrame, key: list[str], order: list[Column | str],
                    payload: list[str]) -> DataFrame:
    """One row per key: the row greatest by ``order`` (nulls lowest), with its payload."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order_cols)] + [F.col(c) for c in payload]
    latest = grouped(changes, key).agg(F.max(F.struct(*fields)).alias("_v"))
    return latest.select(*key, *[F.col("_v")[c].alias(c) for c in payload])


def _up_to(changes: DataFrame, as_of) -> DataFrame:
    rows = changes.filter(F.col("_cdc_ts").isNotNull())
    if as_of is not None:
        rows = rows.filter(F.col("_cdc_ts") <= ts_lit(as_of))
    return rows


STOCK_KEY = ["MANDT", "MATNR", "WERKS", "LGORT"]
EXPIRY_KEY = ["MANDT", "LGNUM", "LGTYP", "LGPLA", "MATNR", "WERKS"]


def stock_versions(changes: DataFrame, as_of=None, by: tuple[str, ...] = ()) -> DataFrame:
    """Latest stock change per location (delete markers kept), up to ``as_of`` when given, and apart
    for each value of the columns in ``by``."""
    rows = _up_to(changes, as_of)
    return latest_versions(
        rows, [*STOCK_KEY, *by],
        ["_cdc_ts", "_ingest_ts", "LABST", "MEINH", op_rank(F.col("_cdc_op"))],
        ["LABST", "MEINH", "_cdc_op", "_cdc_ts"],
    ).withColumnRenamed("_cdc_ts", "last_change_ts")


def current_stock(changes: DataFrame, as_of=None) -> DataFrame:
    """Current stock per item, store and location; deleted locations removed."""
    return live_changes(stock_versions(changes, as_of)).select(
        *STOCK_KEY, "LABST", "MEINH", "_cdc_op", "last_change_ts"
    )


def expiry_versions(changes: DataFrame, as_of=None, by: tuple[str, ...] = ()) -> DataFrame:
    """Latest expiry change per bin (delete markers kept), up to ``as_of`` when given, and apart for
    each value of the columns in ``by``."""
    rows = _up_to(changes, as_of)
    return latest_versions(
        rows, [*EXPIRY_KEY, *by],
        ["_cdc_ts", "_ingest_ts", "VFDAT", "ANZME", op_rank(F.col("_cdc_op"))],
        ["VFDAT", "ANZME", "MEINH", "_cdc_op", "_cdc_ts"],
    ).withColumnRenamed("_cdc_ts", "last_change_ts")


def current_expiry(changes: DataFrame, as_of=None) -> DataFrame:
    """Current expiry date per bin; deleted bins removed, a bad date kept as null."""
    return live_changes(expiry_versions(changes, as_of)).select(
        *EXPIRY_KEY, "VFDAT", parse_compact_date("VFDAT").alias("expiry_date"),
        "ANZME", "MEINH", "_cdc_op", "last_change_ts",
    )
