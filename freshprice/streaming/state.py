"""Current stock per location and current expiry per bin, kept up to date from
the change streams.

The latest version per key is a streaming aggregation of
``max(struct(change time, landing time, ..., operation rank))``: Spark keeps
one buffer per key in its checkpointed state store, a change older than the
stored version can never win, and a late insert older than a stored delete
cannot revive the key.  Each trigger passes on the keys that changed, which
``keyed_tables`` stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshprice.functions.dates import parse_compact_date
from freshprice.operators.changes import EXPIRY_KEY, STOCK_KEY, op_rank
from freshprice.streaming.keyed_tables import read_latest, write_changes
from freshprice.streaming.sources import read_stream, run


def _latest(stream: DataFrame, key: list[str], order: list, payload: list[str]) -> DataFrame:
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order)] + [F.col(c) for c in payload]
    return stream.filter(F.col("_cdc_ts").isNotNull()).groupBy(*key).agg(F.max(F.struct(*fields)).alias("_v"))


def stock_state_stream(spark: SparkSession, root: str, max_files: int | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    s = read_stream(spark, root, "stock_changes", max_files, checkpoint)
    order = [F.col("_cdc_ts"), F.col("_ingest_ts"), F.col("LABST"), F.col("MEINH"), op_rank(F.col("_cdc_op"))]
    return _latest(s, STOCK_KEY, order, ["LABST", "MEINH", "_cdc_op", "_cdc_ts"])


def expiry_state_stream(spark: SparkSession, root: str, max_files: int | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    s = read_stream(spark, root, "expiry_changes", max_files, checkpoint)
    order = [F.col("_cdc_ts"), F.col("_ingest_ts"), F.col("VFDAT"), F.col("ANZME"), op_rank(F.col("_cdc_op"))]
    return _latest(s, EXPIRY_KEY, order, ["VFDAT", "ANZME", "MEINH", "_cdc_op", "_cdc_ts"])


def maintain(state: DataFrame, state_path: str, key: list[str], checkpoint: str) -> DataFrame:
    """Consume the input present now and return the latest version of every key."""
    query = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_changes(state_path, key))
        .trigger(availableNow=True)
        .start()
    )
    run(query)
    return read_latest(state.sparkSession, state_path, key, state.schema)


def live_stock(v: DataFrame) -> DataFrame:
    """Live rows of the stock state: the latest operation is neither a delete nor null."""
    return v.select(
        *STOCK_KEY, F.col("_v.LABST").alias("LABST"), F.col("_v.MEINH").alias("MEINH"),
        F.col("_v._cdc_op").alias("_cdc_op"), F.col("_v._cdc_ts").alias("last_change_ts"),
    ).filter(F.col("_cdc_op").isNotNull() & (F.col("_cdc_op") != "D"))


def live_expiry(v: DataFrame) -> DataFrame:
    return v.select(
        *EXPIRY_KEY, F.col("_v.VFDAT").alias("VFDAT"), parse_compact_date(F.col("_v.VFDAT")).alias("expiry_date"),
        F.col("_v.ANZME").alias("ANZME"), F.col("_v.MEINH").alias("MEINH"),
        F.col("_v._cdc_op").alias("_cdc_op"), F.col("_v._cdc_ts").alias("last_change_ts"),
    ).filter(F.col("_cdc_op").isNotNull() & (F.col("_cdc_op") != "D"))
