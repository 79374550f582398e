"""Landing streams: copy stock and expiry changes into checkpointed tables.

The parquet file sink commits each micro-batch through its metadata log, so
a restart resumes from the checkpoint with no lost or repeated rows, and
readers of the landed table only ever see committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freshprice.functions.dates import parse_compact_date
from freshprice.streaming.sources import read_stream, run


def land(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True,
         processing_time: str | None = None):
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start(target)


def stock_stream(spark: SparkSession, root: str, max_files: int | None = None,
                 checkpoint: str | None = None) -> DataFrame:
    """Stock changes exactly as delivered: nothing filtered, merged or corrected."""
    return read_stream(spark, root, "stock_changes", max_files, checkpoint)


def expiry_stream(spark: SparkSession, root: str, max_files: int | None = None,
                  checkpoint: str | None = None) -> DataFrame:
    """Expiry changes with the expiry date parsed once, strictly as yyyyMMdd."""
    return read_stream(spark, root, "expiry_changes", max_files, checkpoint).withColumn(
        "expiry_date", parse_compact_date("VFDAT")
    )


def land_stock(spark: SparkSession, root: str, target: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    run(land(stock_stream(spark, root, max_files, checkpoint), target, checkpoint))
    return spark.read.parquet(target)


def land_expiry(spark: SparkSession, root: str, target: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    run(land(expiry_stream(spark, root, max_files, checkpoint), target, checkpoint))
    return spark.read.parquet(target)
