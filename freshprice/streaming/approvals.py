"""Approval and reply streams.

Approvals: each micro-batch is decided against the accepted-key table written
by earlier batches, and writes its decisions and newly accepted keys under its
own batch id, so a replayed batch overwrites exactly what it wrote before.

Replies: a streaming aggregation per decision keeps whether any reply
succeeded, the best record number and the distinct error texts in Spark's
state store and a summary table; the status of all records follows from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshprice.operators import decisions as d
from freshprice.streaming.keyed_tables import read_latest, write_changes
from freshprice.streaming.sources import exists, read_stream, run


ACCEPTED_SCHEMA = "store_id string, item_id string, decision_id long, day date, batch long"


def _decide_batch(batch: DataFrame, taken: DataFrame | None) -> DataFrame:
    rows = d.checked_approvals(batch)
    candidates = rows.filter(F.col("guard").isNull())
    if taken is not None:
        candidates = candidates.join(taken.select(*d.KEY).distinct(), d.KEY, "left_anti")
    winners = candidates.groupBy(*d.KEY).agg(F.min("decision_id").alias("decision_id")).select(
        "decision_id", F.lit(True).alias("_won")
    )
    status = F.coalesce(
        F.col("guard"), F.when(F.col("_won"), F.lit("zmkd_queued")).otherwise(F.lit("already_applied"))
    )
    return d.confirm(rows.join(winners, "decision_id", "left").withColumn("status", status)).select(
        *d.APPROVAL_COLUMNS
    )


def approval_writer(out_path: str, accepted_path: str, released_path: str | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        # A key holds one day, so only the accepted keys of the batch's days matter.
        days = [r[0] for r in batch.select(F.to_date("ts")).distinct().collect()]
        taken = None
        if exists(spark, accepted_path):
            taken = (
                spark.read.schema(ACCEPTED_SCHEMA).parquet(accepted_path)
                .filter(F.col("day").isin(days) & (F.col("batch") < batch_id))
            )
            if released_path and exists(spark, released_path):
                taken = taken.join(spark.read.parquet(released_path).select("decision_id"), "decision_id", "left_anti")
        decided = _decide_batch(batch, taken).persist()
        decided.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")
        (
            d.accepted_keys(decided).withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch").parquet(accepted_path)
        )
        decided.unpersist()
        batch.unpersist()

    return write


def process_approval_stream(spark: SparkSession, root: str, out_path: str, accepted_path: str,
                            checkpoint: str, max_files: int | None = None,
                            released_path: str | None = None) -> None:
    """Decide new approvals; accepted decisions named in ``released_path`` no longer hold their key."""
    stream = read_stream(spark, root, "decisions", max_files, checkpoint)
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(approval_writer(out_path, accepted_path, released_path))
        .trigger(availableNow=True)
        .start()
    )
    run(query)


def process_reply_stream(spark: SparkSession, root: str, records: DataFrame, status_path: str,
                         released_path: str, checkpoint: str, max_files: int | None = None) -> None:
    """Fold new replies into the stored summary, then match the summary to all present records.

    Records change without new replies, so their status is written even if no reply arrived.
    ``released_path`` gets the store, item and day of failed records, which may be approved again.
    """
    summary_path = f"{status_path}_replies"
    summary = d.reply_summary(read_stream(spark, root, "replies", max_files, checkpoint))

    query = (
        summary.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_changes(summary_path, ["decision_id"]))
        .trigger(availableNow=True)
        .start()
    )
    run(query)
    known = read_latest(spark, summary_path, ["decision_id"], summary.schema)
    d.apply_replies(records, known).write.mode("overwrite").parquet(status_path)
    failed = spark.read.parquet(status_path).filter(F.col("status") == "failed").select("decision_id")
    days = records.select("decision_id", "store_id", "item_id", "day")
    days.join(failed, "decision_id").write.mode("overwrite").parquet(released_path)
