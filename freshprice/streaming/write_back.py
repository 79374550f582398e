"""The approval loop, live: approvals and ERP replies arrive as streams in any order.

Replies name only their decision, so two streams follow one another.  The first keeps, per decision, the
approval and what its replies said, and stores both whenever they change.  The second settles the
approvals of all days with changes anew: of a store, item and day, an approval is sent to the ERP once all
before it have failed.

Both write to tables that a repeated micro-batch leaves as they were.  What they hold follows from the set
of rows read, not from their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from freshprice.operators import decisions as d
from freshprice.sources.schemas import DECISIONS
from freshprice.sources.sinks import complete_folders
from freshprice.streaming.keyed_tables import read_latest, write_changes
from freshprice.streaming.sources import exists, read_stream, run

# An approval as text, of which the least is kept if a decision comes with several.
APPROVAL_SCHEMA = "store_id string, item_id string, day date, at long, discount_pct string, guard string"
APPROVAL = (
    StructType().add("decision_id", "long").add("store_id", "string").add("item_id", "string").add("day", "date")
    .add("ts", "timestamp").add("discount_pct", DECISIONS["discount_pct"].dataType).add("guard", "string")
)
REPLY = StructType().add("rec_no", "string").add("errors", ArrayType(StringType()))
KNOWN_SCHEMA = StructType([*APPROVAL, *StructType().add("ok", "integer"), *REPLY])
CHANGE_SCHEMA = StructType([
    *APPROVAL, *StructType().add("status", "string").add("attempt", "integer"), *REPLY,
    *StructType().add("sent", "boolean").add("withdrawn", "boolean"),
])
ANSWER = ["status", "attempt", "rec_no", "errors"]


def _known(spark: SparkSession, root: str, max_files: int | None, checkpoint: str) -> DataFrame:
    """Per decision, the approval and what its replies said."""
    approvals = d.checked_approvals(read_stream(spark, root, "decisions", max_files, checkpoint)).select(
        "decision_id",
        F.to_json(F.struct(
            "store_id", "item_id", "day", F.unix_micros("ts").alias("at"),
            F.col("discount_pct").cast("string").alias("discount_pct"), "guard",
        )).alias("approval"),
    )
    replies = d.judged_replies(read_stream(spark, root, "replies", max_files, checkpoint)).filter(F.col("decision_id").isNotNull())
    errors = F.array_sort(F.array_distinct(F.flatten(F.collect_set("errors"))))
    return approvals.unionByName(replies, allowMissingColumns=True).groupBy("decision_id").agg(
        F.min("approval").alias("approval"), F.max("ok").alias("ok"), F.max("rec_no").alias("rec_no"),
        F.when(F.count("errors") > 0, errors).alias("errors"),
    )


def _typed(rows: DataFrame) -> DataFrame:
    """``rows`` with the fields of the approval as columns again."""
    return rows.withColumn("_a", F.from_json("approval", APPROVAL_SCHEMA)).select(
        "decision_id", "_a.store_id", "_a.item_id", "_a.day", F.timestamp_micros("_a.at").alias("ts"),
        F.col("_a.discount_pct").cast(DECISIONS["discount_pct"].dataType).alias("discount_pct"), "_a.guard",
        "ok", "rec_no", "errors",
    )


def _known_writer(path: str):
    write_known = write_changes(path, ["decision_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        if complete_folders(batch.sparkSession, f"{path}/changes/batch={batch_id}"):
            # The next stream may have listed the files of a repeated batch, so they stay; only its state is renewed.
            batch.write.format("noop").mode("overwrite").save()
        else:
            write_known(_typed(batch.filter("approval is not null")), batch_id)

    return write


def settle(known: DataFrame) -> DataFrame:
    """Status and attempt of each approval, with the ERP's answer if it was sent."""
    earlier = Window.partitionBy(*d.KEY, "guard").orderBy("decision_id").rowsBetween(Window.unboundedPreceding, -1)
    failed = F.col("ok").isNull() & F.col("errors").isNotNull()
    turn = known.withColumn("_held", F.count(F.when(~failed, 1)).over(earlier)).withColumn("_before", F.count(F.lit(1)).over(earlier))
    sent = F.col("guard").isNull() & (F.col("_held") == 0)
    answer = F.when(F.col("ok").isNotNull(), "confirmed").when(F.col("errors").isNull(), "pending").otherwise("failed")
    return turn.select(
        *[c for c in known.columns if c not in ("ok", "rec_no", "errors")],
        F.coalesce("guard", F.when(sent, answer).otherwise("already_applied")).alias("status"),
        F.when(sent, F.col("_before") + 1).cast("int").alias("attempt"),
        F.when(sent, F.col("rec_no")).alias("rec_no"), F.when(sent, F.col("errors")).alias("errors"),
    )


def _changed(settled: DataFrame, before: DataFrame) -> DataFrame:
    """Approvals whose status or answer isn't that of ``before``, and whether they are sent or withdrawn now."""
    shown = before.select("decision_id", F.struct(*ANSWER).alias("_shown"))
    was_sent, is_sent = F.col("_shown.attempt").isNotNull(), F.col("attempt").isNotNull()
    rows = settled.join(shown, "decision_id", "left").filter(~F.struct(*ANSWER).eqNullSafe(F.col("_shown")))
    return rows.withColumn("sent", is_sent & ~was_sent).withColumn("withdrawn", was_sent & ~is_sent).drop("_shown")


def _change_writer(known_path: str, changes_path: str, outbox_path: str):
    write_change = write_changes(changes_path, ["decision_id"])

    def of_days(days: list) -> Column:
        return F.col("day").isNull() | F.col("day").isin(days)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Approvals hold back only others of their day.  What was stored later belongs to later batches.
        found = batch.groupBy("day").agg(F.max("batch").alias("batch")).collect()
        days = of_days([r["day"] for r in found if r["day"] is not None])
        until = max((r["batch"] for r in found), default=-1) + 1
        known = read_latest(spark, known_path, ["decision_id"], KNOWN_SCHEMA, until, days)
        before = read_latest(spark, changes_path, ["decision_id"], CHANGE_SCHEMA, batch_id, days)
        changes = _changed(settle(known), before).select(*CHANGE_SCHEMA.fieldNames()).persist()
        write_change(changes, batch_id)
        moved = changes.filter("sent or withdrawn").withColumn("status", F.lit("zmkd_queued"))
        records = d.outbox(d.confirm(moved), keep=["withdrawn"])
        records.write.mode("overwrite").parquet(f"{outbox_path}/batch={batch_id}")
        changes.unpersist()

    return write


def process_write_back(spark: SparkSession, root: str, known_path: str, changes_path: str, outbox_path: str,
                       checkpoint: str, max_files: int | None = None) -> None:
    """Consume the approvals and replies present now.

    ``changes_path`` gets every change of an approval's status, ``outbox_path`` the record of each
    approval sent, and again with ``withdrawn`` if an earlier one was confirmed after all.
    """
    known = _known(spark, root, max_files, f"{checkpoint}/known")
    run(
        known.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/known")
        .foreachBatch(_known_writer(known_path)).trigger(availableNow=True).start()
    )
    if not exists(spark, known_path):
        return
    schema = StructType().add("day", "date").add("batch", "long")
    stored = spark.readStream.schema(schema).option("maxFileAge", "36500d").parquet(f"{known_path}/changes")
    run(
        stored.writeStream.option("checkpointLocation", f"{checkpoint}/settled")
        .foreachBatch(_change_writer(known_path, changes_path, outbox_path)).trigger(availableNow=True).start()
    )


def latest_status(spark: SparkSession, changes_path: str) -> DataFrame:
    """Every approval as its last change left it."""
    rows = read_latest(spark, changes_path, ["decision_id"], CHANGE_SCHEMA)
    record = F.coalesce(d.padded_record(F.col("rec_no")), d.condition_record(F.col("decision_id")))
    return rows.select(
        "decision_id", "ts", "store_id", "item_id", "discount_pct", "status", "attempt",
        F.when(F.col("status") == "confirmed", record).alias("condition_record"),
        F.when(F.col("status") == "failed", F.array_join("errors", "; ")).alias("error_text"),
    )
