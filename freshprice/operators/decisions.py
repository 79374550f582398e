"""Associate decisions and the price write-back loop.

Approvals pass a guardrail, the first valid approval per store, item and day
wins, winners become markdown conditions and outbound ERP records, and ERP
replies confirm or fail them.  The winner of each key is found with an
aggregate over the key and joined back on the unique decision id, so a hot
key never forces one task to sort all of its approvals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshprice.config import (
    DISTRIBUTION_CHANNEL,
    MARKDOWN_CONDITION,
    MARKDOWN_TABLE,
    POLICY,
    SALES_ORG,
    Policy,
)
from freshprice.functions.dates import parse_compact_date, parse_iso_date, today_of

APPROVAL_COLUMNS = [
    "decision_id", "ts", "store_id", "item_id", "discount_pct", "status", "condition_record",
    "condition_type", "table", "valid_from", "valid_to",
]

RESULT_COLUMNS = ["decision_id", "store_id", "item_id", "status", "condition_record", "error_text"]

KEY = ["store_id", "item_id", "day"]


# Multiplier that scatters consecutive decision ids over the 10-digit range.
RECORD_MULTIPLIER = 2654435761


def condition_record(decision_id: Column) -> Column:
    """A stable 10-digit condition number derived from the decision id (not unique).

    Exact decimal arithmetic, so it never overflows and any engine gives the same digits.
    """
    mixed = F.pmod(decision_id.cast("decimal(38,0)") * F.lit(RECORD_MULTIPLIER), F.lit(10_000_000_000))
    return F.lpad(mixed.cast("decimal(38,0)").cast("string"), 10, "0")


def guardrail_status(policy: Policy = POLICY) -> Column:
    """'invalid', 'manager_approval_required' or null (passes)."""
    item, disc = F.col("item_id"), F.col("discount_pct")
    return (
        F.when(item.isNull() | (item == "") | disc.isNull(), F.lit("invalid"))
        .when((disc > F.lit(policy.max_discount)) & ~F.coalesce(F.col("manager_override"), F.lit(False)),
              F.lit("manager_approval_required"))
    )


def checked_approvals(decisions: DataFrame, policy: Policy = POLICY) -> DataFrame:
    """Approvals with the default store filled in, their day and guardrail status."""
    return (
        decisions.filter(F.col("action") == "approve")
        .withColumn("store_id", F.coalesce(F.col("store_id"), F.lit(policy.default_store)))
        .withColumn("day", F.to_date("ts"))
        .withColumn("guard", guardrail_status(policy))
    )


def confirm(df: DataFrame) -> DataFrame:
    """Add the markdown condition fields to queued rows; null elsewhere."""
    queued = F.col("status") == "zmkd_queued"
    return (
        df.withColumn("condition_record", F.when(queued, condition_record(F.col("decision_id"))))
        .withColumn("condition_type", F.when(queued, F.lit(MARKDOWN_CONDITION)))
        .withColumn("table", F.when(queued, F.lit(MARKDOWN_TABLE)))
        .withColumn("valid_from", F.when(queued, F.col("day")))
        .withColumn("valid_to", F.when(queued, F.date_add(F.col("day"), 1)))
    )


def process_approvals(decisions: DataFrame, policy: Policy = POLICY, by_arrival: bool = False,
                      key: list[str] | None = None) -> DataFrame:
    """Guardrail, then the first valid approval per key is queued and later ones already applied.

    "First" is by (ts, decision_id), or by decision_id alone when
    ``by_arrival`` (the order a stream sees them).  The key is store, item
    and day; ``key=["item_id"]`` dedupes by item alone, for a single-store
    deployment that never releases an item.
    """
    rows = checked_approvals(decisions, policy)
    order = F.struct("decision_id") if by_arrival else F.struct("ts", "decision_id")
    winners = (
        rows.filter(F.col("guard").isNull())
        .groupBy(*(key or KEY)).agg(F.min(order).alias("_w"))
        .select(F.col("_w.decision_id").alias("decision_id"), F.lit(True).alias("_won"))
    )
    status = F.coalesce(
        F.col("guard"),
        F.when(F.col("_won"), F.lit("zmkd_queued")).otherwise(F.lit("already_applied")),
    )
    return confirm(rows.join(winners, "decision_id", "left").withColumn("status", status)).select(*APPROVAL_COLUMNS)


def accepted_keys(approvals: DataFrame) -> DataFrame:
    """The keys taken by queued approvals, with the winning decision."""
    return approvals.filter(F.col("status") == "zmkd_queued").select(
        "store_id", "item_id", F.col("valid_from").alias("day"), "decision_id"
    )


def rejections(decisions: DataFrame, policy: Policy = POLICY) -> DataFrame:
    """Every rejection with its reason, defaulting to the associate's judgement."""
    item = F.col("item_id")
    return decisions.filter(F.col("action") == "reject").select(
        "decision_id", "ts",
        F.coalesce(F.col("store_id"), F.lit(policy.default_store)).alias("store_id"),
        "item_id",
        F.when(item.isNull() | (item == ""), F.lit("invalid")).otherwise(F.lit("rejected")).alias("status"),
        F.coalesce(F.col("reason_code"), F.lit("associate_judgement")).alias("reason_code"),
    )


def outbox(approvals: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Outbound condition records for queued approvals, with the columns ``keep`` of those."""
    value = F.col("discount_pct").cast("decimal(20,6)") * F.lit(100)
    return approvals.filter(F.col("status") == "zmkd_queued").select(
        "decision_id",
        F.lit(MARKDOWN_CONDITION).alias("COND_TYPE"),
        F.lit(SALES_ORG).alias("SALESORG"),
        F.lit(DISTRIBUTION_CHANNEL).alias("DISTR_CHAN"),
        F.col("item_id").alias("MATERIAL"),
        F.col("store_id").alias("PLANT"),
        F.lit("%").alias("COND_UNIT"),
        F.round(value, 2).cast("decimal(20,2)").cast("string").alias("COND_VALUE"),
        F.date_format("valid_from", "yyyyMMdd").alias("VALID_FROM"),
        F.date_format("valid_to", "yyyyMMdd").alias("VALID_TO"),
        F.lit("A").alias("CALC_TYPE"),
        *(keep or []),
    )


def _failing(messages: Column) -> Column:
    return F.coalesce(F.exists(messages, lambda m: m["TYPE"].isin("E", "A")), F.lit(False))


def _error_text(m: Column) -> Column:
    part = lambda c: F.coalesce(m[c], F.lit("null"))
    return F.concat(part("ID"), F.lit("/"), part("NUMBER"), F.lit(": "), part("MESSAGE"))


def judged_replies(replies: DataFrame) -> DataFrame:
    """Each reply as ``ok`` (1, or null if it failed), the record number it gives and its error texts."""
    fails = _failing(F.col("messages"))
    number = F.col("COND_REC_NO")
    errors = F.transform(F.filter(F.coalesce("messages", F.array()), lambda m: m["TYPE"].isin("E", "A")), _error_text)
    return replies.select(
        "decision_id", F.when(~fails, F.lit(1)).alias("ok"),
        F.when(~fails & number.isNotNull() & (number != ""), number).alias("rec_no"), errors.alias("errors"),
    )


def reply_summary(replies: DataFrame) -> DataFrame:
    """Per decision: whether any reply succeeded, the best record number and the error texts.

    A decision's replies are its retries, so each group is small.
    """
    return judged_replies(replies).groupBy("decision_id").agg(
        F.max("ok").alias("ok"), F.max("rec_no").alias("rec_no"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("errors")))).alias("errors"),
    )


def padded_record(rec_no: Column) -> Column:
    return F.when(F.length(rec_no) < 10, F.lpad(rec_no, 10, "0")).otherwise(rec_no)


def apply_replies(records: DataFrame, summary: DataFrame) -> DataFrame:
    """Status of each outbound record from its replies: confirmed, failed or pending."""
    padded = padded_record(F.col("rec_no"))
    status = (
        F.when(F.col("ok").isNotNull(), F.lit("confirmed"))
        .when(F.col("errors").isNotNull(), F.lit("failed"))
        .otherwise(F.lit("pending"))
    )
    joined = records.join(summary, "decision_id", "left").withColumn("status", status)
    return joined.select(
        "decision_id", "store_id", "item_id", "status",
        F.when(F.col("status") == "confirmed", F.coalesce(padded, F.col("condition_record"))).alias("condition_record"),
        F.when(F.col("status") == "failed", F.array_join("errors", "; ")).alias("error_text"),
    )


def reconcile(approvals: DataFrame, replies: DataFrame) -> DataFrame:
    """Match replies to queued approvals; replies matching no record are ignored."""
    records = approvals.filter(F.col("status") == "zmkd_queued").select(
        "decision_id", "store_id", "item_id", "condition_record"
    )
    return apply_replies(records, reply_summary(replies))


def outcomes(decisions: DataFrame, approvals: DataFrame, reconciled: DataFrame, policy: Policy = POLICY) -> DataFrame:
    """Daily decision funnel per store."""
    acts = decisions.filter(F.col("action").isin("approve", "reject", "undo")).select(
        "decision_id", "action",
        F.coalesce(F.col("store_id"), F.lit(policy.default_store)).alias("store_id"),
        F.to_date("ts").alias("day"),
    )
    per = acts.join(approvals.select("decision_id", F.col("status").alias("a")), "decision_id", "left").join(
        reconciled.select("decision_id", F.col("status").alias("r")), "decision_id", "left"
    )
    n = lambda cond: F.count(F.when(cond, F.lit(1)))
    return per.groupBy("store_id", "day").agg(
        n(F.col("action") == "approve").alias("approvals"),
        n(F.col("action") == "reject").alias("rejections"),
        n(F.col("action") == "undo").alias("undos"),
        n(F.col("a") == "zmkd_queued").alias("queued"),
        n(F.col("a") == "already_applied").alias("already_applied"),
        n(F.col("a") == "manager_approval_required").alias("blocked"),
        n(F.col("a") == "invalid").alias("invalid"),
        n(F.col("r") == "confirmed").alias("confirmed"),
        n(F.col("r") == "failed").alias("failed"),
        n(F.col("r") == "pending").alias("pending"),
    )


def write_back_loop(decisions: DataFrame, replies: DataFrame, policy: Policy = POLICY,
                    by_arrival: bool = False) -> DataFrame:
    """The approval loop with re-approval: a key whose queued record failed is released,
    so the next valid approval of that key is queued in its place.

    Approval i of a key is queued exactly when every earlier valid approval of
    the key was queued and failed, i.e. when the running count of earlier
    non-failed approvals is zero.  Groups are one key's approvals of one day,
    taken by (ts, decision_id), or by decision_id alone when ``by_arrival``.
    """
    rows = checked_approvals(decisions, policy)
    summary = reply_summary(replies)
    valid = rows.filter(F.col("guard").isNull()).join(summary, "decision_id", "left")
    failed = F.col("ok").isNull() & F.col("errors").isNotNull()
    order = ["decision_id"] if by_arrival else ["ts", "decision_id"]
    w = Window.partitionBy(*KEY).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    chained = valid.withColumn("_held_before", F.coalesce(F.sum(F.when(~failed, 1).otherwise(0)).over(w), F.lit(0)))
    chained = chained.withColumn(
        "attempt", F.sum(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    decided = chained.select(
        "decision_id",
        F.when(F.col("_held_before") == 0, F.lit("zmkd_queued")).otherwise(F.lit("already_applied")).alias("_s"),
        F.when(F.col("_held_before") == 0, F.col("attempt")).alias("attempt"),
    )
    approvals = confirm(
        rows.join(decided, "decision_id", "left").withColumn("status", F.coalesce("guard", "_s"))
    )
    reconciled = reconcile(approvals.select(*APPROVAL_COLUMNS), replies).select(
        "decision_id", F.col("status").alias("erp_status"), F.col("condition_record").alias("confirmed_record"),
        "error_text",
    )
    return approvals.join(reconciled, "decision_id", "left").select(
        "decision_id", "ts", "store_id", "item_id", "discount_pct", "status", "attempt", "condition_record",
        "valid_from", "valid_to", "erp_status", "confirmed_record", "error_text",
    )


def settled_approvals(decisions: DataFrame, replies: DataFrame, policy: Policy = POLICY) -> DataFrame:
    """Every approval with what became of it: refused, already applied, or the ERP's answer to its record.

    The approvals of a store, item and day are taken in order of arrival; one is sent if all before it
    failed.  The live loop in ``freshprice.streaming.write_back`` ends with the same rows.
    """
    loop = write_back_loop(decisions, replies, policy, by_arrival=True)
    return loop.select(
        "decision_id", "ts", "store_id", "item_id", "discount_pct", F.coalesce("erp_status", "status").alias("status"),
        F.col("attempt").cast("int").alias("attempt"), F.col("confirmed_record").alias("condition_record"), "error_text",
    )


def open_issues(loop: DataFrame) -> DataFrame:
    """Store, item and day whose approvals were all blocked or failed, with the latest one's issue.

    ``loop`` is the result of ``write_back_loop``.  Invalid approvals don't count.
    """
    rows = loop.withColumn("issue", F.coalesce("erp_status", "status")).filter(F.col("issue") != "invalid")
    settled = F.count(F.when(~F.col("issue").isin("manager_approval_required", "failed"), 1))
    keys = rows.groupBy("store_id", "item_id", F.to_date("ts").alias("day")).agg(
        F.max(F.struct("decision_id", "issue", "discount_pct", "error_text")).alias("last"),
        F.count(F.lit(1)).alias("requests"), F.min("ts").alias("waiting_since"), settled.alias("settled"),
    )
    return keys.filter(F.col("settled") == 0).select(
        "store_id", "item_id", "day", "last.issue", "last.discount_pct", "last.error_text", "requests", "waiting_since"
    )


def compare_with_feed(settled: DataFrame, prices: DataFrame, as_of=None) -> DataFrame:
    """Confirmed markdowns beside the markdown conditions of the price feed, by store, item and day.

    Only days before ``as_of`` count, as later ones may not be in the feed yet.  The feed holds
    discounts as negative percentages; of several versions the latest batch's counts.
    """
    key = ["store_id", "item_id", "valid_from"]
    past = F.col("valid_from") < F.lit(today_of(as_of))
    approved = settled.filter("status = 'confirmed'").select(
        "store_id", "item_id", F.to_date("ts").alias("valid_from"),
        (F.col("discount_pct") * 100).cast("decimal(15,2)").alias("approved_pct"),
    ).filter(past)
    rows = prices.filter((F.col("KSCHL") == MARKDOWN_CONDITION) & F.col("KBETR").isNotNull()).select(
        F.col("WERKS").alias("store_id"), F.col("MATNR").alias("item_id"), parse_compact_date("DATAB").alias("valid_from"),
        F.struct(parse_iso_date("_batch_date").alias("batch"), "KNUMV", "KPOSN", "STUNR", "ZAEHK", "KBETR").alias("version"),
    ).filter(past & F.col("store_id").isNotNull() & F.col("item_id").isNotNull())
    rows = rows.filter(F.col("version.batch") <= F.lit(today_of(as_of)))
    in_feed = rows.groupBy(*key).agg((-F.max("version")["KBETR"]).cast("decimal(15,2)").alias("erp_pct"))
    status = (
        F.when(F.col("erp_pct").isNull(), "missing_in_erp").when(F.col("approved_pct").isNull(), "not_confirmed")
        .when(F.col("erp_pct") == F.col("approved_pct"), "agreed").otherwise("different_discount")
    )
    return approved.join(in_feed, key, "full").select(*key, status.alias("status"), "approved_pct", "erp_pct")
