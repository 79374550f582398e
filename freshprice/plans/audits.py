"""Jobs that watch the feeds and the ledger: current change state, write-offs,
price audits, data-quality counts and cheap approximate monitors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshprice.functions.dates import as_timestamp, hours_to_day_end, parse_compact_date, parse_iso_date, ts_lit
from freshprice.operators import changes, reports
from freshprice.operators.changes import live_changes
from freshprice.operators.ledger import (
    earliest_expiry,
    freshness_ledger,
    price_summary,
    quarantined_expiry,
    stock_on_hand,
    with_expiry_date,
)
from freshprice.plans.refresh import ledger_frame, recommendations_frame
from freshprice.session import table_path
from freshprice.sources import tables
from freshprice.sources.sinks import overwrite_partitions


def current_stock_state(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Latest change of each storage location up to ``as_of``, deleted locations removed."""
    return changes.current_stock(tables.stock_changes(spark, root), as_timestamp(as_of))


def current_expiry_state(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Latest change of each bin up to ``as_of``, deleted bins removed, expiry parsed strictly."""
    return changes.current_expiry(tables.expiry_changes(spark, root), as_timestamp(as_of))


def expired_on_shelf(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Stock whose earliest bin has already expired: the write-off list the ledger drops."""
    expiry = earliest_expiry(with_expiry_date(live_changes(tables.expiry_changes(spark, root))))
    stock = stock_on_hand(live_changes(tables.stock_changes(spark, root)))
    hours = hours_to_day_end(ts_lit(as_of), F.col("expiry_date"))
    return (
        expiry.join(stock, ["item_id", "store_id"], "inner")
        .withColumn("shelf_life_hours", hours)
        .filter((F.col("stock") > 0) & (F.col("shelf_life_hours") <= 0))
        .select("item_id", "store_id", "uom", F.col("expiry_date").alias("earliest_expiry"),
                "shelf_life_hours", "stock")
    )


def write_off_value(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per store: the expired stock the ledger drops, valued at each item's latest base price.

    Rows without any base price count in ``unpriced_rows`` and add no value.
    """
    expired = expired_on_shelf(spark, root, as_of)
    prices = price_summary(tables.price_conditions(spark, root), as_of).select("item_id", "store_id", "latest_price")
    valued = expired.join(prices, ["item_id", "store_id"], "left")
    # Sums stay in exact decimal and become doubles at the end, so no summation order changes them.
    return valued.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("item_id").alias("items"),
        F.sum("stock").cast("double").alias("units"),
        F.sum(F.col("stock") * F.col("latest_price")).cast("double").alias("write_off_value"),
        F.count(F.when(F.col("latest_price").isNull(), 1)).alias("unpriced_rows"),
    )


def markdown_exposure(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per store: recommended markdowns, items, units and the shelf value given away."""
    recs = recommendations_frame(spark, root, as_of).filter(F.col("recommended"))
    value = (F.col("current_price") - F.col("recommended_price")) * F.col("stock")
    # Sums stay in exact decimal and become doubles at the end, so no summation order changes them.
    return recs.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("recommendations"),
        F.countDistinct("item_id").alias("items"),
        F.sum("stock").cast("double").alias("units"),
        F.sum(value).cast("double").alias("markdown_value"),
        F.avg("discount_pct").alias("mean_discount"),
    )


def price_fallback_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Ledger rows priced on the 3.49 default: no price, a null latest price or no recent price."""
    full = freshness_ledger(
        tables.price_conditions(spark, root), tables.stock_changes(spark, root),
        tables.expiry_changes(spark, root), as_of, keep_all=True,
    )
    sellable = full.filter((F.col("shelf_life_hours") > 0) & (F.col("stock") > 0))
    reason = (
        F.when(F.col("base_rows").isNull(), F.lit("no_price"))
        .when(F.col("latest_price").isNull(), F.lit("null_price"))
        .when(F.col("has_recent").isNull(), F.lit("stale_price"))
    )
    return sellable.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "item_id", "store_id", "uom", "reason", "current_price", "price_history_7d", "last_batch_date"
    )


def unit_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Items whose stock at one store is kept in more than one unit."""
    return reports.unit_conflicts(tables.stock_changes(spark, root))


def price_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Price conditions re-sent later with a different amount."""
    return reports.price_corrections(tables.price_conditions(spark, root))


def daily_price_history(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Seven-day array of daily base prices per item and store."""
    return reports.daily_price_history(tables.price_conditions(spark, root), as_of)


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Problem rows per feed and problem."""
    return reports.feed_quality(
        tables.stock_changes(spark, root), tables.expiry_changes(spark, root),
        tables.price_conditions(spark, root),
    )


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and refresh day, changes that landed after the 06:00 refresh that should have seen them."""
    return reports.late_changes(tables.stock_changes(spark, root), "stock_changes").unionByName(
        reports.late_changes(tables.expiry_changes(spark, root), "expiry_changes")
    )


PRICE_BATCH_COLUMNS = [
    "KNUMV", "KPOSN", "STUNR", "ZAEHK", "KSCHL", "KBETR", "WAERS", "KMEIN", "DATAB", "DATBI",
    "MATNR", "WERKS", "VKORG", "VTWEG", "_ingest_ts", "_batch_date",
]


def price_batch_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land price batches as a table partitioned by batch date, keeping every version.

    Rows with an unusable batch date go to a rejects table, partitioned by the
    day they landed.  Rerunning a date replaces only that partition.
    """
    raw = tables.price_conditions(spark, root).withColumn("batch_date", parse_iso_date("_batch_date"))
    target = out or table_path(spark, root, "price_batches")
    rejected = raw.filter(F.col("batch_date").isNull()).drop("batch_date").select(
        "*", F.lit("bad_batch_date").alias("reason"), F.to_date("_ingest_ts").alias("ingest_date")
    )
    # Days whose rows have all been repaired since lose their old rejects.
    landing_days = raw.select(F.to_date("_ingest_ts").alias("ingest_date"))
    overwrite_partitions(rejected, target + "_rejects", ["ingest_date"], covered=landing_days)
    landed = raw.filter(F.col("batch_date").isNotNull()).select(
        *PRICE_BATCH_COLUMNS,
        parse_compact_date("DATAB").alias("valid_from"),
        parse_compact_date("DATBI").alias("valid_to"),
        "batch_date",
    )
    written = overwrite_partitions(landed, target, ["batch_date"])
    batch_dates = [r[0] for r in landed.select("batch_date").distinct().collect()]
    return written.filter(F.col("batch_date").isin(batch_dates)).select(
        *PRICE_BATCH_COLUMNS, "batch_date", "valid_from", "valid_to"
    )


def active_items_approx(spark: SparkSession, root: str) -> DataFrame:
    """Distinct items with live stock per store, and the live locations behind them.

    Counted exactly in two levels (distinct store-item pairs, then pairs per
    store): a store's items number in the thousands, so the pairs are cheaper
    to ship than a dense distinct-count sketch per store and map partition,
    and the count carries no error.
    """
    live = (
        changes.current_stock(tables.stock_changes(spark, root))
        .filter(F.col("LABST") > 0)
        .select(F.col("WERKS").alias("store_id"), "MATNR")
    )
    per_item = live.groupBy("store_id", "MATNR").agg(F.count(F.lit(1)).alias("_locations"))
    return per_item.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("items_approx"), F.sum("_locations").alias("locations")
    )


def ledger_hours_quantiles_approx(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Approximate quartiles of hours to expiry per store in the ledger."""
    ledger = ledger_frame(spark, root, as_of)
    q = F.percentile_approx("shelf_life_hours", [0.25, 0.5, 0.75], 10000)
    return ledger.groupBy("store_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "store_id", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    )


def daily_sold_items_approx(spark: SparkSession, root: str) -> DataFrame:
    """Distinct items and receipts per store and day from till lines.

    Groups here are store-days, which are many and each of modest cardinality,
    so the counts are exact two-level aggregations: shipping the distinct
    (store, day, value) rows costs less than a dense sketch per group and
    map partition, and the error is zero, inside any tolerance.
    """
    lines = tables.pos_lines(spark, root).select(
        "store_id", F.to_date("sold_at").alias("day"), "item_id", "receipt_id", "line_no"
    )
    key = ["store_id", "day"]
    unique = lines.dropDuplicates(["receipt_id", "line_no"])
    # Both columns are counted in one pass: each line gives a row per column.
    named = [F.struct(F.lit(c).alias("of"), F.col(c).cast("string").alias("value")) for c in ("item_id", "receipt_id")]
    values = unique.select(*key, F.inline(F.array(*named))).groupBy(*key, "of", "value").agg(F.count(F.lit(1)).alias("n"))
    item = F.col("of") == "item_id"
    return values.groupBy(*key).agg(
        F.count(F.when(item, F.col("value"))).alias("items_approx"),
        F.count(F.when(~item, F.col("value"))).alias("receipts_approx"),
        F.sum(F.when(item, F.col("n"))).alias("lines"),
    )


def expiry_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Live expiry changes the ledger sets aside because VFDAT is not a valid yyyyMMdd date."""
    return quarantined_expiry(tables.expiry_changes(spark, root)).drop("expiry_date")
