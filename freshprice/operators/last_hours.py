"""Items in their last hours: when the intraday discount of each begins and deepens.

On the day an item expires, a discount applies from the afternoon on while enough stock is left, and
deepens by the clock.  Per item, unit and such day the changes of stock and expiry after the first hour
and the hours themselves are put in order, and running totals tell what held at each of them.

Each task sorts its rows for several steps at once.  So the steps of each feed are stored before they are
joined, and rows are dealt over as many tasks as their number asks for, whatever the session's number of
shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshprice.functions.dates import parse_compact_date, today_of, ts_lit
from freshprice.functions.money import dec
from freshprice.operators.changes import EXPIRY_KEY, STOCK_KEY, expiry_versions, stock_versions
from freshprice.session import materialize

# Hours of the day from which each discount applies, and the stock above which it does.
DEEPENS = ((16, "0.20"), (18, "0.30"), (20, "0.40"))
ENOUGH = 10
ITEM_DAY = ["store_id", "item_id", "day"]
# Changes of both feeds per task, which take some hundred megabytes.
TASK_ROWS = 200_000


def _hour(day: str, hour: int) -> Column:
    return F.to_timestamp(F.col(day)) + F.make_interval(hours=F.lit(hour))


def _afternoons(versions: DataFrame, key: list[str], due: DataFrame, as_of, tasks: int) -> DataFrame:
    """Versions of each key that held on the afternoons of ``due``, with the time ``at`` each began to.

    ``versions`` are the latest ones per key, ``day`` and ``at``, which is the first hour for all that came
    before it.  The last version of a day also opens the afternoons up to the next day with changes.
    """
    payload = [c for c in versions.columns if c not in (*key, "day", "at")]
    last = versions.groupBy(*key, "day").agg(F.max_by(F.struct(*payload), "at").alias("v")).repartition(tasks, *key)
    following = F.lead("day").over(Window.partitionBy(*key).orderBy("day"))
    until = F.least(F.coalesce(following, F.lit(today_of(as_of))), F.lit(today_of(as_of)))
    carried = last.withColumn("until", until).filter("day < until").select(
        *key, "v.*", F.explode(F.sequence(F.date_add("day", 1), F.col("until"))).alias("day")
    ).withColumn("at", _hour("day", DEEPENS[0][0]))
    named = versions.unionByName(carried).withColumnsRenamed({"WERKS": "store_id", "MATNR": "item_id"})
    named = named.repartition(tasks, *ITEM_DAY).join(due, ITEM_DAY, "left_semi").filter(F.col("at") <= ts_lit(as_of))
    own = [{"WERKS": "store_id", "MATNR": "item_id"}.get(c, c) for c in key]
    # A change before the first hour takes the place of the version that was carried over.
    held = named.groupBy(*own, "day", "at").agg(F.max_by(F.struct(*payload), "last_change_ts").alias("v"))
    live = F.coalesce(F.col("v._cdc_op") != "D", F.lit(False))
    return held.withColumn("v", F.when(live, F.col("v"))).withColumn(
        "before", F.lag("v").over(Window.partitionBy(*own, "day").orderBy("at"))
    )


def last_hours(stock: DataFrame, expiry: DataFrame, as_of=None) -> DataFrame:
    """Every discount that applied up to ``as_of``: when it first did, and the stock then.

    The outcome follows from the changes and the clock alone, so changes that land late correct it.
    """
    tasks = 1 + (stock.count() + expiry.count()) // TASK_ROWS

    def timed(changes: DataFrame, key: list[str]) -> DataFrame:
        first = F.to_timestamp(F.to_date("_cdc_ts")) + F.make_interval(hours=F.lit(DEEPENS[0][0]))
        dated = changes.withColumn("day", F.to_date("_cdc_ts")).withColumn("at", F.greatest("_cdc_ts", first))
        return dated.repartition(tasks, *key, "day")

    due = expiry.select(
        F.col("WERKS").alias("store_id"), F.col("MATNR").alias("item_id"), parse_compact_date("VFDAT").alias("day")
    ).filter(F.col("day") <= F.lit(today_of(as_of))).repartition(tasks, *ITEM_DAY).distinct()
    levels = _afternoons(stock_versions(timed(stock, STOCK_KEY), as_of, by=("day", "at")), STOCK_KEY, due, as_of, tasks)
    bins = _afternoons(expiry_versions(timed(expiry, EXPIRY_KEY), as_of, by=("day", "at")), EXPIRY_KEY, due, as_of, tasks)
    none = F.lit(0).cast("decimal(23,3)")

    def moved(side: str, sign: int) -> Column:
        amount = (F.lit(sign) * F.coalesce(F.col(f"{side}.LABST"), none)).cast("decimal(23,3)")
        return F.struct(F.col(side).isNotNull().alias("held"), F.col(f"{side}.MEINH").alias("uom"), amount.alias("units"))

    def counted(side: str, earlier: bool) -> Column:
        date = parse_compact_date(F.col(f"{side}.VFDAT"))
        return F.coalesce((date < F.col("day") if earlier else date == F.col("day")).cast("int"), F.lit(0))

    units = levels.select(*ITEM_DAY, "at", F.inline(F.array(moved("v", 1), moved("before", -1)))).filter("held").drop("held")
    units = materialize(units).repartition(tasks, *ITEM_DAY)
    dates = bins.select(*ITEM_DAY, "at", *[
        (counted("v", earlier) - counted("before", earlier)).alias(name) for name, earlier in (("earlier", True), ("today", False))
    ])
    dates = materialize(dates).repartition(tasks, *ITEM_DAY)
    kinds = units.select(*ITEM_DAY, "uom").distinct()
    hours = kinds.select("*", F.explode(F.array(*[_hour("day", hour) for hour, _ in DEEPENS])).alias("at"))
    events = units.unionByName(kinds.join(dates, ITEM_DAY), allowMissingColumns=True)
    events = events.unionByName(hours.filter(F.col("at") <= ts_lit(as_of)), allowMissingColumns=True)
    steps = events.repartition(tasks, *ITEM_DAY).groupBy(*ITEM_DAY, "uom", "at").agg(*[F.sum(c).alias(c) for c in ("units", "earlier", "today")])
    so_far = Window.partitionBy(*ITEM_DAY, "uom").orderBy("at")
    state = steps.select(*ITEM_DAY, "uom", "at", *[F.sum(c).over(so_far).alias(c) for c in ("units", "earlier", "today")])
    discount = None
    for hour, share in reversed(DEEPENS):
        reached = F.hour("at") >= hour
        discount = F.when(reached, dec(share, 3, 2)) if discount is None else discount.when(reached, dec(share, 3, 2))
    applies = state.filter((F.col("units") > ENOUGH) & (F.col("earlier") == 0) & (F.col("today") > 0))
    return applies.withColumn("discount_pct", discount).groupBy(
        "store_id", "item_id", "uom", F.col("day").alias("expiry_date"), "discount_pct"
    ).agg(F.min("at").alias("starts_at"), F.min_by("units", "at").cast("decimal(23,3)").alias("stock"))
