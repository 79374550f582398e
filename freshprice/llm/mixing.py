"""Mix the sources of a corpus to target shares by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshprice.llm.tables import small_side
from freshprice.llm.text import WORD
from freshprice.session import materialize

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Target size of every source: ``source``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``size``.  Sources take the weights in turn, in code point order
    with null last, and share the total size by weight.  A target stops at ``most`` times its
    source's size; what it leaves is shared again among the others by weight.

    A source stops when the share per weight, once every source that stops earlier is served,
    exceeds its own limit per weight.  So one ordered pass finds them all.  Its rows are one per
    source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    ranked = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    ranked = ranked.withColumn("most", F.col("source_size") * most)

    everything = Window.partitionBy()
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    total = F.sum("source_size").over(everything)
    left = total - (F.sum("most").over(order) - F.col("most"))
    sharing = F.sum("weight").over(everything) - (F.sum("weight").over(order) - F.col("weight"))
    marked = ranked.select("*", total.alias("total"), (left * F.col("weight") > F.col("most") * sharing).alias("full"))

    served = F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    share = (F.col("total") - served) * F.col("weight") / F.greatest(open_weight, F.lit(1))
    target = F.when(F.col("full"), F.col("most")).otherwise(share).cast("double")
    return marked.select("source", "source_size", target.alias("target"))


def mix(documents: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns ``document`` (the whole row as a struct), ``size`` (its words), ``source_size``,
    ``target`` (words wanted of its source) and ``copies``.  With rate = target / source_size, a
    document is taken floor(rate) times, and once more with a probability of the remaining fraction;
    that draw is a hash of ``seed``, ``doc_id`` and ``text``, so reruns agree and repeated rows
    share it.  Null and empty texts have size 0; a source of such texts alone has the target 0 and
    isn't taken.  Further columns of any name are left as they are.
    """
    rows = documents.select(F.struct("*").alias("document"), "source", word_count().alias("size"))
    targets = materialize(source_targets(documents.select("source", word_count().alias("size")), weights, most))
    side = small_side(targets.withColumnRenamed("source", "of"))
    rate = F.coalesce(F.least(F.try_divide("target", "source_size"), F.lit(float(most))), F.lit(0.0))
    hashed = F.xxhash64(F.lit(seed), F.col("document.doc_id"), F.col("document.text"))
    draw = F.pmod(hashed, F.lit(2**53)) / F.lit(float(2**53))
    copies = F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)
    return rows.join(side, F.col("source").eqNullSafe(F.col("of"))).select(
        "document", "size", "source_size", "target", copies.cast("int").alias("copies")
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The documents of a mix, each as often as it is taken, with their own columns."""
    taken = mixed.where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")
