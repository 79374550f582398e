"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshprice.session import materialize


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every node that has an edge.

    ``edges`` has two integer columns, ``a`` and ``b``; direction, repeats and loops don't matter.
    Returns ``node`` and ``component``; the smallest node of a component has no row itself, nor has
    a node whose only edges are loops.

    Each pass hangs the larger neighbours of every node, then the smaller ones, on the smallest of
    them, until every node hangs on the smallest node of its component.  The number of passes grows
    with the logarithm of the graph's diameter.  No pass gathers the neighbours of a node in one
    task: minima are combined before the shuffle, and joins on a crowded node can be split.
    """
    pairs = edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high <> low")
    pairs = materialize(pairs.distinct())
    before = _fingerprint(pairs)
    while before[0]:
        both = pairs.union(pairs.select("low", "high")).toDF("node", "near")
        lowest = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("to"))
        hung = both.where("near > node").join(lowest, "node").select(F.col("near").alias("node"), F.col("to").alias("near"))
        hung = hung.distinct()
        lowest = hung.groupBy("node").agg(F.min("near").alias("to"))
        moved = hung.join(lowest, "node").where("near <> to").select("near", "to").union(lowest)
        pairs = materialize(moved.toDF("high", "low").distinct())
        now = _fingerprint(pairs)
        if now == before:
            break
        before = now
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))
