"""Exact search for the vectors with the greatest inner products, by exhaustive accumulation.

Rows are dealt into blocks, and every block of queries meets every block of rows.  There each component
of a query adds its weighted postings to an array with a score for every row; the best of each block
are then merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshprice.session import materialize

# Rows and queries in a block, on average.
BLOCK_ROWS = 8192
BLOCK_QUERIES = 2048


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones end in zeros."""
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def postings(rows: np.ndarray) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """For each component, the rows where it isn't zero and its weights there."""
    found = [(np.flatnonzero(column), column) for column in np.ascontiguousarray(rows.T)]
    return [(slice(None), column) if len(at) == len(column) else (at, column[at]) for at, column in found]


def accumulate(query: np.ndarray, lists: list[tuple[np.ndarray | slice, np.ndarray]], size: int) -> np.ndarray:
    """Inner products of a query with all rows that ``lists`` was made from."""
    scores = np.zeros(size, np.int64)
    for component in np.flatnonzero(query[: len(lists)]):
        at, weights = lists[component]
        scores[at] += query[component] * weights
    return scores


def select(scores: np.ndarray, most: int) -> np.ndarray:
    """Positions of the ``most`` greatest scores; of equal ones, the first."""
    if len(scores) <= most:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - most)[len(scores) - most]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[: most - len(above)]])


def top_products(vectors: DataFrame, queries: DataFrame, most: int = 5) -> DataFrame:
    """For each query, the ``most`` rows of ``vectors`` with the greatest inner products.

    Both tables have ``vec_id`` and ``weights``, an array of whole numbers; products and their sums must
    fit 64 bits.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores go by
    the smaller ``vec_id``.  A row is never found for a query with its own ``vec_id``.

    Rows without ``vec_id`` or ``weights``, or with a null weight, take no part.  Components that the
    shorter of two vectors lacks count as 0.  Repeated rows of ``vectors`` are found each; queries that
    repeat a ``vec_id`` count once, with the greatest weights.  No queries or no rows give no results.
    """
    usable = "vec_id is not null and weights is not null and not exists(weights, x -> x is null)"
    columns = [F.col("vec_id").cast("bigint"), F.col("weights").cast("array<bigint>")]
    rows = materialize(vectors.select(*columns).where(usable))
    asked = materialize(queries.select(*columns).where(usable).groupBy("vec_id").agg(F.max("weights").alias("weights")))
    row_blocks, query_blocks = rows.count() // BLOCK_ROWS + 1, asked.count() // BLOCK_QUERIES + 1

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in one of its own blocks, for every block of the other table."""
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(own)
        return table.select("*", block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def best(asking: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("vec_id", kind="stable")
        ids, lists = found["vec_id"].to_numpy(), postings(_matrix(found["weights"]))
        out = [np.empty((0, 3), np.int64)]
        for query_id, query in zip(asking["vec_id"], _matrix(asking["weights"])):
            scores = accumulate(query, lists, len(ids))
            own = slice(*np.searchsorted(ids, [query_id, query_id + 1]))
            others = np.delete(np.arange(len(ids)), own)
            chosen = others[select(scores[others], most)]
            out.append(np.stack([np.full(len(chosen), query_id), ids[chosen], scores[chosen]], axis=1))
        return pd.DataFrame(np.concatenate(out), columns=["query_id", "vec_id", "score"])

    keys = ["rows_block", "queries_block"]
    left = dealt(asked, "queries_block", query_blocks, "rows_block", row_blocks)
    right = dealt(rows, "rows_block", row_blocks, "queries_block", query_blocks)
    partial = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        best, "query_id bigint, vec_id bigint, score bigint"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("query_id", "rank", "vec_id", "score")
