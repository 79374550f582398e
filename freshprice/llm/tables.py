"""Joins and ids that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to so many rows of a few numbers each (about 100 MB in memory) are sent to every executor.
BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, marked for a broadcast join only if a count shows at most ``limit`` rows.

    Larger tables are left to a shuffled join.  ``df`` should be a stored table or cheap to count.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def bucket_of(column: str, buckets: int):
    """CRC-32 of an integer id, written as text, modulo ``buckets``; null ids count as an empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % buckets
