"""Tables with one value per key that streams keep up to date batch by batch.

Each micro-batch writes its rows to a folder of its own, so a small batch costs little however large the
table is, and a repeated one replaces what it wrote before.  Readers merge the rows of each key: into
the latest one, or into a total.  From time to time the merged table is written as a whole, which readers
then start from.  Older folders are left as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from freshprice.sources.sinks import complete_folders
from freshprice.streaming.sources import exists

# Micro-batches between two writes of the whole table.
WHOLE_EVERY = 20


def write_batch(rows: DataFrame, path: str, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Store the rows of one micro-batch; ``merge`` makes one row per key of those of many batches."""
    rows.write.mode("overwrite").parquet(f"{path}/changes/batch={batch_id}")
    if (batch_id + 1) % WHOLE_EVERY == 0:
        # A repeated batch must not read the whole table that it replaces.
        merged = merge(stored_rows(rows.sparkSession, path, rows.schema, before=batch_id))
        merged.write.mode("overwrite").parquet(f"{path}/whole/batch={batch_id}")


def stored_rows(spark: SparkSession, path: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The last whole table and the rows of all later micro-batches, with their ``batch``.

    With ``before``, only whole tables of earlier micro-batches count.
    """
    with_batch = StructType([*schema, StructField("batch", LongType())])
    if not exists(spark, f"{path}/changes"):
        return spark.createDataFrame([], with_batch)
    whole = [int(name.partition("=")[2]) for name in complete_folders(spark, f"{path}/whole/batch=*")]
    start = max((batch for batch in whole if before is None or batch < before), default=-1)
    rows = spark.read.schema(with_batch).parquet(f"{path}/changes").filter(F.col("batch") > start)
    if start >= 0:
        older = spark.read.schema(schema).parquet(f"{path}/whole/batch={start}")
        rows = rows.unionByName(older.withColumn("batch", F.lit(start).cast("long")))
    return rows


def _latest(rows: DataFrame, key: list[str]) -> DataFrame:
    columns = [c for c in rows.columns if c != "batch"]
    rest = F.struct(*[c for c in columns if c not in key])
    return rows.groupBy(*key).agg(F.max_by(rest, "batch").alias("_latest")).select(*key, "_latest.*").select(*columns)


def write_changes(path: str, key: list[str]):
    """A batch writer for the changed rows of a stream, one per key."""
    return lambda changes, batch_id: write_batch(changes, path, batch_id, lambda rows: _latest(rows, key))


def read_latest(spark: SparkSession, path: str, key: list[str], schema: StructType, before: int | None = None,
                where: Column | None = None) -> DataFrame:
    """The row of each key that the last micro-batch with that key wrote.

    With ``before``, only earlier micro-batches count.  ``where`` spares reading keys that aren't needed;
    it must hold for all rows of a key or for none.
    """
    rows = stored_rows(spark, path, schema, before)
    if before is not None:
        rows = rows.filter(F.col("batch") < before)
    return _latest(rows if where is None else rows.filter(where), key)
