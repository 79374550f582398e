"""Table writers.

Every writer lands Parquet under the job's table folder and returns the table
read back, which also cuts the lineage of long plans.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Stands for an empty text in folder names; Spark would read the empty one back as null.
EMPTY = "_"


def name_empty(df: DataFrame, column: str) -> DataFrame:
    """``df`` with empty texts of a partition column replaced, before it is written."""
    return df.withColumn(column, F.when(F.col(column) == "", EMPTY).otherwise(F.col(column)))


def restore_empty(df: DataFrame, column: str) -> DataFrame:
    """``df`` as it was before ``name_empty``."""
    return df.withColumn(column, F.when(F.col(column) == EMPTY, "").otherwise(F.col(column)))


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the whole table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _partition_files(spark: SparkSession, path: str, schema: StructType, wanted: DataFrame) -> set[str]:
    """The files of the stored partitions that ``wanted`` names; only partition values are read."""
    if not path_exists(spark, path):
        return set()
    stored = spark.read.schema(schema).parquet(path).select(*wanted.columns, F.col("_metadata.file_path").alias("file"))
    return {r["file"] for r in stored.join(wanted, wanted.columns, "left_semi").select("file").distinct().collect()}


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], cluster: bool = False,
                         covered: DataFrame | None = None) -> DataFrame:
    """Replace only the partitions of ``path`` that ``df`` holds rows for, or that ``covered`` names.

    A partition in ``covered`` for which ``df`` has no rows ends up without rows.  It is known by its
    files, which are still there after the write.

    With ``cluster`` each partition value is gathered into one task and one
    file; use it only where a partition's rows are bounded (a store's upload
    for a day).  Otherwise rows are rebalanced by the partition columns:
    adaptive execution groups each value's rows into few files but splits a
    large value over several tasks, so a big partition is written in parallel.
    """
    spark, schema = df.sparkSession, df.schema
    wanted = covered.select(*partition_by).distinct() if covered is not None else None
    before = _partition_files(spark, path, schema, wanted) if covered is not None else set()
    rows = df.repartition(*partition_by) if cluster else df.hint("rebalance", *partition_by)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    if before:
        stale = {file.rpartition("/")[0] for file in before & _partition_files(spark, path, schema, wanted)}
        nothing = spark.createDataFrame([], StructType([f for f in schema if f.name not in partition_by]))
        for folder in sorted(stale):
            nothing.write.mode("overwrite").parquet(unquote(folder))
    # Read back with the declared types, so partition values are never re-inferred.
    return spark.read.schema(schema).parquet(path)


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the next version of the table at ``path`` and read it back.

    A version counts once Spark has marked it complete, so a failed write leaves the last one current.
    """
    spark = df.sparkSession
    target = f"{path}/version={max(_versions(spark, path), default=0) + 1:06d}"
    df.write.mode("overwrite").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def read_newest(spark: SparkSession, path: str) -> DataFrame:
    """The last complete version of the table at ``path``."""
    return spark.read.parquet(f"{path}/version={max(_versions(spark, path)):06d}")


def _versions(spark: SparkSession, path: str) -> list[int]:
    return [int(name.partition("=")[2]) for name in complete_folders(spark, f"{path}/version=*")]


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the folders that match ``pattern`` and that Spark has written to the end."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath)
    return [f.getPath().getParent().getName() for f in found or []]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def append_new(df: DataFrame, path: str, key: list[str]) -> None:
    """Append the rows whose key the table does not hold yet, so a rerun appends nothing twice."""
    spark = df.sparkSession
    if path_exists(spark, path):
        df = df.join(spark.read.parquet(path).select(*key), key, "left_anti")
    df.write.mode("append").parquet(path)
