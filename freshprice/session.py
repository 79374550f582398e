"""Session helpers: the shared work folder and the table location of a job.

Jobs cut lineage and land tables under the shared folder that the cluster
names in ``spark.checkpoint.dir``.  Only a local session without that setting
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_WAREHOUSE_CONF = "freshprice.warehouse"

# Version of the layout of stream state and saved models; a change that makes
# old checkpoints or models unreadable bumps it, so they are never resumed.
STATE_VERSION = "v4"


def ensure_utc(spark: SparkSession) -> None:
    """Days, hours and refresh times are UTC throughout; pin the session to UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; set one only for a local session without it."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="freshprice-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def warehouse(spark: SparkSession, source_root: str) -> str:
    """Folder that holds the tables written from the feeds under ``source_root``.

    ``freshprice.warehouse`` names it explicitly; otherwise it lies in the
    checkpoint folder, one namespace per source root so that jobs over
    different inputs never mix their tables.
    """
    base = spark.conf.get(_WAREHOUSE_CONF, None)
    if not base:
        base = checkpoint_dir(spark) + "/freshprice-warehouse"
    tag = hashlib.sha1(os.path.abspath(source_root).encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{tag}"


def table_path(spark: SparkSession, source_root: str, name: str) -> str:
    return f"{warehouse(spark, source_root)}/{name}"


def reliable_checkpoint(df):
    """Checkpoint ``df`` into the shared checkpoint folder (cuts lineage; survives lost executors)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df):
    """Write ``df`` once as a table in a new folder under the shared checkpoint folder and read it
    back: cuts lineage like ``checkpoint()`` but in a single job."""
    import uuid

    path = f"{checkpoint_dir(df.sparkSession)}/freshprice-materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
