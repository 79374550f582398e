"""The corpus pipeline: from raw documents to the token ids that training reads.

Each stage takes (spark, docs, root), where ``root`` is the folder of the tables ``labels`` and
``benchmark``, and returns the documents that the next one works on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from freshprice.llm import decontamination, mixing, near_duplicates, queries, toxicity
from freshprice.llm.tables import small_side
from freshprice.session import checkpoint_dir, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on all labels, doesn't call toxic."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return docs.where(toxicity.toxicity(docs, labels, docs) < queries.SURE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates; of rows that repeat a ``doc_id``, one."""
    groups = materialize(near_duplicates.near_duplicates(docs))
    extra = small_side(materialize(groups.where("not kept").select("doc_id").distinct()))
    kept = docs.join(extra, "doc_id", "left_anti")
    repeated = materialize(groups.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1"))
    if repeated.isEmpty():
        return kept
    side = small_side(repeated.select("doc_id"))
    return kept.join(side, "doc_id", "left_anti").unionByName(
        kept.join(side, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    )


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without benchmark passages."""
    found = decontamination.leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return docs.join(small_side(materialize(found.select("doc_id").distinct())), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mixing.repeat_documents(mixing.mix(docs))


def write_token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where the token store holds each document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``."""
    return queries.store_token_ids(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read again by the next stage."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-pipeline/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
