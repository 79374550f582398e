"""Corpus jobs over the tables ``documents``, ``labels``, ``pages`` and ``benchmark`` of a folder.

Each takes (spark, root) and returns one row per document or page unless it says otherwise.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshprice.llm import (
    decontamination,
    main_text,
    mixing,
    near_duplicates,
    ppm,
    subword_quality,
    token_planes,
    toxicity,
    url_filter,
    vector_search,
    weak_rules,
    word_runs,
)
from freshprice.llm.tables import bucket_of
from freshprice.session import checkpoint_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
# A text counts as toxic, or as good, from this score on.
SURE = 0.7


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def store_token_ids(documents: DataFrame) -> DataFrame:
    """Write the documents to a new token store and read it back.

    ``start``: ids of all documents before; ``n_tokens``, with the end id; ``ids_crc32``: checksum of
    the stored ids.
    """
    spark = documents.sparkSession
    path = f"{checkpoint_dir(spark)}/token-stores/{uuid.uuid4().hex}"
    token_planes.write_tokens(documents, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)
    size = (F.octet_length("ids") / 4).cast("bigint")
    return token_planes.read_tokens(spark, path).select(
        "doc_id", "start", size.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Token counts, positions and checksums of all documents as the token store holds them."""
    return store_token_ids(_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages may be crawled, by host and path rules and, beyond them, by learned trees."""
    return url_filter.judge(_table(spark, root, "pages"), URL_RULES)


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """How predictable each document is; a fifth of them is held out from what the models learn."""
    documents = _table(spark, root, "documents")
    held_out = bucket_of("doc_id", 5) == 1
    scored = ppm.score(documents, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *[c for c in scored.columns if c != "doc_id"])


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document by learned subword vectors; a quarter of the labels is held out."""
    documents, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    held_out = bucket_of("doc_id", 4) == 2
    score = subword_quality.quality(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= SURE).cast("int"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, learned from toxic and unlabelled ones; a third is held out."""
    documents, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    held_out = bucket_of("doc_id", 3) == 1
    score = toxicity.toxicity(documents, labels.where(~held_out), documents.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= SURE).cast("int"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of each document, and what it wants of the document's source."""
    mixed = mixing.mix(_table(spark, root, "documents"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(F.col("document.doc_id"), "size", "source_size", "target", taken)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"), words=3, percent=85)


def article_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page, and its length."""
    return main_text.extract(_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to keep: long enough, not repetitive, and good by the weighed votes of rules."""
    judged = weak_rules.judge(_table(spark, root, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    base = judged.withColumn("base_failed", failed)
    return base.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("quality") >= 0.5)).alias("kept"), "quality",
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark passages: a row per document and passage, none for clean ones."""
    return decontamination.leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def repetition_digests(documents: DataFrame) -> DataFrame:
    """How texts repeat themselves: stretches of words of four periods and more.

    ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli`` (periods in thousandths) of the
    run with most periods; checksums of all runs and of the text without the repeats.
    """
    found = word_runs.word_runs(documents)
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    # Runs come ordered by start and period, so the first of equal ones stays.
    more = lambda best, r: best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    top = F.aggregate("runs", none, lambda best, r: F.when(more(best, r), r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(text.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five greatest inner products of every fiftieth vector with all others, in steps of 1/256."""
    finite = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('inf'))"
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = _table(spark, root, "embeddings").where(finite).select("vec_id", steps.alias("weights"))
    return vector_search.top_products(vectors, vectors.where("vec_id % 50 = 0"))
