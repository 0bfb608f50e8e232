"""Turns crawled documents into training data, one stage after the other.

``run(spark, tables_dir)`` keeps good documents, one of each group of
near-duplicates and none that hold benchmark passages, masks secrets, and
returns the token ids of what is left.  Each stage is written as Parquet to
the shared work folder and read again, so a lost executor costs a stage's
tasks at most.

Defined results: a null text counts as an empty one; both are kept if the
classifier accepts them.  Texts are read whole, whatever their length.  An
empty table gives an empty result, and without labels nothing is rejected.
All columns pass through unchanged, but for ``text`` and ``n_chars``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetmood.llm.bpe import bpe_encode
from tweetmood.llm.decontaminate import find_items
from tweetmood.llm.quality import fit_quality, score_quality
from tweetmood.llm.secrets import find_secrets, labelled_strings, redact, train_models
from tweetmood.llm.shingle_join import similar_documents
from tweetmood.store import run_id, work_dir


#: Documents are near-duplicates if they share this many percent of their runs of so many words.
GRAM, PERCENT = 5, 80


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    texts = docs.select("doc_id", "text")
    model = fit_quality(texts, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = score_quality(docs.withColumn("__text", F.col("text")), model, "__text", "__quality")
    return scored.where(F.col("__quality") >= 0.5).select(*[F.col(f"`{c}`") for c in docs.columns])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.

    Rows are told apart by id and text together, so a repeated or missing id
    loses no text.
    """
    rows = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    kept = similar_documents(rows, "__row", gram=GRAM, percent=PERCENT).where("component_id = __row").select("__row")
    return rows.join(kept.distinct(), "__row", "left_semi").dropDuplicates(["__row"]).select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; rows are told apart by id and text together."""
    rows = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    found = find_items(rows, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), id_col="__row").select("__row").distinct()
    return rows.join(found, "__row", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts; ``n_chars`` follows the new text."""
    found = find_secrets(docs, train_models(labelled_strings(docs)), out="__secrets")
    masked = found.withColumn("text", redact(F.col("text"), F.col("__secrets")))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType))
    return masked.select(*[F.col(f"`{c}`") for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document."""
    return bpe_encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("benchmarks", drop_benchmarks),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every document that passes all stages."""
    folder = f"{work_dir(spark)}/pipeline/{run_id()}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
