"""Scoring into a document table keyed by source file and line.

Appending to an index duplicates documents when a run is repeated.  This job
instead keeps a table with exactly one row per accepted line, keyed by
``(path, line_no)``, that reruns and restarts leave correct.

A run compares the files' modification times with those it stored and scores
only new and changed files, into a new batch of the table
(:mod:`tweetmood.plans.batches`).  All rows of such a file are thereby
replaced together.  A file that is gone gets one row without a line, which puts
its documents out of force.  When no file changed, nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetmood.plans.batches import batch_folder, current_documents, read_batches
from tweetmood.plans.common import Inputs, per_file_side
from tweetmood.plans.models import content_digest, svm_key
from tweetmood.plans.scoring import DOCUMENT_COLUMNS, score_once, with_svm_sentiment
from tweetmood.store import fingerprint, work_dir

KEYED_COLUMNS = ("path", "line_no", *DOCUMENT_COLUMNS)


def upsert_documents(inputs: Inputs, table: str, lines: DataFrame | None = None) -> DataFrame:
    """Bring the keyed table up to date with the corpus and return its rows."""
    spark, lines = inputs.spark, inputs.tables.tweet_lines() if lines is None else lines
    stored, number = read_batches(spark, table), 0
    files = lines.groupBy("path").agg(F.max("modified").alias("modified"), F.lit(True).alias("present"))
    if stored is None:
        changed = lines
    else:
        number = int(stored.agg(F.max("batch")).first()[0].split("-")[0]) + 1
        by_batch = stored.groupBy("path", "batch").agg(F.max("modified").alias("was"), (F.count("line_no") > 0).alias("known"))
        before = by_batch.groupBy("path").agg(F.max_by(F.struct("was", "known"), "batch").alias("last")).select("path", "last.*").where("known")
        compared = files.join(before, "path", "full_outer")
        same = F.col("present").isNotNull() & F.col("known").isNotNull() & F.col("modified").eqNullSafe(F.col("was"))
        compared = compared.where(~same).select("path", "present")
        gone = compared.where("present is null").select("path")
        changed = lines.join(per_file_side(compared.where("present").select("path")), "path", "left_semi").unionByName(gone, allowMissingColumns=True)
        if compared.isEmpty():
            return current_documents(stored, KEYED_COLUMNS)
    score_once(inputs, changed, with_svm_sentiment(inputs), batch_folder(table, number))
    return current_documents(read_batches(spark, table), KEYED_COLUMNS)


def score_corpus_upsert(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Score the corpus into the keyed document table; rejected lines lie beside the documents.

    The default table is specific to the model and geo map in use, so rows
    kept from earlier runs were always scored the same way as new ones.
    """
    inputs = Inputs(spark, tables_dir)
    if table is None:
        geo_digest = content_digest(inputs.tables.geo_lines())
        table = f"{work_dir(spark)}/documents/corpus-{fingerprint(svm_key(inputs, 200), geo_digest, tables_dir)}"
    return upsert_documents(inputs, table)
