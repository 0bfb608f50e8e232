"""Result tables that grow by whole batches and are never rewritten.

Every batch is a new folder ``batch=<number>-<run>`` of the table.  Only folders
that Spark has marked as written whole count, so a run that stops half way
changes nothing, and a batch that is written again just adds its newer copy.
Of each source file, the latest batch that carried it is what holds: earlier
rows of that file are out of force, also where the latest batch has no
document of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetmood.plans.common import per_file_side
from tweetmood.store import run_id


def batch_folder(table: str, number: int) -> str:
    """A new folder for a batch; those with higher numbers hold."""
    return f"{table.rstrip('/')}/batch={number:012d}-{run_id()}"


def read_batches(spark: SparkSession, table: str) -> DataFrame | None:
    """The rows of all whole batches with their ``batch``; None before the first."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table.rstrip('/')}/batch=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    whole = [found.getPath().getParent().toString() for found in fs.globStatus(pattern) or []]
    return spark.read.option("basePath", table).parquet(*whole) if whole else None


def latest_batch(rows: DataFrame) -> DataFrame:
    """The rows of the newest batch only, for tables whose batches each hold the complete result."""
    return rows.where(F.col("batch") == rows.agg(F.max("batch")).first()[0])


def current_documents(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The documents in force: for each source file, those of the latest batch that carried it."""
    latest = per_file_side(rows.groupBy("path").agg(F.max("batch").alias("batch")))
    return rows.where(F.col("accepted").cast("boolean")).join(latest, ["path", "batch"], "left_semi").select(*columns)
