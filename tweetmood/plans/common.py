"""Shared inputs of the jobs: tables, stop words, validated rows and features."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetmood.operators.features import stopword_list, with_clean_tokens, with_features
from tweetmood.operators.labeled import binary_rows, rejected_rows, valid_rows
from tweetmood.sources.tables import Tables
from tweetmood.store import run_id, set_aside


class Inputs:
    """The tables of one data set and the derived frames most jobs start from."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self.tables = Tables(spark, tables_dir)

    @cached_property
    def stopwords(self) -> list[str]:
        """The distinct stop words, as stored with a saved model."""
        return stopword_list(self.tables.stopwords())

    def tokens(self, df: DataFrame, text: str = "text", out: str = "tokens") -> DataFrame:
        return with_clean_tokens(df, text, self.stopwords, out)

    def features(self, df: DataFrame, text: str = "text") -> DataFrame:
        """Rows with ``tokens``, ``buckets`` and ``tfs`` added."""
        return with_features(self.tokens(df, text))

    def valid_train(self) -> DataFrame:
        return valid_rows(self.tables.train_tweets())

    def valid_test(self) -> DataFrame:
        return valid_rows(self.tables.test_tweets())

    def binary_train(self) -> DataFrame:
        return binary_rows(self.tables.train_tweets())

    def set_aside_labeled(self) -> None:
        """Quarantine the invalid rows of both labeled tables, with their reasons."""
        run = run_id()
        set_aside(rejected_rows(self.tables.train_tweets()), "train_tweets", run)
        set_aside(rejected_rows(self.tables.test_tweets()), "test_tweets", run)


def share(part: str, whole: str):
    """``part / whole`` as a DOUBLE, null when ``whole`` is 0."""
    return F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))


def percent_2dp(part: str, whole: str):
    """``100 * part / whole`` rounded half up to two decimals; null when ``whole`` is 0."""
    p, w = F.col(part).cast("long"), F.col(whole).cast("long")
    x = p * F.lit(20000) + w
    d = w * F.lit(2)
    hundredths = (x - F.pmod(x, d)) / d
    return F.when(w > 0, hundredths / F.lit(100.0))


# Per-file tables (one row per corpus file) are broadcast in joins up to this
# many rows; a larger one is joined with a shuffle, where adaptive execution
# splits skewed partitions.
MAX_BROADCAST_FILES = 2_000_000


def per_file_side(df: DataFrame) -> DataFrame:
    """``df`` hinted for broadcast when its row count is within the checked bound.

    Joining corpus lines to a per-file table by path would otherwise send
    every line of a file to one task, and a single file may hold a large
    share of all lines.
    """
    if df.count() <= MAX_BROADCAST_FILES:
        return F.broadcast(df)
    return df
