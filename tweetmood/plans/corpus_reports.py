"""Reports over the corpus tree: files, parsed lines, rejects, times and tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetmood.functions.corpus import file_name, has_three_parts, path_depth
from tweetmood.functions.times import hours_between, time_form, tweet_time
from tweetmood.operators import corpus
from tweetmood.plans.common import Inputs
from tweetmood.store import set_aside

LATE_AFTER_HOURS = 120


def corpus_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per corpus file: names, line count and why scoring skips it, if it does."""
    return corpus.corpus_files(Inputs(spark, tables_dir).tables.tweet_lines())


def file_name_three_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files three levels deep, flagged when their name has exactly three '-' parts."""
    paths = Inputs(spark, tables_dir).tables.tweet_lines().select("path").distinct()
    return paths.where(path_depth(F.col("path")) == 3).select(
        "path", file_name(F.col("path")).alias("file_name"), has_three_parts(file_name(F.col("path"))).alias("passes")
    )


def parse_tweet_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines of readable files: names from the path, text and time from the JSON."""
    lines = Inputs(spark, tables_dir).tables.tweet_lines()
    return corpus.accepted_lines(lines).select("path", "line_no", "cityname", "genre", "moviename", "text", "time")


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the lines of readable files that cannot be scored, with the first reason that applies."""
    return set_aside(corpus.rejected_lines(Inputs(spark, tables_dir).tables.tweet_lines()), "lines")


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected files and lines counted by reason."""
    lines = Inputs(spark, tables_dir).tables.tweet_lines()
    files = (
        corpus.corpus_files(lines)
        .where(F.col("reject_reason").isNotNull())
        .groupBy(F.col("reject_reason").alias("reason"))
        .agg(F.count(F.lit(1)).alias("files"), F.sum("n_lines").cast("long").alias("lines"))
        .select(F.lit("file").alias("kind"), "reason", "files", "lines")
    )
    bad_lines = (
        corpus.rejected_lines(lines)
        .groupBy("reason")
        .agg(F.count_distinct("path").alias("files"), F.count(F.lit(1)).alias("lines"))
        .select(F.lit("line").alias("kind"), "reason", "files", "lines")
    )
    return files.unionByName(bad_lines)


def movie_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie names produced by two or more differently written file-name heads."""
    heads = corpus.file_heads(Inputs(spark, tables_dir).tables.tweet_lines())
    grouped = heads.groupBy("moviename").agg(
        F.array_sort(F.collect_set("head")).alias("heads"), F.count(F.lit(1)).alias("files")
    )
    return grouped.where(F.size("heads") >= 2)


def timed_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines with ``tweet_time``, their parsed UTC time (null when none)."""
    return corpus.accepted_lines(lines).withColumn("tweet_time", tweet_time(F.col("time")))


def late_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted tweets more than 120 hours older than their file's modification time."""
    timed = timed_lines(Inputs(spark, tables_dir).tables.tweet_lines())
    late = timed.withColumn("hours_late", hours_between(F.col("tweet_time"), F.col("modified")))
    return late.where(F.col("hours_late") > LATE_AFTER_HOURS).select(
        "path", "line_no", "tweet_time", "modified", "hours_late"
    )


def datetime_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines counted by the shape of their time field."""
    accepted = corpus.accepted_lines(Inputs(spark, tables_dir).tables.tweet_lines())
    return accepted.groupBy(time_form(F.col("time")).alias("form")).agg(F.count(F.lit(1)).alias("lines"))


def corpus_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted tweet's tokens under the training cleaning and stop-word rules."""
    inputs = Inputs(spark, tables_dir)
    accepted = corpus.accepted_lines(inputs.tables.tweet_lines())
    return inputs.tokens(accepted).select("path", "line_no", "tokens")
