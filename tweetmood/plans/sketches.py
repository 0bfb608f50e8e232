"""Approximate corpus statistics with bounded error.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
relative standard deviation, and quantiles use Spark's Greenwald-Khanna
``percentile_approx`` with rank error 1/10,000, both mergeable sketches that
aggregate partially per partition.  Heavy hitters are counted exactly with
a map-side-combined aggregation, which meets any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetmood.operators import corpus
from tweetmood.plans.common import Inputs

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.005


def _corpus_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    return inputs.tokens(corpus.accepted_lines(inputs.tables.tweet_lines()))


def approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated vocabulary size of the corpus and its exact token count."""
    tokens = _corpus_tokens(spark, tables_dir)
    terms = tokens.select(F.explode_outer("tokens").alias("term")).where(F.col("term").isNotNull())
    return terms.agg(
        F.approx_count_distinct("term", DISTINCT_RSD).alias("distinct_terms"),
        F.count("term").alias("total_tokens"),
    )


def approx_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms making up at least 0.5% of all corpus tokens, with their counts."""
    tokens = _corpus_tokens(spark, tables_dir)
    counts = tokens.select(F.explode_outer("tokens").alias("term")).where(F.col("term").isNotNull()).groupBy("term").agg(F.count(F.lit(1)).alias("est_count"))
    total = tokens.agg(F.sum(F.size("tokens")).alias("n")).first()["n"] or 0
    return counts.where(F.col("est_count") >= F.lit(HEAVY_HITTER_SHARE * total))


def approx_tokens_per_tweet_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of tokens per tweet, per movie."""
    sized = _corpus_tokens(spark, tables_dir).select("moviename", F.size("tokens").alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    grouped = sized.groupBy("moviename").agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
    return grouped.select(
        "moviename",
        "lines",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_distinct_texts_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines and estimated distinct texts per movie."""
    accepted = corpus.accepted_lines(Inputs(spark, tables_dir).tables.tweet_lines())
    return accepted.groupBy("moviename").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("text", DISTINCT_RSD).alias("distinct_texts"),
    )
