"""Reports over the labeled tweets: validation, cleaning, tokens and features.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; the
training jobs use the same steps, so these reports show exactly what the
models see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tweetmood.functions.hashing import bucket_of, with_token_counts
from tweetmood.functions.text import can_match_token, clean_text, tokenize
from tweetmood.operators.features import explode_features
from tweetmood.operators.labeled import reject_reason, with_reject_reason
from tweetmood.plans.common import Inputs, share


def read_labeled_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every training row under the declared schema, with its reject reason."""
    return with_reject_reason(Inputs(spark, tables_dir).tables.train_tweets())


def clean_tweet_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid training rows with their lower-cased, stripped text."""
    valid = Inputs(spark, tables_dir).valid_train()
    return valid.select("id", clean_text(F.col("text")).alias("cleaned"))


def tokenize_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid training rows with their tokens before stop-word removal."""
    valid = Inputs(spark, tables_dir).valid_train()
    return valid.select("id", tokenize(clean_text(F.col("text"))).alias("tokens"))


def clean_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid training rows with the token lists the models train on."""
    inputs = Inputs(spark, tables_dir)
    return inputs.tokens(inputs.valid_train()).select("id", "tokens")


def hashed_term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts per hash bucket, one row per valid training row and bucket."""
    inputs = Inputs(spark, tables_dir)
    feats = inputs.features(inputs.valid_train())
    return explode_features(feats, "id").select("id", "bucket", "tf")


def binary_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SVM's rows: valid, non-neutral, label 0 or 1."""
    return Inputs(spark, tables_dir).binary_train()


def labeled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SVM's rows in relational feature form: one row per bucket."""
    inputs = Inputs(spark, tables_dir)
    feats = inputs.features(inputs.binary_train()).withColumn("label", F.col("label").cast("double"))
    return explode_features(feats, "id", "label").select("id", "label", "bucket", "tf")


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, valid rows and share per table and polarity code (null is its own group)."""
    tables = Inputs(spark, tables_dir).tables
    both = tables.train_tweets().select(F.lit("train_tweets").alias("table_name"), "polarity", "text").unionByName(
        tables.test_tweets().select(F.lit("test_tweets").alias("table_name"), "polarity", "text")
    )
    counts = both.groupBy("table_name", "polarity").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(reject_reason().isNull()).alias("valid_rows"),
    )
    table_total = F.sum("rows").over(Window.partitionBy("table_name"))
    return counts.select(
        "table_name", "polarity", "rows", "valid_rows", (F.col("rows") / table_total).alias("share")
    )


def stopword_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stop-word line and whether it can ever equal a token."""
    words = Inputs(spark, tables_dir).tables.stopwords()
    return words.select("word", can_match_token(F.col("word")).alias("can_match"))


def stopword_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many training tokens (before removal) each distinct stop word matches."""
    inputs = Inputs(spark, tables_dir)
    tokens = (
        inputs.valid_train()
        .select(F.explode_outer(tokenize(clean_text(F.col("text")))).alias("word"))
        .where(F.col("word").isNotNull())
    )
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("hits"))
    words = inputs.tables.stopwords().select("word").distinct()
    return words.join(counts, "word", "left").select("word", F.coalesce("hits", F.lit(0)).cast("long").alias("hits"))


def term_bucket_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash buckets that receive two or more distinct training terms."""
    inputs = Inputs(spark, tables_dir)
    terms = (
        inputs.tokens(inputs.valid_train())
        .select(F.explode_outer("tokens").alias("term"))
        .where(F.col("term").isNotNull())
        .distinct()
    )
    grouped = terms.groupBy(bucket_of(F.col("term")).alias("bucket")).agg(
        F.array_sort(F.collect_list("term")).alias("terms")
    )
    return grouped.select("bucket", "terms", F.size("terms").alias("n_terms")).where(F.col("n_terms") >= 2)


def term_counts_by_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and containing tweets of each token per polarity."""
    inputs = Inputs(spark, tables_dir)
    counted = with_token_counts(inputs.tokens(inputs.valid_train()), "tokens", "counts")
    per_row = counted.select("polarity", F.explode_outer("counts").alias("t")).where(F.col("t").isNotNull())
    return per_row.groupBy("polarity", F.col("t.token").alias("token")).agg(
        F.sum("t.n").alias("occurrences"), F.count(F.lit(1)).alias("tweets")
    )


def token_count_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts per tweet by table and polarity, empty token lists included."""
    inputs = Inputs(spark, tables_dir)
    both = inputs.valid_train().select(F.lit("train_tweets").alias("table_name"), "polarity", "text").unionByName(
        inputs.valid_test().select(F.lit("test_tweets").alias("table_name"), "polarity", "text")
    )
    sized = inputs.tokens(both).select("table_name", "polarity", F.size("tokens").alias("n"))
    stats = sized.groupBy("table_name", "polarity").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("n") == 0).alias("empty_rows"),
        F.sum("n").cast("long").alias("tokens"),
        F.max("n").cast("int").alias("max_tokens"),
    )
    return stats.select(
        "table_name", "polarity", "rows", "empty_rows", "tokens", share("tokens", "rows").alias("mean_tokens"),
        "max_tokens",
    )
