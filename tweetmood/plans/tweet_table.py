"""The corpus as one typed table with each tweet once, wherever and however often it was collected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetmood.functions.times import tweet_time
from tweetmood.operators import corpus
from tweetmood.plans.common import Inputs
from tweetmood.store import run_id, work_dir

FIELDS = {"id": "bigint", "user": "string", "likes": "bigint"}


def latest_tweets(lines: DataFrame) -> DataFrame:
    """One row for each ``id``, with the values of its line in the file modified last.

    Ties go to the smallest path, then the smallest line number; a file
    without a modification time counts as the oldest.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    age = F.coalesce(-F.timestamp_diff("MICROSECOND", epoch, F.col("modified")), F.lit(2**63 - 1))
    newest = F.min(F.struct(age.alias("age"), "path", "line_no", "text", "time", "user", "likes"))
    per_id = lines.groupBy("id").agg(
        newest.alias("tweet"), F.count(F.lit(1)).alias("lines"), F.array_sort(F.collect_set("moviename")).alias("movies"))
    return per_id.select(
        "id", "tweet.text", tweet_time(F.col("tweet.time")).alias("tweet_time"), F.col("tweet.user").alias("author"), "tweet.likes", "lines", "movies")


def unique_tweets(spark: SparkSession, tables_dir: str, view: str = "unique_tweets") -> DataFrame:
    """Write the table of distinct tweets and let the catalog's ``view`` show it in place of the last one.

    Each line is parsed once and written with the reason why it is not used, if there is one: the quarantine
    beside the tweets holds rejected files and lines, and accepted lines without a whole number as id ('no_id').
    Readers of the view see the old table until the new one is complete.
    """
    folder = f"{work_dir(spark)}/tweets/{run_id()}"
    judged = corpus.judged_lines(Inputs(spark, tables_dir).tables.tweet_lines(), FIELDS)
    reason = F.coalesce("reason", F.when(F.col("id").isNull(), F.lit("no_id")))
    kept = reason.isNull()
    sorted_out = judged.select(
        "path", "line_no", "modified", "moviename", "text", "time", *FIELDS, F.when(~kept, F.col("line")).alias("line"), reason.alias("reason"), kept.alias("kept"))
    sorted_out.write.partitionBy("kept").parquet(f"{folder}/lines")
    lines = spark.read.schema(sorted_out.schema).parquet(f"{folder}/lines")
    tweets = latest_tweets(lines.where("kept"))
    tweets.write.parquet(f"{folder}/table")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{folder}/table`")
    return spark.read.schema(tweets.schema).parquet(f"{folder}/table")
