"""Reports that explain the sentiment of movies, terms and thresholds.

All of them aggregate partially before they shuffle, so neither a movie that
holds a large share of the tweets nor a common term is one task's load.
Windows run over aggregated rows only.  Each function takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tweetmood.functions.hashing import bucket_of, with_token_counts
from tweetmood.functions.times import tweet_time
from tweetmood.operators import corpus, persistence
from tweetmood.operators.svm import sentiment_of, with_margin
from tweetmood.plans.common import Inputs, share
from tweetmood.plans.models import svm_model
from tweetmood.plans.scoring import svm_sentiments
from tweetmood.plans.svm_jobs import test_predictions

TREND_DAYS = 7
TOP_REASONS = 10
BINS_PER_UNIT = 4
THRESHOLDS_PER_UNIT = 20


def movie_sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each movie's positive share over seven calendar days, and its change against the seven days before.

    There is a row for each UTC day with tweets; days without any still count as calendar days.
    """
    docs = svm_sentiments(Inputs(spark, tables_dir), "moviename", "time")
    day = F.to_date(tweet_time(F.col("time")))
    positive = F.count_if(F.col("sentiment") == "pos")
    daily = docs.groupBy("moviename", day.alias("day")).agg(positive.alias("day_pos"), F.count(F.lit(1)).alias("day_total")).where("day is not null")

    days = Window.partitionBy("moviename").orderBy(F.unix_date("day"))
    now, before = days.rangeBetween(1 - TREND_DAYS, 0), days.rangeBetween(1 - 2 * TREND_DAYS, -TREND_DAYS)
    sums = daily.select(
        "moviename", "day", F.sum("day_pos").over(now).alias("pos"), F.sum("day_total").over(now).alias("total"),
        F.coalesce(F.sum("day_pos").over(before), F.lit(0)).alias("prev_pos"), F.coalesce(F.sum("day_total").over(before), F.lit(0)).alias("prev_total"))
    return sums.withColumn("share", share("pos", "total")).withColumn("change", F.col("share") - share("prev_pos", "prev_total"))


def movie_sentiment_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten terms that push a movie's positive tweets furthest up, and its negative ones furthest down.

    A term's push is how often it occurs in the movie's tweets of that sentiment, times its weight in the model.
    """
    inputs = Inputs(spark, tables_dir)
    model = svm_model(inputs)
    counted = with_token_counts(inputs.features(corpus.accepted_lines(inputs.tables.tweet_lines())), "tokens", "terms")
    scored = with_margin(spark, counted.select("moviename", "terms", "buckets", "tfs"), model.weights)
    terms = scored.select("moviename", sentiment_of(F.col("margin")).alias("sentiment"), F.inline_outer("terms")).where("token is not null")
    totals = terms.groupBy("moviename", "sentiment", F.col("token").alias("term")).agg(F.count(F.lit(1)).alias("tweets"), F.sum("n").alias("occurrences"))

    weights = F.broadcast(persistence.load_params(spark, model.path).select("bucket", "weight"))  # at most one row for each hash bucket
    pushed = totals.withColumn("bucket", bucket_of(F.col("term"))).join(weights, "bucket").withColumn("push", F.col("occurrences") * F.col("weight"))
    size = F.round("push", 6)
    fits = F.when(F.col("sentiment") == "pos", size > 0).otherwise(size < 0)
    order = Window.partitionBy("moviename", "sentiment").orderBy(F.desc(F.abs(size)), "term")
    ranked = pushed.where(fits).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_REASONS)
    return ranked.select("moviename", "sentiment", "rank", "term", "tweets", "push")


def svm_margin_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How sure the model is of each movie's tweets: their margins in steps of a quarter, upper ends included."""
    inputs = Inputs(spark, tables_dir)
    feats = inputs.features(corpus.accepted_lines(inputs.tables.tweet_lines())).select("moviename", "buckets", "tfs")
    step = F.ceil(F.col("margin") * BINS_PER_UNIT).cast("int")
    bins = with_margin(spark, feats, svm_model(inputs).weights).groupBy("moviename", step.alias("bin")).agg(F.count(F.lit(1)).alias("tweets"))
    whole = bins.withColumn("all_tweets", F.sum("tweets").over(Window.partitionBy("moviename")))
    lower, upper = ((F.col("bin") - d) / F.lit(float(BINS_PER_UNIT)) for d in (1, 0))
    return whole.select("moviename", "bin", lower.alias("lower"), upper.alias("upper"), "tweets", share("tweets", "all_tweets").alias("share"))


def svm_threshold_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and false alarms on the non-neutral test tweets for decision thresholds in steps of 1/20.

    Tweets are counted by the first threshold that they do not exceed; running totals of these counts give
    every threshold's figures, so no tweet is compared with more than one.
    """
    inputs = Inputs(spark, tables_dir)
    judged = test_predictions(inputs, svm_model(inputs).weights).where(F.col("polarity").isin(0, 4))
    first = F.ceil(F.col("margin") * THRESHOLDS_PER_UNIT).cast("int")
    positive = F.col("polarity") == 4
    counts = judged.groupBy(first.alias("k")).agg(F.count_if(positive).alias("p"), F.count_if(~positive).alias("n"))
    steps = counts.agg(F.sequence(F.min("k") - 1, F.max("k")).alias("ks")).select(F.explode("ks").alias("k"))
    so_far, everything = Window.orderBy("k"), Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = steps.join(counts, "k", "left").fillna(0, ["p", "n"])
    totals = filled.select("k", (F.col("k") / F.lit(float(THRESHOLDS_PER_UNIT))).alias("threshold"), *(
        column for name, hit, missed in (("p", "tp", "fn"), ("n", "fp", "tn"))
        for column in (F.sum(name).over(so_far).alias(missed), (F.sum(name).over(everything) - F.sum(name).over(so_far)).alias(hit))))
    ratio = lambda part, rest: F.try_divide(F.col(part).cast("double"), (F.col(part) + F.col(rest)).cast("double"))
    return totals.select("k", "threshold", "tp", "fp", "fn", "tn",
                         ratio("tp", "fp").alias("precision"), ratio("tp", "fn").alias("recall"), ratio("fp", "tn").alias("false_alarm"))


def corpus_unknown_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus terms that no valid training tweet has, with their occurrences, tweets and movies."""
    inputs = Inputs(spark, tables_dir)
    known = inputs.tokens(inputs.valid_train()).select(F.explode_outer("tokens").alias("term")).where("term is not null").distinct()
    counted = with_token_counts(inputs.tokens(corpus.accepted_lines(inputs.tables.tweet_lines())), "tokens", "terms")
    terms = counted.select("moviename", F.inline_outer("terms")).where("token is not null")
    by_movie = terms.groupBy(F.col("token").alias("term"), "moviename").agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("tweets"))
    totals = by_movie.groupBy("term").agg(F.sum("occurrences").alias("occurrences"), F.sum("tweets").alias("tweets"), F.count("moviename").alias("movies"))
    return totals.join(known, "term", "left_anti")
