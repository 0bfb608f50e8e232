"""Scoring the corpus: one document per accepted tweet, and summaries of them.

The scoring plan is a single narrow pipeline per line: parse the JSON,
clean and hash the text, score it against the broadcast model, and attach
coordinates with a broadcast lookup.  Nothing is shuffled until a summary
groups the documents, and those groupings aggregate partially on the map
side, so a movie holding a large share of all lines costs no single task
more than its share of input.  Each function takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tweetmood.functions.times import tweet_time
from tweetmood.operators import corpus, geo, persistence
from tweetmood.operators.naive_bayes import sentiment_of as nb_sentiment
from tweetmood.operators.naive_bayes import with_prediction
from tweetmood.operators.svm import sentiment_of as svm_sentiment
from tweetmood.operators.svm import with_margin
from tweetmood.plans.common import Inputs, share
from tweetmood.plans.models import SvmModel, nb_model, svm_model
from tweetmood.sources import sinks
from tweetmood.store import run_id, work_dir

DOCUMENT_COLUMNS = sinks.DOCUMENT_FIELDS
TOP_MOVIES = 10
MIN_MOVIE_TWEETS = 100
SAMPLE_FRACTION = 0.01


def svm_sentiments(inputs: Inputs, *keep: str, lines: DataFrame | None = None) -> DataFrame:
    """The columns ``keep`` of accepted lines, with ``sentiment`` from the SVM.

    Spark cannot prune columns across the scoring stage, so only these and
    the features enter it.
    """
    lines = corpus.accepted_lines(inputs.tables.tweet_lines()) if lines is None else lines
    feats = inputs.features(lines).select(*keep, "buckets", "tfs")
    scored = with_margin(inputs.spark, feats, svm_model(inputs).weights)
    return scored.select(*keep, svm_sentiment(F.col("margin")).alias("sentiment"))


def with_svm_sentiment(inputs: Inputs, model: SvmModel | None = None) -> Callable[[DataFrame], DataFrame]:
    """Adds ``sentiment`` ('neg' or 'pos') to rows with features."""
    weights = (model or svm_model(inputs)).weights
    return lambda feats: with_margin(inputs.spark, feats, weights).withColumn("sentiment", svm_sentiment(F.col("margin"))).drop("margin")


def with_nb_sentiment(inputs: Inputs) -> Callable[[DataFrame], DataFrame]:
    """Adds ``sentiment`` ('neg', 'neutral' or 'pos') to rows with features."""
    model = nb_model(inputs)
    return lambda feats: with_prediction(inputs.spark, feats, model.labels, model.models).withColumn("sentiment", nb_sentiment(F.col("prediction"))).drop("prediction")


def svm_scored_lines(inputs: Inputs, lines: DataFrame | None = None) -> DataFrame:
    """``path``, ``line_no``, ``modified`` and the document columns of accepted lines, scored with the SVM."""
    lines = inputs.tables.tweet_lines() if lines is None else lines
    feats = inputs.features(corpus.accepted_lines(lines)).select("path", "line_no", "modified", "cityname", "genre", "moviename", "time", "buckets", "tfs")
    scored = with_svm_sentiment(inputs)(feats).drop("buckets", "tfs")
    return geo.with_location(scored, "cityname", geo.city_geo_map(inputs.tables.geo_lines()))


def documents(scored: DataFrame) -> DataFrame:
    return scored.select(*DOCUMENT_COLUMNS)


@dataclass
class ScoringRun:
    """What one pass over the corpus wrote.

    ``documents`` has one row for each accepted line.  ``rejected`` has every other line with its ``reason`` and
    the ``level`` ('file' or 'line') that the reason is about.  ``counts`` has the numbers of ``lines`` and ``accepted``.
    """

    documents: DataFrame
    rejected: DataFrame
    counts: dict[str, int]


def score_once(inputs: Inputs, lines: DataFrame, with_sentiment: Callable[[DataFrame], DataFrame], folder: str | None = None) -> ScoringRun:
    """Parse and score each line once, and write documents and rejected lines side by side.

    The only text that goes through Python with the features is that of rejected lines.  ``folder`` must be a new one.
    """
    spark, folder = inputs.spark, folder or f"{work_dir(inputs.spark)}/scored/run={run_id()}"
    accepted = F.col("reason").isNull()
    judged = corpus.judged_lines(lines)
    keys = [c for c in ("path", "line_no", "modified") if c in lines.columns]
    feats = inputs.features(judged.withColumn("text", F.when(accepted, F.col("text")))).select(
        *keys, F.when(~accepted, F.col("line")).alias("line"), "level", "reason", "cityname", "genre", "moviename", "time", "buckets", "tfs")
    scored = geo.with_location(with_sentiment(feats).drop("buckets", "tfs"), "cityname", geo.city_geo_map(inputs.tables.geo_lines()))
    seen = Observation("scored lines")
    counted = scored.withColumn("accepted", accepted).observe(
        seen, F.count_if(F.col("path").isNotNull()).alias("lines"), F.count_if(F.col("accepted")).alias("accepted"))
    counted.write.partitionBy("accepted").parquet(folder)
    written = spark.read.schema(counted.schema).parquet(folder)
    return ScoringRun(
        written.where("accepted").select(*keys, *DOCUMENT_COLUMNS), written.where("not accepted").select(*keys, "line", "level", "reason"), seen.get)


def deliver(docs: DataFrame, index: str | None = None, index_options: dict[str, str] | None = None, folder: str | None = None) -> DataFrame:
    """Append documents to the search index ``index`` or, where none is named, write them as bulk files and read these back.

    Fails if the index or the folder can't be written.
    """
    if index is not None:
        sinks.write_search_index(docs, index, index_options)
        return docs
    folder = folder or f"{work_dir(docs.sparkSession)}/index/run={run_id()}"
    sinks.write_bulk_files(docs, folder)
    return sinks.read_bulk_files(docs.sparkSession, folder, docs.columns)


def score_corpus(
    spark: SparkSession,
    tables_dir: str,
    index: str | None = None,
    index_options: dict[str, str] | None = None,
) -> DataFrame:
    """Score every accepted tweet with the SVM and write one document per line.

    Documents are appended to the search index ``index`` when one is named,
    which fails if its connector is not on the classpath; otherwise they are
    written as bulk files to index later.  Lines that give no document stay
    beside the documents with their reason.
    """
    inputs = Inputs(spark, tables_dir)
    run = score_once(inputs, inputs.tables.unnumbered_lines(), with_svm_sentiment(inputs))
    return deliver(documents(run.documents), index, index_options)


def score_corpus_folder(
    spark: SparkSession,
    folder: str,
    model_path: str | None = None,
    index: str | None = None,
    index_options: dict[str, str] | None = None,
    target: str | None = None,
) -> DataFrame:
    """Score a folder of raw files: ``tweet_lines/<city>/<genre>/<file>``, ``stopwords.txt`` and ``geo_lines.txt``.

    The SVM is the one saved at ``model_path`` or, without a path, the one
    trained on the folder's ``train_tweets``; a saved model of another kind is
    an error.  Documents have the file's ``path`` beside the usual fields and go
    to ``index`` or, as files, to the folder ``target``.
    """
    inputs = Inputs(spark, folder)
    model = SvmModel(model_path, *persistence.load_svm(spark, model_path)) if model_path else svm_model(inputs)
    run = score_once(inputs, inputs.tables.unnumbered_lines(), with_svm_sentiment(inputs, model))
    return deliver(run.documents.select("path", *DOCUMENT_COLUMNS), index, index_options, target)


def score_corpus_nb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every accepted tweet with Naive Bayes, keeping neutral as a sentiment."""
    inputs = Inputs(spark, tables_dir)
    return documents(score_once(inputs, inputs.tables.unnumbered_lines(), with_nb_sentiment(inputs)).documents)


def write_bulk_index_files(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write the SVM documents as newline-delimited JSON and read the folder back."""
    inputs = Inputs(spark, tables_dir)
    return deliver(documents(svm_scored_lines(inputs)), folder=folder or f"{work_dir(spark)}/bulk/run={run_id()}")


def _pos_neg() -> list[Column]:
    sentiment = F.col("sentiment")
    return [
        F.count_if(sentiment == "pos").alias("pos"),
        F.count_if(sentiment == "neg").alias("neg"),
    ]


def movie_sentiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative documents per city, genre and movie, as written."""
    docs = svm_sentiments(Inputs(spark, tables_dir), "cityname", "genre", "moviename")
    return summarize(docs, ["cityname", "genre", "moviename"])


def summarize(docs: DataFrame, keys: list[str]) -> DataFrame:
    grouped = docs.groupBy(*keys).agg(*_pos_neg())
    return grouped.withColumn("total", F.col("pos") + F.col("neg")).withColumn("pos_share", share("pos", "total"))


def city_sentiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment per city directory with its coordinates, for a map view."""
    inputs = Inputs(spark, tables_dir)
    docs = geo.with_location(svm_sentiments(inputs, "cityname"), "cityname", geo.city_geo_map(inputs.tables.geo_lines()))
    grouped = docs.groupBy("cityname").agg(F.first("location").alias("location"), *_pos_neg())
    return grouped.withColumn("total", F.col("pos") + F.col("neg")).withColumn("pos_share", share("pos", "total"))


def genre_sentiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment per genre across cities and movies, with the number of movies."""
    docs = svm_sentiments(Inputs(spark, tables_dir), "genre", "moviename")
    grouped = docs.groupBy("genre").agg(*_pos_neg(), F.count_distinct("moviename").alias("movies"))
    totals = grouped.withColumn("total", F.col("pos") + F.col("neg"))
    return totals.select("genre", "pos", "neg", "total", share("pos", "total").alias("pos_share"), "movies")


def daily_movie_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment per movie and UTC day of the tweet's own time (null day when unknown)."""
    docs = svm_sentiments(Inputs(spark, tables_dir), "moviename", "time")
    day = F.to_date(tweet_time(F.col("time")))
    grouped = docs.groupBy("moviename", day.alias("day")).agg(*_pos_neg())
    return grouped.withColumn("total", F.col("pos") + F.col("neg"))


def top_movies_by_positive_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten movies with the highest positive share among those with 100+ documents."""
    docs = svm_sentiments(Inputs(spark, tables_dir), "moviename")
    per_movie = summarize(docs, ["moviename"]).where(F.col("total") >= MIN_MOVIE_TWEETS)
    order = [F.desc("pos_share"), F.desc("total"), F.asc("moviename")]
    top = per_movie.orderBy(*order).limit(TOP_MOVIES)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "moviename", "total", "pos_share"
    )


def svm_nb_corpus_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie: lines, SVM/Naive Bayes agreements and Naive Bayes neutral calls."""
    inputs = Inputs(spark, tables_dir)
    svm, nb = svm_model(inputs), nb_model(inputs)
    feats = inputs.features(corpus.accepted_lines(inputs.tables.tweet_lines())).select("moviename", "buckets", "tfs")
    both = with_prediction(spark, with_margin(spark, feats, svm.weights), nb.labels, nb.models)
    s, n = svm_sentiment(F.col("margin")), nb_sentiment(F.col("prediction"))
    grouped = both.groupBy("moviename").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(s == n).alias("agree"),
        F.count_if(n == "neutral").alias("nb_neutral"),
    )
    return grouped.withColumn("agree_share", share("agree", "lines"))


def sampled_movie_sentiment(spark: SparkSession, tables_dir: str, seed: int | None = None) -> DataFrame:
    """Each movie's positive share estimated from a 1% Bernoulli sample of documents."""
    inputs = Inputs(spark, tables_dir)
    lines = corpus.accepted_lines(inputs.tables.tweet_lines()).sample(withReplacement=False, fraction=SAMPLE_FRACTION, seed=seed)
    sample = svm_sentiments(inputs, "moviename", lines=lines)
    grouped = sample.groupBy("moviename").agg(F.count(F.lit(1)).alias("sampled"), F.count_if(F.col("sentiment") == "pos").alias("_pos"))
    return grouped.select("moviename", "sampled", share("_pos", "sampled").alias("pos_share_est"))


def city_daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive share per city directory and UTC day of the tweet's own time, for a time-series map."""
    inputs = Inputs(spark, tables_dir)
    docs = geo.with_location(svm_sentiments(inputs, "cityname", "time"), "cityname", geo.city_geo_map(inputs.tables.geo_lines()))
    day = F.to_date(tweet_time(F.col("time")))
    grouped = docs.groupBy("cityname", day.alias("day")).agg(F.first("location").alias("location"), *_pos_neg())
    totals = grouped.withColumn("total", F.col("pos") + F.col("neg"))
    return totals.withColumn("pos_share", share("pos", "total"))
