"""Scoring corpus files as they arrive, with Structured Streaming.

The input is a stream of corpus lines (``path, line_no, line, modified``) in
which each file arrives whole.  The model and the geo map are fixed when the
stream starts.  ``foreachBatch`` scores every micro-batch like the batch job,
parsing each line once, into a batch of the document table
(:mod:`tweetmood.plans.batches`).  A batch that is replayed after a restart
only adds a newer copy, so a restart from the checkpoint neither loses nor
duplicates documents.  Rejected lines lie beside the documents, so a file that
arrives again without any document puts its earlier ones out of force.

Two running aggregates sit on the same scored stream: sentiment counts per
city, genre and movie, and hourly event-time windows per city.  Their state
lives in the checkpoint; each batch writes the complete current result.
The window aggregate first drops tweets more than 120 hours older than
their file's arrival (modification) time, and tweets with no usable time.
That rule is applied per row, so the result does not depend on the order in
which files arrive; the window state is therefore kept without a watermark,
and its size grows only with cities times hours covered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tweetmood.functions.times import hours_between, tweet_time
from tweetmood.operators import corpus, geo
from tweetmood.plans.batches import batch_folder, current_documents, latest_batch, read_batches
from tweetmood.plans.common import Inputs, share
from tweetmood.plans.scoring import DOCUMENT_COLUMNS, score_once, svm_scored_lines, svm_sentiments, with_svm_sentiment

LATE_AFTER_HOURS = 120
KEYED_COLUMNS = ("path", "line_no", *DOCUMENT_COLUMNS)


def _write_batch(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(batch_folder(folder, batch_id))

    return write


def scored_stream(inputs: Inputs, lines: DataFrame) -> DataFrame:
    """Accepted lines of the stream with SVM sentiment and coordinates."""
    return svm_scored_lines(inputs, lines)


def timely_stream(inputs: Inputs, lines: DataFrame) -> DataFrame:
    """``line_no``, ``cityname``, ``tweet_time``, ``sentiment`` and ``location`` of tweets that are in time.

    Tweets that are late or have no usable time are never scored, and only what the windows need is carried
    through the scoring.
    """
    time = tweet_time(F.col("time"))
    in_time = corpus.accepted_lines(lines).where(hours_between(time, F.col("modified")) <= LATE_AFTER_HOURS)
    scored = svm_sentiments(inputs, "line_no", "cityname", "tweet_time", lines=in_time.withColumn("tweet_time", time))
    return geo.with_location(scored, "cityname", geo.city_geo_map(inputs.tables.geo_lines()))


def start_scoring(inputs: Inputs, lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Score the lines as they arrive; documents and rejected lines, with their reasons, go to ``table``."""
    with_sentiment = with_svm_sentiment(inputs)

    def score(batch: DataFrame, batch_id: int) -> None:
        score_once(inputs, batch, with_sentiment, batch_folder(table, batch_id))

    writer = lines.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_documents(spark: SparkSession, table: str) -> DataFrame:
    """The keyed documents: for each path, those of the latest batch that carried it."""
    return current_documents(read_batches(spark, table), KEYED_COLUMNS)


def start_movie_counts(inputs: Inputs, lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running positive and negative counts per city, genre and movie."""
    docs = scored_stream(inputs, lines)
    counts = docs.groupBy("cityname", "genre", "moviename").agg(
        F.count_if(F.col("sentiment") == "pos").alias("pos"),
        F.count_if(F.col("sentiment") == "neg").alias("neg"),
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(_write_batch(table)).option(
        "checkpointLocation", checkpoint
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_movie_counts(spark: SparkSession, table: str) -> DataFrame:
    current = latest_batch(read_batches(spark, table))
    totals = current.withColumn("total", F.col("pos") + F.col("neg"))
    return totals.select("cityname", "genre", "moviename", "pos", "neg", "total", share("pos", "total").alias("pos_share"))


def start_hourly_windows(inputs: Inputs, lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Hourly event-time sentiment windows per city, late tweets dropped."""
    windows = timely_stream(inputs, lines).groupBy("cityname", F.window("tweet_time", "1 hour").alias("w")).agg(
        F.count_if(F.col("sentiment") == "pos").alias("pos"),
        F.count_if(F.col("sentiment") == "neg").alias("neg"),
    )
    writer = windows.writeStream.outputMode("complete").foreachBatch(_write_batch(table)).option(
        "checkpointLocation", checkpoint
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_hourly_windows(spark: SparkSession, table: str) -> DataFrame:
    current = latest_batch(read_batches(spark, table))
    return current.select(
        "cityname",
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "pos",
        "neg",
        (F.col("pos") + F.col("neg")).alias("total"),
    )
