"""The scoring stream: files that arrive again, and restarts."""

from pyspark.sql import functions as F

from tweetmood.plans.common import Inputs
from tweetmood.sources.tables import TWEET_LINES_SCHEMA
from tweetmood.streaming import corpus_stream

# Lines made up for the test.
GOOD, BAD = '{"text": "good film", "datetime": "2026-03-01 10:00:00"}', "{broken"


def test_a_file_that_arrives_again_replaces_its_documents(spark, small_dir, tmp_path):
    inputs = Inputs(spark, small_dir)
    waves = [{"a/b/Film_near-1-1": [GOOD, GOOD], "a/b/Other_near-1-1": [GOOD, BAD]}, {"a/b/Film_near-1-1": [BAD]}, {"a/b/Other_near-1-1": [BAD, GOOD, GOOD]}]
    seen = []
    for files in waves:
        rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
        wave = spark.createDataFrame(rows, "path string, line_no int, line string").withColumn("modified", F.lit("2026-03-02 00:00:00").cast("timestamp_ntz"))
        wave.coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        stream = spark.readStream.schema(TWEET_LINES_SCHEMA).parquet(f"{tmp_path}/landing")
        corpus_stream.start_scoring(inputs, stream, f"{tmp_path}/table", f"{tmp_path}/checkpoint").awaitTermination()
        seen.append(sorted((r.path[4:8], r.line_no) for r in corpus_stream.read_documents(spark, f"{tmp_path}/table").collect()))
    assert seen == [[("Film", 1), ("Film", 2), ("Othe", 1)], [("Othe", 1)], [("Othe", 2), ("Othe", 3)]]
    rejected = spark.read.parquet(f"{tmp_path}/table").where("accepted = 'false'")
    assert {r.reason for r in rejected.collect()} == {"not_json"}


def test_late_tweets_are_dropped_before_their_text_is_cleaned(spark, small_dir):
    rows = [("a/b/Film_near-1-1", i, f'{{"text": "good film", "datetime": {time}}}') for i, time in enumerate(['"2026-03-01 10:00:00"', '"2026-02-25 00:00:00"', '"2026-02-24 23:59:59"', "null"])]
    lines = spark.createDataFrame(rows, "path string, line_no int, line string").withColumn("modified", F.lit("2026-03-02 00:00:00").cast("timestamp_ntz"))
    timely = corpus_stream.timely_stream(Inputs(spark, small_dir), lines)
    assert sorted(r.line_no for r in timely.collect()) == [0, 1]
    scored, unscored = timely._jdf.queryExecution().optimizedPlan().toString().split("MapInArrow")
    assert "timestampdiff" in unscored and "timestampdiff" not in scored


def test_only_what_the_windows_need_is_carried_through_the_scoring(spark, small_dir):
    timely = corpus_stream.timely_stream(Inputs(spark, small_dir), Inputs(spark, small_dir).tables.tweet_lines())
    assert timely.columns == ["line_no", "cityname", "tweet_time", "sentiment", "location"]
    scored = timely._jdf.queryExecution().optimizedPlan().toString().split("MapInArrow")[0]
    assert "cityname" in scored and "moviename" not in scored
