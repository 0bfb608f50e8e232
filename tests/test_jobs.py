"""End-to-end jobs on the smallest tables: invariants, bounds and plan shape."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tweetmood.operators import corpus
from tweetmood.plans import corpus_reports, labeled_reports, nb_jobs, scoring, sketches, svm_jobs, upsert
from tweetmood.plans.batches import read_batches
from tweetmood.plans.common import Inputs


@pytest.fixture(scope="module")
def scored(spark, small_dir):
    return [tuple(r) for r in scoring.score_corpus(spark, small_dir).collect()]


def test_every_readable_line_is_accepted_or_rejected(spark, small_dir):
    lines = Inputs(spark, small_dir).tables.tweet_lines()
    readable = corpus.readable_lines(lines).count()
    accepted = corpus.accepted_lines(lines).count()
    rejected = corpus.rejected_lines(lines).count()
    assert accepted + rejected == readable
    files = corpus.corpus_files(lines)
    assert files.agg(F.sum("n_lines")).first()[0] == lines.count()


def test_documents_one_per_accepted_line(spark, small_dir, scored):
    accepted = corpus_reports.parse_tweet_lines(spark, small_dir).count()
    assert len(scored) == accepted
    assert all(doc[3] in ("pos", "neg") and doc[4] is not None for doc in scored)


def test_bulk_files_round_trip(spark, small_dir, scored):
    written = [tuple(r) for r in scoring.write_bulk_index_files(spark, small_dir).collect()]
    assert Counter(written) == Counter(scored)


def batches(spark, table):
    """The source files that each batch of a keyed table carries."""
    rows = read_batches(spark, table).groupBy("batch").agg(F.collect_set("path").alias("paths")).orderBy("batch").collect()
    return [set(row.paths) for row in rows]


def test_upsert_is_idempotent(spark, small_dir, tmp_path):
    table = str(tmp_path / "docs")
    inputs = Inputs(spark, small_dir)
    first = sorted(tuple(r) for r in upsert.upsert_documents(inputs, table).collect())
    second = sorted(tuple(r) for r in upsert.upsert_documents(inputs, table).collect())
    assert first == second
    assert len({(r[0], r[1]) for r in first}) == len(first)
    assert len(batches(spark, table)) == 1


def test_upsert_replaces_changed_and_drops_removed_files(spark, small_dir, tmp_path):
    table = str(tmp_path / "docs")
    inputs = Inputs(spark, small_dir)
    lines = inputs.tables.tweet_lines()
    upsert.upsert_documents(inputs, table, lines)
    paths = [r[0] for r in corpus.accepted_lines(lines).select("path").distinct().orderBy("path").limit(2).collect()]
    changed = lines.withColumn(
        "modified", F.when(F.col("path") == paths[0], F.col("modified") + F.expr("INTERVAL 1 HOUR")).otherwise(F.col("modified"))
    ).where(F.col("path") != paths[1])
    after = upsert.upsert_documents(inputs, table, changed)
    assert batches(spark, table)[1:] == [set(paths)]  # the other files stay as they are
    assert upsert.upsert_documents(inputs, table, changed).count() == after.count() and len(batches(spark, table)) == 2
    expected = corpus.accepted_lines(changed).count()
    assert after.count() == expected
    assert after.where(F.col("path") == paths[1]).count() == 0


def test_a_batch_that_was_not_finished_counts_for_nothing(spark, small_dir, tmp_path):
    table, inputs = str(tmp_path / "docs"), Inputs(spark, small_dir)
    whole = Counter(map(tuple, upsert.upsert_documents(inputs, table).collect()))
    next(tmp_path.glob("docs/batch=*/_SUCCESS")).rename(tmp_path / "mark")  # as if the run had stopped before its end
    assert read_batches(spark, table) is None
    assert Counter(map(tuple, upsert.upsert_documents(inputs, table).collect())) == whole


def test_upsert_of_files_without_accepted_lines(spark, small_dir, tmp_path):
    table, inputs = str(tmp_path / "docs"), Inputs(spark, small_dir)
    # Lines made up for the test.
    good, bad = '{"text": "a", "datetime": "2026-03-01 10:00:00"}', "{broken"
    lines = lambda line, day: spark.createDataFrame([("a/b/Film_near-1-1", 1, line)], "path string, line_no int, line string").withColumn(
        "modified", F.lit(f"2026-03-0{day} 00:00:00").cast("timestamp_ntz"))
    counts = [upsert.upsert_documents(inputs, table, lines(*x)).count() for x in ((bad, 1), (bad, 1), (good, 2), (bad, 3), (bad, 3))]
    assert counts == [0, 0, 1, 0, 0]
    assert upsert.upsert_documents(inputs, table, lines(good, 4).limit(0)).count() == 0


def test_keyed_documents_are_those_of_the_batch_job(spark, small_dir, scored):
    keyed = upsert.score_corpus_upsert(spark, small_dir).collect()
    assert Counter(tuple(r)[2:] for r in keyed) == Counter(scored)


def test_svm_accuracy_consistent_with_confusion(spark, small_dir):
    acc = svm_jobs.svm_accuracy(spark, small_dir).first()
    matrix = svm_jobs.svm_confusion_matrix(spark, small_dir).collect()
    assert acc["correct"] == sum(r["n"] for r in matrix if r["actual"] == r["predicted"])
    assert acc["correct"] + acc["incorrect"] == sum(r["n"] for r in matrix)
    assert acc["accuracy"] == round(100.0 * acc["correct"] / (acc["correct"] + acc["incorrect"]) + 1e-12, 2)


def test_nb_predictions_are_label_codes(spark, small_dir):
    preds = nb_jobs.nb_predict_test(spark, small_dir).select("prediction").distinct().collect()
    assert {r[0] for r in preds} <= {0.0, 2.0, 4.0}


def test_model_save_reload(spark, small_dir):
    rows = {r["kind"]: r for r in nb_jobs.model_save_reload(spark, small_dir).collect()}
    assert rows["svm"]["same_predictions"] and rows["nb"]["same_predictions"]
    assert rows["svm"]["labels"] == [0, 1] and rows["svm"]["hash_size"] == 1 << 20


def test_sketches_within_bounds(spark, small_dir):
    tokens = Inputs(spark, small_dir).tokens(corpus.accepted_lines(Inputs(spark, small_dir).tables.tweet_lines()))
    terms = tokens.select(F.explode("tokens").alias("t"))
    exact_distinct = terms.distinct().count()
    total = terms.count()
    row = sketches.approx_distinct_terms(spark, small_dir).first()
    assert abs(row["distinct_terms"] - exact_distinct) <= 0.05 * exact_distinct
    assert row["total_tokens"] == total
    exact = {r["t"]: r["count"] for r in terms.groupBy("t").count().collect()}
    top = {r["term"]: r["est_count"] for r in sketches.approx_top_terms(spark, small_dir).collect()}
    assert all(t in top for t, c in exact.items() if c >= 0.005 * total)
    assert all(exact[t] >= 0.001 * total and abs(c - exact[t]) <= 0.001 * total for t, c in top.items())


def test_scoring_plan_has_no_row_python_and_prunes_columns(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    plan = scoring.svm_scored_lines(inputs)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    scan = labeled_reports.binary_training_rows(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(polarity" in scan
    assert "ReadSchema: struct<polarity:int,id:bigint,text:string>" in scan


def test_city_daily_totals_match_movie_daily_totals(spark, small_dir):
    by_city = scoring.city_daily_sentiment(spark, small_dir)
    by_movie = scoring.daily_movie_sentiment(spark, small_dir)
    city_days = {(r[0], r[1], r[2]) for r in by_city.groupBy("day").agg(F.sum("pos"), F.sum("neg")).collect()}
    movie_days = {(r[0], r[1], r[2]) for r in by_movie.groupBy("day").agg(F.sum("pos"), F.sum("neg")).collect()}
    assert city_days == movie_days
    docs = scoring.documents(scoring.svm_scored_lines(Inputs(spark, small_dir))).count()
    assert by_city.agg(F.sum("total")).first()[0] == docs


def test_scoring_takes_only_needed_columns(spark, small_dir):
    plan = scoring.movie_sentiment_summary(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    entering = next(line for line in plan.split("MapInArrow", 1)[1].splitlines()[1:] if "Project" in line)
    assert not any(f"{name}#" in entering.split(" AS ")[0] for name in ("path", "line_no", "modified", "tokens"))
