"""The reports on movies, terms and thresholds against plain Python over all rows."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tweetmood.functions.hashing import bucket_of
from tweetmood.functions.times import tweet_time
from tweetmood.operators import corpus
from tweetmood.plans import movie_reports, svm_jobs
from tweetmood.plans.common import Inputs


@pytest.fixture(scope="module")
def tweets(spark, small_dir):
    """``(movie, day, tokens, margin)`` of every scored tweet, and each term's weight, worked out without the scoring code."""
    inputs = Inputs(spark, small_dir)
    rows = inputs.tokens(corpus.accepted_lines(inputs.tables.tweet_lines()))
    rows = rows.select("moviename", F.to_date(tweet_time(F.col("time"))), "tokens").collect()
    by_bucket = {r.bucket: r.weight for r in svm_jobs.svm_weights(spark, small_dir).collect()}
    terms = spark.createDataFrame([(t,) for t in {t for r in rows for t in r.tokens}], "term string")
    weight = {r.term: by_bucket.get(r.bucket, 0.0) for r in terms.withColumn("bucket", bucket_of(F.col("term"))).collect()}
    return [(movie, day, tokens, math.fsum(weight[t] for t in tokens)) for movie, day, tokens in rows], weight


def close(got, want):
    assert len(got) == len(want)
    for a, b in zip(sorted(got, key=str), sorted(want, key=str)):
        assert a == pytest.approx(b, abs=1e-9) if not any(x is None for x in a) else a == b


def test_trend_counts_calendar_days(spark, small_dir, tweets):
    daily = defaultdict(lambda: [0, 0])
    for movie, day, _, margin in tweets[0]:
        if day:
            daily[movie, day][0] += margin > 0
            daily[movie, day][1] += 1
    got = {(r.moviename, r.day): tuple(r)[2:] for r in movie_reports.movie_sentiment_trend(spark, small_dir).collect()}
    assert got.keys() == daily.keys()
    gaps = 0
    for movie, day in daily:
        ago = lambda first, last: [sum(daily.get((movie, day - dt.timedelta(d)), (0, 0))[i] for d in range(first, last)) for i in (0, 1)]
        (pos, total), (prev_pos, prev_total) = ago(0, 7), ago(7, 14)
        change = pos / total - prev_pos / prev_total if prev_total else None
        assert got[movie, day][:5] == (pos, total, prev_pos, prev_total, pytest.approx(pos / total))
        assert got[movie, day][5] == (None if change is None else pytest.approx(change, abs=1e-12))
        gaps += (movie, day - dt.timedelta(1)) not in daily
    assert gaps > 20


def test_reasons_are_the_terms_that_push_most(spark, small_dir, tweets):
    rows, weight = tweets
    seen, occurrences = Counter(), Counter()
    for movie, _, tokens, margin in rows:
        side = "pos" if margin > 0 else "neg"
        occurrences.update((movie, side, t) for t in tokens)
        seen.update((movie, side, t) for t in set(tokens))
    pushes = defaultdict(list)
    for (movie, side, term), n in occurrences.items():
        push = n * weight[term]
        if round(push, 6) * (1 if side == "pos" else -1) > 0:
            pushes[movie, side].append((-abs(round(push, 6)), term, seen[movie, side, term], push))
    want = [(*key, rank, term, n, push) for key, own in pushes.items() for rank, (_, term, n, push) in enumerate(sorted(own)[:10], 1)]
    close([tuple(r) for r in movie_reports.movie_sentiment_reasons(spark, small_dir).collect()], want)


def test_histogram_and_the_sides_of_zero(spark, small_dir, tweets):
    bins = Counter((movie, math.ceil(4 * margin)) for movie, _, _, margin in tweets[0])
    movies = Counter(movie for movie, *_ in tweets[0])
    want = [(movie, k, (k - 1) / 4, k / 4, n, n / movies[movie]) for (movie, k), n in bins.items()]
    got = movie_reports.svm_margin_histogram(spark, small_dir).collect()
    close([tuple(r) for r in got], want)
    assert sum(r.tweets for r in got if r.bin > 0) == sum(margin > 0 for *_, margin in tweets[0]) > 0


def test_threshold_curve_has_no_gaps_and_agrees_with_the_matrix(spark, small_dir):
    rows = [(r.polarity == 4, r.margin) for r in svm_jobs.svm_predict_test(spark, small_dir).collect() if r.polarity in (0, 4)]
    low, high = min(m for _, m in rows), max(m for _, m in rows)
    got = sorted(movie_reports.svm_threshold_curve(spark, small_dir).collect())
    assert [r.k for r in got] == list(range(math.ceil(20 * low) - 1, math.ceil(20 * high) + 1))
    for r in got:
        tp, fp = (sum(m > r.threshold for positive, m in rows if positive == side) for side in (True, False))
        positives = sum(positive for positive, _ in rows)
        assert (r.tp, r.fp, r.fn, r.tn) == (tp, fp, positives - tp, len(rows) - positives - fp)
        assert r.precision == (pytest.approx(tp / (tp + fp)) if tp + fp else None) and r.recall == pytest.approx(tp / positives)
    matrix = {(r.actual, r.predicted): r.n for r in svm_jobs.svm_confusion_matrix(spark, small_dir).collect()}
    zero = next(r for r in got if r.k == 0)
    assert (zero.tp, zero.fp) == (matrix.get((1.0, 1.0), 0), matrix.get((0.0, 1.0), 0))


def test_unknown_terms_are_exact(spark, small_dir, tweets):
    inputs = Inputs(spark, small_dir)
    known = {t for r in inputs.tokens(inputs.valid_train()).select("tokens").collect() for t in r.tokens}
    want = {}
    for movie, _, tokens, _ in tweets[0]:
        for t in set(tokens) - known:
            n, lines, movies = want.get(t, (0, 0, set()))
            want[t] = (n + tokens.count(t), lines + 1, movies | {movie})
    got = {r.term: tuple(r)[1:] for r in movie_reports.corpus_unknown_terms(spark, small_dir).collect()}
    assert got == {t: (n, lines, len(movies)) for t, (n, lines, movies) in want.items()} and got
