"""SVM and Naive Bayes fits against hand-worked values and brute-force NumPy."""

import math
import tempfile

import numpy as np
import pytest

from tweetmood.operators import persistence
from tweetmood.operators.linear import LinearModels, training_blocks, with_linear_scores
from tweetmood.operators.naive_bayes import fit_naive_bayes, linear_models, with_prediction
from tweetmood.operators.svm import fit_svm
from tweetmood.plans.common import Inputs
from tweetmood.plans.models import StoredProgress, fit_nb

TINY = [(0, [1, 2], [2.0, 1.0]), (1, [0, 2], [2.0, 1.0]), (1, [0], [1.0])]


def svm_rows(spark, rows, parts=1, folds=None):
    data = [
        (2.0 * label - 1.0, (folds[i] if folds else 0), b, t) for i, (label, b, t) in enumerate(rows)
    ]
    return spark.createDataFrame(data, "y double, fold int, buckets array<int>, tfs array<double>").repartition(parts)


@pytest.mark.parametrize(
    "max_iter,weights,steps",
    [
        (1, [1.0, -0.66666667, 0.0], 1),
        (2, [0.99292893, -0.66195262, 0.0], 2),
        (3, [1.17964634, -0.65813084, 0.0], 3),
        (200, [1.00100019, -0.55846322, 0.0], 101),
    ],
)
def test_svm_tiny(spark, max_iter, weights, steps):
    fit = fit_svm(spark, svm_rows(spark, TINY), max_iter=max_iter, num_buckets=3)
    assert np.allclose(fit.weights[0], weights, atol=1e-8)
    assert int(fit.steps[0]) == steps


def brute_force_svm(rows, d, max_iter, exclude=None):
    x = np.zeros((len(rows), d))
    y = np.array([2.0 * label - 1.0 for label, _, _ in rows])
    for i, (_, b, t) in enumerate(rows):
        for j, v in zip(b, t):
            x[i, j] += v
    keep = np.ones(len(rows), bool) if exclude is None else exclude
    x, y = x[keep], y[keep]
    w = np.zeros(d)
    for t in range(1, max_iter + 1):
        viol = y * (x @ w) < 1
        g = (y[viol][:, None] * x[viol]).sum(axis=0) / len(y)
        new = (1 - 0.01 / math.sqrt(t)) * w + g / math.sqrt(t)
        moved = np.linalg.norm(new - w)
        w = new
        if t >= 2 and moved < 0.001 * max(np.linalg.norm(new), 1.0):
            return w, t
    return w, max_iter


def random_rows(seed, n=60, d=40):
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(n):
        k = int(rng.integers(0, 6))
        buckets = sorted(set(int(b) for b in rng.integers(0, d, size=k)))
        label = int(rng.integers(0, 2))
        rows.append((label, buckets, [float(rng.integers(1, 4)) for _ in buckets]))
    return rows


@pytest.mark.parametrize("parts", [1, 3])
def test_svm_matches_brute_force_and_ignores_partitioning(spark, parts):
    rows = random_rows(7)
    expected, steps = brute_force_svm(rows, 40, 30)
    fit = fit_svm(spark, svm_rows(spark, rows, parts), max_iter=30, num_buckets=40)
    assert np.allclose(fit.weights[0], expected, atol=1e-10)
    assert int(fit.steps[0]) == steps


def test_cross_validation_models_equal_separate_fits(spark):
    rows = random_rows(11)
    folds = [i % 3 for i in range(len(rows))]
    fit = fit_svm(spark, svm_rows(spark, rows, 2, folds), max_iter=15, held_out=[0, 1, 2], num_buckets=40)
    for f in range(3):
        expected, steps = brute_force_svm(rows, 40, 15, exclude=np.array(folds) != f)
        assert np.allclose(fit.weights[f], expected, atol=1e-10)
        assert int(fit.steps[f]) == steps


def test_snapshots_equal_shorter_fits(spark):
    rows = random_rows(3)
    fit = fit_svm(spark, svm_rows(spark, rows), max_iter=12, snapshot_at=[1, 5, 12], num_buckets=40)
    for k in (1, 5, 12):
        expected, _ = brute_force_svm(rows, 40, k)
        assert np.allclose(fit.snapshots[k][0][0], expected, atol=1e-10)


class StopAfter(StoredProgress):
    """Progress that stops the fit once a step is recorded."""

    def __init__(self, spark, folder, stop_at):
        super().__init__(spark, folder, num_buckets=40)
        self.stop_at = stop_at

    def save(self, step, weights, finished):
        super().save(step, weights, finished)
        if step == self.stop_at:
            raise KeyboardInterrupt("stopped for the test")


def test_resumed_fit_equals_uninterrupted(spark):
    rows = random_rows(5)
    folder = tempfile.mkdtemp(prefix="progress-")
    with pytest.raises(KeyboardInterrupt):
        fit_svm(spark, svm_rows(spark, rows), max_iter=25, progress=StopAfter(spark, folder, 9), num_buckets=40)
    assert StoredProgress(spark, folder, 40).latest()[0] == 9
    after = StoredProgress(spark, folder, 40)
    resumed = fit_svm(spark, svm_rows(spark, rows), max_iter=25, progress=after, num_buckets=40)
    assert min(step for step, _, path in after._done_steps() if f"run={after.run}" in path) == 10
    whole = fit_svm(spark, svm_rows(spark, rows), max_iter=25, num_buckets=40)
    assert np.array_equal(resumed.weights, whole.weights)
    assert int(resumed.steps[0]) == int(whole.steps[0])


def nb_rows(spark):
    data = [(0, [1, 2], [2.0, 1.0]), (4, [0, 2], [2.0, 1.0]), (4, [0], [1.0])]
    return spark.createDataFrame(data, "label int, buckets array<int>, tfs array<double>")


def test_naive_bayes_tiny(spark):
    fit = fit_naive_bayes(nb_rows(spark), num_buckets=3)
    assert fit.labels == [0, 4]
    assert np.allclose(fit.log_prior, [-1.06784063, -0.42121347], atol=1e-8)
    theta = {(r["label"], r["bucket"]): math.exp(r["log_theta"]) for r in fit.params.collect()}
    assert np.allclose([theta[(0, j)] for j in range(3)], [0.03030303, 0.63636364, 0.33333333], atol=1e-8)
    assert np.allclose([theta[(4, j)] for j in range(3)], [0.72093023, 0.02325581, 0.25581395], atol=1e-8)
    models = linear_models(fit.labels, fit.log_prior, fit.default_theta, fit.params, 3)
    test = spark.createDataFrame([([0], [1.0]), ([], [])], "buckets array<int>, tfs array<double>")
    got = [r["prediction"] for r in with_prediction(spark, test, fit.labels, models).collect()]
    assert got == [4.0, 4.0]


def test_naive_bayes_implicit_buckets(spark):
    fit = fit_naive_bayes(nb_rows(spark), num_buckets=10)
    models = linear_models(fit.labels, fit.log_prior, fit.default_theta, fit.params, 10)
    dense = models.dense()
    assert np.allclose(dense[:, 7], fit.default_theta)
    assert fit.params.count() == 6


def test_linear_scores_keep_rows(spark):
    df = spark.createDataFrame([(1, [0, 2], [1.0, 2.0]), (2, [], [])], "k int, buckets array<int>, tfs array<double>")
    models = LinearModels.from_dense(np.array([[1.0, 0.0, 0.5], [0.0, 2.0, 0.0]]), bias=np.array([0.0, 1.0]))
    rows = with_linear_scores(spark, df, models, "s").orderBy("k").collect()
    assert rows[0]["s"] == [2.0, 1.0] and rows[1]["s"] == [0.0, 1.0]


def test_persistence_round_trip_and_kind_check(spark):
    folder = tempfile.mkdtemp(prefix="models-")
    weights = np.zeros(16)
    weights[[3, 9]] = [0.5, -1.25]
    persistence.save_svm(spark, folder + "/m", weights, ["a"], steps=3)
    persistence.save_svm(spark, folder + "/m", weights * 2, ["a"], steps=4)
    meta, loaded = persistence.load_svm(spark, folder + "/m")
    assert meta["kind"] == "svm" and meta["steps"] == 4 and meta["stopwords"] == ["a"]
    assert np.array_equal(loaded, weights * 2)
    fit = fit_naive_bayes(nb_rows(spark), num_buckets=3)
    persistence.save_naive_bayes(spark, folder + "/nb", fit, ["a"])
    with pytest.raises(persistence.WrongModelKind):
        persistence.load_svm(spark, folder + "/nb")
    with pytest.raises(persistence.WrongModelKind):
        persistence.load_naive_bayes(spark, folder + "/m")
    meta_nb, _, models = persistence.load_naive_bayes(spark, folder + "/nb")
    assert meta_nb["labels"] == [0, 4] and models.size == 2


def test_training_blocks_are_small(spark):
    rows = [(i % 2, list(range(i % 7, 90, 3)), [1.0 + i % 3] * len(range(i % 7, 90, 3))) for i in range(200)]
    blocks, support = training_blocks(svm_rows(spark, rows, 2))
    tokens = sum(len(buckets) for _, buckets, _ in rows)
    assert sum(part.nbytes for block in blocks.collect() for part in block) < 6 * tokens
    assert support.tolist() == list(range(90))


def test_naive_bayes_cleans_its_texts_once(spark, tmp_path, capsys):
    # Tweets made up for the test.
    rows = [(0, 1, "", "", "", "awful film"), (4, 2, "", "", "", "good good film")]
    spark.createDataFrame(rows, "polarity int, id long, date string, query string, user string, text string").write.parquet(f"{tmp_path}/train_tweets.parquet")
    spark.createDataFrame([("the",)], "word string").write.parquet(f"{tmp_path}/stopwords.parquet")
    fit = fit_nb(Inputs(spark, str(tmp_path)))
    assert fit.n_tokens == [2.0, 3.0] and fit.params.count() == 6
    fit.params.explain()
    assert "regexp" not in capsys.readouterr().out
