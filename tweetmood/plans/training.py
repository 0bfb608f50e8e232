"""Training both classifiers from one set of labeled tweets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetmood.operators import persistence
from tweetmood.operators.labeled import rejected_rows
from tweetmood.plans.common import Inputs, percent_2dp
from tweetmood.plans.models import NbModel, train_nb, train_svm
from tweetmood.plans.nb_jobs import nb_accuracy_counts, nb_test_predictions
from tweetmood.plans.svm_jobs import accuracy_counts, evaluation_rows, test_predictions


def train_models(spark: SparkSession, folder: str, model_dir: str | None = None, max_iter: int = 200) -> DataFrame:
    """Train, save, reload and evaluate the SVM and Naive Bayes.

    ``folder`` holds ``train_tweets.csv`` and ``test_tweets.csv`` (headerless, six
    columns) and ``stopwords.txt``, or the same as Parquet tables.  Models go to
    ``svm`` and ``nb`` in ``model_dir``, in the place of models saved there before.
    Invalid rows go to quarantine with their reasons.

    Returns a row for each ``kind``: rows trained on, training rows ``rejected``, and
    how many of the test rows the reloaded model got right.
    """
    inputs = Inputs(spark, folder)
    inputs.set_aside_labeled()
    rejected = rejected_rows(inputs.tables.train_tweets()).count()
    paths = [f"{model_dir.rstrip('/')}/{kind}" if model_dir else None for kind in ("svm", "nb")]

    _, weights = persistence.load_svm(spark, (svm := train_svm(inputs, max_iter, paths[0])).path)
    svm_scores = accuracy_counts(evaluation_rows(test_predictions(inputs, weights)))
    saved = train_nb(inputs, paths[1]).path
    nb = NbModel(saved, *persistence.load_naive_bayes(spark, saved))
    nb_scores = nb_accuracy_counts(nb_test_predictions(inputs, nb))

    def row(kind: str, n_train: int, scores: DataFrame) -> DataFrame:
        figures = {"n_train": n_train, "rejected": rejected}
        return scores.select(F.lit(kind).alias("kind"), *(F.lit(n).cast("long").alias(name) for name, n in figures.items()), "correct", "total", percent_2dp("correct", "total").alias("accuracy"))

    in_all = svm_scores.withColumn("total", F.col("correct") + F.col("incorrect"))
    return row("svm", int(svm.metadata["n_train"]), in_all).unionByName(row("nb", int(sum(nb.metadata["n_rows"])), nb_scores))
