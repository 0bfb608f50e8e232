"""Naive Bayes training and evaluation jobs, and comparisons with the SVM.

Naive Bayes trains on all valid training rows with their raw polarity codes
(neutral included) and predicts those codes, never class indexes.  Each
function takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tweetmood.functions.hashing import bucket_of
from tweetmood.operators import persistence
from tweetmood.operators.linear import LinearModels, with_linear_scores
from tweetmood.operators.naive_bayes import linear_models, predicted_label, sentiment_of, with_prediction
from tweetmood.operators.svm import prediction_of, sentiment_of as svm_sentiment, with_margin
from tweetmood.plans.common import Inputs, percent_2dp
from tweetmood.plans.models import NbModel, fit_nb, nb_model, svm_model, train_nb
from tweetmood.store import run_id, work_dir

TOP_TERMS = 25


def nb_test_predictions(inputs: Inputs, model: NbModel) -> DataFrame:
    feats = inputs.features(inputs.valid_test())
    return with_prediction(inputs.spark, feats, model.labels, model.models)


def nb_accuracy_counts(predictions: DataFrame) -> DataFrame:
    counts = predictions.agg(
        F.count_if(F.col("prediction") == F.col("polarity").cast("double")).alias("correct"),
        F.count(F.lit(1)).alias("total"),
    )
    return counts.select("correct", "total", percent_2dp("correct", "total").alias("accuracy"))


def nb_model_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label and seen bucket: log prior and log likelihood."""
    model = nb_model(Inputs(spark, tables_dir))
    return model.params.select("label", "bucket", "log_prior", "log_theta")


def nb_predict_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    return nb_test_predictions(inputs, nb_model(inputs)).select("id", "polarity", "prediction")


def nb_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    return nb_accuracy_counts(nb_test_predictions(inputs, nb_model(inputs)))


def nb_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    predictions = nb_test_predictions(inputs, nb_model(inputs))
    return predictions.groupBy(F.col("polarity").cast("double").alias("actual"), F.col("prediction").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )


def train_nb_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train, save, reload and evaluate Naive Bayes; quarantine invalid rows.

    Returns one row: correct, total, accuracy, n_train and the sorted labels.
    """
    inputs = Inputs(spark, tables_dir)
    inputs.set_aside_labeled()
    trained = train_nb(inputs, model_path)
    meta, params, models = persistence.load_naive_bayes(spark, trained.path)
    reloaded = NbModel(trained.path, meta, params, models)
    scores = nb_accuracy_counts(nb_test_predictions(inputs, reloaded))
    labels = F.array(*[F.lit(int(c)) for c in reloaded.labels]).cast("array<int>")
    return scores.select(
        "correct",
        "total",
        "accuracy",
        F.lit(int(sum(meta["n_rows"]))).cast("long").alias("n_train"),
        labels.alias("labels"),
    )


def svm_nb_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of test rows by polarity, SVM sentiment and Naive Bayes sentiment."""
    inputs = Inputs(spark, tables_dir)
    svm, nb = svm_model(inputs), nb_model(inputs)
    feats = inputs.features(inputs.valid_test())
    both = with_prediction(spark, with_margin(spark, feats, svm.weights), nb.labels, nb.models)
    return both.groupBy(
        "polarity",
        svm_sentiment(F.col("margin")).alias("svm_label"),
        sentiment_of(F.col("prediction")).alias("nb_label"),
    ).agg(F.count(F.lit(1)).alias("n"))


def nb_top_terms_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each label, the 25 training terms whose likelihood most exceeds the labels' mean."""
    inputs = Inputs(spark, tables_dir)
    model = nb_model(inputs)
    labels = model.labels
    defaults = model.metadata["default_theta"]
    vocab = (
        inputs.tokens(inputs.valid_train())
        .select(F.explode_outer("tokens").alias("term"))
        .where(F.col("term").isNotNull())
        .distinct()
        .withColumn("bucket", bucket_of(F.col("term")))
    )
    per_bucket = model.params.groupBy("bucket").agg(
        *[F.first(F.when(F.col("label") == c, F.col("log_theta")), ignorenulls=True).alias(f"t{i}") for i, c in enumerate(labels)]
    )
    termed = vocab.join(per_bucket, "bucket", "left")
    thetas = [F.coalesce(F.col(f"t{i}"), F.lit(defaults[i])) for i in range(len(labels))]
    mean = sum(thetas[1:], thetas[0]) / F.lit(float(len(labels)))
    parts = []
    for i, c in enumerate(labels):
        scored = termed.select("term", "bucket", (thetas[i] - mean).alias("score"))
        top = scored.orderBy(F.desc("score"), F.asc("term")).limit(TOP_TERMS)
        parts.append(
            top.select(
                F.lit(c).cast("int").alias("label"),
                F.row_number().over(Window.orderBy(F.desc("score"), F.asc("term"))).cast("int").alias("rank"),
                "term",
                "bucket",
                "score",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def model_save_reload(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Save both models (overwriting), reload them and compare their test predictions."""
    inputs = Inputs(spark, tables_dir)
    target = (target or f"{work_dir(spark)}/saved/{run_id()}").rstrip("/")
    svm = svm_model(inputs)
    svm_path, nb_path = target + "/svm", target + "/nb"
    figures = {k: svm.metadata[k] for k in ("steps", "max_iter", "n_train")}
    persistence.save_svm(spark, svm_path, svm.weights, inputs.stopwords, **figures)
    persistence.save_svm(spark, svm_path, svm.weights, inputs.stopwords, **figures)
    fit = fit_nb(inputs)
    persistence.save_naive_bayes(spark, nb_path, fit, inputs.stopwords)
    for path, wrong in ((svm_path, "nb"), (nb_path, "svm")):
        try:
            persistence.load_metadata(spark, path, wrong)
        except persistence.WrongModelKind:
            pass
        else:
            raise AssertionError(f"a {wrong} load accepted the model at {path}")

    svm_meta, svm_loaded = persistence.load_svm(spark, svm_path)
    nb_meta, nb_params, nb_loaded = persistence.load_naive_bayes(spark, nb_path)
    nb_before = linear_models(fit.labels, fit.log_prior, fit.default_theta, fit.params)

    feats = inputs.features(inputs.valid_test())
    svm_pair = LinearModels.from_dense(np.vstack([svm.weights, svm_loaded]))
    scored = with_linear_scores(spark, feats, svm_pair, "svm_m")
    scored = with_linear_scores(spark, scored, nb_before, "nb_before")
    scored = with_linear_scores(spark, scored, nb_loaded, "nb_after")
    same = scored.agg(
        F.count_if(prediction_of(F.col("svm_m")[0]) != prediction_of(F.col("svm_m")[1])).alias("svm_diff"),
        F.count_if(
            predicted_label("nb_before", fit.labels) != predicted_label("nb_after", [int(c) for c in nb_meta["labels"]])
        ).alias("nb_diff"),
    ).first()
    svm_params = persistence.params_count(spark, svm_path)
    nb_params_n = persistence.params_count(spark, nb_path)
    rows = [
        ("svm", int(svm_meta["hash_size"]), [int(c) for c in svm_meta["labels"]], svm_params, same["svm_diff"] == 0),
        ("nb", int(nb_meta["hash_size"]), [int(c) for c in nb_meta["labels"]], nb_params_n, same["nb_diff"] == 0),
    ]
    return spark.createDataFrame(
        rows, "kind string, hash_size int, labels array<int>, n_params bigint, same_predictions boolean"
    )
