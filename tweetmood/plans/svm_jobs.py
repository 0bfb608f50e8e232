"""SVM training, evaluation and explanation jobs.

The model is trained on the binary training rows and evaluated on the
non-neutral test rows.  Evaluation always scores with the model as saved
and reloaded.  Each function takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tweetmood.functions.hashing import bucket_of
from tweetmood.operators import persistence
from tweetmood.operators.labeled import evaluation_text
from tweetmood.operators.linear import LinearModels, with_linear_scores
from tweetmood.operators.svm import fit_svm, prediction_of, training_rows, with_margin
from tweetmood.plans.common import Inputs, percent_2dp
from tweetmood.plans.models import SvmModel, load_snapshots, svm_model, train_svm

SWEEP_ITERATIONS = (1, 5, 20, 50, 100, 200)
CV_FOLDS = 5
TOP_TERMS = 25


def test_predictions(inputs: Inputs, weights: np.ndarray) -> DataFrame:
    """Valid test rows with ``margin`` and 0/1 ``prediction``."""
    feats = inputs.features(inputs.valid_test())
    scored = with_margin(inputs.spark, feats, weights)
    return scored.withColumn("prediction", prediction_of(F.col("margin")))


def evaluation_rows(predictions: DataFrame) -> DataFrame:
    """``(actual, predicted, text)`` for the non-neutral test rows."""
    return predictions.where(F.col("polarity").isin(0, 4)).select(
        F.when(F.col("polarity") == 4, 1.0).otherwise(0.0).alias("actual"),
        F.col("prediction").alias("predicted"),
        evaluation_text().alias("text"),
    )


def accuracy_counts(evaluation: DataFrame) -> DataFrame:
    counts = evaluation.agg(
        F.count_if(F.col("actual") == F.col("predicted")).alias("correct"),
        F.count_if(F.col("actual") != F.col("predicted")).alias("incorrect"),
    )
    return counts.withColumn("_all", F.col("correct") + F.col("incorrect")).select(
        "correct", "incorrect", percent_2dp("correct", "_all").alias("accuracy")
    )


def svm_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nonzero weights of the SVM fitted with at most 200 steps."""
    model = svm_model(Inputs(spark, tables_dir))
    return persistence.load_params(spark, model.path).select("bucket", "weight")


def svm_predict_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    model = svm_model(inputs)
    return test_predictions(inputs, model.weights).select("id", "polarity", "margin", "prediction")


def svm_evaluation_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    return evaluation_rows(test_predictions(inputs, svm_model(inputs).weights))


def svm_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    return accuracy_counts(evaluation_rows(test_predictions(inputs, svm_model(inputs).weights)))


def svm_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    evaluation = evaluation_rows(test_predictions(inputs, svm_model(inputs).weights))
    return evaluation.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n"))


def train_svm_model(spark: SparkSession, tables_dir: str, max_iter: int = 200, model_path: str | None = None) -> DataFrame:
    """Train (or resume training), save, reload and evaluate the SVM; quarantine invalid rows.

    Returns one row: correct, incorrect, accuracy, n_train and steps.
    """
    inputs = Inputs(spark, tables_dir)
    inputs.set_aside_labeled()
    trained: SvmModel = train_svm(inputs, max_iter, model_path)
    meta, weights = persistence.load_svm(spark, trained.path)
    scores = accuracy_counts(evaluation_rows(test_predictions(inputs, weights)))
    return scores.select(
        "correct",
        "incorrect",
        "accuracy",
        F.lit(int(meta["n_train"])).cast("long").alias("n_train"),
        F.lit(int(meta["steps"])).cast("int").alias("steps"),
    )


def svm_iteration_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out accuracy for each iteration limit.

    Uses the weights the stored 200-step fit kept at each limit, so the sweep
    costs one scoring pass; without them it runs one fit with snapshots.
    """
    inputs = Inputs(spark, tables_dir)
    limits = list(SWEEP_ITERATIONS)
    model = svm_model(inputs, max(limits))
    snapshots = load_snapshots(spark, model.path)
    if snapshots is None or any(k not in snapshots for k in limits):
        rows = training_rows(inputs.features(inputs.binary_train()))
        fit = fit_svm(spark, rows, max_iter=max(limits), snapshot_at=limits)
        snapshots = {k: (fit.snapshots[k][0][0], int(fit.snapshots[k][1][0])) for k in limits}
    stacked = np.vstack([snapshots[k][0] for k in limits])
    steps = [snapshots[k][1] for k in limits]
    feats = inputs.features(inputs.valid_test()).where(F.col("polarity").isin(0, 4))
    scored = with_linear_scores(spark, feats, LinearModels.from_dense(stacked), "margins")
    actual = F.when(F.col("polarity") == 4, 1.0).otherwise(0.0)
    aggs = []
    for i, _ in enumerate(limits):
        hit = prediction_of(F.col("margins")[i]) == actual
        aggs += [F.count_if(hit).alias(f"c{i}"), F.count_if(~hit).alias(f"i{i}")]
    counts = scored.agg(*aggs)
    per_limit = F.array(
        *[
            F.struct(
                F.lit(k).alias("max_iter"),
                F.lit(steps[i]).alias("steps"),
                F.col(f"c{i}").alias("correct"),
                F.col(f"i{i}").alias("incorrect"),
            )
            for i, k in enumerate(limits)
        ]
    )
    out = counts.select(F.inline(per_limit)).withColumn("_all", F.col("correct") + F.col("incorrect"))
    return out.select(
        F.col("max_iter").cast("int"),
        F.col("steps").cast("int"),
        "correct",
        "incorrect",
        percent_2dp("correct", "_all").alias("accuracy"),
    )


def svm_cross_validation(spark: SparkSession, tables_dir: str, max_iter: int = 200) -> DataFrame:
    """Five-fold cross-validation; fold = id mod 5, all five models fitted in the same passes."""
    inputs = Inputs(spark, tables_dir)
    feats = inputs.features(inputs.binary_train()).withColumn("fold", F.pmod(F.col("id"), F.lit(CV_FOLDS)).cast("int"))
    rows = training_rows(feats, fold=F.col("fold"))
    folds = list(range(CV_FOLDS))
    fit = fit_svm(spark, rows, max_iter=max_iter, held_out=folds)
    scored = with_linear_scores(spark, feats, LinearModels.from_dense(fit.weights), "margins")
    own = F.element_at(F.col("margins"), F.col("fold") + 1)
    per_fold = scored.groupBy("fold").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(prediction_of(own) == F.col("label").cast("double")).alias("correct"),
    )
    all_folds = spark.createDataFrame(
        [(f, int(fit.n_rows[f])) for f in folds], "fold int, train_rows bigint"
    )
    joined = all_folds.join(per_fold, "fold", "left").select(
        "fold",
        "train_rows",
        F.coalesce("test_rows", F.lit(0)).cast("long").alias("test_rows"),
        F.coalesce("correct", F.lit(0)).cast("long").alias("correct"),
    )
    return joined.withColumn("accuracy", percent_2dp("correct", "test_rows"))


def svm_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 training terms of largest and of smallest weight."""
    inputs = Inputs(spark, tables_dir)
    model = svm_model(inputs)
    vocab = (
        inputs.tokens(inputs.binary_train())
        .select(F.explode_outer("tokens").alias("term"))
        .where(F.col("term").isNotNull())
        .distinct()
        .withColumn("bucket", bucket_of(F.col("term")))
    )
    weights = F.broadcast(persistence.load_params(spark, model.path).select("bucket", "weight"))
    termed = vocab.join(weights, "bucket", "left").withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    pos = termed.orderBy(F.desc("weight"), F.asc("term")).limit(TOP_TERMS).withColumn("side", F.lit("pos"))
    neg = termed.orderBy(F.asc("weight"), F.asc("term")).limit(TOP_TERMS).withColumn("side", F.lit("neg"))
    ranked = pos.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("weight"), F.asc("term")))
    ).unionByName(neg.withColumn("rank", F.row_number().over(Window.orderBy(F.asc("weight"), F.asc("term")))))
    return ranked.select("side", F.col("rank").cast("int"), "term", "bucket", "weight")
