"""Multinomial Naive Bayes over hashed term counts, fitted relationally.

With smoothing ``lambda = 0.1``, ``K`` labels, ``n`` rows, ``n_c`` rows of
label ``c``, ``N_cj`` the summed counts of bucket ``j`` in label ``c`` and
``N_c`` their total over all ``D = 2^20`` buckets::

    log_prior(c)    = ln((n_c + lambda) / (n + K * lambda))
    log_theta(c, j) = ln((N_cj + lambda) / (N_c + D * lambda))

The fit is two aggregations: per-label row and token totals (``K`` rows) and
per-bucket sums pivoted over the labels (one shuffle keyed by bucket, with
map-side partial sums).  The parameter table keeps one row per label for
every bucket seen in training; all other buckets take the label's implicit
``ln(lambda / (N_c + D * lambda))``.  Prediction is the label maximising
``log_prior + sum(tf * log_theta)``, returned as the original label code.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetmood import HASH_BUCKETS
from tweetmood.operators.features import explode_features
from tweetmood.operators.linear import LinearModels, with_linear_scores

SMOOTHING = 0.1

# The labels are validated polarity codes, so a model never has more than
# this many; the per-label parameters are collected only below this bound.
MAX_LABELS = 64


@dataclass
class NaiveBayesFit:
    labels: list[int]
    n_rows: list[int]
    n_tokens: list[float]
    log_prior: list[float]
    default_theta: list[float]
    params: DataFrame  # label INT, bucket INT, log_prior DOUBLE, log_theta DOUBLE
    num_buckets: int = HASH_BUCKETS


def fit_naive_bayes(
    features: DataFrame,
    label: str = "label",
    smoothing: float = SMOOTHING,
    num_buckets: int = HASH_BUCKETS,
) -> NaiveBayesFit:
    """Fit on rows with an integer ``label`` and ``buckets``/``tfs`` features."""
    totals = (
        features.groupBy(F.col(label).cast("int").alias("label"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.aggregate("tfs", F.lit(0.0), lambda acc, x: acc + x)).alias("tokens"),
        )
        .orderBy("label")
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(totals) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} distinct labels")
    labels = [int(r["label"]) for r in totals]
    n_rows = [int(r["rows"]) for r in totals]
    n_tokens = [float(r["tokens"] or 0.0) for r in totals]
    n = sum(n_rows)
    k = len(labels)
    log_prior = [math.log((nc + smoothing) / (n + k * smoothing)) for nc in n_rows]
    denominators = [nt + num_buckets * smoothing for nt in n_tokens]
    default_theta = [math.log(smoothing / d) for d in denominators]

    per_bucket = explode_features(features.select(F.col(label).cast("int").alias("label"), "buckets", "tfs"), "label")
    sums = per_bucket.groupBy("bucket").agg(
        *[F.sum(F.when(F.col("label") == c, F.col("tf"))).alias(f"s{i}") for i, c in enumerate(labels)]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("label"),
                F.lit(log_prior[i]).alias("log_prior"),
                F.log(
                    (F.coalesce(F.col(f"s{i}"), F.lit(0.0)) + F.lit(smoothing)) / F.lit(denominators[i])
                ).alias("log_theta"),
            )
            for i, c in enumerate(labels)
        ]
    )
    params = sums.select("bucket", F.inline(rows)).select("label", "bucket", "log_prior", "log_theta")
    return NaiveBayesFit(labels, n_rows, n_tokens, log_prior, default_theta, params, num_buckets)


def linear_models(
    labels: list[int],
    log_prior: list[float],
    default_theta: list[float],
    params: DataFrame,
    num_buckets: int = HASH_BUCKETS,
) -> LinearModels:
    """The model as ``K`` linear scorers (bias = log prior), for broadcast scoring.

    The parameter table has at most ``K x num_buckets`` rows, a bound fixed
    by the hash space, so it is safe to bring to the driver.
    """
    table = params.select("label", "bucket", "log_theta").toArrow()
    label_col = table.column("label").to_numpy()
    bucket_col = table.column("bucket").to_numpy().astype(np.int64)
    theta = table.column("log_theta").to_numpy()
    index = np.unique(bucket_col)
    values = np.empty((len(labels), index.size), dtype=np.float64)
    values[:] = np.asarray(default_theta)[:, None]
    pos = np.searchsorted(index, bucket_col)
    rows = np.searchsorted(np.asarray(labels, dtype=np.int64), label_col.astype(np.int64))
    values[rows, pos] = theta
    return LinearModels(
        num_buckets=num_buckets,
        index=index,
        values=values,
        default=np.asarray(default_theta, dtype=np.float64),
        bias=np.asarray(log_prior, dtype=np.float64),
    )


def with_prediction(
    spark: SparkSession, features: DataFrame, labels: list[int], models: LinearModels, out: str = "prediction"
) -> DataFrame:
    """Add the predicted label code as a DOUBLE; ties go to the smallest label."""
    scored = with_linear_scores(spark, features, models, "_nb_scores") if models.size > 1 else None
    if scored is None:
        return features.withColumn(out, F.lit(float(labels[0])))
    return scored.withColumn(out, predicted_label("_nb_scores", labels)).drop("_nb_scores")


def predicted_label(scores: str, labels: list[int]) -> Column:
    best = F.array_position(F.col(scores), F.array_max(F.col(scores)))
    return F.element_at(F.array(*[F.lit(float(c)) for c in labels]), best.cast("int"))


def sentiment_of(prediction: Column) -> Column:
    """'neg', 'neutral' or 'pos' for label codes 0, 2 and 4."""
    return (
        F.when(prediction == 0.0, F.lit("neg"))
        .when(prediction == 2.0, F.lit("neutral"))
        .when(prediction == 4.0, F.lit("pos"))
    )
