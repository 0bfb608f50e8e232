"""Saving and loading trained models.

A model folder holds ``metadata`` (one JSON line: kind, hash size, labels,
stop words and the fit's figures) and ``params`` (a Parquet table).  Saving
overwrites whatever model was at the path; loading checks the kind, so a
Naive Bayes model is never scored as an SVM or the other way round.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetmood.operators.linear import LinearModels
from tweetmood.operators.naive_bayes import linear_models


class WrongModelKind(ValueError):
    pass


def save_model(spark: SparkSession, path: str, metadata: dict, params: DataFrame) -> None:
    path = path.rstrip("/")
    params.write.mode("overwrite").parquet(path + "/params")
    meta = spark.createDataFrame([(json.dumps(metadata, sort_keys=True),)], "json string")
    meta.coalesce(1).write.mode("overwrite").text(path + "/metadata")


def load_metadata(spark: SparkSession, path: str, kind: str | None = None) -> dict:
    row = spark.read.text(path.rstrip("/") + "/metadata").first()
    if row is None:
        raise FileNotFoundError(f"no model metadata under {path}")
    meta = json.loads(row[0])
    if kind is not None and meta.get("kind") != kind:
        raise WrongModelKind(f"model at {path} is {meta.get('kind')!r}, not {kind!r}")
    return meta


def load_params(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path.rstrip("/") + "/params")


def svm_params(spark: SparkSession, weights: np.ndarray) -> DataFrame:
    """Nonzero weights as ``(bucket INT, weight DOUBLE)`` rows."""
    nz = np.flatnonzero(weights)
    frame = pd.DataFrame({"bucket": nz.astype(np.int32), "weight": weights[nz].astype(np.float64)})
    return spark.createDataFrame(frame, "bucket int, weight double")


def save_svm(spark: SparkSession, path: str, weights: np.ndarray, stopwords: list[str], **figures) -> None:
    meta = {"kind": "svm", "hash_size": int(weights.size), "labels": [0, 1], "stopwords": stopwords, **figures}
    save_model(spark, path, meta, svm_params(spark, weights))


def load_svm(spark: SparkSession, path: str) -> tuple[dict, np.ndarray]:
    """Metadata and the dense weight vector (bounded by the hash size)."""
    meta = load_metadata(spark, path, "svm")
    table = load_params(spark, path).select("bucket", "weight").toArrow()
    weights = np.zeros(int(meta["hash_size"]), dtype=np.float64)
    if table.num_rows:
        weights[table.column("bucket").to_numpy().astype(np.int64)] = table.column("weight").to_numpy()
    return meta, weights


def save_naive_bayes(spark: SparkSession, path: str, fit, stopwords: list[str]) -> None:
    meta = {
        "kind": "nb",
        "hash_size": int(fit.num_buckets),
        "labels": fit.labels,
        "stopwords": stopwords,
        "log_prior": fit.log_prior,
        "default_theta": fit.default_theta,
        "n_rows": fit.n_rows,
        "n_tokens": fit.n_tokens,
    }
    save_model(spark, path, meta, fit.params)


def load_naive_bayes(spark: SparkSession, path: str) -> tuple[dict, DataFrame, LinearModels]:
    meta = load_metadata(spark, path, "nb")
    params = load_params(spark, path)
    models = linear_models(meta["labels"], meta["log_prior"], meta["default_theta"], params, int(meta["hash_size"]))
    return meta, params, models


def params_count(spark: SparkSession, path: str) -> int:
    return load_params(spark, path).select(F.count(F.lit(1))).first()[0]
