"""Trained models, kept in the work folder and keyed by what they were trained on.

Training the SVM takes up to 200 passes over the training rows, and most
reports need the same model, so a fitted model is saved under a key derived
from the training table's content, the stop words and the settings.  A
later job with the same inputs loads it instead of training again; a job
whose inputs changed gets a new key and trains.  While training, each
completed step is recorded so that a stopped run resumes where it stopped
and ends with exactly the weights of an uninterrupted run.
"""

from __future__ import annotations

import io
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetmood import HASH_BUCKETS
from tweetmood.operators import persistence
from tweetmood.operators.naive_bayes import NaiveBayesFit, fit_naive_bayes
from tweetmood.operators.svm import Progress, fit_svm, training_rows
from tweetmood.plans.common import Inputs
from tweetmood.store import fingerprint, hadoop_path_exists, run_id, work_dir, write_file, written

SVM_SOLVER = "full-batch-gd-v1"
NB_SOLVER = "multinomial-v1"


def content_digest(df: DataFrame) -> list:
    """Row count and order-independent sum of row hashes, worked out in one pass over ``df``.

    The rows themselves are the key, so replaced files of the same name, size
    and time never bring back an old model, and copies of a table share one.
    """
    row = df.select(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).cast("string").alias("h"),
    ).first()
    return [row["n"], row["h"]]


def model_root(spark: SparkSession) -> str:
    return work_dir(spark) + "/models"


class StoredProgress(Progress):
    """Completed SVM steps, one small file of nonzero weights each, under one folder per fit.

    A step is recorded before the next one begins, without a Spark job, and
    its file appears under its final name only when it is complete.  A resumed
    fit therefore goes on right after the last completed step, and ends with
    the weights of an uninterrupted fit because every step is deterministic.
    """

    _STEP = re.compile(r"/step-(\d+)(-final)?\.npz$")

    def __init__(self, spark: SparkSession, folder: str, num_buckets: int = HASH_BUCKETS):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.run = run_id()
        self.num_buckets = num_buckets

    def _done_steps(self) -> list[tuple[int, bool, str]]:
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(self.folder + "/run=*/step-*.npz")
        fs = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        paths = [status.getPath().toString() for status in fs.globStatus(pattern) or []]
        return [(int(m[1]), m[2] is not None, path) for path in paths if (m := self._STEP.search(path))]

    def latest(self):
        done = self._done_steps()
        if not done:
            return None
        step, finished, path = max(done)
        stored = np.load(io.BytesIO(self.spark.read.format("binaryFile").load(path).first()["content"]))
        weights = np.zeros(self.num_buckets, dtype=np.float64)
        weights[stored["bucket"]] = stored["weight"]
        return step, weights, finished

    def save(self, step: int, weights: np.ndarray, finished: bool) -> None:
        used = np.flatnonzero(weights)
        content = io.BytesIO()
        np.savez(content, bucket=used.astype(np.int32), weight=weights[used])
        write_file(self.spark, f"{self.folder}/run={self.run}/step-{step:06d}{'-final' if finished else ''}.npz", content.getvalue())


# Iteration limits whose weights a training run also keeps, so that the
# accuracy-versus-iterations report needs no second fit.
SNAPSHOT_STEPS = (1, 5, 20, 50, 100, 200)


def save_snapshots(spark: SparkSession, path: str, snapshots: dict[int, tuple[np.ndarray, int]]) -> None:
    """Weights a fit had after each snapshot limit, as ``(max_iter, steps, bucket, weight)``."""
    frames = []
    for k, (weights, steps) in sorted(snapshots.items()):
        frames.append(
            persistence.svm_params(spark, weights)
            .withColumn("max_iter", F.lit(k))
            .withColumn("steps", F.lit(steps))
        )
    table = frames[0]
    for f in frames[1:]:
        table = table.unionByName(f)
    table.select("max_iter", "steps", "bucket", "weight").write.mode("overwrite").parquet(path + "/snapshots")


def load_snapshots(spark: SparkSession, path: str, num_buckets: int = HASH_BUCKETS) -> dict[int, tuple[np.ndarray, int]] | None:
    if not hadoop_path_exists(spark, path + "/snapshots/_SUCCESS"):
        return None
    table = spark.read.parquet(path + "/snapshots").toArrow()
    limits = table.column("max_iter").to_numpy()
    steps = table.column("steps").to_numpy()
    buckets = table.column("bucket").to_numpy().astype(np.int64)
    weights = table.column("weight").to_numpy()
    out = {}
    for k in np.unique(limits):
        sel = limits == k
        w = np.zeros(num_buckets, dtype=np.float64)
        w[buckets[sel]] = weights[sel]
        out[int(k)] = (w, int(steps[sel][0]))
    return out


@dataclass
class SvmModel:
    path: str
    metadata: dict
    weights: np.ndarray

    @property
    def steps(self) -> int:
        return int(self.metadata["steps"])


def svm_key(inputs: Inputs, max_iter: int) -> str:
    train = inputs.tables.train_tweets().select("polarity", "id", "text")
    return fingerprint(SVM_SOLVER, content_digest(train), inputs.stopwords, max_iter, HASH_BUCKETS)


def train_svm(inputs: Inputs, max_iter: int = 200, path: str | None = None, checkpoint_every: int = 1) -> SvmModel:
    """Fit the SVM on the binary training rows and save it (overwriting ``path``)."""
    spark = inputs.spark
    key = svm_key(inputs, max_iter)
    path = path or f"{model_root(spark)}/svm-{key}"
    progress = StoredProgress(spark, f"{work_dir(spark)}/progress/svm-{key}")
    rows = training_rows(inputs.features(inputs.binary_train()))
    limits = [k for k in SNAPSHOT_STEPS if k <= max_iter]
    fit = fit_svm(
        spark, rows, max_iter=max_iter, snapshot_at=limits, progress=progress, checkpoint_every=checkpoint_every
    )
    figures = {"steps": int(fit.steps[0]), "max_iter": max_iter, "n_train": int(fit.n_rows[0]), "key": key}
    persistence.save_svm(spark, path, fit.weights[0], inputs.stopwords, **figures)
    if all(k in fit.snapshots for k in limits):
        save_snapshots(spark, path, {k: (fit.snapshots[k][0][0], int(fit.snapshots[k][1][0])) for k in limits})
    meta = persistence.load_metadata(spark, path, "svm")
    return SvmModel(path, meta, fit.weights[0])


# Models loaded in this process, by session and saved path.  A path is keyed
# by the model's inputs, so what is stored there never changes meaning.
_LOADED: dict[tuple[str, str], SvmModel] = {}


def svm_model(inputs: Inputs, max_iter: int = 200) -> SvmModel:
    """The SVM for these inputs: loaded when already saved, else trained and saved."""
    spark = inputs.spark
    key = svm_key(inputs, max_iter)
    path = f"{model_root(spark)}/svm-{key}"
    cache_key = (spark.sparkContext.applicationId, path)
    if cache_key in _LOADED:
        return _LOADED[cache_key]
    model = None
    if hadoop_path_exists(spark, path + "/metadata/_SUCCESS") and hadoop_path_exists(spark, path + "/params/_SUCCESS"):
        meta, weights = persistence.load_svm(spark, path)
        if meta.get("key") == key:
            model = SvmModel(path, meta, weights)
    if model is None:
        model = train_svm(inputs, max_iter, path)
    if len(_LOADED) >= 4:
        _LOADED.pop(next(iter(_LOADED)))
    _LOADED[cache_key] = model
    return model


@dataclass
class NbModel:
    path: str
    metadata: dict
    params: DataFrame
    models: object

    @property
    def labels(self) -> list[int]:
        return [int(c) for c in self.metadata["labels"]]


def nb_key(inputs: Inputs) -> str:
    train = inputs.tables.train_tweets().select("polarity", "id", "text")
    return fingerprint(NB_SOLVER, content_digest(train), inputs.stopwords, HASH_BUCKETS)


def fit_nb(inputs: Inputs) -> NaiveBayesFit:
    """The fit, whose parameters are worked out anew on each use, from features that are written once."""
    rows = inputs.features(inputs.valid_train()).select(F.col("polarity").alias("label"), "buckets", "tfs")
    return fit_naive_bayes(written(rows, "nb_features"))


def train_nb(inputs: Inputs, path: str | None = None) -> NbModel:
    """Fit Naive Bayes on all valid training rows and save it (overwriting ``path``)."""
    spark = inputs.spark
    key = nb_key(inputs)
    path = path or f"{model_root(spark)}/nb-{key}"
    fit = fit_nb(inputs)
    persistence.save_naive_bayes(spark, path, fit, inputs.stopwords)
    meta, params, models = persistence.load_naive_bayes(spark, path)
    return NbModel(path, meta, params, models)


def nb_model(inputs: Inputs) -> NbModel:
    """The Naive Bayes model for these inputs: loaded when saved, else trained."""
    spark = inputs.spark
    path = f"{model_root(spark)}/nb-{nb_key(inputs)}"
    if hadoop_path_exists(spark, path + "/metadata/_SUCCESS") and hadoop_path_exists(spark, path + "/params/_SUCCESS"):
        meta, params, models = persistence.load_naive_bayes(spark, path)
        return NbModel(path, meta, params, models)
    return train_nb(inputs, path)
