"""Linear SVM trained by full-batch gradient descent on the hinge loss.

The objective and schedule are fixed: hinge loss, L2 penalty 0.01, no
intercept, step size 1/sqrt(t), all rows in every step.  With ``y = 2*label - 1``
and ``n`` training rows (token-less rows included)::

    g_t = (1/n) * sum(y * x over rows with y * (w_{t-1} . x) < 1)
    w_t = (1 - 0.01/sqrt(t)) * w_{t-1} + g_t/sqrt(t)

stopping after ``max_iter`` steps or at the first ``t >= 2`` where
``|w_t - w_{t-1}| < 0.001 * max(|w_t|, 1)``.

Each step is one distributed pass over the persisted training rows
(:func:`tweetmood.operators.linear.hinge_gradient_sums`); only the weight
vector, bounded by the hash space, lives on the driver.  Several models can
be trained in the same passes, one per held-out fold, which is how
cross-validation trains its five models at the cost of one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetmood import HASH_BUCKETS
from tweetmood.operators.linear import LinearModels, hinge_gradient_sums, training_blocks, with_linear_scores

REG_PARAM = 0.01
STEP_SIZE = 1.0
CONVERGENCE_TOL = 0.001


@dataclass
class SvmFit:
    """Weights (one row per model), steps run and training rows of each model."""

    weights: np.ndarray
    steps: np.ndarray
    n_rows: np.ndarray
    snapshots: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def models(self) -> LinearModels:
        return LinearModels.from_dense(self.weights)


class Progress:
    """Where an interrupted single-model fit records its completed steps."""

    def latest(self) -> tuple[int, np.ndarray, bool] | None:
        """The last recorded step, its weights and whether the fit had stopped."""
        raise NotImplementedError

    def save(self, step: int, weights: np.ndarray, finished: bool) -> None:
        raise NotImplementedError


def training_rows(features: DataFrame, label: str = "label", fold: F.Column | None = None) -> DataFrame:
    """``(y, fold, buckets, tfs)`` from rows with a 0/1 label and features."""
    return features.select(
        (F.col(label).cast("double") * 2.0 - 1.0).alias("y"),
        (fold if fold is not None else F.lit(0)).cast("int").alias("fold"),
        "buckets",
        "tfs",
    )


def fit_svm(
    spark: SparkSession,
    rows: DataFrame,
    max_iter: int = 200,
    held_out: list[int] | None = None,
    snapshot_at: Iterable[int] = (),
    progress: Progress | None = None,
    checkpoint_every: int = 1,
    num_buckets: int = HASH_BUCKETS,
) -> SvmFit:
    """Fit one SVM per entry of ``held_out`` (-1 trains on every row).

    ``snapshot_at`` lists step counts whose weights are also returned, which
    equal what a fit with that ``max_iter`` would give.  With ``progress``
    (single model only), completed steps are recorded every
    ``checkpoint_every`` steps and a rerun continues from the last one.
    """
    held = list(held_out) if held_out is not None else [-1]
    m_count = len(held)
    snapshot_at = sorted(set(int(k) for k in snapshot_at))
    data = rows.select("y", "fold", "buckets", "tfs")
    blocks, support = training_blocks(data)
    size = int(support.size)

    def widen(compact: np.ndarray) -> np.ndarray:
        full = np.zeros((compact.shape[0], num_buckets), dtype=np.float64)
        full[:, support] = compact
        return full

    try:
        by_fold = {r["fold"]: r["count"] for r in data.groupBy("fold").count().collect()}
        total = sum(by_fold.values())
        n_rows = np.array([total - by_fold.get(h, 0) for h in held], dtype=np.int64)

        weights = np.zeros((m_count, size), dtype=np.float64)
        steps = np.zeros(m_count, dtype=np.int64)
        active = n_rows > 0
        start = 1
        if progress is not None and m_count == 1:
            resumed = progress.latest()
            if resumed is not None:
                done, saved, finished = resumed
                weights[0] = saved[support]
                steps[0] = done
                start = done + 1
                active[0] = active[0] and not finished
        snapshots: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for t in range(start, max_iter + 1):
            live = np.flatnonzero(active)
            if live.size == 0:
                break
            sums = hinge_gradient_sums(spark, blocks, weights[live], [held[i] for i in live]) if size else np.zeros((live.size, 0), dtype=np.int64)
            shrink = 1.0 - REG_PARAM * STEP_SIZE / math.sqrt(t)
            rate = STEP_SIZE / math.sqrt(t)
            for j, m in enumerate(live):
                updated = shrink * weights[m] + rate * (sums[j] / float(n_rows[m]))
                moved = float(np.linalg.norm(updated - weights[m]))
                weights[m] = updated
                steps[m] = t
                if t >= 2 and moved < CONVERGENCE_TOL * max(float(np.linalg.norm(updated)), 1.0):
                    active[m] = False
            if t in snapshot_at:
                snapshots[t] = (widen(weights), steps.copy())
            if progress is not None and m_count == 1 and (t % checkpoint_every == 0 or not active[0]):
                progress.save(t, widen(weights)[0], finished=not active[0] or t == max_iter)
        for k in snapshot_at:
            if k not in snapshots and start <= k <= max_iter:
                snapshots[k] = (widen(weights), steps.copy())
        return SvmFit(weights=widen(weights), steps=steps, n_rows=n_rows, snapshots=snapshots)
    finally:
        blocks.unpersist()


def with_margin(spark: SparkSession, features: DataFrame, weights: np.ndarray, out: str = "margin") -> DataFrame:
    """Add the SVM margin ``w . x`` of each row (0 for rows without tokens)."""
    return with_linear_scores(spark, features, LinearModels.from_dense(weights), out)


def prediction_of(margin: F.Column) -> F.Column:
    """1.0 when the margin is positive, else 0.0."""
    return F.when(margin > 0, F.lit(1.0)).otherwise(F.lit(0.0))


def sentiment_of(margin: F.Column) -> F.Column:
    return F.when(margin > 0, F.lit("pos")).otherwise(F.lit("neg"))
