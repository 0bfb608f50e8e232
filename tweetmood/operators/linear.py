"""Linear scores and hinge-loss gradients over sparse hashed features.

Both models are linear in the term counts: a row's score under a weight
vector ``w`` is ``bias + sum(tf * w[bucket])``.  Expressing that lookup in
SQL needs an explode, a join to the weights and a re-aggregation per row,
which shuffles every token of the data set.  Instead the weights, whose size
is bounded by the hash space (at most ``models x 2^20`` doubles), travel as a
broadcast variable and each partition computes its rows' scores with
vectorised NumPy over Arrow batches (``mapInArrow``).  The result is a
narrow, shuffle-free stage.

The gradient step of SVM training is the same computation repeated up to
200 times, so its rows are converted once into cached NumPy blocks and each
step is one pass over them: every partition sums ``y * x`` over its
margin-violating rows, and the partial sums are added up.  Because term
counts and labels are integers, these sums are exact, so the trained weights
do not depend on partitioning or on the order in which partial sums arrive.
"""

from __future__ import annotations

import sys
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StructField, StructType

# The per-partition functions below run in Python workers.  Pickling this
# module's code by value lets them run on executors where the package is
# not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class LinearModels:
    """``M`` linear models over ``num_buckets`` features, stored sparsely.

    Bucket ``j`` of model ``m`` has weight ``values[m, k]`` when
    ``index[k] == j`` and ``default[m]`` otherwise; ``bias[m]`` is added to
    every score.
    """

    num_buckets: int
    index: np.ndarray  # (nnz,) int64, ascending
    values: np.ndarray  # (M, nnz) float64
    default: np.ndarray  # (M,) float64
    bias: np.ndarray  # (M,) float64

    @property
    def size(self) -> int:
        return int(self.values.shape[0])

    @classmethod
    def from_dense(cls, weights: np.ndarray, bias: np.ndarray | None = None) -> "LinearModels":
        weights = np.atleast_2d(np.asarray(weights, dtype=np.float64))
        index = np.flatnonzero(np.any(weights != 0.0, axis=0))
        m = weights.shape[0]
        return cls(
            num_buckets=int(weights.shape[1]),
            index=index.astype(np.int64),
            values=weights[:, index].copy(),
            default=np.zeros(m),
            bias=np.zeros(m) if bias is None else np.asarray(bias, dtype=np.float64),
        )

    def dense(self) -> np.ndarray:
        return _densify(self.payload())

    def payload(self) -> tuple:
        """Plain arrays for a broadcast variable, readable without this package."""
        return (self.num_buckets, self.index, self.values, self.default, self.bias)


def _densify(payload: tuple) -> np.ndarray:
    num_buckets, index, values, default, _ = payload
    out = np.empty((values.shape[0], num_buckets), dtype=np.float64)
    out[:] = default[:, None]
    out[:, index] = values
    return out


_DENSE_CACHE: dict[str, tuple[np.ndarray, np.ndarray]] = {}


def _dense_from_broadcast(bc, key: str) -> tuple[np.ndarray, np.ndarray]:
    """Dense weights of a broadcast model, built once per Python worker."""
    hit = _DENSE_CACHE.get(key)
    if hit is None:
        payload = bc.value
        hit = (_densify(payload), payload[4])
        while len(_DENSE_CACHE) >= 4:
            _DENSE_CACHE.pop(next(iter(_DENSE_CACHE)))
        _DENSE_CACHE[key] = hit
    return hit


def _flat(batch: pa.RecordBatch, buckets: str, tfs: str):
    b = batch.column(batch.schema.get_field_index(buckets))
    t = batch.column(batch.schema.get_field_index(tfs))
    flat_b = pc.list_flatten(b).to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
    flat_t = pc.list_flatten(t).to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    parent = pc.list_parent_indices(b).to_numpy(zero_copy_only=False)
    return flat_b, flat_t, parent


def _row_scores(weights: np.ndarray, bias: np.ndarray, flat_b, flat_t, parent, n: int) -> np.ndarray:
    scores = np.empty((n, weights.shape[0]), dtype=np.float64)
    for m in range(weights.shape[0]):
        scores[:, m] = bias[m] + np.bincount(parent, weights=weights[m, flat_b] * flat_t, minlength=n)
    return scores


def with_linear_scores(
    spark: SparkSession,
    df: DataFrame,
    models: LinearModels,
    out: str,
    buckets: str = "buckets",
    tfs: str = "tfs",
) -> DataFrame:
    """Add ``out``: a DOUBLE score when there is one model, else ``ARRAY<DOUBLE>``.

    Rows keep all their columns; the stage is narrow, so the input's
    partitioning is preserved and nothing is shuffled.
    """
    single = models.size == 1
    out_type = DoubleType() if single else ArrayType(DoubleType(), containsNull=False)
    schema = StructType(df.schema.fields + [StructField(out, out_type, nullable=False)])
    bc = spark.sparkContext.broadcast(models.payload())
    key = uuid.uuid4().hex

    def score(batches):
        weights, bias = _dense_from_broadcast(bc, key)
        for batch in batches:
            flat_b, flat_t, parent = _flat(batch, buckets, tfs)
            scores = _row_scores(weights, bias, flat_b, flat_t, parent, batch.num_rows)
            if single:
                column = pa.array(scores[:, 0], type=pa.float64())
            else:
                offsets = pa.array(np.arange(0, scores.size + 1, scores.shape[1], dtype=np.int32))
                column = pa.ListArray.from_arrays(offsets, pa.array(scores.ravel(), type=pa.float64()))
            yield pa.RecordBatch.from_arrays(batch.columns + [column], names=batch.schema.names + [out])

    return df.mapInArrow(score, schema)


BLOCK_SCHEMA = StructType([StructField(name, BinaryType(), nullable=False) for name in ("y", "fold", "sizes", "buckets", "tfs")])

# Gradient passes run once per step, so a small input is regrouped into partitions of about this many
# tokens, which outweigh a task's fixed cost; a larger one has a partition for each core.
TOKENS_PER_PASS_PARTITION = 250_000

#: Partial sums that the driver adds up itself; more are first merged in a tree.
DIRECT_SUMS = 8_000_000


def training_blocks(rows: DataFrame) -> tuple[RDD, np.ndarray]:
    """The training rows as cached NumPy blocks, and the buckets they use.

    ``rows`` has ``y`` (1 or -1), ``fold``, ``buckets`` and ``tfs`` (whole numbers).  Each block
    holds the labels and folds of its rows, their numbers of buckets, and the
    flattened buckets and counts, in small integers: every gradient pass reads
    all of them, so their size is most of its time.  Buckets are renumbered as positions in the
    sorted ``support`` (the distinct buckets of all rows, at most the hash
    size), so weights and gradients during training have one entry per
    bucket actually seen rather than per possible bucket.  The blocks are
    persisted (memory, spilling to disk); a lost block is rebuilt from the
    rows' lineage.
    """

    def to_blocks(batches):
        for batch in batches:
            names = batch.schema.names
            flat_b, flat_t, parent = _flat(batch, "buckets", "tfs")
            columns = [
                batch.column(names.index("y")).to_numpy(zero_copy_only=False).astype(np.int8),
                batch.column(names.index("fold")).to_numpy(zero_copy_only=False).astype(np.int32),
                np.bincount(parent, minlength=batch.num_rows).astype(np.int32),
                flat_b.astype(np.int32),
                flat_t.astype(np.int64),
            ]
            yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], names=BLOCK_SCHEMA.names)

    def decode(row):
        y, fold, sizes, flat_b, flat_t = (np.frombuffer(row[i], dtype=t) for i, t in enumerate(_BLOCK_TYPES))
        return y, fold, sizes, flat_b, flat_t.astype(np.min_scalar_type(flat_t.max(initial=0)))

    encoded = rows.select("y", "fold", "buckets", "tfs").mapInArrow(to_blocks, BLOCK_SCHEMA)
    raw = encoded.rdd.map(decode).persist(StorageLevel.MEMORY_AND_DISK)
    seen = raw.map(lambda b: (np.unique(b[3]), int(b[3].size)))
    merge = lambda a, b: (np.union1d(a[0], b[0]), a[1] + b[1])
    support, tokens = seen.treeAggregate((np.zeros(0, dtype=np.int32), 0), merge, merge, depth=2)
    support_bc = rows.sparkSession.sparkContext.broadcast(support)

    def compact(block):
        y, fold, sizes, flat_b, flat_t = block
        return y, fold, sizes, np.searchsorted(support_bc.value, flat_b).astype(np.min_scalar_type(support_bc.value.size)), flat_t

    # The partitions are settled before the blocks are cached, so every pass reads them where they are.
    wanted = max(1, min(rows.sparkSession.sparkContext.defaultParallelism, -(-tokens // TOKENS_PER_PASS_PARTITION)))
    regrouped = raw.coalesce(wanted) if wanted < raw.getNumPartitions() else raw
    blocks = regrouped.map(compact).persist(StorageLevel.MEMORY_AND_DISK)
    blocks.count()
    raw.unpersist()
    return blocks, support


_BLOCK_TYPES = (np.int8, np.int32, np.int32, np.int32, np.int64)


def hinge_gradient_sums(spark: SparkSession, blocks: RDD, weights: np.ndarray, held_out: list[int]) -> np.ndarray:
    """Sum of ``y * x`` over rows with ``y * (w . x) < 1``, per model, as exact integers.

    ``blocks`` comes from :func:`training_blocks`; ``weights`` has a row for each model and a column for
    each bucket of the support.  Model ``m`` trains on the rows whose fold
    differs from ``held_out[m]`` (-1 trains on all rows).  Each partition sums
    into one array of the weights' shape.  Where these are large, they are
    merged in a tree, so that the driver never receives one per partition.
    """
    bc = spark.sparkContext.broadcast(weights)
    held = np.asarray(held_out, dtype=np.int64)

    def partial_sums(parts):
        weights = bc.value
        acc = np.zeros(weights.shape)
        for y, fold, sizes, flat_b, flat_t in parts:
            flat_b, flat_t = flat_b.astype(np.int64), flat_t.astype(np.float64)
            parent = np.repeat(np.arange(y.size), sizes)
            for m, own in enumerate(weights):
                margins = np.bincount(parent, weights=own[flat_b] * flat_t, minlength=y.size)
                pull = np.where((fold != held[m]) & (y * margins < 1.0), y, 0).astype(np.float64)
                np.add.at(acc[m], flat_b, pull[parent] * flat_t)
        yield np.rint(acc).astype(np.int64)

    sums, count = blocks.mapPartitions(partial_sums), blocks.getNumPartitions()
    if not count:
        return np.zeros(weights.shape, dtype=np.int64)
    total = sums.reduce(np.add) if count * weights.size <= DIRECT_SUMS else sums.treeReduce(np.add, depth=2)
    bc.unpersist()
    return total
