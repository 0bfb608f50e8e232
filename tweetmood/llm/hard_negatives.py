"""Hard negatives for training an embedding model: near misses of each anchor.

An anchor's positives are its best-scoring rows of the same label.  A hard
negative of a positive is a row of another label whose score lies in a window
below the positive's: close enough to be mistaken, not so close that it may be
an unmarked positive.  A score is the inner product of the vectors in steps of
1/256, which is a whole number, so equal scores are equal on every machine.

Most rows are out of the question for an anchor, and their angles tell so.
Every row is stored with its angles to a few reference directions.  By the
triangle inequality, the angle between two vectors lies between the difference
and the sum of their angles to any reference; the cosines of both, times the
vectors' lengths, bound the score.  Rows in similar directions form groups with
common bounds.  Only groups whose bounds overlap a wanted window are scored, each
with all such anchors in one matrix product: that takes less time than bounds for
every single row.

Anchors are the stated queries: they are broadcast in blocks of at most
about ``block`` rows, and each block passes over the stored rows twice, once for
positives and once for negatives.  Tasks keep the few best rows of each anchor,
so a label that holds most rows is nobody's single load.

Defined results: rows with a null id or label, a null vector, or a component
that is null, infinite or not a number take no part.  Components that a shorter
vector lacks count as 0.  Of anchors with the same id the least by label and
vector counts; other repeated rows count each time.  Scores beyond a long count
as the largest or smallest one.  Equal scores are ordered by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tweetmood.llm.workers import Batches, map_batches
from tweetmood.store import run_id, work_dir

STEPS = 256
REFERENCES = 8
#: Vectors that the reference directions are chosen from.  They only decide how many rows are scored in vain.
SAMPLE = 4096
#: Rounding of angles, cosines and lengths, with room to spare.
SLACK = 1e-5
#: Below this, a product of lengths keeps all sums of products exact in a double.
EXACT = float(1 << 53)
#: Rows and anchors that are scored together, so that their scores fit the CPU caches.
GROUP, ANCHORS_AT_ONCE = 512, 128

_LONG = np.iinfo(np.int64)
_STORED = "id long, label long, vector array<double>, length double, angles array<float>"


def matrix(lists: pa.Array, width: int = 0) -> np.ndarray:
    """A column of lists as rows of one array, the shorter ones filled with 0."""
    sizes = np.asarray(lists.value_lengths())
    width = max(width, int(sizes.max(initial=0)))
    out = np.zeros((len(sizes), width), np.float64)
    out[np.arange(width) < sizes[:, None]] = np.asarray(lists.flatten())
    return out


def reference_directions(vectors: np.ndarray, n: int = REFERENCES) -> np.ndarray:
    """``n`` directions close to as many of the vectors as possible (means of groups by nearest direction)."""
    lengths = np.linalg.norm(vectors, axis=1)
    units = vectors[lengths > 0] / lengths[lengths > 0, None]
    if not len(units):
        return np.eye(1, max(vectors.shape[1], 1))
    found = units[:: max(len(units) // n, 1)][:n]
    for _ in range(10):
        nearest = np.argmax(units @ found.T, axis=1)
        means = np.stack([units[nearest == i].sum(axis=0) for i in range(len(found))])
        size = np.linalg.norm(means, axis=1)
        found = np.where(size[:, None] > 0, means / np.where(size > 0, size, 1)[:, None], found)
    return found


def with_angles(vectors: DataFrame, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """The rows that take part: whole-number vectors with their lengths and angles to reference directions."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow().column("vector")
    directions = reference_directions(np.floor(STEPS * matrix(sample.combine_chunks())))

    def measure(batches: Batches) -> Batches:
        for batch in batches:
            whole = np.floor(STEPS * matrix(batch.column(2), directions.shape[1]))
            length = np.linalg.norm(whole, axis=1)
            known = np.pad(directions, ((0, 0), (0, whole.shape[1] - directions.shape[1])))
            cosines = whole @ known.T / np.where(length > 0, length, 1)[:, None]
            angles = np.arccos(np.clip(cosines, -1, 1)).astype(np.float32)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(t)) if x.shape[1] else pa.array([[]] * len(x), pa.list_(t))
                     for x, t in ((whole, pa.float64()), (angles, pa.float32()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists[0], pa.array(length), lists[1]], ["id", "label", "vector", "length", "angles"])

    return map_batches(rows, measure, _STORED)


class Rows:
    """Stored rows as arrays."""

    def __init__(self, batch: pa.RecordBatch | pa.Table):
        column = lambda name: c.combine_chunks() if isinstance(c := batch.column(name), pa.ChunkedArray) else c
        self.id, self.label, self.length = (np.asarray(column(name)) for name in ("id", "label", "length"))
        self.vector, self.angles = matrix(column("vector")), matrix(column("angles"))

    def bounds(self, others: Rows, which: int | slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
        """For each row, the least and the largest score that it can have with any of the other rows ``which``."""
        angles, lengths = np.atleast_2d(others.angles[which]), others.length[which]
        low, high = angles.min(axis=0), angles.max(axis=0)
        nearest = np.maximum(self.angles - high, low - self.angles).max(axis=1).clip(min=0)
        farthest = np.minimum(self.angles + high, 2 * np.pi - self.angles - low).min(axis=1).clip(max=np.pi)
        least, largest = np.cos(farthest), np.cos(nearest)
        short, long = self.length * lengths.min(), self.length * lengths.max()
        slack = SLACK * long + 1
        return least * np.where(least > 0, short, long) - slack, largest * np.where(largest > 0, long, short) + slack

    def scores(self, which: np.ndarray, others: Rows) -> np.ndarray:
        """The exact scores of some rows (down) with all other rows (across)."""
        width = min(self.vector.shape[1], others.vector.shape[1])
        own, other = self.vector[which, :width], others.vector[:, :width]
        large = ~(self.length[which] * others.length.max() < EXACT)
        scores = (np.where(large[:, None], 0, own) @ other.T).astype(np.int64)
        for i in np.flatnonzero(large):
            exact = [sum(int(x) * int(y) for x, y in zip(own[i], row)) for row in other]
            scores[i] = [min(max(s, _LONG.min), _LONG.max) for s in exact]
        return scores


def groups(batch: pa.RecordBatch, by_label: bool) -> Iterator[Rows]:
    """The rows in groups of similar directions; if ``by_label``, the rows of a label stay together first of all."""
    if batch.num_rows:
        angles = matrix(batch.column("angles"))
        order = np.lexsort([angles.min(axis=1), angles.argmin(axis=1), *[np.asarray(batch.column("label"))] * by_label])
        for at in range(0, len(order), GROUP):
            yield Rows(batch.take(pa.array(order[at : at + GROUP])))


class Search:
    """The ``n`` best rows seen so far in each score window of some anchors: higher scores first, then lower ids.

    ``low`` and ``high`` have a row for each anchor and a column for each of its windows.
    """

    def __init__(self, anchors: Rows, low: np.ndarray, high: np.ndarray, same_label: bool, n: int):
        self.anchors, self.low, self.high, self.same_label, self.n = anchors, low, high, same_label, n
        self.best = [(np.zeros(0, np.int64),) * 3 for _ in range(low.shape[1])]  # for each window: anchors (by place), ids, scores

    def add(self, group: Rows) -> None:
        anchors, low, high = self.anchors, self.low.min(axis=1), self.high.max(axis=1)
        least, largest = anchors.bounds(group)
        likely = (largest >= low) & (least <= high)
        if self.same_label:
            likely &= (anchors.label >= group.label.min()) & (anchors.label <= group.label.max())
        which = np.flatnonzero(likely)
        if not len(which):
            return
        scores = anchors.scores(which, group)
        fits = (scores >= low[which, None]) & (scores <= high[which, None])
        fits &= (anchors.label[which, None] == group.label) == self.same_label
        if self.same_label:
            fits &= anchors.id[which, None] != group.id
        at, row = np.nonzero(fits)
        for slot in range(len(self.best)):
            self._keep(slot, which[at], group.id[row], scores[at, row])

    def _keep(self, slot: int, anchor: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        fits = (scores >= self.low[anchor, slot]) & (scores <= self.high[anchor, slot])
        if not fits.any():
            return
        anchor, ids, scores = (np.concatenate([old, new[fits]]) for old, new in zip(self.best[slot], (anchor, ids, scores)))
        order = np.lexsort((ids, ~scores, anchor))  # ~x turns the order round without overflow
        anchor, ids, scores = anchor[order], ids[order], scores[order]
        rank = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        kept, last = rank < self.n, rank == self.n - 1
        self.best[slot] = anchor[kept], ids[kept], scores[kept]
        self.low[anchor[last], slot] = scores[last]  # lower ones can't get in any more


def best_rows(rows: DataFrame, anchors: pa.Table, windows: list[list[tuple[int, int]]], same_label: bool, n: int) -> DataFrame:
    """The ``n`` best rows in each score window of each anchor, as ``anchor_id``, ``slot`` (the window's number), ``id`` and ``score``.

    Looks at other rows of the anchor's label, or at rows of all other labels.
    """
    shape = len(windows), max(map(len, windows), default=0)
    lows, highs = np.full(shape, _LONG.max), np.full(shape, _LONG.min)  # no score lies in a window that an anchor lacks
    for k, own in enumerate(windows):
        for slot, window in enumerate(own):
            lows[k, slot], highs[k, slot] = window
    query = rows.sparkSession.sparkContext.broadcast((anchors, lows, highs))

    def search(batches: Batches) -> Batches:
        table, low, high = query.value
        order = np.argsort(np.asarray(table.column("label")), kind="stable") if low.shape[1] else np.zeros(0, np.int64)
        parts = [order[at : at + ANCHORS_AT_ONCE] for at in range(0, len(order), ANCHORS_AT_ONCE)]
        searches = [Search(Rows(table.take(pa.array(part))), low[part], high[part], same_label, n) for part in parts]
        for batch in batches:
            for group in groups(batch, same_label):
                for some in searches:
                    some.add(group)
        for some in searches:
            for slot, (anchor, ids, scores) in enumerate(some.best):
                yield pa.RecordBatch.from_arrays([pa.array(some.anchors.id[anchor]), pa.array(np.full(len(ids), slot)), pa.array(ids), pa.array(scores)], names)

    names = ["anchor_id", "slot", "id", "score"]
    partial = map_batches(rows, search, ", ".join(f"{name} long" for name in names))
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_hard_negatives(vectors: DataFrame, anchor_ids: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                        positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, block: int = 16384) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    For each anchor (a row whose id is in ``anchor_ids``) and each of its ``positives`` best rows of the same
    label, the ``negatives`` best rows of other labels that score ``low`` to ``high`` percent of the positive.
    """
    spark, folder = vectors.sparkSession, f"{work_dir(vectors.sparkSession)}/hard_negatives/{run_id()}"
    stored = with_angles(vectors, id_col, label_col, vector_col)
    stored.write.parquet(f"{folder}/rows")
    rows = spark.read.schema(stored.schema).parquet(f"{folder}/rows")

    wanted = anchor_ids.select(F.col(anchor_ids.columns[0]).cast("long").alias("id")).distinct()
    least = F.min(F.struct("label", "vector", "length", "angles"))
    anchors = rows.join(wanted, "id", "left_semi").groupBy("id").agg(least.alias("row")).select("id", "row.*")
    anchors.write.parquet(f"{folder}/anchors")
    anchors = spark.read.schema(anchors.schema).parquet(f"{folder}/anchors")

    blocks = -(-anchors.count() // block)
    empty = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not blocks:
        return spark.createDataFrame([], empty)
    for i in range(blocks):
        some = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i).toArrow()
        near = best_rows(rows, some, [[(_LONG.min, _LONG.max)]] * some.num_rows, True, positives).orderBy("rank").collect()  # at most block * positives
        own: dict[int, list] = {anchor: [] for anchor in some.column("id").to_pylist()}
        for row in near:
            own[row.anchor_id].append(row)
        windows = [[(-(-low * p.score // 100), high * p.score // 100) for p in own[anchor]] for anchor in own]
        known = spark.createDataFrame([(p.anchor_id, p.rank - 1, p.id, p.score) for p in near], "anchor_id long, slot long, positive_id long, positive_score long")
        found = best_rows(rows, some, windows, False, negatives).join(F.broadcast(known), ["anchor_id", "slot"])
        found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).write.parquet(f"{folder}/found/block={i}")
    return spark.read.schema(empty).parquet(f"{folder}/found").drop("block")
