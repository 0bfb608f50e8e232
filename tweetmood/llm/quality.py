"""Text quality by a vote of the nearest labelled documents.

A document is described by its terms: its words, hashed into buckets, pairs
of neighbouring character classes (letters, digits, line ends, each
punctuation mark) and words that return after one to four words.  Term weights
of a bounded sample of labelled documents are reduced to a few latent
dimensions by a singular value decomposition.  The sample's vectors are broadcast; each partition
multiplies its own documents' vectors with them in blocks, takes the nearest
labelled documents and lets them vote with their cosine as weight.

Nothing but the text enters a score.  Defined results: a null, empty or blank
text is like no other and gets the share of good documents among the labelled.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetmood.llm.ragged import Words, blocks, byte_set, lower_ascii, text_bytes
from tweetmood.llm.workers import Batches, Shared, map_batches

#: Labelled documents of each class that a fit uses at most.
SAMPLE = 2000
DIMENSIONS, NEIGHBOURS, LAGS = 48, 15, 4
#: Words are hashed into 2 ** WORD_BITS terms.
WORD_BITS = 10
#: Texts handled at once, for blocks of very short ones.
TEXTS = 2048

_WORD = ~byte_set((32, 32), (9, 13))


def _classes() -> np.ndarray:
    """A class for each byte: blank, line end, lower, upper, digit, beyond ASCII, other, and one for each mark."""
    table = np.full(256, 6, np.int64)
    for code, (low, high) in enumerate([(32, 32), (10, 10), (97, 122), (65, 90), (48, 57), (128, 255)]):
        table[low : high + 1] = code
    marks = [b for b in range(33, 127) if not chr(b).isalnum()]
    table[marks] = 7 + np.arange(len(marks))
    return table


_CLASS = _classes()
_KINDS = int(_CLASS.max()) + 1
_FOLD = lower_ascii()


def text_terms(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Damped term frequencies of a block of texts, one row each."""
    words = Words(data, offsets, _WORD, _FOLD)
    texts, offsets = len(offsets) - 1, words.offsets
    codes = _CLASS[words.data]
    owner = np.repeat(np.arange(texts), np.diff(offsets))
    pairs = owner[:-1] * (_KINDS * _KINDS) + codes[:-1] * _KINDS + codes[1:]
    counts = np.bincount(pairs[owner[:-1] == owner[1:]], minlength=texts * _KINDS * _KINDS).reshape(texts, -1)
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    hashes, sizes = words.hash, np.diff(words.first)
    owner = np.repeat(np.arange(texts), sizes)
    again = [np.bincount(owner[lag:][(hashes[lag:] == hashes[:-lag]) & (owner[lag:] == owner[:-lag])], minlength=texts) / np.maximum(sizes, 1)
             for lag in range(1, LAGS + 1)]
    buckets = (owner << WORD_BITS) + (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    used = np.bincount(buckets, minlength=texts << WORD_BITS).reshape(texts, -1) / np.maximum(sizes, 1)[:, None]
    return np.log1p(1000 * np.column_stack([shares, *again, used])).astype(np.float32)


def text_blocks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts, limited in bytes and in number."""
    for first, last in blocks(offsets):
        for start in range(first, last, TEXTS):
            yield start, min(start + TEXTS, last)


def main_axes(products: np.ndarray, count: int) -> np.ndarray:
    """The eigenvectors of the ``count`` largest eigenvalues of a symmetric matrix without negative ones.

    Repeated multiplication turns a few random vectors towards them; a full
    decomposition would take several times the matrix's memory.
    """
    axes = np.random.default_rng(0).standard_normal((len(products), min(2 * count, len(products))))
    before = np.zeros(count)
    for _ in range(500):
        axes, _ = np.linalg.qr(products @ axes)
        values, turn = np.linalg.eigh(axes.T @ (products @ axes))
        largest = values[::-1][:count]
        if np.abs(largest - before[: len(largest)]).max() <= 1e-13 * largest[0]:
            break
        before = largest
    return axes @ turn[:, ::-1][:, :count]


class Neighbours:
    """Labelled documents in latent space."""

    def __init__(self, fitted: tuple):
        self._project, self._vectors, self._votes, self._weights, self.prior = fitted

    @classmethod
    def fit(cls, terms: np.ndarray, good: np.ndarray, weights: np.ndarray) -> tuple:
        """``weights``: how many documents of its class each labelled one stands for."""
        rarity = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))).astype(np.float32) + 1
        scaled = terms * rarity
        project = (rarity[:, None] * main_axes((scaled.T @ scaled).astype(np.float64), DIMENSIONS)).astype(np.float32)
        return project, cls._unit(terms @ project), good.astype(np.float32), weights.astype(np.float32), float(np.average(good, weights=weights))

    @staticmethod
    def _unit(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, terms: np.ndarray) -> np.ndarray:
        """The share of the nearest neighbours' votes for good quality."""
        out = np.full(len(terms), self.prior)
        k = min(NEIGHBOURS, len(self._vectors))
        some = np.flatnonzero(terms.any(axis=1))
        for rows in np.split(some, range(256, len(some), 256)):
            if len(rows) and k:
                cosines = self._unit(terms[rows] @ self._project) @ self._vectors.T
                near = np.argpartition(cosines, -k, axis=1)[:, -k:]
                likeness = np.maximum(np.take_along_axis(cosines, near, axis=1), 1e-3)
                votes = self._weights[near] * likeness**8
                out[rows] = (votes * self._votes[near]).sum(axis=1) / votes.sum(axis=1)
        return np.clip(out, 0, 1)


class Undecided:
    """Stands in for :class:`Neighbours` where nothing is labelled."""

    def __init__(self, _: None):
        pass

    def score(self, terms: np.ndarray) -> np.ndarray:
        return np.full(len(terms), 0.5)


def _terms_of(batches: Batches) -> Batches:
    for batch in batches:
        data, offsets = text_bytes(batch.column(0))
        for first, last in text_blocks(offsets):
            rows = [zlib.compress(row.tobytes(), 1) for row in text_terms(data, offsets[first : last + 1])]  # most are zeros
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)[first:last]], ["terms", "good"])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                sample: int = SAMPLE) -> Shared:
    """Fit on at most ``sample`` labelled documents of each class, those of least id hash.

    ``labels`` holds ids with 1 (good) or 0; rows with a null in either are ignored.  Without any labelled text
    every score will be 0.5.
    """
    spark = docs.sparkSession
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good")).dropna().distinct()
    sizes = {r.good: r.n for r in known.groupBy("good").agg(F.count("*").alias("n")).collect()}
    chosen = [known.where(F.col("good") == good).orderBy(F.xxhash64("id"), "id").limit(sample) for good in sizes]
    if not chosen:
        return Shared(spark, Undecided, None, "")
    taken = chosen[0] if len(chosen) == 1 else chosen[0].union(chosen[1])
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(taken), "id").select("text", "good")
    rows = map_batches(texts, _terms_of, "terms binary, good int").collect()
    if not rows:
        return Shared(spark, Undecided, None, "")
    terms = np.stack([np.frombuffer(zlib.decompress(r.terms), np.float32) for r in rows])
    good = np.array([r.good for r in rows])
    weights = np.array([sizes[g] / (good == g).sum() for g in good])
    return Shared(spark, Neighbours, Neighbours.fit(terms, good, weights), uuid.uuid4().hex)


def score_quality(docs: DataFrame, model: Shared, text_col: str = "text", out: str = "score") -> DataFrame:
    """Add each text's score, 0 to 1, as column ``out``; all other columns but the text stay."""
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, out)]
    rows = docs.select(*kept, F.col(f"`{text_col}`"))

    def work(batches: Batches) -> Batches:
        near = model.get()
        for batch in batches:
            data, offsets = text_bytes(batch.column(batch.num_columns - 1))
            for first, last in text_blocks(offsets):
                scores = pa.array(near.score(text_terms(data, offsets[first : last + 1])))
                yield pa.RecordBatch.from_arrays([*(c[first:last] for c in batch.columns[:-1]), scores], [*batch.schema.names[:-1], out])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields[:-1])
    return map_batches(rows, work, f"{fields}`{out}` double")


def held_out(id_col: str = "doc_id"):
    """The third of all ids whose labels no fit sees."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score under a model that never saw the held-out third of the labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    return (
        score_quality(docs, fit_quality(docs, labels))
        .select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
    )
