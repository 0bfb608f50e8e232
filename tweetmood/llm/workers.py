"""Running this package's code over texts in Spark's Python workers."""

from __future__ import annotations

import hashlib
import os
import sys
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

import tweetmood

Batches = Iterator[pa.RecordBatch]


@cache
def _add_package(application_id: str) -> None:
    """Send the package's source to the executors, once for each application."""
    root = os.path.dirname(os.path.abspath(tweetmood.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="tweetmood-code-"), f"tweetmood-{application_id}.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.join("tweetmood", os.path.relpath(path, root)))
    SparkContext.getOrCreate().addPyFile(archive)


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on every executor, installed there or not."""
    if os.path.isdir(os.path.dirname(os.path.abspath(tweetmood.__file__))):
        _add_package(spark.sparkContext.applicationId)


def map_batches(df: DataFrame, function: Callable[[Batches], Batches], schema: str) -> DataFrame:
    """``df.mapInArrow`` with the package at hand in the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


class Remembered(dict):
    """Results by piece of text that a worker keeps for the next texts, within a limit in bytes.

    Beyond the limit it starts anew, which only costs time.
    """

    LIMIT = 64 << 20
    SLOT = 110  # bytes that the dictionary itself takes for an entry

    def __init__(self):
        super().__init__()
        self._bytes = 0

    def add(self, pieces: list[str], results: list) -> None:
        self.update(zip(pieces, results))
        self._bytes += sum(map(sys.getsizeof, pieces)) + sum(map(sys.getsizeof, results)) + self.SLOT * len(pieces)

    def settle(self, *others: Remembered) -> None:
        """Call between blocks of text: what a block looks up stays until it is done.

        ``others`` hold more results for the same pieces, so all start anew together.
        """
        together = (self, *others)
        if any(known._bytes > known.LIMIT for known in together):
            for known in together:
                known.clear()
                known._bytes = 0


_BUILT: dict[str, object] = {}


class Shared:
    """An object that each worker process builds once from a broadcast payload.

    Payloads are model files, vocabularies and query sets whose size the
    caller has bounded.  The built object may hold caches that outlive a task;
    a worker keeps only the object used last.
    """

    def __init__(self, spark: SparkSession, build: Callable[[object], object], payload: object, key: str):
        self._payload = spark.sparkContext.broadcast(payload)
        self._build = build
        self._key = f"{build.__module__}.{build.__qualname__}:{key}"

    def get(self):
        if self._key not in _BUILT:
            _BUILT.clear()
            _BUILT[self._key] = self._build(self._payload.value)
        return _BUILT[self._key]


def shared_file(spark: SparkSession, path: str, build: Callable[[bytes], object]) -> Shared:
    """Broadcast a small local file (a tokenizer) from the driver; executors need no copy of it."""
    with open(path, "rb") as file:
        payload = file.read()
    return Shared(spark, build, payload, hashlib.sha256(payload).hexdigest())
