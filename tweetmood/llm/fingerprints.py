"""Document fingerprints by winnowing, and how alike two documents' fingerprints are.

A rolling hash is taken of every run of ``gram`` bytes.  Of each ``window``
consecutive hashes the smallest is kept, the rightmost of equal ones, with its
position.  Any passage of at least ``window + gram - 1`` bytes that two texts
share therefore leaves a common hash in both fingerprints.

Defined results: a text shorter than ``gram`` bytes has one hash, of the whole
text; a null or empty text has an empty fingerprint; two empty fingerprints
are alike (1.0), and an empty one is unlike any other (0.0).
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetmood.llm.ordering import place_of, stretch
from tweetmood.llm.ragged import BLOCK_BYTES, blocks, mix, text_bytes
from tweetmood.llm.workers import Batches, map_batches

#: A shared run of 11 bytes, half of a text of about 20, leaves a common hash.
GRAM, WINDOW = 8, 4

_BASE = np.uint64(0x9E3779B97F4A7C15)


def _over_runs(values: np.ndarray, length: int, join) -> np.ndarray:
    """``join`` over every run of ``length`` values, by doubling; join(a, b, n) has b follow n values after a."""
    out, done, n, at = None, 0, 1, values
    while True:
        if length & n:
            out = at if out is None else join(out[: len(at) - done], at[done:], n)
            done += n
        n *= 2
        if n > length:
            return out
        at = join(at[: len(at) - n // 2], at[n // 2 :], n // 2)


def _rolling_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    def join(a, b, n):
        return a * np.uint64(pow(int(_BASE), n, 1 << 64)) + b

    return mix(_over_runs(data.astype(np.uint64) + np.uint64(1), gram, join))


def winnow(data: np.ndarray, offsets: np.ndarray, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of texts ``data[offsets[i]:offsets[i + 1]]``.

    Returns hashes (32 bits), byte positions within the text, and the
    offsets of each text's part of both.
    """
    low = offsets[0]
    data, offsets = data[low : offsets[-1]], offsets - low
    sizes = np.diff(offsets)
    grams = np.where(sizes >= gram, sizes - gram + 1, 0)
    found = []
    if len(data) >= gram:
        # The smallest key has the smallest hash and, of equal ones, the rightmost place.
        hashes = _rolling_hashes(data, gram)
        keys = (hashes & np.uint64(0xFFFFFFFF00000000)) | (np.uint64(0xFFFFFFFF) - np.arange(len(hashes), dtype=np.uint64))
        long = grams >= window
        if long.any():
            least = _over_runs(keys, window, lambda a, b, _: np.minimum(a, b))
            here = np.zeros(len(least) + 1, np.int8)
            np.add.at(here, offsets[:-1][long], 1)
            np.add.at(here, (offsets[:-1] + grams - window + 1)[long], -1)
            least = least[np.cumsum(here[:-1], dtype=np.int8) > 0]
            found.append(least[np.concatenate([[True], least[1:] != least[:-1]])])
        short = np.flatnonzero((grams > 0) & ~long)
        if len(short):
            found.append(np.array([keys[offsets[i] : offsets[i] + grams[i]].min() for i in short], np.uint64))
    keys = np.concatenate(found) if found else np.zeros(0, np.uint64)
    places = (np.uint64(0xFFFFFFFF) - (keys & np.uint64(0xFFFFFFFF))).astype(np.int64)
    hashes = (keys >> np.uint64(32)).astype(np.uint32)
    tiny = np.flatnonzero((sizes > 0) & (sizes < gram))
    if len(tiny):
        whole = [int.from_bytes(hashlib.blake2b(data[offsets[i] : offsets[i + 1]].tobytes(), digest_size=4).digest(), "little") for i in tiny]
        hashes, places = np.append(hashes, np.array(whole, np.uint32)), np.append(places, offsets[tiny])
    order = np.argsort(places, kind="stable")
    hashes, places = hashes[order], places[order]
    bounds = np.searchsorted(places, offsets)
    return hashes, places - np.repeat(offsets[:-1], np.diff(bounds)), bounds


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared distinct hashes over all distinct hashes."""
    a, b = set(a.tolist()), set(b.tolist())
    return len(a & b) / len(a | b) if a or b else 1.0


def fingerprint(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``id_col``, ``hashes`` (array of long) and ``positions`` (array of int, in bytes) of every text."""

    def work(batches: Batches) -> Batches:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for first, last in blocks(offsets):
                hashes, places, bounds = winnow(data, offsets[first : last + 1], gram, window)
                lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x)) for x in (hashes.astype(np.int64), places.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], *lists], ["id", "hashes", "positions"])

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, hashes array<long>, positions array<int>"
    return map_batches(rows, work, schema).withColumnRenamed("id", id_col)


def in_turn(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Deal texts out by descending id so that each partition holds a stretch and the row after it.

    Returns ``id``, ``text`` and ``guest``, sorted within partitions; the last
    row of each partition is a guest, a copy of the next stretch's first row
    (after the last stretch: of the very first row).  Null ids come last, and
    rows of equal id by their texts.  Only one id for each partition passes
    through the driver.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), place_of(id_col).alias("place"))
    part = stretch(rows, "place", parts)
    heads = sorted(rows.groupBy(part.alias("part")).agg(F.max("place").alias("head")).collect(), reverse=True)
    after = [(heads[i - 1].part, heads[i].head) for i in range(len(heads))]
    guests = spark.createDataFrame(after, "host int, place long")
    return (
        rows.withColumn("part", part)
        .join(F.broadcast(guests), "place", "left")
        .select("id", "text", "place", F.explode(F.array(
            F.struct(F.col("part"), F.lit(False).alias("guest")), F.struct(F.col("host").alias("part"), F.lit(True).alias("guest")))).alias("to"))
        .where("to.part is not null")
        .select("id", "text", "place", "to.guest", "to.part", F.xxhash64("text").alias("tie"))
        .repartitionById(parts, F.col("part"))
        .sortWithinPartitions("guest", F.desc("place"), "tie", "text")
        .select("id", "text", "guest")
    )


def compare_in_turn(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text, the next one, and an edit of the text that ends as the next one begins.

    The edit replaces the last half of the characters (rounded down) with as
    many first ones of the next text, or all it has.
    """

    def encode(texts: list[str]):
        raw = [t.encode() for t in texts]
        data, offsets = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])
        prints = []
        for first, last in blocks(offsets):
            hashes, _, bounds = winnow(data, offsets[first : last + 1])
            prints += np.split(hashes, bounds[1:-1])
        return raw, prints

    def compare(ids: list, texts: list[str]) -> pa.RecordBatch:
        edits = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(texts, texts[1:])]
        _, own = encode(texts)
        raw, edited = encode(edits)
        shown = lambda prints: pa.array([p.astype(">u4").tobytes().hex() for p in prints], pa.string())
        return pa.RecordBatch.from_arrays([
            pa.array(ids[: len(edits)], id_type), pa.array(map(len, texts[:-1]), pa.int64()),
            pa.array([hashlib.sha256(r).hexdigest() for r in raw], pa.string()), shown(own[:-1]), shown(edited),
            pa.array(map(likeness, own, edited), pa.float64()), pa.array(map(likeness, own, own[1:]), pa.float64()),
        ], [name for name, _ in columns])

    def work(batches: Batches) -> Batches:
        ids, texts = [], []
        for batch in batches:
            _, offsets = text_bytes(batch.column(1))
            for first, last in blocks(offsets, 4 * BLOCK_BYTES):
                part = batch.slice(first, last - first)
                own = part.column(2).to_pylist()
                size = own.index(True) + 1 if True in own else len(own)  # a repeated first row comes as several guests
                ids += part.column(0)[:size].to_pylist()
                texts += [t or "" for t in part.column(1)[:size].to_pylist()]
                if len(texts) > 1:
                    yield compare(ids, texts)
                if True in own:
                    return
                ids, texts = ids[-1:], texts[-1:]

    rows = in_turn(df, id_col, text_col)
    id_type = pa.int64() if rows.schema["id"].dataType.simpleString() == "bigint" else None
    columns = [("id", rows.schema["id"].dataType.simpleString()), ("n_chars", "long"), ("edited_sha256", "string"), ("fingerprint", "string"),
               ("edited_fingerprint", "string"), ("near_edited", "double"), ("near_next", "double")]
    return map_batches(rows, work, ", ".join(f"{n} {t}" for n, t in columns)).withColumnRenamed("id", id_col)


def fingerprint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edit, and their likeness; see ``compare_in_turn``."""
    return compare_in_turn(spark.read.parquet(f"{tables_dir}/documents.parquet"))
