"""Token ids of a corpus in binary files that give any document's ids at once.

A file holds one concatenated array of ids.  Where each document ends is kept
as an Elias-Fano sequence: the low bits of every offset side by side, the high
bits in unary, found again by selecting the i-th set bit.  That takes about
two bits a document more than the logarithm of the mean length, in place of 64.

File format, all integers little-endian::

    8 bytes   "TOKIDS1\\n"
    8 x 8     part, shard, documents, ids, bytes of an id, null document ids, smallest document id, bytes of what follows
    ...       Elias-Fano: ends of documents, in ids
    ...       Elias-Fano: document ids minus the smallest, without nulls, which come first
    ...       the ids, 2 or 4 bytes each
    1 byte    a line feed

Files sorted by part and shard hold the documents in ascending order of id
(nulls first, equal ids by text).

Defined results: a null or empty text has only the end id.
"""

from __future__ import annotations

import os
import struct
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from tokenizers import Tokenizer

from tweetmood.llm.ordering import place_of, stretch
from tweetmood.llm.ragged import Words, blocks, byte_set, lower_ascii, text_bytes
from tweetmood.llm.workers import Batches, map_batches, shared_file
from tweetmood.plans.common import per_file_side
from tweetmood.store import run_id, work_dir

MAGIC = b"TOKIDS1\n"
HEADER = struct.Struct("<8s8q")

#: Ids gathered before a file is written; a longer document has a file of its own.
FILE_IDS = 4_000_000

_WORD = ~byte_set((32, 32), (10, 10))
_STOP = byte_set((44, 44), (46, 46))
_PLAIN = byte_set((48, 57), (65, 90), (97, 122))


class EliasFano:
    """An ascending sequence of non-negative integers in near-minimal space."""

    _BLOCK = 64  # bytes of the unary part for each entry of the select index

    def __init__(self, size: int, width: int, low: np.ndarray, high: np.ndarray):
        self.size, self.width, self._low, self._high = size, width, low, high
        ones = np.bitwise_count(np.pad(high, (0, -len(high) % self._BLOCK))).reshape(-1, self._BLOCK).sum(axis=1, dtype=np.int64)
        self._before = np.concatenate([[0], np.cumsum(ones)])  # set bits before each block

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        top = int(values[-1]) if len(values) else 0
        width = max(0, (top // max(len(values), 1)).bit_length() - 1)
        low = np.packbits((values[:, None] >> np.arange(width)) & 1, bitorder="little")
        bits = np.zeros((top >> width) + len(values) + 1, bool)
        bits[(values >> width) + np.arange(len(values))] = True
        return cls(len(values), width, low, np.packbits(bits, bitorder="little"))

    def to_bytes(self) -> bytes:
        return struct.pack("<4q", self.size, self.width, len(self._low), len(self._high)) + self._low.tobytes() + self._high.tobytes()

    @classmethod
    def read(cls, data: memoryview) -> tuple[EliasFano, memoryview]:
        """The sequence at the start of ``data``, and the rest."""
        size, width, low, high = struct.unpack_from("<4q", data)
        body = np.frombuffer(data, np.uint8, low + high, 32)
        return cls(size, width, body[:low], body[low:]), data[32 + low + high :]

    def __getitem__(self, i: int) -> int:
        """The i-th value: select in the unary part, plus the low bits."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        block = int(np.searchsorted(self._before, i, side="right")) - 1
        bits = np.unpackbits(self._high[block * self._BLOCK : (block + 1) * self._BLOCK], bitorder="little")
        place = block * self._BLOCK * 8 + int(np.flatnonzero(bits)[i - self._before[block]])
        first, low = i * self.width, 0
        if self.width:
            part = np.unpackbits(self._low[first // 8 : (first + self.width + 7) // 8], bitorder="little")[first % 8 :][: self.width]
            low = int(part @ (1 << np.arange(self.width, dtype=np.int64)))
        return ((place - i) << self.width) + low

    def all(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))[: self.size] - np.arange(self.size)
        if not self.width:
            return high
        low = np.unpackbits(self._low, bitorder="little")[: self.size * self.width].reshape(-1, self.width)
        return (high << self.width) + low @ (1 << np.arange(self.width, dtype=np.int64))


def pack(part: int, shard: int, ids: np.ndarray, ends: np.ndarray, names: list[int | None]) -> bytes:
    """One file, without its final line feed."""
    known = np.array([n for n in names if n is not None], np.int64)
    least = int(known[0]) if len(known) else 0
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    body = EliasFano.of(ends).to_bytes() + EliasFano.of(known - least).to_bytes() + ids.astype(f"<u{width}").tobytes()
    return HEADER.pack(MAGIC, part, shard, len(names), len(ids), width, len(names) - len(known), least, len(body)) + body


def place_and_size(head: bytes) -> tuple[int, int, int]:
    """Part, shard and number of ids from a file's first bytes."""
    _, part, shard, _, size, *_ = HEADER.unpack_from(head)
    return part, shard, size


class TokenFile:
    """A file's documents; ``self[i]`` gives the ids of the i-th."""

    def __init__(self, data: bytes):
        magic, self.part, self.shard, self.documents, self.size, width, self._nulls, self._least, length = HEADER.unpack_from(data)
        if magic != MAGIC or len(data) < HEADER.size + length:
            raise ValueError("not a whole file of token ids")
        self.ends, rest = EliasFano.read(memoryview(data)[HEADER.size :])
        self._names, rest = EliasFano.read(rest)
        self.ids = np.frombuffer(rest, f"<u{width}", self.size)

    def __getitem__(self, i: int) -> np.ndarray:
        return self.ids[self.ends[i - 1] if i else 0 : self.ends[i]]

    def names(self) -> list[int | None]:
        return [None] * self._nulls + (self._names.all() + self._least).tolist()


class WordTokenizer:
    """Encodes texts word by word, for tokenizers that drop case and white space.

    Words are found on the texts' bytes and told apart by 64-bit hashes.  Their ids lie in one array, which a
    worker keeps for the next texts within a limit.
    """

    LIMIT = 4_000_000  # words and ids

    def __init__(self, file: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core already
        self._tokenizer = Tokenizer.from_buffer(file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = ["ab", "cd", ",", "'s", "12", "."]
        whole, parts = self._ids(["AB cd,\n's 12."])[0], self._ids(probe)
        if whole != [i for ids in parts for i in ids]:
            raise ValueError("a tokenizer is needed that drops case and white space")
        self._forget()

    def _forget(self) -> None:
        self._hash, self._known = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self._first, self._size = np.zeros(0, np.int64), np.zeros(0, np.int64)  # where each word's ids are

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: Words, hashes: np.ndarray, examples: np.ndarray) -> None:
        """Encode the words whose ascending ``hashes`` are not known yet, from an example of each."""
        data = words.data.tobytes()
        ids = self._ids([data[a:b].decode() for a, b in zip(words.start[examples].tolist(), words.end[examples].tolist())])
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        at, first = np.searchsorted(self._hash, hashes), len(self._known) + np.cumsum(sizes) - sizes
        self._hash, self._first, self._size = (np.insert(old, at, new) for old, new in ((self._hash, hashes), (self._first, first), (self._size, sizes)))
        self._known = np.concatenate([self._known, np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))])

    def encode(self, data: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a block of texts, each followed by ``end``, and how many each has."""
        if len(self._hash) + len(self._known) > self.LIMIT:
            self._forget()
        own = data[offsets[0] : offsets[-1]]
        special = b"<|" in own.tobytes()  # the names of special tokens are the only words whose case counts
        words = Words(data, offsets, _WORD, None if special else lower_ascii())
        # A full stop or comma behind a plain letter is a word of its own, so the word before it is likely known.
        marked = np.flatnonzero(_STOP[own[words.end - 1]] & (words.end - words.start > 1) & _PLAIN[own[words.end - 2]])
        ends = words.end.copy()
        ends[marked] -= 1
        words.start, words.end = np.insert(words.start, marked + 1, ends[marked]), np.insert(ends, marked + 1, words.end[marked])
        hashes, examples, word = np.unique(words.hash, return_index=True, return_inverse=True)
        place = np.searchsorted(self._hash, hashes)
        new = np.ones(len(hashes), bool)
        new[place < len(self._hash)] = self._hash[place[place < len(self._hash)]] != hashes[place < len(self._hash)]
        if new.any():
            self._learn(words, hashes[new], examples[new])
            place = np.searchsorted(self._hash, hashes)

        first, sizes = self._first[place][word], self._size[place][word]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._known[np.arange(ends[-1]) + np.repeat(first - ends[:-1], sizes)]
        bounds = ends[np.searchsorted(words.start, words.offsets)]
        return np.insert(ids, bounds[1:], np.uint32(end)), np.diff(bounds) + 1


def write_token_files(df: DataFrame, folder: str, tokenizer: str, end: int, id_col: str = "doc_id", text_col: str = "text",
                      file_ids: int = FILE_IDS) -> None:
    """Encode every text and write the files to a new ``folder``; ``tokenizer`` is a path on the driver."""
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    model = shared_file(spark, tokenizer, WordTokenizer)

    def work(batches: Batches) -> Batches:
        words, part, shard = model.get(), TaskContext.get().partitionId(), 0
        ids, sizes, names = [], [], []

        def file() -> pa.RecordBatch:
            content = pack(part, shard, np.concatenate(ids), np.cumsum(np.concatenate(sizes)), names)
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for first, last in blocks(offsets):
                new, lengths = words.encode(data, offsets[first : last + 1], end)
                ids.append(new)
                sizes.append(lengths)
                names += batch.column(0)[first:last].to_pylist()
                if sum(map(len, ids)) >= file_ids:
                    yield file()
                    shard += 1
                    ids, sizes, names = [], [], []
        if names:
            yield file()

    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), place_of(id_col).alias("place"))
    dealt = rows.repartitionById(parts, stretch(rows, "place", parts)).sortWithinPartitions("place", "text").select("id", "text")
    files = map_batches(dealt, work, "content binary")
    # Spark's text writer copies the bytes as they are and ends the record with a line feed.
    files.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder: ``doc_id``, ``start`` (ids before it in the corpus), ``n_tokens`` and ``ids_crc32``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)

    def sizes(batches: Batches) -> Batches:
        for batch in batches:
            heads = [place_and_size(head.as_py()) for head in batch.column(1)]
            part, shard, size = zip(*heads) if heads else ((),) * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in (part, shard, size))], ["path", "part", "shard", "size"])

    def work(batches: Batches) -> Batches:
        for batch in batches:
            for content, start in zip(batch.column(0), batch.column(1).to_pylist()):
                file = TokenFile(content.as_buffer())
                ends = file.ends.all()
                first = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(file.ids[a:b].astype("<u4")) for a, b in zip(first.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(file.names(), pa.int64()), pa.array(first + start),
                    pa.array(ends - first), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    table = f"{work_dir(spark)}/token_file_sizes/{run_id()}"
    map_batches(files.select("path", F.substring("content", 1, HEADER.size)), sizes, "path string, part long, shard long, size long").write.parquet(table)
    heads = spark.read.parquet(table)
    before = lambda order: F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = heads.groupBy("part").agg(F.sum("size").alias("size")).select("part", before(Window.orderBy("part")).alias("parts"))
    starts = heads.withColumn("start", before(Window.partitionBy("part").orderBy("shard"))).join(parts, "part").select("path", (F.col("start") + F.col("parts")).alias("start"))
    located = files.select("path", "content").join(per_file_side(starts), "path").select("content", "start")
    return map_batches(located, work, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, end: int = 1) -> DataFrame:
    """Write all documents' ids, then read every document back from the files."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = f"{work_dir(spark)}/token_files/{run_id()}"
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder, tokenizer, end)
    return read_token_files(spark, folder)
