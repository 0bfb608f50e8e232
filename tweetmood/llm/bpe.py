"""Byte-level BPE encoding and decoding of whole texts.

Encoding looks up the longest vocabulary entry at every position of a
pre-token with one Aho-Corasick pass, then walks through the pre-token taking
the longest entry that may follow the previous one, and steps back when none
fits.  Two tokens may stand side by side if merging their joined bytes would
never join across their border; the answers are kept in a table.  The result
is that of applying the merges in order, in time linear in the text.

Decoding copies each token's bytes out of one array through an offset table.

Defined results: a null text is an empty text and has no tokens; null ids
decode to an empty text; bytes that are not UTF-8 decode to U+FFFD.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetmood.llm.ragged import blocks, text_bytes
from tweetmood.llm.workers import Batches, map_batches, shared_file

#: How byte-level tokenizers cut text before merging.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: White space in the sense of the pattern above, without the blank.
OTHER_SPACE = [chr(c) for c in (*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]

#: Token pairs whose answer a worker remembers; beyond that it starts anew, which only costs time.
PAIRS = 400_000


class Pieces(dict):
    """Maps a piece of text to the packed ids of ``before`` + piece, made when first asked for.

    Short pieces are remembered, within a limit in bytes; beyond it, it starts anew.
    """

    LIMIT = 48 << 20
    LONGEST = 40  # characters; longer pieces hardly ever come again
    ENTRY = 240  # bytes that an entry takes besides its characters and ids

    def __init__(self, encode: Callable[[str], bytes], before: str):
        super().__init__()
        self._encode, self._before, self._bytes = encode, before, 0

    def __missing__(self, piece: str) -> bytes:
        packed = self._encode(self._before + piece)
        if len(piece) <= self.LONGEST:
            if self._bytes > self.LIMIT:
                self.clear()
                self._bytes = 0
            self._bytes += self.ENTRY + len(piece) + len(packed)
            self[piece] = packed
        return packed


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves; the rest follow from U+0100 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """A byte-level BPE vocabulary with its merges; ids are packed as 32-bit integers."""

    def __init__(self, file: bytes):
        spec = json.loads(file)
        if spec["model"]["type"] != "BPE" or spec.get("normalizer") or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("a byte-level BPE tokenizer without normalizer is needed")
        alphabet = byte_alphabet()
        latin = lambda token: "".join(chr(alphabet[c]) for c in token)
        ids = {latin(token): i for token, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: np.int32(t["id"]).tobytes() for t in spec["added_tokens"]}
        self._cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

        size = 1 + max([*ids.values(), *(t["id"] for t in spec["added_tokens"])])
        self._rank, self._parts, self._joined = [-1] * size, [None] * size, {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = map(latin, pair.split(" ") if isinstance(pair, str) else pair)
            token = ids[left + right]
            self._joined[ids[left], ids[right]] = rank
            if self._parts[token] is None:
                self._rank[token], self._parts[token] = rank, (ids[left], ids[right])

        self._ids = ids
        self._length = [0] * size
        self._shorter = [None] * size  # the longest other entry that a token begins with
        self._matches = ahocorasick.Automaton()
        for token, i in ids.items():
            self._length[i] = len(token)
            self._matches.add_word(token, i)
            self._shorter[i] = next((ids[token[:k]] for k in range(len(token) - 1, 0, -1) if token[:k] in ids), None)
        self._matches.make_automaton()
        self._fits: dict[tuple[int, int], bool] = {}
        self._first, self._spaced = Pieces(self._encode_piece, ""), Pieces(self._encode_piece, " ")

        pieces = [b""] * size
        for token, i in ids.items():
            pieces[i] = token.encode("latin-1")
        for t in spec["added_tokens"]:
            pieces[t["id"]] = t["content"].encode()
        self._bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self._offsets = np.cumsum([0, *map(len, pieces)])

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives these two tokens.

        Undoes the merges on both sides from the last to the first and looks
        at each pair that then meets at the border: if that pair would have
        been joined before the merge just undone, the border would be gone.
        """
        before, rank = float("inf"), self._rank
        while True:
            if self._joined.get((left, right), float("inf")) < before:
                return False
            if rank[left] > rank[right]:
                before, left = rank[left], self._parts[left][1]
            elif rank[right] >= 0:
                before, right = rank[right] + 0.5, self._parts[right][0]  # at equal rank the border, further left, comes first
            else:
                return True

    def _encode_piece(self, piece: str) -> bytes:
        if piece[-1:] in (".", ",") and piece[1:-1].isalpha() and piece[0] == " ":  # a word, likely known, and a mark
            return self._spaced[piece[1:-1]] + self._first[piece[-1]]
        words = [piece] if piece.lstrip(" ").isalpha() and piece[1:2] != " " else PRE_TOKENS.findall(piece)
        ids = [i for word in words for i in self.encode_bytes(word.encode())]
        return array("i", ids).tobytes()

    def encode_bytes(self, word: bytes) -> list[int]:
        """The token ids of one pre-token."""
        text = word.decode("latin-1")
        if text in self._ids:
            return [self._ids[text]]
        longest: list[int | None] = [None] * len(text)
        length, fits = self._length, self._fits
        for end, token in self._matches.iter(text):
            longest[end + 1 - length[token]] = token  # later matches at a start are longer
        taken: list[int] = []
        dead: set[int] = set()  # positions from which no way leads on
        at, token = 0, longest[0]
        while True:
            while token is not None:
                if at + length[token] not in dead:
                    if not taken:
                        break
                    pair = (taken[-1], token)
                    fit = fits.get(pair)
                    if fit is None:
                        if len(fits) >= PAIRS:
                            fits.clear()
                        fit = fits[pair] = self._may_follow(*pair)
                    if fit:
                        break
                token = self._shorter[token]
            if token is None:
                dead.add(at)
                last = taken.pop()
                at -= length[last]
                token = self._shorter[last]
            else:
                taken.append(token)
                at += length[token]
                if at == len(text):
                    return taken
                token = longest[at]

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, packed; special tokens' strings in it are those tokens."""
        if self._cut is None or not any(s in text for s in self.special):
            return self._encode_plain(text)
        return b"".join(self.special[part] if part in self.special else self._encode_plain(part) for part in self._cut.split(text))

    def _encode_plain(self, text: str) -> bytes:
        """No pre-token goes on from a visible character to a blank, so texts are cut there and whole pieces looked up."""
        pieces = text.split(" ")
        edges = [c for c in OTHER_SPACE if c in text]
        if "" in pieces or any(f" {c}" in text or f"{c} " in text for c in edges):  # white space in a row: one pre-token may hold it
            return b"".join([self._first[word] for word in PRE_TOKENS.findall(text)])
        return self._first[pieces[0]] + b"".join(map(self._spaced.__getitem__, pieces[1:]))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Texts of ragged id lists: list i is ``ids[offsets[i]:offsets[i + 1]]``."""
        start = self._offsets[ids]
        sizes = self._offsets[ids + 1] - start
        ends = np.concatenate([[0], np.cumsum(sizes)])
        where = np.arange(ends[-1]) + np.repeat(start - ends[:-1], sizes)
        data, bounds = self._bytes[where], ends[offsets]
        texts = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1,
                                      [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            raw = data.tobytes()
            texts = pa.array([raw[a:b].decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:])], pa.large_string())
        return texts.cast(pa.string())


def bpe_encode(df: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every text: ``id_col`` and ``ids`` (array of int).

    ``tokenizer`` is the path of a byte-level BPE file on the driver.
    """
    model = shared_file(df.sparkSession, tokenizer, ByteBpe)

    def encode(batches: Batches) -> Batches:
        bpe = model.get()
        for batch in batches:
            _, offsets = text_bytes(batch.column(1))
            for first, last in blocks(offsets):
                packed = [bpe.encode(t) if t else b"" for t in batch.column(1)[first:last].to_pylist()]
                bounds = np.cumsum([0, *map(len, packed)], dtype=np.int64) // 4
                ids = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], ids], ["id", "ids"])

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, encode, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>").withColumnRenamed("id", id_col)


def bpe_decode(df: DataFrame, tokenizer: str, ids_col: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the text of each id list as column ``out``; all other columns stay."""
    model = shared_file(df.sparkSession, tokenizer, ByteBpe)
    at = df.columns.index(ids_col)

    def decode(batches: Batches) -> Batches:
        bpe = model.get()
        for batch in batches:
            lists = batch.column(at)
            if lists.null_count:
                lists = pa.array([x or [] for x in lists.to_pylist()], pa.list_(pa.int32()))
            bounds = np.asarray(lists.offsets, np.int64)
            ids = np.asarray(lists.values)
            for first, last in blocks(bounds, 1 << 18):
                own = bounds[first : last + 1]
                texts = bpe.decode(ids[own[0] : own[-1]], own - own[0])
                yield pa.RecordBatch.from_arrays([*(c[first:last] for c in batch.columns), texts], [*batch.schema.names, out])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    return map_batches(df, decode, f"{fields}, `{out}` string")


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; return counts and digests of the ids and of the decoded text."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe_encode(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer)
    return bpe_decode(encoded, tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
