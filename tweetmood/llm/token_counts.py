"""Token counts of whole texts under a SentencePiece BPE model, without building the tokens.

Texts are cut before each run of blanks; no vocabulary entry reaches across
such a border, so each piece is merged on its own.  The pieces not seen before
are laid out as one ragged array of symbols.  In each round every piece joins
its best-ranked pair, all pieces at once, until nothing can be joined; what
counts is how many symbols survive.  A character outside the vocabulary counts
as its UTF-8 bytes.

Defined results: a null or empty text has 0 bytes and 0 tokens; the strings of
control symbols inside a text are ordinary text.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetmood.llm.ragged import blocks, text_bytes
from tweetmood.llm.workers import Batches, Remembered, map_batches, shared_file

PIECES = re.compile(r" *[^ ]+| +")
BLANK = "▁"

_NEVER = np.iinfo(np.int32).max


class PieceModel:
    """The vocabulary as arrays: a symbol for each character, and the symbol and rank of each pair."""

    def __init__(self, file: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=file)
        if model.normalize(" a  Äﬁ\t") != f"{BLANK * 2}a{BLANK * 2}Äﬁ\t":
            raise ValueError("a model that keeps text as it is and puts one blank before it is needed")
        plain = [i for i in range(model.get_piece_size())
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        pieces = {model.id_to_piece(i).replace(BLANK, " "): model.get_score(i) for i in plain}
        if any(re.search("[^ ] ", piece) for piece in pieces):
            raise ValueError("a vocabulary entry reaches across a blank")
        order = sorted(pieces, key=lambda piece: -pieces[piece])
        symbol = {piece: i for i, piece in enumerate(order)}  # the lower, the sooner it is joined
        self.size = len(order)

        self.symbol = np.full(0x110000, -4, np.int32)  # outside the vocabulary: minus the number of bytes
        self.symbol[:0x10000], self.symbol[:0x800], self.symbol[:0x80] = -3, -2, -1
        pairs = {}
        for piece, i in symbol.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
            for cut in range(1, len(piece)):
                if piece[:cut] in symbol and piece[cut:] in symbol:
                    pairs[symbol[piece[:cut]] * self.size + symbol[piece[cut:]]] = i
        self._keys = np.array(sorted(pairs), np.int64)
        self._joined = np.array([pairs[k] for k in self._keys.tolist()], np.int32)

        # Joining one pair can make a still better one with what follows.  Such a pair is
        # joined at places further apart than an entry is long, so the order doesn't matter.
        self._alone = np.zeros(self.size, bool)
        self._alone[[symbol[p[:k]] for p in order for k in range(2, len(p)) if symbol.get(p[:k], -1) > symbol[p]]] = True
        self._longest = max(map(len, order))
        self._known = Remembered()

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbol that each pair joins to, or _NEVER."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where((self._keys[at] == keys) & (left >= 0) & (right >= 0), self._joined[at], _NEVER)

    def merge(self, pieces: list[str]) -> np.ndarray:
        """The number of tokens of each piece; none may be empty."""
        symbols = self.symbol[np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), np.uint32)]
        owner = np.repeat(np.arange(len(pieces)), np.fromiter(map(len, pieces), np.int64, len(pieces)))
        counts = np.zeros(len(pieces), np.int64)
        joined = np.full(len(symbols), _NEVER, np.int32)  # what each symbol and the next one join to
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        joined[inner] = self._pairs(symbols[inner], symbols[inner + 1])
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            sizes = np.diff(np.append(first, len(owner)))
            best = np.minimum.reduceat(joined, first)
            over = np.repeat(best == _NEVER, sizes)
            if over.any():
                counts += np.bincount(owner[over], np.maximum(1, -symbols[over]), len(pieces)).astype(np.int64)
                symbols, owner, joined = symbols[~over], owner[~over], joined[~over]
                first, sizes, best = None, sizes[best != _NEVER], best[best != _NEVER]
                if not len(symbols):
                    break
            at = np.flatnonzero(joined == np.repeat(best, sizes))
            gap = np.diff(at, prepend=-_NEVER)
            same = np.concatenate([[False], owner[at[1:]] == owner[at[:-1]]])
            run = np.flatnonzero(~(same & (gap == 1)))  # of overlapping pairs, every other one is joined
            place = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
            at = at[np.where(self._alone[joined[at]], ~same | (gap > self._longest), place % 2 == 0)]

            symbols[at] = joined[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))  # where the joined symbols are once their right halves are gone
            symbols, owner, joined = symbols[keep], owner[keep], joined[keep]
            for left in (at, at[at > 0] - 1):
                right = np.minimum(left + 1, len(owner) - 1)
                inside = (right > left) & (owner[left] == owner[right])
                joined[left] = np.where(inside, self._pairs(symbols[left], symbols[right]), _NEVER)
        return counts

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text."""
        cut = [PIECES.findall(" " + text.replace(BLANK, " ")) if text else [] for text in texts]
        known = self._known
        known.settle()
        new = list(set().union(*cut).difference(known))
        if new:
            known.add(new, self.merge(new).tolist())
        return [sum(map(known.__getitem__, pieces)) for pieces in cut]


def count_tokens(df: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` and ``n_tokens`` of every text; ``model_file`` is a path on the driver."""
    model = shared_file(df.sparkSession, model_file, PieceModel)

    def count(batches: Batches) -> Batches:
        pieces = model.get()
        for batch in batches:
            _, offsets = text_bytes(batch.column(1))
            for first, last in blocks(offsets):
                tokens = pieces.count(batch.column(1)[first:last].to_pylist())
                sizes = pa.array(np.diff(offsets[first : last + 1]))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], sizes, pa.array(tokens, pa.int64())], ["id", "n_bytes", "n_tokens"])

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return map_batches(rows, count, schema).withColumnRenamed("id", id_col)


def token_budget_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over a context of ``limit`` tokens."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), model)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
