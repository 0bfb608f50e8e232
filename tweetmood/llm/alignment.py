"""Which tokens of two tokenizers cover the same bytes of a text, and how often over a corpus.

Moving embeddings or log-probabilities from one vocabulary to another needs
to know which tokens stand for each other.  Both tokenizers' tokens tile the
same bytes, so they are aligned by walking through both lists at once: the two
current tokens overlap and are *linked*; the one that ends first makes way for
the next, and where both end together there is a *cut*.  The tokens between
two cuts form a group, the smallest piece that both vocabularies can spell.

The walk runs in lockstep: texts are laid out in lanes of a few words, a state
vector holds each lane's two positions, and every step moves all lanes at
once, drops those that have ended and emits a link for each of the others.

The first tokenizer (byte-level BPE) reads a blank and the text; the second
(SentencePiece BPE) puts that blank there itself.  Strings of special tokens
inside a text are ordinary text.

Defined results: a text that is null or empty, or that one of the tokenizers
does not give back byte for byte (SentencePiece turns U+2581 into a blank), has
no tokens, groups or links.  Repeated rows count each time.
"""

from __future__ import annotations

import os
import re
from array import array
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from tokenizers import Tokenizer

from tweetmood.llm.bpe import OTHER_SPACE, PRE_TOKENS, byte_alphabet
from tweetmood.llm.ragged import blocks, text_bytes
from tweetmood.llm.workers import Batches, Remembered, Shared, map_batches
from tweetmood.store import run_id, work_dir

#: Words in a lane.
LANE = 48
#: Pairs whose counts are broadcast; rarer ones are joined with a shuffle.
FREQUENT_PAIRS = 1_000_000

#: A blank behind anything but white space starts a new token in both vocabularies.
BORDER = re.compile(r"(?<=[\S\x1c-\x1f]) ")

BLANK = "\u2581"  # what SentencePiece writes for a blank; in a text it comes back as one
PROBE = " a  \u00c4\ufb01\t\u3000\n"


def words_of(text: str) -> list[str]:
    """The text cut at its borders, each without the blank that it begins with."""
    words = text.split(" ")
    if "" in words or any(f"{c} " in text for c in OTHER_SPACE if c in text):
        return BORDER.split(text)
    return words


class TokenizerPair:
    """Both tokenizers and what each token is in bytes."""

    def __init__(self, files: tuple[bytes, bytes]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core already
        self._a = Tokenizer.from_buffer(files[0])
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_proto=files[1])
        self._blank = self._b.piece_to_id(BLANK)
        alphabet, size = byte_alphabet(), self._a.get_vocab_size()
        special = self._a.get_added_tokens_decoder()
        entries = {i: bytes(map(alphabet.__getitem__, self._a.id_to_token(i))) for i in range(size) if i not in special}
        self._a_bytes = np.array([len(entries.get(i, b"")) for i in range(size)])
        self._fast_a = tiktoken.Encoding("first", pat_str=PRE_TOKENS.pattern, mergeable_ranks={entry: i for i, entry in entries.items()}, special_tokens={})
        pieces = [self._b.id_to_piece(i).replace(BLANK, " ") for i in range(self._b.get_piece_size())]
        if self._b.decode(self._b.encode(PROBE)) != PROBE or any(BORDER.search(piece) for piece in pieces):
            raise ValueError("a SentencePiece model is needed that keeps text as it is and has no entry across a blank")
        self._b_bytes = np.array([1 if self._b.is_byte(i) else len(piece.encode()) for i, piece in enumerate(pieces)])
        self.size = len(pieces)
        self._known_a, self._known_b = Remembered(), Remembered()

        digits = [str(i).encode() for i in range(max(size, self.size))]
        self._width = np.array([*map(len, digits)])
        room = int(self._width.max()) + 1  # one more for the mark behind a number
        self._digits = np.frombuffer(b"".join(d.ljust(room) for d in digits), np.uint8).reshape(-1, room)

    def _learn(self, words: set[str]) -> None:
        """Encode words not seen before."""
        new = list(words.difference(self._known_a))
        self._known_b.add(new, [array("i", ids or [self._blank]).tobytes() for ids in self._b.encode(new, num_threads=1)])  # the library takes "" as no text
        # White space at a word's edge could join with a neighbour's; all others are encoded as one text.
        alone = [w for w in new if not w or w[0].isspace() or w[-1].isspace()]
        self._known_a.add(alone, [array("i", e.ids).tobytes() for e in self._a.encode_batch_fast([f" {w}" for w in alone], add_special_tokens=False)])
        joined = list(set(new).difference(alone)) if alone else new
        if joined:
            ids = np.array(self._fast_a.encode_ordinary(" " + " ".join(joined)), np.int32)
            ends = np.cumsum([len(w.encode()) + 1 for w in joined])
            bounds = 4 * np.searchsorted(np.cumsum(self._a_bytes[ids]), np.concatenate([[0], ends]), side="right")
            packed = ids.tobytes()
            self._known_a.add(joined, [packed[i:j] for i, j in pairwise(bounds.tolist())])

    def align(self, texts: list[str | None]) -> dict[str, np.ndarray]:
        """Counts, groups as text, and the distinct linked pairs with their numbers, of each text."""
        cut = [words_of(text) if text and BLANK not in text else [] for text in texts]
        self._learn(set().union(*cut))
        a, b = self._known_a, self._known_b
        lanes = [(i, b"".join(map(a.__getitem__, some)), b"".join(map(b.__getitem__, some))) for i, words in enumerate(cut) for some in batched(words, LANE)]
        a.settle(b)
        text = np.array([i for i, _, _ in lanes], np.int64)
        ids = [np.frombuffer(b"".join(column), np.int32) for column in ([x for _, x, _ in lanes], [x for _, _, x in lanes])]
        sizes = [np.array([len(lane[side]) // 4 for lane in lanes], np.int64) for side in (1, 2)]

        return self._counted(len(texts), text, ids, sizes)

    def _counted(self, texts: int, text: np.ndarray, ids: list[np.ndarray], sizes: list[np.ndarray]) -> dict[str, np.ndarray]:
        a, b = ids
        links, cuts = lockstep(np.cumsum(self._a_bytes[a]), np.cumsum(self._b_bytes[b]), *sizes)
        text_a = np.repeat(text, sizes[0])
        n_a, n_b = (np.bincount(text, n, texts).astype(np.int64) for n in sizes)

        keys = (text_a[links[0]] << 40) + a[links[0]].astype(np.int64) * self.size + b[links[1]]
        keys.sort()
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        owner = keys[first] >> 40
        out = {
            "n_a": n_a, "n_b": n_b,
            "n_groups": np.bincount(text_a[cuts[0]], minlength=texts), "n_links": np.bincount(text_a[links[0]], minlength=texts),
            "pairs": keys[first] & ((1 << 40) - 1), "times": np.diff(np.append(first, len(keys))).astype(np.int32),
            "pair_ends": np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=texts))]),
        }
        return out | self._written(a, b, cuts, n_a + n_b)

    def _written(self, a: np.ndarray, b: np.ndarray, cuts: np.ndarray, tokens: np.ndarray) -> dict[str, np.ndarray]:
        """Every text's groups as bytes: ``a1,a2|b1;a3|b2,b3``."""
        group_a, group_b = np.diff(cuts, axis=1, prepend=-1)  # tokens of each group
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(cuts[1] + 1 - group_b, group_a)] = a
        order[np.arange(len(b)) + np.repeat(cuts[0] + 1, group_b)] = b
        marks = np.full(len(order), ord(","), np.uint8)
        ends = cuts[0] + cuts[1] + 1  # the place of each group's last token
        marks[ends - group_b] = ord("|")
        marks[ends] = ord(";")
        width = self._width[order]
        table = self._digits[order]
        table[np.arange(len(order)), width] = marks
        width += 1
        last = np.cumsum(tokens)[tokens > 0] - 1
        width[last] -= 1
        sums = np.concatenate([[0], np.cumsum(width)])
        return {"written": table[np.arange(table.shape[1]) < width[:, None]], "written_ends": sums[np.concatenate([[0], np.cumsum(tokens)])]}


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (in no order) and cuts (ascending) as positions in both token lists.

    ``ends`` are the tokens' ends in bytes over all lanes; ``sizes`` are each lane's numbers of tokens.
    """
    stop = np.cumsum(sizes_a)
    state = np.stack([stop - sizes_a, np.cumsum(sizes_b) - sizes_b])
    links, cuts = [np.zeros((2, 0), np.int64)], [np.zeros((2, 0), np.int64)]
    going = sizes_a > 0
    state, stop = state[:, going], stop[going]
    while len(stop):
        links.append(state)
        a, b = ends_a[state[0]], ends_b[state[1]]
        together = a == b
        cuts.append(state[:, together])
        state = state + np.stack([a <= b, b <= a])
        going = state[0] < stop
        if not going.all():
            state, stop = state[:, going], stop[going]
    cuts = np.concatenate(cuts, axis=1)
    return np.concatenate(links, axis=1), cuts[:, np.argsort(cuts[0])]


def align_tokens(df: DataFrame, tokenizer: str, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Both tokenizers' tokens of every text, aligned; the files are paths on the driver.

    Returns ``id_col``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` (for example
    ``262,1|278;9|5,6``: ids of both sides, group by group) and the distinct linked ``pairs`` with
    how many ``times`` each occurs.  A pair is ``a * size + b``; :func:`pair_size` gives the size.
    """
    with open(tokenizer, "rb") as a, open(model_file, "rb") as b:
        files = a.read(), b.read()
    pair = Shared(df.sparkSession, TokenizerPair, files, f"{tokenizer} {model_file} {len(files[0])} {len(files[1])}")
    names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]

    def work(batches: Batches) -> Batches:
        both = pair.get()
        for batch in batches:
            _, offsets = text_bytes(batch.column(1))
            for first, last in blocks(offsets):
                found = both.align(batch.column(1)[first:last].to_pylist())
                groups = pa.Array.from_buffers(pa.string(), last - first, [None, pa.py_buffer(found["written_ends"].astype(np.int32)), pa.py_buffer(found["written"])])
                ends = pa.array(found["pair_ends"], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], *(pa.array(found[n].astype(np.int64)) for n in names[1:5]), groups,
                     *(pa.ListArray.from_arrays(ends, pa.array(found[n])) for n in names[6:])], names)

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = ", ".join(f"{n} long" for n in names[1:5])
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {counts}, groups string, pairs array<long>, times array<int>"
    return map_batches(rows, work, schema).withColumnRenamed("id", id_col)


def pair_size(model_file: str) -> int:
    """What a pair's first id is multiplied by."""
    return sentencepiece.SentencePieceProcessor(model_file=model_file).get_piece_size()


def pair_counts(aligned: DataFrame, size: int) -> DataFrame:
    """``pair``, its number of links in all texts, and whether no other ``a`` is linked more often with its ``b``."""
    links = aligned.select(F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    counts = links.groupBy("pair").agg(F.sum("times").alias("count"))
    same_b = Window.partitionBy(F.col("pair") % size)  # at most the first vocabulary's entries
    return counts.withColumn("best", F.col("count") == F.max("count").over(same_b))


def with_support(aligned: DataFrame, counts: DataFrame, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Add ``n_best`` (links that are their ``b``'s most frequent ones) and ``count_sum`` (over links) to saved rows.

    Counts of the most frequent pairs, at most ``frequent``, are broadcast.  The others have few links each, so
    they are joined by pair without a hot key.  Both tables must be stored ones, with a ``row`` number in ``aligned``.
    """
    spark, bar = aligned.sparkSession, 0
    while counts.where(F.col("count") > bar).count() > frequent:
        bar = max(2 * bar, 1)
    table = counts.where(F.col("count") > bar).orderBy("pair").toArrow()
    known = spark.sparkContext.broadcast([np.asarray(table[c].combine_chunks().cast(t)) for c, t in (("pair", pa.int64()), ("count", pa.int64()), ("best", pa.int8()))])
    names = [*aligned.columns, "n_best", "count_sum", "rare"]
    at = aligned.columns.index("pairs"), aligned.columns.index("times")

    def work(batches: Batches) -> Batches:
        pairs, counted, best = known.value
        for batch in batches:
            lists, times = batch.column(at[0]), np.asarray(batch.column(at[1]).flatten()).astype(np.int64)
            ends, own = np.asarray(lists.value_lengths()), np.asarray(lists.flatten())
            owner, n = np.repeat(np.arange(len(ends)), ends), len(ends)
            place = np.minimum(np.searchsorted(pairs, own), max(len(pairs) - 1, 0))
            found = pairs[place] == own if len(pairs) else np.zeros(len(own), bool)
            total, top = np.zeros(n, np.int64), np.zeros(n, np.int64)
            np.add.at(total, owner[found], (counted[place[found]] * times[found]))
            np.add.at(top, owner[found], best[place[found]] * times[found])
            rare = np.concatenate([[0], np.cumsum(np.bincount(owner[~found], minlength=n))])
            left = pa.StructArray.from_arrays([pa.array(own[~found]), pa.array(times[~found])], ["pair", "times"])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(top), pa.array(total), pa.ListArray.from_arrays(pa.array(rare, pa.int32()), left)], names)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema.fields)
    scored = map_batches(aligned, work, f"{fields}, n_best long, count_sum long, rare array<struct<pair: long, times: long>>")
    if not bar:
        return scored.drop("rare")
    rare = scored.select("row", F.inline("rare")).join(counts.where(F.col("count") <= bar), "pair")
    rare = rare.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("__best"), F.sum(F.col("count") * F.col("times")).alias("__sum"))
    more = lambda name, extra: (F.col(name) + F.coalesce(extra, F.lit(0))).alias(name)
    return scored.join(rare, "row", "left").select(*aligned.columns, more("n_best", F.col("__best")), more("count_sum", F.col("__sum")))


def alignment_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align two public tokenizers over all documents; how many links agree with the corpus's most frequent ones."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    model = os.path.join(folder, "piece_bpe_32k.model")
    aligned = align_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"), model)
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    digests = aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links", digest.alias("groups_sha256"), "pairs", "times")
    work = f"{work_dir(spark)}/alignment/{run_id()}"
    digests.write.option("compression", "zstd").parquet(f"{work}/texts")
    digests = spark.read.schema(digests.schema).parquet(f"{work}/texts")
    counts = pair_counts(digests, pair_size(model))
    counts.write.parquet(f"{work}/pairs")
    scored = with_support(digests, spark.read.schema(counts.schema).parquet(f"{work}/pairs"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
