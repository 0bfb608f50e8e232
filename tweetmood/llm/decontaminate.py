"""Benchmark passages in documents, also edited ones.

Edits shift all later characters, so passages cannot be compared place by
place.  But edits spread over a passage leave some runs of bytes whole.  For
each benchmark item the longest run length is chosen that a passage with the
most edits allowed still holds with the probability ``RECALL``; every place
where a document shares such a run with an item, from anywhere in the item, is
looked at.  Places where the surrounding 64 bytes are too different are left
out, the others are verified by their exact edit distance.

Texts are compared by their words, lower-cased (A-Z) and joined by one blank.
Defined results: null or empty texts and items match nothing, nor do items of
a single word; a document that holds an item several times gives one row, with
the least distance found.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetmood.llm.ragged import Words, blocks, byte_set, joined_words, lower_ascii, text_bytes
from tweetmood.llm.workers import Batches, Shared, map_batches

#: Edits allowed, as a share of the item's length.
EDITS = 0.2
#: Share of the passages with that many edits, at random places, that must share a run with their item.
RECALL = 0.95
#: Run lengths to choose from, in bytes.
RUNS = (3, 4, 5, 6, 7, 8, 10, 12)
#: Bytes around a shared run that are compared first, and the edits allowed there: edits are not spread evenly.
PART, PART_EDITS = 64, 0.36
#: Bytes that edits may shift a part by.
SHIFT = 12
#: Shared runs that are looked at together.
TOGETHER = 1 << 16
#: Bytes of items that are broadcast at once; a larger benchmark takes several passes.
ITEM_BYTES = 8 << 20

_WORD = byte_set((48, 57), (65, 90), (97, 122), (128, 255))
_FOLD = lower_ascii()
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def run_probability(size: int, run: int, edits: float = EDITS) -> float:
    """How likely ``size`` bytes, each edited with probability ``edits``, hold ``run`` whole ones in a row."""
    none = [1.0] * run + [1 - (1 - edits) ** run]  # the probability that the first n bytes hold no such run
    for n in range(run + 1, size + 1):
        none.append(none[-1] - edits * (1 - edits) ** run * none[n - run - 1])
    return 1 - none[size]


def _runs(data: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, a number for the run that begins at each byte."""
    padded = data.tobytes() + bytes(16)
    eight = np.ndarray(len(data) + 8, "<u8", padded, strides=(1,)).copy()
    for length in lengths:
        if length > 8:
            keys = eight[: len(data)] * _FACTOR + eight[length - 8 : len(data) + length - 8]
        else:
            keys = eight[: len(data)] << np.uint64(64 - 8 * length)
        yield length, keys * _FACTOR


def edit_distance_within(item: bytes, text: bytes) -> int:
    """The least edit distance between an item and any part of a text (bit-parallel, one step for each byte)."""
    size, full = len(item), (1 << len(item)) - 1
    places: dict[int, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    up, down, distance, top = full, 0, size, 1 << (size - 1)
    best = size
    for c in text:
        same = places.get(c, 0)
        meet = same | down
        carry = ((same & up) + up ^ up) | same
        right, left = down | full & ~(carry | up), up & carry
        if right & top:
            distance += 1
        elif left & top:
            distance -= 1
            if distance < best:
                best = distance
        right <<= 1
        up, down = left << 1 & full | full & ~(meet | right), right & meet
    return best


class Items:
    """Benchmark items, and where each run of bytes occurs in them."""

    def __init__(self, items: list[tuple[int, str]]):
        self.names, self.texts = [], []
        for name, text in items:
            raw = np.frombuffer((text or "").encode(), np.uint8)
            words = Words(raw, np.array([0, len(raw)]), _WORD, _FOLD)
            if len(words.start) > 1:
                self.names.append(name)
                self.texts.append(joined_words(words, _WORD, _FOLD)[0].tobytes().rstrip(b" "))

        sizes = {len(text) for text in self.texts}
        chosen = {size: max((run for run in RUNS if run_probability(size, run) >= RECALL), default=RUNS[0]) for size in sizes}
        # Parts overlap by half, so that each run lies in one of them as a whole.
        starts = [sorted({*range(0, max(len(text) - PART, 0), PART // 2), max(len(text) - PART, 0)}) for text in self.texts]
        self._first_part = np.cumsum([0, *map(len, starts)])
        self._part_start = np.array([start for own in starts for start in own], np.int64)
        self._part_size = np.array([min(PART, len(text)) for text, own in zip(self.texts, starts) for _ in own], np.int64)
        self._part_item = np.repeat(np.arange(len(self.texts)), np.diff(self._first_part))
        # Which places of a part hold a byte; bytes with the same last 5 bits count as equal here.
        self._places = np.zeros((len(self._part_start), 32), np.uint64)
        for part, (item, start) in enumerate(zip(self._part_item.tolist(), self._part_start.tolist())):
            codes = np.frombuffer(self.texts[item][start : start + PART], np.uint8) & 31
            np.bitwise_or.at(self._places[part], codes, np.uint64(1) << np.arange(len(codes), dtype=np.uint64))

        self._known = {}  # run length: (which leading bits occur, keys ascending, part and place in the item of each)
        for run in sorted(set(chosen.values())):
            keys, parts, places = [], [], []
            for item, text in enumerate(self.texts):
                if chosen[len(text)] == run:
                    at = np.arange(len(text) - run + 1)
                    own = np.array(starts[item])
                    middle = np.clip(at + run // 2 - PART // 2, 0, own[-1])
                    keys.append(next(_runs(np.frombuffer(text, np.uint8), [run]))[1][: len(at)])
                    parts.append(self._first_part[item] + np.abs(middle[:, None] - own).argmin(axis=1))
                    places.append(at)
            keys, parts, places = map(np.concatenate, (keys, parts, places))
            order = np.argsort(keys, kind="stable")
            leading = np.zeros(1 << 20, bool)
            leading[(keys >> np.uint64(44)).astype(np.int64)] = True
            self._known[run] = leading, keys[order], parts[order], places[order]

    def _near(self, codes: np.ndarray, start: np.ndarray, part: np.ndarray) -> np.ndarray:
        """Which parts are similar to the text around where they would start (bit-parallel, all at once)."""
        one, size = np.uint64(1), self._part_size[part]
        top = (size - 1).astype(np.uint64)
        up, down = np.full(len(part), ~np.uint64(0)), np.zeros(len(part), np.uint64)
        distance, best = size.copy(), size.copy()
        at, rows, places = start + self._part_start[part] - SHIFT, part * 32, self._places.ravel()
        for step in range(int(size.max()) + 2 * SHIFT):
            same = places[rows + codes[np.clip(at + step, 0, len(codes) - 1)]]
            meet = same | down
            carry = ((same & up) + up ^ up) | same
            right, left = down | ~(carry | up), up & carry
            distance += (right >> top & one).view(np.int64) - (left >> top & one).view(np.int64)
            np.minimum(best, distance, out=best)
            right <<= one
            up, down = left << one | ~(meet | right), right & meet
        return best <= PART_EDITS * size

    def _candidates(self, joined: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
        """Rows of text, item and where in the block the item would start."""
        codes = (joined & 31).astype(np.int64)
        for run, keys in _runs(joined, list(self._known)):
            leading, known, parts, places = self._known[run]
            here = np.flatnonzero(leading[(keys >> np.uint64(44)).astype(np.int64)])
            low = np.searchsorted(known, keys[here])
            same = known[np.minimum(low, len(known) - 1)] == keys[here]
            here, low = here[same], low[same]
            counts = np.searchsorted(known, keys[here], side="right") - low
            ends = np.cumsum(counts)
            first = 0
            while first < len(here):
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + TOGETHER)))
                own = counts[first:last]
                nth = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
                row = np.repeat(low[first:last], own) + nth
                at = np.repeat(here[first:last], own)
                start, part = at - places[row], parts[row]
                # Neighbouring runs of one passage tell the same.
                _, kept = np.unique((start + (1 << 30)) * len(self._part_start) + part, return_index=True)
                at, start, part = at[kept], start[kept], part[kept]
                near = self._near(codes, start, part)
                text = np.searchsorted(bounds, at[near], side="right") - 1
                yield np.column_stack([text, self._part_item[part[near]], start[near]])
                first = last

    def find(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
        """(text, item, distance) for each item found in a block of texts."""
        words = Words(data, offsets, _WORD, _FOLD)
        if len(words.start) < 2 or not self.names:
            return []
        joined, moved = joined_words(words, _WORD, _FOLD)
        bounds = moved[words.offsets]
        candidates = np.concatenate([np.zeros((0, 3), np.int64), *self._candidates(joined, bounds)])
        spans: list[list[int]] = []  # text, item, first and last start of candidates close together
        for text, item, start in np.unique(candidates, axis=0).tolist():
            if spans and spans[-1][:2] == [text, item] and start - spans[-1][3] <= len(self.texts[item]):
                spans[-1][3] = start
            else:
                spans.append([text, item, start, start])
        found: dict[tuple[int, int], int] = {}
        for text, item, first, last in spans:
            passage = self.texts[item]
            limit = int(EDITS * len(passage))
            if found.get((text, item), limit + 1) > 0:
                low, high = max(first - limit, bounds[text]), min(last + len(passage) + limit, bounds[text + 1])
                distance = edit_distance_within(passage, joined[low:high].tobytes())
                if distance <= min(limit, found.get((text, item), limit)):
                    found[text, item] = distance
        return [(text, item, distance) for (text, item), distance in found.items()]


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row for each document and benchmark item it holds: both ids, ``edits`` and ``item_length``."""
    spark = docs.sparkSession
    known = items.select(F.col(item_id_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    parts = 1 + (known.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, item long, edits int, item_length int"

    def search(part: int) -> DataFrame:
        own = known.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).distinct().collect()
        shared = Shared(spark, Items, [tuple(r) for r in own], uuid.uuid4().hex)

        def work(batches: Batches) -> Batches:
            look = shared.get()
            for batch in batches:
                data, offsets = text_bytes(batch.column(1))
                for first, last in blocks(offsets):
                    if hits := look.find(data, offsets[first : last + 1]):
                        texts, found, edits = zip(*hits)
                        yield pa.RecordBatch.from_arrays([
                            batch.column(0).take(pa.array([first + t for t in texts], pa.int64())),
                            pa.array([look.names[i] for i in found], pa.int64()), pa.array(edits, pa.int32()),
                            pa.array([len(look.texts[i]) for i in found], pa.int32())], ["id", "item", "edits", "item_length"])

        return map_batches(rows, work, schema)

    found = search(0)
    for part in range(1, parts):
        found = found.union(search(part))
    return found.withColumnsRenamed({"id": id_col, "item": item_id_col})


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, and with how many edits."""
    return find_items(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
