"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Two documents link when their sets of n-grams overlap enough; the result is
the component of links that each document lies in.  The join is exact and
never lists all pairs of a group of copies:

1. Documents with the same set form a class; from here on only classes count.
2. n-grams get one global order, frequent ones last.  Of two sets similar
   enough, the first few n-grams (the *prefix*) have one in common, so classes
   meet under shared prefix n-grams.
3. Under each n-gram, every class picks the nearest one in another component
   (at first each class is its own), and those pairs are compared.  This joins
   large groups of copies in a few rounds.  Under an n-gram where a class had no
   other choice, it is not looked at again.
4. At last, all pairs still in different components are looked at where they
   meet, and those that a finer signature doesn't rule out are compared.

A pair is compared only if the classes' sizes and parity signatures, a lower
bound of how many n-grams differ, allow it to be similar.  It is looked at only
under n-grams that can be its first common one: those that come too late in
either set leave too few for the overlap.

A comparison is a prefix-tree join: the ordered sets to compare with one probe
form a tree, a walk through it counts the overlap of a common path once, and a
subtree is left as soon as what remains cannot reach the overlap needed.

Defined results: fewer than n words are one n-gram, the whole sequence; a
text without words, or null, has an empty set and links with nothing.  Sets
are compared by 64-bit hashes of their n-grams.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tweetmood.llm.ragged import Words, blocks, byte_set, lower_ascii, mix, text_bytes
from tweetmood.llm.workers import Batches, map_batches, ship_package
from tweetmood.store import run_id, work_dir

#: Words of an n-gram, and the least similarity in percent.
GRAM, PERCENT = 4, 85

#: An n-gram in more prefixes than this comes late in the order ...
FREQUENT = 8
#: ... if the list of such n-grams, which is broadcast, stays within this length; else the bar is raised.
LONGEST_LIST = 1_000_000

PARITY = [f"p{i}" for i in range(8)]  # columns of 64 cells each
#: Cells of the parity signature that a pair must pass before its sets are fetched.
FINE_CELLS = 4096
#: Ids that are broadcast to pick out texts; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000
#: Classes that one task compares under one n-gram; larger groups are dealt out as pairs of blocks.
GROUP = 4096
#: Rounds of picking the nearest before all remaining pairs are compared.
ROUNDS = 2
#: Sets that one task holds to compare with a probe.
TREE_SETS = 256

#: Pairs whose fine cells a task compares at once.
PAIRS_AT_ONCE = 16384

_WORD = ~byte_set((32, 32), (9, 13))
_FACTOR, _SALT = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def gram_sets(data: np.ndarray, offsets: np.ndarray, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """The sets of a block of texts: distinct hashes, ascending within each text, and the texts' offsets."""
    words = Words(data, offsets, _WORD, lower_ascii())
    hashes, sizes, texts = words.hash, np.diff(words.first), len(offsets) - 1
    owner = np.repeat(np.arange(texts), sizes)
    place = np.arange(len(hashes)) - np.repeat(words.first[:-1], sizes)
    left = np.repeat(sizes, sizes) - place  # words from here on
    grams = np.zeros(len(hashes), np.uint64)
    shifted = np.concatenate([hashes, np.zeros(gram, np.uint64)])
    for i in range(gram):
        factor = np.uint64(pow(_FACTOR, i + 1, 1 << 64))
        grams += np.where(left > i, (shifted[i : i + len(hashes)] + np.uint64(i + 1)) * factor, np.uint64(0))
    kept = (left >= gram) | (place == 0)
    grams, owner = mix(grams[kept]), owner[kept]
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    grams, owner = grams[fresh], owner[fresh]
    return grams, np.searchsorted(owner, np.arange(texts + 1))


def signatures(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(_SALT)), dtype=np.uint64)])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def parities(grams: np.ndarray, bounds: np.ndarray, bits: int = 64 * len(PARITY)) -> np.ndarray:
    """For each set, which of ``bits`` cells (a power of two) hold an odd number of its n-grams.

    Two sets differ in at least as many n-grams as their cells differ.
    """
    texts = len(bounds) - 1
    owner = np.repeat(np.arange(texts), np.diff(bounds))
    cells = np.bincount(owner * bits + (grams >> np.uint64(65 - bits.bit_length())).astype(np.int64), minlength=texts * bits) & 1
    return np.packbits(cells.reshape(texts, bits).astype(np.uint8), axis=1, bitorder="little").view(np.int64)


def prefixes(grams: np.ndarray, bounds: np.ndarray, late: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n-grams of each set, those in ``late`` (ascending) coming last, and their offsets."""
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    if len(late):
        is_late = late[np.minimum(np.searchsorted(late, grams), len(late) - 1)] == grams
        grams = grams[np.lexsort((grams, is_late, owner))]
    lengths = np.where(sizes > 0, sizes + (-percent * sizes) // 100 + 1, 0)  # size - ceil(percent of size) + 1
    kept = np.arange(len(grams)) - np.repeat(bounds[:-1], sizes) < np.repeat(lengths, sizes)
    return grams[kept], np.concatenate([[0], np.cumsum(lengths)])


def similar(probe: np.ndarray, sets: list[np.ndarray], percent: int) -> list[bool]:
    """Which sets overlap enough with the probe; all are ascending.

    Sorted sets are the paths of a prefix tree, walked in depth-first order:
    the overlap up to where a set leaves the previous one's path is known.
    """
    found = [False] * len(sets)
    path, overlaps, dead = np.zeros(0, np.uint64), np.zeros(1, np.int64), None
    for i in sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes()):
        own = sets[i]
        n = min(len(own), len(path))
        differs = np.flatnonzero(own[:n] != path[:n])
        common = int(differs[0]) if len(differs) else n
        needed = -(-percent * (len(own) + len(probe)) // (100 + percent))
        if dead is not None and common >= dead[0] and needed >= dead[1] and len(own) <= dead[2]:
            continue  # in a subtree that was left
        rest = own[common:]
        at = np.minimum(np.searchsorted(probe, rest), max(len(probe) - 1, 0))
        inside = probe[at] == rest if len(probe) else np.zeros(len(rest), bool)
        overlaps = np.concatenate([overlaps[: common + 1], overlaps[common] + np.cumsum(inside)])
        path, dead = own, None
        found[i] = bool(overlaps[-1] >= needed)
        if not found[i]:
            reach = overlaps + len(own) - np.arange(len(overlaps))  # if all that remains were shared
            below = np.flatnonzero(reach < needed)
            dead = (int(below[0]), needed, len(own)) if len(below) else None
    return found


def possible_pairs(run: np.ndarray, component: np.ndarray, size: np.ndarray, place: np.ndarray, parity: np.ndarray, percent: int, every: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows of the same run, in different components, that may be similar and first meet here.

    ``run`` ascends; ``place`` is that of the run's n-gram in each row's ordered set.  Unless ``every`` pair is asked for, each row has one with the nearest other.
    The third array tells how many possible partners the first row of each pair has.
    """
    firsts, seconds = [], []
    nearest, partner, partners = np.full(len(run), np.iinfo(np.int64).max), np.full(len(run), -1), np.zeros(len(run), np.int64)
    left, step = np.arange(len(run)), 0
    while len(left):
        step += 1
        left = left[left + step < len(run)]
        left = left[run[left] == run[left + step]]
        a, b = left, left + step
        fits = (component[a] != component[b]) & (100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b]))
        a, b = a[fits], b[fits]
        # If this is the first n-gram in common, all others come later in both sets.
        fits = np.minimum(size[a] - place[a], size[b] - place[b]) * (100 + percent) >= percent * (size[a] + size[b])
        a, b = a[fits], b[fits]
        differ = np.bitwise_count(parity[a] ^ parity[b]).sum(axis=1, dtype=np.int64)
        # The overlap must be percent * (n + m) / (100 + percent), so at most this share of n + m differs.
        fits = differ * (100 + percent) <= (100 - percent) * (size[a] + size[b])
        a, b, differ = a[fits], b[fits], differ[fits]
        partners[a] += 1
        partners[b] += 1
        if every:
            firsts.append(a)
            seconds.append(b)
            continue
        for own, other in ((a, b), (b, a)):
            nearer = differ < nearest[own]
            nearest[own[nearer]], partner[own[nearer]] = differ[nearer], other[nearer]
    if every:
        first, second = (np.concatenate(firsts), np.concatenate(seconds)) if firsts else (left, left)
    else:
        first = np.flatnonzero(partner >= 0)
        second = partner[first]
    return first, second, partners[first]


class ShingleJoin:
    """One run of the join over ``docs`` (``id`` and ``name``, both long, and ``text``); intermediate tables go to the shared work folder.

    A name is never null.
    """

    def __init__(self, docs: DataFrame, gram: int, percent: int):
        self.docs, self.gram, self.percent = docs, gram, percent
        self.spark = docs.sparkSession
        self.folder = f"{work_dir(self.spark)}/shingle_join/{run_id()}"
        self._steps = 0

    def _saved(self, df: DataFrame) -> DataFrame:
        """Write a table where every executor can read it, and go on from there."""
        self._steps += 1
        df.write.parquet(path := f"{self.folder}/{self._steps}")
        return self.spark.read.schema(df.schema).parquet(path)

    def _per_block(self, docs: DataFrame, make, schema: str) -> DataFrame:
        """``make`` applied to the sets of blocks of texts, with the column ``key`` at hand."""
        gram = self.gram

        def work(batches: Batches) -> Batches:
            for batch in batches:
                data, offsets = text_bytes(batch.column(1))
                for first, last in blocks(offsets):
                    grams, bounds = gram_sets(data, offsets[first : last + 1], gram)
                    columns = make(grams, bounds, batch.column(0)[first:last])
                    yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

        return map_batches(docs.select("key", "text"), work, schema)

    def signed(self) -> DataFrame:
        """Every document's id, set size, class and parities; its prefix in plain hash order."""
        none, percent = np.zeros(0, np.uint64), self.percent

        def make(grams, bounds, ids):
            first, at = prefixes(grams, bounds, none, percent)
            parity = parities(grams, bounds)
            return {"key": ids, "n": pa.array(np.diff(bounds)), "class": pa.array(signatures(grams, bounds)),
                    **{p: pa.array(parity[:, i].copy()) for i, p in enumerate(PARITY)},
                    "prefix": pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(first.view(np.int64)))}

        both = self.docs.select(F.struct("id", "name").alias("key"), "text")
        made = self._per_block(both, make, f"key struct<id: long, name: long>, n long, class long, {', '.join(f'{p} long' for p in PARITY)}, prefix array<long>")
        return self._saved(made.select("key.*", "n", "class", *PARITY, "prefix"))

    def _late(self, signed: DataFrame) -> np.ndarray:
        """The n-grams that many prefixes hold, ascending."""
        counts = signed.select(F.explode("prefix").alias("gram")).groupBy("gram").count().where(F.col("count") > FREQUENT)
        counts, bar = self._saved(counts), FREQUENT
        while counts.where(F.col("count") > bar).count() > LONGEST_LIST:
            bar *= 2
        table = counts.where(F.col("count") > bar).select("gram").toArrow()
        return np.sort(np.asarray(table["gram"].combine_chunks()).view(np.uint64))

    def meetings(self, signed: DataFrame) -> DataFrame:
        """(gram, class, place, size): classes under each prefix n-gram that several share, and its place in their ordered sets."""
        late, percent = self.spark.sparkContext.broadcast(self._late(signed)), self.percent

        def make(grams, bounds, ids):
            first, at = prefixes(grams, bounds, late.value, percent)
            names, sizes = signatures(grams, bounds), np.diff(at)
            fresh = np.zeros(len(names), bool)
            fresh[np.unique(names, return_index=True)[1]] = True  # copies within a block need not be shuffled
            kept = np.repeat(fresh, sizes)
            place = np.arange(len(first)) - np.repeat(at[:-1], sizes)
            return {"gram": pa.array(first.view(np.int64)[kept]), "class": pa.array(np.repeat(names, sizes)[kept]), "place": pa.array(place[kept])}

        # Dealt by n-gram, the rows need no other shuffle to be made distinct and counted.
        rows = self._per_block(self.docs.select(F.lit(0).alias("key"), "text"), make, "gram long, class long, place long").repartition("gram").distinct()
        together = Window.partitionBy("gram")
        rows = rows.select("gram", "class", "place", F.count("*").over(together).alias("size"))
        return self._saved(rows.where("size > 1"))

    def pairs(self, meetings: DataFrame, members: DataFrame, components: DataFrame | None, fine: DataFrame | None = None) -> DataFrame:
        """Rows of ``meetings`` with a class to compare them with (``other``): the nearest of another component, or all that ``fine`` cells allow.

        ``partners`` is how many classes the nearest was chosen from.
        """
        percent, every = self.percent, fine is not None
        known = members.select("class", F.col("n"), *PARITY)
        if every:
            known = known.join(fine, "class")
        if components is None:
            known = known.withColumn("component", F.col("class"))
        else:
            known = known.join(components, "class", "left").withColumn("component", F.coalesce("component", "class"))
        count = F.ceil(F.col("size") / GROUP).cast("int")
        own = F.pmod(F.hash("class"), count)
        blocks_of = F.transform(F.sequence(F.lit(0), count - 1), lambda other: F.least(own, other) * count + F.greatest(own, other))
        rows = (meetings.select("gram", "class", "place", "size", F.explode(F.when(F.col("size") <= GROUP, F.array(F.lit(0))).otherwise(blocks_of)).alias("part"))
                .join(known, "class").repartition("gram", "part").sortWithinPartitions("gram", "part")
                .select("gram", "part", "class", "place", "size", "component", "n", *PARITY, *["cells"] * every))

        def find(table: pa.Table) -> list[pa.RecordBatch]:
            column = lambda name: np.asarray(table[name].combine_chunks())
            gram, part, names = column("gram"), column("part"), column("class")
            run = np.concatenate([[0], np.cumsum((gram[1:] != gram[:-1]) | (part[1:] != part[:-1]))])
            a, b, partners = possible_pairs(run, column("component"), column("n"), column("place"), np.column_stack([column(p).view(np.uint64) for p in PARITY]), percent, every)
            if every:
                cells = np.asarray(table["cells"].combine_chunks().flatten()).view(np.uint64).reshape(len(names), -1)
                size, fits = column("n"), np.zeros(len(a), bool)
                for some in np.array_split(np.arange(len(a)), len(a) // PAIRS_AT_ONCE + 1):
                    differ = np.bitwise_count(cells[a[some]] ^ cells[b[some]]).sum(axis=1, dtype=np.int64)
                    fits[some] = differ * (100 + percent) <= (100 - percent) * (size[a[some]] + size[b[some]])
                a, b, partners = a[fits], b[fits], partners[fits]
            rows = table.select(["gram", "class", "place", "size"]).take(pa.array(a))
            return rows.append_column("other", pa.array(names[b])).append_column("partners", pa.array(partners)).to_batches()

        def work(batches: Batches) -> Batches:
            waiting = None
            for batch in batches:
                table = pa.Table.from_batches([batch]) if waiting is None else pa.concat_tables([waiting, pa.Table.from_batches([batch])])
                if table.num_rows:
                    gram, part = np.asarray(table["gram"].combine_chunks()), np.asarray(table["part"].combine_chunks())
                    ended = np.flatnonzero((gram != gram[-1]) | (part != part[-1]))  # the last group may go on
                    cut = int(ended[-1]) + 1 if len(ended) else 0
                    if cut:
                        yield from find(table.slice(0, cut))
                    waiting = table.slice(cut)
            if waiting is not None:
                yield from find(waiting)

        return self._saved(map_batches(rows, work, "gram long, class long, place long, size long, other long, partners long"))

    def _of_classes(self, classes: DataFrame, members: DataFrame, make, schema: str) -> DataFrame:
        """What ``make`` says of one text of each class."""
        names = self._saved(classes.join(members, "class").select("name").distinct())
        few = names.count() <= BROADCAST_IDS
        texts = self.docs.join(F.broadcast(names) if few else names, "name", "left_semi")
        return self._per_block(texts.select(F.lit(0).alias("key"), "text"), make, schema).dropDuplicates(["class"])

    def fine_parities(self, members: DataFrame) -> DataFrame:
        """(class, cells) of all members."""

        def make(grams, bounds, ids):
            cells = parities(grams, bounds, FINE_CELLS)
            at = np.arange(len(cells) + 1) * cells.shape[1]
            return {"class": pa.array(signatures(grams, bounds)), "cells": pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(cells.ravel()))}

        return self._saved(self._of_classes(members.select("class"), members, make, "class long, cells array<long>"))

    def links(self, pairs: DataFrame, members: DataFrame, fine: DataFrame) -> DataFrame:
        """Those pairs (class, hub) whose sets are similar; ``members`` has a document for each class."""
        percent = self.percent
        differ = F.aggregate(F.zip_with("cells", "hub_cells", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda sum_, n: sum_ + n)
        sized = fine.join(members.select("class", "n"), "class")
        other = sized.select(F.col("class").alias("hub"), F.col("cells").alias("hub_cells"), F.col("n").alias("m"))
        pairs = self._saved(pairs.join(sized, "class").join(other, "hub")
                            .where(differ * (100 + percent) <= (100 - percent) * (F.col("n") + F.col("m"))).select("class", "hub"))
        if pairs.isEmpty():
            return pairs

        def make(grams, bounds, ids):
            data = grams.tobytes()
            return {"class": pa.array(signatures(grams, bounds)), "grams": pa.array([data[8 * a : 8 * b] for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())}

        sets = self._of_classes(pairs.select("class").union(pairs.select("hub")).distinct(), members, make, "class long, grams binary")

        sizes = pairs.groupBy("hub").agg(F.ceil(F.count("*") / TREE_SETS).cast("int").alias("trees"))
        dealt = pairs.join(sizes, "hub").select("hub", F.pmod(F.hash("class"), "trees").alias("tree"), "class")
        probes = sizes.select("hub", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)).alias("tree"), F.col("hub").alias("class"))
        groups = dealt.union(probes).join(sets, "class").select("hub", "tree", "class", "grams")

        def compare(table: pa.Table) -> pa.Table:
            hub, names = table["hub"][0].as_py(), table["class"].to_pylist()
            sets = [np.frombuffer(g.as_buffer(), np.uint64) for g in table["grams"]]
            probe = sets[names.index(hub)]
            near = [name for name, fits in zip(names, similar(probe, sets, percent)) if fits and name != hub]
            return pa.table({"class": pa.array(near, pa.int64()), "hub": pa.array([hub] * len(near), pa.int64())})

        ship_package(self.spark)
        return self._saved(groups.groupBy("hub", "tree").applyInArrow(compare, "class long, hub long"))

    def components(self, links: DataFrame) -> DataFrame:
        """(class, component) for every class with a link; the component is its least class."""
        both = self._saved(links.select("class", F.col("hub").alias("other")).union(links.select("hub", "class")).distinct())
        labels = self._saved(both.groupBy("class").agg(F.least(F.min("other"), F.col("class")).alias("component")))
        while True:
            around = both.join(labels.select(F.col("class").alias("other"), "component"), "other").groupBy("class").agg(F.min("component").alias("near"))
            lower = labels.join(around, "class").select("class", F.least("component", "near").alias("step"), F.col("component").alias("before"))
            further = labels.select(F.col("class").alias("step"), F.col("component").alias("jump"))
            new = self._saved(lower.join(further, "step").select("class", F.least("step", "jump").alias("component"), "before"))
            labels = new.select("class", "component")
            if new.where("component < before").isEmpty():
                return labels

    def run(self) -> DataFrame:
        signed = self.signed()
        firsts = [F.min("id").alias("id"), F.min("name").alias("name"), *[F.first(c).alias(c) for c in ("n", *PARITY)]]
        members = self._saved(signed.where("n > 0").groupBy("class").agg(*firsts))
        meetings, left, fine, links, components = self.meetings(signed), members, None, None, None
        met = ["gram", "class", "place", "size"]
        for turn in range(ROUNDS + 1):
            near = self.pairs(meetings, left, components)
            # What has no possible partner in another component has none in later rounds either.
            left = self._saved(left.join(near.select("class").distinct(), "class", "left_semi"))
            if turn == 0:
                fine = self.fine_parities(left)
            elif turn == ROUNDS:
                near = self.pairs(near.select(met).distinct(), left, components, fine)
            pairs = near.select(F.greatest("class", "other").alias("class"), F.least("class", "other").alias("hub")).distinct()
            found = self.links(pairs, left, fine)
            meetings = near.where("partners > 1").select(met).distinct()  # an only partner has now been compared
            if links is None or not found.isEmpty():
                links = found if links is None else links.union(found)
                components = self.components(links)
        grouped = members.select("class", "id").join(components, "class", "left").select("class", "id", F.coalesce("component", "class").alias("component"))
        least = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
        names = grouped.join(least, "component").select("class", "component_id")
        return (signed.select("id", "n", F.when(F.col("n") > 0, F.col("class")).alias("class")).join(names, "class", "left")
                .select("id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))


def similar_documents(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", gram: int = GRAM, percent: int = PERCENT) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` (the least id reachable over links) of every row.

    Ids are integers; of rows with a null id, each result has the least known id of its component, if any.
    """
    number, text = F.col(id_col).cast("long"), F.col(text_col)
    docs = df.select(number.alias("id"), F.coalesce(number, F.xxhash64(text)).alias("name"), text.alias("text"))
    return ShingleJoin(docs, gram, percent).run().withColumnRenamed("id", id_col)


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
