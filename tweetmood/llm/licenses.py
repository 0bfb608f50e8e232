"""Licence statements in whole texts: notice phrases and identifier tags.

A text is reduced to its words, lower-cased and joined by one blank, and one
Aho-Corasick pass finds every notice phrase and the announcement of a licence
identifier.  The expression after such a tag (``MIT OR (GPL-2.0-only WITH
Classpath-exception-2.0)``) is read by a shunting-yard parser and evaluated.

Defined results: a null or empty text has no words and no statements; a tag
with a malformed expression counts for the identifiers in it, but its
expression has no value.
"""

from __future__ import annotations

import re
from collections import deque

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetmood.llm.ragged import Words, blocks, byte_set, joined_words, lower_ascii, text_bytes
from tweetmood.llm.workers import Batches, map_batches

#: Phrases that name a licence, with their labels.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Further statements: phrase, label, and how sure the phrase alone makes it.
NOTICES = {
    "all rights reserved": ("all-rights-reserved", 0.8),
    "gnu lesser general public license": ("lgpl", 0.9),
    "gnu affero general public license": ("agpl", 0.9),
    "mozilla public license": ("mpl", 0.9),
    "eclipse public license": ("epl", 0.9),
    "bsd license": ("bsd", 0.9),
    "redistribution and use in source and binary forms": ("bsd", 0.9),
    "permission is hereby granted free of charge": ("mit", 0.9),
    "creative commons attribution": ("cc-by", 0.9),
    "cc by nc": ("cc-by-nc", 0.9),
    "cc by sa": ("cc-by-sa", 0.9),
    "cc by nd": ("cc-by-nd", 0.9),
    "cc0": ("cc0", 0.7),
    "dedicated to the public domain": ("public-domain", 0.9),
}

#: Words before a name that make it a statement about this text.
LEADS = ["licensed under", "released under", "available under", "distributed under", "published under"]

TAG = "spdx license identifier"
EXPRESSION = re.compile(r"SPDX-License-Identifier[ \t]*:[ \t]*([^\r\n]*)", re.IGNORECASE)

#: How freely a text under a licence may be reused, by the start of its identifier.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "unlicense": 1.0, "public-domain": 1.0, "cc-by": 0.9,
    "mpl": 0.7, "epl": 0.7, "lgpl": 0.7, "cc-by-sa": 0.6, "gpl": 0.5, "agpl": 0.4, "cc-by-nd": 0.2, "cc-by-nc": 0.2,
    "all-rights-reserved": 0.0,
}

_WORD = byte_set((48, 57), (65, 90), (97, 122), (128, 255))
_TOKENS = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_STRENGTH = {"or": 1, "and": 2, "with": 3}


def family(identifier: str) -> str:
    """The licence an identifier belongs to, without version: ``GPL-3.0-or-later`` gives ``gpl``."""
    return re.sub(r"-v?\d.*|-only|-or-later|\+", "", identifier.lower())


def evaluate(expression: str) -> tuple[list[str], float | None]:
    """The licences named in an expression, and how freely it lets a text be reused.

    Of alternatives (OR) the freest counts, of joint terms (AND) the
    strictest; an exception (WITH) lifts the licence's value half-way to 1.
    An unknown licence counts 0.5.  A malformed expression has the value None.
    """
    names, values, waiting = [], [], []

    def apply(operator: str) -> None:
        right, left = values.pop(), values.pop()
        values.append({"or": max, "and": min, "with": lambda a, _: (1 + a) / 2}[operator](left, right))

    operand = True  # what may come next
    try:
        for token in _TOKENS.findall(expression):
            word = token.lower()
            if word == "(":
                if not operand:
                    raise ValueError("an operator is missing")
                waiting.append(word)
            elif word == ")":
                while waiting[-1] != "(":
                    apply(waiting.pop())
                waiting.pop()
            elif word in _STRENGTH:
                if operand:
                    raise ValueError("a licence is missing")
                while waiting and waiting[-1] != "(" and _STRENGTH[waiting[-1]] >= _STRENGTH[word]:
                    apply(waiting.pop())
                waiting.append(word)
                operand = True
            else:
                if not operand:
                    break  # ordinary text follows the expression
                if not (waiting and waiting[-1] == "with"):
                    names.append(family(token))
                values.append(FREEDOM.get(family(token), 0.5))
                operand = False
        while waiting:
            apply(waiting.pop())
        return names, values[0] if len(values) == 1 else None
    except (IndexError, KeyError, ValueError):
        return names, None


def _phrases() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    entries = {f" {p} ": ("name", label, len(p.split()), 0.7) for p, label in NAMES.items()}
    entries |= {f" {p} ": ("notice", label, len(p.split()), sure) for p, (label, sure) in NOTICES.items()}
    entries |= {f" {p} ": ("lead", "", len(p.split()), 0) for p in LEADS}
    entries[f" {TAG} "] = ("tag", "", len(TAG.split()), 1.0)
    for phrase, entry in entries.items():
        found.add_word(phrase, entry)
    found.make_automaton()
    return found


def scan_licenses(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence statements of every text.

    ``n_words``; ``names``, the places of licence names as (start word,
    label); ``labels``, sorted, of all statements; ``score``, how sure it is
    that the text states a licence; ``freedom``, how freely the strictest
    statement lets it be reused (null without any).
    """

    def judge(text: str, joined: str, phrases: ahocorasick.Automaton) -> tuple:
        names, labels, doubt, leads, freedom = [], set(), 1.0, set(), []
        hits, counted, blanks = [], 0, 0
        for end, (kind, label, size, sure) in phrases.iter(joined):  # ends ascend
            blanks, counted = blanks + joined.count(" ", counted, end), end
            hits.append((blanks - size, kind, label, size, sure))
        expressions = deque(EXPRESSION.findall(text) if any(kind == "tag" for _, kind, *_ in hits) else [])  # all are looked at with the first tag
        for start, kind, label, size, sure in sorted(hits):
            if kind == "lead":
                leads.add(start + size)
            elif kind == "tag":
                while expressions:
                    expression = expressions.popleft()
                    found, value = evaluate(expression)
                    labels.update(found)
                    freedom += [value] if value is not None else []
                    doubt = 0.0 if found else doubt
            else:
                labels.add(label)
                freedom.append(FREEDOM[label])
                if kind == "name":
                    names.append({"start": start, "label": label})
                doubt *= 1 - max(sure, 0.95 * any(start - k in leads for k in range(3)))  # "under the (new)"
        return names, sorted(labels), 1 - doubt, min(freedom, default=None)

    def work(batches: Batches) -> Batches:
        phrases, fold = _phrases(), lower_ascii()
        nothing = ([], [], 0.0, None)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for first, last in blocks(offsets):
                words = Words(data, offsets[first : last + 1], _WORD)
                data_joined, moved = joined_words(words, _WORD, fold)
                joined = data_joined.tobytes().decode("latin-1")
                at = moved[words.offsets].tolist()
                found = []
                for i, (a, b) in enumerate(zip(at, at[1:])):
                    part = f" {joined[a:b].strip(' ')} "
                    hit = next(phrases.iter(part), None)
                    found.append(judge(batch.column(1)[first + i].as_py(), part, phrases) if hit else nothing)
                names, labels, score, freedom = zip(*found)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[first:last], pa.array(np.diff(words.first), pa.int64()),
                    pa.array(names, pa.list_(pa.struct([("start", pa.int64()), ("label", pa.string())]))),
                    pa.array(labels, pa.list_(pa.string())), pa.array(score, pa.float64()), pa.array(freedom, pa.float64()),
                ], ["id", "n_words", "names", "labels", "score", "freedom"])

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, n_words long, names array<struct<start: long, label: string>>, "
              "labels array<string>, score double, freedom double")
    return map_batches(rows, work, schema).withColumnRenamed("id", id_col)


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each document: where licences are named, and all labels."""
    start = F.transform("names", lambda n: n["start"])
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min(start).alias("first_word"),
        F.array_max(start).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("names", lambda n: n["label"]))), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "freedom",
    )
