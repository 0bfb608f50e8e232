"""Secrets in whole texts, found with SQL functions only.

Three patterns find secrets by their surroundings or alphabet.  Other secrets
are random strings without a fixed form.  For those, two first-order Markov
models of neighbouring characters, one of random strings and one of the texts'
own words, numbers, paths and rules, are trained; a long string is a secret if
it is likelier under the first by a margin.

Positions count code points, the end is exclusive.  Defined results: a null or
empty text has no spans; where patterns of different kinds overlap, each keeps
its span; a random string that touches one of them is not reported again.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kind, pattern, group whose length counts, and its least length.  Spans of a kind don't overlap.
PATTERNS = [
    ("assign", r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
#: Strings long enough to be judged by the models.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"

LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
STATES = len(LETTERS) + 1

#: Documents whose digests serve as random strings, about; random strings are alike in any corpus.
SAMPLE = 2000
#: Least length of the strings judged by the models.
LONG = 20
#: Share of an ordinary string's steps that the texts need not have shown before.
UNSEEN = 0.1
#: How much likelier as a random string, as a logarithm for each pair of characters.
MARGIN = 0.5


def _spans(text: Column, found: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """(start, rank, end, kind) of the matches ``found``; their places follow from the text between them."""
    sizes = F.zip_with(F.split(text, pattern, -1), found, lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("match")))
    if group:
        sizes = F.zip_with(sizes, F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
                           lambda s, value: F.struct(s["gap"].alias("gap"), s["match"].alias("match"), F.length(value).alias("value")))
    rank = F.lit([name for name, *_ in PATTERNS].index(kind) if kind in [name for name, *_ in PATTERNS] else len(PATTERNS))
    kind_type = "struct<start: int, rank: int, end: int, kind: string>"

    def step(state: Column, s: Column) -> Column:
        start = state["at"] + s["gap"]
        end = start + s["match"]
        span = F.struct(start.alias("start"), rank.alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        enough = s["value" if group else "match"] >= least
        return F.struct(end.alias("at"), F.when(enough, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(f"array<{kind_type}>")
    walked = F.aggregate(F.filter(sizes, lambda s: s["match"].isNotNull()), F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])
    return F.when(F.size(found) > 0, walked).otherwise(none)


def _states(string: Column) -> Column:
    """The model's state for each character."""
    return F.transform(F.split(string, ""), lambda c: F.when(c == "", 0).otherwise(F.instr(F.lit(LETTERS), c)))


def labelled_strings(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", sample: int = SAMPLE) -> DataFrame:
    """Strings labelled ``random`` or not, and how often each occurs (``n``).

    Random ones are digests of about ``sample`` texts, written in both base-64
    alphabets; ordinary ones are all strings of the same characters in all
    texts, apart from what ``PATTERNS`` match.
    """
    every = max(1, docs.count() // sample)
    texts = docs.select(F.coalesce(text_col, F.lit("")).alias("text"), F.coalesce(F.xxhash64(id_col), F.lit(0)).alias("id"))
    some = texts.where(F.pmod("id", F.lit(every)) == 0)
    digest = F.explode(F.transform(F.sequence(F.lit(1), F.lit(8)), lambda i: F.base64(F.unhex(F.sha2(F.concat("text", i.cast("string")), 256)))))
    digests = some.select(digest.alias("string"))
    rest = F.regexp_replace("text", "|".join(pattern for _, pattern, *_ in PATTERNS), " ")
    own = texts.select(F.explode(F.regexp_extract_all(rest, F.lit("[A-Za-z0-9+/_=-]{2,}"), F.lit(0))).alias("string"))
    return (digests.union(digests.select(F.translate("string", "+/", "-_"))).select("string", F.lit(True).alias("random"), F.lit(1).cast("long").alias("n"))
            .union(own.groupBy("string").agg(F.count("*").alias("n")).select("string", F.lit(False), "n")))


def _steps(strings: DataFrame) -> dict[tuple[int, bool], int]:
    """How often random and ordinary strings take each step, a pair of states."""
    states = strings.select("random", "n", _states(F.col("string")).alias("s"))
    pairs = states.select("random", "n", F.explode(F.zip_with(F.slice("s", 1, F.greatest(F.size("s") - 1, F.lit(0))), F.expr("slice(s, 2, greatest(size(s) - 1, 0))"),
                                                              lambda a, b: a * STATES + b)).alias("pair"))
    return {(r.pair, r.random): r.n for r in pairs.groupBy("pair", "random").agg(F.sum("n").alias("n")).collect()}


def _unseen(state: int) -> list[float]:
    """How likely each step from a state is in ordinary strings of which nothing is known.

    They repeat characters (rules), or go on with the same kind of character or to and from a joint (words, paths, dates).
    """
    kind = lambda c: "joint" if c in "+/_=-" else "digit" if c.isdigit() else "upper" if c.isupper() else "lower" if c.islower() else ""
    kinds = [kind(c) for c in " " + LETTERS]
    weights = [(1 if k == kinds[state] or "joint" in (k, kinds[state]) else 0.1) / kinds.count(k) for k in kinds]
    return [0.25 * (to == state) + 0.75 * weight / sum(weights) for to, weight in enumerate(weights)]


def _ratios(steps: dict[tuple[int, bool], int]) -> list[float]:
    """For each step, the logarithm of how much likelier a random string takes it."""
    table = []
    for state in range(STATES):
        random, own = ([steps.get((state * STATES + to, kind), 0) for to in range(STATES)] for kind in (True, False))
        for to, unseen in enumerate(_unseen(state)):
            ordinary = (1 - UNSEEN) * own[to] / sum(own) + UNSEEN * unseen if any(own) else unseen
            table.append(round(math.log((random[to] + 0.5) / (sum(random) + 0.5 * STATES)) - math.log(ordinary), 3))
    return table


def train_models(strings: DataFrame) -> list[float]:
    """For each pair of states, the logarithm of how much likelier a random string takes that step.

    ``strings`` has columns ``string``, ``random`` and ``n``.  Long strings of
    the texts may be secrets themselves, so they count as ordinary only if the
    shorter ones make them look so.  Only the counts, of a size given by the
    alphabet, come to the driver.
    """
    strings = strings.where("string is not null").persist()
    long = ~F.col("random") & (F.length("string") >= LONG)
    steps = _steps(strings.where(~long))
    more = _steps(strings.where(long).where(randomness(F.col("string"), _ratios(steps)) <= MARGIN))
    strings.unpersist()
    return _ratios({step: steps.get(step, 0) + more.get(step, 0) for step in steps.keys() | more.keys()})


def randomness(string: Column, table: list[float]) -> Column:
    """The mean log-likelihood ratio of a string's steps; one in capitals counts as in small letters."""
    string = F.when(string == F.upper(string), F.lower(string)).otherwise(string)
    ratios = F.from_json(F.lit(json.dumps(table)), "array<double>")
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))
    total = F.aggregate(_states(string), start, lambda state, s: F.struct(
        s.alias("last"), (state["sum"] + F.when(state["last"] < 0, 0.0).otherwise(F.get(ratios, state["last"] * STATES + s))).alias("sum")), lambda state: state["sum"])
    return total / F.greatest(F.length(string) - 1, F.lit(1))


def find_secrets(df: DataFrame, table: list[float], text_col: str = "text", out: str = "secrets") -> DataFrame:
    """Add ``out``: an array of (start, rank, end, kind), sorted; all columns stay.

    The kinds are those of ``PATTERNS`` and ``random``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    kinds = [*PATTERNS, ("random", CANDIDATE, 0, LONG)]
    names = [f"__{kind}" for kind, *_ in kinds]
    found = df.select("*", *[F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias(name) for name, (_, pattern, *_) in zip(names, kinds)])
    # The models judge the strings first, so that texts without a random one need no second look.
    found = found.withColumn("__likely", F.exists("__random", lambda s: randomness(s, table) > MARGIN))
    spans = [_spans(text, F.col(name), *kind) for name, kind in zip(names, kinds)]
    placed = found.withColumn("__base", F.array_sort(F.concat(*spans[:-1])))
    own = F.filter(F.when(F.col("__likely"), spans[-1]).otherwise(F.array().cast("array<struct<start: int, rank: int, end: int, kind: string>>")), lambda s: (
        ~F.exists("__base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
        & (randomness(F.substring(text, s["start"] + 1, s["end"] - s["start"]), table) > MARGIN)))
    return placed.withColumn(out, F.array_sort(F.concat("__base", own))).drop(*names, "__likely", "__base")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each span, or chain of overlapping spans, replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        more = F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(mark))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(fresh, more).otherwise(state["out"]).alias("out"))

    cut = F.aggregate(spans, start, step, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cut).otherwise(text)


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, how many secrets of each kind it has and where all of them are."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(docs, train_models(labelled_strings(docs))).select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind, *_ in PATTERNS],
        F.sha2(shown(base).cast("binary"), 256).alias("base_sha256"),
        shown(F.col("secrets")).alias("spans"),
    )
