"""Judging URLs by host and path rules and by a weighted vocabulary.

A rule names a host, with all its subdomains, and the start of a path; the
longest rule that fits decides.  Where none fits, one Aho-Corasick pass counts
vocabulary terms that stand alone between non-alphanumeric characters.  Each
distinct term adds its weight: one strict term blocks the URL, and so do
several distinct soft ones.

Defined results: a null URL, or one without ``://``, has an empty host and
path, no rule fits it, and its terms still count.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetmood.llm.workers import Batches, map_batches

#: Terms in URLs of unwanted pages by their weight, of which ``LIMIT`` blocks a URL: one strict term, two suspicious or three weak ones.
LIMIT = 6
WEIGHTED_TERMS = {
    6: """adult bdsm blowjob camgirl camgirls cams casino cialis cumshot erotic erotica escort escorts fetish hentai hookup
          keygen keylogger malware milf onlinecasino phishing porn porno pornography pornos ransomware sexcam sexcams spam spyware
          stripper tadalafil viagra warez webcamsex xvideos xxx""",
    3: """ads banner bet bets betting bingo bitcoin bonus cheap click crack cracked dating drugs forex free gamble gambling hack hacked
          jackpot levitra loan loans lottery mature naked nude nudes nulled payday pharmacy pills poker popup prize prizes replica
          replicas roulette serials sex sexy singles slot slots steroids sweepstakes torrent torrents track tracker weed win winner""",
    2: """affiliate affiliates babe babes buy clickbait coupon coupons deal deals discount discounts download earn gratis hot instant
          investment leaked millionaire money offer offers promo rich sale sponsored unlimited unlocked vip weightloss""",
}
VOCABULARY = {term: weight for weight, terms in WEIGHTED_TERMS.items() for term in terms.split()}

_PARTS = re.compile(r"://([^/?#]*)([^?#]*)")
_UPPER = {c: c + 32 for c in range(65, 91)}


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    allow: bool

    def __str__(self) -> str:
        return self.host + self.path


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z lower-cased, and path of a URL."""
    found = _PARTS.search(url or "")
    return (found[1].translate(_UPPER), found[2]) if found else ("", "")


class Judge:
    def __init__(self, rules: list[Rule], vocabulary: dict[str, int], limit: int = LIMIT):
        self._rules: dict[str, list[Rule]] = {}
        for rule in rules:
            self._rules.setdefault(rule.host, []).append(rule)
        self._terms, self._weights, self._limit = ahocorasick.Automaton(), vocabulary, limit
        for term in vocabulary:
            self._terms.add_word(term, term)
        if len(self._terms):
            self._terms.make_automaton()

    def rule(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits; of equally long ones a blocking one."""
        labels = host.split(".")
        fits = (rule for i in range(len(labels)) for rule in self._rules.get(".".join(labels[i:]), ()) if host and path.startswith(rule.path))
        return max(fits, key=lambda rule: (len(str(rule)), not rule.allow), default=None)

    def terms(self, url: str | None) -> set[str]:
        """The distinct vocabulary terms of a URL."""
        text, found = (url or "").translate(_UPPER), set()
        if len(self._terms):
            for end, term in self._terms.iter(text):
                before, after = text[max(0, end - len(term)) : end - len(term) + 1], text[end + 1 : end + 2]
                if not before.isalnum() and not after.isalnum():
                    found.add(term)
        return found

    def __call__(self, url: str | None) -> tuple:
        host, path = split_url(url)
        rule, terms = self.rule(host, path), self.terms(url)
        weight = sum(self._weights[term] for term in terms)
        allow = rule.allow if rule else weight < self._limit
        strict = sorted(term for term in terms if self._weights[term] >= self._limit)
        return host, path, str(rule) if rule else None, "allow" if allow else "block", weight, strict, sorted(terms.difference(strict))


def judge_urls(df: DataFrame, rules: list[Rule], vocabulary: dict[str, int] = VOCABULARY, limit: int = LIMIT,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block), ``weight``, ``strict_terms`` and ``soft_terms`` of every URL."""
    names = ["host", "path", "rule", "verdict", "weight", "strict_terms", "soft_terms"]

    def work(batches: Batches) -> Batches:
        judge = Judge(rules, vocabulary, limit)
        types = [pa.string()] * 4 + [pa.int32()] + [pa.list_(pa.string())] * 2
        for batch in batches:
            if batch.num_rows:
                columns = zip(*map(judge, batch.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], ["id", *names])

    rows = df.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, host string, path string, rule string, verdict string, weight int, "
              "strict_terms array<string>, soft_terms array<string>")
    return map_batches(rows, work, schema).withColumnRenamed("id", id_col)


#: The crawl's rules: what is let in or kept out whatever its words.
CRAWL_RULES = [
    Rule("org", "/", True),
    Rule("example.org", "/es/", False),
    Rule("example.org", "/en/1", False),
    Rule("com", "/fr/", True),
    Rule("com", "/de/", False),
]


def url_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every crawled page's URL under the crawl's rules."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), CRAWL_RULES)
