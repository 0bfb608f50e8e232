"""The tweet table and the reports on authors and movies against plain Python over all lines."""

import json
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tweetmood.functions.times import tweet_time
from tweetmood.operators import corpus, geo
from tweetmood.plans import audience_reports, tweet_table
from tweetmood.plans.common import Inputs
from tweetmood.plans.scoring import svm_sentiments


@pytest.fixture(scope="module")
def tweets(spark, small_dir):
    """Accepted lines with their raw JSON fields, tokens and sentiment."""
    inputs = Inputs(spark, small_dir)
    lines = inputs.tables.tweet_lines()
    raw = {(r.path, r.line_no): r.line for r in lines.collect()}
    mood = {(r.path, r.line_no): r.sentiment for r in svm_sentiments(inputs, "path", "line_no").collect()}
    rows = inputs.tokens(corpus.accepted_lines(lines)).withColumn("at", tweet_time(F.col("time"))).collect()
    return [r.asDict() | {"json": json.loads(raw[r.path, r.line_no]), "mood": mood[r.path, r.line_no]} for r in rows]


def whole(value):
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def text_or_null(value):
    return value if isinstance(value, str) else None


def test_each_tweet_once(spark, small_dir, tweets):
    groups = defaultdict(list)
    for t in tweets:
        if whole(t["json"].get("id")) is not None:
            groups[t["json"]["id"]].append(t)
    want = {}
    for key, own in groups.items():
        last = max(t["modified"] for t in own)
        t = min((t for t in own if t["modified"] == last), key=lambda t: (t["path"].encode(), t["line_no"]))
        movies = sorted({o["moviename"] for o in own}, key=str.encode)
        want[key] = (t["text"], t["at"], text_or_null(t["json"].get("user")), whole(t["json"].get("likes")), len(own), movies)
    for _ in range(2):  # a second run replaces the first one's table with an equal one
        got = {r.id: tuple(r)[1:] for r in tweet_table.unique_tweets(spark, small_dir).collect()}
        assert got == want and any(w[4] > 1 for w in want.values())
        assert {r.id: tuple(r)[1:] for r in spark.table("unique_tweets").collect()} == want


def test_fields_of_other_types_are_null(spark):
    # Made-up lines: ids as text, with a fraction, an exponent, too large, and a whole one.
    ids = ['"7"', "7.0", "7e0", "9223372036854775808", "-7"]
    rows = [("A/B/Coco_near-a-b", n, f'{{"id":{i},"text":"t","datetime":null,"user":{n}}}', None) for n, i in enumerate(ids)]
    lines = spark.createDataFrame(rows, "path string, line_no int, line string, modified timestamp_ntz")
    got = corpus.accepted_lines(lines, {"id": "bigint", "user": "string"}).orderBy("line_no").collect()
    assert [r.id for r in got] == [None, None, None, None, -7] and {r.user for r in got} == {None}


def test_talking_points(spark, small_dir, tweets):
    movies, terms, both = Counter(), Counter(), Counter()
    for t in tweets:
        movies[t["moviename"]] += 1
        terms.update(set(t["tokens"]))
        both.update((t["moviename"], term) for term in set(t["tokens"]))
    ranked = defaultdict(list)
    for (movie, term), n in both.items():
        here, rest, other = movies[movie], len(tweets) - movies[movie], terms[term] - n
        if n * rest > other * here:
            cells = [(n, here, terms[term]), (other, rest, terms[term]), (here - n, here, len(tweets) - terms[term]), (rest - other, rest, len(tweets) - terms[term])]
            score = 2 * math.fsum(k * math.log(k * len(tweets) / (side * group)) for k, side, group in cells if k)
            ranked[movie].append((-round(score, 6), term, n, other))
    want = {(m, i): (term, n, other, pytest.approx(-s, abs=1e-5)) for m, own in ranked.items() for i, (s, term, n, other) in enumerate(sorted(own)[:10], 1)}
    assert {(r.moviename, r.rank): tuple(r)[2:] for r in audience_reports.movie_talking_points(spark, small_dir).collect()} == want


def test_city_contrast(spark, small_dir, tweets):
    keys = {r.cityname: r.key for r in spark.createDataFrame([(c,) for c in {t["cityname"] for t in tweets}], "cityname string")
            .withColumn("key", geo.city_key_of(F.col("cityname"))).collect()}
    counts = defaultdict(lambda: [0, 0])
    for t in tweets:
        own = counts[keys[t["cityname"]], t["moviename"]]
        own[0] += t["mood"] == "pos"
        own[1] += 1
    got = {(r.city_key, r.moviename): r for r in audience_reports.city_movie_contrast(spark, small_dir).collect()}
    for (city, movie), (pos, total) in counts.items():
        others = [c for (k, m), c in counts.items() if m == movie and k != city]
        assert ((city, movie) in got) == bool(others)
        if others:
            other_pos, other_total = map(sum, zip(*others))
            r, p, difference = got.pop((city, movie)), (pos + other_pos) / (total + other_total), pos / total - other_pos / other_total
            z = difference / math.sqrt(p * (1 - p) * (1 / total + 1 / other_total)) if 0 < p < 1 else None
            assert tuple(r)[3:] == (pos, total, other_pos, other_total, pytest.approx(difference), z if z is None else pytest.approx(z)) and r.location
    assert not got


def test_influence_solves_its_equations(spark, small_dir, tweets):
    links, people = set(), set()
    fold = lambda s: re.sub("[A-Z]+", lambda m: m[0].lower(), s)
    for t in tweets:
        if author := text_or_null(t["json"].get("user")):
            people.add(fold(author))
            links |= {(fold(author), fold(name)) for name in re.findall("@([A-Za-z0-9_]+)", t["text"])}
    links = {(a, b) for a, b in links if a != b}
    names = sorted(people | {b for _, b in links})
    at, out, into = {n: i for i, n in enumerate(names)}, Counter(a for a, _ in links), Counter(b for _, b in links)
    passed = np.zeros((len(names), len(names)))
    for a, b in links:
        passed[at[b], at[a]] = 1 / out[a]
    passed[:, [at[n] for n in names if not out[n]]] = 1 / len(names)
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * passed, np.full(len(names), 0.15 / len(names)))
    got = {r.handle: tuple(r)[1:] for r in audience_reports.author_influence(spark, small_dir).collect()}
    assert got == {n: (into[n], out[n], pytest.approx(exact[at[n]], rel=1e-8)) for n in names}
    assert sum(v[2] for v in got.values()) == pytest.approx(1)


def test_influence_without_authors_or_mentions(spark):
    # Made-up handles.
    lines = spark.createDataFrame([("Ann", "@ann @@ hi"), ("bo", ""), ("", "@ann"), (None, "@bo")], "user string, text string")
    got = audience_reports.influence(audience_reports.mentions(lines)).collect()
    assert sorted(map(tuple, got)) == [("ann", 0, 0, 0.5), ("bo", 0, 0, 0.5)]
    assert audience_reports.influence(audience_reports.mentions(lines.limit(0))).collect() == []


def test_recommendations(spark, small_dir, tweets):
    lean = Counter()
    for t in tweets:
        if text_or_null(t["json"].get("user")) and t["moviename"]:
            lean[t["json"]["user"], t["moviename"]] += 1 if t["mood"] == "pos" else -1
    fans, seen = defaultdict(set), defaultdict(set)
    for (author, movie), n in lean.items():
        seen[author].add(movie)
        if n > 0:
            fans[movie].add(author)
    want = {}
    for author, own in seen.items():
        liked = [m for m in own if author in fans[m]]
        scores = {m: math.fsum(len(fans[m] & fans[o]) / math.sqrt(len(fans[m]) * len(fans[o])) for o in liked) for m in list(fans) if m not in own}
        best = sorted((-round(s, 9), m.encode(), m) for m, s in scores.items() if s > 0)[:5]
        want |= {(author, i): (m, pytest.approx(-s, abs=1e-8)) for i, (s, _, m) in enumerate(best, 1)}
    assert {(r.author, r.rank): tuple(r)[2:] for r in audience_reports.movie_recommendations(spark, small_dir).collect()} == want and want


def test_empty_corpus(spark, small_dir, tmp_path):
    for name, rows in (("tweet_lines", 0), ("stopwords", 10)):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(rows).write.parquet(f"{tmp_path}/{name}.parquet")
    for report in (tweet_table.unique_tweets, audience_reports.movie_talking_points, audience_reports.author_influence):
        assert report(spark, str(tmp_path)).collect() == []


def test_recommendations_never_broadcast_authors(spark, small_dir, monkeypatch):
    found = audience_reports.movie_recommendations(spark, small_dir)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)#", plan)) <= {"movie", "other"}
    monkeypatch.setattr(audience_reports, "BROADCAST_PAIRS", 0)
    shuffled = audience_reports.movie_recommendations(spark, small_dir)
    ranked = lambda df: sorted((r.author, r.rank, r.moviename, round(r.score, 9)) for r in df.collect())
    assert ranked(shuffled) == ranked(found) != []
