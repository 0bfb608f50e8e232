"""Cleaning, tokenizing and hashing on small hand-written rows."""

import pytest
from pyspark.sql import functions as F

from tweetmood.functions.hashing import bucket_of, with_term_frequencies
from tweetmood.functions.text import clean_text, clean_tokens, tokenize

# Made-up tweets covering each cleaning rule, with the tokens they must give
# before stop-word removal.
CASES = [
    ("RT @bob: Loved the movie! #great http://t.co/x1", ["loved", "the", "movie"]),
    ("smart people start late", ["smapeople", "stalate"]),
    ("good\nmovie", ["goodmovie"]),
    ("don't stop", ["don", "t", "stop"]),
    ("gr8 b4 a_b 2018 ok", ["ok"]),
    ("café naïve", ["caf", "na", "ve"]),
    ("see http://x.co/a?q=hello now", ["see", "q", "hello", "now"]),
    ("see http//x.co/a now", ["see", "now"]),
    ("htt://x.co fine", ["fine"]),
    ("www.site.com", ["www", "site", "com"]),
    ("mail me@site.com", ["mail", "me", "com"]),
    ("nice#tag @x film", ["nice", "film"]),
    ("a &amp; b", ["a", "amp", "b"]),
    ("good good bad", ["good", "good", "bad"]),
    ("!!! 123", []),
    ("", []),
    ("keep\rreturn", ["keep", "return"]),
]


def test_tokens_before_stopwords(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "text string")
    got = [r[0] for r in df.select(tokenize(clean_text(F.col("text")))).collect()]
    assert got == [tokens for _, tokens in CASES]


def test_null_text_stays_null(spark):
    df = spark.createDataFrame([(None,)], "text string")
    assert df.select(clean_tokens(F.col("text"), ["a"])).first()[0] is None


def test_stopwords_exact_match_keeps_order_and_repeats(spark):
    words = ["a", "and", "it", "not", "of", "the", "The", "and "]
    df = spark.createDataFrame(
        [("RT @bob: Loved the movie! #great http://t.co/x1",), ("the good the bad and it good",)], "text string"
    )
    got = [r[0] for r in df.select(clean_tokens(F.col("text"), words)).collect()]
    assert got == [["loved", "movie"], ["good", "bad", "good"]]


def test_cleaned_text_keeps_carriage_return_and_query(spark):
    df = spark.createDataFrame([("Go\r\nsee http://x.co/a?q=1",)], "text string")
    assert df.select(clean_text(F.col("text"))).first()[0] == "go\rsee ?q=1"


@pytest.mark.parametrize(
    "term,bucket",
    [("good", 899864), ("terrible", 501596), ("a", 489554), ("ok", 122516), ("bad", 620926), ("movie", 417465)],
)
def test_bucket_rule(spark, term, bucket):
    assert spark.createDataFrame([(term,)], "t string").select(bucket_of(F.col("t"))).first()[0] == bucket


def test_term_frequencies_sorted_with_counts(spark):
    df = spark.createDataFrame([(["good", "bad", "good", "movie"],), ([],), (None,)], "tokens array<string>")
    rows = with_term_frequencies(df, "tokens").select("buckets", "tfs").collect()
    assert rows[0]["buckets"] == sorted([899864, 620926, 417465])
    counts = dict(zip(rows[0]["buckets"], rows[0]["tfs"]))
    assert counts == {899864: 2.0, 620926: 1.0, 417465: 1.0}
    assert rows[1]["buckets"] == [] and rows[1]["tfs"] == []
    assert rows[2]["buckets"] == [] and rows[2]["tfs"] == []


def test_term_frequencies_long_row(spark):
    tokens = ["w%d" % (i % 37) for i in range(3000)]
    df = spark.createDataFrame([(tokens,)], "tokens array<string>")
    row = with_term_frequencies(df, "tokens").first()
    assert sum(row["tfs"]) == 3000.0
    assert len(row["buckets"]) == len(set(row["buckets"]))


def test_long_stopword_lists_work_like_short_ones(spark):
    import itertools

    from tweetmood.operators.features import with_clean_tokens

    letters = "abcdefghijklmnop"
    words = ["".join(w) for w in itertools.product(letters, repeat=4)]
    texts = [(i, f"{words[7 * i]} kept {words[i]} also{words[i]}") for i in range(200)]
    rows = with_clean_tokens(spark.createDataFrame(texts, "id int, text string").repartition(5), "text", spark.createDataFrame([(w,) for w in words], "word string"))
    assert len(words) > 50_000
    stop = set(words)
    assert {r.id: r.tokens for r in rows.collect()} == {i: [t for t in text.split() if t not in stop] for i, text in texts}


def test_texts_without_links_skip_the_link_patterns(spark, capsys):
    spark.createDataFrame([("plain words",)], "text string").select(clean_text(F.col("text"))).explain()
    plan = capsys.readouterr().out
    assert all(f", {sign})" in plan for sign in ("rt", "@", "#", "//"))  # each asked for before its patterns
