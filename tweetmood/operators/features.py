"""Token lists and hashed term-frequency features.

The stop-word list is a vocabulary file, so it is collected once and inlined
into the cleaning expression as a hash-set probe, whatever its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tweetmood import HASH_BUCKETS
from tweetmood.functions.hashing import with_term_frequencies
from tweetmood.functions.text import clean_text, remove_stopwords, tokenize

#: More words than any language's vocabulary; a longer list is a mistake in the input.
MAX_STOPWORDS = 2_000_000


def stopword_list(stopwords: DataFrame) -> list[str]:
    """The distinct stop words; more than ``MAX_STOPWORDS`` are an error."""
    words = stopwords.select("word").where(F.col("word").isNotNull()).distinct().limit(MAX_STOPWORDS + 1).collect()
    if len(words) > MAX_STOPWORDS:
        raise ValueError(f"more than {MAX_STOPWORDS} stop words")
    return sorted(r["word"] for r in words)


def with_clean_tokens(
    df: DataFrame,
    text: Column | str,
    stopwords: DataFrame | list[str],
    out: str = "tokens",
) -> DataFrame:
    """Add ``out``: the row's cleaned tokens without stop words (order and repeats kept)."""
    text_col = F.col(text) if isinstance(text, str) else text
    words = stopwords if isinstance(stopwords, list) else stopword_list(stopwords)
    return df.withColumn(out, remove_stopwords(tokenize(clean_text(text_col)), words))


def with_features(df: DataFrame, tokens: str = "tokens", num_buckets: int = HASH_BUCKETS) -> DataFrame:
    """Add ``buckets`` (sorted distinct hash buckets) and ``tfs`` (their counts)."""
    return with_term_frequencies(df, tokens, "buckets", "tfs", num_buckets)


def explode_features(df: DataFrame, *keep: str) -> DataFrame:
    """Relational form: one ``(…keep, bucket, tf)`` row per bucket of each row.

    An outer generator plus a null filter is used on purpose: for a plain
    ``inline`` the optimizer infers a non-empty-array filter and pushes it
    below the projections, where it would recompute the whole feature
    expression a second time.
    """
    pairs = F.arrays_zip(F.col("buckets").alias("bucket"), F.col("tfs").alias("tf"))
    return df.select(*keep, F.inline_outer(pairs)).where(F.col("bucket").isNotNull())
