"""Feature hashing of token arrays into 2^20 buckets.

A token's bucket is ``pmod(hash(token), 2^20)``: Spark's ``hash`` is the
32-bit Murmur3 (x86) of the UTF-8 bytes with seed 42, mixing each trailing
byte as its own block, which is the bucket rule the models are defined on.

Term frequencies are computed per row with array functions, in stages: the
sorted bucket array is materialised as its own column before the run
boundaries are found, and those before the counts, so every stage is linear
in the row's length (a lambda that referred to an unmaterialised array
expression would re-evaluate it for every element).  No shuffle and no
Python are involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tweetmood import HASH_BUCKETS


def bucket_of(token: Column, num_buckets: int = HASH_BUCKETS) -> Column:
    """Non-negative hash bucket of one token."""
    if num_buckets & (num_buckets - 1) == 0:  # the low bits are the remainder, and never null: arrays of them sort as plain ints
        return F.hash(token).bitwiseAND(F.lit(num_buckets - 1))
    return F.pmod(F.hash(token), F.lit(num_buckets))


def _run_starts(s: Column) -> Column:
    return F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda i: (i == 0) | (F.get(s, i) != F.get(s, i - 1)))


def _runs(df: DataFrame, sorted_col: str, starts_col: str) -> DataFrame:
    """Add the 0-based start index of each run of equal values in a sorted array column."""
    return df.withColumn(starts_col, _run_starts(F.col(sorted_col)))


def with_term_frequencies(
    df: DataFrame, tokens: str, buckets: str = "buckets", tfs: str = "tfs", num_buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Add sorted distinct hash ``buckets`` of a token array and their counts ``tfs``.

    An empty or null token array gives two empty arrays.
    """
    empty = F.array().cast("array<string>")
    staged = df.withColumn(
        "_tf_sorted",
        F.sort_array(F.transform(F.coalesce(F.col(tokens), empty), lambda t: bucket_of(t, num_buckets))),
    )
    s = F.col("_tf_sorted")
    n = F.size(s)
    staged = staged.withColumn(buckets, F.array_distinct(s))
    # Only rows that repeat a bucket have runs to count; an array of one holds their starts.
    counts = F.transform(
        F.array(_run_starts(s)),
        lambda starts: F.transform(starts, lambda i, k: (F.coalesce(F.get(starts, k + 1), n) - i).cast("double")),
    )
    once = F.size(buckets) == n
    return staged.withColumn(tfs, F.when(once, F.array_repeat(F.lit(1.0), n)).otherwise(F.get(counts, F.lit(0)))).drop("_tf_sorted")


def with_token_counts(df: DataFrame, tokens: str, out: str) -> DataFrame:
    """Add the row's distinct tokens with their counts: ``ARRAY<STRUCT<token, n>>``."""
    empty = F.array().cast("array<string>")
    staged = df.withColumn("_tc_sorted", F.sort_array(F.coalesce(F.col(tokens), empty)))
    staged = _runs(staged, "_tc_sorted", "_tc_starts")
    s, starts = F.col("_tc_sorted"), F.col("_tc_starts")
    n = F.size(s)
    return staged.withColumn(
        out,
        F.when(
            n > 0,
            F.transform(
                starts,
                lambda i, k: F.struct(
                    F.get(s, i).alias("token"), (F.coalesce(F.get(starts, k + 1), n) - i).cast("long").alias("n")
                ),
            ),
        ).otherwise(F.array().cast("array<struct<token:string,n:bigint>>")),
    ).drop("_tc_sorted", "_tc_starts")
