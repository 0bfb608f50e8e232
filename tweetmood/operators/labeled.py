"""Validation and selection of labeled tweets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetmood.functions.text import delete_newlines

VALID_POLARITIES = (0, 2, 4)


def reject_reason():
    """'null_polarity', 'bad_polarity', 'null_text' or null for a valid row.

    An empty text is valid; it simply yields no tokens.
    """
    polarity, text = F.col("polarity"), F.col("text")
    return (
        F.when(polarity.isNull(), F.lit("null_polarity"))
        .when(~polarity.isin(*VALID_POLARITIES), F.lit("bad_polarity"))
        .when(text.isNull(), F.lit("null_text"))
    )


def with_reject_reason(df: DataFrame) -> DataFrame:
    """All rows, values unchanged, plus ``reject_reason`` (null when valid)."""
    return df.withColumn("reject_reason", reject_reason())


def valid_rows(df: DataFrame) -> DataFrame:
    """Rows that pass validation; repeats are kept."""
    return df.where(reject_reason().isNull())


def rejected_rows(df: DataFrame) -> DataFrame:
    return with_reject_reason(df).where(F.col("reject_reason").isNotNull())


def binary_rows(df: DataFrame) -> DataFrame:
    """The SVM's rows: valid, polarity 0 or 4, recoded to label 0 or 1."""
    return (
        valid_rows(df)
        .where(F.col("polarity").isin(0, 4))
        .select("id", F.when(F.col("polarity") == 4, 1).otherwise(0).alias("label"), "text")
    )


def evaluation_text():
    """The text as evaluation rows report it: every newline deleted."""
    return delete_newlines(F.col("text"))
