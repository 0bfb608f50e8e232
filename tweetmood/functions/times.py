"""Tweet-time parsing and profiling.

Corpus tweets carry their time as an unparsed field in one of four shapes.
The helpers here classify a value by its shape and turn it into a UTC
wall-clock ``TIMESTAMP_NTZ`` without depending on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four shapes of the tweet time field.
SPACE_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"
TWITTER_SHAPE = r"^[A-Za-z]{3} ([A-Za-z]{3}) (\d{2}) (\d{2}:\d{2}:\d{2}) \+0000 (\d{4})\z"
EPOCH_SHAPE = r"^\d+\z"

# The last second since the epoch that a timestamp can hold.
LAST_SECOND = (2**63 - 1) // 1_000_000

# English month abbreviations in calendar order, three letters each.
MONTH_NAMES = "JanFebMarAprMayJunJulAugSepOctNovDec"


def time_form(value: Column) -> Column:
    """'space', 'iso', 'twitter', 'epoch', 'null' or 'other', by shape alone."""
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(value.rlike(SPACE_SHAPE), F.lit("space"))
        .when(value.rlike(ISO_SHAPE), F.lit("iso"))
        .when(value.rlike(TWITTER_SHAPE), F.lit("twitter"))
        .when(value.rlike(EPOCH_SHAPE), F.lit("epoch"))
        .otherwise(F.lit("other"))
    )


def tweet_time(value: Column) -> Column:
    """Parse a tweet time as a UTC wall-clock ``TIMESTAMP_NTZ``; null when unparseable.

    The space and ISO forms are calendar times in UTC, the Twitter form has
    a fixed ``+0000`` offset, and a string of digits counts seconds since the
    epoch.  Impossible dates and times beyond a timestamp's range give null rather than an error, and no step
    depends on the session time zone.
    """
    iso_as_space = F.regexp_replace(F.regexp_replace(value, "Z$", ""), "T", " ")
    month_name = F.initcap(F.lower(F.regexp_extract(value, TWITTER_SHAPE, 1)))
    month_pos = F.instr(F.lit(MONTH_NAMES), month_name)
    month = F.when((month_pos % 3) == 1, F.lpad(((month_pos + 2) / 3).cast("int").cast("string"), 2, "0"))
    twitter_as_space = F.concat(
        F.regexp_extract(value, TWITTER_SHAPE, 4), F.lit("-"), month, F.lit("-"),
        F.regexp_extract(value, TWITTER_SHAPE, 2), F.lit(" "),
        F.regexp_extract(value, TWITTER_SHAPE, 3),
    )
    seconds = value.try_cast("bigint")
    epoch = F.timestamp_add("SECOND", F.when(seconds <= LAST_SECOND, seconds), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return (
        F.when(value.rlike(SPACE_SHAPE), value.try_cast("timestamp_ntz"))
        .when(value.rlike(ISO_SHAPE), iso_as_space.try_cast("timestamp_ntz"))
        .when(value.rlike(TWITTER_SHAPE), twitter_as_space.try_cast("timestamp_ntz"))
        .when(value.rlike(EPOCH_SHAPE), epoch)
    )


def hours_between(earlier: Column, later: Column) -> Column:
    """``later - earlier`` in hours, for two ``TIMESTAMP_NTZ`` values."""
    return F.timestamp_diff("MICROSECOND", earlier, later).cast("double") / F.lit(3_600_000_000.0)
