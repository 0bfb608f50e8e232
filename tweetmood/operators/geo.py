"""The city coordinate map and the lookup that attaches it to tweets.

The geo file has lines ``city=lat,lon``.  Keys are trimmed and lower-cased,
values trimmed and never checked; comments, empty lines and lines that do
not split into exactly two parts are skipped, and when a key repeats the
last line wins.  A city without an entry takes the ``default`` entry, or a
fixed point when there is none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tweetmood.functions.strings import split_dropping_trailing_empty, trim_control

# Coordinates used when a city has no entry and the map has no 'default' key.
FALLBACK_LOCATION = "41.8781136000,-87.6297982000"
DEFAULT_KEY = "default"

# The map is joined by broadcast when it has at most this many keys; a
# larger map is joined with a shuffle instead.
MAX_BROADCAST_KEYS = 1_000_000


def geo_candidates(geo_lines: DataFrame) -> DataFrame:
    """Every geo line with ``skip_reason`` and, for candidates, ``city_key`` and ``location``.

    ``skip_reason`` is 'empty', 'comment', 'no_equals' or 'parts', or null
    for a line that defines a key.
    """
    line = F.col("line")
    parts = split_dropping_trailing_empty(line, "=")
    reason = (
        F.when(line == "", F.lit("empty"))
        .when(trim_control(line).startswith("#"), F.lit("comment"))
        .when(~line.contains("="), F.lit("no_equals"))
        .when(F.size(parts) != 2, F.lit("parts"))
    )
    return geo_lines.select(
        "line_no",
        "line",
        reason.alias("skip_reason"),
        F.when(reason.isNull(), F.lower(trim_control(parts.getItem(0)))).alias("city_key"),
        F.when(reason.isNull(), trim_control(parts.getItem(1))).alias("location"),
    )


def city_geo_map(geo_lines: DataFrame) -> DataFrame:
    """``(city_key, location)``, one row per key, the largest line number winning."""
    kept = geo_candidates(geo_lines).where(F.col("skip_reason").isNull())
    return kept.groupBy("city_key").agg(F.max_by("location", "line_no").alias("location"))


def geo_lines_dropped(geo_lines: DataFrame) -> DataFrame:
    """Lines that do not supply the final map, with the reason ('overridden' for lost repeats)."""
    cand = geo_candidates(geo_lines)
    winners = (
        cand.where(F.col("skip_reason").isNull())
        .groupBy("city_key")
        .agg(F.max("line_no").alias("winning_line"))
    )
    return (
        cand.join(winners, "city_key", "left")
        .select(
            "line_no",
            "line",
            F.coalesce(
                F.col("skip_reason"),
                F.when(F.col("line_no") < F.col("winning_line"), F.lit("overridden")),
            ).alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def geo_key_conflicts(geo_lines: DataFrame) -> DataFrame:
    """Keys defined on two or more lines, their values in file order and the winner."""
    kept = geo_candidates(geo_lines).where(F.col("skip_reason").isNull())
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "location")))
    return (
        kept.groupBy("city_key")
        .agg(F.count(F.lit(1)).cast("int").alias("n_lines"), ordered.alias("_o"))
        .where(F.col("n_lines") >= 2)
        .select(
            "city_key",
            "n_lines",
            F.transform("_o", lambda x: x["location"]).alias("locations"),
            F.element_at("_o", -1)["location"].alias("winner"),
        )
    )


def city_key_of(city: Column) -> Column:
    return F.lower(trim_control(city))


def default_location(geo_map: DataFrame) -> str:
    """The 'default' entry's location, or the fixed fallback point."""
    row = geo_map.where(F.col("city_key") == DEFAULT_KEY).select("location").first()
    return FALLBACK_LOCATION if row is None else row[0]


def with_location(df: DataFrame, city: str, geo_map: DataFrame, is_default: str | None = None) -> DataFrame:
    """Add ``location`` (and optionally a flag for cities without an entry) to each row.

    The lookup is a left join on the trimmed, lower-cased city, so the row
    count never changes.  The map is broadcast after checking its size.
    """
    fallback = default_location(geo_map)
    n_keys = geo_map.count()
    right = geo_map.select(F.col("city_key").alias("_geo_key"), F.col("location").alias("_geo_location"))
    if n_keys <= MAX_BROADCAST_KEYS:
        right = F.broadcast(right)
    joined = df.join(right, city_key_of(F.col(city)) == F.col("_geo_key"), "left")
    out = joined.withColumn("location", F.coalesce(F.col("_geo_location"), F.lit(fallback)))
    if is_default:
        out = out.withColumn(is_default, F.col("_geo_key").isNull())
    return out.drop("_geo_key", "_geo_location")
