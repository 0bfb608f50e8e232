"""Corpus files and lines: which are read, how they parse, and what is quarantined.

A file is read only when it lies exactly three levels below the corpus root,
is not hidden, and its name yields a movie title.  Each line of a readable
file is either accepted (one strict JSON object with usable ``text`` and
``datetime``) or rejected with one reason, so accepted plus rejected lines
always equal the lines of readable files.  All file attributes derive from
the path column, so these steps are narrow and need no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetmood.functions.corpus import (
    city_of,
    file_name,
    file_reject_reason,
    genre_of,
    movie_of,
    name_head,
    with_parsed_line,
    path_depth,
)


def corpus_files(lines: DataFrame) -> DataFrame:
    """One row per file: depth, city, genre, name, movie, line count and reject reason."""
    per_file = lines.groupBy("path").agg(F.count(F.lit(1)).alias("n_lines"))
    path = F.col("path")
    return per_file.select(
        "path",
        path_depth(path).cast("int").alias("depth"),
        city_of(path).alias("city"),
        genre_of(path).alias("genre"),
        file_name(path).alias("file_name"),
        movie_of(file_name(path)).alias("movie"),
        "n_lines",
        file_reject_reason(path).alias("reject_reason"),
    )


def readable_lines(lines: DataFrame) -> DataFrame:
    """Lines of files the scoring job reads, with cityname, genre and moviename."""
    path = F.col("path")
    return lines.where(file_reject_reason(path).isNull()).select(
        "path",
        "line_no",
        "line",
        "modified",
        city_of(path).alias("cityname"),
        genre_of(path).alias("genre"),
        movie_of(file_name(path)).alias("moviename"),
    )


def parsed_lines(lines: DataFrame, fields: dict[str, str] | None = None) -> DataFrame:
    """Readable lines with ``reason`` (null when accepted), ``text``, ``time`` and more ``fields`` by name and type."""
    return with_parsed_line(readable_lines(lines), fields=fields)


def judged_lines(lines: DataFrame, fields: dict[str, str] | None = None) -> DataFrame:
    """Every line, each parsed once: why it can't be scored, or its names, ``text`` and ``time``.

    ``level`` is 'file' where the reason is the file's (its lines are not read), 'line' where it is the line's own.
    """
    path = F.col("path")
    named = lines.select(
        *lines.columns,
        city_of(path).alias("cityname"),
        genre_of(path).alias("genre"),
        movie_of(file_name(path)).alias("moviename"),
        file_reject_reason(path).alias("_file"),
    )
    judged = with_parsed_line(named, fields=fields)
    level = F.when(F.col("_file").isNotNull(), F.lit("file")).when(F.col("reason").isNotNull(), F.lit("line"))
    return judged.withColumn("level", level).withColumn("reason", F.coalesce("_file", "reason")).drop("_file")


def accepted_lines(lines: DataFrame, fields: dict[str, str] | None = None) -> DataFrame:
    """One row per accepted line: path, line_no, modified, names, text, time and more ``fields`` by name and type."""
    return parsed_lines(lines, fields).where(F.col("reason").isNull()).drop("reason", "line")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines of readable files that cannot be scored, each with its first reason."""
    return parsed_lines(lines).where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")


def file_heads(lines: DataFrame) -> DataFrame:
    """Readable files with the head of their name (up to the first '-')."""
    files = corpus_files(lines).where(F.col("reject_reason").isNull())
    return files.select("path", F.col("movie").alias("moviename"), name_head(F.col("file_name")).alias("head"))
