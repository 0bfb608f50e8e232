"""Column expressions for the corpus tree and its JSON tweet lines.

The corpus is a tree ``<city>/<genre>/<Movie_Title>_near-<x>-<y>`` of files
holding one JSON tweet per line.  City, genre and movie all come from the
file's path, so every file attribute is a function of the path column and
can be computed on each line without joining back to a file table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tweetmood.functions.strings import split_dropping_trailing_empty, trim_control


def path_depth(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit(""))) + 1


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def city_of(path: Column) -> Column:
    """The first path segment when the file lies exactly three levels deep."""
    return F.when(path_depth(path) == 3, F.substring_index(path, "/", 1))


def genre_of(path: Column) -> Column:
    return F.when(path_depth(path) == 3, F.substring_index(F.substring_index(path, "/", 2), "/", -1))


def name_head(name: Column) -> Column:
    """The file name up to its first '-' (all of it when there is none)."""
    return F.substring_index(name, "-", 1)


def movie_of(name: Column) -> Column:
    """Movie title from a file name; null when the head is shorter than 4 characters.

    The last four characters of the head (normally ``near``) are cut without
    checking them, ``_`` and ``#`` become spaces, and the result is trimmed,
    so ``Spider-Man_near-a-b`` gives ``Sp`` and ``X-Men_near-a-b`` gives null.
    """
    head = name_head(name)
    stem = F.left(head, F.length(head) - 4)
    spaced = trim_control(F.translate(stem, "_", " "))
    return F.when(F.length(head) >= 4, trim_control(F.translate(spaced, "#", " ")))


def file_reject_reason(path: Column) -> Column:
    """'depth', 'hidden', 'movie_name' or null for a file the scoring job reads."""
    name = file_name(path)
    return (
        F.when(path_depth(path) != 3, F.lit("depth"))
        .when(name.startswith("_") | name.startswith("."), F.lit("hidden"))
        .when(~F.coalesce(F.length(name_head(name)) >= 4, F.lit(False)), F.lit("movie_name"))
    )


def has_three_parts(name: Column) -> Column:
    """True when splitting at '-' and dropping trailing empty parts leaves three parts."""
    return F.size(split_dropping_trailing_empty(name, "-")) == 3


# JSON types a tweet field may hold: strings and numbers (as the variant
# reports them); anything else is the wrong type.
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
_BLANK = r"^\s*$"
_OBJECT_START = r"^\s*\{"


def _as_written(raw: Column, key: str, value: Column) -> Column:
    """A field as a string; a number as the line writes it, not as a parser would print it."""
    number = F.try_variant_get(value, "$", "double")
    written = F.regexp_extract_all(raw, F.lit(rf'(?<!\\)"{key}"\s*:\s*(-?\d[0-9eE.+-]*)'), F.lit(1))
    same = F.filter(written, lambda w: w.try_cast("double") == number)
    plain = F.try_variant_get(value, "$", "string")
    return F.when(F.schema_of_variant(value).rlike(_NUMBER_TYPES), F.coalesce(F.try_element_at(same, F.lit(-1)), plain)).otherwise(plain)


def _typed(line: str, key: str, kind: str) -> Column:
    """A top-level field of a wrapped line if its JSON type is ``kind``: 'string', or 'bigint' for whole numbers without fraction or exponent."""
    value = F.try_variant_get(line, f"$[0].{key}", "variant")
    return F.when(F.schema_of_variant(value) == kind.upper(), F.try_variant_get(value, "$", kind)).alias(key)


def with_parsed_line(df: DataFrame, line: str = "line", fields: dict[str, str] | None = None) -> DataFrame:
    """Add ``reason`` (null when accepted), ``text`` and ``time`` parsed from a corpus line.

    ``fields`` names more top-level fields to add, with 'string' or 'bigint'
    as type; a field of another JSON type is null.

    A line is accepted when, ignoring surrounding whitespace, it is exactly
    one JSON object in strict syntax whose ``text`` is a string or number
    and whose ``datetime`` is a string, number or null.  Of a repeated key the
    last value counts, and numbers keep the characters they are written with.
    The line is wrapped in brackets before parsing so that trailing text or a
    second value makes it invalid instead of being ignored; text that closes
    the bracket itself does not fit into braces.  Reasons, in order: blank,
    not_json, no_text, null_text, bad_text, no_datetime, bad_datetime.

    The parse runs in stages, each materialised as a column, so every line
    is parsed once.  The results come out of a one-row generator, which
    keeps later filters on ``reason`` from being pushed below the parse
    and evaluating it a second time.  They are ready before it, since Spark
    compiles a projection but interprets such a generator.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    raw = F.col(line)
    closed = F.when(raw.contains("]"), F.try_parse_json(F.concat(F.lit('{"line":'), raw, F.lit("}"))).isNotNull()).otherwise(True)
    staged = df.withColumn("_json", F.try_parse_json(F.concat(F.lit("["), raw, F.lit("]"))))
    single = F.col("_json").isNotNull() & F.try_variant_get("_json", "$[1]", "variant").isNull()
    # Fields are taken out of the wrapped line: taking the object out first would build it anew for each line.
    staged = staged.withColumn("_line", F.when(raw.rlike(_OBJECT_START) & single & closed, F.col("_json")))
    staged = staged.withColumn("_text_v", F.try_variant_get("_line", "$[0].text", "variant")).withColumn(
        "_time_v", F.try_variant_get("_line", "$[0].datetime", "variant")
    )
    text_v, time_v = F.col("_text_v"), F.col("_time_v")

    def scalar_ok(v: Column) -> Column:
        kind = F.schema_of_variant(v)
        return (kind == "STRING") | kind.rlike(_NUMBER_TYPES)

    reason = (
        F.when(F.col("_line").isNull(), F.when(raw.rlike(_BLANK), F.lit("blank")).otherwise(F.lit("not_json")))
        .when(text_v.isNull(), F.lit("no_text"))
        .when(F.is_variant_null(text_v), F.lit("null_text"))
        .when(~scalar_ok(text_v), F.lit("bad_text"))
        .when(time_v.isNull(), F.lit("no_datetime"))
        .when(~(F.is_variant_null(time_v) | scalar_ok(time_v)), F.lit("bad_datetime"))
    )
    parsed = F.struct(
        reason.alias("reason"),
        _as_written(raw, "text", text_v).alias("text"),
        _as_written(raw, "datetime", time_v).alias("time"),
        *(_typed("_line", key, kind) for key, kind in (fields or {}).items()),
    )
    keep = [c for c in df.columns]
    return staged.select(*keep, F.array(parsed).alias("_parsed")).select(*keep, F.inline_outer("_parsed"))
