"""String helpers with the semantics of the files the jobs read.

Configuration and path strings are trimmed the way Java trims: every
character up to U+0020 (tabs included) goes from both ends.  Spark's own
``trim`` only removes spaces, so these helpers use a regex instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CONTROL = "".join(map(chr, range(0x21)))


def trim_control(c: Column) -> Column:
    """Remove every character up to U+0020 from both ends."""
    return F.btrim(c, F.lit(_CONTROL))


def split_dropping_trailing_empty(c: Column, sep: str) -> Column:
    """Split at every ``sep`` and drop empty parts at the end only.

    ``sep`` is a single literal character.  An input made only of separators
    gives an empty array.
    """
    body = F.regexp_replace(c, "[" + sep + "]+\\z", "")
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, "[" + sep + "]"))
