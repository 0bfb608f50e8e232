"""Tweet text cleaning and tokenization as native Column expressions.

Every step is a built-in Spark expression, so cleaning runs inside the JVM
over whole columns; nothing here calls Python per row.

The cleaning rules are deliberately literal: ``rt`` is removed wherever it is
followed by whitespace, even inside a word (``smart people`` becomes
``smapeople``), deleting newlines joins the words around them, and link
removal stops at characters outside ``[\\w/%.-]`` such as ``?``.  Models
trained on these tokens depend on exactly this behavior.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns deleted from lower-cased text, applied one after another in
# this order: retweet marker, mentions (with and without the blanks before
# them), hashtags likewise, then four passes over links with and without the
# colon after the scheme.
CLEANING_PATTERNS: tuple[str, ...] = (
    r"rt\s+",
    r"\s+@\w+",
    r"@\w+",
    r"\s+#\w+",
    r"#\w+",
    r"(?:https?|http?)://[\w/%.-]+",
    r"(?:https?|http?)://[\w/%.-]+\s+",
    r"(?:https?|http?)//[\w/%.-]+\s+",
    r"(?:https?|http?)//[\w/%.-]+",
)

# What a text must hold for the next so many patterns to match; most texts hold little of it, and finding
# that out takes a fraction of a pattern's time.
_SIGNS = (("rt", 1), ("@", 2), ("#", 2), ("//", 1), ("//", 3))

# Tokens are the pieces between runs of non-word characters that consist of
# ASCII letters only.
TOKEN = r"(?<!\w)[a-zA-Z]++(?!\w)"


def delete_newlines(text: Column) -> Column:
    """Delete every ``\\n`` (a ``\\r`` stays)."""
    return F.replace(text, F.lit("\n"), F.lit(""))


def _delete(text: Column, patterns: Sequence[str]) -> Column:
    for pattern in patterns:
        text = F.regexp_replace(text, pattern, "")
    return text


def clean_text(text: Column) -> Column:
    """Lower-case, delete newlines, then delete each cleaning pattern in turn."""
    cleaned, first = delete_newlines(F.lower(text)), 0
    for sign, count in _SIGNS:
        patterns = CLEANING_PATTERNS[first : first + count]
        # Through an array of one, each step's text is worked out once, though named three times.
        step = F.transform(F.array(cleaned), lambda t: F.when(t.contains(sign), _delete(t, patterns)).otherwise(t))
        cleaned, first = F.get(step, F.lit(0)), first + count
    return cleaned


def tokenize(cleaned: Column) -> Column:
    """Split at runs of non-word characters and keep pure ASCII-letter pieces."""
    return F.regexp_extract_all(cleaned, F.lit(TOKEN), F.lit(0))


def remove_stopwords(tokens: Column, stopwords: Sequence[str]) -> Column:
    """Drop tokens equal to a stop word, keeping order and repeats.

    Matching is exact (case and blanks matter).  The words become an
    ``IN`` list, which the optimizer turns into a hash-set probe.
    """
    words = sorted({w for w in stopwords if w.isascii() and w.isalpha()})  # no other can equal a token
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(words))


def clean_tokens(text: Column, stopwords: Sequence[str]) -> Column:
    """The full chain used for training and scoring: clean, tokenize, filter."""
    return remove_stopwords(tokenize(clean_text(text)), stopwords)


def can_match_token(word: Column) -> Column:
    """True when a stop word could equal some token (non-empty, only a-z)."""
    return F.coalesce(word.rlike(r"^[a-z]+\z"), F.lit(False))
