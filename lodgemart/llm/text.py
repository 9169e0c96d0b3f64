"""Text helpers and the default word tokenization for corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    regexp_extract_all,
    translate,
)

# A run of characters other than ASCII whitespace, consistent with Python's ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z only, so the result is independent of locale and Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize text into an ordered array of words. Null returns an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def has_word(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return null_to_empty(text).rlike(WORD_PATTERN)


def first_words(text: Column | str, count: Column) -> Column:
    """Truncate text after ``count`` words, preserving the original whitespace."""
    words_with_whitespace = words(text, rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}")
    return array_join(F.slice(words_with_whitespace, 1, count.cast("int")), "")
