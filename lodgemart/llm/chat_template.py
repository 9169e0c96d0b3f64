"""Chat template for formatting conversations and parsing them back losslessly.

A turn is serialized as ``<turn>role<text>content</turn>`` followed by a newline. Within roles and
texts, any of the three markers, with zero or more backslashes after its ``<``, is escaped with one
more backslash. This prevents content from injecting a turn and leaves all other text unchanged.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
)

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"

_MARKER_SUFFIX_PATTERN = r"(\\*+(?:/?turn|text)>)"


def escape(text: Column) -> Column:
    """Escape all template markers in the text."""
    return regexp_replace(text, f"<{_MARKER_SUFFIX_PATTERN}", r"<\\$1")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return regexp_replace(text, rf"<\\{_MARKER_SUFFIX_PATTERN}", "<$1")


def turn_header(role: Column) -> Column:
    """Return the header that precedes a turn's escaped text."""
    return concat(lit(TURN_START), escape(role), lit(TEXT_START))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (``role``, ``text``) structs."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(substring_index(turn, TEXT_START, 1), TURN_START, -1)
        text = substring_index(turn, TEXT_START, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(array_remove(split(formatted, TURN_END), ""), parse_turn)
