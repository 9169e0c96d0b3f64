"""Text normalization for categories, place names and review comments."""

import html
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    concat,
    initcap,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    substring,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StringType

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_WHITE_SPACE_PATTERN = r"\p{IsWhite_Space}"
_LETTERS_ONLY_TABLE = re.sub(rb"[^A-Za-z\x80-\xff]", b" ", bytes(range(256)))


def strip(text: Column) -> Column:
    """Strip surrounding whitespace, including the tabs and no-break spaces that ``trim`` keeps."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_category(text: Column) -> Column:
    """Strip and lowercase a category label."""
    return lower(strip(text))


def normalize_place(text: Column) -> Column:
    """Strip a place name and capitalise every run of letters, as in ``Lac-D'Urva (Nord)``.

    ``initcap`` starts a word only after a space, so each run borrows one for the call.
    """
    spaced = regexp_replace(strip(text), r"\p{L}+", " $0")
    return regexp_replace(initcap(spaced), r" (?=\p{L})", "")


def excerpt(comment: Column, max_length: int) -> Column:
    """Replace ``<br>`` tags with paragraph breaks and truncate the comment for display."""
    text = regexp_replace(comment, f"<br{_WHITE_SPACE_PATTERN}*/?>", "\n\n")
    truncated = concat(substring(text, 1, max_length), lit("\N{HORIZONTAL ELLIPSIS}"))
    return when(length(text) > max_length, truncated).otherwise(text)


def plain_text(markup: Column) -> Column:
    """Decode HTML entities once, replace tags with spaces and collapse whitespace.

    Spark has no HTML5 entity decoder, so this uses an Arrow UDF. Arrow's regular expressions also
    run in linear time. Only texts that may contain an entity are converted to Python objects.
    """
    return _strip_html_udf(make_valid_utf8(markup))


def words(text: Column) -> Column:
    """Tokenize text into lowercase sequences of letters."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def normalize_word_text(text: Column) -> Column:
    """Prepare text for ``split_words``: lowercase and replace non-ASCII non-letters with spaces."""
    return regexp_replace(lower(text), r"[\P{ASCII}&&\P{L}]", " ")


def split_words(texts: pa.Array) -> pa.ListArray:
    """Tokenize a batch of ``normalize_word_text`` output into the same tokens as ``words``.

    A text with no words yields a single empty string.
    """
    validity, offsets, data = texts.buffers()
    buffers = [
        validity,
        offsets,
        pa.py_buffer(data.to_pybytes().translate(_LETTERS_ONLY_TABLE)),
    ]
    letters_only = pa.Array.from_buffers(
        texts.type, len(texts), buffers, offset=texts.offset
    )
    return pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(letters_only.fill_null(""))
    )


def extract_json_string(json_text: Column, key: str) -> Column:
    """Return the string at a top-level key, or null for non-string values and malformed JSON."""
    value = try_variant_get(try_parse_json(json_text), f"$.{key}", "variant")
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def _unescape(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits. Truncate to eight digits, which is
        # still above the maximum code point.
        return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


def _unescape_batch(texts: pa.Array) -> pa.Array:
    dict_encoded = texts.dictionary_encode()
    unescaped = pa.array(
        map(_unescape, dict_encoded.dictionary.to_pylist()), pa.string()
    )
    return unescaped.take(dict_encoded.indices)


def _strip_html_batch(texts: pa.Array) -> pa.Array:
    with_entities = pc.if_else(
        pc.match_substring_regex(texts, "&[#A-Za-z]"), texts, None
    )
    decoded = pc.coalesce(_unescape_batch(with_entities), texts.cast(pa.string()))
    without_tags = pc.replace_substring_regex(decoded, "<[^>]+>", " ")
    # Single ASCII spaces need no replacement, and skipping them avoids most of the cost.
    whitespace_pattern = f"[{WHITE_SPACE}]{{2,}}|[{WHITE_SPACE.replace(' ', '')}]"
    return pc.ascii_trim(
        pc.replace_substring_regex(without_tags, whitespace_pattern, " "), " "
    )


# Marked nondeterministic only so that a filter on the result does not evaluate the UDF twice.
_strip_html_udf = arrow_udf(_strip_html_batch, StringType()).asNondeterministic()
