"""Strict parsers for exported text. Invalid values become null.

Spark's casts are too permissive for these exports (``12d`` as a number, ``2024-2-3 x`` as a
date, ``yes`` as a boolean), so each parser validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, substring_index, try_to_date, when

from lodgemart.functions.numeric import is_finite

_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_STANDARD_PRICE_PATTERN = r"\A\$[\d,]{1,20}\.\d++\z"
_INTEGER_PATTERN = r"\A\s*+[+-]?\d++(?:\.0*+)?\s*+\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def parse_number(text: Column) -> Column:
    """Parse a finite decimal, with optional sign, exponent and surrounding ASCII whitespace."""
    # A failed cast creates an expensive exception, so null out placeholders such as "NA" first.
    number = when(text.rlike(_DECIMAL_PATTERN), text).try_cast("double")
    return when(is_finite(number), number)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer without an intermediate cast to double. ``4.0`` parses as 4."""
    return when(
        text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1).try_cast("bigint")
    )


def parse_price(text: Column) -> Column:
    """Parse an amount such as ``$1,250.00`` or ``-$5``, keeping its sign."""
    amount_text = replace(replace(text, lit("$")), lit(","))
    # Fast path: nearly all prices use the standard format and can skip the general parser's checks.
    fast_path = when(
        text.rlike(_STANDARD_PRICE_PATTERN), amount_text.try_cast("double")
    )
    return fast_path.otherwise(parse_number(amount_text))


def parse_day(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    # Unlike ``try_cast``, this does not create an exception internally for an invalid date.
    return when(text.rlike(_DATE_PATTERN), try_to_date(text))


def parse_flag(text: Column) -> Column:
    """Parse exactly ``t`` as true and exactly ``f`` as false."""
    return when(text.isin("t", "f"), text == "t")
