"""Date expressions that are independent of the session time zone and locale."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, get, lit, make_date, weekday, year

# English names, in calendar order.
MONTHS = (
    "January February March April May June July August September October November December"
).split()
WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()


def date_id(day: Column) -> Column:
    """Convert a date to its date dimension key, a ``yyyyMMdd`` integer."""
    return year(day) * 10_000 + F.month(day) * 100 + dayofmonth(day)


def year_from_key(key: Column) -> Column:
    """Return the year of a ``yyyyMMdd`` key."""
    return (key / 10_000).cast("int")


def month_from_key(key: Column) -> Column:
    """Return the month, from 1 to 12, of a ``yyyyMMdd`` key."""
    return (key / 100).cast("int") % 100


def date_from_key(key: Column) -> Column:
    """Convert a ``yyyyMMdd`` key to a date."""
    return make_date(year_from_key(key), month_from_key(key), key % 100)


def month_name(month: Column) -> Column:
    """Return the English name of a month numbered from 1 to 12."""
    return _name_at_index(MONTHS, month - 1)


def weekday_name(day: Column) -> Column:
    """Return the English name of a date's day of the week."""
    return _name_at_index(WEEKDAYS, weekday(day))


def is_weekend(day: Column) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return weekday(day) >= WEEKDAYS.index("Saturday")


def _name_at_index(names: Sequence[str], index: Column) -> Column:
    return get(lit(list(names)), index)
