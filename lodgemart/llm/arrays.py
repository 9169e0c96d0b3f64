"""Array expressions that stay fast on the arrays of very long texts."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to ``body``.

    An expression that is mentioned inside a lambda is otherwise computed again for each element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def indexes(values: Column) -> Column:
    """Return the positions of an array's elements, from 0."""
    return transform(values, lambda _, index: index)


def between(values: Column, start: Column, stop: Column) -> Column:
    """Return the elements from position ``start`` up to, not including, ``stop``."""
    return F.slice(values, start + 1, greatest(stop - start, lit(0)))


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return each element combined with all before it, for an associative ``combine``.

    The reach doubles with each pass (Hillis and Steele, 1986). Appending to an array element by
    element would copy it every time.
    """

    def double_reach(totals: Column, step: Column) -> Column:
        reach = call_function("shiftleft", lit(1), step)
        return transform(
            totals,
            lambda total, index: when(index < reach, total).otherwise(
                combine(get(totals, index - reach), total)
            ),
        )

    def scan(bound: Column) -> Column:
        last_step = log2(greatest(size(bound), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), bound, double_reach)

    return bind(values, scan)
