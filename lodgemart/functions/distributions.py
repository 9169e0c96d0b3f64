"""Tail probabilities for test statistics.

These are only evaluated on result rows. They use the special functions in Apache Commons Math,
which ships with Spark.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl, try_reflect, when

MIN_P_VALUE = 1e-300

_SPECIAL_FUNCTIONS = "org.apache.commons.math3.special"


def normal_tail(z: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``z``."""
    return _call_special_function("Erf", "erfc", z / 2**0.5) / 2


def chi_squared_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail probability of the chi-squared distribution."""
    return _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)


def f_test_p_value(
    unexplained: Column, dof_between: Column, dof_within: Column
) -> Column:
    """Return the upper-tail p-value of an F-test from the ``unexplained`` fraction of variance.

    ``dof_between`` and ``dof_within`` are the degrees of freedom. When ``dof_between`` is 1, this
    equals the two-sided p-value of Student's t-test.
    """
    tail = _call_special_function(
        "Beta", "regularizedBeta", unexplained, dof_within / 2, dof_between / 2
    )
    return when(unexplained <= 0, 0.0).when(unexplained >= 1, 1.0).otherwise(tail)


def p_value(tail: Column) -> Column:
    """Cap a tail probability at 1, and flush values too small for double precision to 0."""
    return when(tail < MIN_P_VALUE, 0.0).when(tail > 1, 1.0).otherwise(tail)


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    result = try_reflect(
        lit(f"{_SPECIAL_FUNCTIONS}.{class_name}"), lit(method), *double_args
    )
    return nanvl(result.cast("double"), lit(None))
