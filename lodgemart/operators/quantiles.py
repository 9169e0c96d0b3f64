"""Exact quantiles, box plot statistics and histograms for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. Here values are first
counted, which aggregates duplicates before the shuffle, and then ranked by cumulative count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from lodgemart.functions.numeric import sum_or_zero
from lodgemart.operators.joins import lookup_join
from lodgemart.operators.ordering import running_total

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5


def value_counts(df: DataFrame, group_keys: Sequence[str], column: str) -> DataFrame:
    """Count each group's non-null values: one row per group and ``value``, with its count ``n``."""
    counts = df.groupBy(*group_keys, col(column).alias("value")).agg(
        count(column).alias("n")
    )
    # Filter on the count rather than the value so that Spark does not evaluate each value twice.
    return counts.filter(col("n") > 0)


def add_cumulative_counts(counts: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add the group's count of smaller values (``preceding``) and its size (``total``)."""
    return running_total(counts, group_keys, ["value"], col("n"))


def rank_values(df: DataFrame, group_keys: Sequence[str], column: str) -> DataFrame:
    """Count and rank each group's values, as input for ``quantile`` and ``mean_value``."""
    return add_cumulative_counts(value_counts(df, group_keys, column), group_keys)


def quantile(level: float) -> Column:
    """Aggregate ranked values to a quantile, interpolated at position ``(n - 1) * level``."""
    position = (col("total") - 1) * level

    def value_at(index: Column) -> Column:
        return F.max(when(col("preceding") <= index, col("value"))).cast("double")

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    fraction = F.max(position - floor(position))
    interpolated = (
        (lower + upper) / 2 if level == 0.5 else lower + (upper - lower) * fraction
    )
    return when(lower == upper, lower).otherwise(interpolated)


def mean_value() -> Column:
    """Aggregate value counts to their frequency-weighted mean."""
    return F.sum(col("value").cast("double") * col("n")) / F.sum("n")


def compute_medians(
    df: DataFrame, group_keys: Sequence[str], column: str, alias: str
) -> DataFrame:
    """Return the exact median, as column ``alias``, of each group that has non-null values."""
    return (
        rank_values(df, group_keys, column)
        .groupBy(*group_keys)
        .agg(quantile(0.5).alias(alias))
    )


def tukey_fences(q1: Column, q3: Column) -> dict[str, Column]:
    """Return Tukey's outlier bounds, 1.5 interquartile ranges outside the quartiles."""
    margin = IQR_MULTIPLIER * (q3 - q1)
    return {"lower_bound": q1 - margin, "upper_bound": q3 + margin}


def compute_box_statistics(
    df: DataFrame, group_keys: Sequence[str], column: str
) -> DataFrame:
    """Return each group's size, quartiles, fences, whiskers and outlier count."""
    ranked = rank_values(df, group_keys, column)
    box_stats = (
        ranked.groupBy(*group_keys)
        .agg(*[quantile(level).alias(name) for name, level in QUARTILES.items()])
        .withColumns(tukey_fences(col("q1"), col("q3")))
    )
    in_bounds = col("value").between(col("lower_bound"), col("upper_bound"))
    return (
        lookup_join(ranked, box_stats, group_keys)
        .groupBy(*box_stats.columns)
        .agg(
            F.sum("n").alias("n"),
            F.min(when(in_bounds, col("value"))).alias("whisker_low"),
            F.max(when(in_bounds, col("value"))).alias("whisker_high"),
            sum_or_zero(when(~in_bounds, col("n"))).alias("outlier_count"),
        )
    )


def approx_quartiles(
    df: DataFrame, group_keys: Sequence[str], column: str, accuracy: int = 1_000
) -> DataFrame:
    """Estimate quartiles and fences in one pass, with relative rank error ``1 / accuracy``."""
    approx_stats = df.groupBy(*group_keys).agg(
        count(column).alias("n"),
        percentile_approx(column, list(QUARTILES.values()), accuracy).alias(
            "_estimates"
        ),
    )
    estimates = [
        col("_estimates")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return (
        approx_stats.filter(col("n") > 0)
        .select(*group_keys, "n", *estimates)
        .withColumns(tukey_fences(col("q1"), col("q3")))
    )


def compute_histogram(
    df: DataFrame, group_keys: Sequence[str], column: str, bins: int
) -> DataFrame:
    """Count each group's values in equal-width bins between its minimum and maximum.

    The maximum falls in the last bin, and empty bins are omitted.
    """
    x = col("_x")
    low = col("_low")
    high = col("_high")
    values = df.select(*group_keys, col(column).cast("double").alias("_x")).filter(
        x.isNotNull()
    )
    bounds = values.groupBy(*group_keys).agg(
        F.min(x).alias("_low"), F.max(x).alias("_high")
    )
    bin_index = coalesce(floor(try_divide((x - low) * bins, high - low)), lit(0))

    def bin_edge(index: Column) -> Column:
        return low + index * (high - low) / bins

    return (
        lookup_join(values, bounds, group_keys)
        .withColumn("bin", least(bin_index, lit(bins - 1)).cast("int"))
        .groupBy(*group_keys, "bin", low, high)
        .agg(count("*").alias("n"))
        .select(
            *group_keys,
            "bin",
            bin_edge(col("bin")).alias("bin_lower"),
            bin_edge(col("bin") + 1).alias("bin_upper"),
            "n",
        )
    )
