"""Rank tests and their assumption checks, implemented as aggregations over value counts.

``count_sample_values`` reduces the data to one row per ``hypothesis``, ``sample`` and ``value``,
with its count ``n`` and its rank in the sample. Any number of hypotheses can be tested in one query
plan, and no sample is collected into a single task. Undefined results, as for an empty or
zero-variance sample, are null.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    cbrt,
    col,
    count,
    count_if,
    exp,
    greatest,
    inline,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    when,
)

from lodgemart.functions.distributions import (
    chi_squared_p_value,
    normal_tail,
    p_value,
    f_test_p_value,
)
from lodgemart.functions.numeric import sum_or_zero
from lodgemart.operators.joins import lookup_join
from lodgemart.operators.quantiles import mean_value, quantile, add_cumulative_counts
from lodgemart.session import run_concurrently
from lodgemart.sources.scratch import materialize

HYPOTHESIS_KEY = ["hypothesis"]
SAMPLE_KEY = ["hypothesis", "sample"]

# Sample labels for a two-sample comparison.
FIRST, SECOND = "1", "2"

MIN_NORMALITY_SAMPLE = 8

# A sum of squares below this fraction of the total is floating-point noise and is treated as zero.
_NUMERIC_TOLERANCE = 1e-12


class Comparison(NamedTuple):
    """A named hypothesis, with expressions for each row's sample label and observed value."""

    hypothesis: str
    sample: Column
    value: Column


def count_sample_values(df: DataFrame, comparisons: Sequence[Comparison]) -> DataFrame:
    """Compute value counts for each comparison, excluding rows with a null sample or value.

    This is the only scan of the input. All downstream steps use the checkpointed counts.
    """
    entries = [
        struct(
            lit(comparison.hypothesis).alias("hypothesis"),
            comparison.sample.alias("sample"),
            comparison.value.cast("double").alias("value"),
        )
        for comparison in comparisons
    ]
    non_null_count = count_if(col("sample").isNotNull() & col("value").isNotNull())
    grouped = df.select(inline(array(*entries))).groupBy(*SAMPLE_KEY, "value")
    return add_cumulative_counts(
        grouped.agg(non_null_count.alias("n")).filter(col("n") > 0), SAMPLE_KEY
    )


def two_sample_report(counts: DataFrame, two_sided: bool) -> DataFrame:
    """Report one hypothesis in one row: sample statistics, assumption checks and Mann-Whitney U."""
    sample_stats, sums = run_concurrently(
        counts.sparkSession,
        lambda: materialize(describe_samples(counts)).coalesce(1),
        lambda: rank_sums(counts, pool_samples(counts)),
    )
    metrics = [
        F.max(when(col("sample") == sample, col(name))).alias(f"{name}_{sample}")
        for sample in (FIRST, SECOND)
        for name in ("n", "mean", "median", "k2", "k2_p")
    ]
    pivoted_stats = (
        with_normality_test(sample_stats).groupBy(*HYPOTHESIS_KEY).agg(*metrics)
    )
    test_result = mann_whitney(sums, lit(two_sided)).drop("n")
    return to_single_row(pivoted_stats, levene(sample_stats), test_result)


def multi_sample_report(counts: DataFrame) -> DataFrame:
    """Report one hypothesis in one row: pooled normality, Levene and Kruskal-Wallis tests."""
    pooled_counts = pool_samples(counts)
    pooled_stats, sample_stats, sums = run_concurrently(
        counts.sparkSession,
        lambda: describe_samples(pooled_counts),
        lambda: describe_samples(counts),
        lambda: rank_sums(counts, pooled_counts),
    )
    normality = with_normality_test(pooled_stats).select(*HYPOTHESIS_KEY, "k2", "k2_p")
    report = to_single_row(normality, levene(sample_stats), kruskal_wallis(sums))
    return report.select("k", "n", *report.drop("k", "n").columns)


def to_single_row(*results: DataFrame) -> DataFrame:
    """Merge the results for one hypothesis into exactly one row; counts are 0 for empty input."""
    report = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), results
    )
    return report.agg(
        *[
            (sum_or_zero(name) if dtype == "bigint" else F.max(name)).alias(name)
            for name, dtype in report.drop(*HYPOTHESIS_KEY).dtypes
        ]
    )


def describe_samples(counts: DataFrame) -> DataFrame:
    """Compute each sample's ``n``, ``mean`` and ``median``, plus inputs for the assumption checks.

    Those are the population ``skewness`` and ``kurtosis``, and the mean absolute and mean squared
    deviation from the median. They are computed in a second pass, once mean and median are known.
    """
    centres = counts.groupBy(*SAMPLE_KEY).agg(
        mean_value().alias("mean"), quantile(0.5).alias("median")
    )

    def weighted_mean(expr: Column) -> Column:
        return F.sum(expr * col("n")) / F.sum("n")

    deviation = col("value") - col("mean")
    distance_from_median = F.abs(col("value") - col("median"))
    variance = when(F.min("value") < F.max("value"), weighted_mean(deviation**2))
    return (
        lookup_join(counts, centres, SAMPLE_KEY)
        .groupBy(*SAMPLE_KEY, "mean", "median")
        .agg(
            try_divide(weighted_mean(deviation**3), variance**1.5).alias("skewness"),
            try_divide(weighted_mean(deviation**4), variance**2).alias("kurtosis"),
            weighted_mean(distance_from_median).alias("spread"),
            weighted_mean(distance_from_median**2).alias("squared_spread"),
            F.sum("n").alias("n"),
        )
    )


def pool_samples(counts: DataFrame) -> DataFrame:
    """Merge all samples of each hypothesis into one, and rank its values."""
    merged = counts.groupBy(*HYPOTHESIS_KEY, "value").agg(F.sum("n").alias("n"))
    return add_cumulative_counts(merged, HYPOTHESIS_KEY).withColumn(
        "sample", col("hypothesis")
    )


def with_normality_test(sample_stats: DataFrame) -> DataFrame:
    """Add the D'Agostino-Pearson statistic ``k2`` and its p-value ``k2_p`` to sample statistics.

    Skewness and kurtosis are each transformed to a z-score, following the method and notation of
    D'Agostino, Belanger and D'Agostino (1990).
    """
    n, w2, x, beta, a = (col(f"_{name}") for name in ("n", "w2", "x", "beta", "a"))
    b2 = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    kurtosis_variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    kurtosis_scale = sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    steps = [
        {"_n": when(col("n") >= MIN_NORMALITY_SAMPLE, col("n").cast("double"))},
        {
            "_w2": sqrt(2 * (b2 - 1)) - 1,
            "_x": (col("kurtosis") - 3 * (n - 1) / (n + 1)) / sqrt(kurtosis_variance),
            "_beta": 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * kurtosis_scale,
        },
        {"_a": 6 + 8 / beta * (2 / beta + sqrt(1 + 4 / beta**2))},
    ]
    for step in steps:
        sample_stats = sample_stats.withColumns(step)

    y = col("skewness") * sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    skew_score = try_divide(asinh(y * sqrt((w2 - 1) / 2)), sqrt(log(w2) / 2))
    cube = try_divide(1 - 2 / a, 1 + x * sqrt(2 / (a - 4)))
    kurtosis_score = (1 - 2 / (9 * a) - cbrt(cube)) / sqrt(2 / (9 * a))
    return (
        sample_stats.withColumn("k2", skew_score**2 + kurtosis_score**2)
        .withColumn("k2_p", p_value(exp(-col("k2") / 2)))
        .drop(*[name for step in steps for name in step])
    )


def levene(sample_stats: DataFrame) -> DataFrame:
    """Run the median-centred Levene test for equal variances (Brown and Forsythe, 1974)."""
    size, spread = col("n"), col("spread")
    sums = sample_stats.groupBy(*HYPOTHESIS_KEY).agg(
        (count("*") - 1).alias("between_df"),
        (F.sum(size) - count("*")).alias("within_df"),
        (F.sum(size * spread**2) - F.sum(size * spread) ** 2 / F.sum(size)).alias(
            "between"
        ),
        F.sum(size * (col("squared_spread") - spread**2)).alias("within"),
        F.sum(size * col("squared_spread")).alias("scale"),
    )
    between_dof = col("between_df")
    within_dof = col("within_df")
    between_ss = greatest("between", lit(0.0))
    is_defined = (between_dof > 0) & (col("within") > _NUMERIC_TOLERANCE * col("scale"))
    within_ss = when(is_defined, col("within"))
    tail_probability = f_test_p_value(
        within_ss / (within_ss + between_ss), between_dof, within_dof
    )
    return sums.select(
        *HYPOTHESIS_KEY,
        try_divide(between_ss * within_dof, within_ss * between_dof).alias("levene_w"),
        p_value(tail_probability).alias("levene_p"),
    )


def rank_sums(counts: DataFrame, pooled_counts: DataFrame) -> DataFrame:
    """Sum each sample's ranks and squared ranks, using the ranking from ``pool_samples``.

    Ties get their average rank. Ranks are centred on zero, which preserves precision for very large
    samples and makes the tie correction part of their variance.
    """
    centred_rank = col("preceding") + (col("n") - col("total")) / 2
    ranks = pooled_counts.select(*HYPOTHESIS_KEY, "value", centred_rank.alias("rank"))
    return (
        lookup_join(counts, ranks, [*HYPOTHESIS_KEY, "value"])
        .groupBy(*SAMPLE_KEY)
        .agg(
            F.sum(col("n") * col("rank")).alias("rank_sum"),
            F.sum(col("n") * col("rank") ** 2).alias("rank_squares"),
            F.sum("n").alias("n"),
        )
    )


def mann_whitney(sums: DataFrame, two_sided: Column) -> DataFrame:
    """Run the Mann-Whitney U test on two samples' ``rank_sums``, using the normal approximation.

    ``u_statistic`` counts the pairs where the first sample's value is larger, with ties as 0.5. The
    one-sided alternative is that this sample is greater, which makes ``rank_biserial`` negative.
    """
    is_first = col("sample") == FIRST
    totals = sums.groupBy(*HYPOTHESIS_KEY).agg(
        F.sum(when(is_first, col("n"))).cast("double").alias("first"),
        F.sum(when(~is_first, col("n"))).cast("double").alias("second"),
        F.sum(when(is_first, col("rank_sum"))).alias("lead"),
        F.sum("rank_squares").alias("rank_squares"),
        sum_or_zero("n").alias("n"),
    )
    pair_count = col("first") * col("second")
    centred_u = col("lead")
    n = col("n").cast("double")
    stddev = sqrt(try_divide(pair_count * col("rank_squares"), n * (n - 1)))
    z = try_divide(when(two_sided, F.abs(centred_u)).otherwise(centred_u) - 0.5, stddev)
    return totals.select(
        *HYPOTHESIS_KEY,
        "n",
        (pair_count / 2 + centred_u).alias("u_statistic"),
        p_value(when(two_sided, 2).otherwise(1) * normal_tail(z)).alias("p_value"),
        (0.0 - 2 * centred_u / pair_count).alias("rank_biserial"),
    )


def kruskal_wallis(sums: DataFrame) -> DataFrame:
    """Run the Kruskal-Wallis H test on ``rank_sums``, with the effect size ``epsilon_squared``."""
    k = col("k")
    n = col("n")
    h = col("h_statistic")
    explained_ratio = try_divide(F.sum(col("rank_sum") ** 2 / n), F.sum("rank_squares"))
    return (
        sums.groupBy(*HYPOTHESIS_KEY)
        .agg(
            explained_ratio.alias("explained"),
            count("*").alias("k"),
            F.sum(n).alias("n"),
        )
        .withColumn("h_statistic", when(k > 1, (n - 1) * col("explained")))
        .select(
            *HYPOTHESIS_KEY,
            k,
            n,
            h,
            p_value(chi_squared_p_value(h, k - 1)).alias("p_value"),
            try_divide(h - k + 1, n - k).alias("epsilon_squared"),
        )
    )


def sample_sizes(counts: DataFrame) -> DataFrame:
    """Return the ``size`` of each sample."""
    return counts.groupBy(*SAMPLE_KEY).agg(F.sum("n").alias("size"))


def filter_by_sample_size(counts: DataFrame, min_size: Column | int) -> DataFrame:
    """Filter value counts to the samples that have at least ``min_size`` observations."""
    eligible_samples = (
        sample_sizes(counts).filter(col("size") >= min_size).select(*SAMPLE_KEY)
    )
    return lookup_join(counts, eligible_samples, SAMPLE_KEY, "semi")


def profile_sample_sizes(counts: DataFrame, min_size: int) -> DataFrame:
    """Summarize sample sizes in one row, with counts before and after the ``min_size`` filter."""
    size, num_samples = col("value"), col("n")
    is_eligible = size >= min_size
    size_counts = (
        sample_sizes(counts)
        .groupBy(col("size").alias("value"))
        .agg(count("*").alias("n"))
    )
    sum_of_squares = (
        F.sum(num_samples * size**2) - F.sum(num_samples) * mean_value() ** 2
    )
    return add_cumulative_counts(size_counts, []).agg(
        sum_or_zero(num_samples).alias("groups_before"),
        sum_or_zero(num_samples * size).alias("rows_before"),
        mean_value().alias("mean_size"),
        sqrt(F.abs(try_divide(sum_of_squares, F.sum(num_samples) - 1))).alias(
            "std_size"
        ),
        F.min(size).alias("min_size"),
        quantile(0.25).alias("q1_size"),
        quantile(0.5).alias("median_size"),
        quantile(0.75).alias("q3_size"),
        F.max(size).alias("max_size"),
        sum_or_zero(when(~is_eligible, num_samples)).alias("small_groups"),
        sum_or_zero(when(is_eligible, num_samples)).alias("groups_after"),
        sum_or_zero(when(is_eligible, num_samples * size)).alias("rows_after"),
    )
