"""Percentile bootstrap confidence intervals for group means.

Sampling ``n`` rows with replacement is equivalent to drawing multinomial counts for the distinct
values, so the cost scales with distinct values rather than rows. Each group's values are split
into blocks. A resample's draws are allocated first across blocks and then within each block,
which is exact and lets blocks run in separate tasks.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, DoubleType

from lodgemart.operators.joins import lookup_join
from lodgemart.operators.ordering import running_total
from lodgemart.operators.quantiles import value_counts
from lodgemart.settings import get_task_count

MIN_BLOCK_VALUES = 512
RESAMPLES_PER_STEP = 500

# Drawing one value's multinomial count costs about as much as sampling this many individual rows.
_PICKS_PER_COUNT = 8


def bootstrap_means(
    df: DataFrame,
    group_column: str,
    value_column: str,
    resamples: int = 10_000,
    confidence: float = 0.95,
    seed: int = 42,
    min_size: int = 1,
) -> DataFrame:
    """Return ``n``, ``mean`` and a confidence interval per group with at least ``min_size`` values.

    Random streams are keyed by seed, group and block, so the same values and seed produce the same
    interval regardless of row order, partitioning or task retries.
    """
    first_resample = explode(lit(list(range(0, resamples, RESAMPLES_PER_STEP))))
    steps = (
        _build_blocks(
            value_counts(df, [group_column], value_column), group_column, min_size
        )
        .withColumn("stream", shiftrightunsigned(xxhash64(group_column, lit(seed)), 1))
        .withColumn("first", first_resample)
        .withColumn("length", least(lit(RESAMPLES_PER_STEP), resamples - col("first")))
        .repartition(get_task_count(df.sparkSession), "stream", "block", "first")
    )
    step = struct(
        "stream", "first", "length", "block", "block_sizes", "values", "counts"
    )
    keys = [group_column, "n", "mean"]
    zeros = array_repeat(lit(0.0), col("length"))
    totals = aggregate(
        collect_list("sums"), zeros, lambda acc, sums: zip_with(acc, sums, _add)
    )
    resampled = (
        steps.select(*keys, "first", "length", _batch_block_sums(step).alias("sums"))
        .groupBy(*keys, "first", "length")
        .agg(totals.alias("sums"))
        .groupBy(*keys)
        .agg(sort_array(flatten(collect_list("sums"))).alias("sums"))
    )

    def percentile(level: float) -> Column:
        position = (resamples - 1) * level
        below = col("sums")[math.floor(position)]
        above = col("sums")[math.ceil(position)]
        return (below + (above - below) * (position % 1)) / col("n")

    lower = percentile((1 - confidence) / 2)
    upper = percentile((1 + confidence) / 2)
    interval = {"ci_lower": lower, "ci_upper": upper, "ci_width": upper - lower}
    return resampled.withColumns(interval).drop("sums")


def _add(left: Column, right: Column) -> Column:
    return left + right


def _build_blocks(counts: DataFrame, group_column: str, min_size: int) -> DataFrame:
    """Split value counts into numbered blocks and attach each group's size, mean and block sizes."""
    # This width bounds both block length and block count to O(sqrt(distinct values)).
    block_width = greatest(lit(MIN_BLOCK_VALUES), ceil(sqrt("total")))
    entries = sort_array(collect_list(struct("value", "n")))
    blocks = (
        running_total(counts, [group_column], ["value"])
        .groupBy(group_column, floor(col("preceding") / block_width).alias("block"))
        .agg(
            entries["value"].alias("values"),
            entries["n"].alias("counts"),
            F.sum(col("value").cast("double") * col("n")).alias("sum"),
            F.sum("n").alias("size"),
        )
    )
    group_stats = blocks.groupBy(group_column).agg(
        sort_array(collect_list(struct("block", "size")))["size"].alias("block_sizes"),
        F.sum("size").alias("n"),
        (F.sum("sum") / F.sum("size")).alias("mean"),
    )
    return lookup_join(blocks, group_stats.where(col("n") >= min_size), [group_column])


def _block_sums(step: dict) -> np.ndarray:
    """Sum the values that one block contributes to each of a step's resamples."""
    values = step["values"].astype(float)
    counts = step["counts"]
    draws = _block_draw_counts(step)
    rng = _create_rng(step, step["block"], step["block"] + 1)
    if counts.mean() > _PICKS_PER_COUNT:
        return (rng.multinomial(draws, counts / counts.sum()) * values).sum(axis=1)
    observations = values.repeat(counts)
    samples = observations[rng.integers(len(observations), size=draws.sum())]
    sums = np.zeros(len(draws))
    sums[draws > 0] = np.add.reduceat(samples, (draws.cumsum() - draws)[draws > 0])
    return sums


def _block_draw_counts(step: dict) -> np.ndarray:
    """Return this block's draw count per resample, using repeated binomial splits of the blocks."""
    sizes = step["block_sizes"]
    draws = np.full(step["length"], sizes.sum())
    start, end = 0, len(sizes)
    while end - start > 1:
        middle = (start + end) // 2
        left_probability = sizes[start:middle].sum() / sizes[start:end].sum()
        left_draws = _create_rng(step, start, end).binomial(draws, left_probability)
        if step["block"] < middle:
            draws, end = left_draws, middle
        else:
            draws, start = draws - left_draws, middle
    return draws


def _create_rng(step: dict, start: int, end: int) -> np.random.Generator:
    """Create a seeded RNG for a block range, which each block in it can reproduce independently."""
    return np.random.default_rng([step["stream"], step["first"], start, end])


@arrow_udf(ArrayType(DoubleType()))
def _batch_block_sums(steps: pa.Array) -> pa.Array:
    records = pa.Table.from_struct_array(steps).to_pandas().to_dict("records")
    return pa.array(map(_block_sums, records), pa.list_(pa.float64()))
