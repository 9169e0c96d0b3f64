"""Running totals, row numbering and top-N selection without sorting a large group in one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    raise_error,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from lodgemart.operators.joins import equi_join, lookup_join
from lodgemart.settings import ROWS_PER_TASK, get_setting
from lodgemart.sources.scratch import materialize, materialize_with_size


def running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    weight: Column | None = None,
) -> DataFrame:
    """Add each group's exclusive running sum of ``weight`` as ``preceding``, and its ``total``.

    Rows must be unique on ``group_by`` and ``order_by``; ``weight`` defaults to 1. A table too
    large for one task is split evenly into range partitions. Each partition is summed
    independently, and only a group's partition subtotals are combined in a single task.
    """
    weight = lit(1) if weight is None else weight
    keys = [*group_by, "_slice"]
    materialized = materialize_with_size(df.withColumn("_slice", lit(0)))
    rows_per_task = get_setting(df.sparkSession, ROWS_PER_TASK)
    num_partitions = math.ceil(materialized.rows / rows_per_task)
    if num_partitions <= 1:
        # With a single partition, neither this window nor downstream aggregates need a shuffle.
        is_small = materialized.rows <= rows_per_task // 10
        input_df = materialized.frame.coalesce(1) if is_small else materialized.frame
        return _windowed_total(input_df, keys, order_by, weight).drop("_slice")

    # Range boundaries are sampled, so materialize the partitions to keep both reads consistent.
    partitioned = materialized.frame.repartitionByRange(
        num_partitions, *group_by, *order_by
    )
    with_partition_id = materialize(
        partitioned.withColumn("_slice", spark_partition_id())
    )
    subtotals = with_partition_id.groupBy(*keys).agg(F.sum(weight).alias("_size"))
    offsets = _windowed_total(subtotals, group_by, ["_slice"], col("_size")).select(
        *keys, col("preceding").alias("_offset"), "total"
    )
    local_totals = _windowed_total(with_partition_id, keys, order_by, weight).drop(
        "total"
    )
    return (
        equi_join(local_totals, offsets, keys)
        .withColumn("preceding", col("preceding") + col("_offset"))
        .drop("_slice", "_offset")
    )


def number_rows(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Number the distinct rows of each group from 1, ascending by ``order_by``."""
    totals = running_total(df, group_by, order_by)
    return totals.withColumn(output_column, col("preceding") + 1).drop(
        "preceding", "total"
    )


def number_stored_rows(scan: DataFrame, output_column: str) -> DataFrame:
    """Number all rows of a Parquet table from 1, without gaps and without shuffling them.

    A row's number is its position in its file plus the row count of all preceding files, so it is
    stable across file splits and task retries. ``scan`` must read whole files: projections are
    supported, but row filters are rejected.
    """
    indexed = scan.select(
        "*",
        xxhash64("_metadata.file_path").alias("_file"),
        col("_metadata.row_index").alias("_row"),
    )
    row_count = when(F.count("*") == F.max("_row") + 1, F.count("*")).otherwise(
        raise_error("Only the rows of whole Parquet files can be numbered in place.")
    )
    file_row_counts = indexed.groupBy("_file").agg(row_count.alias("_rows"))
    offsets = running_total(file_row_counts, [], ["_file"], col("_rows")).select(
        "_file", "preceding"
    )
    return (
        lookup_join(indexed, offsets, ["_file"])
        .withColumn(output_column, col("preceding") + col("_row") + 1)
        .drop("_file", "_row", "preceding")
    )


def first_rows(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows per group, or of the whole table if ``group_by`` is empty.

    Groups are first ranked in salt buckets, limited in number so their top rows fit in one task.
    """
    if not group_by:
        return df.orderBy(*order_by).limit(count)
    num_buckets = max(1, get_setting(df.sparkSession, ROWS_PER_TASK) // count)
    candidates = df.withColumn("_part", spark_partition_id() % num_buckets)
    for keys in ([*group_by, "_part"], group_by):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        candidates = candidates.withColumn("_place", row_number).filter(
            col("_place") <= count
        )
    return candidates.drop("_part", "_place")


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key; nulls sort lowest.

    Uses an aggregate rather than a window, so duplicates are combined before the shuffle.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_columns)).alias("_row")
    )
    return max_rows.select(*keys, "_row.*").select(*df.columns)


def _windowed_total(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "preceding": F.sum(weight).over(running_window) - weight,
            "total": F.sum(weight).over(full_window),
        }
    )
