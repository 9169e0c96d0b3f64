"""Column profiling for tables with any schema. Each profile has one row per column.

Values are profiled as stored. Null and NaN count as missing; empty strings do not.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    date_format,
    desc,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    octet_length,
    sha2,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType, StructField, TimestampType

from lodgemart.frames import create_small_dataframe, union_all
from lodgemart.functions.numeric import round_half_even, sum_or_zero
from lodgemart.operators.cleaning import missing_to_null
from lodgemart.schemas import quoted

# 2 ** 14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_PRECISION = 14

_DIGEST_LENGTH = 64


def null_profile(table: DataFrame) -> DataFrame:
    """Compute the count and percentage of missing values per column in a single pass."""
    return _aggregate_per_column(table, _row_and_null_counts).withColumn(
        "null_rate_pct", _null_rate()
    )


def compute_exact_counts(table: DataFrame) -> DataFrame:
    """Compute row, null and distinct counts per column. An empty table returns no rows.

    Columns of the same type are unpivoted and counted together, so values keep their type, each
    column is read once, and duplicates are combined before the shuffle. Long strings are shuffled
    as their SHA-256 digests.
    """
    columns_by_type: dict[str, list[Column]] = {}
    for position, field in enumerate(table.schema):
        value = _null_if_missing(field)
        if isinstance(field.dataType, StringType):
            is_short = octet_length(value) < _DIGEST_LENGTH
            value = when(is_short, value).otherwise(sha2(value, 256))
        columns_by_type.setdefault(field.dataType.simpleString(), []).append(
            value.alias(str(position))
        )

    counts = union_all(
        table.select(*columns)
        .unpivot([], None, "position", "value")
        .groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("row_count"),
            sum_or_zero(when(col("value").isNull(), col("count"))).alias("null_count"),
            F.count("value").alias("unique_values"),
        )
        for columns in columns_by_type.values()
    )
    name = get(lit(table.columns), col("position").cast("int"))
    return counts.select(
        name.alias("column_name"), "row_count", "null_count", "unique_values"
    )


def count_distinct_values(table: DataFrame) -> DataFrame:
    """Return the number of distinct values in each column."""
    return compute_exact_counts(table).select("column_name", "unique_values")


def profile_table(table: DataFrame) -> DataFrame:
    """Return each column's data type, null statistics and exact distinct count."""
    schema = {"column_name": "string", "dtype": "string"}
    column_types = create_small_dataframe(table.sparkSession, table.dtypes, schema)
    counts = column_types.join(
        compute_exact_counts(table), "column_name", "left"
    ).fillna(0)
    null_rate = _null_rate().alias("null_rate_pct")
    return counts.select(*schema, "row_count", "null_count", null_rate, "unique_values")


def approx_profile(table: DataFrame) -> DataFrame:
    """Profile a table in one pass, shuffling only HLL sketches. Distinct counts are approximate."""

    def build_metrics(field: StructField) -> list[Column]:
        value = _null_if_missing(field)
        # Hash values first, since HLL sketches support few input types and ignore empty strings.
        sketch = hll_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), SKETCH_PRECISION
        )
        return [
            *_row_and_null_counts(field),
            hll_sketch_estimate(sketch).alias("approx_unique_values"),
        ]

    return _aggregate_per_column(table, build_metrics)


def range_profile(table: DataFrame) -> DataFrame:
    """Return min and max for numeric columns, cardinality for the rest, and a sample for each."""

    def build_metrics(field: StructField) -> list[Column]:
        value = _null_if_missing(field)
        numeric_value = (value if _is_numeric(field) else lit(None)).cast("double")
        return [
            F.count("*").alias("row_count"),
            lit(len(table.schema)).alias("column_count"),
            lit(_is_numeric(field)).alias("is_numeric"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
            coalesce(_cast_to_string(F.min(value), field), lit("N/A")).alias(
                "sample_value"
            ),
        ]

    ranges = _aggregate_per_column(table, build_metrics)
    non_numeric_columns = [
        quoted(field.name) for field in table.schema if not _is_numeric(field)
    ]
    distinct_count = lit(None).cast("bigint")
    leading_columns = ranges.columns[:-1]
    if non_numeric_columns:
        ranges = ranges.join(
            count_distinct_values(table.select(*non_numeric_columns)),
            "column_name",
            "left",
        )
        distinct_count = when(~col("is_numeric"), coalesce("unique_values", lit(0)))
    return ranges.select(
        *leading_columns, distinct_count.alias("unique_values"), "sample_value"
    )


def column_inventory(table: DataFrame) -> DataFrame:
    """List a table's columns in schema order, with their types and the table's row count."""
    positions = _ordinal_positions(table)
    return _aggregate_per_column(
        table,
        lambda field: [
            positions[field.name],
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(field.nullable).alias("is_nullable"),
            F.count("*").alias("row_count"),
        ],
    )


def sample_row(table: DataFrame) -> DataFrame:
    """Return one row as (column, value) pairs without scanning the rest of the table."""
    positions = _ordinal_positions(table)
    return _aggregate_per_column(
        table.limit(1),
        lambda field: [
            positions[field.name],
            _cast_to_string(col(quoted(field.name)), field).alias("value"),
        ],
    )


def rank_tables_by_completeness(profile: DataFrame) -> DataFrame:
    """Rank the tables of a combined profile by the mean null rate of their columns."""
    means = profile.groupBy("table_name").agg(
        avg("null_rate_pct").alias("avg_null_rate_pct")
    )
    return means.orderBy(desc("avg_null_rate_pct"), "table_name")


def get_top_null_columns(profile: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` columns of a combined profile with the highest nonzero null rates."""
    incomplete = profile.filter(col("null_rate_pct") > 0)
    return incomplete.orderBy(desc("null_rate_pct"), "table_name", "column_name").limit(
        count
    )


def _aggregate_per_column(
    table: DataFrame, build_metrics: Callable[[StructField], Sequence[Column]]
) -> DataFrame:
    """Compute the same metrics for all columns in one pass and explode to one row per column."""
    metric_structs = [
        struct(lit(field.name).alias("column_name"), *build_metrics(field))
        for field in table.schema
    ]
    return table.select(array(*metric_structs).alias("rows")).select(inline("rows"))


def _null_if_missing(field: StructField) -> Column:
    return missing_to_null(field.name, field.dataType.simpleString())


def _row_and_null_counts(field: StructField) -> list[Column]:
    row_count = F.count("*")
    return [
        row_count.alias("row_count"),
        (row_count - F.count(_null_if_missing(field))).alias("null_count"),
    ]


def _null_rate() -> Column:
    return round_half_even(
        coalesce(try_divide("null_count", "row_count") * 100, lit(0.0)), 2
    )


def _ordinal_positions(table: DataFrame) -> dict[str, Column]:
    indexed_columns = enumerate(table.columns, start=1)
    return {
        name: lit(position).alias("ordinal_position")
        for position, name in indexed_columns
    }


def _is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)


def _cast_to_string(value: Column, field: StructField) -> Column:
    if isinstance(field.dataType, TimestampType):
        return date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSSxxx")
    return value.cast("string")
