"""Profiles of the raw tables, and an inventory of any layer."""

import logging
from collections.abc import Callable, Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lodgemart.frames import create_small_dataframe, union_all
from lodgemart.operators import profiling
from lodgemart.schemas import LINEAGE_COLUMNS, RAW_TABLES, quoted
from lodgemart.session import map_concurrently
from lodgemart.warehouse import Warehouse

logger = logging.getLogger(__name__)

PROFILE_COLUMNS = {
    "table_name": "string",
    "column_name": "string",
    "dtype": "string",
    "row_count": "bigint",
    "null_count": "bigint",
    "null_rate_pct": "double",
    "unique_values": "bigint",
}


def profile_raw_tables(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Profile every column of the seven raw tables and write the result as a CSV report."""
    return write_profile_report(Warehouse(spark, folder, output))


def write_profile_report(warehouse: Warehouse) -> DataFrame:
    """Overwrite the profiling report. Unreadable tables are logged and skipped."""

    def profile_table(name: str) -> list[tuple]:
        try:
            column_profiles = profiling.profile_table(
                warehouse.raw.stored(name)
            ).collect()
        except (PySparkException, Py4JJavaError) as error:
            logger.error("Cannot profile %s: %s", name, str(error).partition("\n")[0])
            return []
        return [(name, *column_profile) for column_profile in column_profiles]

    rows = [
        row
        for profile in map_concurrently(warehouse.spark, profile_table, RAW_TABLES)
        for row in profile
    ]
    report = create_small_dataframe(warehouse.spark, rows, PROFILE_COLUMNS)
    warehouse.output.write_report("profiling_report", report.coalesce(1))
    return report


def approx_profile_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw table in a single pass, using approximate distinct counts to reduce cost."""
    return _describe_tables(
        Warehouse(spark, folder), RAW_TABLES, profiling.approx_profile
    )


def completeness_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the raw tables by the mean null rate of their columns."""
    profile = _describe_tables(
        Warehouse(spark, folder), RAW_TABLES, profiling.null_profile
    )
    return profiling.rank_tables_by_completeness(profile)


def most_incomplete_columns(
    spark: SparkSession, folder: str, count: int = 20
) -> DataFrame:
    """List the raw columns with the highest null rates.

    Distinct counts are the expensive part of profiling, so they are computed only for these.
    """
    warehouse = Warehouse(spark, folder)
    schema = {
        "table_name": "string",
        "column_name": "string",
        "null_rate_pct": "double",
    }
    profile = _describe_tables(warehouse, RAW_TABLES, profiling.null_profile)
    top_columns = (
        profiling.get_top_null_columns(profile, count).select(*schema).collect()
    )
    if not top_columns:
        return create_small_dataframe(spark, [], {**schema, "unique_values": "bigint"})

    def count_distinct(name: str) -> DataFrame:
        columns = [
            quoted(row.column_name) for row in top_columns if row.table_name == name
        ]
        counts = profiling.count_distinct_values(
            warehouse.raw.stored(name).select(*columns)
        )
        return counts.withColumn("table_name", lit(name))

    distinct_counts = union_all(
        map_concurrently(spark, count_distinct, {row.table_name for row in top_columns})
    )
    report = create_small_dataframe(spark, top_columns, schema).join(
        distinct_counts, ["table_name", "column_name"]
    )
    return profiling.get_top_null_columns(report, count)


def range_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each CSV export's shape and each column's range or cardinality, with an example."""
    exports = [name for name in RAW_TABLES if name != "neighbourhoods_geo"]
    return _describe_tables(
        Warehouse(spark, folder),
        exports,
        lambda df: profiling.range_profile(df.drop(*LINEAGE_COLUMNS)),
    )


def catalog_inventory(
    spark: SparkSession, folder: str, tables: Iterable[str] | None = None
) -> DataFrame:
    """List row counts and columns for the given tables, or all stored tables by default."""
    warehouse = Warehouse(spark, folder)
    return _describe_tables(
        warehouse, tables or warehouse.stored_names(), profiling.column_inventory
    )


def table_samples(
    spark: SparkSession, folder: str, tables: Iterable[str] | None = None
) -> DataFrame:
    """Return one sample row from each stored table, or the given ones, as column-value pairs."""
    warehouse = Warehouse(spark, folder)
    return _describe_tables(
        warehouse, tables or warehouse.stored_names(), profiling.sample_row
    )


def _describe_tables(
    warehouse: Warehouse,
    names: Iterable[str],
    profile_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Profile each table as stored and union the results with a ``table_name`` column."""

    def describe_table(name: str) -> DataFrame:
        table = (
            warehouse.raw.stored(name) if name in RAW_TABLES else warehouse.table(name)
        )
        return profile_fn(table).select(lit(name).alias("table_name"), "*")

    return union_all(map_concurrently(warehouse.spark, describe_table, names))
