"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lodgemart import settings
from lodgemart.frames import arrow_schema
from lodgemart.jobs import JOBS
from lodgemart.schemas import RAW_TABLES, SUPPORT_TABLES

INPUT_TABLES = {**RAW_TABLES, **SUPPORT_TABLES}

# Low thresholds force small test inputs through the large-data code paths.
LARGE_DATA_SETTINGS = {
    settings.BROADCAST_BYTES: "-1",
    settings.ROWS_PER_TASK: "25",
    settings.CELL_SKEW_THRESHOLD: "10",
    settings.FILE_PART_BYTES: "12",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_data_folder(name: str) -> str:
    """Return a folder of sample tables under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def march(day: int, hour: int = 6) -> datetime:
    """Return a UTC ingestion timestamp in March 2025."""
    return datetime(2025, 3, day, hour, tzinfo=UTC)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table from partial rows, with lineage defaults and nulls elsewhere."""
    lineage = {"city": "orvemont", "source_file": name, "ingested_at": march(1)}
    return pa.Table.from_pylist(
        [{**lineage, **row} for row in rows], arrow_schema(INPUT_TABLES[name])
    )


def make_raw_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build an input table as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to a folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def deliver(source_dir: Path, city: str, day: int, files: Mapping[str, bytes]) -> str:
    """Write files to the partition for a city and March 2025 day; return the source folder."""
    for name, content in files.items():
        path = source_dir / f"city={city}" / f"delivered_at=2025-03-{day:02}T06" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(source_dir)


def read_rows(folder: str, name: str) -> list[dict]:
    """Read a Parquet table as a list of dictionaries, without Spark."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_duckdb_query(folder: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over a folder's input tables and any ``extra_tables``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            if name in sql:
                connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


@contextmanager
def changed_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Set Spark session config values on entry and unset them on exit."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def run_jobs(
    spark: SparkSession, folder: str, job_names: Iterable[str]
) -> dict[str, Future]:
    """Run jobs concurrently to completion. Each future holds a job's result or exception."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda job: job(spark, folder).toArrow(), JOBS[name])
            for name in job_names
        }


def records(df: DataFrame) -> list[dict]:
    """Return a DataFrame's rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return a table's rows as tuples, preserving row order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two tables have the same column names and rows, ignoring row order."""
    assert list(actual.schema.names) == list(expected.schema.names)
    assert_same_rows(actual, to_tuples(expected))


def assert_same_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, comparing floats to about nine significant digits."""
    actual_rows = sorted(to_tuples(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            _is_close(*pair) for pair in zip(row, expected_row, strict=True)
        ), f"{row} is not {expected_row}"


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values, then rounded floats, so rounding error does not reorder rows."""
    exact_values = [
        "" if isinstance(value, float) else _to_sortable(value) for value in row
    ]
    return exact_values, [
        float(f"{value:.6e}") for value in row if isinstance(value, float)
    ]


def _to_sortable(value) -> str:
    return repr(value.timestamp() if isinstance(value, datetime) else value)
