"""Parquet and JDBC table stores, and CSV report output."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lodgemart.sources.paths import (
    committing_writer,
    create_folder,
    is_committed,
    list_folder_numbers,
)

# Escape quotes by doubling them and preserve whitespace, so that any string round-trips.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_GENERATION = "generation"


class TableStore(Protocol):
    """A storage backend for reading and writing named tables."""

    def read(self, name: str) -> DataFrame:
        """Read a table."""

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""

    def count(self, name: str) -> int:
        """Return the stored table's row count."""


@dataclass(frozen=True)
class FolderStore:
    """Parquet tables at ``<root>/<name>.parquet``; reports at ``<root>/reports/<name>.csv``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        """Return a table's storage path."""
        return f"{self.root}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether the table is committed; an interrupted write does not count."""
        return is_committed(self.spark, self.path(name))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table. Passing a schema avoids the schema inference job."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        committing_writer(df).parquet(self.path(name))
        return self.read(name, df.schema)

    def count(self, name: str) -> int:
        """Return the stored table's row count."""
        return self.read(name).count()

    def checkpoint_path(self, name: str) -> str:
        """Return the checkpoint location of the stream that writes a table."""
        return f"{self.root}/checkpoints/{name}{self._generation_suffix(name)}"

    def streamed_path(self, name: str) -> str:
        """Return the output path of the stream that writes a table."""
        return self.path(name) + self._generation_suffix(name)

    def start_generation(self, name: str) -> None:
        """Reset a streaming table by switching to new output and checkpoint folders."""
        folder = (
            f"{self.root}/checkpoints/{name}/{_GENERATION}={self._generation(name) + 1}"
        )
        create_folder(self.spark, folder)

    def report_path(self, name: str) -> str:
        """Return a report's storage path."""
        return f"{self.root}/reports/{name}.csv"

    def write_report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a CSV report, with a header in each file, and read it back."""
        path = self.report_path(name)
        committing_writer(df).options(**CSV_DIALECT).csv(path)
        # With the default nullValue, a quoted empty string would also be read back as null.
        reader = self.spark.read.schema(df.schema).options(
            **CSV_DIALECT, nullValue="\0"
        )
        return reader.csv(path)

    def _generation(self, name: str) -> int:
        generations = list_folder_numbers(
            self.spark, f"{self.root}/checkpoints/{name}", _GENERATION
        )
        return max(generations, default=0)

    def _generation_suffix(self, name: str) -> str:
        return (
            f"/{_GENERATION}={generation}"
            if (generation := self._generation(name))
            else ""
        )


@dataclass(frozen=True)
class JdbcStore:
    """Tables in a database whose JDBC driver is on the cluster's classpath.

    ``connections`` limits the number of concurrent database connections, and ``properties`` holds
    additional JDBC options such as the user and password.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 5_000
    connections: int = 16

    def read(self, name: str, split_by: str | None = None) -> DataFrame:
        """Read a table, range-partitioned on the numeric or date column ``split_by`` if given."""
        options = {"dbtable": name, "fetchsize": self.batch_size}
        if split_by is not None:
            lower, upper = self._ask(
                f"SELECT MIN({split_by}) lo, MAX({split_by}) hi FROM {name}"
            )
            if lower is not None:
                options |= {
                    "partitionColumn": split_by,
                    "lowerBound": lower,
                    "upperBound": upper,
                }
        return self.spark.read.load(format="jdbc", **self._options(**options))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table using batched inserts and read it back."""
        options = self._options(dbtable=name, batchsize=self.batch_size)
        df.write.save(format="jdbc", mode="overwrite", **options)
        return self.read(name)

    def count(self, name: str) -> int:
        """Return the table's row count, pushing the query down to the database."""
        return int(self._ask(f"SELECT COUNT(*) n FROM {name}")[0])

    def _ask(self, query: str) -> tuple:
        return self.spark.read.load(format="jdbc", **self._options(query=query)).first()

    def _options(self, **options) -> dict:
        return {
            **self.properties,
            "url": self.url,
            "numPartitions": self.connections,
            **options,
        }


def open_store(spark: SparkSession, target: TableStore | str) -> TableStore:
    """Return the store for a folder path or ``jdbc:`` URL; a store is returned unchanged."""
    if not isinstance(target, str):
        return target
    return (
        JdbcStore(spark, target)
        if target.startswith("jdbc:")
        else FolderStore(spark, target)
    )
