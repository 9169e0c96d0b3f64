"""Versioned Parquet tables that support upserts by key.

Committed folders are immutable in both table types. Each update is written to a new folder and
becomes visible only on commit, so an interrupted update leaves the previous version readable and
is safe to retry. Both assume a single writer, and list the folders that a retention job may expire.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lodgemart.frames import create_small_dataframe, union_all
from lodgemart.operators.joins import bloom_prefilter
from lodgemart.operators.ordering import max_row_per_key
from lodgemart.schemas import to_ddl, quoted
from lodgemart.session import map_concurrently
from lodgemart.sources.paths import (
    committing_writer,
    staging_writer,
    is_committed,
    get_last_committed,
    mark_committed,
    list_folder_numbers,
)
from lodgemart.sources.scratch import materialize_with_size

VERSION = "version"
_PART = "part"
_CHANGES = "changes"
_SNAPSHOT = "snapshot"


@dataclass(frozen=True)
class _VersionedFolders:
    spark: SparkSession
    path: str
    columns: Mapping[str, str]

    def _finished(self, label: str) -> list[int]:
        """Return the numbers of the committed ``label=number`` folders, newest first."""
        numbers = list_folder_numbers(self.spark, self.path, label)
        return [n for n in numbers if is_committed(self.spark, self._folder(label, n))]

    def _folder(self, label: str, number: int) -> str:
        return f"{self.path}/{label}={number}"

    def _read(self, folders: Collection[str], columns: Mapping[str, str]) -> DataFrame:
        if not folders:
            return create_small_dataframe(self.spark, [], columns)
        return self.spark.read.schema(to_ddl(columns)).parquet(*folders)


@dataclass(frozen=True)
class PartitionedTable(_VersionedFolders):
    """A copy-on-write table for large, infrequent merges that rewrite only affected partitions.

    ``partition`` names a non-negative integer column of the changes that is derived from the key.
    ``combine`` reduces rows to one per key, and its result must not depend on row order or on
    duplicates.
    """

    partition: str
    combine: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._read(
            [folders[0] for folders in self._history().values()], self.columns
        )

    def merge(
        self, changes_df: DataFrame, partitions: Collection[int], keys_df: DataFrame
    ) -> None:
        """Merge ``changes_df`` into the table. ``partitions`` must list every affected partition.

        ``keys_df`` has a subset of the key columns, with all their values in the changes. Existing
        rows that do not match it are copied in order, without a shuffle or sort.
        """
        history, keys = self._history(), keys_df.columns
        existing = {
            n: self._read(history[n][:1], self.columns)
            for n in partitions
            if n in history
        }
        folder = self._folder(VERSION, max(self._finished(VERSION), default=0) + 1)
        if existing:
            changed_keys = materialize_with_size(keys_df.distinct())
            partition_dfs = (
                df.withColumn(self.partition, lit(n)) for n, df in existing.items()
            )
            matched_df = bloom_prefilter(union_all(partition_dfs), changed_keys, keys)
            changes_df = matched_df.unionByName(changes_df).repartitionByRange(
                self.partition, *keys
            )
        merged_df = self.combine(changes_df).withColumnRenamed(self.partition, _PART)
        staging_writer(merged_df.select(*self.columns, _PART)).partitionBy(
            _PART
        ).parquet(folder)

        def copy_unchanged_rows(partition: int) -> None:
            unchanged_df = bloom_prefilter(
                existing[partition], changed_keys, keys, "anti"
            )
            unchanged_df.write.mode("append").parquet(f"{folder}/{_PART}={partition}")

        map_concurrently(self.spark, copy_unchanged_rows, existing)
        mark_committed(self.spark, folder)

    def superseded(self) -> list[str]:
        """Return the partition folders that a later version has replaced."""
        return [
            folder for folders in self._history().values() for folder in folders[1:]
        ]

    def _history(self) -> dict[int, list[str]]:
        """Return the committed folders of each partition, newest first."""
        history: dict[int, list[str]] = {}
        for version in self._finished(VERSION):
            folder = self._folder(VERSION, version)
            for partition in list_folder_numbers(self.spark, folder, _PART):
                history.setdefault(partition, []).append(
                    f"{folder}/{_PART}={partition}"
                )
        return history


@dataclass(frozen=True)
class UpsertTable(_VersionedFolders):
    """A merge-on-read table for small, frequent upserts: a micro-batch writes only changed rows.

    The current row for each key is the greatest by ``precedence``, by default the one from the
    latest batch. For other merge logic, pass a ``combine`` function with the same contract as in
    ``PartitionedTable``. Once a read would merge more than ``max_folders`` folders, the whole
    table is compacted into a snapshot instead.
    """

    keys: Sequence[str]
    precedence: Sequence[str] = (VERSION,)
    max_folders: int = 20
    combine: Callable[[DataFrame], DataFrame] | None = None

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._current(self._rows(self._live())).select(
            *map(quoted, self.columns)
        )

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert changes as the batch after the last committed one."""
        last_ids = (
            get_last_committed(self.spark, self.path, label)
            for label in (_CHANGES, _SNAPSHOT)
        )
        self.upsert(changes_df, max(batch_id or 0 for batch_id in last_ids) + 1)

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch. Batch IDs must increase, but a batch may be replayed."""
        changes_path = self._folder(_CHANGES, batch_id)
        snapshot_path = self._folder(_SNAPSHOT, batch_id)
        active_folders = self._live()
        batch_df = changes_df.select(*map(quoted, self.columns))
        if self.combine is None:
            batch_df = batch_df.withColumn(VERSION, lit(batch_id).cast("bigint"))
        if changes_path in active_folders or snapshot_path in active_folders:
            # A stateful stream commits its state only if the replayed batch is fully consumed.
            batch_df.write.format("noop").mode("overwrite").save()
        elif len(active_folders) < self.max_folders:
            committing_writer(batch_df).parquet(changes_path)
        else:
            snapshot_df = self._current(
                self._rows(active_folders).unionByName(batch_df)
            )
            committing_writer(snapshot_df).parquet(snapshot_path)

    def superseded(self) -> list[str]:
        """Return the folders that a snapshot has replaced."""
        labels = (_CHANGES, _SNAPSHOT)
        folders = {
            self._folder(label, n) for label in labels for n in self._finished(label)
        }
        return sorted(folders - set(self._live()))

    def _current(self, df: DataFrame) -> DataFrame:
        if self.combine is None:
            return max_row_per_key(df, self.keys, self.precedence)
        return self.combine(df)

    def _live(self) -> list[str]:
        """Return the latest snapshot folder, if any, and the change folders committed after it."""
        snapshot_id = get_last_committed(self.spark, self.path, _SNAPSHOT)
        active_folders = (
            [] if snapshot_id is None else [self._folder(_SNAPSHOT, snapshot_id)]
        )
        for batch_id in list_folder_numbers(self.spark, self.path, _CHANGES):
            folder = self._folder(_CHANGES, batch_id)
            if (snapshot_id is None or batch_id > snapshot_id) and is_committed(
                self.spark, folder
            ):
                active_folders.append(folder)
        return active_folders

    def _rows(self, folders: Collection[str]) -> DataFrame:
        version_column = {} if self.combine else {VERSION: "bigint"}
        return self._read(folders, {**self.columns, **version_column})
