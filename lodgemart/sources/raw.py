"""The raw layer: seven append-only tables and the ledger of the files loaded into them.

Rows are loaded in numbered batches. A batch writes its rows first and its ledger entries last, and
readers see only batches committed to the ledger. After an interruption, the next batch reuses the
batch ID and overwrites the uncommitted output, so rows are neither lost nor duplicated. The
layer assumes a single writer.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from lodgemart.frames import create_small_dataframe, union_all
from lodgemart.schemas import LINEAGE_COLUMNS, RAW_TABLES, SUPPORT_TABLES, to_ddl
from lodgemart.sources.paths import (
    get_commit_signature,
    committing_writer,
    exists,
    get_file_signatures,
    get_last_committed,
    list_folder_numbers,
    qualify_path,
)
from lodgemart.sources.stores import FolderStore

# Metadata stored alongside the declared columns: each row's batch ID and source file hash.
BATCH_COLUMN = "load_batch"
CONTENT_HASH_COLUMN = "load_hash"

LEDGER_TABLE = "ingest_ledger"
LEDGER_COLUMNS = {**SUPPORT_TABLES["load_ledger"], "failure": "string"}
SUCCESS = "success"
FAILED = "failed"

# Cached hashes of previously seen files, so that a rerun need not reread old deliveries.
FINGERPRINTS_TABLE = "ingest_fingerprints"
FILE_SIGNATURE_COLUMNS = {
    "path": "string",
    "size_bytes": "bigint",
    "modified_ns": "bigint",
}
FINGERPRINT_COLUMNS = {**FILE_SIGNATURE_COLUMNS, "file_hash": "string"}

# Files that a load skipped and why. An unchanged file also references the load it duplicates.
UNLOADED_TABLE = "ingest_unloaded"
UNLOADED_COLUMNS = {
    "city": "string",
    "delivered_at": "timestamp",
    "source_file": "string",
    "reason": "string",
    "loaded_city": "string",
    "loaded_at": "timestamp",
}


class RawLayer:
    """The raw tables of one warehouse folder. Also reads plain Parquet tables without batches."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._store = FolderStore(spark, folder)

    def path(self, name: str) -> str:
        """Return a table's storage path."""
        return self._store.path(name)

    def declared(self, name: str) -> DataFrame:
        """Read a table with its declared schema; missing columns are null."""
        return self._finished(self._store.read(name, to_ddl(RAW_TABLES[name])))

    def stored(self, name: str) -> DataFrame:
        """Read a table with the merged schema of all its loads."""
        df = self.spark.read.parquet(self.path(name), mergeSchema=True)
        return self._finished(df).drop(CONTENT_HASH_COLUMN)

    def parts(self, name: str) -> dict[str, str]:
        """Map a table's committed batch folders, or a plain table's files, to their signatures."""
        if (batch_ids := self._committed_batches(name)) is None:
            return get_file_signatures(self.spark, self.path(name))
        table_path = qualify_path(self.spark, self.path(name))
        folders = (f"{table_path}/{BATCH_COLUMN}={batch_id}" for batch_id in batch_ids)
        return {folder: get_commit_signature(self.spark, folder) for folder in folders}

    def read_parts(self, name: str, paths: Collection[str]) -> DataFrame:
        """Read a subset of the paths returned by ``parts`` with the table's declared schema."""
        if not paths:
            return create_small_dataframe(self.spark, [], RAW_TABLES[name])
        return self.spark.read.schema(to_ddl(RAW_TABLES[name])).parquet(*sorted(paths))

    def committed_pattern(self, name: str) -> str | None:
        """Return the glob suffix matching a table's committed data, or ``None`` if it has none."""
        if (batch_ids := self._committed_batches(name)) is None:
            return ""
        return (
            f"/{BATCH_COLUMN}={{{','.join(map(str, batch_ids))}}}"
            if batch_ids
            else None
        )

    def lineage(self) -> DataFrame:
        """Read every row's ``target_table``, lineage columns and, if known, ``file_hash``."""
        read_schema = to_ddl({**LINEAGE_COLUMNS, CONTENT_HASH_COLUMN: "string"})
        table_dfs = (
            self._finished(self._store.read(name, read_schema)).select(lit(name), "*")
            for name in RAW_TABLES
            if exists(self.spark, self.path(name))
        )
        columns = {"target_table": "string", **LINEAGE_COLUMNS, "file_hash": "string"}
        empty_df = create_small_dataframe(self.spark, [], columns)
        return union_all([empty_df, *(df.toDF(*columns) for df in table_dfs)])

    def ledger(self) -> DataFrame:
        """Read the ledger entries of all committed loads."""
        return self._bookkeeping(LEDGER_TABLE, LEDGER_COLUMNS)

    def fingerprints(self) -> DataFrame:
        """Read the cached file hashes, with each file's size and modification time when hashed."""
        return self._bookkeeping(FINGERPRINTS_TABLE, FINGERPRINT_COLUMNS)

    def unloaded(self) -> DataFrame:
        """Read the list of files skipped by the latest load."""
        folder = self._folder(UNLOADED_TABLE, self._last_batch())
        if not exists(self.spark, folder):
            return create_small_dataframe(self.spark, [], UNLOADED_COLUMNS)
        return self.spark.read.schema(to_ddl(UNLOADED_COLUMNS)).parquet(folder)

    def next_batch(self) -> int:
        """Return the ID of the next batch to write."""
        return self._last_batch() + 1

    def is_settled(self, name: str, batch_id: int) -> bool:
        """Return whether a table exists and has no output from an earlier attempt at the batch."""
        path = self._store.path(name)
        return exists(self.spark, path) and not exists(
            self.spark, self._folder(name, batch_id)
        )

    def append(self, name: str, batch_id: int, df: DataFrame) -> None:
        """Write a batch's rows to one table. They are not visible until the batch is committed."""
        committing_writer(df).parquet(self._folder(name, batch_id))

    def commit(self, batch_id: int, results_df: DataFrame) -> None:
        """Record a batch's load results in the ledger, which makes its rows visible."""
        last_id = self.ledger().agg(coalesce(F.max("id"), lit(0))).scalar()
        entries_df = results_df.withColumn(
            "id", last_id + 1 + monotonically_increasing_id()
        )
        self.append(LEDGER_TABLE, batch_id, entries_df.select(*LEDGER_COLUMNS))

    def _bookkeeping(self, name: str, columns: dict[str, str]) -> DataFrame:
        if self._last_batch() == 0:
            return create_small_dataframe(self.spark, [], columns)
        return self._finished(self._store.read(name, to_ddl(columns)))

    def _folder(self, name: str, batch_id: int) -> str:
        return f"{self._store.path(name)}/{BATCH_COLUMN}={batch_id}"

    def _committed_batches(self, name: str) -> list[int] | None:
        """Return a table's committed batch IDs, or ``None`` for a plain table."""
        if not (
            batch_ids := list_folder_numbers(self.spark, self.path(name), BATCH_COLUMN)
        ):
            return None
        last_batch_id = self._last_batch()
        return [batch_id for batch_id in batch_ids if batch_id <= last_batch_id]

    def _last_batch(self) -> int:
        return (
            get_last_committed(self.spark, self._store.path(LEDGER_TABLE), BATCH_COLUMN)
            or 0
        )

    def _finished(self, df: DataFrame) -> DataFrame:
        if BATCH_COLUMN not in df.columns:
            return df
        return df.filter(col(BATCH_COLUMN) <= self._last_batch()).drop(BATCH_COLUMN)
