"""Streaming ingestion of export files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from lodgemart.sources.deliveries import unpack_archive
from lodgemart.sources.loader import CONTENT_KEY, load_files
from lodgemart.sources.raw import LEDGER_TABLE, RawLayer
from lodgemart.sources.scratch import scratch_folder, scratch_scope
from lodgemart.sources.stores import FolderStore


class FileIngest:
    """A job that ingests a stream of binary files into the raw layer of a folder store.

    Each micro-batch is staged in scratch space and passed to the batch loader. The ledger is the
    stream's only state and makes loads idempotent: replays and duplicate content are skipped.
    """

    name = LEDGER_TABLE
    reads = ("city", "delivered_at", "file_path", "file_bytes")

    def __init__(self, store: FolderStore):
        self.store = store
        self._raw = RawLayer(store.spark, store.root)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return the writer that loads a stream with the ``export_files`` schema."""
        writer = stream_df.writeStream.foreachBatch(self._load)
        return writer.option(
            "checkpointLocation", self.store.checkpoint_path(self.name)
        )

    def read(self) -> DataFrame:
        """Return the load status and raw table row count for each distinct file content."""
        counts_df = (
            self._raw.lineage()
            .groupBy(*CONTENT_KEY)
            .agg(count("*").alias("stored_rows"))
        )
        status_df = (
            self._raw.ledger().select(*CONTENT_KEY, "target_table", "status").distinct()
        )
        return status_df.join(counts_df, CONTENT_KEY, "left").fillna({"stored_rows": 0})

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.store.spark):
            folder = scratch_folder(self.store.spark, "deliveries")
            load_files(unpack_archive(batch_df, folder, apart=True), self._raw)
