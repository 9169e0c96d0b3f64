"""Incremental file streaming from stored tables."""

import math
from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lodgemart.schemas import RAW_TABLES, SUPPORT_TABLES, to_ddl
from lodgemart.sources import paths
from lodgemart.sources.raw import RawLayer
from lodgemart.sources.stores import FolderStore

# Micro-batch size limits, in input file bytes and as a fraction of the stored table.
MAX_BATCH_BYTES = 64 * 1024**3
MAX_BATCH_SHARE = 0.4

_INPUT_TABLES = {**RAW_TABLES, **SUPPORT_TABLES}


class StreamSink(Protocol):
    """A stored table updated by a stream; ``reads`` lists the required input columns."""

    name: str
    reads: tuple[str, ...]
    store: FolderStore

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        """Return the writer that consumes the stream."""


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream each Parquet file under a path once, about ``max_batch_bytes`` per micro-batch."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    options = {"maxBytesPerTrigger": max_batch_bytes, "maxFileAge": "99999d"}
    reader = spark.readStream.schema(to_ddl(columns)).options(**options)
    return reader.parquet(path, recursiveFileLookup=True)


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Run a streaming query until all available data is processed, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def stream_new_files(
    raw_layer: RawLayer, table: str, sink: StreamSink, assumed: str = ""
) -> None:
    """Stream a table's committed, unprocessed files into ``sink``.

    New files are detected from Spark's file source log, regardless of row timestamps, which
    requires an append-only table. If a processed file was modified or deleted, or ``assumed`` (the
    fingerprint of the stream's other inputs) has changed, the sink is rebuilt as a new generation.
    """
    spark, store = raw_layer.spark, sink.store
    manifest = {
        f"{path} {fingerprint}" for path, fingerprint in raw_layer.parts(table).items()
    } | {f"with {assumed}"}
    if not manifest.issuperset(
        paths.read_lines(spark, f"{store.checkpoint_path(sink.name)}/fed")
    ):
        store.start_generation(sink.name)
    checkpoint_path = store.checkpoint_path(sink.name)
    paths.write_lines(spark, f"{checkpoint_path}/fed", sorted(manifest))

    columns = {name: _INPUT_TABLES[table][name] for name in sink.reads}
    source_path = raw_layer.path(table)
    if paths.is_file(spark, source_path):
        # Micro-batches read whole files, so repartition a single-file table into several first.
        df = spark.read.schema(to_ddl(columns)).parquet(source_path)
        source_path = f"{checkpoint_path}/dealt"
        if not paths.is_committed(spark, source_path):
            num_partitions = math.ceil(
                spark.sparkContext.defaultParallelism / MAX_BATCH_SHARE
            )
            paths.committing_writer(df.repartition(num_partitions)).parquet(source_path)
    batch_bytes = int(MAX_BATCH_SHARE * paths.total_bytes(spark, source_path)) + 1
    if (pattern := raw_layer.committed_pattern(table)) is not None:
        stream_df = read_parquet_stream(
            spark, source_path + pattern, columns, min(batch_bytes, MAX_BATCH_BYTES)
        )
        run_until_caught_up(sink.writer(stream_df))
