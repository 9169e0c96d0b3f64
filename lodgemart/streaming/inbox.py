"""A landing zone for streaming rows that are not stored in a warehouse."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lodgemart.sources.paths import committing_writer, create_folder, is_committed
from lodgemart.streaming.following import MAX_BATCH_BYTES, read_parquet_stream


@dataclass(frozen=True)
class LandingZone:
    """A folder where producers write subfolders of Parquet files with the given schema."""

    spark: SparkSession
    folder: str
    columns: Mapping[str, str]
    max_batch_bytes: int = MAX_BATCH_BYTES

    def stream(self) -> DataFrame:
        """Stream incoming files, up to about ``max_batch_bytes`` per micro-batch."""
        create_folder(self.spark, self.folder)
        return read_parquet_stream(
            self.spark, self.folder, self.columns, self.max_batch_bytes
        )

    def deliver(self, df: DataFrame, name: str) -> None:
        """Write a delivery unless it is already committed. Call only while no stream is reading."""
        delivery_path = f"{self.folder}/{name}"
        if not is_committed(self.spark, delivery_path):
            committing_writer(df.select(*self.columns)).parquet(delivery_path)
