"""Discovery, routing and fingerprinting of delivered export files.

A source folder contains one folder per delivery::

    <source>/city=<name>/delivered_at=<ISO 8601 date or time>/listings.csv.gz

Partition values are percent-encoded, and timestamps without an offset are UTC. If a timestamp
cannot be parsed, each file's modification time is used instead. Listing and hashing both run on
executors, so the number of files is not limited by a single machine.
"""

import hashlib
import time
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

from pyarrow.fs import FileInfo, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays, try_element_at

from lodgemart.frames import create_small_dataframe
from lodgemart.sources.paths import create_folder, qualify_path, repartition_small_scan
from lodgemart.sources.scratch import materialize
from lodgemart.sources.task_files import (
    PackWriter,
    file_info,
    list_folder,
    open_file,
    repartition_files_by_size,
    flat_map_rows,
    write_file,
)

# Maps each exact export file name to its target raw table.
TABLE_BY_FILENAME = {
    "calendar.csv.gz": "calendar",
    "listings.csv": "listings_summary",
    "listings.csv.gz": "listings_detailed",
    "neighbourhoods.csv": "neighbourhoods",
    "neighbourhoods.geojson": "neighbourhoods_geo",
    "reviews.csv": "reviews_summary",
    "reviews.csv.gz": "reviews_detailed",
}

DELIVERY_COLUMNS = {"city": "string", "delivered_at": "timestamp", "path": "string"}
FILE_COLUMNS = {
    **DELIVERY_COLUMNS,
    "source_file": "string",
    "size_bytes": "bigint",
    "modified_ns": "bigint",
}


def find_files(spark: SparkSession, source: str) -> DataFrame:
    """List the top-level files of every delivery in a source folder."""
    root = create_small_dataframe(
        spark, [(qualify_path(spark, source),)], {"path": "string"}
    )
    cities = flat_map_rows(root, _list_cities, {"city": "string", "path": "string"})
    num_partitions = spark.sparkContext.defaultParallelism
    deliveries = flat_map_rows(
        cities.repartition(num_partitions), _list_deliveries, DELIVERY_COLUMNS
    )
    return flat_map_rows(
        deliveries.repartition(num_partitions), _list_files, FILE_COLUMNS
    )


def list_delivery_files(
    spark: SparkSession, folder: str, city: str, delivered_at: datetime
) -> DataFrame:
    """List the files of a single delivery, whose folder need not follow the partition layout."""
    delivery = (city, _to_utc(delivered_at), qualify_path(spark, folder))
    return flat_map_rows(
        create_small_dataframe(spark, [delivery], DELIVERY_COLUMNS),
        _list_files,
        FILE_COLUMNS,
    )


def with_target_table(files: DataFrame) -> DataFrame:
    """Add each file's ``target_table``, which is null for unrecognized file names."""
    table_map = map_from_arrays(
        lit(list(TABLE_BY_FILENAME)), lit(list(TABLE_BY_FILENAME.values()))
    )
    return files.withColumn(
        "target_table", try_element_at(table_map, col("source_file"))
    )


def with_file_hash(files: DataFrame, only: str | None = None) -> DataFrame:
    """Compute ``file_hash``, the MD5 of a file's stored bytes, where it is missing.

    If given, ``only`` names a boolean column that selects which files to hash.
    """

    def add_hash(file: dict) -> Iterator[dict]:
        needs_hash = not file.get("file_hash") and (only is None or file[only])
        yield {**file, "file_hash": _md5(file["path"])} if needs_hash else file

    return flat_map_rows(
        repartition_files_by_size(files),
        add_hash,
        {**dict(files.dtypes), "file_hash": "string"},
    )


def unpack_archive(archive: DataFrame, source: str, apart: bool = False) -> DataFrame:
    """Extract a table of archived files into delivery folders and list them like ``find_files``.

    The table has ``city``, ``delivered_at``, ``file_path`` and ``file_bytes``. Paths that would
    escape their delivery folder are skipped. With ``apart``, each listed file is a separate entry
    in a pack under ``source``, so files with the same city, timestamp and path are not overwritten.
    """
    root = qualify_path(archive.sparkSession, source)
    create_folder(archive.sparkSession, root)
    pack_writer = PackWriter()

    def extract_file(file: dict) -> Iterator[dict]:
        name = file["file_path"]
        content = file["file_bytes"]
        if {"", ".", ".."} & set(name.split("/")):
            return
        if apart:
            if "/" not in name:
                entry_info = FileInfo(
                    name, FileType.File, size=len(content), mtime_ns=time.time_ns()
                )
                yield _build_file_record(
                    file, pack_writer.add(root, content, name), entry_info
                )
            return
        timestamp = _to_utc(file["delivered_at"]).strftime("%Y%m%dT%H%M%S.%fZ")
        path = f"{root}/city={quote(file['city'], safe='')}/delivered_at={timestamp}/{name}"
        write_file(path, content)
        if "/" not in name:
            yield _build_file_record(file, path, file_info(path))

    return materialize(
        flat_map_rows(
            repartition_small_scan(archive),
            extract_file,
            FILE_COLUMNS,
            pack_writer.flush,
        )
    )


def _list_cities(root: dict) -> Iterator[dict]:
    for city, path in _list_partition_folders(root["path"], "city"):
        yield {"city": city, "path": path}


def _list_deliveries(city: dict) -> Iterator[dict]:
    for timestamp, path in _list_partition_folders(city["path"], "delivered_at"):
        try:
            delivered_at = _to_utc(datetime.fromisoformat(timestamp))
        except ValueError:
            delivered_at = None
        yield {**city, "delivered_at": delivered_at, "path": path}


def _list_files(delivery: dict) -> Iterator[dict]:
    for file in list_folder(delivery["path"], FileType.File):
        yield _build_file_record(delivery, f"{delivery['path']}/{file.base_name}", file)


def _build_file_record(delivery: dict, path: str, file: FileInfo) -> dict:
    return {
        "city": delivery["city"],
        "delivered_at": delivery["delivered_at"] or file.mtime,
        "path": path,
        "source_file": file.base_name,
        "size_bytes": file.size,
        "modified_ns": file.mtime_ns,
    }


def _md5(path: str) -> str:
    with open_file(path) as stream:
        return hashlib.file_digest(
            stream, lambda: hashlib.md5(usedforsecurity=False)
        ).hexdigest()


def _list_partition_folders(
    parent: str, partition_key: str
) -> Iterator[tuple[str, str]]:
    for folder in list_folder(parent, FileType.Directory):
        key, separator, value = folder.base_name.partition("=")
        if separator and key == partition_key:
            yield unquote(value), f"{parent}/{folder.base_name}"


def _to_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.replace(tzinfo=UTC)
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC)
    )
