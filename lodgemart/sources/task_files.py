"""Executor-side file access, for operations that Spark's file sources do not support.

Those sources skip empty files and load each binary file fully into memory. Deliveries are therefore
listed, hashed and validated through Arrow's file systems (local, HDFS, S3, GCS, Azure), while Spark
distributes the files across the cluster.
"""

import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from lodgemart.frames import arrow_schema
from lodgemart.functions.numeric import sum_or_zero
from lodgemart.schemas import to_ddl
from lodgemart.settings import FILE_PART_BYTES, get_setting
from lodgemart.sources.scratch import materialize

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9]*):(?://(?P<authority>[^/]*))?(?P<path>/.*)", re.DOTALL
)
_PACKED_URI = re.compile(
    r"(?P<pack>.*/[0-9a-f]{32}\.pack)/(?P<at>\d+)\+(?P<size>\d+)/[^/]*", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_OBJECT_STORES = ("s3", "gcs", "abfs")
_ROWS_PER_BATCH = 1_000
_PACK_BYTES = 16 * 1024 * 1024

_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI to its file system and the path within it."""
    match = _URI.fullmatch(uri)
    if match is None:
        raise ValueError(f"Expected a path with a scheme, got {uri!r}.")
    scheme = _ARROW_SCHEMES.get(match["scheme"], match["scheme"])
    base_uri = f"{scheme}://{match['authority'] or ''}/"
    if base_uri not in _filesystem_cache:
        _filesystem_cache[base_uri] = fs.FileSystem.from_uri(base_uri)
    filesystem, root = _filesystem_cache[base_uri]
    return filesystem, root.rstrip("/") + match["path"]


def list_folder(uri: str, file_type: fs.FileType) -> list[fs.FileInfo]:
    """Return a folder's direct children of the given type (files or folders)."""
    filesystem, path = resolve_filesystem(uri)
    return [
        info
        for info in filesystem.get_file_info(fs.FileSelector(path))
        if info.type == file_type
    ]


def file_info(uri: str) -> fs.FileInfo:
    """Return the size and modification time of a file."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.get_file_info(path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file, or an entry in a pack file, as a byte stream without decompressing it."""
    if match := _PACKED_URI.fullmatch(uri):
        filesystem, path = resolve_filesystem(match["pack"])
        with filesystem.open_input_file(path) as pack_file:
            return pa.BufferReader(
                pack_file.read_at(int(match["size"]), int(match["at"]))
            )
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_stream(path, compression=None)


def write_file(uri: str, content: bytes) -> None:
    """Write raw bytes to a file, creating parent folders as needed.

    The write is atomic, so a killed task attempt cannot truncate a file that
    another attempt wrote.
    """
    filesystem, path = resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    write_path = (
        path
        if filesystem.type_name in _OBJECT_STORES
        else f"{path}.{uuid.uuid4().hex}.tmp"
    )
    with filesystem.open_output_stream(write_path, compression=None) as stream:
        stream.write(content)
    if write_path != path:
        filesystem.move(write_path, path)


def rename_file(uri: str, new_name: str) -> None:
    """Rename a file within its folder."""
    filesystem, path = resolve_filesystem(uri)
    filesystem.move(path, f"{path.rpartition('/')[0]}/{new_name}")


class PackWriter:
    """A buffered writer that concatenates a task's outputs into a few pack files.

    Creating, listing, opening and deleting a small file costs far more than transferring its data.
    """

    def __init__(self):
        self._waiting: dict[str, tuple[str, bytearray]] = {}
        self._size = 0

    def add(self, folder: str, content: bytes, name: str = "") -> str:
        """Append to a folder's pack and return a URI that ``open_file`` can read after ``flush``."""
        if folder not in self._waiting:
            self._waiting[folder] = f"{uuid.uuid4().hex}.pack", bytearray()
        pack_name, buffer = self._waiting[folder]
        uri = f"{folder}/{pack_name}/{len(buffer)}+{len(content)}/{name}"
        buffer += content
        self._size += len(content)
        if self._size >= _PACK_BYTES:
            self.flush()
        return uri

    def flush(self) -> None:
        """Write all buffered packs. An underscore prefix hides each from readers until complete."""
        for folder, (pack_name, buffer) in self._waiting.items():
            write_file(f"{folder}/_{pack_name}", buffer)
            rename_file(f"{folder}/_{pack_name}", pack_name)
        self._waiting, self._size = {}, 0


def repartition_files_by_size(files_df: DataFrame) -> DataFrame:
    """Repartition a file listing based on its total ``size_bytes``, using all cores if possible.

    The listing itself is tiny, so Spark would otherwise process all its files in a single task.
    """
    spark = files_df.sparkSession
    metrics = Observation()
    aggregates = count("*").alias("files"), sum_or_zero("size_bytes").alias("bytes")
    listing_df = materialize(files_df.observe(metrics, *aggregates))
    tasks_by_size = math.ceil(
        metrics.get["bytes"] / get_setting(spark, FILE_PART_BYTES)
    )
    num_tasks = min(
        metrics.get["files"], max(tasks_by_size, spark.sparkContext.defaultParallelism)
    )
    return listing_df.repartition(num_tasks) if num_tasks else listing_df


def flat_map_rows(
    df: DataFrame,
    func: Callable[[dict], Iterable[dict]],
    columns: Mapping[str, str],
    on_task_end: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Apply ``func`` to each row and flatten the results into a DataFrame with the given columns.

    Each task calls ``on_task_end`` after its last row.
    """
    schema = arrow_schema(columns)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(row)
        )
        for rows in batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows), schema)
        on_task_end()

    return df.mapInArrow(map_partition, to_ddl(columns))
