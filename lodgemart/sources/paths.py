"""Path and commit marker utilities backed by the session's Hadoop file systems."""

import re
from collections.abc import Iterable
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_SMALL_TABLE_BYTES = 256 * 1024 * 1024
_COMMIT_MARKER = "_SUCCESS"
_WRITE_COMMIT_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a file rather than a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_file_signatures(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each data file at or under a path to a size and mtime signature for change detection."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    signatures = {}
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
        child = status.getPath().toString()
        if not child.rpartition("/")[2].startswith(("_", ".")):
            signatures |= (
                {child: _file_signature(status)}
                if status.isFile()
                else get_file_signatures(spark, child)
            )
    return signatures


def get_commit_signature(spark: SparkSession, folder: str) -> str:
    """Return the signature of a folder's commit marker, which changes on every rewrite."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{_COMMIT_MARKER}")
    return _file_signature(fs.getFileStatus(hadoop_path))


def read_lines(spark: SparkSession, path: str) -> list[str]:
    """Return the lines of a small metadata file, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode().split("\n")[:-1]


def write_lines(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    """Overwrite a small metadata file with the given lines."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write("".join(f"{line}\n" for line in lines).encode())


def remove_scratch(spark: SparkSession, folder: str) -> None:
    """Recursively delete a scratch folder created by this application."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a table too small to be scanned in parallel, before expensive per-row work."""
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if not 0 < len(files) < parallelism:
        return df
    resolved_paths = (_resolve_hadoop_path(spark, unquote(file)) for file in files)
    size_bytes = sum(
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    )
    return df.repartition(parallelism) if size_bytes <= _SMALL_TABLE_BYTES else df


def committing_writer(frame: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites its folder and writes the commit marker on success."""
    return frame.write.mode("overwrite").option(_WRITE_COMMIT_MARKER, "true")


def staging_writer(frame: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites its whole folder, leaving the commit to ``mark_committed``."""
    options = {_WRITE_COMMIT_MARKER: "false", "partitionOverwriteMode": "static"}
    return frame.write.mode("overwrite").options(**options)


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Write the commit marker for a folder that was written in several steps."""
    write_lines(spark, f"{folder}/{_COMMIT_MARKER}", [])


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a commit marker."""
    return exists(spark, f"{folder}/{_COMMIT_MARKER}")


def list_folder_numbers(spark: SparkSession, folder: str, label: str) -> list[int]:
    """Return the numbers of the subfolders named ``label=number``, in descending order."""
    matches = (
        re.fullmatch(rf"{label}=(\d+)", name) for name in list_children(spark, folder)
    )
    return sorted((int(match[1]) for match in matches if match), reverse=True)


def get_last_committed(spark: SparkSession, folder: str, label: str) -> int | None:
    """Return the highest number among the committed ``label=number`` subfolders, if any."""
    for number in list_folder_numbers(spark, folder, label):
        if is_committed(spark, f"{folder}/{label}={number}"):
            return number
    return None


def _file_signature(status) -> str:
    return f"{status.getLen()}@{status.getModificationTime()}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
