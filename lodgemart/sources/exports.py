"""Reading CSV, gzip CSV and GeoJSON exports into raw rows.

Each file is loaded atomically, but Spark's readers cannot tell whether a file is valid. So
``prepare_files`` streams each file once to hash it and split it into uncompressed parts of
bounded size, then validates the parts in parallel. ``read_prepared`` parses them with Spark's
built-in readers. Small files are combined into packs, with each record prefixed by its file's label.
"""

import gzip
import hashlib
import json
import secrets
import uuid
import zlib
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)

from lodgemart.frames import union_all
from lodgemart.functions.parsing import parse_integer, parse_number
from lodgemart.functions.text import extract_json_string
from lodgemart.operators.joins import fits_broadcast, lookup_join
from lodgemart.schemas import (
    EXPORT_SCHEMAS,
    LINEAGE_COLUMNS,
    RAW_TABLES,
    to_ddl,
    quoted,
)
from lodgemart.settings import FILE_PART_BYTES, get_setting
from lodgemart.sources.raw import BATCH_COLUMN, CONTENT_HASH_COLUMN
from lodgemart.sources.scratch import Measured, materialize
from lodgemart.sources.splitting import MalformedExportError, Part, checked, csv_parts
from lodgemart.sources.task_files import (
    PackWriter,
    open_file,
    rename_file,
    repartition_files_by_size,
    flat_map_rows,
    write_file,
)

# Field values that are read as null.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# This table's fields are JSON strings, in which ``null`` is a value rather than a null marker.
_BOUNDARIES_TABLE = "neighbourhoods_geo"

_FEATURES_SCHEMA = "features array<string>"

# Maximum uncompressed size of a file that is added to a pack.
_SMALL_FILE_BYTES = 256 * 1024

_PART_DIALECT = {
    "multiLine": True,
    "lineSep": "\n",
    "escape": '"',
    # Without this option, the parser drops NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "inputBufferSize": 65_536,
}

# Errors caused by malformed content. Storage errors are excluded so the task fails and is retried.
CONTENT_ERRORS = (
    MalformedExportError,
    UnicodeDecodeError,
    json.JSONDecodeError,
    RecursionError,
    gzip.BadGzipFile,
    zlib.error,
    EOFError,
)


def prepare_files(files: DataFrame, folder: str) -> DataFrame:
    """Add each ``wanted`` file's ``file_hash``, ``row_count``, and ``columns`` or ``failure``.

    A valid file's parts are written to ``<folder>/<table>/<fields>/<hash>-<number>``, so duplicate
    files share them. Until validated, a part has a staging name that readers ignore, and one
    invalid part fails the whole file. A small file is added to a pack under a new ``label``, which
    distinguishes its records from those of duplicates and failed tasks. The result is materialized.
    """
    part_bytes = get_setting(files.sparkSession, FILE_PART_BYTES)
    pack_writer = PackWriter()

    def prepare(file: dict) -> Iterator[dict]:
        yield (
            {**file, **_prepare_file(file, folder, part_bytes, pack_writer)}
            if file["wanted"]
            else file
        )

    added_columns = {
        "row_count": "bigint",
        "columns": "array<string>",
        "failure": "string",
    }
    pending_parts_type = (
        "array<struct<draft: string, name: string, size_bytes: bigint>>"
    )
    schema = {
        **dict(files.dtypes),
        **added_columns,
        "label": "string",
        "waiting": pending_parts_type,
    }
    prepared = flat_map_rows(
        repartition_files_by_size(files), prepare, schema, pack_writer.flush
    )
    observation = Observation()
    prepared = materialize(
        prepared.observe(observation, count_if(F.size("waiting") > 0).alias("files"))
    )
    return (
        _validate_pending_parts(prepared) if observation.get["files"] else prepared
    ).drop("waiting")


def collect_file_layouts(
    files: DataFrame,
) -> dict[str, tuple[list[tuple[int, bool]], list[str]]]:
    """Return the distinct layouts and column names of each target table's valid, non-empty files.

    A file's layout is its field count and whether it is in a pack.
    """
    layout = struct(F.size("columns"), isnotnull("label"))
    table_layouts = (
        files.filter(col("row_count") > 0)
        .withColumn("name", explode("columns"))
        .groupBy("target_table")
        .agg(collect_set(layout), collect_set("name"))
    )
    return {
        table: (layouts, names) for table, layouts, names in table_layouts.collect()
    }


def read_prepared(
    files: Measured,
    folder: str,
    table: str,
    layouts: Sequence[tuple[int, bool]],
    names: Sequence[str],
) -> DataFrame:
    """Read one table's valid, deduplicated files into typed rows with lineage columns.

    Records are parsed by position and mapped to columns using each file's header. Declared
    columns missing from a file are null, and undeclared columns are kept as strings.
    """
    spark = files.frame.sparkSession
    declared_columns = EXPORT_SCHEMAS[table]
    column_types = {
        **declared_columns,
        **dict.fromkeys(sorted(set(names) - set(declared_columns)), "string"),
    }

    def scan_parts(field_count: int, packed: bool) -> DataFrame:
        path = _parts_folder(folder, table, field_count, packed)
        file_key = (
            col("label") if packed else substring_index("_metadata.file_name", "-", 1)
        )
        if table != _BOUNDARIES_TABLE:
            fields = [f"field_{index}" for index in range(field_count)]
            records = read_csv(path, ["label", *fields] if packed else fields)
            return records.select(file_key, expr(f"array({', '.join(fields)})"))
        if packed:
            documents = read_csv(path, ["label", "document"])
            features = from_json("document", _FEATURES_SCHEMA)["features"]
        else:
            documents = spark.read.json(
                path, _FEATURES_SCHEMA, multiLine=True, encoding="UTF-8"
            )
            features = col("features")
        members = array(
            *(_get_member_json(col("col"), name) for name in declared_columns)
        )
        return documents.select(file_key.alias("owner"), explode(features)).select(
            "owner", members
        )

    def read_csv(path: str, fields: Sequence[str]) -> DataFrame:
        reader = spark.read.schema(to_ddl(dict.fromkeys(fields, "string")))
        return reader.options(**_PART_DIALECT, maxColumns=len(fields) + 1).csv(path)

    field_indexes = transform(
        lit(list(column_types)), lambda name: array_position("columns", name) - 1
    )
    table_files = files.frame.filter(col("target_table") == table).select(
        coalesce("label", "file_hash").alias("owner"),
        col("file_hash").alias(CONTENT_HASH_COLUMN),
        field_indexes.cast("array<int>").alias("places"),
        "city",
        "source_file",
        col("delivered_at").alias("ingested_at"),
    )
    parsed = union_all(
        scan_parts(*layout).toDF("owner", "fields") for layout in layouts
    )
    # One table's file metadata may be small enough to broadcast even if the full set is not.
    lookup = files._replace(frame=table_files) if fits_broadcast(files) else table_files
    rows = lookup_join(parsed, lookup, ["owner"])
    select_exprs = (
        f"get(fields, places[{index}]) AS {quoted(name)}"
        for index, name in enumerate(column_types)
    )
    string_rows = rows.selectExpr(*select_exprs, *LINEAGE_COLUMNS, CONTENT_HASH_COLUMN)
    if table == _BOUNDARIES_TABLE:
        return string_rows
    return string_rows.select(
        *(_parse_column(*column) for column in column_types.items()),
        *LINEAGE_COLUMNS,
        CONTENT_HASH_COLUMN,
    )


def stored_names(header: Sequence[str], table: str) -> list[str]:
    """Return the raw column name for each header field.

    Undeclared fields are lowercased, because Spark column names are case-insensitive, and are
    suffixed with their position if they are unnamed or would collide with another column.
    """
    used_names = {"", BATCH_COLUMN, CONTENT_HASH_COLUMN, *RAW_TABLES[table]}
    names: list[str] = []
    for position, field in enumerate(header, start=1):
        name = field
        if field not in EXPORT_SCHEMAS[table] or field in names:
            name = field.lower()
            while name in used_names:
                name = f"{name}_{position}"
        used_names.add(name)
        names.append(name)
    return names


class _HashingStream:
    """A stream wrapper that computes a running MD5 of the bytes read."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._digest = hashlib.md5(usedforsecurity=False)

    def read(self, size: int | None = None) -> bytes:
        data = self._stream.read(size)
        self._digest.update(data)
        return data

    def finish(self) -> str:
        """Consume the remaining bytes and return the hash of the entire stream."""
        while self.read(1 << 20):
            pass
        return self._digest.hexdigest()


def _prepare_file(
    file: dict, folder: str, part_bytes: int, pack_writer: PackWriter
) -> dict:
    """Split a file and validate its last (often only) part. List the others in ``waiting``."""
    path, table = file["path"], file["target_table"]
    staged_parts = []
    with open_file(path) as stream:
        hashing_stream = _HashingStream(stream)
        try:
            parts = _parts(hashing_stream, path, part_bytes)
            last_part = next(parts)
            target_folder = _parts_folder(
                folder, table, len(last_part.header), packed=False
            )
            for part in parts:
                staged_parts.append(
                    {
                        "draft": _stage_part(last_part, target_folder),
                        "size_bytes": len(last_part.content),
                    }
                )
                last_part = part
            is_small = not staged_parts and len(last_part.content) <= min(
                part_bytes, _SMALL_FILE_BYTES
            )
            label = secrets.token_urlsafe(12) if is_small else None
            last_part = (
                _validate_and_label_part(last_part, label, table)
                if is_small
                else checked(last_part)
            )
        except CONTENT_ERRORS as error:
            return {
                "file_hash": hashing_stream.finish(),
                "row_count": 0,
                "failure": _format_error(error),
            }
        digest = hashing_stream.finish()
    if not is_small:
        _commit_part(last_part, target_folder, f"{digest}-{len(staged_parts)}")
    elif last_part.records:
        pack_writer.add(
            _parts_folder(folder, table, len(last_part.header), packed=True),
            last_part.content,
        )
    return {
        "file_hash": digest,
        "label": label,
        "row_count": last_part.records,
        "columns": stored_names(last_part.header, table),
        "waiting": [
            {**staged_part, "name": f"{digest}-{index}"}
            for index, staged_part in enumerate(staged_parts)
        ],
    }


def _parts_folder(folder: str, table: str, field_count: int, packed: bool) -> str:
    return f"{folder}/{table}/{field_count}{'-packed' if packed else ''}"


def _validate_and_label_part(part: Part, label: str, table: str) -> Part:
    """Validate a part and return it as label-prefixed CSV. GeoJSON becomes a single field."""
    prefix = f"{label},".encode()
    if table == _BOUNDARIES_TABLE:
        return part._replace(
            content=b'%s"%s"\n' % (prefix, part.content.replace(b'"', b'""'))
        )
    return checked(part, prefix)


def _validate_pending_parts(files: DataFrame) -> DataFrame:
    """Validate the ``waiting`` parts in parallel and merge the results into each file's row."""

    def validate_part(row: dict) -> Iterator[dict]:
        with open_file(row["draft"]) as stream:
            content = stream.read()
        try:
            part = checked(Part(row["columns"], content))
        except CONTENT_ERRORS as error:
            yield {"file": row["file"], "fault": _format_error(error)}
        else:
            _commit_part(part, row["draft"].rpartition("/")[0], row["name"])
            yield {"file": row["file"], "records": part.records}

    keyed_files = files.withColumn("file", get("waiting.draft", 0))
    parts = repartition_files_by_size(
        keyed_files.select("file", "columns", inline("waiting"))
    )
    validation_results = (
        flat_map_rows(
            parts,
            validate_part,
            {"file": "string", "records": "bigint", "fault": "string"},
        )
        .groupBy("file")
        .agg(F.sum("records").alias("records"), F.min("fault").alias("fault"))
    )
    is_valid = isnull("fault")
    total_rows = col("row_count") + coalesce("records", lit(0))
    updated_columns = {
        "row_count": when(is_valid, total_rows).otherwise(0),
        "columns": when(is_valid, col("columns")),
        "failure": coalesce("failure", "fault"),
    }
    joined = lookup_join(keyed_files, validation_results, ["file"], "left")
    return materialize(
        joined.withColumns(updated_columns).drop("file", "records", "fault")
    )


def _stage_part(part: Part, folder: str) -> str:
    staging_path = f"{folder}/_{uuid.uuid4().hex}"
    write_file(staging_path, part.content)
    return staging_path


def _commit_part(part: Part, folder: str, name: str) -> None:
    if part.records:
        rename_file(_stage_part(part, folder), name)


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def _parts(stream: BinaryIO, path: str, part_bytes: int) -> Iterator[Part]:
    if path.endswith(".geojson"):
        content = stream.read().removeprefix(BOM_UTF8)
        return iter(
            [
                Part(
                    list(EXPORT_SCHEMAS[_BOUNDARIES_TABLE]),
                    content,
                    _count_features(content),
                )
            ]
        )
    return csv_parts(
        _decompress(stream, path), part_bytes, partial(_reopen_decompressed, path)
    )


def _decompress(stream: BinaryIO, path: str) -> BinaryIO:
    # Unlike Arrow's, Python's gzip distinguishes corrupt content from file system errors.
    return gzip.GzipFile(fileobj=stream, mode="rb") if path.endswith(".gz") else stream


@contextmanager
def _reopen_decompressed(path: str) -> Iterator[BinaryIO]:
    with open_file(path) as stream:
        yield _decompress(stream, path)


def _count_features(content: bytes) -> int:
    """Validate JSON and count its features, reducing each object to a count to save memory."""

    def reject_constant(constant: str) -> None:
        raise MalformedExportError(f"{constant} is not JSON")

    def to_feature_count(members: dict) -> tuple[int]:
        features = members.get("features")
        return (len(features) if isinstance(features, list) else 0,)

    hooks = {"parse_constant": reject_constant, "object_hook": to_feature_count}
    document = json.loads(content.decode(), parse_float=bool, parse_int=bool, **hooks)
    return document[0] if isinstance(document, tuple) else 0


def _get_member_json(feature: Column, name: str) -> Column:
    """Return a feature's member as a JSON string, or ``{}`` if the member is missing."""
    as_string = to_json(extract_json_string(feature, name).cast("variant"))
    as_other = from_json(feature, f"{name} string")[name]
    as_null = when(array_contains(json_object_keys(feature), name), "null")
    return coalesce(as_string, as_other, as_null, lit("{}"))


def _parse_column(name: str, kind: str) -> Column:
    text = col(quoted(name))
    if kind == "string":
        return when(~text.isin(*NULL_MARKERS), text).alias(name)
    return (parse_integer(text) if kind == "bigint" else parse_number(text)).alias(name)
