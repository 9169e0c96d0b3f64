"""Intermediate results in the cluster's shared checkpoint folder.

Data stored here survives executor loss. Spark gives each application its own subfolder of
``spark.checkpoint.dir``, so a retention policy can delete it once the application has finished.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from lodgemart.schemas import quoted
from lodgemart.sources.paths import remove_scratch

CHECKPOINT_DIR = "spark.checkpoint.dir"

_WORD_BYTES = 8
_root_lock = threading.Lock()
_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


class Measured(NamedTuple):
    """A checkpointed DataFrame with its exact row count and estimated uncompressed size."""

    frame: DataFrame
    rows: int
    size_bytes: int


def scratch_root(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    The setting is required on a cluster. Local sessions fall back to a temporary folder.
    """
    sc = spark.sparkContext
    with _root_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
            sc.setCheckpointDir(configured_dir or _temporary_root(sc.master))
        return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique folder path in shared scratch space."""
    folder = f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex}"
    if (scoped_paths := _scoped_scratch_paths.get()) is not None:
        scoped_paths.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders and checkpoints created inside the block when it exits.

    Use this for recurring work that persists its results elsewhere, such as a micro-batch.
    """
    scoped_paths: list[str] = []
    token = _scoped_scratch_paths.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for folder in scoped_paths:
            remove_scratch(spark, folder)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage with a reliable checkpoint."""
    scratch_root(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (scoped_paths := _scoped_scratch_paths.get()) is not None:
        scoped_paths.append(
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
    return checkpointed_df


def materialize_with_size(df: DataFrame) -> Measured:
    """Materialize a DataFrame and collect its row count and size in the same job."""
    row_bytes = sum(map(_field_bytes, df.schema), lit(_WORD_BYTES).cast("bigint"))
    metrics = Observation()
    observed_df = df.observe(
        metrics, count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
    )
    return Measured(
        materialize(observed_df), metrics.get["rows"], metrics.get["bytes"] or 0
    )


def stage_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch Parquet and read it back.

    Unlike a checkpoint, the copy supports column pruning and gives the planner accurate size
    statistics, which suits wide tables with many consumers and iterative algorithms.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def _field_bytes(field: StructField) -> Column | int:
    if not isinstance(
        field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
    ):
        return _WORD_BYTES
    value_bytes = octet_length(col(quoted(field.name)).cast("string"))
    return coalesce(value_bytes, lit(0)) + _WORD_BYTES


def _temporary_root(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise ValueError(f"Set {CHECKPOINT_DIR} to a folder that all executors share.")
    folder = tempfile.mkdtemp(prefix="lodgemart-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
