"""Idempotent loading of delivered files into the raw layer."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, struct, when

from lodgemart.frames import create_small_dataframe
from lodgemart.operators.joins import lookup_join
from lodgemart.schemas import RAW_TABLES
from lodgemart.session import map_concurrently
from lodgemart.sources.deliveries import with_file_hash, with_target_table
from lodgemart.sources.exports import collect_file_layouts, prepare_files, read_prepared
from lodgemart.sources.raw import (
    FAILED,
    FILE_SIGNATURE_COLUMNS,
    FINGERPRINT_COLUMNS,
    FINGERPRINTS_TABLE,
    SUCCESS,
    UNLOADED_TABLE,
    RawLayer,
)
from lodgemart.sources.scratch import (
    Measured,
    materialize_with_size,
    scratch_folder,
    scratch_scope,
)

logger = logging.getLogger(__name__)

CONTENT_KEY = ["source_file", "file_hash"]

# Reasons for skipping a file, other than failure.
UNKNOWN_NAME = "unknown_name"
UNCHANGED = "unchanged"


@dataclass(frozen=True)
class PendingLoad:
    """A batch whose rows are written but whose ledger entries are not yet committed."""

    raw: RawLayer
    batch: int
    outcomes: DataFrame

    def commit(self) -> None:
        """Write the ledger entries, which makes the rows visible."""
        observation = Observation()
        loaded_count = count_if(col("status") == SUCCESS).alias("loaded")
        self.raw.commit(self.batch, self.outcomes.observe(observation, loaded_count))
        logger.info("Batch %d loaded %d files.", self.batch, observation.get["loaded"])


def load_files(files: DataFrame, raw: RawLayer) -> None:
    """Append the listed files' rows to the raw tables and record each file's outcome.

    Files with unknown names are ignored. A file is skipped if the same name and content were
    already loaded for any city; among new duplicates, the earliest delivery is loaded. A malformed
    file adds no rows, does not block other files, and is retried the next time it is listed.
    All files that are not loaded are counted in the log and listed by ``RawLayer.unloaded``.
    """
    with scratch_scope(raw.spark):
        store_rows(files, raw).commit()


def store_rows(files: DataFrame, raw: RawLayer) -> PendingLoad:
    """Run the first phase of ``load_files``: write the rows without committing to the ledger."""
    batch = raw.next_batch()
    folder = scratch_folder(raw.spark, "parts")
    prepared = prepare_files(_flag_files_to_load(with_target_table(files), raw), folder)
    first_loads = materialize_with_size(_get_first_loads(prepared, raw))
    new_files = first_loads._replace(
        frame=first_loads.frame.select(*CONTENT_KEY, "first.*").filter("in_batch")
    )
    layouts_by_table = collect_file_layouts(new_files.frame)

    def append_to_table(table: str) -> None:
        if table == FINGERPRINTS_TABLE:
            hashed_files = prepared.filter(col("is_new") & isnotnull("file_hash"))
            raw.append(table, batch, hashed_files.select(*FINGERPRINT_COLUMNS))
        elif table == UNLOADED_TABLE:
            _report_unloaded(_get_unloaded_files(prepared, first_loads), raw, batch)
        elif table in layouts_by_table:
            raw.append(
                table,
                batch,
                read_prepared(new_files, folder, table, *layouts_by_table[table]),
            )
        elif not raw.is_settled(table, batch):
            raw.append(
                table, batch, create_small_dataframe(raw.spark, [], RAW_TABLES[table])
            )

    map_concurrently(
        raw.spark, append_to_table, [*RAW_TABLES, FINGERPRINTS_TABLE, UNLOADED_TABLE]
    )
    return PendingLoad(
        raw,
        batch,
        _build_ledger_entries(new_files.frame, prepared.dropna(subset="failure")),
    )


def _flag_files_to_load(files: DataFrame, raw: RawLayer) -> DataFrame:
    """Flag files as ``wanted`` if they have a target table and are not known to be loaded.

    The stored hash is reused if a file's size and modification time are unchanged. A new file with
    a known size is probably a redelivery, so it is hashed now, which is far cheaper than unpacking.
    """
    has_target_table = isnotnull("target_table")
    null_hash = lit(None).cast("string")
    if raw.next_batch() == 1:
        return files.withColumns(
            {"file_hash": null_hash, "is_new": lit(True), "wanted": has_target_table}
        )
    fingerprints = raw.fingerprints().distinct()
    with_stored_hash = files.join(fingerprints, list(FILE_SIGNATURE_COLUMNS), "left")
    known_sizes = fingerprints.select(
        "size_bytes", lit(True).alias("familiar")
    ).distinct()
    with_size_flag = lookup_join(with_stored_hash, known_sizes, ["size_bytes"], "left")
    hashed_files = with_file_hash(
        with_size_flag.withColumn("is_new", isnull("file_hash")), only="familiar"
    )
    loaded_keys = (
        _get_successful_loads(raw)
        .select(*CONTENT_KEY, lit(True).alias("loaded"))
        .distinct()
    )
    with_loaded_flag = lookup_join(hashed_files, loaded_keys, CONTENT_KEY, "left")
    return with_loaded_flag.withColumn(
        "wanted", has_target_table & isnull("loaded")
    ).drop("familiar", "loaded")


def _get_successful_loads(raw: RawLayer) -> DataFrame:
    return raw.ledger().filter(col("status") == SUCCESS)


def _get_first_loads(prepared: DataFrame, raw: RawLayer) -> DataFrame:
    """Return the ``first`` valid load per content key, preferring the ledger over this batch."""
    previous_loads = _get_successful_loads(raw).select(
        *CONTENT_KEY,
        "city",
        col("ingested_at").alias("delivered_at"),
        lit(False).alias("in_batch"),
    )
    valid_files = prepared.dropna(subset="columns").withColumn("in_batch", lit(True))
    metadata_columns = "target_table", "row_count", "columns", "label"
    load_record = struct("in_batch", "delivered_at", "city", *metadata_columns)
    all_loads = valid_files.unionByName(previous_loads, allowMissingColumns=True)
    return all_loads.groupBy(*CONTENT_KEY).agg(F.min(load_record).alias("first"))


def _get_unloaded_files(prepared: DataFrame, first_loads: Measured) -> DataFrame:
    first_load = col("first")
    is_same_delivery = (first_load["city"] == col("city")) & (
        first_load["delivered_at"] == col("delivered_at")
    )
    reason = (
        when(isnull("target_table"), UNKNOWN_NAME)
        .when(isnotnull("failure"), FAILED)
        .when(~(first_load["in_batch"] & is_same_delivery), UNCHANGED)
    )
    classified_files = lookup_join(prepared, first_loads, CONTENT_KEY, "left").select(
        "city",
        "delivered_at",
        "source_file",
        reason.alias("reason"),
        first_load["city"].alias("loaded_city"),
        first_load["delivered_at"].alias("loaded_at"),
    )
    return classified_files.dropna(subset="reason")


def _report_unloaded(unloaded_files: DataFrame, raw: RawLayer, batch: int) -> None:
    observation = Observation()
    reason = col("reason")
    counts = [
        count_if(reason == name).alias(name)
        for name in (UNKNOWN_NAME, UNCHANGED, FAILED)
    ]
    example = F.min(when(reason == UNKNOWN_NAME, col("source_file"))).alias("example")
    raw.append(
        UNLOADED_TABLE, batch, unloaded_files.observe(observation, *counts, example)
    )
    metrics = dict(observation.get)
    if (name := metrics.pop("example")) is not None:
        logger.warning(
            "Ignored %d files with unknown names, like %r.", metrics[UNKNOWN_NAME], name
        )
    level = logging.WARNING if metrics[FAILED] else logging.INFO
    logger.log(level, "Files left out of batch %d: %s", batch, metrics)


def _build_ledger_entries(
    loaded_files: DataFrame, failed_files: DataFrame
) -> DataFrame:
    """Return one ledger entry per loaded content key and one per copy of a failed file."""
    ingested_at = col("delivered_at").alias("ingested_at")
    entry_columns = [*CONTENT_KEY, "target_table", "city", "row_count", ingested_at]
    successes = loaded_files.select(*entry_columns, lit(SUCCESS).alias("status"))
    failures = failed_files.select(
        *entry_columns, lit(FAILED).alias("status"), "failure"
    )
    return successes.unionByName(failures, allowMissingColumns=True)
