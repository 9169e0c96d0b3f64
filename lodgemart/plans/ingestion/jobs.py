"""Jobs that load delivered export files.

Jobs that take a ``source`` read delivered files directly. Jobs that take a ``folder`` first unpack
its ``export_files`` archive table into delivery folders.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from lodgemart.frames import union_all
from lodgemart.functions.text import extract_json_string
from lodgemart.operators import loads
from lodgemart.plans.cleaning.jobs import store_clean_layer
from lodgemart.plans.marts.jobs import audit_star, store_marts
from lodgemart.plans.profiling.jobs import write_profile_report
from lodgemart.plans.quality.jobs import write_quality_reports
from lodgemart.schemas import LINEAGE_COLUMNS, RAW_TABLES
from lodgemart.session import map_concurrently
from lodgemart.sources.deliveries import (
    list_delivery_files,
    find_files,
    with_file_hash,
    with_target_table,
    unpack_archive,
)
from lodgemart.sources.loader import load_files, store_rows
from lodgemart.sources.raw import SUCCESS, RawLayer
from lodgemart.sources.scratch import scratch_folder
from lodgemart.warehouse import CLEAN_TABLES, MARTS, Warehouse

# The listing ID column of each table that has one.
_LISTING_KEYS = {
    **dict.fromkeys(("listings_summary", "listings_detailed", "listings_master"), "id"),
    **dict.fromkeys(("reviews_summary", "reviews_detailed", "calendar"), "listing_id"),
    **dict.fromkeys(("dim_listing", "fact_calendar", "fact_reviews"), "listing_key"),
}


def ingest_folder(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the deliveries under a source folder into a warehouse and return its ledger."""
    return _ingest(spark, source, output).ledger()


def ingest_delivery(
    spark: SparkSession,
    source: str,
    city: str,
    output: str | None = None,
    delivered_at: datetime | None = None,
) -> DataFrame:
    """Load one city's files from a plain folder, by default as of now, and return the ledger."""
    raw = _open_raw_layer(spark, output)
    load_files(
        list_delivery_files(spark, source, city, delivered_at or datetime.now(UTC)), raw
    )
    return raw.ledger()


def build_warehouse(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline from deliveries to the star schema and return counts per table.

    Ingestion skips files that are already loaded and every later stage overwrites its tables, so
    the job is safe to rerun after an interruption at any point.
    """
    output = output or scratch_folder(spark, "warehouse")
    _ingest(spark, source, output)
    warehouse = Warehouse(spark, output, output)

    def store_derived_tables(warehouse: Warehouse) -> None:
        store_clean_layer(warehouse)
        store_marts(warehouse)
        if warehouse.output.has("reviews_text"):
            warehouse.store("reviews_text")
        audit_star(warehouse)

    stages = (store_derived_tables, write_profile_report, write_quality_reports)
    map_concurrently(spark, lambda stage: stage(warehouse), stages)
    table_names = [*RAW_TABLES, *CLEAN_TABLES, *MARTS]
    return union_all(
        _count_rows_and_listings(name, warehouse.table(name)) for name in table_names
    )


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List the top-level files of each archived delivery with their hashes and target tables."""
    files = with_target_table(
        with_file_hash(find_files(spark, _unpack_deliveries(spark, folder)))
    )
    return files.select(
        "city", "delivered_at", "source_file", "size_bytes", "file_hash", "target_table"
    )


def ingest_export_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the archived deliveries into raw tables and return the load ledger."""
    return ingest_folder(spark, _unpack_deliveries(spark, folder), output).drop(
        "failure"
    )


def ingest_resume_after_stop(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Simulate a load interrupted before its ledger write, rerun it, and reconcile row counts."""
    source = _unpack_deliveries(spark, folder)
    output = output or scratch_folder(spark, "warehouse")
    store_rows(find_files(spark, source), RawLayer(spark, output))
    _ingest(spark, source, output)
    reconciled = reconcile_ledger(spark, output)
    totals = reconciled.groupBy("city", "target_table").agg(
        F.sum("successes").alias("loads"),
        F.sum("ledger_rows").alias("ledger_rows"),
        F.sum("stored_rows").alias("stored_rows"),
    )
    return totals.filter(col("loads") > 0)


def report_unloaded_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the archived deliveries and report which files were not loaded and why.

    The ``reason`` is ``unknown_name``, ``failed``, or ``unchanged`` if the same name and content
    were loaded before; ``loaded_city`` and ``loaded_at`` then identify the earlier delivery.
    """
    return _ingest(spark, _unpack_deliveries(spark, folder), output).unloaded()


def reconcile_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the ledger's row count with the stored row count for each load.

    A load is keyed by raw table, city, file name and timestamp, and is listed if it appears in the
    ledger or the table. Uses the loader's ledger, or the ``load_ledger`` table for an externally
    populated warehouse. The check is read-only and does not fail on a mismatch.
    """
    warehouse = Warehouse(spark, folder)
    ledger = warehouse.raw.ledger()
    if warehouse.raw.next_batch() == 1 and warehouse.raw.parts("load_ledger"):
        ledger = warehouse.table("load_ledger")
    return loads.reconcile_row_counts(ledger, warehouse.raw.lineage(), SUCCESS)


def load_review_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the archived detailed review exports and return the raw review table."""
    return _load_one_table(spark, folder, output, "reviews_detailed").declared(
        "reviews_detailed"
    )


def load_listing_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the archived detailed listings, allowing schema drift, and return the main columns."""
    listings = _load_one_table(spark, folder, output, "listings_detailed").stored(
        "listings_detailed"
    )
    if "instant_bookable" not in listings.columns:
        listings = listings.withColumn("instant_bookable", lit(None).cast("string"))
    return listings.select(
        "id",
        "name",
        "host_id",
        "host_since",
        "neighbourhood_cleansed",
        "latitude",
        "longitude",
        "room_type",
        "accommodates",
        "bathrooms_text",
        "price",
        "review_scores_rating",
        "instant_bookable",
        *LINEAGE_COLUMNS,
    )


def load_geojson_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the archived GeoJSON files and return one row per feature with its name and geometry."""
    raw = _load_one_table(spark, folder, output, "neighbourhoods_geo")
    return raw.declared("neighbourhoods_geo").select(
        "properties",
        "geometry",
        extract_json_string(col("properties"), "neighbourhood").alias("neighbourhood"),
        extract_json_string(col("geometry"), "type").alias("geometry_type"),
        *LINEAGE_COLUMNS,
    )


def build_warehouse_from_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build a full warehouse from the archived deliveries and return counts per table."""
    return build_warehouse(spark, _unpack_deliveries(spark, folder), output)


def _unpack_deliveries(spark: SparkSession, folder: str) -> str:
    source = scratch_folder(spark, "deliveries")
    unpack_archive(Warehouse(spark, folder).table("export_files"), source)
    return source


def _open_raw_layer(spark: SparkSession, output: str | None) -> RawLayer:
    return RawLayer(spark, output or scratch_folder(spark, "warehouse"))


def _ingest(spark: SparkSession, source: str, output: str | None) -> RawLayer:
    raw = _open_raw_layer(spark, output)
    load_files(find_files(spark, source), raw)
    return raw


def _load_one_table(
    spark: SparkSession, folder: str, output: str | None, table: str
) -> RawLayer:
    raw = _open_raw_layer(spark, output)
    files = with_target_table(find_files(spark, _unpack_deliveries(spark, folder)))
    load_files(files.filter(col("target_table") == table), raw)
    return raw


def _count_rows_and_listings(name: str, table: DataFrame) -> DataFrame:
    """Count a table's rows and, if it has a listing key, its distinct listings."""
    key = _LISTING_KEYS.get(name.removesuffix("_clean"))
    listing_count = lit(None).cast("bigint") if key is None else count_distinct(key)
    return table.agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        listing_count.alias("listings"),
    )
