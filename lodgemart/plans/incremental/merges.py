"""Merged tables with one row per listing, per listing version, and per listing and date.

The raw layer retains every reload alongside older versions. These jobs merge loads into
deduplicated tables. Pass ``since`` to apply only the loads at or after that time.
"""

import logging
import math
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.operators import merging
from lodgemart.operators.loads import loaded_before, loaded_since, get_latest_load_day
from lodgemart.settings import ROWS_PER_TASK, get_setting
from lodgemart.sources.merged import PartitionedTable, UpsertTable
from lodgemart.warehouse import CALENDAR, LISTINGS, Warehouse

logger = logging.getLogger(__name__)

CURRENT_CALENDAR_COLUMNS = {
    "listing_id": "bigint",
    "date": "date",
    "is_available": "boolean",
    "minimum_nights": "bigint",
    "maximum_nights": "bigint",
    "source_rows": "bigint",
    "ingested_at": "timestamp",
}

# Calendar rows are narrow, so a task can hold this multiple of ROWS_PER_TASK without spilling.
_NARROW = 4


def upsert_current_listings(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Upsert listing loads into ``current_listings`` and return each listing's main columns."""
    warehouse = Warehouse(spark, folder, output)
    for batch in _split_into_batches(warehouse.derive(LISTINGS), since):
        table = merge_listing_loads(batch, warehouse.output.path("current_listings"))
    return table.read().select(
        "id", *merging.LISTING_TIE_BREAK, "first_seen", "last_seen"
    )


def build_listing_history(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Merge listing loads into the SCD Type 2 table ``listing_history``.

    A new ``version`` starts whenever a tracked column differs from the listing's previous load,
    and is valid until the next version. The current version has a null ``valid_to``.
    """
    warehouse = Warehouse(spark, folder, output)
    for batch in _split_into_batches(warehouse.derive(LISTINGS), since):
        table = merge_listing_history(batch, warehouse.output.path("listing_history"))
    return table.read().drop("seen_at")


def merge_calendar_reloads(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Merge overlapping calendar loads into ``current_calendar`` and return it."""
    warehouse = Warehouse(spark, folder, output)
    for batch in _split_into_batches(warehouse.derive(CALENDAR), since):
        table = merge_calendar_loads(batch, warehouse.output.path("current_calendar"))
    return table.read()


def merge_listing_loads(listings: DataFrame, path: str) -> UpsertTable:
    """Upsert clean listing loads into the table at ``path``, writing only the incoming rows."""
    return _merge_by_listing(
        merging.listing_versions(listings), merging.current_listings, path
    )


def merge_listing_history(listings: DataFrame, path: str) -> UpsertTable:
    """Merge clean listing loads into the history at ``path``, writing only the incoming rows."""
    return _merge_by_listing(
        merging.listing_observations(listings), merging.listing_history, path
    )


def merge_calendar_loads(calendar: DataFrame, path: str) -> PartitionedTable:
    """Merge complete loads of a clean calendar into the table at ``path`` and return that table.

    The table is partitioned by month. A load covers the coming year, so past partitions are never
    read or rewritten. In the remaining partitions, only the reloaded listings are shuffled.
    """
    spark = calendar.sparkSession
    rows_by_month = dict(calendar.groupBy(merging.calendar_month()).count().collect())
    if undated_count := rows_by_month.pop(None, 0):
        logger.warning(
            "Left out %d calendar rows without a usable date.", undated_count
        )
    table = PartitionedTable(
        spark,
        path,
        CURRENT_CALENDAR_COLUMNS,
        merging.MONTH_COLUMN,
        merging.current_calendar,
    )
    min_tasks = math.ceil(
        sum(rows_by_month.values()) / (_NARROW * get_setting(spark, ROWS_PER_TASK))
    )
    num_tasks = max(min_tasks, spark.sparkContext.defaultParallelism)
    versions = merging.calendar_versions(calendar, num_tasks)
    table.merge(versions, rows_by_month, calendar.select("listing_id"))
    return table


def _merge_by_listing(
    rows: DataFrame, combine: Callable[[DataFrame], DataFrame], path: str
) -> UpsertTable:
    changes = combine(rows)
    table = UpsertTable(
        rows.sparkSession, path, dict(changes.dtypes), ["id"], combine=combine
    )
    table.merge(changes)
    return table


def _split_into_batches(table: DataFrame, since: datetime | None) -> list[DataFrame]:
    """Return one batch from ``since`` onward or, if unset, earlier loads then the latest day's."""
    if since is not None:
        return [loaded_since(table, since)]
    latest_day = get_latest_load_day(table)
    return [loaded_before(table, latest_day), loaded_since(table, latest_day)]
