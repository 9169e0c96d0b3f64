"""Merge incremental loads into one current row per key.

The ``current_*`` operators and ``listing_history`` accept their own output, and are idempotent
and independent of input order. Loads can therefore be merged into a stored table incrementally,
out of order or more than once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lag,
    lead,
    month,
    struct,
    xxhash64,
    year,
)

from lodgemart.operators.ordering import max_row_per_key
from lodgemart.schemas import quoted
from lodgemart.settings import get_task_count

MONTH_COLUMN = "month"
_LISTING_DAY_KEYS = (MONTH_COLUMN, "listing_id", "date")

# Tie-break columns for deduplicating a listing within a load, sorted ascending with nulls last.
LISTING_TIE_BREAK = (
    "name",
    "host_id",
    "neighbourhood_cleansed",
    "room_type",
    "price_clean",
    "review_scores_rating",
    "number_of_reviews",
    "flag_invalid",
)


def listing_versions(listings: DataFrame) -> DataFrame:
    """Set ``first_seen`` and ``last_seen`` to each clean listing row's ingestion time."""
    load_time = col("ingested_at")
    return listings.withColumns({"first_seen": load_time, "last_seen": load_time}).drop(
        "ingested_at"
    )


def current_listings(versions: DataFrame) -> DataFrame:
    """Return the latest record for each listing, preserving its earliest ``first_seen``."""
    # The row hash breaks any remaining ties deterministically across merges.
    row_hash = xxhash64(
        *[quoted(name) for name in versions.columns if name != "first_seen"]
    )
    order_by = [desc("last_seen"), *map(asc_nulls_last, LISTING_TIE_BREAK), row_hash]
    # Spark also applies the window group limit before the shuffle, so duplicates cannot cause skew.
    row_number = F.row_number().over(Window.partitionBy("id").orderBy(*order_by))
    latest = (
        versions.withColumn("_place", row_number)
        .filter(col("_place") == 1)
        .drop("first_seen")
    )
    first_seen = versions.groupBy("id").agg(F.min("first_seen").alias("first_seen"))
    return latest.join(first_seen, "id").select(*map(quoted, versions.columns))


def listing_observations(listings: DataFrame) -> DataFrame:
    """Select each clean listing row's tracked columns, with its load time in a ``seen_at`` array."""
    return listings.select(
        "id", *LISTING_TIE_BREAK, array("ingested_at").alias("seen_at")
    )


def listing_history(sightings: DataFrame) -> DataFrame:
    """Build SCD Type 2 listing history, with a new version whenever the tracked values change.

    Each version keeps all its load times in ``seen_at``, since a late-arriving load may split it.
    Rows are first deduplicated by listing and load, so the number of loads bounds later windows.
    """
    tracked_values = struct(*LISTING_TIE_BREAK)
    dedup_window = Window.partitionBy("id", "load").orderBy(
        *map(asc_nulls_last, LISTING_TIE_BREAK)
    )
    history_window = Window.partitionBy("id").orderBy("load")
    versions = (
        sightings.select("id", *LISTING_TIE_BREAK, explode("seen_at").alias("load"))
        .withColumn("place", F.row_number().over(dedup_window))
        .filter(col("place") == 1)
        .withColumn(
            "changed",
            ~tracked_values.eqNullSafe(lag(tracked_values).over(history_window)),
        )
        .withColumn("version", count_if("changed").over(history_window).cast("int"))
        .groupBy("id", "version", *LISTING_TIE_BREAK)
        .agg(F.min("load").alias("valid_from"), collect_list("load").alias("seen_at"))
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("id").orderBy("version")
    )
    return versions.withColumn("valid_to", next_valid_from)


def calendar_month() -> Column:
    """Return the month of a calendar row as a ``yyyyMM`` integer."""
    return year("date") * 100 + month("date")


def calendar_versions(
    calendar: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Aggregate a clean calendar to one row per listing, day and load, dropping null dates.

    Several units may share one listing id. A day is available if any unit is, and takes the
    lowest ``minimum_nights`` and highest ``maximum_nights`` across the units.

    Rows are range-partitioned by ``month``, listing and day into ``num_partitions`` partitions.
    This splits skewed listings by day, co-locates the days of other listings for better
    compression, and avoids a shuffle in ``current_calendar``.
    """
    dated = calendar.filter(isnotnull("date")).withColumn(
        MONTH_COLUMN, calendar_month()
    )
    partitioned = dated.repartitionByRange(
        num_partitions or get_task_count(calendar.sparkSession), *_LISTING_DAY_KEYS
    )
    return partitioned.groupBy(*_LISTING_DAY_KEYS, "ingested_at").agg(
        F.max("available").alias("is_available"),
        F.min("minimum_nights").alias("minimum_nights"),
        F.max("maximum_nights").alias("maximum_nights"),
        count("*").alias("source_rows"),
    )


def current_calendar(versions: DataFrame) -> DataFrame:
    """Return the latest record for each listing and day."""
    return max_row_per_key(versions, _LISTING_DAY_KEYS, ["ingested_at", "source_rows"])
