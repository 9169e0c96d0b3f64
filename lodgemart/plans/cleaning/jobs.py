"""Jobs that build the clean layer, and queries that clean individual raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lodgemart.frames import create_small_dataframe
from lodgemart.operators.cleaning import CORE_COLUMNS, find_empty_columns
from lodgemart.session import map_concurrently
from lodgemart.warehouse import (
    CALENDAR,
    CLEAN_TABLES,
    NEIGHBOURHOODS,
    REVIEWS,
    Warehouse,
)

METRIC_COLUMNS = {
    "table_name": "string",
    "row_count": "bigint",
    "dropped_columns": "string",
    "null_prices": "bigint",
    "invalid_rows": "bigint",
}


def build_clean_layer(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild all seven clean tables from the raw layer and return data quality metrics."""
    return store_clean_layer(Warehouse(spark, folder, output))


def store_clean_layer(warehouse: Warehouse) -> DataFrame:
    """Overwrite the warehouse's clean tables and return one row of metrics per table."""
    spark = warehouse.spark
    table_metrics = map_concurrently(
        spark, lambda name: store_clean_table(warehouse, name), CLEAN_TABLES
    )
    rows = [
        [metrics.get(column) for column in METRIC_COLUMNS] for metrics in table_metrics
    ]
    return create_small_dataframe(spark, rows, METRIC_COLUMNS)


def store_clean_table(warehouse: Warehouse, name: str) -> dict[str, int | str]:
    """Overwrite one clean table and return its metrics.

    All stored raw columns are preserved, except for entirely empty non-core columns in the
    listing tables, which are dropped.
    """
    source = CLEAN_TABLES[name]
    raw_df = warehouse.raw.stored(source)
    dropped = (
        find_empty_columns(raw_df, keep=CORE_COLUMNS[source])
        if source in CORE_COLUMNS
        else []
    )
    clean_fn, _ = warehouse.definitions[name]
    clean_df = clean_fn(raw_df.drop(*dropped))
    metric_conditions = {}
    if "price_clean" in clean_df.columns:
        metric_conditions["null_prices"] = col("price_clean").isNull()
    if "flag_invalid" in clean_df.columns:
        metric_conditions["invalid_rows"] = col("flag_invalid")
    counts = warehouse.store(name, clean_df, **metric_conditions)
    return {"table_name": name, "dropped_columns": ",".join(dropped), **counts}


def clean_listings_detailed(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise the prices, dates, categories and coordinates of detailed listings."""
    return _core_listing_columns(Warehouse(spark, folder), "listings_detailed")


def clean_listings_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise the summary listing export and flag its invalid rows."""
    return _core_listing_columns(Warehouse(spark, folder), "listings_summary")


def clean_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the calendar's dates, availability flags and nightly prices."""
    price_cols = ["price_clean", "adjusted_price_clean"]
    stay_cols = ["minimum_nights", "maximum_nights"]
    calendar = Warehouse(spark, folder).derive(CALENDAR)
    return calendar.select("listing_id", "date", "available", *price_cols, *stay_cols)


def clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Union both review exports with parsed dates; summary rows have no review or reviewer id."""
    warehouse = Warehouse(spark, folder)
    detailed = warehouse.derive(REVIEWS).select(
        lit("reviews_detailed").alias("source_table"),
        "id",
        "listing_id",
        "date",
        "reviewer_id",
    )
    summary = warehouse.derive("reviews_summary_clean").select(
        lit("reviews_summary").alias("source_table"), "listing_id", "date"
    )
    return detailed.unionByName(summary, allowMissingColumns=True)


def clean_neighbourhoods(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise neighbourhood and region names so that they match across tables."""
    neighbourhoods = Warehouse(spark, folder).derive(NEIGHBOURHOODS)
    return neighbourhoods.select("neighbourhood", "neighbourhood_group")


def _core_listing_columns(warehouse: Warehouse, source: str) -> DataFrame:
    listings = warehouse.derive(f"{source}_clean")
    return listings.select(*CORE_COLUMNS[source], "price_clean", "flag_invalid")
