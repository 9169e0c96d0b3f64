"""Queries for dashboard filter options and the listings matching each saved selection."""

from pyspark.sql import DataFrame, SparkSession

from lodgemart.operators import selections
from lodgemart.operators.cleaning import valid_listings
from lodgemart.operators.selections import FACETS, RANGES
from lodgemart.warehouse import Warehouse

# The listing columns that a selection can filter on.
FILTERED_COLUMNS = (
    *[facet.column for facet in FACETS],
    "host_is_superhost",
    *RANGES.values(),
)


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """List the available combinations of region, neighbourhood, room type and property type."""
    return selections.filter_options(
        valid_listings(Warehouse(spark, folder).listings())
    )


def filter_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price, rating and capacity bounds for the dashboard's range filters."""
    return selections.filter_bounds(valid_listings(Warehouse(spark, folder).listings()))


def cascading_options(spark: SparkSession, folder: str) -> DataFrame:
    """List each saved selection's filter options, with neighbourhoods limited to its regions."""
    return selections.build_cascading_options(*_listings_and_selections(spark, folder))


def filtered_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid listing rows that match each saved selection."""
    return selections.match_selections(*_listings_and_selections(spark, folder))


def _listings_and_selections(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    warehouse = Warehouse(spark, folder)
    listings = valid_listings(warehouse.listings()).select("id", *FILTERED_COLUMNS)
    return listings, warehouse.table("dashboard_filters")
