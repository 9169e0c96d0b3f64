"""Jobs that build and audit the listing master and the star schema.

Every ``build_`` job overwrites its table and returns the stored result. Audits log their findings
and never fail a job.
"""

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lodgemart.frames import union_all
from lodgemart.operators import master, star
from lodgemart.plans.cleaning.jobs import store_clean_table
from lodgemart.session import run_concurrently
from lodgemart.warehouse import CALENDAR, LISTINGS, NEIGHBOURHOODS, REVIEWS, Warehouse

logger = logging.getLogger(__name__)

FACTS = ("fact_calendar", "fact_reviews")
ACTIVITY_COLUMNS = (
    "review_count_scraped",
    "first_review_scraped",
    "last_review_scraped",
    "days_tracked",
    "days_booked",
    "occupancy_rate_calc",
    "revenue_estimate_calc",
)


def build_listings_master(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store the wide listing table and return the derived columns for each listing row."""
    warehouse = Warehouse(spark, folder, output)
    _store_master(warehouse)
    return warehouse.table("listings_master").select(
        "id",
        "neighbourhood_cleansed",
        "price_clean",
        "flag_invalid",
        *ACTIVITY_COLUMNS,
        "neighbourhood_median_price",
        "neighbourhood_listing_count",
        "neighbourhood_avg_rating",
        "host_tenure_years",
        "review_frequency",
        "price_per_bedroom",
        "built_at",
    )


def build_dim_date(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store the contiguous date dimension that spans all calendar and review dates."""
    warehouse = Warehouse(spark, folder, output)
    warehouse.store("dim_date")
    return warehouse.table("dim_date")


def build_dim_neighbourhood(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store the neighbourhood dimension with region, density, median price and mean rating."""
    warehouse = Warehouse(spark, folder, output)
    _store_dim_neighbourhood(warehouse)
    return warehouse.table("dim_neighbourhood")


def build_dim_listing(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store the listing dimension and return it joined with the neighbourhood names."""
    warehouse = Warehouse(spark, folder, output)
    if not warehouse.is_stored("dim_neighbourhood"):
        _store_dim_neighbourhood(warehouse)
    _store_dim_listing(warehouse)
    dimensions = warehouse.table("dim_listing"), warehouse.table("dim_neighbourhood")
    return star.with_neighbourhood_names(*dimensions)


def build_fact_calendar(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store the daily availability fact with consecutive IDs from 1 and check its foreign keys."""
    return _build_fact(Warehouse(spark, folder, output), "fact_calendar")


def build_fact_reviews(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store the review fact, with comment lengths in place of text, and check its foreign keys."""
    return _build_fact(Warehouse(spark, folder, output), "fact_reviews")


def extract_reviews_text(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store the review comments in a separate table with the same keys as the review fact."""
    warehouse = Warehouse(spark, folder, output)
    warehouse.store("reviews_text")
    return warehouse.table("reviews_text")


def fk_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Count the fact rows whose listing or date key is missing from its dimension."""
    return _count_orphans(Warehouse(spark, folder), FACTS)


def unmatched_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Report the listings without a neighbourhood and the neighbourhoods without a region."""
    warehouse = Warehouse(spark, folder)
    return star.unmatched_dimensions(
        warehouse.table(LISTINGS), warehouse.table(NEIGHBOURHOODS)
    )


def listing_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return review and calendar metrics per listing ID, including IDs with no listing row."""
    warehouse = Warehouse(spark, folder)
    return master.listing_activity(warehouse.table(REVIEWS), warehouse.table(CALENDAR))


def store_marts(warehouse: Warehouse) -> None:
    """Overwrite the listing master, three dimensions and two fact tables of an open warehouse."""

    def store_listing_dimensions() -> None:
        _store_dim_neighbourhood(warehouse)
        _store_dim_listing(warehouse)

    builds = [partial(warehouse.store, name) for name in (*FACTS, "dim_date")]
    builds += [partial(_store_master, warehouse), store_listing_dimensions]
    run_concurrently(warehouse.spark, *builds)


def audit_star(warehouse: Warehouse, facts: Iterable[str] = FACTS) -> None:
    """Check referential integrity and log a warning for each foreign key with orphan rows."""
    for fact, key, row_count, orphan_count in _count_orphans(
        warehouse, facts
    ).collect():
        if orphan_count:
            logger.warning(
                "%d of %d rows of %s have an unknown %s.",
                orphan_count,
                row_count,
                fact,
                key,
            )


def missing_activity_conditions() -> dict[str, Column]:
    """Return predicates for listing master rows with missing activity, keyed by counter name."""
    return {
        "without_occupancy": col("occupancy_rate_calc").isNull(),
        "without_reviews": col("review_count_scraped").isNull(),
    }


def _store_master(warehouse: Warehouse) -> None:
    if not warehouse.is_stored(LISTINGS):
        store_clean_table(warehouse, LISTINGS)
    warehouse.store("listings_master", **missing_activity_conditions())


def _store_dim_neighbourhood(warehouse: Warehouse) -> None:
    missing_group = col("neighbourhood_group").isNull()
    count = warehouse.store("dim_neighbourhood", without_group=missing_group)[
        "without_group"
    ]
    report_name = "neighbourhoods_without_group"
    ungrouped = warehouse.table("dim_neighbourhood").filter(missing_group)
    warehouse.output.write_report(
        report_name, ungrouped.select("neighbourhood_name", "listing_density")
    )
    if count:
        path = warehouse.output.report_path(report_name)
        logger.warning(
            "%d neighbourhoods have no region; they are listed in %s.", count, path
        )


def _store_dim_listing(warehouse: Warehouse) -> None:
    missing_neighbourhood = col("neighbourhood_id").isNull()
    if count := warehouse.store("dim_listing", unplaced=missing_neighbourhood)[
        "unplaced"
    ]:
        logger.warning("%d listings have no neighbourhood.", count)


def _build_fact(warehouse: Warehouse, name: str) -> DataFrame:
    warehouse.store(name)
    audit_star(warehouse, [name])
    return warehouse.table(name)


def _count_orphans(warehouse: Warehouse, facts: Iterable[str]) -> DataFrame:
    listings = warehouse.stored_or(
        "dim_listing",
        lambda: warehouse.table(LISTINGS).withColumnRenamed("id", "listing_key"),
    )
    dimensions = {"listing_key": listings, "date_id": warehouse.table("dim_date")}

    def count_fact_orphans(name: str) -> DataFrame:
        fact = (
            warehouse.calendar_days()
            if name == "fact_calendar"
            else warehouse.table(name)
        )
        return star.count_orphan_rows(fact, dimensions).select(
            lit(name).alias("fact_table"), "*"
        )

    return union_all(map(count_fact_orphans, facts))
