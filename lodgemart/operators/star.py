"""The star schema: three dimension tables, two fact tables and referential integrity checks.

Foreign keys are audited but not enforced: fact rows with an unknown listing or date are retained.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    dayofmonth,
    explode,
    length,
    lit,
    month,
    quarter,
    sequence,
    unix_date,
    when,
    year,
)

from lodgemart.frames import union_all
from lodgemart.functions import dates
from lodgemart.functions.numeric import sum_or_zero
from lodgemart.operators.joins import equi_join, lookup_join
from lodgemart.operators.master import neighbourhood_stats
from lodgemart.operators.ordering import number_rows, number_stored_rows

NEIGHBOURHOOD_KEY = ["neighbourhood_name", "neighbourhood_group"]


def date_range(calendar: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row with the ``first_day`` and ``last_day`` across both clean tables."""
    all_dates = calendar.select("date").unionByName(reviews.select("date"))
    return all_dates.agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day")
    )


def dim_date(calendar: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build the date dimension, with one row per day in the calendar and review date range."""
    full_date = col("full_date")
    epoch_days = explode(sequence(unix_date("first_day"), unix_date("last_day")))
    return (
        date_range(calendar, reviews)
        .select(epoch_days.alias("_number"))
        .select(date_from_unix_date("_number").alias("full_date"))
        .withColumns(
            {
                "date_id": dates.date_id(full_date),
                "day": dayofmonth(full_date),
                "month": month(full_date),
                "month_name": dates.month_name(month(full_date)),
                "quarter": quarter(full_date),
                "year": year(full_date),
                "day_of_week": dates.weekday_name(full_date),
                "is_weekend": dates.is_weekend(full_date),
            }
        )
    )


def neighbourhood_hierarchy(neighbourhoods: DataFrame) -> DataFrame:
    """Return the distinct (neighbourhood, region) pairs."""
    renamed = neighbourhoods.withColumnRenamed("neighbourhood", "neighbourhood_name")
    return renamed.select(*NEIGHBOURHOOD_KEY).distinct()


def dim_neighbourhood(listings: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Build one row per (neighbourhood, region) with listings, assigning keys in name order."""
    stats = _with_regions(neighbourhood_stats(listings), neighbourhoods)
    return number_rows(stats, "neighbourhood_id", NEIGHBOURHOOD_KEY).select(
        "neighbourhood_id",
        *NEIGHBOURHOOD_KEY,
        "median_price",
        "listing_density",
        "avg_rating"
    )


def dim_listing(listings: DataFrame, neighbourhood_dimension: DataFrame) -> DataFrame:
    """Build the listing dimension from clean listings, with a neighbourhood foreign key.

    A neighbourhood mapped to two regions has two keys, so its listings fan out to two rows each.
    """
    keys = _drop_null_neighbourhoods(neighbourhood_dimension).select(
        "neighbourhood_name", "neighbourhood_id"
    )
    joined = lookup_join(
        _listing_attributes(listings), keys, ["neighbourhood_name"], "left"
    )
    return joined.drop("neighbourhood_name").withColumn(
        "has_price", col("price_base").isNotNull()
    )


def with_neighbourhood_names(
    listing_dimension: DataFrame, neighbourhood_dimension: DataFrame
) -> DataFrame:
    """Add each listing's neighbourhood name and region by joining on ``neighbourhood_id``."""
    names = neighbourhood_dimension.select("neighbourhood_id", *NEIGHBOURHOOD_KEY)
    return lookup_join(listing_dimension, names, ["neighbourhood_id"], "left")


def build_denormalized_listings(
    listings: DataFrame, neighbourhoods: DataFrame
) -> DataFrame:
    """Build listing dimension rows from clean tables, with neighbourhood names instead of keys."""
    regions = _drop_null_neighbourhoods(neighbourhood_hierarchy(neighbourhoods))
    return lookup_join(
        _listing_attributes(listings), regions, ["neighbourhood_name"], "left"
    )


def calendar_days(calendar: DataFrame) -> DataFrame:
    """Return the calendar fact rows without their surrogate key."""
    return calendar.select(*_calendar_columns())


def fact_calendar(calendar: DataFrame) -> DataFrame:
    """Build the calendar fact from a Parquet-backed clean calendar, with 1-based surrogate keys."""
    numbered = number_stored_rows(calendar, "calendar_key")
    return numbered.select("calendar_key", *_calendar_columns())


def fact_reviews(reviews: DataFrame) -> DataFrame:
    """Build the review fact, storing comment length instead of text to keep the table narrow."""
    comment_length = length("comments").alias("comment_length")
    return reviews.select(*_review_keys(), "reviewer_id", comment_length)


def reviews_text(reviews: DataFrame) -> DataFrame:
    """Return the non-null comments, unchanged, with the same keys as the review fact."""
    return reviews.filter(col("comments").isNotNull()).select(
        *_review_keys(), "comments"
    )


def count_orphan_rows(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Count, for each foreign key, the fact rows whose key is null or missing from its dimension.

    The fact is pre-aggregated by key so that a hot key cannot skew the join.
    """

    def check_foreign_key(key: str, dimension: DataFrame) -> DataFrame:
        dimension_keys = (
            dimension.select(key).distinct().withColumn("_known", lit(True))
        )
        orphan_count = when(col("_known").isNull(), col("count"))
        return (
            fact.groupBy(key)
            .count()
            .join(dimension_keys, key, "left")
            .agg(
                lit(key).alias("key_column"),
                sum_or_zero("count").alias("total_rows"),
                sum_or_zero(orphan_count).alias("orphan_rows"),
            )
        )

    return union_all(
        check_foreign_key(key, dimension) for key, dimension in dimensions.items()
    )


def unmatched_dimensions(listings: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Count the listings without a neighbourhood and list the neighbourhoods without a region."""
    name_col = col("neighbourhood_cleansed").alias("neighbourhood_name")
    listing_counts = listings.groupBy(name_col).agg(count("*").alias("listings"))
    unmatched_count = when(col("neighbourhood_name").isNull(), col("listings"))
    without_neighbourhood = listing_counts.agg(
        lit("listing_without_neighbourhood").alias("issue"),
        lit(None).cast("string").alias("neighbourhood_name"),
        sum_or_zero(unmatched_count).alias("listings"),
    )
    without_group = (
        _with_regions(listing_counts, neighbourhoods)
        .filter(col("neighbourhood_group").isNull())
        .withColumn("issue", lit("neighbourhood_without_group"))
    )
    return without_neighbourhood.unionByName(without_group.drop("neighbourhood_group"))


def _with_regions(stats: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    regions = _drop_null_neighbourhoods(neighbourhood_hierarchy(neighbourhoods))
    return equi_join(stats, regions, ["neighbourhood_name"], "left")


def _drop_null_neighbourhoods(df: DataFrame) -> DataFrame:
    return df.filter(col("neighbourhood_name").isNotNull())


def _listing_attributes(listings: DataFrame) -> DataFrame:
    return listings.select(
        col("id").alias("listing_key"),
        "host_id",
        "host_name",
        "host_is_superhost",
        col("hosts_time_as_host_years").alias("host_tenure_years"),
        "property_type",
        "room_type",
        "accommodates",
        "bedrooms",
        "beds",
        col("price_clean").alias("price_base"),
        col("review_scores_rating").alias("rating_overall"),
        col("neighbourhood_cleansed").alias("neighbourhood_name"),
    )


def _fact_keys() -> list[Column]:
    return [
        col("listing_id").alias("listing_key"),
        dates.date_id(col("date")).alias("date_id"),
    ]


def _review_keys() -> list[Column]:
    return [col("id").alias("review_key"), *_fact_keys()]


def _calendar_columns() -> list[Column | str]:
    is_available = col("available").alias("is_available")
    return [*_fact_keys(), is_available, "minimum_nights", "maximum_nights"]
