"""Build the listing master: clean listings with activity, neighbourhood and ratio metrics.

Reviews and calendar days are pre-aggregated to one row per listing before the join, so skew in
the fact tables does not affect the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    datediff,
    lit,
    try_divide,
)

from lodgemart.functions.numeric import round_half_even, stable_mean
from lodgemart.operators.joins import equi_join, lookup_join
from lodgemart.operators.quantiles import compute_medians

# The mean length of a calendar month.
DAYS_PER_MONTH = 30.44


def review_stats(reviews: DataFrame) -> DataFrame:
    """Return each listing's dated review count and first and last dates. Supports streaming."""
    return (
        reviews.filter(col("listing_id").isNotNull())
        .groupBy("listing_id")
        .agg(
            count("date").alias("review_count_scraped"),
            F.min("date").alias("first_review_scraped"),
            F.max("date").alias("last_review_scraped"),
        )
    )


def calendar_stats(calendar: DataFrame) -> DataFrame:
    """Count each listing's days with known availability and its booked days. Supports streaming.

    The exports do not distinguish bookings from days blocked by the host, so both count as booked.
    """
    return (
        calendar.filter(col("listing_id").isNotNull())
        .groupBy("listing_id")
        .agg(
            count("available").alias("days_tracked"),
            count_if(~col("available")).alias("days_booked"),
        )
        .withColumn("occupancy_rate_calc", _occupancy_rate())
    )


def listing_activity(reviews: DataFrame, calendar: DataFrame) -> DataFrame:
    """Full outer join review and calendar stats by listing, leaving nulls for a missing side."""
    return review_stats(reviews).join(calendar_stats(calendar), "listing_id", "full")


def merge_activity(partial_activity: DataFrame) -> DataFrame:
    """Merge the ``listing_activity`` results of separate loads into one row per listing."""
    return (
        partial_activity.groupBy("listing_id")
        .agg(
            F.sum("review_count_scraped").alias("review_count_scraped"),
            F.min("first_review_scraped").alias("first_review_scraped"),
            F.max("last_review_scraped").alias("last_review_scraped"),
            F.sum("days_tracked").alias("days_tracked"),
            F.sum("days_booked").alias("days_booked"),
        )
        .withColumn("occupancy_rate_calc", _occupancy_rate())
    )


def neighbourhood_stats(listings: DataFrame) -> DataFrame:
    """Return the row count, median price and mean rating per neighbourhood, including null."""
    keys = ["neighbourhood_name"]
    renamed = listings.withColumnRenamed("neighbourhood_cleansed", "neighbourhood_name")
    stats = renamed.groupBy(*keys).agg(
        count("*").alias("listing_density"),
        stable_mean("review_scores_rating").alias("avg_rating"),
    )
    median_prices = compute_medians(renamed, keys, "price_clean", "median_price")
    return equi_join(stats, median_prices, keys, "left").select(
        *keys, "median_price", "listing_density", "avg_rating"
    )


def with_activity(listings: DataFrame, activity: DataFrame) -> DataFrame:
    """Join per-listing activity, which must include ``days_booked``, and add estimated revenue."""
    joined = lookup_join(
        listings, activity.withColumnRenamed("listing_id", "id"), ["id"], "left"
    )
    revenue = col("days_booked") * col("price_clean")
    return joined.withColumn("revenue_estimate_calc", round_half_even(revenue, 2))


def with_neighbourhood_context(listings: DataFrame) -> DataFrame:
    """Add the median price, listing count and mean rating of each listing's neighbourhood."""
    context = (
        neighbourhood_stats(listings)
        .filter(col("neighbourhood_name").isNotNull())
        .select(
            col("neighbourhood_name").alias("neighbourhood_cleansed"),
            round_half_even(col("median_price"), 2).alias("neighbourhood_median_price"),
            col("listing_density").alias("neighbourhood_listing_count"),
            round_half_even(col("avg_rating"), 2).alias("neighbourhood_avg_rating"),
        )
    )
    return lookup_join(listings, context, ["neighbourhood_cleansed"], "left")


def with_ratios(listings: DataFrame) -> DataFrame:
    """Add the host's tenure in years, reviews per month and the price per bedroom."""
    years = coalesce("hosts_time_as_host_years", lit(0.0))
    months = coalesce("hosts_time_as_host_months", lit(0.0))
    review_span_months = datediff("last_review", "first_review") / DAYS_PER_MONTH
    reviews_per_month = try_divide("number_of_reviews", review_span_months)
    return listings.withColumns(
        {
            "host_tenure_years": round_half_even(years + months / 12, 2),
            "review_frequency": round_half_even(reviews_per_month, 3),
            "price_per_bedroom": round_half_even(
                try_divide("price_clean", "bedrooms"), 2
            ),
        }
    )


def enrich_listings(listings: DataFrame, activity: DataFrame) -> DataFrame:
    """Build the master table from clean listings and their ``listing_activity``."""
    enriched = with_activity(with_neighbourhood_context(listings), activity)
    return with_ratios(enriched).withColumn("built_at", current_timestamp())


def listings_master(
    listings: DataFrame, reviews: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build the master from the clean tables. Invalid and duplicate rows are kept and counted."""
    return enrich_listings(listings, listing_activity(reviews, calendar))


def _occupancy_rate() -> Column:
    return round_half_even(try_divide("days_booked", "days_tracked"), 4)
