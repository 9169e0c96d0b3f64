"""Rank-based hypothesis tests and effect sizes for prices, ratings and minimum stays.

Prices are far from normally distributed, so the tests are nonparametric; normality and
equal-variance checks are reported with them to justify that choice. Listing hypotheses use all
rows of the listing dimension, including invalid and duplicate ones.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, month, when

from lodgemart.frames import create_small_dataframe
from lodgemart.functions.dates import is_weekend
from lodgemart.functions.numeric import sum_or_zero
from lodgemart.functions.parsing import parse_flag
from lodgemart.operators import significance, star
from lodgemart.operators.joins import lookup_join
from lodgemart.operators.significance import (
    FIRST,
    SECOND,
    Comparison,
    count_sample_values,
)
from lodgemart.warehouse import CALENDAR, LISTINGS, NEIGHBOURHOODS, Warehouse

logger = logging.getLogger(__name__)

MIN_NEIGHBOURHOOD_LISTINGS = 5
REVIEW_COUNT_THRESHOLD = 10

# An effect size gets the first label whose cutoff it is below, otherwise the last (Cohen, 1988).
MAGNITUDES = ("Negligible", "Small", "Medium", "Large")
RANK_BISERIAL_CUTOFFS = (0.1, 0.3, 0.5)
EPSILON_SQUARED_CUTOFFS = (0.01, 0.06, 0.14)


def room_type_price_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether entire homes (sample 1) cost more than private rooms (sample 2)."""
    counts = count_sample_values(
        listing_rows(Warehouse(spark, folder)), [_price_by_room_type()]
    )
    return significance.two_sample_report(counts, two_sided=False)


def superhost_rating_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether superhosts (sample 1) are rated higher than other hosts (sample 2)."""
    counts = count_sample_values(
        listing_rows(Warehouse(spark, folder)), [_rating_by_host_status()]
    )
    return significance.two_sample_report(counts, two_sided=False)


def review_count_price_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether prices differ between listings with over ten reviews (sample 1) and the rest."""
    listings = _with_review_counts(Warehouse(spark, folder))
    counts = count_sample_values(listings, [_price_by_review_count()])
    return significance.two_sample_report(counts, two_sided=True)


def neighbourhood_price_test(
    spark: SparkSession, folder: str, min_listings: int = MIN_NEIGHBOURHOOD_LISTINGS
) -> DataFrame:
    """Test whether price differs across the neighbourhoods that have enough priced listings."""
    counts = count_sample_values(
        listing_rows(Warehouse(spark, folder)), [_price_by_neighbourhood()]
    )
    eligible_size = when(col("size") >= min_listings, col("size"))
    size_summary = significance.sample_sizes(counts).agg(
        count(eligible_size),
        count("size"),
        sum_or_zero(eligible_size),
        sum_or_zero("size"),
    )
    logger.info(
        "Testing %d of %d neighbourhoods, with %d of %d listings.",
        *size_summary.first()
    )
    return significance.multi_sample_report(
        significance.filter_by_sample_size(counts, min_listings)
    )


def weekend_price_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether calendar prices differ between weekends (sample 1) and weekdays."""
    comparison = Comparison(
        "weekend", _assign_sample(is_weekend(col("date"))), col("price_clean")
    )
    priced_days = (
        Warehouse(spark, folder).table(CALENDAR).filter(col("price").isNotNull())
    )
    return significance.two_sample_report(
        count_sample_values(priced_days, [comparison]), two_sided=True
    )


def minimum_nights_season_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether minimum stays differ by month of the year, using the full calendar."""
    comparison = Comparison("season", month("date"), col("minimum_nights"))
    counts = count_sample_values(Warehouse(spark, folder).table(CALENDAR), [comparison])
    rank_sums = significance.rank_sums(counts, significance.pool_samples(counts))
    return significance.to_single_row(significance.kruskal_wallis(rank_sums))


def group_size_profile(
    spark: SparkSession, folder: str, min_listings: int = MIN_NEIGHBOURHOOD_LISTINGS
) -> DataFrame:
    """Summarize priced listing counts per neighbourhood and what ``min_listings`` excludes."""
    counts = count_sample_values(
        listing_rows(Warehouse(spark, folder)), [_price_by_neighbourhood()]
    )
    return significance.profile_sample_sizes(counts, min_listings)


def effect_size_summary(
    spark: SparkSession,
    folder: str,
    rank_biserial_cutoffs: Sequence[float] = RANK_BISERIAL_CUTOFFS,
    epsilon_squared_cutoffs: Sequence[float] = EPSILON_SQUARED_CUTOFFS,
) -> DataFrame:
    """Test the four listing hypotheses in one pass and report p-values and effect sizes.

    In large samples nearly any difference is significant; the magnitude shows which ones matter.
    """
    by_reviews = _price_by_review_count()
    by_neighbourhood = _price_by_neighbourhood()
    two_sample_comparisons = [
        _price_by_room_type(),
        _rating_by_host_status(),
        by_reviews,
    ]
    is_neighbourhood_test = col("hypothesis") == by_neighbourhood.hypothesis

    counts = count_sample_values(
        _with_review_counts(Warehouse(spark, folder)),
        [*two_sample_comparisons, by_neighbourhood],
    )
    min_sample_size = when(is_neighbourhood_test, MIN_NEIGHBOURHOOD_LISTINGS).otherwise(
        1
    )
    counts = significance.filter_by_sample_size(counts, min_sample_size)
    rank_sums = significance.rank_sums(counts, significance.pool_samples(counts))
    two_sided = col("hypothesis") == by_reviews.hypothesis
    two_sample_results = significance.mann_whitney(
        rank_sums.filter(~is_neighbourhood_test), two_sided
    )
    multi_sample_results = significance.kruskal_wallis(
        rank_sums.filter(is_neighbourhood_test)
    )
    two_sample_results = _classify_effect_size(
        two_sample_results,
        "rank_biserial",
        F.abs("rank_biserial"),
        rank_biserial_cutoffs,
    )
    multi_sample_results = _classify_effect_size(
        multi_sample_results,
        "epsilon_squared",
        col("epsilon_squared"),
        epsilon_squared_cutoffs,
    )

    tests = [
        (comparison.hypothesis, "Mann-Whitney U")
        for comparison in two_sample_comparisons
    ]
    tests.append((by_neighbourhood.hypothesis, "Kruskal-Wallis"))
    hypotheses = create_small_dataframe(
        spark, tests, {"hypothesis": "string", "test": "string"}
    )
    summary = hypotheses.join(
        two_sample_results.unionByName(multi_sample_results), "hypothesis", "left"
    )
    return summary.fillna({"n": 0}).orderBy("hypothesis")


def listing_rows(warehouse: Warehouse) -> DataFrame:
    """Return the rows of the listing dimension with their ``neighbourhood_name``."""
    if warehouse.is_stored("dim_listing"):
        dimensions = warehouse.table("dim_listing"), warehouse.table(
            "dim_neighbourhood"
        )
        return star.with_neighbourhood_names(*dimensions)
    return star.build_denormalized_listings(
        warehouse.table(LISTINGS), warehouse.table(NEIGHBOURHOODS)
    )


def _price_by_room_type() -> Comparison:
    room_type = col("room_type")
    is_entire_home = when(
        room_type.isin("entire home/apt", "private room"),
        room_type == "entire home/apt",
    )
    return Comparison("H1", _assign_sample(is_entire_home), col("price_base"))


def _rating_by_host_status() -> Comparison:
    is_superhost = parse_flag(col("host_is_superhost"))
    return Comparison("H2", _assign_sample(is_superhost), col("rating_overall"))


def _price_by_review_count() -> Comparison:
    return Comparison(
        "H3", _assign_sample(col("reviews") > REVIEW_COUNT_THRESHOLD), col("price_base")
    )


def _price_by_neighbourhood() -> Comparison:
    return Comparison("H4", col("neighbourhood_name"), col("price_base"))


def _assign_sample(is_first_sample: Column) -> Column:
    return when(is_first_sample, FIRST).when(~is_first_sample, SECOND)


def _with_review_counts(warehouse: Warehouse) -> DataFrame:
    reviews_by_listing = (
        warehouse.table("fact_reviews")
        .dropna(subset="listing_key")
        .groupBy("listing_key")
    )
    review_counts = reviews_by_listing.agg(count("*").alias("reviews"))
    listings = lookup_join(
        listing_rows(warehouse), review_counts, ["listing_key"], "left"
    )
    return listings.fillna({"reviews": 0})


def _classify_effect_size(
    results: DataFrame,
    effect_column: str,
    effect_strength: Column,
    cutoffs: Sequence[float],
) -> DataFrame:
    magnitude_index = sum((effect_strength >= cutoff).cast("int") for cutoff in cutoffs)
    return results.select(
        "hypothesis",
        "n",
        "p_value",
        col(effect_column).alias("effect_size"),
        get(lit(list(MAGNITUDES)), magnitude_index).alias("magnitude"),
    )
