"""Listing price estimates: summary statistics, bootstrap confidence intervals and a price model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from lodgemart.operators.bootstrap import bootstrap_means
from lodgemart.operators.price_model import fit_segment_prices
from lodgemart.operators.significance import (
    Comparison,
    describe_samples,
    count_sample_values,
    with_normality_test,
)
from lodgemart.plans.statistics.hypotheses import (
    MIN_NEIGHBOURHOOD_LISTINGS,
    listing_rows,
)
from lodgemart.warehouse import LISTINGS, Warehouse


def price_summary_by_room_type(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the price distribution of each room type and test it for normality."""
    comparison = Comparison("price", col("room_type"), col("price_base"))
    counts = count_sample_values(listing_rows(Warehouse(spark, folder)), [comparison])
    summary = with_normality_test(describe_samples(counts)).withColumnRenamed(
        "sample", "room_type"
    )
    shape_columns = ["skewness", "kurtosis", "k2", "k2_p"]
    return summary.select("room_type", "n", "mean", "median", *shape_columns)


def bootstrap_by_room_type(
    spark: SparkSession, folder: str, resamples: int = 10_000, seed: int = 42
) -> DataFrame:
    """Bootstrap a 95% confidence interval for mean price per room type, highest mean first."""
    return _price_intervals(
        Warehouse(spark, folder), "room_type", resamples, seed, min_size=1
    )


def bootstrap_by_neighbourhood(
    spark: SparkSession,
    folder: str,
    resamples: int = 2_000,
    seed: int = 42,
    min_listings: int = MIN_NEIGHBOURHOOD_LISTINGS,
) -> DataFrame:
    """Bootstrap a 95% confidence interval for mean price per neighbourhood, highest mean first."""
    warehouse = Warehouse(spark, folder)
    return _price_intervals(
        warehouse, "neighbourhood_name", resamples, seed, min_listings
    )


def price_driver_model(spark: SparkSession, folder: str) -> DataFrame:
    """Regress price on neighbourhood, room type and host status to estimate segment prices."""
    return fit_segment_prices(Warehouse(spark, folder).table(LISTINGS))


def _price_intervals(
    warehouse: Warehouse, group: str, resamples: int, seed: int, min_size: int
) -> DataFrame:
    listings = listing_rows(warehouse).filter(col(group).isNotNull())
    intervals = bootstrap_means(
        listings, group, "price_base", resamples, seed=seed, min_size=min_size
    )
    return intervals.withColumnRenamed("mean", "mean_price").orderBy(
        desc("mean_price"), group
    )
