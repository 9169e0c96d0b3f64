"""Market metrics outside the dashboard: occupancy, host concentration, minimum stays and map data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    month,
    trunc,
    try_divide,
    when,
    year,
)

from lodgemart.functions.numeric import fraction_of_rows, sum_or_zero
from lodgemart.functions.text import extract_json_string, normalize_place
from lodgemart.operators.joins import lookup_join
from lodgemart.operators.master import neighbourhood_stats
from lodgemart.operators.quantiles import (
    approx_quartiles,
    mean_value,
    quantile,
    add_cumulative_counts,
)


def occupancy_by_neighbourhood(listings: DataFrame) -> DataFrame:
    """Aggregate occupancy, idle listings, missing prices and estimated revenue by neighbourhood."""
    occupancy = col("occupancy_rate_calc")
    return listings.groupBy(_neighbourhood()).agg(
        count("*").alias("listings"),
        count(occupancy).alias("tracked_listings"),
        avg(occupancy).alias("avg_occupancy"),
        avg((occupancy == 0).cast("double")).alias("zero_occupancy_share"),
        fraction_of_rows(col("price_clean").isNull()).alias("unpriced_share"),
        F.sum("revenue_estimate_calc").alias("total_revenue"),
    )


def host_concentration(listings: DataFrame) -> DataFrame:
    """Compute host concentration metrics for each neighbourhood.

    A host's market share is based on its distinct listing count in the neighbourhood. ``hhi`` is
    the Herfindahl-Hirschman index, the sum of the squared shares.
    """
    listings_per_host = (
        listings.filter(col("host_id").isNotNull())
        .groupBy(_neighbourhood(), "host_id")
        .agg(count_distinct("id").alias("holding"))
    )
    listing_count = col("holding")
    total_listings = F.sum("holding")
    multi_listing_total = sum_or_zero(when(listing_count > 1, listing_count))
    return listings_per_host.groupBy("neighbourhood").agg(
        count("*").alias("hosts"),
        total_listings.alias("listings"),
        try_divide(F.max(listing_count), total_listings).alias("top_host_share"),
        try_divide(multi_listing_total, total_listings).alias("multi_listing_share"),
        try_divide(F.sum(listing_count**2), total_listings**2).alias("hhi"),
    )


def minimum_night_counts(calendar: DataFrame) -> DataFrame:
    """Count cleaned calendar rows by ``year``, ``month`` and minimum stay, ignoring nulls."""
    days = calendar.select(trunc("date", "month").alias("period"), "minimum_nights")
    is_valid = col("period").isNotNull() & col("minimum_nights").isNotNull()
    return (
        days.groupBy("period", col("minimum_nights").alias("value"))
        .agg(count_if(is_valid).alias("n"))
        .filter(col("n") > 0)
        .select(
            year("period").alias("year"), month("period").alias("month"), "value", "n"
        )
    )


def minimum_nights_by_month(calendar: DataFrame) -> DataFrame:
    """Return the mean, median and upper quartile of the minimum stay for each month."""
    month_keys = ["year", "month"]
    return (
        add_cumulative_counts(minimum_night_counts(calendar), month_keys)
        .groupBy(*month_keys)
        .agg(
            F.sum("n").alias("n"),
            mean_value().alias("mean_nights"),
            quantile(0.5).alias("median_nights"),
            quantile(0.75).alias("p75_nights"),
        )
        .orderBy(*month_keys)
    )


def approx_price_quartiles(listings: DataFrame) -> DataFrame:
    """Estimate each neighbourhood's price quartiles and outlier bounds in a single pass."""
    prices = listings.select(_neighbourhood(), "price_clean")
    quartiles = approx_quartiles(prices, ["neighbourhood"], "price_clean")
    return quartiles.withColumnRenamed("median", "median_price")


def neighbourhood_map_layer(boundaries: DataFrame, listings: DataFrame) -> DataFrame:
    """Join listing count and median price to each boundary feature on neighbourhood name."""
    name = normalize_place(extract_json_string(col("properties"), "neighbourhood"))
    features = boundaries.select(name.alias("neighbourhood"), "geometry")
    stats = neighbourhood_stats(listings).select(
        col("neighbourhood_name").alias("neighbourhood"),
        col("listing_density").alias("listings"),
        "median_price",
    )
    layer = lookup_join(
        features, stats.dropna(subset="neighbourhood"), ["neighbourhood"], "left"
    )
    return layer.fillna({"listings": 0})


def _neighbourhood() -> Column:
    return col("neighbourhood_cleansed").alias("neighbourhood")
