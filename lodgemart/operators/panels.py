"""Queries for the eighteen dashboard panels.

Each panel summarizes a ``Cohort``. For a cohort of saved selections, all selections are computed
in one query plan and ``filter_id`` is the first column. Duplicate listing rows are all counted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    concat_ws,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    make_date,
    substring,
    trunc,
    try_divide,
    when,
)

from lodgemart.functions import dates
from lodgemart.functions.numeric import round_half_even, fraction_of_rows, stable_mean
from lodgemart.functions.text import excerpt
from lodgemart.operators.ordering import first_rows
from lodgemart.operators.quantiles import compute_box_statistics, compute_histogram
from lodgemart.operators.selections import Cohort
from lodgemart.schemas import REVIEW_ASPECTS

# Charts exclude prices at or above this limit so that a few outliers do not distort the scale.
CHART_PRICE_LIMIT = 2_000


def market_kpis(cohort: Cohort) -> DataFrame:
    """Compute the headline KPIs. ``superhost_pct`` is a fraction of all listings."""
    return cohort.summarize(
        F.count("*").alias("total_listings"),
        *_price_and_rating_aggs(),
        _superhost_share().alias("superhost_pct"),
        F.sum("revenue_estimate_calc").alias("total_revenue"),
        avg("occupancy_rate_calc").alias("avg_occupancy"),
    ).fillna({"total_listings": 0})


def room_type_mix(cohort: Cohort) -> DataFrame:
    """Count listings by room type, in descending order of count."""
    counts = cohort.listings.groupBy(*cohort.keys, "room_type").agg(
        F.count("*").alias("n")
    )
    return counts.orderBy(*cohort.keys, desc("n"), "room_type")


def map_points(cohort: Cohort, count: int = 5_000) -> DataFrame:
    """Return up to ``count`` listings with coordinates for the map, taking the lowest ids."""
    columns = [
        "latitude",
        "longitude",
        "price_clean",
        "review_scores_rating",
        "name",
        "room_type",
    ]
    points = cohort.listings.dropna(subset=["latitude", "longitude"])
    points = points.select(*cohort.keys, "id", *columns, _neighbourhood())
    return _first_by_all_columns(points, cohort.keys, count)


def top_neighbourhoods(cohort: Cohort, count: int = 15) -> DataFrame:
    """Return the top ``count`` neighbourhoods by number of listings."""
    order_by = [desc("listings"), asc_nulls_last("neighbourhood")]
    return first_rows(
        _aggregate_listing_stats(cohort, _neighbourhood()), cohort.keys, order_by, count
    )


def price_histogram(cohort: Cohort, bins: int = 50) -> DataFrame:
    """Compute a histogram of nightly prices below the chart limit."""
    return compute_histogram(
        _filter_chart_listings(cohort), cohort.keys, "price_clean", bins
    )


def region_summary(cohort: Cohort) -> DataFrame:
    """Return the listing count, mean price and mean rating per region name as exported."""
    return _aggregate_listing_stats(cohort, _region()).orderBy(
        *cohort.keys, desc("listings"), "region"
    )


def neighbourhood_detail(cohort: Cohort) -> DataFrame:
    """Return display metrics per neighbourhood and region. ``superhost_pct`` is a percentage."""
    return (
        cohort.listings.groupBy(*cohort.keys, _neighbourhood(), _region())
        .agg(
            F.count("*").alias("listings"),
            round_half_even(stable_mean("price_clean"), 0).alias("avg_price"),
            round_half_even(stable_mean("review_scores_rating"), 2).alias("avg_rating"),
            round_half_even(_superhost_share() * 100, 0).alias("superhost_pct"),
        )
        .orderBy(*cohort.keys, desc("listings"), "neighbourhood", "region")
    )


def price_box_by_room(cohort: Cohort) -> DataFrame:
    """Compute box plot statistics per room type for prices below the chart limit."""
    group_by = [*cohort.keys, "room_type"]
    return compute_box_statistics(
        _filter_chart_listings(cohort), group_by, "price_clean"
    ).select(
        *group_by,
        "n",
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        "outlier_count",
    )


def price_by_capacity(cohort: Cohort) -> DataFrame:
    """Compute the mean price by guest capacity, without applying the chart limit."""
    group_by = [*cohort.keys, "accommodates"]
    return (
        cohort.listings.groupBy(*group_by)
        .agg(avg("price_clean").alias("avg_price"), F.count("price_clean").alias("n"))
        .filter(col("n") > 0)
        .orderBy(*map(asc_nulls_last, group_by))
    )


def price_rating_points(cohort: Cohort, count: int = 3_000) -> DataFrame:
    """Return scatter points for the ``count`` lowest-id rated listings below the chart limit."""
    rated = _filter_chart_listings(cohort).filter(
        col("review_scores_rating").isNotNull()
    )
    points = rated.select(
        *cohort.keys, "id", "review_scores_rating", "price_clean", "room_type"
    )
    return _first_by_all_columns(points, cohort.keys, count)


def availability_trend(cohort: Cohort, calendar_fact: DataFrame) -> DataFrame:
    """Compute the monthly share of available listing days. A null flag counts as unavailable."""
    monthly_counts = _count_monthly_pairs(
        cohort, calendar_fact, free=count_if("is_available")
    )
    month_name = dates.month_name(col("month"))
    return monthly_counts.select(
        *cohort.keys,
        "year",
        "month",
        month_name.alias("month_name"),
        (col("free") / col("n")).alias("availability_rate"),
        "n",
        concat_ws(" ", substring(month_name, 1, 3), "year").alias("period"),
    )


def availability_histogram(cohort: Cohort, bins: int = 40) -> DataFrame:
    """Compute a histogram of available days in the coming year, as reported by the site."""
    return compute_histogram(cohort.listings, cohort.keys, "availability_365", bins)


def occupancy_histogram(cohort: Cohort, bins: int = 40) -> DataFrame:
    """Compute a histogram of the occupancy rates derived from calendar data."""
    return compute_histogram(cohort.listings, cohort.keys, "occupancy_rate_calc", bins)


def review_volume_trend(cohort: Cohort, review_fact: DataFrame) -> DataFrame:
    """Count reviews per month as a proxy for demand, omitting months without reviews."""
    monthly_counts = _count_monthly_pairs(cohort, review_fact).withColumnRenamed(
        "n", "review_count"
    )
    return monthly_counts.withColumn("period", make_date("year", "month", lit(1)))


def review_subscores(cohort: Cohort) -> DataFrame:
    """Average the six review sub-scores, weighting all listings equally."""
    means = [
        avg(f"review_scores_{aspect}").alias(aspect.title())
        for aspect in REVIEW_ASPECTS
    ]
    return cohort.summarize(*means).unpivot(cohort.keys, None, "category", "avg_score")


def recent_reviews(
    cohort: Cohort, reviews_text: DataFrame, count: int = 10, length: int = 280
) -> DataFrame:
    """Return the latest reviews with their listings, truncating comments for display.

    Only a listing's first ``count`` reviews and first ``count`` rows can appear in the result,
    so both sides are limited before the join.
    """
    review_order = [desc_nulls_last("review_date"), asc_nulls_last("review_key")]
    listing_order = [asc_nulls_last("listing_name"), asc_nulls_last("neighbourhood")]
    reviews = _prefilter_recent_reviews(cohort, reviews_text, count).select(
        "listing_key",
        "review_key",
        dates.date_from_key(col("date_id")).alias("review_date"),
        excerpt(col("comments"), length).alias("excerpt"),
    )
    listings = cohort.listings.select(
        *cohort.keys,
        _listing_key(),
        col("name").alias("listing_name"),
        _neighbourhood(),
    )
    joined = first_rows(
        reviews, ["listing_key"], [*review_order, "excerpt"], count
    ).join(
        first_rows(listings, [*cohort.keys, "listing_key"], listing_order, count),
        "listing_key",
    )
    return first_rows(
        joined, cohort.keys, [*review_order, *listing_order, "excerpt"], count
    ).select(
        *cohort.keys,
        "review_key",
        "review_date",
        "listing_name",
        "neighbourhood",
        "excerpt",
    )


def superhost_comparison(cohort: Cohort) -> DataFrame:
    """Compare superhosts with regular hosts, excluding hosts of unknown status."""
    flag = col("host_is_superhost")
    host_type = (
        when(flag == "t", "Superhost").otherwise("Regular host").alias("host_type")
    )
    metrics = {
        "avg_price": "price_clean",
        "avg_rating": "review_scores_rating",
        "avg_reviews": "number_of_reviews",
        "avg_tenure": "host_tenure_years",
    }
    means = [
        round_half_even(stable_mean(column), 2).alias(name)
        for name, column in metrics.items()
    ]
    with_status = cohort.listings.filter(flag.isin("t", "f"))
    return with_status.groupBy(*cohort.keys, host_type).agg(
        F.count("*").alias("listings"), *means
    )


def top_hosts(cohort: Cohort, count: int = 15, host: str = "host_name") -> DataFrame:
    """Rank hosts by listing count. Hosts sharing a name are merged unless ``host`` is ``host_id``."""
    host_stats = (
        cohort.listings.filter(col(host).isNotNull())
        .groupBy(*cohort.keys, host)
        .agg(F.count("*").alias("num_listings"), avg("price_clean").alias("avg_price"))
    )
    return first_rows(host_stats, cohort.keys, [desc("num_listings"), host], count)


def monthly_trends(
    cohort: Cohort,
    calendar_fact: DataFrame,
    review_fact: DataFrame,
    sentiment_scores: DataFrame,
) -> DataFrame:
    """Compute monthly availability, demand, sentiment and the listing ratings of scored reviews.

    As in the individual trends, each listing row counts once per dated fact row of its listing.
    """
    month = trunc(dates.date_from_key(col("date_id")), "month").alias("period")
    days = calendar_fact.select(
        "listing_key", month, lit(1).alias("day"), "is_available"
    )
    reviews = review_fact.select("listing_key", month, lit(1).alias("review"))
    scored_reviews = sentiment_scores.withColumn(
        "period", trunc("review_date", "month")
    )
    monthly_facts = (
        days.unionByName(reviews, allowMissingColumns=True)
        .unionByName(scored_reviews, allowMissingColumns=True)
        .groupBy("listing_key", "period")
        .agg(
            F.count("day").alias("days"),
            count_if("is_available").alias("free"),
            F.count("review").alias("reviews"),
            F.count("sentiment_score").alias("scored"),
            F.sum("sentiment_score").alias("score_sum"),
            F.count("period").alias("dated"),
        )
        .filter(col("dated") > 0)
    )
    listing_stats = cohort.listings.groupBy(*cohort.keys, _listing_key()).agg(
        F.count("*").alias("copies"),
        F.count("review_scores_rating").alias("rated"),
        F.sum("review_scores_rating").alias("rating_sum"),
    )

    def weighted_sum(fact_column: str, listing_column: str = "copies") -> Column:
        return F.sum(col(fact_column) * col(listing_column))

    avg_rating = try_divide(
        weighted_sum("scored", "rating_sum"), weighted_sum("scored", "rated")
    )
    return (
        monthly_facts.join(listing_stats, "listing_key")
        .groupBy(*cohort.keys, "period")
        .agg(
            weighted_sum("days").alias("calendar_days"),
            try_divide(weighted_sum("free"), weighted_sum("days")).alias(
                "availability_rate"
            ),
            weighted_sum("reviews").alias("review_count"),
            weighted_sum("scored").alias("scored_reviews"),
            try_divide(weighted_sum("score_sum"), weighted_sum("scored")).alias(
                "avg_sentiment"
            ),
            avg_rating.alias("avg_rating"),
        )
    )


def _count_monthly_pairs(
    cohort: Cohort, fact: DataFrame, **count_exprs: Column
) -> DataFrame:
    """Count matching (listing row, dated fact row) pairs per month, as ``n``.

    Both sides are pre-aggregated by listing and their counts multiplied. This avoids join fan-out
    and reduces a skewed listing key in either table to a few rows.
    """
    month = (col("date_id") / 100).cast("int").alias("month_id")
    count_exprs = {"n": F.count("*"), **count_exprs}
    fact_counts = fact.groupBy("listing_key", month).agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    listing_counts = cohort.listings.groupBy(*cohort.keys, _listing_key()).agg(
        F.count("*").alias("copies")
    )
    # Exclude null dates by weight: a filter would be pushed down to the scan and parse dates twice.
    weight = when(col("month_id").isNotNull(), col("copies"))
    return (
        fact_counts.join(listing_counts, "listing_key")
        .groupBy(
            *cohort.keys,
            (col("month_id") / 100).cast("int").alias("year"),
            (col("month_id") % 100).alias("month"),
        )
        .agg(*[F.sum(weight * col(name)).alias(name) for name in count_exprs])
        .filter(col("n") > 0)
        .orderBy(*cohort.keys, "year", "month")
    )


def _prefilter_recent_reviews(
    cohort: Cohort, reviews_text: DataFrame, count: int
) -> DataFrame:
    """Drop reviews too old for any selection's latest ``count``, to avoid shuffling their text."""
    latest_dates = reviews_text.groupBy("listing_key").agg(
        F.max("date_id").alias("date_id")
    )
    listing_keys = cohort.listings.select(*cohort.keys, _listing_key()).distinct()
    reviewed_listings = listing_keys.join(latest_dates, "listing_key")
    recently_reviewed = first_rows(
        reviewed_listings, cohort.keys, [desc("date_id")], count
    )
    cutoff = when(F.count("date_id") == count, F.min("date_id")).otherwise(0)
    cutoffs = recently_reviewed.groupBy(*cohort.keys).agg(cutoff.alias("date_id"))
    min_date_id = cutoffs.agg(F.min("date_id")).first()[0]
    return (
        reviews_text.filter(col("date_id") >= min_date_id)
        if min_date_id
        else reviews_text
    )


def _aggregate_listing_stats(cohort: Cohort, group_column: Column) -> DataFrame:
    grouped = cohort.listings.groupBy(*cohort.keys, group_column)
    return grouped.agg(F.count("*").alias("listings"), *_price_and_rating_aggs())


def _first_by_all_columns(
    points: DataFrame, keys: Sequence[str], count: int
) -> DataFrame:
    order_by = [asc_nulls_last(name) for name in points.columns if name not in keys]
    return first_rows(points, keys, order_by, count)


def _filter_chart_listings(cohort: Cohort) -> DataFrame:
    return cohort.listings.filter(col("price_clean") < CHART_PRICE_LIMIT)


def _price_and_rating_aggs() -> list[Column]:
    return [
        avg("price_clean").alias("avg_price"),
        avg("review_scores_rating").alias("avg_rating"),
    ]


def _superhost_share() -> Column:
    return fraction_of_rows(col("host_is_superhost") == "t")


def _listing_key() -> Column:
    return col("id").alias("listing_key")


def _neighbourhood() -> Column:
    return col("neighbourhood_cleansed").alias("neighbourhood")


def _region() -> Column:
    return col("neighbourhood_group_cleansed").alias("region")
