"""Review sentiment: text preprocessing, scoring with a star-rating model, and score analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    explode,
    isnull,
    last_day,
    lit,
    months_between,
    sequence,
    signum,
    sqrt,
    try_divide,
    when,
    year,
)

from lodgemart.functions.dates import date_from_key
from lodgemart.functions.distributions import p_value, f_test_p_value
from lodgemart.functions.numeric import fraction_of_rows, sum_or_zero
from lodgemart.functions.text import plain_text
from lodgemart.operators.joins import lookup_join
from lodgemart.operators.star_models import NEUTRAL_STARS, TEXT_COLUMN, StarModel
from lodgemart.sources.scratch import materialize


def filter_dated_reviews(
    reviews: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select the cleaned reviews that have a date and a comment, retaining ``extra_columns``."""
    return reviews.dropna(subset=["date", "comments"]).select(
        col("id").alias("review_id"),
        col("listing_id").alias("listing_key"),
        col("date").alias("review_date"),
        *extra_columns,
        "comments",
    )


def prepare_published_reviews(
    reviews_text: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Convert published comments with a date dimension match to the cleaned reviews schema."""
    return lookup_join(
        reviews_text, dim_date.select("date_id"), ["date_id"], "semi"
    ).select(
        col("review_key").alias("id"),
        col("listing_key").alias("listing_id"),
        date_from_key(col("date_id")).alias("date"),
        "comments",
    )


def clean_review_text(
    reviews: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Convert the comments of dated reviews to plain text, dropping rows with empty text."""
    texts = filter_dated_reviews(reviews, extra_columns).withColumn(
        TEXT_COLUMN, plain_text(col("comments"))
    )
    return texts.drop("comments").filter(col(TEXT_COLUMN) != "")


def score_texts(texts: DataFrame, model: StarModel) -> DataFrame:
    """Replace the text column with predicted stars, a score from -1 to 1, and model confidence."""
    score = (col("sentiment_stars") - NEUTRAL_STARS) / 2
    return model.predict(texts).select(
        *[name for name in texts.columns if name != TEXT_COLUMN],
        "sentiment_stars",
        score.alias("sentiment_score"),
        "sentiment_confidence",
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics for ``sentiment_stars`` against ``label_stars``."""
    error = F.abs(col("sentiment_stars") - col("label_stars"))
    return predictions.agg(
        count("*").alias("reviews"),
        avg(error).alias("mean_absolute_error"),
        fraction_of_rows(error == 0).alias("accuracy"),
    )


def sentiment_distribution(scores: DataFrame) -> DataFrame:
    """Count reviews per predicted star rating."""
    counts = scores.groupBy("sentiment_stars").agg(count("*").alias("review_count"))
    return counts.orderBy("sentiment_stars")


def sentiment_by_listing(
    reviews_text: DataFrame, scores: DataFrame, master: DataFrame
) -> DataFrame:
    """Aggregate comments and scores per listing, flagging listings present in the master table."""
    texts = reviews_text.select("listing_key", lit(True).alias("is_text"))
    master_keys = master.select(
        col("id").alias("listing_key"), lit(True).alias("in_master")
    )
    return (
        texts.unionByName(scores, allowMissingColumns=True)
        .groupBy("listing_key")
        .agg(
            count("is_text").alias("text_rows"),
            count_if(isnull("is_text")).alias("scored_rows"),
            avg("sentiment_score").alias("avg_sentiment"),
            avg("sentiment_confidence").alias("avg_confidence"),
        )
        .join(master_keys.distinct(), "listing_key", "left")
        .fillna({"in_master": False})
    )


def monthly_sentiment(scores: DataFrame) -> DataFrame:
    """Return the mean score per month from the first review to the last, including empty months."""
    monthly_stats = materialize(
        scores.groupBy(last_day("review_date").alias("month_end")).agg(
            count("*").alias("review_count"),
            avg("sentiment_score").alias("avg_sentiment"),
        )
    )
    span = months_between(F.max("month_end"), F.min("month_end")).cast("int")
    month_spine = (
        monthly_stats.agg(F.min("month_end").alias("first"), span.alias("span"))
        .withColumn("step", explode(sequence(lit(0), "span")))
        .select(last_day(add_months("first", col("step"))).alias("month_end"))
    )
    filled = month_spine.join(monthly_stats, "month_end", "left").fillna(
        {"review_count": 0}
    )
    return filled.orderBy("month_end")


def sentiment_rating_correlation(scores: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute the Pearson correlation and linear regression of listing rating on review score.

    Each pair of a review and a rated row of its listing is one observation. Sums over those pairs
    are computed from products of per-listing sums, which avoids a row-level join.
    """
    ratings = listings.withColumnRenamed("id", "listing_key")
    joined = _power_sums(scores, "sentiment_score", "x").join(
        _power_sums(ratings, "review_scores_rating", "y"), "listing_key"
    )

    def sum_products(x_power: int, y_power: int) -> Column:
        return F.sum(col(f"x{x_power}") * col(f"y{y_power}"))

    def has_variance(axis: str) -> Column:
        return F.min(f"{axis}_min") < F.max(f"{axis}_max")

    size = sum_products(0, 0)
    co_moment = sum_products(1, 1) - sum_products(1, 0) * sum_products(0, 1) / size
    moments = joined.agg(
        sum_or_zero(col("x0") * col("y0")).alias("n"),
        (sum_products(1, 0) / size).alias("x_mean"),
        (sum_products(0, 1) / size).alias("y_mean"),
        when(
            has_variance("x"), sum_products(2, 0) - sum_products(1, 0) ** 2 / size
        ).alias("xx"),
        when(
            has_variance("y"), sum_products(0, 2) - sum_products(0, 1) ** 2 / size
        ).alias("yy"),
        when(has_variance("y"), co_moment).otherwise(0).alias("xy"),
    )
    n = col("n")
    raw_r = when(n >= 3, try_divide("xy", sqrt(col("xx") * col("yy"))))
    r = when(F.abs(raw_r) > 1, signum(raw_r)).otherwise(raw_r)
    slope = try_divide("xy", "xx")
    return moments.select(
        n,
        r.alias("pearson_r"),
        p_value(f_test_p_value(1 - r**2, lit(1), n - 2)).alias("p_value"),
        slope.alias("slope"),
        (col("y_mean") - slope * col("x_mean")).alias("intercept"),
    )


def sentiment_by_neighbourhood(scores: DataFrame, listings: DataFrame) -> DataFrame:
    """Return review-weighted mean sentiment and mean rating per neighbourhood and year."""
    review_stats = scores.groupBy("listing_key", year("review_date").alias("year")).agg(
        count("*").alias("reviews"), F.sum("sentiment_score").alias("score_sum")
    )
    listing_stats = listings.groupBy(
        col("id").alias("listing_key"),
        col("neighbourhood_cleansed").alias("neighbourhood"),
    ).agg(
        count("*").alias("copies"),
        count("review_scores_rating").alias("rated_copies"),
        F.sum("review_scores_rating").alias("rating_sum"),
    )

    def sum_products(review_column: str, listing_column: str) -> Column:
        return F.sum(col(review_column) * col(listing_column))

    pair_count = sum_products("reviews", "copies")
    rated_pair_count = sum_products("reviews", "rated_copies")
    return (
        review_stats.join(listing_stats, "listing_key")
        .groupBy("neighbourhood", "year")
        .agg(
            pair_count.alias("review_count"),
            count("*").alias("listings"),
            (sum_products("score_sum", "copies") / pair_count).alias("avg_sentiment"),
            try_divide(sum_products("reviews", "rating_sum"), rated_pair_count).alias(
                "avg_rating"
            ),
        )
    )


def _power_sums(df: DataFrame, column: str, axis: str) -> DataFrame:
    value = col(column)
    return (
        df.filter(value.isNotNull())
        .groupBy("listing_key")
        .agg(
            count("*").alias(f"{axis}0"),
            F.sum(value).alias(f"{axis}1"),
            F.sum(value * value).alias(f"{axis}2"),
            F.min(value).alias(f"{axis}_min"),
            F.max(value).alias(f"{axis}_max"),
        )
    )
