"""Reports on review sentiment. They read the stored scores if current, or score on the fly."""

from pyspark.sql import DataFrame, SparkSession

from lodgemart.operators import sentiment
from lodgemart.operators.cleaning import valid_listings
from lodgemart.plans.sentiment.scoring import get_review_scores
from lodgemart.warehouse import Warehouse


def sentiment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count reviews by predicted star rating."""
    return sentiment.sentiment_distribution(get_review_scores(Warehouse(spark, folder)))


def monthly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean review sentiment by month, including months with no reviews."""
    return sentiment.monthly_sentiment(get_review_scores(Warehouse(spark, folder)))


def sentiment_rating_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation and linear fit between review sentiment and listing rating."""
    warehouse = Warehouse(spark, folder)
    return sentiment.sentiment_rating_correlation(
        get_review_scores(warehouse), warehouse.listings()
    )


def sentiment_by_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    """Compare review sentiment with the ratings of valid listings, by neighbourhood and year."""
    warehouse = Warehouse(spark, folder)
    listings = valid_listings(warehouse.listings())
    return sentiment.sentiment_by_neighbourhood(get_review_scores(warehouse), listings)
