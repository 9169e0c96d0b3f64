"""Streaming jobs over a warehouse folder.

Each job streams all available files of a stored table and returns the stored result. A later run
with the same ``output`` resumes from the checkpoint and processes the newly added files,
regardless of their row timestamps.
"""

from pyspark.sql import DataFrame, SparkSession

from lodgemart.operators.cleaning import valid_listings
from lodgemart.operators.star_models import StarModel, WordWeights
from lodgemart.streaming.file_ingest import FileIngest
from lodgemart.streaming.following import stream_new_files
from lodgemart.streaming.tables import (
    CalendarStats,
    ReviewSentiment,
    ReviewStats,
    ReviewVolume,
)
from lodgemart.warehouse import LISTINGS, Warehouse


def stream_export_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest new export files, deduplicated by content, and report on each distinct file."""
    warehouse = Warehouse(spark, folder, output)
    sink = FileIngest(warehouse.output)
    stream_new_files(warehouse.raw, "export_files", sink)
    return sink.read()


def stream_review_stats(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each listing's review count and first and last review dates."""
    warehouse = Warehouse(spark, folder, output)
    sink = ReviewStats(warehouse.output)
    stream_new_files(warehouse.raw, "reviews_detailed", sink)
    return sink.read()


def stream_calendar_stats(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each listing's tracked days, booked days and occupancy."""
    warehouse = Warehouse(spark, folder, output)
    sink = CalendarStats(warehouse.output)
    stream_new_files(warehouse.raw, "calendar", sink)
    return sink.read()


def stream_review_volume(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the monthly distinct review counts for valid listings.

    The counts cover a static set of listings, so a new listings load triggers a full rebuild.
    """
    warehouse = Warehouse(spark, folder, output)
    listings = valid_listings(warehouse.table(LISTINGS))
    sink = ReviewVolume(
        warehouse.output, listings, history=warehouse.table("reviews_detailed")
    )
    stream_new_files(
        warehouse.raw, "reviews_detailed", sink, assumed=warehouse.input_state(LISTINGS)
    )
    return sink.read()


def stream_review_sentiment(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    model: StarModel | None = None,
) -> DataFrame:
    """Score incoming reviews and store the sentiment of each review's latest version.

    The default model uses ``sentiment_weights``; if that table changes, all reviews are rescored.
    """
    warehouse = Warehouse(spark, folder, output)
    weights_fingerprint = "" if model else warehouse.input_state("sentiment_weights")
    model = model or WordWeights(warehouse.table("sentiment_weights"))
    sink = ReviewSentiment(warehouse.output, model)
    stream_new_files(warehouse.raw, "reviews_detailed", sink, weights_fingerprint)
    return sink.read()
