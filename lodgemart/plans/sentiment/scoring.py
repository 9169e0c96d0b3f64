"""Jobs that score review sentiment on a scale of one to five stars."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lodgemart.operators import sentiment
from lodgemart.operators.ordering import max_row_per_key
from lodgemart.operators.star_models import (
    TEXT_COLUMN,
    StarModel,
    WordWeights,
    fit_word_weights,
)
from lodgemart.operators.transformer import pretrained_model
from lodgemart.sources.paths import repartition_small_scan
from lodgemart.sources.scratch import materialize
from lodgemart.warehouse import REVIEWS, SENTIMENT, Warehouse

logger = logging.getLogger(__name__)

TRAINED_WEIGHTS = "trained_sentiment_weights"
TRAINED_SENTIMENT = "trained_review_sentiment"


def clean_review_text(spark: SparkSession, folder: str) -> DataFrame:
    """Convert dated review comments from HTML to plain text for scoring."""
    return _load_review_texts(Warehouse(spark, folder))


def score_review_sentiment(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    model: StarModel | None = None,
) -> DataFrame:
    """Score every review that has text and store the result as ``review_sentiment``.

    The default model is the warehouse's ``sentiment_weights`` table.
    """
    warehouse = Warehouse(spark, folder, output)
    warehouse.store(SENTIMENT, scored_reviews(warehouse, model))
    return warehouse.table(SENTIMENT)


def score_reviews_with_transformer(
    spark: SparkSession, folder: str, model_folder: str, output: str | None = None
) -> DataFrame:
    """Score and store every review with the pretrained ONNX transformer in ``model_folder``."""
    return score_review_sentiment(
        spark, folder, output, pretrained_model(spark, model_folder)
    )


def train_sentiment_classifier(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train a star rating model on labelled reviews, then score each review's latest text.

    The model is stored as ``trained_sentiment_weights`` and does not truncate its input. The error
    on the holdout set, which is excluded from training, is logged and written as a report.
    """
    warehouse = Warehouse(spark, folder, output)
    versions = _load_review_texts(warehouse, "ingested_at").select(
        "review_id", "ingested_at", TEXT_COLUMN
    )
    is_holdout = col("holdout")
    split = (
        when(is_holdout, "holdout").when(~is_holdout, "train").otherwise("unlabelled")
    )
    reviews = materialize(
        max_row_per_key(versions, ["review_id"], ["ingested_at", TEXT_COLUMN])
        .join(warehouse.table("review_labels"), "review_id", "left")
        .select(
            "review_id",
            split.alias("split"),
            col("stars").alias("label_stars"),
            TEXT_COLUMN,
        )
    )
    training_set = reviews.filter(col("split") == "train")
    warehouse.store(TRAINED_WEIGHTS, fit_word_weights(training_set, "label_stars"))

    model = WordWeights(warehouse.table(TRAINED_WEIGHTS), input_limit=None)
    warehouse.store(TRAINED_SENTIMENT, sentiment.score_texts(reviews, model))
    predictions = warehouse.table(TRAINED_SENTIMENT)
    metrics = sentiment.evaluate_predictions(
        predictions.filter(col("split") == "holdout")
    )
    report = warehouse.output.write_report("sentiment_holdout_error", metrics)
    logger.info("Error on the held-out reviews: %s", report.first().asDict())
    return predictions


def scored_reviews(warehouse: Warehouse, model: StarModel | None = None) -> DataFrame:
    """Clean and score the reviews of an open warehouse without storing the result."""
    model = model or WordWeights(warehouse.table("sentiment_weights"))
    return sentiment.score_texts(_load_review_texts(warehouse), model)


def get_review_scores(warehouse: Warehouse) -> DataFrame:
    """Read the stored scores if they are current, and otherwise score with the default model."""
    return warehouse.stored_or(SENTIMENT, lambda: scored_reviews(warehouse))


def _load_review_texts(warehouse: Warehouse, *keep: str) -> DataFrame:
    return sentiment.clean_review_text(
        repartition_small_scan(warehouse.table(REVIEWS)), keep
    )
