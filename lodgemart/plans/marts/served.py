"""Scoring and analysis jobs that run directly against a serving store.

The store is a ``TableStore``, a folder or a ``jdbc:`` URL populated by ``publish_marts``.
The dashboard panels, sentiment reports and ``run_sql`` also accept one in place of a folder.
"""

from pyspark.sql import DataFrame, SparkSession

from lodgemart.operators import panels, sentiment
from lodgemart.operators.selections import Cohort
from lodgemart.operators.star_models import StarModel, WordWeights
from lodgemart.plans.dashboard.filters import FILTERED_COLUMNS
from lodgemart.plans.marts.serving import publish_marts
from lodgemart.sources.paths import repartition_small_scan
from lodgemart.sources.scratch import scratch_folder
from lodgemart.sources.stores import TableStore, open_store
from lodgemart.warehouse import SENTIMENT, Warehouse


def score_served_reviews(
    spark: SparkSession, store: TableStore | str, model: StarModel | str
) -> DataFrame:
    """Score the review text in a serving store and write ``review_sentiment`` back to it.

    ``model`` is a ``StarModel`` or a folder with ``sentiment_weights``. Only the sentiment table
    is overwritten. Returns a per-listing summary of the stored scores.
    """
    store = open_store(spark, store)
    if isinstance(model, str):
        model = WordWeights(Warehouse(spark, model).table("sentiment_weights"))
    texts = store.read("reviews_text")
    reviews = sentiment.prepare_published_reviews(
        repartition_small_scan(texts), store.read("dim_date")
    )
    scores = sentiment.score_texts(sentiment.clean_review_text(reviews), model)
    stored_scores = store.write(SENTIMENT, scores)
    return sentiment.sentiment_by_listing(
        texts, stored_scores, store.read("listings_master")
    )


def served_trends(
    spark: SparkSession, store: TableStore | str, selections: DataFrame | str
) -> DataFrame:
    """Return each selection's monthly availability, demand and sentiment from a serving store.

    ``selections`` has the columns of ``dashboard_filters``, or is a folder with that table.
    """
    store = open_store(spark, store)
    if isinstance(selections, str):
        selections = Warehouse(spark, selections).table("dashboard_filters")
    listings = store.read("listings_master").select(
        "id", "flag_invalid", *FILTERED_COLUMNS
    )
    cohort = Cohort.for_each(listings, selections)
    facts = map(store.read, ("fact_calendar", "fact_reviews", SENTIMENT))
    return cohort.for_all_selections(panels.monthly_trends(cohort, *facts))


def publish_review_sentiment(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    target: TableStore | str | None = None,
    model: StarModel | None = None,
) -> DataFrame:
    """Publish a warehouse's marts to ``target``, then score and store the sentiment there."""
    target = target or scratch_folder(spark, "serving")
    publish_marts(spark, folder, output, target)
    return score_served_reviews(spark, target, model or folder)


def analyse_serving_store(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    target: TableStore | str | None = None,
) -> DataFrame:
    """Publish marts and sentiment to ``target``, then query it for the saved selections' trends."""
    target = target or scratch_folder(spark, "serving")
    publish_review_sentiment(spark, folder, output, target)
    return served_trends(spark, target, folder)
