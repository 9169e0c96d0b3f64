"""Precomputing the whole dashboard, so that a front end only reads small stored tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from lodgemart.operators import panels
from lodgemart.operators.selections import Cohort
from lodgemart.plans.dashboard.filters import FILTERED_COLUMNS
from lodgemart.schemas import REVIEW_ASPECTS
from lodgemart.session import map_concurrently, run_concurrently
from lodgemart.sources.scratch import stage_to_parquet
from lodgemart.warehouse import Warehouse

# The listing columns that any panel reads.
PANEL_COLUMNS = (
    "id",
    "flag_invalid",
    "name",
    "host_name",
    "host_tenure_years",
    "latitude",
    "longitude",
    "availability_365",
    "number_of_reviews",
    "occupancy_rate_calc",
    "revenue_estimate_calc",
    *FILTERED_COLUMNS,
    *[f"review_scores_{aspect}" for aspect in REVIEW_ASPECTS],
)

# Those that take several passes come first, so that none of them is left to run alone at the end.
LISTING_PANELS = (
    panels.price_box_by_room,
    panels.price_histogram,
    panels.availability_histogram,
    panels.occupancy_histogram,
    panels.market_kpis,
    panels.room_type_mix,
    panels.map_points,
    panels.top_neighbourhoods,
    panels.region_summary,
    panels.neighbourhood_detail,
    panels.price_by_capacity,
    panels.price_rating_points,
    panels.review_subscores,
    panels.superhost_comparison,
    panels.top_hosts,
)


def refresh_dashboard(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store all eighteen panels for every saved selection and return each one's headlines.

    A panel is stored as ``panel_<name>``. Each serves all selections together, so more selections
    mean no more passes over a fact, and equal ones are computed once. A panel matches listings to
    selections as it reads and aggregates them; the pairs are never stored.
    """
    warehouse = Warehouse(spark, folder, output)
    cohort, days, texts, reviews = run_concurrently(
        spark,
        lambda: _build_saved_filter_cohort(warehouse),
        warehouse.calendar_days,
        lambda: warehouse.table("reviews_text"),
        lambda: warehouse.table("fact_reviews"),
    )
    facts = {
        panels.availability_trend: [days],
        panels.recent_reviews: [texts],
        panels.review_volume_trend: [reviews],
    }

    def store(panel: Callable[..., DataFrame]) -> None:
        rows = cohort.for_all_selections(panel(cohort, *facts.get(panel, [])))
        warehouse.store(f"panel_{panel.__name__}", rows)

    map_concurrently(spark, store, [*facts, *LISTING_PANELS])
    return _build_headline_kpis(warehouse)


def _build_saved_filter_cohort(warehouse: Warehouse) -> Cohort:
    listings = stage_to_parquet(
        warehouse.listings(with_occupancy=True).select(*PANEL_COLUMNS), "listings"
    )
    return Cohort.for_each(listings, warehouse.table("dashboard_filters"))


def _build_headline_kpis(warehouse: Warehouse) -> DataFrame:
    def per_selection(panel: str, *aggregates: Column) -> DataFrame:
        return warehouse.table(f"panel_{panel}").groupBy("filter_id").agg(*aggregates)

    days = per_selection(
        "availability_trend",
        F.sum("n").alias("calendar_days"),
        (F.sum(col("availability_rate") * col("n")) / F.sum("n")).alias(
            "availability_rate"
        ),
    )
    reviews = per_selection(
        "review_volume_trend", F.sum("review_count").alias("review_count")
    )
    leader = min_by("host_name", struct(-col("num_listings"), "host_name"))
    hosts = per_selection("top_hosts", leader.alias("top_host"))
    return (
        warehouse.table("panel_market_kpis")
        .join(days, "filter_id", "left")
        .join(reviews, "filter_id", "left")
        .join(hosts, "filter_id", "left")
        .fillna({"calendar_days": 0, "review_count": 0})
    )
