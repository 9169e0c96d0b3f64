"""Dashboard panel queries over valid listings, optionally filtered by a ``Selection``."""

from pyspark.sql import DataFrame, SparkSession

from lodgemart.operators import panels
from lodgemart.operators.selections import Cohort, Selection
from lodgemart.warehouse import Warehouse


def market_kpis(
    spark: SparkSession, folder: str, selection: Selection | None = None
) -> DataFrame:
    """Compute market KPIs: size, price, rating, superhost share, revenue and occupancy."""
    cohort = _build_cohort(Warehouse(spark, folder), selection, with_occupancy=True)
    return panels.market_kpis(cohort)


def room_type_mix(
    spark: SparkSession, folder: str, selection: Selection | None = None
) -> DataFrame:
    """Count listings by room type."""
    return panels.room_type_mix(_build_cohort(Warehouse(spark, folder), selection))


def map_points(
    spark: SparkSession, folder: str, selection: Selection | None = None
) -> DataFrame:
    """Select up to 5,000 listings with coordinates for the market map."""
    return panels.map_points(_build_cohort(Warehouse(spark, folder), selection))


def top_neighbourhoods(
    spark: SparkSession, folder: str, selection: Selection | None = None
) -> DataFrame:
    """Return the top 15 neighbourhoods by listing count."""
    return panels.top_neighbourhoods(_build_cohort(Warehouse(spark, folder), selection))


def price_histogram(
    spark: SparkSession, folder: str, selection: Selection | None = None
) -> DataFrame:
    """Compute a histogram of nightly prices below 2,000, using 50 equal-width bins."""
    return panels.price_histogram(_build_cohort(Warehouse(spark, folder), selection))


def region_summary(
    spark: SparkSession, folder: str, selection: Selection | None = None
) -> DataFrame:
    """Compute the listing count, mean price and mean rating per region."""
    return panels.region_summary(_build_cohort(Warehouse(spark, folder), selection))


def neighbourhood_detail(
    spark: SparkSession, folder: str, selection: Selection | None = None
) -> DataFrame:
    """Aggregate listing count, price, rating and superhost share by neighbourhood and region."""
    return panels.neighbourhood_detail(
        _build_cohort(Warehouse(spark, folder), selection)
    )


def price_box_by_room(
    spark: SparkSession, folder: str, selection: Selection | None = None
) -> DataFrame:
    """Compute box-plot statistics for prices below 2,000 by room type."""
    return panels.price_box_by_room(_build_cohort(Warehouse(spark, folder), selection))


def price_by_capacity(
    spark: SparkSession, folder: str, selection: Selection | None = None
) -> DataFrame:
    """Compute the mean price by guest capacity."""
    return panels.price_by_capacity(_build_cohort(Warehouse(spark, folder), selection))


def price_rating_points(
    spark: SparkSession, folder: str, selection: Selection | None = None
) -> DataFrame:
    """Select up to 3,000 listings for the scatter plot of price against rating."""
    return panels.price_rating_points(
        _build_cohort(Warehouse(spark, folder), selection)
    )


def availability_trend(
    spark: SparkSession, folder: str, selection: Selection | None = None
) -> DataFrame:
    """Compute the monthly availability rate across listing days."""
    warehouse = Warehouse(spark, folder)
    cohort = _build_cohort(warehouse, selection)
    return panels.availability_trend(cohort, warehouse.calendar_days())


def availability_histogram(
    spark: SparkSession, folder: str, selection: Selection | None = None
) -> DataFrame:
    """Compute a histogram of available days in the coming year, using 40 equal-width bins."""
    return panels.availability_histogram(
        _build_cohort(Warehouse(spark, folder), selection)
    )


def occupancy_histogram(
    spark: SparkSession, folder: str, selection: Selection | None = None
) -> DataFrame:
    """Compute a histogram of calendar occupancy across listings, using 40 equal-width bins."""
    cohort = _build_cohort(Warehouse(spark, folder), selection, with_occupancy=True)
    return panels.occupancy_histogram(cohort)


def review_volume_trend(
    spark: SparkSession, folder: str, selection: Selection | None = None
) -> DataFrame:
    """Count reviews by month as a proxy for demand."""
    warehouse = Warehouse(spark, folder)
    cohort = _build_cohort(warehouse, selection)
    return panels.review_volume_trend(cohort, warehouse.table("fact_reviews"))


def review_subscores(
    spark: SparkSession, folder: str, selection: Selection | None = None
) -> DataFrame:
    """Average the six review sub-scores across the market."""
    return panels.review_subscores(_build_cohort(Warehouse(spark, folder), selection))


def recent_reviews(
    spark: SparkSession, folder: str, selection: Selection | None = None
) -> DataFrame:
    """Return the 10 latest review comments, truncated for display, with their listings."""
    warehouse = Warehouse(spark, folder)
    cohort = _build_cohort(warehouse, selection)
    return panels.recent_reviews(cohort, warehouse.table("reviews_text"))


def superhost_comparison(
    spark: SparkSession, folder: str, selection: Selection | None = None
) -> DataFrame:
    """Compare superhosts with regular hosts on price, rating, reviews and tenure."""
    return panels.superhost_comparison(
        _build_cohort(Warehouse(spark, folder), selection)
    )


def top_hosts(
    spark: SparkSession, folder: str, selection: Selection | None = None
) -> DataFrame:
    """Return the top 15 host names by listing count."""
    return panels.top_hosts(_build_cohort(Warehouse(spark, folder), selection))


def _build_cohort(
    warehouse: Warehouse, selection: Selection | None, with_occupancy: bool = False
) -> Cohort:
    return Cohort.of(warehouse.listings(with_occupancy), selection)
