"""Market reports that supplement the dashboard panels."""

from pyspark.sql import DataFrame, SparkSession

from lodgemart.operators import market
from lodgemart.operators.cleaning import valid_listings
from lodgemart.warehouse import CALENDAR, LISTINGS, Warehouse


def occupancy_by_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    """Compare neighbourhoods by occupancy, idle listings, missing prices and estimated revenue."""
    listings = Warehouse(spark, folder).listings(with_occupancy=True)
    return market.occupancy_by_neighbourhood(valid_listings(listings))


def host_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure host concentration among the valid listings in each neighbourhood."""
    return market.host_concentration(
        valid_listings(Warehouse(spark, folder).table(LISTINGS))
    )


def minimum_nights_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact monthly quantiles of the calendar's minimum nights to show seasonality."""
    return market.minimum_nights_by_month(Warehouse(spark, folder).table(CALENDAR))


def neighbourhood_map_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Add the count and median price of valid listings to each boundary feature."""
    warehouse = Warehouse(spark, folder)
    listings = valid_listings(warehouse.table(LISTINGS))
    return market.neighbourhood_map_layer(
        warehouse.table("neighbourhoods_geo_clean"), listings
    )


def approx_price_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate price quartiles and outlier bounds per neighbourhood, including invalid rows."""
    return market.approx_price_quartiles(Warehouse(spark, folder).table(LISTINGS))
