"""Data quality checks on the listings. Findings never fail a job or modify a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from lodgemart.frames import union_all
from lodgemart.functions.numeric import sum_or_zero
from lodgemart.operators import boundaries, duplicates, quality
from lodgemart.operators.matching import DEFAULT_RULE, MatchRule
from lodgemart.session import map_concurrently
from lodgemart.warehouse import LISTINGS, Warehouse

# Maps each pre-aggregated report to the column that holds its finding count.
_FINDING_COUNTS = {
    "outliers_report": "outlier_count",
    "domain_violations": "violations",
}


def run_quality_checks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the duplicate, outlier and domain reports as CSV and count the findings in each."""
    return write_quality_reports(Warehouse(spark, folder, output))


def write_quality_reports(warehouse: Warehouse) -> DataFrame:
    """Overwrite the four quality reports and summarise each in one row from its written files."""
    detailed = warehouse.table("listings_detailed")
    summary = warehouse.table("listings_summary")
    checks = {
        "duplicates_exact": lambda: quality.find_exact_duplicates(detailed),
        "duplicates_fuzzy": lambda: duplicates.fuzzy_duplicates(detailed),
        "outliers_report": lambda: quality.iqr_outliers(summary),
        "domain_violations": lambda: quality.domain_violations(
            summary, warehouse.bounds
        ),
    }

    def run_check(name: str) -> DataFrame:
        report = warehouse.output.write_report(name, checks[name]())
        findings = sum_or_zero(_FINDING_COUNTS.get(name, lit(1)))
        return report.agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            findings.alias("findings"),
        )

    return union_all(map_concurrently(warehouse.spark, run_check, checks))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """List every raw listing row whose ID occurs more than once."""
    return quality.find_exact_duplicates(_read_raw_listings(spark, folder))


def proximity_pairs(
    spark: SparkSession, folder: str, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Find all pairs of listing rows within about 100 metres of each other."""
    return duplicates.proximity_pairs(_read_raw_listings(spark, folder), rule)


def similar_name_pairs(
    spark: SparkSession, folder: str, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Find all pairs of nearby listing rows whose names are a fuzzy match."""
    return duplicates.similar_name_pairs(_read_raw_listings(spark, folder), rule)


def fuzzy_duplicates(
    spark: SparkSession, folder: str, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Assign each likely duplicate to the first matching listing row."""
    return duplicates.fuzzy_duplicates(_read_raw_listings(spark, folder), rule)


def duplicate_clusters(
    spark: SparkSession, folder: str, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Cluster listings into connected components of near-duplicate matches for review."""
    return duplicates.duplicate_clusters(_read_raw_listings(spark, folder), rule)


def locate_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each listing row is located in its declared neighbourhood.

    Its rounded coordinates are tested against the boundary polygons of all loads.
    """
    warehouse = Warehouse(spark, folder)
    features = warehouse.table("neighbourhoods_geo")
    return boundaries.locate_listings(warehouse.table(LISTINGS), features)


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Count outliers in price, availability and review count using the interquartile range."""
    return quality.iqr_outliers(Warehouse(spark, folder).table("listings_summary"))


def domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw listings with a negative price, invalid coordinates or no minimum stay."""
    warehouse = Warehouse(spark, folder)
    return quality.domain_violations(
        warehouse.table("listings_summary"), warehouse.bounds
    )


def _read_raw_listings(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).table("listings_detailed")
