"""Data quality checks on raw listings: duplicate ids, outliers and domain rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count_if, inline, lit, struct

from lodgemart.frames import create_small_dataframe
from lodgemart.functions.numeric import round_half_even, nan_to_null
from lodgemart.operators.cleaning import DEFAULT_BOUNDS, MarketBounds
from lodgemart.operators.joins import shuffle_join
from lodgemart.operators.quantiles import compute_box_statistics

OUTLIER_COLUMNS = ("price", "availability_365", "number_of_reviews")


def find_exact_duplicates(listings: DataFrame) -> DataFrame:
    """Return every row with a duplicate id, including the first occurrence."""
    duplicate_ids = listings.groupBy("id").count().filter(col("count") > 1).select("id")
    rows = listings.select("id", "name", "latitude", "longitude")
    return shuffle_join(rows, duplicate_ids, ["id"], "semi").withColumn(
        "duplicate_type", lit("exact")
    )


def iqr_outliers(df: DataFrame, columns: Sequence[str] = OUTLIER_COLUMNS) -> DataFrame:
    """Count each numeric column's values outside Tukey's fences, using exact quartiles."""
    numeric_columns = [
        nan_to_null(col(name).cast("double")).alias(name) for name in columns
    ]
    unpivoted = df.select(*numeric_columns).unpivot([], None, "column_name", "number")
    box_stats = compute_box_statistics(unpivoted, ["column_name"], "number")
    column_names = create_small_dataframe(
        df.sparkSession, zip(columns), {"column_name": "string"}
    )
    metrics = {
        "q1": col("q1"),
        "q3": col("q3"),
        "iqr": col("q3") - col("q1"),
        "lower_bound": col("lower_bound"),
        "upper_bound": col("upper_bound"),
    }
    return column_names.join(box_stats, "column_name", "left").select(
        "column_name",
        *[round_half_even(metric, 2).alias(name) for name, metric in metrics.items()],
        coalesce("outlier_count", lit(0)).alias("outlier_count"),
        round_half_even(col("outlier_count") / col("n") * 100, 2).alias(
            "outlier_rate_pct"
        ),
    )


def domain_violations(
    listings: DataFrame, bounds: MarketBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Count violations per rule in the summary export in one pass, ignoring missing values."""
    rules = {"price >= 0": nan_to_null(col("price")) >= 0}
    for axis, (low, high) in (
        ("latitude", bounds.latitude),
        ("longitude", bounds.longitude),
    ):
        rules[f"{axis} in [{low}, {high}]"] = nan_to_null(col(axis)).between(low, high)
    rules["minimum_nights > 0"] = col("minimum_nights") > 0

    counts = [
        struct(lit(rule).alias("rule"), count_if(~is_valid).alias("violations"))
        for rule, is_valid in rules.items()
    ]
    return listings.agg(array(*counts).alias("counts")).select(inline("counts"))
