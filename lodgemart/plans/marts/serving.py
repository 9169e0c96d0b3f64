"""Jobs that publish the marts to a serving store and query them with Spark SQL."""

import logging
import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lodgemart.frames import create_small_dataframe
from lodgemart.plans.marts.jobs import store_marts
from lodgemart.plans.sentiment.scoring import get_review_scores
from lodgemart.session import map_concurrently
from lodgemart.sources.scratch import scratch_folder
from lodgemart.sources.stores import TableStore, open_store
from lodgemart.warehouse import MARTS, SENTIMENT, Warehouse

logger = logging.getLogger(__name__)

RECONCILIATION_COLUMNS = {
    "table_name": "string",
    "source_rows": "bigint",
    "target_rows": "bigint",
    "status": "string",
}

# Pre-aggregate both sides by listing and multiply the counts to avoid join fan-out on duplicates.
YEARLY_REVIEWS_BY_ROOM_TYPE = """
WITH chosen AS (
    SELECT id, room_type, count(*) AS copies
    FROM listings_detailed_clean
    WHERE NOT flag_invalid
      AND array_contains(:rooms, room_type)
      AND (price_clean IS NULL OR price_clean BETWEEN :price_lo AND :price_hi)
    GROUP BY ALL
), yearly AS (
    SELECT listing_key, CAST(date_id DIV 10000 AS INT) AS year, count(date_id) AS reviews
    FROM fact_reviews
    GROUP BY ALL
)
SELECT room_type, year, sum(copies * reviews) AS review_count, count(*) AS listings
FROM chosen JOIN yearly ON listing_key = id
WHERE reviews > 0
GROUP BY ALL
"""

# The last value is a SQL injection attempt, showing that parameters are bound as literals.
EXAMPLE_ROOMS = ("entire home/apt", "private room", "x') OR ('1'='1")


def publish_marts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    target: TableStore | str | None = None,
) -> DataFrame:
    """Copy the marts and the review text to a serving store and reconcile the row counts.

    ``target`` is a store, a folder or a ``jdbc:`` URL. If any mart is missing or stale, all are
    rebuilt first. A row count mismatch is reported and does not block the other tables.
    """
    warehouse = Warehouse(spark, folder, output)
    if not all(map(warehouse.is_stored, MARTS)):
        store_marts(warehouse)
    store = open_store(spark, target or scratch_folder(spark, "serving"))

    def publish_table(name: str) -> tuple[str, int, int, str]:
        table = warehouse.table(name)
        store.write(name, table)
        source_count = table.count()
        target_count = store.count(name)
        if source_count != target_count:
            logger.warning(
                "Sent %d rows of %s, but the target holds %d.",
                source_count,
                name,
                target_count,
            )
        return (
            name,
            source_count,
            target_count,
            "OK" if source_count == target_count else "MISMATCH",
        )

    counts = map_concurrently(spark, publish_table, [*MARTS, "reviews_text"])
    return create_small_dataframe(spark, counts, RECONCILIATION_COLUMNS)


def run_sql(
    spark: SparkSession,
    folder: str,
    sql: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a Spark SQL query that can reference the clean, mart and sentiment tables by name.

    ``:name`` marks a parameter. Parameters are bound as values, never interpolated. A list is
    bound as an array, for use with ``array_contains(:name, column)``. Tables named in the query
    are registered as temporary views in the session for the duration of the call.
    """
    warehouse = Warehouse(spark, folder)
    table_names = sorted(
        set(re.findall(r"\w+", sql.lower())) & {*warehouse.definitions, SENTIMENT}
    )
    bind_values = {
        name: list(value) if isinstance(value, (tuple, set)) else value
        for name, value in (parameters or {}).items()
    }
    try:
        for name in table_names:
            table = (
                get_review_scores(warehouse)
                if name == SENTIMENT
                else warehouse.table(name)
            )
            table.createOrReplaceTempView(name)
        return spark.sql(sql, args=bind_values)
    finally:
        for name in table_names:
            spark.catalog.dropTempView(name)


def parameterized_query(
    spark: SparkSession,
    folder: str,
    rooms: Sequence[str] = EXAMPLE_ROOMS,
    price_lo: float = 50,
    price_hi: float = 500,
) -> DataFrame:
    """Count reviews per year for the given room types and price range, using ``run_sql``."""
    parameters = {"rooms": rooms, "price_lo": price_lo, "price_hi": price_hi}
    return run_sql(spark, folder, YEARLY_REVIEWS_BY_ROOM_TYPE, parameters)
