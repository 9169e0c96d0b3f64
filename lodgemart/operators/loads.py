"""Ingestion-time filters and row count reconciliation against the load ledger."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros, when

from lodgemart.frames import union_all
from lodgemart.functions.numeric import sum_or_zero
from lodgemart.schemas import LINEAGE_COLUMNS

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def get_latest_load_day(*tables: DataFrame) -> datetime:
    """Return the start of the latest UTC day on which any of the tables was loaded."""
    load_times = union_all(table.select("ingested_at") for table in tables)
    (micros,) = load_times.agg(unix_micros(F.max("ingested_at"))).first()
    latest_load_time = EPOCH + timedelta(microseconds=micros or 0)
    return latest_load_time.replace(hour=0, minute=0, second=0, microsecond=0)


def loaded_before(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep rows loaded before ``cutoff``. Predicate pushdown skips non-matching files and row groups."""
    return df.filter(col("ingested_at") < cutoff)


def loaded_since(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep rows loaded at or after ``cutoff``, with the same pushdown as ``loaded_before``."""
    return df.filter(col("ingested_at") >= cutoff)


def reconcile_row_counts(
    ledger: DataFrame, lineage: DataFrame, success_status: str
) -> DataFrame:
    """Compare each load's row count from successful ledger entries with its stored row count.

    Both inputs are unioned and aggregated together, so loads present in only one are retained.
    """
    load_keys = ["target_table", *LINEAGE_COLUMNS]
    succeeded = col("succeeded")
    entries = ledger.withColumn("succeeded", col("status").eqNullSafe(success_status))
    stored_counts = lineage.groupBy(*load_keys).agg(count("*").alias("stored"))
    return (
        entries.unionByName(stored_counts, allowMissingColumns=True)
        .groupBy(*load_keys)
        .agg(
            count_if(succeeded).alias("successes"),
            count_if(~succeeded).alias("other_entries"),
            sum_or_zero(when(succeeded, col("row_count"))).alias("ledger_rows"),
            sum_or_zero("stored").alias("stored_rows"),
        )
        .withColumn("difference", col("stored_rows") - col("ledger_rows"))
        .withColumn("status", when(col("difference") == 0, "OK").otherwise("MISMATCH"))
    )
