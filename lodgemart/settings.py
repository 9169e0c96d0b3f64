"""Session settings: the market's bounding box and the thresholds for large-data strategies."""

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.lodgemart.broadcastBytes"
FILTER_BYTES = "spark.lodgemart.filterBytes"
ROWS_PER_TASK = "spark.lodgemart.rowsPerTask"
CELL_SKEW_THRESHOLD = "spark.lodgemart.crowdedCell"
FILE_PART_BYTES = "spark.lodgemart.filePartBytes"

# Comma-separated south, north, west and east bounds, in degrees.
MARKET_BOUNDS = "spark.lodgemart.marketBounds"

DEFAULTS = {
    # Maximum measured, uncompressed size of a broadcast table.
    BROADCAST_BYTES: 64 * 1024 * 1024,
    # Maximum size of a Bloom filter that is broadcast instead of a larger table's keys.
    FILTER_BYTES: 32 * 1024 * 1024,
    # Maximum number of rows that a single task processes for one key or one sort order.
    ROWS_PER_TASK: 500_000,
    # Maximum number of points in a grid cell that a single task compares with nearby points.
    CELL_SKEW_THRESHOLD: 256,
    # Maximum uncompressed size of each part when a delivered CSV file is split for parsing.
    FILE_PART_BYTES: 64 * 1024 * 1024,
}


def get_setting(spark: SparkSession, name: str) -> int:
    """Return the session's value for a numeric setting, or its default."""
    return int(spark.conf.get(name, str(DEFAULTS[name])))


def get_task_count(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster when input size understates compute cost."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
