"""Size limits that can be tuned per cluster through the Spark session configuration."""

from pyspark.sql import SparkSession

TASK_ROWS = "spark.orthant.taskRows"
BROADCAST_ROWS = "spark.orthant.broadcastRows"

# An arbitrary seed that users are unlikely to pick. If it matched the seed of a ``rand()`` column,
# a sample would contain only that column's smallest values.
SAMPLE_SEED = 7_340_033_519


def task_rows(spark: SparkSession) -> int:
    """Return the target number of rows a task holds in memory. Lower it for wide rows."""
    return _positive(spark, TASK_ROWS, 1_000_000)


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count of a table that is broadcast to the executors."""
    return _positive(spark, BROADCAST_ROWS, 500_000)


def _positive(spark: SparkSession, key: str, default: int) -> int:
    value = int(spark.conf.get(key, str(default)))
    if value < 1:
        raise ValueError(f"{key} must be at least 1, got {value}")
    return value
