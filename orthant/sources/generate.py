"""Synthetic random points for experiments and load tests."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Preset half-open ranges [low, high): a wide 2D plane, and a 3D grid so coarse that nearly all
# points have duplicate coordinates.
DEFAULT_BOUNDS_2D = {"x": (-10000, 10000), "y": (-10000, 10000)}
COARSE_BOUNDS_3D = {"x": (0, 5), "y": (0, 5), "z": (0, 5)}

_ROWS_PER_PARTITION = 5_000_000


def generate_points(
    spark: SparkSession, n: int, bounds: Mapping[str, tuple[int, int]], seed: int
) -> DataFrame:
    """Generate points with ``point_id`` 1 to ``n`` and independent, uniform integer coordinates.

    Each coordinate is a hash of the seed, axis and ID. Unlike ``rand()``, this is deterministic
    regardless of partitioning and task retries.
    """
    if n < 0:
        raise ValueError(f"the number of points can't be negative, got {n}")
    if empty_axes := [axis for axis, (low, high) in bounds.items() if low >= high]:
        raise ValueError(f"the range of {empty_axes} is empty")
    n_partitions = max(spark.sparkContext.defaultParallelism, n // _ROWS_PER_PARTITION)
    coordinates = [
        (F.pmod(F.xxhash64(F.lit(seed), F.lit(axis), "id"), F.lit(high - low)) + low)
        .cast("int")
        .alias(axis)
        for axis, (low, high) in bounds.items()
    ]
    return spark.range(1, n + 1, 1, n_partitions).select(
        F.col("id").alias("point_id"), *coordinates
    )
