"""Approximate per-location dominance counts with a configurable error tolerance."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orthant.axes import Axes, axis_names
from orthant.models.count_grid import CountGrid
from orthant.operators.points import locations


def count_bounds(df: DataFrame, axes: Axes, width: float) -> DataFrame:
    """Return guaranteed bounds ``count_low`` and ``count_high`` on each location's dominance count.

    The gap between them comes from other points in the location's own bins. Bins are sized for a
    third of ``width`` (a fraction of all points) to allow for uneven bins and sampling noise.
    """
    grid = CountGrid.fit(df, axes, math.ceil(3 * len(axes) / width), steps_per_bin=1)
    return grid.bounds(locations(df, axes)).select(
        *axis_names(axes),
        "n_points",
        F.col("surely_above").alias("count_low"),
        (F.col("possibly_above") - F.col("n_points")).alias("count_high"),
    )


def count_estimates(df: DataFrame, axes: Axes, error: float) -> DataFrame:
    """Return an ``estimate`` of each location's count, within ``error`` (a fraction of all points).

    The interpolation error is at most a quarter of a bin per axis, which determines the bin size.
    """
    grid = CountGrid.fit(df, axes, math.ceil(len(axes) / (3 * error)))
    estimates_df = grid.predict(locations(df, axes), "estimate")
    return estimates_df.withColumn("estimate", F.round("estimate").cast("bigint"))
