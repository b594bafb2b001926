"""Skylines (Pareto fronts) and skybands: the rows that few or no other rows dominate.

A row with ``k`` dominators in its own partition has at least ``k`` in the whole table, so most
rows are pruned before any shuffle. The distributed dominance operator computes exact counts for
the rest, so these jobs scale even when nearly every row is on the front.
"""

import itertools
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orthant import settings
from orthant.axes import (
    Axes,
    axis_names,
    drop_missing_coordinates,
    resolve_axes,
    to_strict_axes,
)
from orthant.functions.keys import to_numeric_sort_key
from orthant.kernels.fronts import skyband_indices
from orthant.kernels.ranks import rank_table
from orthant.operators.counting import dominance_count
from orthant.operators.points import locations
from orthant.plans.tasks import map_tables
from orthant.plans.workspace import checkpoint


def prune_dominated(
    df: DataFrame, axes: Axes, k: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Drop rows dominated by ``k`` or more rows of the same chunk, without a shuffle.

    Every dominator of a k-skyband row is also in the skyband. Dominance counts over the remaining
    rows are therefore exact when below ``k``, and at least ``k`` otherwise.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    axes = resolve_axes(df, axes)

    def prune_chunk(table: pa.Table) -> pa.Table:
        return table.take(skyband_indices(*rank_table(table, axes, by), k))

    return map_tables(
        drop_missing_coordinates(df, axes),
        prune_chunk,
        df.schema,
        settings.task_rows(df.sparkSession),
    )


def skyband(df: DataFrame, axes: Axes, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the rows dominated by fewer than ``k`` rows, with their ``greater_count``."""
    counts_df = dominance_count(
        checkpoint(prune_dominated(df, axes, k, by)), axes, by=by
    )
    return counts_df.filter(F.col("greater_count") < k)


def skyline(df: DataFrame, axes: Axes, by: Sequence[str] = ()) -> DataFrame:
    """Return the non-dominated rows, including duplicates."""
    return skyband(df, axes, 1, by).drop("greater_count")


def skyband_locations(
    df: DataFrame, axes: Axes, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct k-skyband locations, with ``n_points`` and ``greater_count``."""
    candidates_df = prune_dominated(df.select(*by, *axis_names(axes)), axes, k, by)
    locations_df = checkpoint(locations(candidates_df, axes, by))
    return dominance_count(locations_df, axes, by=by, weight="n_points").filter(
        F.col("greater_count") < k
    )


def skyline_locations(df: DataFrame, axes: Axes, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct non-dominated locations, with ``n_points``."""
    return skyband_locations(df, axes, 1, by).drop("greater_count")


def subspace_skylines(df: DataFrame, axes: Axes) -> DataFrame:
    """Return the locations on the skyline of any subspace of two or more axes.

    Each subspace has a flag named ``in_`` followed by its axes, such as ``in_xy``. A location that
    is strictly dominated on all axes is dominated in every subspace, so one pruning pass suffices.
    """
    axes = resolve_axes(df, axes)
    axis_cols = axis_names(axes)
    subspaces = {
        "in_" + "".join(axis_names(subset)): subset
        for size in range(2, len(axes) + 1)
        for subset in itertools.combinations(axes, size)
    }
    sort_keys = {a: to_numeric_sort_key(df.schema[a.name], a.minimize) for a in axes}
    projected_cols = [f"_seen_{i}" for i in range(len(axes))]
    projections = [
        F.struct(
            F.lit(flag).alias("_subspace"),
            *[
                (sort_keys[a] if a in subset else F.lit(0)).alias(name)
                for a, name in zip(axes, projected_cols)
            ],
        )
        for flag, subset in subspaces.items()
    ]
    candidates_df = prune_dominated(
        df.select(*axis_cols), to_strict_axes(axes)
    ).distinct()
    skylines_df = skyline(
        candidates_df.select(*axis_cols, F.inline(F.array(*projections))),
        projected_cols,
        ["_subspace"],
    )
    return skylines_df.groupBy(*axis_cols).agg(
        *[F.bool_or(F.col("_subspace") == flag).alias(flag) for flag in subspaces]
    )
