"""Compute all Pareto layers of 2D points, and a longest dominance chain through them.

Groups that fit in one task are processed locally. ``orthant.plans.layering`` handles larger ones.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orthant import settings
from orthant.axes import Axes, axis_names, reverse_axes
from orthant.kernels.layers import assign_strip_layers
from orthant.kernels.ranks import dense_ranks
from orthant.operators.points import locations
from orthant.plans.joins import join_lookup, union_all
from orthant.plans.layering import layer_in_strips, layer_in_waves
from orthant.plans.planar import project_to_plane, split_by_group_size
from orthant.plans.tasks import map_groups
from orthant.plans.workspace import checkpoint, checkpoint_and_count


def pareto_layers(df: DataFrame, axes: Axes, by: Sequence[str] = ()) -> DataFrame:
    """Return each location with its ``n_points`` and ``layer``; layer 1 is the Pareto front."""
    layered_df = _with_layers(locations(df, axes, by), axes, by)
    return layered_df.select(*by, *axis_names(axes), "n_points", "layer")


def longest_chain(df: DataFrame, axes: Axes, by: Sequence[str] = ()) -> DataFrame:
    """Return, per group, a longest sequence of locations in which each dominates the previous one.

    Each member has a ``step`` from 1 to ``chain_length``, which is its layer counted from the
    bottom. Within a step, the locations with the most layers above them lie on a longest chain.
    The leftmost of these all lie on the same chain, so each step can be computed independently.
    """
    top_down_df = (
        pareto_layers(df, axes, by)
        .withColumnRenamed("layer", "_above")
        .drop("n_points")
    )
    # The axes are reversed, so the largest ``_x`` is the leftmost.
    chain_member = F.max(F.struct("_above", "_x", *axis_names(axes))).alias("_member")
    grouped_by_step = _with_layers(top_down_df, reverse_axes(axes), by).groupBy(
        *by, F.col("layer").alias("step")
    )
    chain_length = F.expr("step + _member._above - 1").alias("chain_length")
    coordinates = [F.col("_member")[name].alias(name) for name in axis_names(axes)]
    return grouped_by_step.agg(chain_member).select(
        *by, "step", chain_length, *coordinates
    )


def _with_layers(locations_df: DataFrame, axes: Axes, by: Sequence[str]) -> DataFrame:
    locations_df, group_cols = project_to_plane(locations_df, axes, by)
    small_df, large_df = split_by_group_size(locations_df, group_cols)
    schema = locations_df.schema.toNullable().add("layer", "long")
    layered_dfs = [map_groups(small_df, group_cols, _assign_group_layers, schema)]
    if large_df is not None:
        group_stats_df = checkpoint(
            large_df.groupBy(*group_cols).agg(
                F.max("_x").alias("_top"),
                F.count("*").alias("_size"),
                F.max(F.abs(F.col("_x") - F.col("_y"))).alias("_reach"),
            )
        )
        is_narrow = (
            F.col("_reach") <= settings.task_rows(locations_df.sparkSession) // 2
        )
        for layer_fn, condition in (
            (layer_in_strips, is_narrow),
            (layer_in_waves, ~is_narrow),
        ):
            selected_groups_df, n_groups = checkpoint_and_count(
                group_stats_df.filter(condition)
            )
            if n_groups:
                group_points_df = join_lookup(
                    large_df, selected_groups_df, group_cols, "inner", at_most=n_groups
                )
                layered_dfs.append(layer_fn(group_points_df, group_cols))
    return union_all([layered_df.select(*schema.names) for layered_df in layered_dfs])


def _assign_group_layers(table: pa.Table) -> pa.Table:
    layers, _ = assign_strip_layers(
        dense_ranks(table["_x"]), dense_ranks(table["_y"]), np.zeros(0, int)
    )
    return table.append_column("layer", pa.array(layers))
