"""Prepare 2D points for jobs that process small and oversized groups differently."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orthant import settings
from orthant.axes import Axes, normalize_axes, resolve_axes
from orthant.functions.keys import to_numeric_sort_key
from orthant.plans.joins import join_lookup
from orthant.plans.layout import axis_sort_keys
from orthant.plans.ranking import with_ranks
from orthant.plans.slabs import target_slab_count
from orthant.plans.workspace import checkpoint_and_count

PLANE_COLUMNS = ["_x", "_y"]


def project_to_plane(
    df: DataFrame, axes: Axes, by: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return ``df`` with its axes as ascending ``_x`` and ``_y``, and one or more group columns."""
    axes = resolve_axes(df, axes)
    if len(axes) != 2 or any(axis.strict for axis in axes):
        raise ValueError("need exactly two axes, neither of them strict")
    coords = {
        name: to_numeric_sort_key(df.schema[a.name], a.minimize)
        for name, a in zip(PLANE_COLUMNS, axes)
    }
    default_group = {} if by else {"_everything": F.lit(0)}
    return df.withColumns(coords | default_group), [*by, *default_group]


def to_rank_space(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Replace ``_x`` and ``_y`` of distinct points with ranks, preserving dominance without ties.

    Each group covers the same contiguous range of ranks on both axes.
    """
    rank_to_axis = {f"_rank{name}": name for name in PLANE_COLUMNS}
    ranked_df = with_ranks(
        points,
        dict(
            zip(rank_to_axis, axis_sort_keys(normalize_axes(PLANE_COLUMNS), group_cols))
        ),
    )
    return ranked_df.drop(*PLANE_COLUMNS).withColumnsRenamed(rank_to_axis)


def split_by_group_size(
    points: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the groups that fit in a task, partitioned by group, and any others in rank space."""
    spark = points.sparkSession
    points, n_points = checkpoint_and_count(points)
    small_df, large_df = points, None
    if n_points > settings.task_rows(spark):
        group_sizes = points.groupBy(*group_cols).agg(F.count("*").alias("_size"))
        oversized_groups = group_sizes.filter(
            F.col("_size") > settings.task_rows(spark)
        ).drop("_size")
        oversized_groups, n_groups = checkpoint_and_count(oversized_groups)
        if n_groups:
            small_df = join_lookup(
                points, oversized_groups, group_cols, "anti", at_most=n_groups
            )
            large_df = join_lookup(
                points, oversized_groups, group_cols, "semi", at_most=n_groups
            )
            large_df = to_rank_space(large_df, group_cols)
    return (
        small_df.repartition(target_slab_count(spark, n_points), *group_cols),
        large_df,
    )
