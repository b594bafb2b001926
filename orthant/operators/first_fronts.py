"""Compute the first few Pareto fronts on any number of axes."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from orthant import settings
from orthant.axes import Axes, Axis, axis_names, drop_missing_coordinates, resolve_axes
from orthant.kernels.fronts import front_numbers
from orthant.kernels.ranks import rank_table
from orthant.operators.points import locations
from orthant.operators.skyline import skyline
from orthant.plans.joins import join_lookup, union_all
from orthant.plans.tasks import map_tables
from orthant.plans.workspace import checkpoint_and_count


def first_fronts(
    df: DataFrame, axes: Axes, depth: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the locations on the first ``depth`` Pareto fronts, with ``n_points`` and ``front``.

    A location's global front number is at least its front number within any partition. Partitions
    are therefore pruned before the first shuffle, then repartitioned and pruned again as long as
    each round at least halves the row count. If the remaining rows fit in one task, that task
    assigns the front numbers; otherwise each front is extracted in turn as a distributed skyline.
    """
    if depth < 1:
        raise ValueError(f"depth must be at least 1, got {depth}")
    axes = resolve_axes(df, axes)
    location_key = [*by, *axis_names(axes)]
    max_task_rows = settings.task_rows(df.sparkSession)

    def assign_fronts(table: pa.Table) -> pa.Table:
        fronts = front_numbers(*rank_table(table, axes, by), depth)
        return table.append_column("front", pa.array(fronts)).filter(fronts > 0)

    def keep_local_fronts(points_df: DataFrame) -> DataFrame:
        schema = StructType([*points_df.schema, StructField("front", IntegerType())])
        return map_tables(points_df, assign_fronts, schema, max_task_rows)

    locations_df, n_locations = checkpoint_and_count(
        locations(
            keep_local_fronts(drop_missing_coordinates(df, axes).select(*location_key)),
            axes,
            by,
        )
    )
    previous_count = math.inf
    while max_task_rows < n_locations <= previous_count / 2:
        pruned_df = keep_local_fronts(
            locations_df.repartition(
                math.ceil(n_locations / max_task_rows), *location_key
            )
        ).drop("front")
        previous_count = n_locations
        locations_df, n_locations = checkpoint_and_count(pruned_df)
    return (
        keep_local_fronts(locations_df.coalesce(1))
        if n_locations <= max_task_rows
        else _peel_fronts(locations_df, axes, depth, by)
    )


def _peel_fronts(
    locations_df: DataFrame, axes: list[Axis], depth: int, by: Sequence[str]
) -> DataFrame:
    location_key = [*by, *axis_names(axes)]
    front_dfs = []
    for front_number in range(1, depth + 1):
        front_df, front_size = checkpoint_and_count(skyline(locations_df, axes, by))
        front_dfs.append(front_df.withColumn("front", F.lit(front_number)))
        remaining_df = join_lookup(
            locations_df,
            front_df.select(*location_key),
            location_key,
            "anti",
            at_most=front_size,
        )
        locations_df, n_remaining = checkpoint_and_count(remaining_df)
        if n_remaining == 0:
            break
    return union_all(front_dfs)
