"""Compute the transitive reduction of the dominance graph of 2D points.

Each edge spans an empty rectangle. If both endpoints lie in the same slab of an axis, so does the
rectangle, and that slab's task finds the edge. The remaining edges are enumerated by index in
``_edges_across_slabs``, so no pair is generated that is not in the result.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orthant import settings
from orthant.axes import Axes, axis_names
from orthant.kernels.graph import direct_dominance_pairs
from orthant.kernels.ranks import dense_ranks
from orthant.operators.dominance import aggregate_dominators, min_of
from orthant.operators.ordering import running_total
from orthant.operators.points import locations
from orthant.plans.joins import join_lookup, union_all
from orthant.plans.planar import PLANE_COLUMNS, project_to_plane, split_by_group_size
from orthant.plans.tasks import CHUNK_ROWS, flat_map_groups
from orthant.plans.workspace import checkpoint

_UNBOUNDED = 2**62


def dominance_graph(df: DataFrame, axes: Axes, by: Sequence[str] = ()) -> DataFrame:
    """Return an edge from each location to each direct dominator ``by_<axis>`` in its group.

    A location dominates another if and only if it is reachable from it along these edges. The
    number of edges per location is unbounded, but is about log(n) for n well-spread points.
    """
    axis_cols = axis_names(axes)
    locations_df, group_cols = project_to_plane(
        locations(df, axes, by).drop("n_points"), axes, by
    )
    small_df, large_df = split_by_group_size(locations_df, group_cols)
    edge_dfs = [_edges_within_partitions(small_df, group_cols, axis_cols)]
    if large_df is not None:
        slab_width = settings.task_rows(df.sparkSession)
        large_df = large_df.selectExpr(
            "*", f"_x DIV {slab_width} AS _column", f"_y DIV {slab_width} AS _row"
        )
        row_edges_df = _edges_within_partitions(
            large_df, [*group_cols, "_row"], [*axis_cols, "_column"]
        )
        edge_dfs += [
            _edges_within_partitions(large_df, [*group_cols, "_column"], axis_cols),
            row_edges_df.filter("_column != by__column"),
            _edges_across_slabs(large_df, group_cols, axis_cols, slab_width),
        ]
    return union_all(
        [
            edge_df.select(*by, *axis_cols, *_dominator_aliases(axis_cols).values())
            for edge_df in edge_dfs
        ]
    )


def _dominator_aliases(names: Sequence[str]) -> dict[str, str]:
    return {name: f"by_{name}" for name in names}


def _edges_within_partitions(
    locations_df: DataFrame, partition_cols: list[str], endpoint_cols: list[str]
) -> DataFrame:
    """Return the edges within each partition, with ``endpoint_cols`` for both endpoints."""
    dominator_cols = [
        F.col(name).alias(alias)
        for name, alias in _dominator_aliases(endpoint_cols).items()
    ]
    schema = locations_df.select(
        *partition_cols, *endpoint_cols, *dominator_cols
    ).schema

    def find_edges(table: pa.Table) -> Iterator[pa.Table]:
        for dominated_indices, dominator_indices in direct_dominance_pairs(
            *(dense_ranks(table[n]) for n in PLANE_COLUMNS), CHUNK_ROWS
        ):
            endpoints = table.select([*partition_cols, *endpoint_cols]).take(
                dominated_indices
            ), table.select(endpoint_cols).take(dominator_indices)
            yield pa.table([*endpoints[0].columns, *endpoints[1].columns], schema.names)

    return flat_map_groups(locations_df, partition_cols, find_edges, schema)


def _edges_across_slabs(
    locations_df: DataFrame,
    group_cols: list[str],
    axis_cols: list[str],
    slab_width: int,
) -> DataFrame:
    """Return the edges whose endpoints differ in both ``_column`` and ``_row``.

    When the grid columns and rows are bisected recursively, each such edge is first split by one
    vertical and one horizontal line. The upper-right locations that span an empty rectangle with
    the intersection of these lines form a staircase. For a lower-left location that does the same,
    its direct dominators on that staircase are consecutive steps.
    """
    n_levels = max(1, locations_df.agg(F.max("_column")).first()[0].bit_length())
    levels = F.explode(F.sequence(F.lit(0), F.lit(n_levels - 1)))
    halves_df = locations_df.withColumn("_level", levels).withColumn(
        "_half", F.expr("_column >> _level")
    )
    # Negate the coordinates of right halves, so that one upper-right query handles both sides.
    is_upper = F.col("_half") % 2 == 1
    sign = F.when(is_upper, -1).otherwise(1)
    halves_df = halves_df.withColumns(
        {name: sign * F.col(name) for name in PLANE_COLUMNS}
    )
    min_dominator_y = {"_sight": min_of("_y")}
    halves_df = aggregate_dominators(
        halves_df, PLANE_COLUMNS, min_dominator_y, by=[*group_cols, "_level", "_half"]
    )

    row_half = F.expr("_row >> _row_level")
    split_y = F.expr(f"((_row >> _row_level | 1) << _row_level) * {slab_width}")
    endpoints_df = checkpoint(
        halves_df.withColumn("_sight", F.coalesce("_sight", F.lit(_UNBOUNDED)))
        .withColumn("_row_level", levels)
        .filter(((row_half % 2 == 1) == is_upper) & (F.col("_sight") > sign * split_y))
        .withColumns({"_both_halves": F.expr("_half >> 1"), "_line": split_y})
        .withColumn(
            "_rising", F.when(is_upper, -F.col("_y")).otherwise(F.col("_sight"))
        )
        .withColumn(
            "_falling", F.when(is_upper, F.col("_sight")).otherwise(-F.col("_y"))
        )
    )
    intersection_key = [*group_cols, "_level", "_both_halves", "_line"]
    for sort_col, name in (("_rising", "_step"), ("_falling", "_hidden")):
        endpoints_df = checkpoint(
            running_total(
                endpoints_df, [sort_col], {name: is_upper.cast("int")}, intersection_key
            )
        )
    steps_df = endpoints_df.filter(is_upper).select(
        *intersection_key, "_step", *axis_cols
    )
    dominated_df = endpoints_df.filter(~is_upper & (F.col("_hidden") < F.col("_step")))
    dominated_df = dominated_df.withColumn(
        "_step", F.expr("explode(sequence(_hidden + 1, _step))")
    )
    steps_df = steps_df.withColumnsRenamed(_dominator_aliases(axis_cols))
    return join_lookup(dominated_df, steps_df, [*intersection_key, "_step"], "inner")
