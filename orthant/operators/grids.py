"""Compute the joint cumulative distribution of two axes on a regular grid."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orthant.axes import drop_missing_coordinates, require_int_axes
from orthant.plans.joins import union_all


def cumulative_grid(df: DataFrame, x: str, y: str, nodes: range) -> DataFrame:
    """Count the rows at or above, and at or below, each pair of ``nodes`` on both axes.

    The result has ``grid_<x>``, ``grid_<y>``, ``n_at_least`` and ``n_at_most``. Rows are binned to
    the nearest node below and above and pre-aggregated before the shuffle, so all later work scales
    with the grid size.
    """
    if len(nodes) == 0 or nodes.step < 0:
        raise ValueError(f"nodes must be a rising, non-empty range, got {nodes}")
    require_int_axes(df, [x, y])
    max_index = len(nodes) - 1
    axis_by_index = {"i": x, "j": y}
    positions = {
        i: (F.col(a).cast("bigint") - nodes.start) / nodes.step
        for i, a in axis_by_index.items()
    }

    def build_bin_struct(indices: dict[str, Column], at_least: int) -> Column:
        count_cols = F.lit(at_least).alias("n_at_least"), F.lit(1 - at_least).alias(
            "n_at_most"
        )
        return F.struct(
            *[index.alias(name) for name, index in indices.items()], *count_cols
        )

    floor_bin = build_bin_struct(
        {
            i: F.least(F.floor(position), F.lit(max_index))
            for i, position in positions.items()
        },
        1,
    )
    ceil_bin = build_bin_struct(
        {
            i: F.greatest(F.ceil(position), F.lit(0))
            for i, position in positions.items()
        },
        0,
    )
    binned_df = drop_missing_coordinates(df, [x, y]).select(
        F.inline(F.array(floor_bin, ceil_bin))
    )
    zero_grid_df = df.sparkSession.range(len(nodes) ** 2).selectExpr(
        f"id DIV {len(nodes)} AS i",
        f"id % {len(nodes)} AS j",
        "0 AS n_at_least",
        "0 AS n_at_most",
    )
    grid_df = (
        union_all(
            [
                zero_grid_df,
                binned_df.filter(
                    F.col("i").between(0, max_index) & F.col("j").between(0, max_index)
                ),
            ]
        )
        .groupBy("i", "j")
        .agg(
            F.sum("n_at_least").alias("n_at_least"),
            F.sum("n_at_most").alias("n_at_most"),
        )
    )
    for sort_col, partition_col in ("ij", "ji"):
        window = Window.partitionBy(partition_col)
        grid_df = grid_df.withColumns(
            {
                "n_at_least": F.sum("n_at_least").over(
                    window.orderBy(F.desc(sort_col))
                ),
                "n_at_most": F.sum("n_at_most").over(window.orderBy(sort_col)),
            }
        )
    coordinates = [
        (F.col(i) * nodes.step + nodes.start).cast("int").alias(f"grid_{axis}")
        for i, axis in axis_by_index.items()
    ]
    return grid_df.select(*coordinates, "n_at_least", "n_at_most")
