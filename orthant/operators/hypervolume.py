"""Compute the volume dominated by a set of 3D points, a common Pareto front quality metric."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orthant.axes import require_int_axes, to_strict_axes
from orthant.functions.keys import unpack_major, pack_int_pair
from orthant.operators.dominance import aggregate_dominators, max_of
from orthant.operators.points import count_points
from orthant.operators.skyline import skyline_locations
from orthant.plans.joins import join_lookup, union_all
from orthant.plans.workspace import checkpoint


def hypervolume(
    df: DataFrame, ranges_df: DataFrame, axes: Sequence[str], key: str
) -> DataFrame:
    """Compute the exact dominated ``volume`` and ``volume_share`` for each 3D range.

    ``ranges_df`` has one row per ``key`` with ``<axis>_lo`` and ``<axis>_hi``. Incomplete and empty
    ranges are dropped. Points outside their range are ignored; ``n_points`` counts the rest.
    """
    if len(axes) != 3:
        raise ValueError(f"need three axes, got {list(axes)}")
    require_int_axes(df, axes)
    bounds = [(F.col(axis), F.col(f"{axis}_lo"), F.col(f"{axis}_hi")) for axis in axes]
    ranges_df = ranges_df.filter(
        reduce(and_, [low < high for _, low, high in bounds])
    ).select(key, *[bound for _, *axis_bounds in bounds for bound in axis_bounds])
    in_range_df = join_lookup(df.select(key, *axes), ranges_df, [key], "inner").filter(
        reduce(and_, [(low <= value) & (value < high) for value, low, high in bounds])
    )
    origin_cols = [f"{axis}_lo" for axis in axes]
    volumes_df = _front_to_signed_boxes(
        skyline_locations(in_range_df, axes, [key, *origin_cols]),
        axes,
        key,
        origin_cols,
    )

    range_volume = math.prod(high.cast("double") - low for _, low, high in bounds)
    metric_dfs = [
        ranges_df.select(key, range_volume.alias("_whole")),
        count_points(in_range_df, axes, [key]),
        volumes_df,
    ]
    volume = F.coalesce(F.sum("volume").cast("double"), F.lit(0.0))
    return (
        union_all(metric_dfs)
        .groupBy(key)
        .agg(
            F.coalesce(F.sum("n_points"), F.lit(0)).alias("n_points"),
            volume.alias("volume"),
            (volume / F.max("_whole")).alias("volume_share"),
        )
    )


def _front_to_signed_boxes(
    front_df: DataFrame, axes: Sequence[str], key: str, origin_cols: Sequence[str]
) -> DataFrame:
    """Return three signed box volumes per front location, which sum to the front's hypervolume.

    At any z, the cross-section of the dominated region is a staircase. Its area is the sum of the
    rectangles at its outer corners minus those at its inner corners. Sweeping z downwards, each
    location adds one outer corner and an inner corner on each side, and a corner stays active until
    another location covers it. Both the neighbours and the covering z are maxima over dominators,
    so no task has to scan a front sequentially.
    """
    x, y, z = axes
    # No two locations on a front share two coordinates, so these packed keys have no ties.
    packed_df = checkpoint(
        front_df.select(
            key,
            *origin_cols,
            pack_int_pair(x, y).alias("_x"),
            pack_int_pair(y, z).alias("_y"),
            pack_int_pair(z, x).alias("_z"),
        )
    )
    sides_df = packed_df.selectExpr(
        "*", "stack(2, 1, _y, _x, 2, _x, _y) AS (_side, _ahead, _across)"
    )
    neighbours_df = aggregate_dominators(
        sides_df, ["_ahead", "_z"], {"_reach": max_of("_across")}, by=[key, "_side"]
    )
    inner_corners_df = neighbours_df.withColumns(
        {
            "_x": F.expr("if(_side = 1, _reach, _x)"),
            "_y": F.expr("if(_side = 2, _reach, _y)"),
            "_sign": F.lit(-1),
        }
    ).select(*packed_df.columns, "_sign")
    corners_df = checkpoint(
        packed_df.withColumn("_sign", F.lit(1)).unionByName(inner_corners_df)
    )
    covering_z = {"_until": max_of(F.expr("if(_sign = 1, _z, NULL)"))}
    boxes_df = aggregate_dominators(
        corners_df, to_strict_axes(["_x", "_y"]), covering_z, by=[key]
    )

    lower_bounds = [
        F.col(origin_cols[0]),
        F.col(origin_cols[1]),
        F.coalesce(unpack_major("_until"), origin_cols[2]),
    ]
    lengths = [
        (unpack_major(high) - low).cast("decimal(10,0)")
        for high, low in zip(("_x", "_y", "_z"), lower_bounds)
    ]
    box_volume = lengths[0] * lengths[1] * lengths[2]
    return boxes_df.select(
        key,
        F.when(F.col("_sign") == 1, box_volume).otherwise(-box_volume).alias("volume"),
    )
