"""Range queries, computed from dominance totals at the corners of each box.

A box table has the columns ``<axis>_lo`` (inclusive) and ``<axis>_hi`` (exclusive), where null
means unbounded. By inclusion-exclusion, a box is a signed sum of the orthants at its corners, so
the cost depends on the number of boxes and points, not on how many points a box contains.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orthant.axes import (
    reverse_axes,
    drop_missing_coordinates,
    require_columns,
    require_int_axes,
)
from orthant.operators.counting import dominance_count
from orthant.operators.dominance import aggregate_dominators, sum_of

_INT_MIN = -(2**31)


def box_totals(
    boxes_df: DataFrame,
    points_df: DataFrame,
    axes: Sequence[str],
    sums: Mapping[str, Column],
    box_id: str = "box_id",
) -> DataFrame:
    """Compute each of ``sums`` over the points in each box. ``box_id`` must be unique."""
    require_int_axes(points_df, axes)
    aggregates = {name: sum_of(amount) for name, amount in sums.items()}
    corner_totals_df = aggregate_dominators(
        _signed_corners(boxes_df, axes, keep=[box_id]),
        axes,
        aggregates,
        data=points_df,
        include_equal=True,
    )
    return corner_totals_df.groupBy(box_id).agg(
        *[F.sum(F.col(name) * F.col("_sign")).alias(name) for name in sums]
    )


def covering_count(
    df: DataFrame, boxes_df: DataFrame, axes: Sequence[str], name: str = "n_boxes"
) -> DataFrame:
    """Add to each row the number of boxes that contain it."""
    require_int_axes(df, axes)
    corners_df = _signed_corners(boxes_df, axes)
    return dominance_count(
        df,
        reverse_axes(axes),
        data=corners_df,
        weight="_sign",
        include_equal=True,
        name=name,
    )


def neighbour_count(df: DataFrame, axes: Sequence[str], radius: int) -> DataFrame:
    """Add ``n_neighbours``, the number of other rows within ``radius`` on every axis."""
    if radius < 0:
        raise ValueError(f"the radius can't be negative, got {radius}")
    neighbourhoods_df = drop_missing_coordinates(df, axes).select(
        *[(F.col(axis).cast("bigint") - radius).alias(f"{axis}_lo") for axis in axes],
        *[
            (F.col(axis).cast("bigint") + radius + 1).alias(f"{axis}_hi")
            for axis in axes
        ],
    )
    counts_df = covering_count(df, neighbourhoods_df, axes, "n_neighbours")
    return counts_df.withColumn("n_neighbours", F.col("n_neighbours") - 1)


def _signed_corners(
    boxes_df: DataFrame, axes: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each box into its corners, each with a ``_sign`` that is 0 if the box is empty.

    A corner at an unbounded upper end has a null coordinate. No point lies beyond it, and it is
    dropped like any row with missing coordinates. The lowest corner is always retained, so every
    box is represented.
    """
    require_columns(
        boxes_df,
        [*keep, *[f"{axis}_{bound}" for axis in axes for bound in ("lo", "hi")]],
    )
    lower_bounds = {axis: F.coalesce(f"{axis}_lo", F.lit(_INT_MIN)) for axis in axes}
    is_empty = reduce(or_, [lower_bounds[axis] >= F.col(f"{axis}_hi") for axis in axes])
    # Bit i of the corner index is set if the corner is at the upper bound of axis i.
    corners_df = boxes_df.withColumn(
        "_corner", F.explode(F.lit(list(range(2 ** len(axes)))))
    )
    coordinates = [
        F.when(F.getbit("_corner", F.lit(i)) == 0, lower_bounds[axis]).otherwise(
            F.col(f"{axis}_hi")
        )
        for i, axis in enumerate(axes)
    ]
    sign = F.when(is_empty, 0).when(F.bit_count("_corner") % 2 == 0, 1).otherwise(-1)
    return corners_df.select(*keep, *coordinates, sign).toDF(*keep, *axes, "_sign")
