"""Inverse dominance counts: the highest thresholds on two axes that enough rows still meet.

These cutoffs form a decreasing curve. On a square grid with n columns it crosses at most 2n cells,
and each cell's segment can be computed from the points in that cell's grid column and row.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orthant import settings
from orthant.axes import to_strict_axes
from orthant.kernels.cutoffs import trace_curve
from orthant.operators.counting import dominance_count
from orthant.operators.points import locations
from orthant.operators.skyline import skyline_locations
from orthant.plans.planar import project_to_plane, to_rank_space
from orthant.plans.slabs import target_slab_count, min_slab_count
from orthant.plans.tasks import map_groups
from orthant.plans.workspace import checkpoint, checkpoint_and_count

_CELL_KEY = ["_column", "_row"]


def cutoff_curves(df: DataFrame, x: str, y: str, percents: Sequence[int]) -> DataFrame:
    """Return the maximal thresholds ``min_<x>``, ``min_<y>`` met by each ``percent`` of the rows.

    ``n_passed`` is the number of rows at or above both thresholds. It is at least the requested
    share, rounded up, and would fall below that share if either threshold were raised.
    """
    if not percents or not all(0 < percent <= 100 for percent in percents):
        raise ValueError(f"need one or more percents from 1 to 100, got {percents}")
    spark = df.sparkSession
    locations_df, n_locations = checkpoint_and_count(locations(df, [x, y]))
    n_slabs = max(
        target_slab_count(spark, n_locations), min_slab_count(spark, n_locations)
    )
    slab_width = max(1, math.ceil(n_locations / n_slabs))
    locations_df = to_rank_space(*project_to_plane(locations_df, [x, y], []))
    locations_df = locations_df.selectExpr(
        "*", f"_x DIV {slab_width} AS _column", f"_y DIV {slab_width} AS _row"
    )
    cells_df = checkpoint(
        locations_df.groupBy(*_CELL_KEY).agg(F.sum("n_points").alias("n_points"))
    )
    crossed_df = _find_crossed_cells(cells_df, sorted(set(percents)), n_slabs)

    def trace_segment(table: pa.Table) -> pa.Table:
        inputs = [
            table[name].to_numpy()
            for name in ("_x", "_y", "n_points", "_above", "_beside")
        ]
        corners = trace_curve(*inputs, table["_needed"][0].as_py())
        y_indices, x_indices = (
            np.array(list(corners.items()), np.int64).reshape(-1, 2).T
        )
        columns = [
            table["percent"].take(y_indices),
            table[x].take(x_indices),
            table[y].take(y_indices),
        ]
        return pa.table(columns, ["percent", x, y])

    segment_key = ["percent", "_at_column", "_at_row"]
    above_df = locations_df.join(
        crossed_df, F.expr("_column = _at_column AND _row >= _at_row")
    )
    right_df = locations_df.join(
        crossed_df, F.expr("_row = _at_row AND _column > _at_column")
    )
    side_flags = {
        "_above": F.expr("_column = _at_column"),
        "_beside": F.expr("_row = _at_row"),
    }
    segment_points_df = (
        above_df.union(right_df)
        .withColumns(side_flags)
        .repartition(target_slab_count(spark, n_locations), *segment_key)
    )
    candidates_df = map_groups(
        segment_points_df,
        segment_key,
        trace_segment,
        segment_points_df.select("percent", x, y).schema,
    )
    # Segments end at cell boundaries, and equal values get distinct ranks. Both produce redundant
    # cutoffs that are dominated by a stricter one, so keep only the skyline.
    cutoffs_df = checkpoint(
        skyline_locations(candidates_df, [x, y], ["percent"]).drop("n_points")
    )
    counts_df = dominance_count(
        cutoffs_df,
        [x, y],
        data=locations_df,
        weight="n_points",
        include_equal=True,
        name="n_passed",
    )
    return counts_df.withColumnsRenamed({x: f"min_{x}", y: f"min_{y}"})


def _find_crossed_cells(
    cells_df: DataFrame, percents: list[int], n_slabs: int
) -> DataFrame:
    """Return the grid cells that each curve crosses.

    ``_needed`` is the quota minus the weight of all cells that strictly dominate the cell.
    """
    spark = cells_df.sparkSession
    n_points = cells_df.agg(F.sum("n_points")).first()[0] or 0
    grid_columns_df = spark.range(n_slabs).select(
        F.col("id").alias("_column"), F.explode(F.lit(percents)).alias("percent")
    )
    top_cells_df = grid_columns_df.selectExpr(
        "*", f"({n_points}L * percent + 99) DIV 100 AS _quota", "0L AS _row"
    )

    # Run a k-ary search for the highest cell in each grid column whose lower-left corner meets the
    # quota. Each dominance count probes as many grid rows as fit in a few tasks.
    n_probes = max(16, settings.task_rows(spark) // n_slabs)
    stride = n_slabs
    while True:
        span = stride
        stride = math.ceil(stride / n_probes)
        probe_rows = F.expr(f"sequence(_row, _row + {span - 1}, {stride})")
        probes_df = top_cells_df.withColumn("_row", F.explode(probe_rows))
        passing = dominance_count(
            probes_df, _CELL_KEY, data=cells_df, weight="n_points", include_equal=True
        )
        passing = passing.filter("greater_count >= _quota").groupBy(
            "percent", "_quota", "_column"
        )
        top_cells_df = checkpoint(passing.agg(F.max("_row").alias("_row")))
        if stride == 1:
            break

    bottom_cells_df = top_cells_df.selectExpr(
        "percent", "_column - 1 AS _column", "_row AS _bottom"
    )
    crossed_df = top_cells_df.join(bottom_cells_df, ["percent", "_column"], "left")
    crossed_df = crossed_df.withColumn(
        "_row", F.expr("explode(sequence(coalesce(_bottom, 0), _row))")
    )
    crossed_df = dominance_count(
        checkpoint(crossed_df),
        to_strict_axes(_CELL_KEY),
        data=cells_df,
        weight="n_points",
    )
    cell_exprs = ["_column AS _at_column", "_row AS _at_row"]
    return checkpoint(
        crossed_df.selectExpr(
            "percent", *cell_exprs, "_quota - greater_count AS _needed"
        )
    )
