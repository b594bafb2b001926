"""Summarize a large Pareto front with a small set of representative locations."""

import itertools
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from orthant import settings
from orthant.axes import reverse_axes, drop_missing_coordinates, require_int_axes
from orthant.kernels.sweep import compute_dominator_aggregates
from orthant.operators.counting import dominance_count
from orthant.operators.points import locations
from orthant.operators.skyline import skyline_locations
from orthant.plans.tasks import map_tables
from orthant.plans.workspace import checkpoint, checkpoint_and_count


def approx_skyline(
    df: DataFrame, x: str, y: str, tolerance: int, by: Sequence[str] = ()
) -> DataFrame:
    """Assign each front location a representative that is at most ``tolerance`` worse per axis.

    The plane is divided into square grid cells of that size, and each non-dominated cell on the
    front provides one representative. This yields at most three times the minimum number of
    representatives. A front has at most ``tolerance + 1`` locations in any grid column or row,
    which bounds the size of the window partitions.
    """
    if tolerance < 0:
        raise ValueError(f"the tolerance can't be negative, got {tolerance}")
    require_int_axes(df, [x, y])
    column_window, row_window = (
        Window.partitionBy(*by, F.floor(F.col(a) / (tolerance + 1))) for a in (x, y)
    )
    return (
        skyline_locations(df, [x, y], by)
        .withColumn("_top", F.max_by(F.struct(x, y), y).over(column_window))
        .withColumn("_chosen", F.max_by("_top", x).over(row_window))
        .select(
            *by, x, y, *[F.col("_chosen")[axis].alias(f"rep_{axis}") for axis in (x, y)]
        )
    )


def representative_skyline(df: DataFrame, axes: Sequence[str], k: int) -> DataFrame:
    """Greedily select ``k`` front locations, each dominating the most points not yet covered.

    The result has ``pick``, the location, its ``gain`` and the running total ``covered``. Ties are
    broken by larger coordinates. Only the best candidate of each iteration is collected.
    """
    require_int_axes(df, axes)
    front_df, front_size = checkpoint_and_count(
        skyline_locations(df, axes).select(*axes)
    )
    compute_gains = _make_gain_counter(front_df, front_size, axes)
    uncovered_df = drop_missing_coordinates(df, axes).select(
        *axes, F.lit(1).alias("n_points")
    )

    picks = []
    while len(picks) < min(k, front_size):
        gains_df = compute_gains(uncovered_df).filter("gain > 0")
        best_row = gains_df.orderBy(*map(F.desc, ["gain", *axes])).first()
        if best_row is None:
            # All remaining gains are 0, so the remaining picks are ordered by coordinates alone.
            remaining_df = front_df.withColumn("gain", F.lit(0)).orderBy(
                *map(F.desc, axes)
            )
            picks += remaining_df.take(k - len(picks))
            break
        picks.append(best_row)
        is_uncovered = reduce(or_, [F.col(axis) > best_row[axis] for axis in axes])
        front_df = front_df.filter(is_uncovered)
        uncovered_df = uncovered_df.filter(is_uncovered)
        if len(picks) == 1:
            # The first pick removes the most points, so checkpointing here keeps later scans small.
            uncovered_df = checkpoint(locations(uncovered_df, axes))

    cumulative_gains = itertools.accumulate(pick.gain for pick in picks)
    columns = {name: [pick[name] for pick in picks] for name in (*axes, "gain")}
    result_table = pa.table(
        {"pick": range(1, len(picks) + 1), **columns, "covered": list(cumulative_gains)}
    )
    schema = StructType([StructField("pick", IntegerType()), *front_df.schema])
    return df.sparkSession.createDataFrame(
        result_table, schema.add("gain", "long").add("covered", "long")
    )


def _make_gain_counter(
    front_df: DataFrame, front_size: int, axes: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that sums the ``n_points`` each front location dominates as ``gain``.

    A front within the broadcast limit is sent to every task to avoid shuffling the points.
    """
    spark = front_df.sparkSession
    reversed_axes = reverse_axes(axes)
    if front_size > settings.broadcast_rows(spark):
        return lambda points_df: dominance_count(
            front_df, reversed_axes, data=points_df, weight="n_points", name="gain"
        )
    candidates = front_df.toArrow()
    schema = StructType([*front_df.schema, StructField("gain", LongType())])

    def compute_chunk_gains(chunk: pa.Table) -> pa.Table:
        combined = pa.concat_tables([candidates, chunk], promote_options="default")
        (gains,) = compute_dominator_aggregates(
            combined, reversed_axes, [], [("n_points", "sum")]
        )
        return candidates.append_column("gain", gains[:front_size])

    def compute_gains(points_df: DataFrame) -> DataFrame:
        partial_gains_df = map_tables(
            points_df, compute_chunk_gains, schema, settings.task_rows(spark)
        )
        return partial_gains_df.groupBy(*axes).agg(F.sum("gain").alias("gain"))

    return compute_gains
