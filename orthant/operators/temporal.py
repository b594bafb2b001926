"""Time-aware dominance in the plane: as-of counts, trailing windows and skyline history."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orthant.axes import (
    Axes,
    Axis,
    axis_names,
    drop_missing_coordinates,
    require_int_axes,
)
from orthant.functions.keys import pack_int_pair
from orthant.operators.counting import dominance_count
from orthant.operators.dominance import aggregate_dominators, min_of
from orthant.operators.skyline import prune_dominated
from orthant.plans.joins import union_all
from orthant.plans.workspace import checkpoint


def dominance_count_as_of(
    queries: DataFrame,
    data: DataFrame,
    x: str,
    y: str,
    *,
    query_time: str,
    data_time: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add to each query the ``greater_count`` over the data recorded at or before its time.

    Time is treated as a third axis, on which earlier is better. To exclude earlier points at the
    query's own location, x is replaced by the pair (x, y), which is compared strictly.
    """
    queries_df = _with_temporal_columns(queries, x, y, query_time)
    data_df = _with_temporal_columns(data, x, y, data_time)
    counts_df = dominance_count(
        queries_df, _temporal_axes(y), data=data_df, by=by, weight=weight
    )
    return counts_df.drop("_xy", "_time")


def _with_temporal_columns(df: DataFrame, x: str, y: str, time_col: str) -> DataFrame:
    require_int_axes(df, [x, y])
    return drop_missing_coordinates(df, [x, y, time_col]).withColumns(
        {"_xy": pack_int_pair(x, y), "_time": F.col(time_col)}
    )


def _temporal_axes(y: str) -> list[Axis]:
    return [Axis("_xy", strict=True), Axis(y), Axis("_time", minimize=True)]


def dominance_count_trailing(
    df: DataFrame,
    x: str,
    y: str,
    time_col: str,
    window: timedelta,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the ``greater_count`` over the rows at the same time or less than ``window`` earlier.

    Each row produces a +1 event at its own time and a -1 retraction one window later, so the cost
    does not depend on the length of the window.
    """
    if window <= timedelta(0):
        raise ValueError(f"the window must be positive, got {window}")
    inserts_df = _with_temporal_columns(df, x, y, time_col).withColumn(
        "_sign", F.lit(1)
    )
    expiry_time = (F.col("_time") + F.lit(window)).alias("_time")
    retractions_df = inserts_df.select(
        *by, "_xy", y, expiry_time, F.lit(-1).alias("_sign")
    )
    events_df = union_all([inserts_df, retractions_df])
    counts_df = dominance_count(events_df, _temporal_axes(y), by=by, weight="_sign")
    return counts_df.filter("_sign = 1").drop("_xy", "_time", "_sign")


def skyline_history(
    df: DataFrame, axes: Axes, time_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return every location that was ever on its group's front, with ``joined_at`` and ``left_at``.

    ``left_at`` is null for the current front. Locations already dominated when they first appear
    are excluded. They can be pruned early because they are never the first to dominate another.
    """
    candidates_df = prune_dominated(
        df.select(*by, *axis_names(axes), time_col),
        [*axes, Axis(time_col, minimize=True)],
        by=by,
    )
    first_seen_df = candidates_df.groupBy(*by, *axis_names(axes)).agg(
        F.min(time_col).alias("joined_at")
    )
    aggregates = {"left_at": min_of("joined_at")}
    intervals_df = aggregate_dominators(
        checkpoint(first_seen_df), axes, aggregates, by=by
    )
    return intervals_df.filter("left_at IS NULL OR left_at > joined_at")
