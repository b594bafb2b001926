"""Utilities for cleaning, aggregating and combining point tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orthant.axes import (
    Axes,
    axis_names,
    drop_missing_values,
    drop_missing_coordinates,
    require_columns,
    resolve_axes,
)

QUERY, DATA = "Q", "D"
_STANDARD_AXES = ("x", "y", "z")


def as_points(df: DataFrame, id_column: str, axes: Axes) -> DataFrame:
    """Validate the axes and project ``df`` to the standard schema ``point_id, x, y[, z]``."""
    require_columns(df, [id_column])
    axis_cols = axis_names(resolve_axes(df, axes))
    if len(axis_cols) > len(_STANDARD_AXES):
        raise ValueError(
            f"a point has at most {len(_STANDARD_AXES)} axes, got {axis_cols}"
        )
    renamed_cols = [
        F.col(name).alias(standard_name)
        for name, standard_name in zip(axis_cols, _STANDARD_AXES)
    ]
    return df.select(F.col(id_column).alias("point_id"), *renamed_cols)


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns``, which defaults to all columns."""
    return drop_missing_values(df, df.columns if columns is None else columns)


def count_points(df: DataFrame, axes: Axes, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows with complete coordinates as ``n_points``, per group or overall."""
    return (
        drop_missing_coordinates(df, axes)
        .groupBy(*by)
        .agg(F.count("*").alias("n_points"))
    )


def locations(df: DataFrame, axes: Axes, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and distinct location, with its row count as ``n_points``."""
    return count_points(df, axes, [*by, *axis_names(axes)])


def sum_per_point(df: DataFrame, keys: Sequence[str], amount_col: str) -> DataFrame:
    """Sum each point's partial amounts as ``total``, and count its rows as ``n_parts``.

    ``keys`` should include the coordinates as well as the id, so that two points with the same id
    are not merged. Rows with a null key are dropped.
    """
    require_columns(df, [*keys, amount_col])
    return (
        drop_incomplete(df, keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_parts"),
            F.coalesce(F.sum(amount_col), F.lit(0)).alias("total"),
        )
    )


def tag_roles(queries: DataFrame, data: DataFrame) -> DataFrame:
    """Union two tables with the same columns, prepending a ``role`` column of ``Q`` or ``D``."""
    tagged_queries_df = queries.select(F.lit(QUERY).alias("role"), "*")
    return tagged_queries_df.unionByName(data.select(F.lit(DATA).alias("role"), "*"))
