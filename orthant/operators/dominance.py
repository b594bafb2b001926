"""Exact sums, minima and maxima over the rows that dominate each row or each location.

A row dominates another if it is at least as good on every axis and better on one. Nearly all other
operators are built on the two in this module; see ``orthant.plans.passes`` for how they execute.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from orthant.axes import (
    Axes,
    axis_names,
    drop_missing_coordinates,
    require_columns,
    resolve_axes,
)
from orthant.functions.keys import quoted
from orthant.plans.passes import solve
from orthant.plans.question import AggregateKind, Measure, Question
from orthant.plans.two_tables import aggregate_dominators_against


class Aggregate(NamedTuple):
    """An aggregate over a set of rows; see ``count_of``, ``sum_of``, ``min_of`` and ``max_of``."""

    kind: AggregateKind
    value: Column


def count_of(weight: Column | str | None = None) -> Aggregate:
    """Build a point count. ``weight`` is the number of points per row, which defaults to 1."""
    return sum_of(F.lit(1) if weight is None else weight)


def sum_of(value: Column | str) -> Aggregate:
    """Build an exact ``bigint`` sum of an integer column. Nulls are ignored."""
    return Aggregate("sum", _column(value))


def min_of(value: Column | str) -> Aggregate:
    """Build a minimum over the non-null values, which is null if there are none."""
    return Aggregate("min", _column(value))


def max_of(value: Column | str) -> Aggregate:
    """Build a maximum over the non-null values, which is null if there are none."""
    return Aggregate("max", _column(value))


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def aggregate_dominators(
    df: DataFrame,
    axes: Axes,
    totals: Mapping[str, Aggregate],
    *,
    data: DataFrame | None = None,
    by: Sequence[str] = (),
    include_equal: bool = False,
    may_broadcast: bool = True,
) -> DataFrame:
    """Add a column per entry of ``totals``, aggregated over the rows that dominate each row.

    Rows with a null or NaN on an axis are dropped; every other row is returned once, with all its
    columns. A sum over no dominators is 0.

    The inputs are counted and sampled eagerly, then scanned again when the result is evaluated, so
    they must be deterministic. Checkpoint any input that is expensive to compute.

    :param data: read the dominators and the ``totals`` values from this DataFrame, not ``df``.
    :param by: compare only rows with equal values in these columns; nulls form their own group.
    :param include_equal: also aggregate over rows with identical coordinates.
    :param may_broadcast: broadcast ``df`` or ``data`` if it is small, to avoid shuffling the other
        side. This does not affect the result.
    """
    axes = resolve_axes(df, axes)
    require_columns(df, by)
    if include_equal and any(axis.strict for axis in axes):
        raise ValueError("include_equal contradicts a strict axis")
    if conflicting_cols := sorted(set(totals) & set(df.columns)):
        raise ValueError(f"the table already has columns {conflicting_cols}")

    points_df, measures = _prepare_measures(
        df if data is None else data, axes, by, totals
    )
    query = Question(axes, by, sorted(set(measures.values())), include_equal)
    if data is None:
        result_df = solve(points_df, query, points_df.count())
    else:
        result_df = aggregate_dominators_against(
            drop_missing_coordinates(df, axes), points_df, query, may_broadcast
        )
    return result_df.selectExpr(
        *map(quoted, df.columns),
        *[f"{measure.total} AS {quoted(name)}" for name, measure in measures.items()],
    )


def aggregate_locations(
    df: DataFrame,
    axes: Axes,
    *,
    own: Mapping[str, Aggregate],
    totals: Mapping[str, Aggregate],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and location (distinct coordinates), with two sets of aggregates.

    ``own`` is aggregated over the rows at the location; here, a sum of only nulls is null.
    ``totals`` is aggregated over the rows that dominate it, as in ``aggregate_dominators``.
    Duplicates are merged during the computation, so this needs no more shuffles than the per-row
    version.
    """
    axes = resolve_axes(df, axes)
    location_key = [*by, *axis_names(axes)]
    output_cols = [*location_key, *own, *totals]
    if len(set(output_cols)) < len(output_cols):
        raise ValueError(
            f"the result's columns must have different names, got {output_cols}"
        )

    points_df, measures = _prepare_measures(df, axes, by, {**own, **totals})
    distinct_measures = sorted(set(measures.values()))
    points_df = points_df.select(
        *location_key, *[measure.value for measure in distinct_measures]
    )
    query = Question(
        axes,
        by,
        sorted({measures[name] for name in totals}),
        per_location=distinct_measures,
    )
    return solve(points_df, query, points_df.count()).selectExpr(
        *map(quoted, location_key),
        *[f"{measures[name].value} AS {quoted(name)}" for name in own],
        *[f"{measures[name].total} AS {quoted(name)}" for name in totals],
    )


def _prepare_measures(
    df: DataFrame, axes: Axes, by: Sequence[str], totals: Mapping[str, Aggregate]
) -> tuple[DataFrame, dict[str, Measure]]:
    """Drop rows with missing coordinates and add a measure ``value`` column for each aggregate."""
    require_columns(df, by)
    if not totals:
        raise ValueError("need at least one total")
    # Deduplicate by identity, so an aggregate passed under several names is shuffled only once.
    index_by_id = {id(aggregate): i for i, aggregate in enumerate(totals.values())}
    measures = {
        name: Measure(index_by_id[id(aggregate)], aggregate.kind)
        for name, aggregate in totals.items()
    }
    points_df = drop_missing_coordinates(df, axes).withColumns(
        {m.value: totals[n].value for n, m in measures.items()}
    )
    for name, measure in measures.items():
        value_type = points_df.schema[measure.value].dataType
        if measure.kind == "sum" and not isinstance(value_type, IntegralType):
            raise TypeError(
                f"{name!r} sums {value_type.simpleString()}; exact sums need integers"
            )
    return points_df, measures
