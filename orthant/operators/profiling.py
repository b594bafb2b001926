"""Data profiling for point tables: row counts, extents, quantiles and conflicting ids."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orthant.axes import drop_missing_coordinates, resolve_axes
from orthant.operators.points import drop_incomplete, locations
from orthant.plans.joins import join_lookup
from orthant.plans.workspace import checkpoint

# 2^15 registers give a standard error of 0.6% with a 32 KB sketch.
_HLL_LG_CONFIG_K = 15


def profile_groups(
    df: DataFrame, bounds_df: DataFrame, axes: Sequence[str], key: str
) -> DataFrame:
    """Compute statistics for each group of ``df`` and check it against its declared bounds.

    ``bounds_df`` has one row per ``key`` with the range ``<axis>_lo`` (inclusive) to ``<axis>_hi``
    (exclusive); a null or missing bound means unbounded. The result has the columns of
    ``bounds_df``, ``n_rows``, ``n_points`` (rows with complete coordinates), ``n_locations``,
    ``<axis>_min``, ``<axis>_max`` and ``n_outside``.
    """
    resolve_axes(df, axes)
    is_complete = ~reduce(or_, [F.col(a).isNull() for a in axes])
    is_out_of_bounds = reduce(
        or_,
        [(F.col(a) < F.col(f"{a}_lo")) | (F.col(a) >= F.col(f"{a}_hi")) for a in axes],
    )
    extent_aggs = [
        agg_func(F.when(is_complete, F.col(a))).alias(f"{a}_{suffix}")
        for a in axes
        for suffix, agg_func in (("min", F.min), ("max", F.max))
    ]
    locations_df = df.groupBy(key, *axes).agg(F.count("*").alias("_rows"))
    return (
        join_lookup(locations_df, bounds_df, [key])
        .groupBy(*bounds_df.columns)
        .agg(
            F.sum("_rows").alias("n_rows"),
            F.sum(F.when(is_complete, F.col("_rows")).otherwise(0)).alias("n_points"),
            F.count_if(is_complete).alias("n_locations"),
            *extent_aggs,
            F.sum(
                F.when(is_complete & is_out_of_bounds, F.col("_rows")).otherwise(0)
            ).alias("n_outside"),
        )
    )


def id_conflicts(df: DataFrame, id_column: str, axes: Sequence[str]) -> DataFrame:
    """Return the locations of ids that have more than one, with ``n_rows`` and ``n_locations``."""
    locations_df = checkpoint(
        locations(drop_incomplete(df, [id_column]), axes, [id_column])
    )
    conflicting_ids_df = (
        locations_df.groupBy(id_column)
        .agg(F.count("*").alias("n_locations"))
        .filter("n_locations > 1")
    )
    conflicts_df = join_lookup(locations_df, conflicting_ids_df, [id_column], "inner")
    return conflicts_df.withColumnRenamed("n_points", "n_rows")


def axis_percentiles(
    df: DataFrame, axes: Sequence[str], accuracy: int = 5000
) -> DataFrame:
    """Return percentiles 1-99 as ``axis, percent, value``, with rank error <= ``n / accuracy``."""
    fractions_sql = (
        f"array({', '.join(f'{percent / 100}D' for percent in range(1, 100))})"
    )
    percentiles_df = drop_missing_coordinates(df, axes).agg(
        *[
            F.percentile_approx(a, F.expr(fractions_sql), accuracy).alias(a)
            for a in axes
        ]
    )
    return (
        percentiles_df.unpivot([], list(axes), "axis", "values")
        .select("axis", F.posexplode("values").alias("index", "value"))
        .select("axis", (F.col("index") + 1).alias("percent"), "value")
    )


def location_growth(df: DataFrame, axes: Sequence[str], time_col: str) -> DataFrame:
    """Return ``n_points`` and approximate daily and cumulative distinct locations per ``day``.

    Each day is reduced to one mergeable HyperLogLog sketch before the shuffle, so the cumulative
    union processes one row per calendar day, regardless of the size of the table.
    """
    daily_df = (
        drop_incomplete(drop_missing_coordinates(df, axes), [time_col])
        .groupBy(F.to_date(time_col).alias("day"))
        .agg(
            F.count("*").alias("n_points"),
            F.hll_sketch_agg(F.xxhash64(*axes), _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    cumulative_window = Window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_df.select(
        "day",
        "n_points",
        F.hll_sketch_estimate("sketch").alias("day_locations"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "total_locations"
        ),
    )
