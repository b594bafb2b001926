"""Exact rank statistics, computed without a cross join or a single global sort."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orthant.axes import Axes, axis_names, drop_missing_coordinates, to_strict_axes
from orthant.operators.counting import location_counts
from orthant.operators.dominance import aggregate_dominators, sum_of
from orthant.operators.ordering import mean_rank_axes
from orthant.operators.points import count_points
from orthant.plans.joins import join_lookup, union_all


def kendall_tau(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute Kendall's ``tau_b`` and the concordant, discordant and tied pair counts per group.

    Concordant pairs come from strict dominance counts, and tied pairs from value counts. All
    remaining pairs are discordant.
    """
    counts_df = location_counts(df, to_strict_axes([x, y]), by)
    n_points = F.col("n_points")

    def count_ties(axis: str, output_col: str) -> DataFrame:
        return count_points(df, [x, y], [*by, axis]).select(
            *by, _count_pairs(n_points).alias(output_col)
        )

    pair_counts_df = counts_df.select(
        *by,
        n_points,
        (n_points * F.col("greater_count")).alias("concordant"),
        _count_pairs(n_points).alias("tied_both"),
    )
    count_cols = ("n_points", "concordant", "tied_x", "tied_y", "tied_both")
    totals_df = (
        union_all([pair_counts_df, count_ties(x, "tied_x"), count_ties(y, "tied_y")])
        .groupBy(*by)
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols])
    )
    concordant, tied_x, tied_y, tied_both = map(F.col, count_cols[1:])
    discordant = _count_pairs(n_points) - concordant - tied_x - tied_y + tied_both
    denominator = F.sqrt(
        (_count_pairs(n_points) - tied_x).cast("double")
        * (_count_pairs(n_points) - tied_y)
    )
    return totals_df.select(
        *by,
        n_points,
        concordant,
        discordant.alias("discordant"),
        tied_x,
        tied_y,
        F.try_divide(concordant - discordant, denominator).alias("tau_b"),
    )


def _count_pairs(n: Column) -> Column:
    """Return n * (n - 1) / 2, halving the even factor first to avoid intermediate overflow."""
    return F.shiftright(n, 1) * (n - 1 + n % 2)


def spearman_rho(df: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Compute Spearman's ``rho`` per ``axis_pair``; null if an axis is constant or has no values."""
    ranked_df = mean_rank_axes(df.select(*axes), axes)

    def correlate(x: str, y: str) -> Column:
        x_rank = F.col(f"{x}_rank")
        y_rank = F.col(f"{y}_rank")
        has_variance = (F.min(x_rank) < F.max(x_rank)) & (F.min(y_rank) < F.max(y_rank))
        rho = F.try_divide(
            F.covar_pop(x_rank, y_rank), F.stddev_pop(x_rank) * F.stddev_pop(y_rank)
        )
        return F.struct(
            F.lit(x + y).alias("axis_pair"),
            F.count("*").alias("n_points"),
            F.when(has_variance, rho).alias("rho"),
        )

    correlations = F.array(
        *itertools.starmap(correlate, itertools.combinations(axes, 2))
    )
    return ranked_df.agg(correlations.alias("pairs")).select(F.inline("pairs"))


def distribution_drift(
    points_df: DataFrame, queries_df: DataFrame, axes: Axes, by: Sequence[str]
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov ``distance`` between two joint distributions, per group.

    At every row of either input, this compares the fractions of points and of queries that dominate
    or equal it, and takes the maximum difference. Groups missing from either input are omitted.
    """

    def tag_source(df: DataFrame, is_point: int) -> DataFrame:
        flags = F.lit(is_point).alias("_point"), F.lit(1 - is_point).alias("_query")
        return drop_missing_coordinates(df, axes).select(*by, *axis_names(axes), *flags)

    combined_df = tag_source(points_df, 1).unionByName(tag_source(queries_df, 0))
    group_sizes_df = (
        combined_df.groupBy(*by)
        .agg(F.sum("_point").alias("n_points"), F.sum("_query").alias("n_queries"))
        .filter("n_points > 0 AND n_queries > 0")
    )
    aggregates = {"_points_above": sum_of("_point"), "_queries_above": sum_of("_query")}
    counts_df = aggregate_dominators(
        combined_df, axes, aggregates, by=by, include_equal=True
    )
    abs_diff = F.expr("abs(_points_above / n_points - _queries_above / n_queries)")
    return (
        join_lookup(counts_df, group_sizes_df, by, "inner", sample_from=combined_df)
        .groupBy(*group_sizes_df.columns)
        .agg(F.max(abs_diff).alias("distance"))
    )
