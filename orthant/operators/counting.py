"""Dominance counts and the operators derived directly from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orthant.axes import (
    Axes,
    normalize_axes,
    axis_names,
    reverse_axes,
    require_int_axes,
    to_strict_axes,
)
from orthant.operators.dominance import (
    aggregate_dominators,
    aggregate_locations,
    count_of,
    max_of,
    min_of,
    sum_of,
)
from orthant.operators.ordering import running_total
from orthant.operators.points import count_points
from orthant.plans.joins import join_lookup
from orthant.plans.workspace import checkpoint


def dominance_count(
    rows: DataFrame,
    axes: Axes,
    *,
    data: DataFrame | None = None,
    by: Sequence[str] = (),
    weight: str | None = None,
    include_equal: bool = False,
    may_broadcast: bool = True,
    name: str = "greater_count",
) -> DataFrame:
    """Add a column with the exact number of rows that dominate each row.

    Duplicates of a dominator are each counted; rows with the same coordinates as the row itself are
    excluded unless ``include_equal`` is set. ``weight`` names an integer column holding the number
    of points each row represents. For the other options, see ``aggregate_dominators``.
    """
    return aggregate_dominators(
        rows,
        axes,
        {name: count_of(weight)},
        data=data,
        by=by,
        include_equal=include_equal,
        may_broadcast=may_broadcast,
    )


def location_counts(
    rows: DataFrame,
    axes: Axes,
    by: Sequence[str] = (),
    *,
    weight: str | None = None,
    name: str = "greater_count",
) -> DataFrame:
    """Return one row per group and location, with ``n_points`` and its dominance count."""
    point_count = count_of(weight)
    return aggregate_locations(
        rows, axes, own={"n_points": point_count}, totals={name: point_count}, by=by
    )


def dominance_count_and_size(
    rows: DataFrame, axes: Axes, by: Sequence[str]
) -> DataFrame:
    """Add ``greater_count`` within each group, and the group size as ``n_points``."""
    counts_df = dominance_count(rows, axes, by=by)
    return join_lookup(counts_df, count_points(rows, axes, by), by, sample_from=rows)


def dominance_share(rows: DataFrame, axes: Axes, by: Sequence[str]) -> DataFrame:
    """Add ``greater_count`` within each group, and its ratio to group size as ``greater_share``."""
    counts_df = dominance_count_and_size(rows, axes, by)
    return counts_df.withColumn(
        "greater_share", F.expr("greater_count / n_points")
    ).drop("n_points")


def strict_and_weak_counts(rows: DataFrame, axes: Axes) -> DataFrame:
    """Count, per location, the points that are better, and at least as good, on every axis."""
    locations_df = checkpoint(
        location_counts(rows, to_strict_axes(axes), name="strict_count")
    )
    return dominance_count(
        locations_df, axes, weight="n_points", include_equal=True, name="weak_count"
    )


def dominance_profile(rows: DataFrame, x: str, y: str) -> DataFrame:
    """Count the greater, smaller, equal, upper-left and lower-right points for each location.

    Only one dominance count is needed: the points that sort after a location by (x, y) are the
    greater and lower-right ones, and those after it by (y, x) are the greater and upper-left ones.
    """
    locations_df = location_counts(rows, [x, y])
    for name, sort_cols in (("_up_to_xy", [x, y]), ("_up_to_yx", [y, x])):
        locations_df = running_total(
            checkpoint(locations_df), sort_cols, {name: F.col("n_points")}
        )
    not_greater_count = count_points(rows, [x, y]).first().n_points - F.col(
        "greater_count"
    )
    upper_left_count = not_greater_count - F.col("_up_to_yx")
    return locations_df.select(
        x,
        y,
        "greater_count",
        (F.col("_up_to_xy") - upper_left_count - F.col("n_points")).alias(
            "smaller_count"
        ),
        F.col("n_points").alias("equal_count"),
        upper_left_count.alias("upper_left_count"),
        (not_greater_count - F.col("_up_to_xy")).alias("lower_right_count"),
    )


def dominator_weights(rows: DataFrame, axes: Axes, weight: str) -> DataFrame:
    """Return each location's dominator count and the sum, min and max of their ``weight``."""
    aggregates = {
        "greater_count": count_of(),
        f"{weight}_sum": sum_of(weight),
        f"{weight}_min": min_of(weight),
        f"{weight}_max": max_of(weight),
    }
    return aggregate_locations(rows, axes, own={}, totals=aggregates)


def nearest_dominator(rows: DataFrame, x: str, y: str) -> DataFrame:
    """Return each location's nearest dominating location and the distance to it as ``gap``.

    The gap is the Manhattan distance, so the nearest dominator is the one with the smallest x + y.
    Ties are broken by the smaller x.
    """
    require_int_axes(rows, [x, y])
    x_bigint = F.col(x).cast("bigint")
    y_bigint = F.col(y).cast("bigint")
    # Pack (x + y, x) into one sort key. It needs 65 bits, so use a decimal.
    packed_key = (x_bigint + y_bigint).cast("decimal(10,0)") * 2**32 + (
        x_bigint + 2**31
    )
    nearest_df = aggregate_locations(
        rows, [x, y], own={}, totals={"_code": min_of(packed_key)}
    )

    low_bits = F.pmod("_code", F.lit(2**32)).cast("bigint")
    next_sum = F.call_function("div", F.col("_code") - low_bits, F.lit(2**32))
    next_x = low_bits - 2**31
    return nearest_df.select(
        x,
        y,
        next_x.cast("int").alias(f"next_{x}"),
        (next_sum - next_x).cast("int").alias(f"next_{y}"),
        (next_sum - x_bigint - y_bigint).alias("gap"),
    )


def count_histogram(counts_df: DataFrame, weight: str | None = None) -> DataFrame:
    """Summarise ``greater_count`` by ``band``, the bit length of the count (0 for 0)."""
    count = F.col("greater_count")
    row_weight = F.lit(1) if weight is None else F.col(weight)
    band = F.when(count == 0, 0).otherwise(F.length(F.bin(count)))
    return counts_df.groupBy(band.alias("band")).agg(
        F.sum(row_weight).alias("n_points"),
        F.min(count).alias("min_count"),
        F.max(count).alias("max_count"),
        F.sum(count * row_weight).alias("n_pairs"),
    )


def top_dominating(rows: DataFrame, axes: Axes, k: int) -> DataFrame:
    """Return the ``k`` locations that dominate the most points; better coordinates break ties."""
    counts_df = location_counts(rows, reverse_axes(axes), name="smaller_count")
    sort_cols = [
        F.desc("smaller_count"),
        *[axis.best_first() for axis in normalize_axes(axes)],
    ]
    rank = F.row_number().over(Window.orderBy(*sort_cols)).alias("place")
    top_k_df = counts_df.orderBy(*sort_cols).limit(k)
    return top_k_df.select(rank, *axis_names(axes), "n_points", "smaller_count")


def label_conflicts(rows: DataFrame, axes: Axes, label: str) -> DataFrame:
    """Add ``n_conflicts``, the number of rows whose boolean ``label`` contradicts each row's.

    A conflict is a rejected row that is at least as good as an accepted row on every axis. Each
    pair counts for both rows, so the labels with the most conflicts should be reviewed first.
    Rows with a null label are dropped.
    """
    accepted_df = rows.filter(F.col(label))
    rejected_df = rows.filter(~F.col(label))

    def count_conflicts(
        df: DataFrame, directed_axes: Axes, opposite_df: DataFrame
    ) -> DataFrame:
        aggregates = {"n_conflicts": count_of()}
        return aggregate_dominators(
            df, directed_axes, aggregates, data=opposite_df, include_equal=True
        )

    return count_conflicts(accepted_df, axes, rejected_df).union(
        count_conflicts(rejected_df, reverse_axes(axes), accepted_df)
    )
