"""Ranks and running totals over a whole table or a huge group, with no single-task step.

A plain window function sorts each of its groups in one task. Here the order is cut into ranges,
each range is handled on its own, and what lies before it is added as an offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orthant.axes import (
    Axes,
    normalize_axes,
    axis_names,
    drop_missing_coordinates,
    require_columns,
    resolve_axes,
)
from orthant.functions.keys import quoted
from orthant.plans.joins import join_lookup, null_safe_join, union_all
from orthant.plans.ranking import OrderBy, rank_and_count
from orthant.plans.slabs import (
    Slabs,
    filter_crowded_rows,
    compute_slabs,
    target_slab_count,
    with_slabs,
)
from orthant.plans.workspace import checkpoint, checkpoint_and_count


def global_rank(df: DataFrame, order_by: OrderBy, name: str = "rank") -> DataFrame:
    """Add a zero-based row number in the given order. Tied rows get consecutive numbers."""
    return rank_and_count(df, order_by, name)[0]


def rank_axes(df: DataFrame, orders: Mapping[str, OrderBy]) -> DataFrame:
    """Add one ``global_rank`` per entry of ``orders``. A later order may use an earlier rank."""
    for name, order_by in orders.items():
        df = global_rank(df, order_by, name)
    return df


def dense_rank_axes(df: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Add ``<axis>_rank``, the number of distinct smaller values. This preserves dominance."""
    return _with_value_ranks(df, axes, F.col("_values_so_far") - 1)


def mean_rank_axes(df: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Add ``<axis>_rank``, the one-based rank, where tied rows get their average rank."""
    return _with_value_ranks(df, axes, F.col("_rows_so_far") - (F.col("_rows") - 1) / 2)


def _with_value_ranks(
    df: DataFrame, axes: Sequence[str], rank_expr: Column
) -> DataFrame:
    """Rank the distinct values of all axes together, then join the ranks back to the rows."""
    points_df = drop_missing_coordinates(df, axes)
    value_counts_df = points_df.groupingSets([[axis] for axis in axes], *axes).agg(
        F.grouping_id().alias("_axis"), F.count("*").alias("_rows")
    )
    sums = {"_values_so_far": F.lit(1), "_rows_so_far": F.col("_rows")}
    ranks_df, n_values = checkpoint_and_count(
        running_total(checkpoint(value_counts_df), axes, sums, ["_axis"])
    )
    ranked_df = points_df
    for axis in axes:
        lookup_df = ranks_df.filter(F.col(axis).isNotNull()).select(
            axis, rank_expr.alias(f"{axis}_rank")
        )
        ranked_df = join_lookup(
            ranked_df, lookup_df, [axis], at_most=n_values, sample_from=points_df
        )
    return ranked_df


def running_total(
    df: DataFrame, order_by: Axes, sums: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add a cumulative sum within each group for every entry of ``sums``, including tied rows.

    ``order_by`` lists numeric or temporal columns, each ascending unless it is an ``Axis`` with
    ``minimize``; nulls sort first. Null amounts count as 0. ``df`` is scanned several times.
    """
    order_axes = resolve_axes(df, order_by)
    require_columns(df, by)
    n_rows = df.count()
    sort_key = [*normalize_axes(by), *order_axes]
    (slabs,) = compute_slabs(
        df, [sort_key], n_rows, target_slab_count(df.sparkSession, n_rows)
    )
    amounts_df = df.withColumns(
        {name: F.coalesce(value, F.lit(0)) for name, value in sums.items()}
    )

    sort_cols = [
        F.desc_nulls_first(a.name) if a.minimize else F.asc(a.name) for a in order_axes
    ]
    slab_window = Window.partitionBy("_slab", *by).orderBy(*sort_cols)
    local_totals_df = (
        with_slabs(amounts_df, {"_slab": slabs})
        .filter(~slabs.is_crowded("_slab"))
        .repartitionById(slabs.count, "_slab")
        .withColumns({name: F.sum(name).over(slab_window) for name in sums})
    )
    # All rows in a crowded (hot-key) slab are tied, so their total is part of the slab's offset.
    crowded_df = filter_crowded_rows(df, {"_slab": slabs})

    offset_cols = {name: f"_offset_{i}" for i, name in enumerate(sums)}
    offsets_df = _slab_offsets(
        amounts_df.select(*axis_names(sort_key), *sums), slabs, by, offset_cols
    )
    joined_df = null_safe_join(
        union_all([local_totals_df, crowded_df]),
        F.broadcast(offsets_df),
        [*by, "_slab"],
        "left",
    )
    return joined_df.selectExpr(
        *map(quoted, df.columns),
        *[
            f"coalesce({quoted(name)}, 0) + coalesce({offset_col}, 0) AS {quoted(name)}"
            for name, offset_col in offset_cols.items()
        ],
    )


def _slab_offsets(
    amounts_df: DataFrame,
    slabs: Slabs,
    by: Sequence[str],
    offset_cols: Mapping[str, str],
) -> DataFrame:
    """Sum the preceding slabs for each group and slab, including the slab itself if crowded.

    Only one group can continue into a slab from an earlier one and have an offset there, so the
    result has at most one row per slab.
    """
    group_window = Window.partitionBy(*by).orderBy("_slab")
    is_crowded = slabs.is_crowded("_slab")
    offset_exprs = [
        (
            F.sum(name).over(group_window)
            - F.when(is_crowded, 0).otherwise(F.col(name))
        ).alias(offset_col)
        for name, offset_col in offset_cols.items()
    ]
    return (
        with_slabs(amounts_df, {"_slab": slabs})
        .groupBy(*by, "_slab")
        .agg(*[F.sum(name).alias(name) for name in offset_cols])
        .select(*by, "_slab", *offset_exprs)
        .filter(
            " OR ".join(f"{offset_col} != 0" for offset_col in offset_cols.values())
        )
    )


def running_count(
    queries: DataFrame,
    data: DataFrame,
    order_by: Axes,
    weight: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add to each query the ``running_count`` and ``running_weight`` of the preceding data rows.

    Data rows that tie with a query are included; other queries are never counted. Rows with a
    null in ``order_by`` are dropped from both inputs.
    """
    weighted_df = drop_missing_coordinates(data, order_by).select(
        *by,
        *axis_names(order_by),
        F.lit(1).alias("_one"),
        F.col(weight).alias("_weight"),
    )
    sums = {"running_count": F.col("_one"), "running_weight": F.col("_weight")}
    totals_df = running_total(
        union_all([drop_missing_coordinates(queries, order_by), weighted_df]),
        order_by,
        sums,
        by,
    )
    return totals_df.filter("_one IS NULL").drop("_one", "_weight")
