"""Apply a change data capture (CDC) log to points and to the counts derived from them.

A change has the columns of a point plus ``change_id``, ``changed_at`` and a ``change_kind`` of
``upsert`` or ``delete``; other kinds are ignored. For each ``point_id``, only the latest change by
``changed_at`` and then ``change_id`` applies. It removes all rows with that ID, and an upsert then
inserts one row with the new values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orthant.axes import Axes, axis_names, drop_missing_coordinates, require_columns
from orthant.operators.audit import compare_counts
from orthant.operators.dominance import (
    aggregate_dominators,
    aggregate_locations,
    max_of,
    sum_of,
)
from orthant.plans.joins import join_lookup, union_all
from orthant.plans.two_tables import broadcast_row_threshold
from orthant.plans.workspace import checkpoint, checkpoint_and_count

UPSERT, DELETE = "upsert", "delete"
VERSION_COLUMNS = ("changed_at", "change_id", "change_kind")


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per ``point_id``, regardless of duplicates or arrival order."""
    require_columns(changes, ["point_id", *VERSION_COLUMNS])
    value_cols = [
        name for name in changes.columns if name not in ("point_id", *VERSION_COLUMNS)
    ]
    return (
        _filter_valid_changes(changes)
        .groupBy("point_id")
        .agg(F.max(F.struct(*VERSION_COLUMNS, *value_cols)).alias("_last"))
        .select("point_id", "_last.*")
    )


def _filter_valid_changes(changes: DataFrame) -> DataFrame:
    return changes.filter(
        F.col("change_kind").isin(UPSERT, DELETE) & F.col("point_id").isNotNull()
    )


def changed_ids(changes: DataFrame) -> DataFrame:
    """Return the distinct ``point_id`` values affected by ``changes``."""
    return _filter_valid_changes(changes).select("point_id").distinct()


def with_version_columns(points_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Add null version columns to ``points_df`` so that it can share a table with ``changes``."""
    null_cols = {
        name: F.lit(None).cast(changes.schema[name].dataType)
        for name in VERSION_COLUMNS
    }
    return points_df.withColumns(null_cols)


def merge_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge ``changes`` into points that have version columns (see ``with_version_columns``).

    The stored points are not shuffled if the change log is small. Changed rows keep the version of
    their change, and deleted rows remain as tombstones. As a result, a late-arriving older change
    never overwrites a newer one, and replaying a change is idempotent.
    """
    ids_df, n_ids = checkpoint_and_count(changed_ids(changes))
    unchanged_df = join_lookup(stored, ids_df, ["point_id"], "anti", at_most=n_ids)
    previous_df = join_lookup(
        _filter_valid_changes(stored), ids_df, ["point_id"], "semi", at_most=n_ids
    )
    latest_df = latest_changes(previous_df.unionByName(changes.select(*stored.columns)))
    return unchanged_df.unionByName(latest_df)


def drop_tombstones(stored: DataFrame) -> DataFrame:
    """Return merged rows without tombstones. ``change_id`` identifies a row's upsert, if any."""
    return stored.filter(~F.col("change_kind").eqNullSafe(DELETE)).drop(
        "changed_at", "change_kind"
    )


def build_before_after_rows(points_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Return all rows that exist before or after the changes, with 0/1 ``before``/``after`` flags."""
    ids_df = changed_ids(changes).withColumn("after", F.lit(0))
    existing_df = join_lookup(points_df, ids_df, ["point_id"]).fillna(1, ["after"])
    upserts_df = (
        latest_changes(changes)
        .filter(F.col("change_kind") == UPSERT)
        .select(*points_df.columns)
    )
    return existing_df.withColumn("before", F.lit(1)).unionByName(
        upserts_df.withColumns({"before": F.lit(0), "after": F.lit(1)})
    )


def compute_net_changes(points_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the rows that ``changes`` add or remove, with a ``delta`` of 1 or -1."""
    changed_df = build_before_after_rows(points_df, changes).filter("before != after")
    return changed_df.select(
        *points_df.columns, F.expr("after - before").alias("delta")
    )


def compute_change_impact(
    points_df: DataFrame, changes: DataFrame, axes: Axes, by: Sequence[str] = ()
) -> DataFrame:
    """Compare each ID's count after the changes (``actual``) with its count before (``expected``).

    Most rows exist in both snapshots, so both counts are computed in a single pass.
    """
    aggregates = {"_old": sum_of("before"), "_new": sum_of("after")}
    before_after_df = checkpoint(build_before_after_rows(points_df, changes))
    counts_df = aggregate_dominators(before_after_df, axes, aggregates, by=by)
    counts_df = checkpoint(counts_df.select("point_id", "before", "after", *aggregates))
    return compare_counts(
        counts_df.filter("after = 1").withColumnRenamed("_new", "greater_count"),
        counts_df.filter("before = 1").withColumnRenamed("_old", "greater_count"),
        "point_id",
    )


def update_counts(counts_df: DataFrame, deltas_df: DataFrame, axes: Axes) -> DataFrame:
    """Incrementally update per-location counts without rereading the source points.

    ``counts_df`` has ``n_points`` and ``greater_count`` per location, and ``deltas_df`` has a
    signed ``delta`` per row. Returns the locations that are non-empty afterwards, with both columns
    updated, plus ``old_count`` (null for new locations) and ``added_count`` (the net change in
    dominators).

    A small batch is broadcast, so the stored rows are scanned but never shuffled. A batch
    comparable in size to the stored table is unioned with it and aggregated in the same passes.
    """
    axis_cols = axis_names(axes)
    stored = counts_df.select(
        *axis_cols,
        F.col("n_points").alias("_stored"),
        F.col("greater_count").alias("old_count"),
    )
    net = (
        drop_missing_coordinates(deltas_df, axes)
        .groupBy(*axis_cols)
        .agg(F.sum("delta").alias("delta"))
    )
    net, n_changed = checkpoint_and_count(net)
    can_broadcast = n_changed <= broadcast_row_threshold(
        counts_df.sparkSession, stored.count()
    )
    merged_df = (_merge_small_batch if can_broadcast else _merge_large_batch)(
        stored, net, axes
    )
    return merged_df.select(
        *axis_cols,
        F.expr("coalesce(_stored, 0) + coalesce(delta, 0)").alias("n_points"),
        # New locations have no stored count, so start from the stored points that dominate them.
        F.expr("coalesce(old_count, _stored_above) + added_count").alias(
            "greater_count"
        ),
        "old_count",
        "added_count",
    ).filter("n_points > 0")


def _merge_small_batch(stored: DataFrame, net: DataFrame, axes: Axes) -> DataFrame:
    axis_cols = axis_names(axes)
    net_counts_df = aggregate_dominators(
        net, axes, {"_stored_above": sum_of("_stored")}, data=stored
    )
    combined_df = union_all(
        [net_counts_df, stored.join(F.broadcast(net), axis_cols, "semi")]
    )
    max_exprs = [
        F.max(name).alias(name) for name in combined_df.columns if name not in axis_cols
    ]
    changed_df = checkpoint(combined_df.groupBy(*axis_cols).agg(*max_exprs))
    all_locations_df = union_all(
        [stored.join(F.broadcast(net), axis_cols, "anti"), changed_df]
    )
    return aggregate_dominators(
        all_locations_df, axes, {"added_count": sum_of("delta")}, data=net
    )


def _merge_large_batch(stored: DataFrame, net: DataFrame, axes: Axes) -> DataFrame:
    stored_sum = sum_of("_stored")
    delta_sum = sum_of("delta")
    return aggregate_locations(
        union_all([stored, net]),
        axes,
        own={
            "_stored": stored_sum,
            "delta": delta_sum,
            "old_count": max_of("old_count"),
        },
        totals={"added_count": delta_sum, "_stored_above": stored_sum},
    )
