"""Dynamic and reverse skyline queries, based on per-axis distances to a target."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orthant import settings
from orthant.axes import Axis, drop_missing_coordinates, require_int_axes
from orthant.kernels.fronts import closest_matches, possible_admirers
from orthant.operators.points import locations
from orthant.operators.ranges import box_totals
from orthant.operators.skyline import skyline
from orthant.plans.portions import BatchedRows
from orthant.plans.tasks import map_tables
from orthant.plans.workspace import checkpoint

_TARGETS_PER_PASS = 10_000


def best_matches(
    targets_df: DataFrame, df: DataFrame, axes: Sequence[str], target_id_col: str
) -> DataFrame:
    """Return each target's dynamic skyline: the locations not dominated in per-axis distance to it.

    The result contains ``target_id_col`` (which must be unique per target), the location, its
    distances ``d<axis>`` and ``n_points``. Targets are broadcast in bounded batches, and each task
    emits only the local skyline of each chunk.
    """
    candidates_df = _find_candidate_pairs(
        targets_df, df, axes, target_id_col, closest_matches
    )
    return skyline(
        candidates_df,
        [Axis(f"d{axis}", minimize=True) for axis in axes],
        [target_id_col],
    )


def reverse_matches(
    targets_df: DataFrame, df: DataFrame, x: str, y: str, target_id_col: str
) -> DataFrame:
    """Return each target's reverse skyline: the locations whose ``best_matches`` would include it.

    A location qualifies if no other location is at least as close to it as the target on both axes
    and strictly closer on one. The output schema matches ``best_matches``. Nearly all locations are
    pruned within each chunk. Each remaining candidate must be the only location in the box that is
    centred on it and extends to the target, excluding the corners.
    """
    candidates_df = checkpoint(
        _find_candidate_pairs(targets_df, df, [x, y], target_id_col, possible_admirers)
    )
    # A box without its corners is the union of two boxes, each shrunk along one axis.
    boxes_df = candidates_df.withColumn(
        "_trimmed", F.explode(F.array(F.lit(x), F.lit(y)))
    )
    box_cols = {"_box": F.struct("*")}
    for axis in (x, y):
        radius = F.col(f"d{axis}") - (F.col("_trimmed") == axis).cast("int")
        box_cols |= {
            f"{axis}_lo": F.col(axis) - radius,
            f"{axis}_hi": F.col(axis) + radius + 1,
        }
    locations_df = checkpoint(locations(df, [x, y]))
    box_counts_df = box_totals(
        boxes_df.withColumns(box_cols),
        locations_df,
        [x, y],
        {"_held": F.lit(1)},
        "_box",
    )
    by_candidate = box_counts_df.select("_box.*", "_held").groupBy(
        *candidates_df.columns
    )
    return (
        by_candidate.agg(F.max("_held").alias("_held"))
        .filter("_held <= 1")
        .drop("_held")
    )


def _find_candidate_pairs(
    targets_df: DataFrame,
    df: DataFrame,
    axes: Sequence[str],
    target_id_col: str,
    filter_fn: Callable[[np.ndarray, np.ndarray], Iterator[np.ndarray]],
) -> DataFrame:
    """Return the (target, location) pairs that pass ``filter_fn`` in any chunk of ``df``."""
    require_int_axes(targets_df, axes)
    require_int_axes(df, axes)
    distance_cols = [f"d{axis}" for axis in axes]
    points_df = drop_missing_coordinates(df, axes).select(*axes)
    extra_fields = [
        StructField(name, LongType()) for name in (*distance_cols, "n_points")
    ]
    schema = StructType(
        [targets_df.schema[target_id_col], *points_df.schema, *extra_fields]
    )

    def match_target_batch(target_batch: pa.Table) -> DataFrame:
        def match_chunk(table: pa.Table) -> pa.Table:
            point_counts = table.group_by(list(axes)).aggregate([([], "count_all")])
            coords = _coordinates(point_counts, axes)
            target_coords = _coordinates(target_batch, axes)
            matches = list(filter_fn(coords, target_coords))
            target_idx = np.repeat(
                np.arange(len(matches)), [len(indices) for indices in matches]
            )
            location_idx = np.concatenate([np.empty(0, np.int64), *matches])
            matched = point_counts.take(location_idx)
            columns = [
                target_batch[target_id_col].take(target_idx),
                *[matched[axis] for axis in axes],
                *np.abs(coords[location_idx] - target_coords[target_idx]).T,
                matched["count_all"],
            ]
            return pa.table(columns, names=schema.names)

        return map_tables(
            points_df, match_chunk, schema, settings.task_rows(df.sparkSession)
        )

    valid_targets_df = drop_missing_coordinates(targets_df, axes).select(
        target_id_col, *axes
    )
    return (
        BatchedRows(valid_targets_df, _TARGETS_PER_PASS)
        .map(match_target_batch)
        .groupBy(target_id_col, *axes, *distance_cols)
        .agg(F.sum("n_points").alias("n_points"))
    )


def _coordinates(table: pa.Table, axes: Sequence[str]) -> np.ndarray:
    return np.column_stack([table[axis].to_numpy().astype(np.int64) for axis in axes])
