"""Pareto layer assignment for groups that are too large for a single task.

Each layer depends on all preceding layers. Two strategies parallelize the work despite this.

*Strips* suit points near a rising diagonal. Each strip of ``x`` needs only the few layers that are
still open at its right edge, and these have almost no effect on those open at its left edge. All
strips therefore run in parallel, and a strip is recomputed only when the message from its neighbour
changes. This usually converges in two or three iterations, regardless of the number of strips
(Maleki et al., PPoPP 2014).

*Waves* suit widely scattered points. A grid of blocks is processed as a diagonal wavefront from the
best corner, so the number of steps grows with the square root of the number of points.

Both take the output of ``to_rank_space`` with each group's highest rank ``_top``, its ``_size``,
and its ``_reach``, the largest difference between a location's two ranks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orthant import settings
from orthant.kernels.layers import (
    OUTSIDE,
    POINT,
    RIGHT_EDGE,
    TOP_EDGE,
    assign_block_layers,
    assign_strip_layers,
)
from orthant.plans.joins import join_lookup, null_safe_join
from orthant.plans.tasks import map_cogroups, map_groups
from orthant.plans.workspace import checkpoint, checkpoint_and_count, new_scratch_path

# Blocks and strips are numbered from the best corner.
_BLOCK = ["_column", "_row"]


def layer_in_strips(spots: DataFrame, group: list[str]) -> DataFrame:
    """Add ``layer`` for groups whose ``_reach`` is at most half the per-task row limit."""
    strip_width = settings.task_rows(spots.sparkSession)
    spots = spots.withColumn("_strip", F.expr(f"(_top - _x) DIV {strip_width}"))
    strip_keys = [*group, "_strip"]
    # Each strip receives a message from its right neighbour (`heard` in the helpers below) with
    # the heights of the open layers and the number of closed layers.
    empty_messages_df = spots.selectExpr(
        *strip_keys, "array(0L) AS _open", "0L AS _closed"
    ).limit(0)
    messages_df, stale_df = empty_messages_df, spots
    while True:
        new_messages_df = checkpoint(
            map_cogroups(
                stale_df,
                messages_df,
                strip_keys,
                _build_next_strip_message,
                empty_messages_df.schema,
            )
        )
        changed_strips_df = (
            new_messages_df.drop("_closed")
            .subtract(messages_df.drop("_closed"))
            .select(*strip_keys)
        )
        changed_strips_df, n_changed = checkpoint_and_count(changed_strips_df)
        messages_df = checkpoint(
            null_safe_join(
                messages_df, new_messages_df, strip_keys, "anti"
            ).unionByName(new_messages_df)
        )
        if not n_changed:
            break
        stale_df = join_lookup(
            spots, changed_strips_df, strip_keys, "semi", at_most=n_changed
        )

    cumulative_closed = F.sum("_closed").over(
        Window.partitionBy(*group).orderBy("_strip")
    )
    closed_counts_df = messages_df.select(
        *strip_keys, cumulative_closed.alias("_closed")
    )
    messages_df = null_safe_join(
        messages_df.drop("_closed"), closed_counts_df, strip_keys, "inner"
    )
    schema = spots.schema.toNullable().add("layer", "long")
    return map_cogroups(spots, messages_df, strip_keys, _assign_strip_layers, schema)


def _compute_strip_layers(
    spots: pa.Table, heard: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    incoming_heights = heard["_open"].combine_chunks().flatten().to_numpy()
    return assign_strip_layers(
        spots["_x"].to_numpy(), spots["_y"].to_numpy(), incoming_heights
    )


def _build_next_strip_message(spots: pa.Table, heard: pa.Table) -> pa.Table:
    if not len(spots):
        return heard[:0]
    _, heights = _compute_strip_layers(spots, heard)
    # Layers at or above this height are closed: no location further left is high enough to join.
    is_open = heights < spots["_x"].to_numpy().min() + spots["_reach"][0].as_py()
    group = spots[:1].select(heard.column_names[:-3]).columns
    message = [
        [spots["_strip"][0].as_py() + 1],
        [heights[is_open]],
        [np.count_nonzero(~is_open)],
    ]
    return pa.table([*group, *message], schema=heard.schema)


def _assign_strip_layers(spots: pa.Table, heard: pa.Table) -> pa.Table:
    layers, _ = _compute_strip_layers(spots, heard)
    return spots.append_column(
        "layer", pa.array(layers + heard["_closed"].to_numpy().sum())
    )


def layer_in_waves(spots: DataFrame, group: list[str]) -> DataFrame:
    """Add ``layer``. Blocks are staged in Parquet partitioned by wave, so each reads only its own."""
    spark = spots.sparkSession
    block_keys = [*group, *_BLOCK]
    grid_df, n_waves = _find_coarsest_grid(spots, block_keys)
    initial_df = grid_df.withColumns(
        {"_kind": F.lit(POINT), "layer": F.lit(0).cast("bigint")}
    )
    staging_path = new_scratch_path(spark, "blocks")
    output_path = new_scratch_path(spark, "layers")
    waves_df = initial_df.withColumn("_wave", F.col("_column") + F.col("_row"))
    waves_df.repartition(*block_keys).write.partitionBy("_wave").parquet(staging_path)
    waves_df = spark.read.schema(waves_df.schema).parquet(staging_path)

    is_point = F.col("_kind") == POINT
    reader = spark.read.schema(initial_df.schema)
    edges_df = initial_df.limit(0)
    for wave in range(n_waves):
        wave_input_df = (
            waves_df.filter(F.col("_wave") == wave).drop("_wave").unionByName(edges_df)
        )
        _run_wavefront_step(wave_input_df, block_keys).write.parquet(
            f"{output_path}/_wave={wave}"
        )
        edges_df = reader.parquet(f"{output_path}/_wave={wave}").filter(~is_point)
    return reader.parquet(output_path).filter(is_point)


def _find_coarsest_grid(
    spots: DataFrame, block_keys: list[str]
) -> tuple[DataFrame, int]:
    """Refine the grid until each block fits in a task. Return the gridded rows and wave count."""
    max_task_rows = settings.task_rows(spots.sparkSession)
    # Uniformly distributed points would half fill the blocks of the initial grid. Blocks with a
    # side length of max_task_rows fit in a task for any distribution.
    side_length = F.sqrt(F.col("_size") * (max_task_rows / 2))
    while True:
        grid_df = spots.withColumn(
            "_side", F.greatest(F.floor(side_length), F.lit(max_task_rows))
        ).selectExpr(
            "*",
            "(_top - _x) DIV _side AS _column",
            "(_top - _y) DIV _side AS _row",
            "(_size - 1) DIV _side AS _last",
        )
        block_sizes_df = grid_df.groupBy(*block_keys, "_last").agg(
            F.count("*").alias("_spots")
        )
        max_block_size, max_block_index = block_sizes_df.agg(
            F.max("_spots"), F.max("_last")
        ).first()
        if max_block_size <= max_task_rows:
            return grid_df, 2 * max_block_index + 1
        side_length /= 2


def _run_wavefront_step(wave_input_df: DataFrame, block_keys: list[str]) -> DataFrame:
    """Assign layers within each block, and route its boundary rows to the neighbouring blocks."""
    kind = F.col("_kind")
    destination_cols = {
        "_column": F.col("_column") + kind.isin(RIGHT_EDGE, OUTSIDE).cast("int"),
        "_row": F.col("_row") + (kind == TOP_EDGE).cast("int"),
    }
    layered_df = map_groups(
        wave_input_df, block_keys, _assign_block_layers, wave_input_df.schema
    )
    return layered_df.withColumns(destination_cols).filter(
        "_column <= _last AND _row <= _last"
    )


def _assign_block_layers(table: pa.Table) -> pa.Table:
    kind = table["_kind"].to_numpy()
    n_outside = int(table["layer"].to_numpy()[kind == OUTSIDE].sum())
    x = table["_x"].to_numpy()
    y = table["_y"].to_numpy()
    layers, leftward_indices, downward_indices = assign_block_layers(
        x, y, kind, n_outside
    )

    point_indices = np.flatnonzero(kind == POINT)
    indices_by_kind = {
        POINT: point_indices,
        RIGHT_EDGE: leftward_indices,
        TOP_EDGE: downward_indices,
        OUTSIDE: [0],
    }
    output_indices = np.concatenate(list(indices_by_kind.values()))
    output_kinds = np.repeat(
        list(indices_by_kind), [len(indices) for indices in indices_by_kind.values()]
    ).astype(np.int32)
    # The single OUTSIDE row uses `layer` to store how many layers bypass the block to the left.
    layers = np.append(
        layers[output_indices[:-1]], n_outside + np.count_nonzero(kind == TOP_EDGE)
    )
    columns = dict(zip(table.column_names, table.take(output_indices).columns))
    return pa.table({**columns, "_kind": output_kinds, "layer": layers})
