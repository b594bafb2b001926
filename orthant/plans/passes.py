"""Compute dominance aggregates over a whole table without a pairwise self-join.

Every axis is range-partitioned into slabs of similar size. A dominator is never in a lower slab
than the row it dominates, so each dominating pair falls under exactly one of these cases:

* There is a first axis on which the two share a slab. The plan runs one *pass* per axis: rows are
  shuffled by that axis's slab, and the task that processes a slab handles these pairs.
* The dominator is in a higher slab on all axes. Its cell alone then determines dominance, and the
  pair is handled on a pre-aggregated grid of cell totals.

Rows are never replicated. A slab or a grid that is too large for one task is a smaller instance of
the same problem and is solved recursively.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orthant.functions.keys import quoted
from orthant.plans.joins import KeySample, join_lookup, union_all
from orthant.plans.layout import SlabLayout, RankSlabLayout, choose_layout
from orthant.plans.question import Question
from orthant.plans.ranking import with_ranks
from orthant.plans.slabs import min_slab_count
from orthant.plans.stacked import run_stacked_passes
from orthant.plans.tasks import map_groups
from orthant.plans.workspace import checkpoint, checkpoint_and_count

logger = logging.getLogger(__name__)


def solve(
    points: DataFrame, question: Question, n_rows: int, asks: str | None = None
) -> DataFrame:
    """Aggregate the dominators of each of the ``n_rows`` ``points`` into its ``total`` columns.

    :param asks: a column that is non-null for query rows. Other rows may be omitted from the result.
    """
    layout = choose_layout(points, question.axes, question.by, n_rows)
    logger.debug(
        "%d rows in %s slabs", n_rows, [s.count for s in layout.orders.values()]
    )
    if isinstance(layout, RankSlabLayout):
        return _aggregate_by_rank(points, question, layout)
    pruned_df = points.selectExpr(*map(quoted, question.columns))
    return _run_passes(points, pruned_df, question, layout, asks)


def _aggregate_by_rank(
    points: DataFrame, question: Question, layout: RankSlabLayout
) -> DataFrame:
    """Compute the aggregates per distinct location, then join them back to the input rows."""
    location_cols = question.location
    measures = question.measures
    locations_df = points.groupBy(*map(quoted, location_cols)).agg(
        *[m.aggregated(m.value) for m in measures]
    )
    ranked_df = with_ranks(checkpoint(locations_df), layout.ranks)
    totals_df = _run_passes(
        ranked_df, ranked_df, replace(question, per_location=()), layout
    )
    total_exprs = [f"{measure.total} AS {measure.found}" for measure in measures]
    lookup_df = totals_df.selectExpr(*map(quoted, location_cols), *total_exprs)
    return question.merge_found(
        join_lookup(question.merge_copies(points), lookup_df, location_cols)
    )


def _run_passes(
    points: DataFrame,
    pruned_df: DataFrame,
    question: Question,
    layout: SlabLayout,
    asks: str | None = None,
) -> DataFrame:
    slab_cols = layout.cell
    bucketed_df = layout.locate(points)
    if layout.whole_groups:
        return _sweep_partitions(
            layout.gather(bucketed_df, slab_cols[0]), question, slab_cols[0]
        ).drop(*slab_cols)
    if not layout.slabs_fit_task:
        return _run_nested_passes(bucketed_df, question, layout)

    if asks is None:
        swept_df = bucketed_df.filter(~layout.is_crowded())
        for i, column in enumerate(slab_cols):
            swept_df = _sweep_partitions(
                layout.gather(swept_df, column),
                question.inside_slab(slab_cols, i),
                column,
            )
    else:
        swept_df = run_stacked_passes(points, question, layout, asks)
    # Recomputing slab IDs from the key columns is cheaper than materializing full rows with them.
    grid = _grid_totals(layout.locate(pruned_df), question, layout)
    sample = KeySample.of(pruned_df, layout.n_rows)
    sample = sample._replace(rows=layout.locate(sample.rows))
    return _add_grid_totals(
        swept_df, layout.locate_crowded(points), grid, sample, question, layout
    )


def _run_nested_passes(
    bucketed_df: DataFrame, question: Question, layout: SlabLayout
) -> DataFrame:
    """Run the passes recursively for oversized slabs. All branches share checkpointed slab IDs."""
    slab_cols = layout.cell
    is_crowded = layout.is_crowded()
    bucketed_df, n_uncrowded = checkpoint_and_count(bucketed_df, ~is_crowded)
    swept_df = solve(
        bucketed_df.filter(~is_crowded), question.inside_slab(slab_cols, 0), n_uncrowded
    )
    for i in range(1, len(slab_cols)):
        swept_df = _aggregate_materialized(swept_df, question.inside_slab(slab_cols, i))
    grid = _grid_totals(bucketed_df, question, layout)
    sample = KeySample.of(bucketed_df, layout.n_rows)
    return _add_grid_totals(
        swept_df, bucketed_df.filter(is_crowded), grid, sample, question, layout
    )


def _add_grid_totals(
    spread: DataFrame,
    crowded_df: DataFrame,
    grid: DataFrame,
    sample: KeySample,
    question: Question,
    layout: SlabLayout,
) -> DataFrame:
    """Add the grid totals to the swept rows and to the hot-key rows that skipped the passes."""
    # A hot key has dedicated (crowded) slabs, so its rows only need the grid totals.
    combined_df = union_all([spread, question.merge_copies(crowded_df)])
    join_keys = [*question.by, *layout.cell]
    joined_df = join_lookup(
        combined_df, grid, join_keys, at_most=layout.n_cells, sample_from=sample
    )
    return question.merge_found(joined_df).drop(*layout.cell)


def _aggregate_materialized(rows: DataFrame, question: Question) -> DataFrame:
    """Checkpoint ``rows`` to avoid expensive recomputation, then run ``solve`` on them."""
    checkpointed_df, n_rows = checkpoint_and_count(rows)
    return solve(checkpointed_df, question, n_rows)


def _sweep_partitions(
    rows: DataFrame, question: Question, partition_col: str
) -> DataFrame:
    """Evaluate ``question`` per ``partition_col`` value, regardless of physical partitioning."""
    rows = question.merge_copies(rows)
    partials_df = map_groups(
        rows, [partition_col], question.answer, question.answer_schema(rows, rows)
    )
    return question.merge_found(partials_df)


def _grid_totals(
    bucketed_df: DataFrame, question: Question, layout: SlabLayout
) -> DataFrame:
    """Per group and cell, aggregate the cells that are higher on all axes into ``found`` columns.

    Cells with empty aggregates are dropped. Only groups that span several slabs have any remaining
    cells, so the result is no larger than the grid itself, regardless of the number of groups.
    """
    measures, by = question.measures, question.by
    cells_df = bucketed_df.groupBy(*by, *layout.cell).agg(
        *[m.aggregated(m.value) for m in measures]
    )
    grid_question = question.across_slabs(layout.cell)
    if not layout.grid_fits_task:
        grid = _aggregate_materialized(cells_df, grid_question)
    else:
        n_partitions = min_slab_count(bucketed_df.sparkSession, layout.n_rows)
        partition_id = F.pmod(F.xxhash64(F.lit(0), *by), F.lit(n_partitions))
        grid = _sweep_partitions(
            cells_df.withColumn("_piece", partition_id), grid_question, "_piece"
        )

    # Duplicates of a hot key are never compared in a pass, so their contribution is added here.
    grid = grid.withColumn(
        "_own", layout.is_crowded() if question.include_equal else F.lit(False)
    )
    found_cols = {
        m.found: F.expr(m.merge_sql(m.total, f"if(_own, {m.value}, NULL)"))
        for m in measures
    }
    non_empty = [
        f"{m.found} != 0" if m.kind == "sum" else f"{m.found} IS NOT NULL"
        for m in measures
    ]
    return (
        grid.withColumns(found_cols)
        .select(*by, *layout.cell, *found_cols)
        .filter(" OR ".join(non_empty))
    )
