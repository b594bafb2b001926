"""Run the passes over a union of query rows, which get results, and data rows, which supply values.

After the pass for an axis, only a row's slab matters on that axis. Data rows that are identical for
all later passes are therefore pre-aggregated before the next shuffle, and dropped if their values
cancel out, as the corners of a box within one slab do.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orthant.axes import axis_names
from orthant.kernels.sweep import pre_aggregate_rows
from orthant.plans.layout import SlabLayout
from orthant.plans.question import Question
from orthant.plans.slabs import append_slabs, with_slabs
from orthant.plans.tasks import CHUNK_ROWS, flat_map_groups


def run_stacked_passes(
    points: DataFrame, question: Question, layout: SlabLayout, query_flag_col: str
) -> DataFrame:
    """Return the totals of all passes for uncrowded rows with a non-null ``query_flag_col``."""
    first_slab_col = layout.cell[0]
    # The other slab IDs can be derived from the axes, so they are added after the first shuffle.
    df = with_slabs(points, {first_slab_col: layout.orders[first_slab_col]}).filter(
        ~layout.is_crowded()
    )
    for i, column in enumerate(layout.cell):
        df = _sweep_and_merge(
            layout.gather(df, column), question, layout, query_flag_col, i
        )
    return df


def _sweep_and_merge(
    df: DataFrame,
    question: Question,
    layout: SlabLayout,
    query_flag_col: str,
    axis_index: int,
) -> DataFrame:
    """Run the pass for one axis and emit only what the later passes need."""
    slab_cols = layout.cell
    slab_question = question.inside_slab(slab_cols, axis_index)
    missing_orders = {
        name: slabs for name, slabs in layout.orders.items() if name not in df.columns
    }
    remaining_axes = axis_names(question.axes[axis_index + 1 :])
    group_cols = [*question.by, *slab_cols, *remaining_axes]
    agg_specs = [(measure.value, measure.kind) for measure in question.measures]

    # Widen to bigint, since a pre-aggregated sum may overflow the input type.
    widened_sums = {
        name: F.col(name).cast("bigint") for name, kind in agg_specs if kind == "sum"
    }
    schema = slab_question.answer_schema(
        df.withColumns(widened_sums | dict.fromkeys(missing_orders, F.lit(0))), df
    )

    def aggregate_data_rows(slab: pa.Table) -> pa.Table:
        data_rows = slab.select([*group_cols, *dict(agg_specs)]).filter(
            slab[query_flag_col].is_null()
        )
        aggregated = pre_aggregate_rows(data_rows, group_cols, agg_specs)
        null_cols = dict.fromkeys(schema.names, pa.nulls(aggregated.num_rows))
        return pa.table(
            null_cols | dict(zip(aggregated.column_names, aggregated.columns))
        )

    def process_slab(slab: pa.Table) -> Iterator[pa.Table]:
        slab = append_slabs(slab, missing_orders)
        if remaining_axes:
            yield aggregate_data_rows(slab)
            # Arrow would otherwise retain the aggregation's working memory throughout the sweep.
            pa.default_memory_pool().release_unused()
        result = slab_question.answer(slab)
        # Filtering copies the rows, which may be wide, so it is done one chunk at a time.
        for start in range(0, result.num_rows, CHUNK_ROWS):
            chunk = result.slice(start, CHUNK_ROWS)
            yield chunk.filter(chunk[query_flag_col].is_valid())

    return slab_question.merge_found(
        flat_map_groups(df, [slab_cols[axis_index]], process_slab, schema)
    )
