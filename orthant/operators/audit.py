"""Validate dominance counts by brute-force recomputation and by reconciling results on ID."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orthant.axes import Axes, axis_names, drop_missing_coordinates, resolve_axes
from orthant.kernels.pairs import count_for_probes
from orthant.kernels.ranks import rank_table
from orthant.plans.joins import join_lookup, union_all
from orthant.plans.portions import BatchedRows
from orthant.plans.tasks import CHUNK_ROWS, map_tables

PROBES_PER_PASS = 1000


class Probes:
    """A small set of locations to compare against every row of a table.

    This shares no counting logic with ``dominance_count``, so it serves as an independent check.
    The table is not shuffled and pairs are aggregated within each task, but the cost is
    O(probes * rows).
    """

    def __init__(self, probes_df: DataFrame, axes: Axes):
        self.axes = resolve_axes(probes_df, axes)
        locations_df = (
            drop_missing_coordinates(probes_df, axes)
            .select(*axis_names(axes))
            .distinct()
        )
        self._schema = locations_df.schema
        self._places = BatchedRows(locations_df, PROBES_PER_PASS)

    def __len__(self) -> int:
        return self._places.n_rows

    def count_in(
        self,
        data_df: DataFrame,
        split_by: Sequence[str] = (),
        weight_col: str | None = None,
    ) -> DataFrame:
        """Return the nonzero ``greater_count`` per probe location and ``split_by`` group."""
        axes, axis_cols = self.axes, axis_names(self.axes)
        weight = (
            (F.lit(1) if weight_col is None else F.col(weight_col))
            .cast("bigint")
            .alias("_weight")
        )
        points_df = drop_missing_coordinates(data_df, axes).select(
            *axis_cols, *split_by, weight
        )
        group_fields = [points_df.schema[name] for name in split_by]
        schema = StructType([*self._schema, *group_fields]).add("_count", "long")

        def count_probe_batch(probe_batch: pa.Table) -> DataFrame:
            def count_chunk(table: pa.Table) -> pa.Table:
                group_ids, _ = rank_table(table, [], split_by)
                table = table.take(np.argsort(group_ids))
                group_starts = np.unique(np.sort(group_ids), return_index=True)[1]
                counts = count_for_probes(
                    table, probe_batch, axes, "_weight", group_starts
                )
                probe_idx, group_idx = np.nonzero(counts)
                group_keys = [
                    table[name].take(group_starts[group_idx]) for name in split_by
                ]
                columns = [
                    *probe_batch.take(probe_idx).columns,
                    *group_keys,
                    counts[probe_idx, group_idx],
                ]
                return pa.table(columns, names=schema.names)

            return map_tables(points_df, count_chunk, schema, CHUNK_ROWS)

        partial_counts_df = self._places.map(count_probe_batch)
        return partial_counts_df.groupBy(*axis_cols, *split_by).agg(
            F.sum("_count").alias("greater_count")
        )


def pairwise_count(probes_df: DataFrame, axes: Axes, data_df: DataFrame) -> DataFrame:
    """Add ``greater_count`` to each probe by comparing it with every row of ``data_df``."""
    probes = Probes(probes_df, axes)
    counts_df = probes.count_in(data_df)
    joined_df = join_lookup(
        drop_missing_coordinates(probes_df, axes),
        counts_df,
        axis_names(axes),
        at_most=len(probes),
    )
    return joined_df.fillna(0, ["greater_count"])


def compare_counts(
    actual_df: DataFrame,
    expected_df: DataFrame,
    id_col: str,
    count_col: str = "greater_count",
) -> DataFrame:
    """Reconcile two results by ID, with a ``status`` of match, differs, missing or extra.

    Duplicate IDs are resolved to their maximum count. Rows with a null ID can't be matched and
    are dropped.
    """
    side_dfs = [
        df.select(id_col, F.col(count_col).alias(name))
        for name, df in (("actual", actual_df), ("expected", expected_df))
    ]
    status = (
        F.when(F.col("actual").isNull(), "missing")
        .when(F.col("expected").isNull(), "extra")
        .when(F.col("actual") == F.col("expected"), "match")
        .otherwise("differs")
    )
    return (
        union_all(side_dfs)
        .filter(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(F.max("actual").alias("actual"), F.max("expected").alias("expected"))
        .withColumn("status", status)
    )
