"""A persistent, bucketed index that serves many query batches without reshuffling the data."""

import json
import logging
import math
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orthant import settings
from orthant.axes import (
    Axes,
    Axis,
    drop_missing_coordinates,
    require_columns,
    resolve_axes,
    to_strict_axes,
)
from orthant.functions.keys import is_in_integers, quoted
from orthant.operators.counting import dominance_count
from orthant.operators.points import locations
from orthant.plans.joins import join_lookup, union_all
from orthant.plans.layout import SlabLayout, choose_layout
from orthant.plans.passes import solve
from orthant.plans.question import Measure, Question
from orthant.plans.slabs import Slabs, target_slab_count, with_slabs
from orthant.plans.tasks import map_cogroups
from orthant.plans.workspace import checkpoint, checkpoint_and_count
from orthant.sources import filesystem
from orthant.sources.bucketed import MAX_BUCKETS, read_bucketed, write_bucketed
from orthant.sources.tables import read_record, write_record, write_table

logger = logging.getLogger(__name__)

_POINTS = Measure(0, "sum")


class _SlabWorkload(NamedTuple):
    """The slabs a batch queries, per sort order, and whether each slab's queries fit in a task."""

    slabs: dict[str, list[int]]
    fit_tasks: bool


@dataclass(frozen=True)
class DominanceIndex:
    """The weighted locations of a table, stored once per pass and bucketed by that pass's slab.

    Only the queries are shuffled: each pass cogroups them with the stored slabs, and reads only the
    slabs that are queried. ``cells`` holds the total per grid cell, or is None if no group spans
    multiple slabs. ``above`` holds the precomputed point count above each of ``n_above`` cells. It
    is omitted if it would be larger than the data, in which case each batch computes these counts
    for the cells it queries.
    """

    question: Question
    orders: dict[str, Slabs]
    stored: dict[str, DataFrame]
    cells: DataFrame | None
    above: DataFrame | None
    n_above: int

    @classmethod
    def build(
        cls, path: str, data: DataFrame, axes: Axes, by: Sequence[str] = ()
    ) -> "DominanceIndex":
        """Index ``data`` under ``path`` unless a committed index exists, then open the index."""
        spark = data.sparkSession
        question = Question(resolve_axes(data, axes), list(by), [_POINTS])
        if _find_committed_folder(spark, path) is None:
            _write_index(f"{path}/{uuid.uuid4().hex}", data, question)
        index = cls.open(spark, path)
        if index.question != question:
            raise ValueError(f"{path} holds an index on other axes or groups")
        return index

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "DominanceIndex":
        """Open the index that ``build`` wrote under ``path``."""
        folder = _find_committed_folder(spark, path)
        if folder is None:
            raise FileNotFoundError(f"there is no finished index in {path}")
        metadata = read_record(spark, f"{folder}/layout")
        axes = [Axis(**axis) for axis in json.loads(metadata.axes)]
        orders = dict(zip(metadata.cell, map(Slabs.from_bytes, metadata.slabs)))
        schema = StructType.fromJson(json.loads(metadata.schema))
        bucketed_tables = {
            column: read_bucketed(
                spark, f"{folder}/by{column}", schema, column, _num_buckets(slabs)
            )
            for column, slabs in orders.items()
        }
        cells = None if metadata.whole_groups else spark.read.parquet(f"{folder}/cells")
        n_above = metadata.asDict().get("n_above", 0)
        above = spark.read.parquet(f"{folder}/above") if n_above else None
        question = Question(axes, json.loads(metadata.by), [_POINTS])
        return cls(question, orders, bucketed_tables, cells, above, n_above)

    def count(self, queries: DataFrame, name: str = "greater_count") -> DataFrame:
        """Compute the ``dominance_count`` of ``queries`` against the indexed data."""
        self._require_same_types(queries)
        slabbed_df = checkpoint(
            with_slabs(
                drop_missing_coordinates(queries, self.question.axes), self.orders
            )
        )
        workload = self._loads(slabbed_df)
        result = (
            self._answer(slabbed_df, workload)
            if workload.fit_tasks
            else self._answer_crowd(slabbed_df)
        )
        return result.select(
            *map(quoted, queries.columns), F.col(_POINTS.total).alias(name)
        )

    def _loads(self, slabbed_df: DataFrame) -> _SlabWorkload:
        assignments = slabbed_df.unpivot([], list(self.orders), "order", "slab")
        counts = (
            assignments.groupBy("order", "slab")
            .agg(F.count("*").alias("n_queries"))
            .collect()
        )
        max_task_rows = settings.task_rows(slabbed_df.sparkSession)
        return _SlabWorkload(
            {
                order: [row.slab for row in counts if row.order == order]
                for order in self.orders
            },
            fit_tasks=all(row.n_queries <= max_task_rows for row in counts),
        )

    def _answer(self, slabbed_df: DataFrame, workload: _SlabWorkload) -> DataFrame:
        """Add the ``total`` column to queries that have already been assigned to slabs."""
        question = self.question
        slab_columns = list(self.orders)
        result = slabbed_df
        for i, column in enumerate(slab_columns):
            slabs = self.stored[column].filter(
                is_in_integers(column, workload.slabs[column])
            )
            result = _query_slabs(
                result, slabs, column, question.inside_slab(slab_columns, i)
            )
        if self.cells is None:
            return result

        join_keys = [*question.by, *slab_columns]
        above, max_rows = self.above, self.n_above
        if above is None:
            query_cells, max_rows = checkpoint_and_count(
                slabbed_df.select(*join_keys).distinct()
            )
            above = self._count_in(
                query_cells, to_strict_axes(slab_columns), self.cells, _POINTS.found
            )
        joined = join_lookup(
            result, above, join_keys, at_most=max_rows, sample_from=slabbed_df
        )
        return question.merge_found(joined)

    def _answer_crowd(self, slabbed_df: DataFrame) -> DataFrame:
        """Like ``_answer``, but deduplicate by location first, for skew that overloads a slab."""
        axes = self.question.axes
        location = self.question.location
        slab_columns = list(self.orders)
        distinct_locations = checkpoint(
            slabbed_df.select(*location, *slab_columns).distinct()
        )
        workload = self._loads(distinct_locations)
        if workload.fit_tasks:
            counts = self._answer(distinct_locations, workload)
        else:
            logger.warning(
                "Too many queries fall into one slab; cutting new slabs for this batch"
            )
            counts = self._count_in(
                distinct_locations, axes, self.stored[slab_columns[0]], _POINTS.total
            )
        return join_lookup(
            slabbed_df, counts.select(*location, _POINTS.total), location
        )

    def _count_in(
        self, rows: DataFrame, axes: Axes, data: DataFrame, name: str
    ) -> DataFrame:
        """Run ``dominance_count`` against one of the index's tables, ignoring its bucketing."""
        by = self.question.by
        return dominance_count(
            rows, axes, data=data, by=by, weight=_POINTS.value, name=name
        )

    def _require_same_types(self, queries: DataFrame) -> None:
        location = self.question.location
        require_columns(queries, location)
        index_dtypes = next(iter(self.stored.values())).select(*location).dtypes
        if (query_dtypes := queries.select(*location).dtypes) != index_dtypes:
            raise TypeError(
                f"the index is on {index_dtypes}, but the queries have {query_dtypes}"
            )


def _write_index(folder: str, data: DataFrame, question: Question) -> None:
    axes, by = question.axes, question.by
    locations_df, n_locations = checkpoint_and_count(locations(data, axes, by))
    layout = choose_layout(locations_df, axes, by, n_locations, slabs_must_fit=True)
    slabbed_df = layout.locate(
        locations_df.withColumnRenamed("n_points", _POINTS.value)
    )
    for column, slabs in layout.orders.items():
        write_bucketed(slabbed_df, f"{folder}/by{column}", column, _num_buckets(slabs))
    n_above = 0
    if not layout.whole_groups:
        cells = slabbed_df.groupBy(*by, *layout.cell).agg(
            _POINTS.aggregated(_POINTS.value)
        )
        cells = write_table(cells, f"{folder}/cells")
        n_above = _write_cell_aggregates(f"{folder}/above", cells, question, layout)
    # Write the layout last, because it is the commit marker for the index.
    write_record(
        data.sparkSession,
        f"{folder}/layout",
        axes=json.dumps([asdict(axis) for axis in axes]),
        by=json.dumps(by),
        schema=slabbed_df.schema.toNullable().json(),
        cell=layout.cell,
        slabs=[slabs.to_bytes() for slabs in layout.orders.values()],
        whole_groups=layout.whole_groups,
        n_above=n_above,
    )


def _write_cell_aggregates(
    path: str, cells: DataFrame, question: Question, layout: SlabLayout
) -> int:
    """Write the point count above each grid cell, including empty cells, and return the cell count.

    Writes nothing and returns 0 if there are more such cells than locations.
    """
    by, slab_columns = question.by, layout.cell
    # A query is at most one slab below its group's data, and nothing lies above the top slab.
    slab_ranges = [
        F.sequence(F.min(c) - 1, F.max(c) - 1).alias(c) for c in slab_columns
    ]
    grid = cells.groupBy(*by).agg(*slab_ranges)
    n_cells = grid.agg(
        F.sum(math.prod(F.size(c).cast("double") for c in slab_columns))
    ).first()[0]
    if n_cells > layout.n_rows:
        return 0
    for column in slab_columns:
        grid = grid.withColumn(column, F.explode(column))
        if column == slab_columns[0] and n_cells > settings.task_rows(
            cells.sparkSession
        ):
            grid = grid.repartition(target_slab_count(cells.sparkSession, int(n_cells)))
    combined = union_all([grid.withColumn("_asks", F.lit(True)), cells])
    # A group has no more non-empty cells than grid cells, so the union has at most 2 * n_cells rows.
    totals = solve(
        combined, question.across_slabs(slab_columns), 2 * int(n_cells)
    ).filter("_asks")
    totals.select(
        *by, *slab_columns, F.col(_POINTS.total).alias(_POINTS.found)
    ).write.parquet(path)
    return int(n_cells)


def _query_slabs(
    queries: DataFrame, data: DataFrame, column: str, question: Question
) -> DataFrame:
    """Cogroup the queries with the indexed rows by slab, and evaluate ``question`` in each slab."""
    schema = question.answer_schema(queries, data)
    result = map_cogroups(queries, data, [column], question.answer_against, schema)
    return question.merge_found(result)


def _num_buckets(slabs: Slabs) -> int:
    return min(slabs.count, MAX_BUCKETS)


def _find_committed_folder(spark: SparkSession, path: str) -> str | None:
    markers = filesystem.matching(spark, path, "*/layout/_SUCCESS")
    return f"{path}/{markers[0].partition('/')[0]}" if markers else None
