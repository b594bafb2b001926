"""The specification of a dominance query and the intermediate columns used to evaluate it."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from orthant.axes import Axis, axis_names, to_strict_axes
from orthant.functions.keys import quoted
from orthant.kernels.sweep import compute_dominator_aggregates

AggregateKind = Literal["sum", "min", "max"]

_MERGE_SQL = {
    "sum": "coalesce({}, 0L) + coalesce({}, 0L)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


class Measure(NamedTuple):
    """An aggregate's columns: input ``value``, partial result ``found`` and running ``total``."""

    number: int
    kind: AggregateKind

    @property
    def value(self) -> str:
        return f"_value_{self.number}"

    @property
    def found(self) -> str:
        return f"_found_{self.number}"

    @property
    def total(self) -> str:
        return f"_total_{self.number}"

    def aggregated(self, column: str) -> Column:
        """Return an expression that aggregates ``column`` and keeps its name."""
        return F.expr(f"{self.kind}({column}) AS {column}")

    def merge_sql(self, left: str, right: str) -> str:
        """Return SQL that combines two partial aggregates, either of which may be null."""
        return _MERGE_SQL[self.kind].format(left, right)


@dataclass(frozen=True)
class Question:
    """A query that aggregates ``measures`` over each row's dominators on ``axes``, per ``by`` group.

    If ``per_location`` measures are given, rows at the same location are pre-aggregated with them.
    """

    axes: Sequence[Axis]
    by: Sequence[str]
    measures: Sequence[Measure]
    include_equal: bool = False
    per_location: Sequence[Measure] = ()

    @property
    def location(self) -> list[str]:
        """The columns that identify a row's location: its group keys and its axes."""
        return [*self.by, *axis_names(self.axes)]

    @property
    def columns(self) -> list[str]:
        """The input columns required to evaluate the query."""
        return [*self.location, *[measure.value for measure in self.measures]]

    def inside_slab(self, slab_cols: Sequence[str], axis_index: int) -> "Question":
        """Return the subquery for dominators that first share a row's slab on ``axis_index``."""
        by = [*self.by, slab_cols[axis_index]]
        if axis_index == 0:
            return Question(
                self.axes, by, self.measures, self.include_equal, self.per_location
            )
        return Question(
            [*to_strict_axes(slab_cols[:axis_index]), *self.axes[axis_index:]],
            by,
            self.measures,
        )

    def across_slabs(self, slab_cols: Sequence[str]) -> "Question":
        """Return the subquery for dominators that are in a higher slab on every axis."""
        return Question(to_strict_axes(slab_cols), self.by, self.measures)

    def answer(self, table: pa.Table) -> pa.Table:
        """Evaluate the query on an in-memory table and append the ``found`` columns."""
        return self._with_found(table, table, None)

    def answer_against(self, queries: pa.Table, counted: pa.Table) -> pa.Table:
        """Append the ``found`` columns to ``queries``, aggregating only the rows of ``counted``."""
        # Arrow tables on the driver and in a task label the same instants with different time zones.
        location_schema = pa.schema(
            [(name, counted[name].type) for name in self.location]
        )
        query_locations = queries.select(self.location).cast(location_schema)
        combined = pa.concat_tables(
            [query_locations, counted], promote_options="default"
        )
        return self._with_found(queries, combined, len(queries))

    def _with_found(
        self, queries: pa.Table, table: pa.Table, n_queries: int | None
    ) -> pa.Table:
        agg_specs = [(measure.value, measure.kind) for measure in self.measures]
        columns = compute_dominator_aggregates(
            table, self.axes, self.by, agg_specs, self.include_equal, n_queries
        )
        for measure, column in zip(self.measures, columns):
            queries = queries.append_column(measure.found, column)
        return queries

    def answer_schema(self, query_df: DataFrame, counted: DataFrame) -> StructType:
        """Return the schema of ``query_df`` plus ``found`` columns for the values in ``counted``."""
        schema = StructType(list(query_df.schema))
        for measure in self.measures:
            value_type = counted.schema[measure.value].dataType
            schema.add(
                measure.found, LongType() if measure.kind == "sum" else value_type
            )
        return schema

    def merge_found(self, df: DataFrame) -> DataFrame:
        """Merge the ``found`` columns into the ``total`` columns, creating them if missing."""
        input_cols = df.columns
        replaced_cols = {name for m in self.measures for name in (m.found, m.total)}
        total_exprs = [
            f"{m.merge_sql(m.found, m.total if m.total in input_cols else 'NULL')} AS {m.total}"
            for m in self.measures
        ]
        return df.selectExpr(
            *[quoted(name) for name in input_cols if name not in replaced_cols],
            *total_exprs,
        )

    def merge_copies(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per location if ``per_location`` is set, otherwise return ``df``."""
        if not self.per_location:
            return df
        value_cols = {measure.value for measure in self.per_location}
        group_cols = [quoted(name) for name in df.columns if name not in value_cols]
        return df.groupBy(*group_cols).agg(
            *[m.aggregated(m.value) for m in self.per_location]
        )
