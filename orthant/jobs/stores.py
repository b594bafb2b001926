"""Incrementally maintained tables of points and dominance counts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orthant.axes import Axes, axis_names
from orthant.operators.changes import (
    latest_changes,
    drop_tombstones,
    merge_changes,
    with_version_columns,
    update_counts,
)
from orthant.operators.counting import location_counts
from orthant.sources.versioned import INITIAL_LOAD_LABEL, SnapshotTable, UpsertTable


@dataclass(frozen=True)
class PointStore:
    """A table of points maintained by merging change logs.

    Merges are idempotent: already committed labels are skipped and replayed changes are no-ops.
    """

    table: UpsertTable

    @classmethod
    def open(cls, path: str, points: DataFrame, changes: DataFrame) -> "PointStore":
        """Open the store at ``path``, loading ``points`` if new. ``changes`` only supplies types."""
        initial = with_version_columns(points, changes)
        table = UpsertTable(points.sparkSession, path, initial.schema, merge_changes)
        table.fill(initial)
        return cls(table)

    def merge(self, label: str, changes: DataFrame) -> bool:
        """Merge a change log and rewrite the table. Return False if ``label`` is a duplicate."""
        return self.table.rewrite(label, lambda: changes)

    def record(self, label: str, changes: DataFrame) -> bool:
        """Like ``merge``, but defer the rewrite to amortise it over frequent small change logs."""
        return self.table.commit(label, lambda: changes)

    def read(self) -> DataFrame:
        """Return the current points, each with the ``change_id`` that produced it, if any."""
        return drop_tombstones(self.table.read())

    def read_changed(self) -> DataFrame:
        """Return only the points upserted by a change, which is much cheaper than a full read."""
        return drop_tombstones(latest_changes(self.table.read_unmerged()))


@dataclass(frozen=True)
class CountStore:
    """Dominance counts per location, updated incrementally without rescanning the points.

    In addition to ``n_points`` and ``greater_count``, each row records the effect of the latest
    update in ``old_count`` (null for a new location) and ``added_count``.
    """

    table: SnapshotTable
    axes: Axes

    @classmethod
    def open(cls, path: str, points: DataFrame, axes: Axes) -> "CountStore":
        """Open the store at ``path``, initialising it with the counts of ``points`` if new."""
        count_cols = ("n_points", "greater_count", "old_count", "added_count")
        axis_fields = [points.schema[name] for name in axis_names(axes)]
        schema = StructType(
            [*axis_fields, *[StructField(name, LongType()) for name in count_cols]]
        )
        table = SnapshotTable(points.sparkSession, path, schema)
        defaults = {
            "old_count": F.lit(None).cast("bigint"),
            "added_count": F.col("greater_count"),
        }
        table.commit(
            INITIAL_LOAD_LABEL,
            lambda: location_counts(points, axes).withColumns(defaults),
        )
        return cls(table, axes)

    def update(self, label: str, deltas: DataFrame) -> bool:
        """Apply inserts (``delta`` 1) and deletes (-1), unless ``label`` is already committed."""
        return self.table.commit(
            label, lambda: update_counts(self.read(), deltas, self.axes)
        )

    def add(self, label: str, points: DataFrame) -> bool:
        """Insert a batch of points, unless ``label`` is already committed."""
        return self.update(label, points.withColumn("delta", F.lit(1)))

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self.table.read()
