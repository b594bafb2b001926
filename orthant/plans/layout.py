"""Choose how to range-partition the points of a dominance query into slabs."""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orthant import settings
from orthant.axes import Axis, normalize_axes
from orthant.plans.slabs import (
    SAMPLE_ROWS_PER_SLAB,
    RankSlabs,
    Slabs,
    SortKey,
    can_sample,
    filter_crowded_rows,
    sample_keys,
    target_slab_count,
    min_slab_count,
    with_slabs,
)

# A grid this small fits in any task.
_TRIVIAL_GRID_CELLS = 1024
# A grid that needs several tasks is only worthwhile with at least this many rows per cell.
_ROWS_PER_CELL = 8


@dataclass(frozen=True)
class SlabLayout:
    """The slabs of a table, keyed by the name of the column that will hold the slab ids.

    Normally there is one sort order per axis, and a row's slab ids identify its *cell* in a grid.
    With ``whole_groups`` there is a single sort order, which never splits a group across slabs.
    """

    orders: dict[str, Slabs]
    n_rows: int
    whole_groups: bool = False
    slabs_fit_task: bool = True
    grid_fits_task: bool = True

    @property
    def cell(self) -> list[str]:
        """The names of the slab id columns."""
        return list(self.orders)

    @property
    def n_cells(self) -> int:
        return math.prod(slabs.count for slabs in self.orders.values())

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the slab id columns listed in ``cell``."""
        return with_slabs(df, self.orders)

    def gather(self, located_df: DataFrame, slab_col: str) -> DataFrame:
        """Repartition by ``slab_col``, with one partition per slab."""
        return located_df.repartitionById(self.orders[slab_col].count, slab_col)

    def is_crowded(self) -> Column:
        """Return a predicate for rows at a location frequent enough to have dedicated slabs."""
        slab_col, slabs = next(iter(self.orders.items()))
        return slabs.is_crowded(slab_col)

    def locate_crowded(self, df: DataFrame) -> DataFrame:
        """Return only the rows at crowded locations, with their slab id columns."""
        return filter_crowded_rows(df, self.orders)


@dataclass(frozen=True)
class RankSlabLayout(SlabLayout):
    """A layout with any number of slabs, for distinct locations with precomputed ``ranks``."""

    orders: dict[str, RankSlabs]

    @property
    def ranks(self) -> dict[str, SortKey]:
        """The rank columns that define the slabs, each mapped to its sort key."""
        return {slabs.rank: slabs.key for slabs in self.orders.values()}

    def locate(self, df: DataFrame) -> DataFrame:
        slab_ids = {
            name: F.expr(f"{s.rank} DIV {s.width}") for name, s in self.orders.items()
        }
        return df.withColumns(slab_ids).drop(*self.ranks)

    def gather(self, located_df: DataFrame, slab_col: str) -> DataFrame:
        """Repartition by ``slab_col``, with several whole slabs per partition."""
        return located_df.repartition(
            target_slab_count(located_df.sparkSession, self.n_rows), slab_col
        )

    def is_crowded(self) -> Column:
        return F.lit(False)

    def locate_crowded(self, df: DataFrame) -> DataFrame:
        return self.locate(df).limit(0)


def axis_sort_keys(axes: Sequence[Axis], by: Sequence[str] = ()) -> list[SortKey]:
    """Return one sort key per axis, such that a row dominates another iff it follows it in all.

    Each key is a total order. Ties on an axis are broken by the other axes: in favour of the
    better row if a tie allows dominance, and against it if the axis is strict.
    """
    return [
        [
            *normalize_axes(by),
            axis,
            *[Axis(a.name, a.minimize != axis.strict) for a in axes if a != axis],
        ]
        for axis in axes
    ]


def choose_layout(
    points_df: DataFrame,
    axes: Sequence[Axis],
    by: Sequence[str],
    n_rows: int,
    slabs_must_fit: bool = False,
) -> SlabLayout:
    """Sample ``points_df``, which has ``n_rows`` rows, and choose a slab layout for it.

    More slabs mean smaller tasks but a larger grid. When the two conflict, the grid is kept much
    smaller than the table at the cost of oversized slabs, unless ``slabs_must_fit`` is set.
    """
    spark = points_df.sparkSession
    existing_cols = points_df.columns
    slab_cols = (
        f"_slab_{i}" for i in itertools.count() if f"_slab_{i}" not in existing_cols
    )
    group_key = normalize_axes(by)
    sort_keys = axis_sort_keys(axes, by)
    target_slabs = target_slab_count(spark, n_rows)
    min_slabs = min_slab_count(spark, n_rows)
    if slabs_must_fit and not can_sample(min_slabs):
        raise ValueError(
            f"{n_rows} rows need too many stored cuts; raise {settings.TASK_ROWS}"
        )
    if target_slabs == 1:
        return SlabLayout(
            {next(slab_cols): Slabs.single(group_key)}, n_rows, whole_groups=True
        )

    sample = sample_keys(
        points_df, sort_keys, n_rows, target_slabs * SAMPLE_ROWS_PER_SLAB
    )
    largest_group_fraction = _largest_group_fraction(sample, by)
    # Keep groups whole if the largest fits in a task and is at most one core's share of the rows.
    max_task_fraction = 1 / max(
        min_slabs, min(target_slabs, spark.sparkContext.defaultParallelism)
    )
    if largest_group_fraction <= max_task_fraction and can_sample(min_slabs):
        slabs = Slabs.from_sample(sample, group_key, target_slabs)
        return SlabLayout({next(slab_cols): slabs}, n_rows, whole_groups=True)

    def max_slabs_for_grid(n_cells: float) -> int:
        """Return the table's slab count at which its largest group spans ``n_cells`` cells."""
        side_length = max(n_cells, _TRIVIAL_GRID_CELLS) ** (1 / len(axes))
        return int(max(side_length, 2) / largest_group_fraction)

    task_rows = settings.task_rows(spark)
    n_slabs = max(
        min_slabs,
        min(target_slabs, max_slabs_for_grid(settings.broadcast_rows(spark) / 2)),
    )
    if not slabs_must_fit:
        max_cells = max(task_rows, largest_group_fraction * n_rows / _ROWS_PER_CELL)
        n_slabs = min(n_slabs, max_slabs_for_grid(max_cells))
    fit_flags = {
        "slabs_fit_task": n_slabs >= min_slabs,
        "grid_fits_task": n_slabs <= max_slabs_for_grid(task_rows),
    }
    sort_keys_by_col = dict(zip(slab_cols, sort_keys))
    if can_sample(n_slabs):
        sampled_slabs = {
            name: Slabs.from_sample(sample, key, n_slabs)
            for name, key in sort_keys_by_col.items()
        }
        return SlabLayout(sampled_slabs, n_rows, **fit_flags)
    slab_width = math.ceil(n_rows / n_slabs)
    rank_slabs = {
        name: RankSlabs(key, f"_rank{name}", slab_width, n_slabs)
        for name, key in sort_keys_by_col.items()
    }
    return RankSlabLayout(rank_slabs, n_rows, **fit_flags)


def _largest_group_fraction(sample: pa.Table, by: Sequence[str]) -> float:
    group_sizes = sample.group_by(list(by)).aggregate([([], "count_all")])["count_all"]
    return group_sizes.to_numpy().max() / sample.num_rows
