"""Approximate dominance counts from a bounded-size grid, without shuffling the input rows.

Each axis is split into roughly equal-frequency bins, using the same tie-free sort orders as the
exact operator. The grid stores the cumulative number of points in and above each cell. The cells
around a location bound its count, and interpolating between them gives an estimate. Because the
bins adapt to the data, neither skewed coordinates nor heavy ties increase the error.
"""

import io
import itertools
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from orthant.axes import Axes, axis_names, drop_missing_coordinates, resolve_axes
from orthant.plans.layout import axis_sort_keys
from orthant.plans.slabs import Slabs, sample_keys, slab_numbers
from orthant.plans.tasks import CHUNK_ROWS, map_tables
from orthant.sources.tables import read_record, write_record

# Limits the data collected during fitting and broadcast during prediction, at 8 bytes per cell.
MAX_CELLS = 2**21
_SAMPLE_ROWS_PER_BIN = 100
_MIN_SAMPLE_ROWS = 40_000


class _BinPosition(NamedTuple):
    """Each row's bin index on one axis, and the fraction of that bin at or below the row."""

    bins: np.ndarray
    passed: np.ndarray


class _Binning:
    """Groups each axis's fine-grained quantile steps into ``n_bins`` bins by their CDF midpoint."""

    def __init__(self, steps: list[Slabs], n_bins: int):
        self.steps = steps
        self.n_bins = n_bins
        self._of_step = [self._positions_of(axis_steps) for axis_steps in steps]

    def _positions_of(self, steps: Slabs) -> _BinPosition:
        step_mass = np.array(steps.shares)
        mass_below = np.cumsum(step_mass) - step_mass
        midpoints = np.maximum.accumulate(mass_below + step_mass / 2)
        bins = (midpoints * self.n_bins).astype(np.int32).clip(0, self.n_bins - 1)
        # Equal points don't dominate each other, so use the upper edge of a heavily tied step.
        step_offset = np.where(
            np.isin(np.arange(steps.count), steps.crowded), step_mass, step_mass / 2
        )
        bin_offset = mass_below + step_offset - mass_below[np.searchsorted(bins, bins)]
        bin_mass = np.bincount(bins, step_mass)[bins]
        fraction = np.divide(
            bin_offset, bin_mass, out=np.full(steps.count, 0.5), where=bin_mass > 0
        )
        return _BinPosition(bins, fraction.clip(0, 1))

    def add_columns(
        self,
        df: DataFrame,
        columns: Mapping[str, DataType],
        compute_fn: Callable[[list[_BinPosition]], list[np.ndarray]],
    ) -> DataFrame:
        """Add ``columns``, computed by ``compute_fn`` from each row's bin positions on all axes."""

        def append_columns(table: pa.Table) -> pa.Table:
            positions = [
                _BinPosition(lookup.bins[step_ids], lookup.passed[step_ids])
                for lookup, step_ids in zip(
                    self._of_step, slab_numbers(table, self.steps)
                )
            ]
            for name, values in zip(columns, compute_fn(positions)):
                table = table.append_column(name, pa.array(values))
            return table

        schema = StructType(
            [*df.schema, *itertools.starmap(StructField, columns.items())]
        )
        return map_tables(
            drop_missing_coordinates(df, self.steps[0].key),
            append_columns,
            schema,
            CHUNK_ROWS,
        )


@dataclass(frozen=True)
class CountGrid:
    """A fitted grid. ``above[i, j, ...]`` is the number of points in bins ``>= i, >= j, ...``."""

    binning: _Binning
    n_points: int
    above: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, axes: Axes, n_bins: int, steps_per_bin: int = 8
    ) -> "CountGrid":
        """Derive bin boundaries from a sample, then count all rows per cell in a single pass."""
        axes = resolve_axes(df, axes)
        if not 1 <= n_bins ** len(axes) <= MAX_CELLS:
            raise ValueError(
                f"{n_bins} bins on {len(axes)} axes exceed {MAX_CELLS} cells"
            )
        points_df = drop_missing_coordinates(df, axes).select(*axis_names(axes))
        n_points = points_df.count()
        sort_keys = axis_sort_keys(axes)
        sample_size = max(_MIN_SAMPLE_ROWS, n_bins * _SAMPLE_ROWS_PER_BIN)
        sample = sample_keys(points_df, sort_keys, n_points, sample_size)
        steps = [
            Slabs.from_sample(sample, key, n_bins * steps_per_bin) for key in sort_keys
        ]
        binning = _Binning(steps, n_bins)

        bin_cols = {f"_bin_{i}": IntegerType() for i in range(len(axes))}
        binned_df = binning.add_columns(
            points_df, bin_cols, lambda positions: [p.bins for p in positions]
        )
        histogram = binned_df.groupBy(*bin_cols).count().toArrow()
        above = np.zeros((n_bins + 1,) * len(axes), np.int64)
        above[tuple(histogram[name].to_numpy() for name in bin_cols)] = histogram[
            "count"
        ].to_numpy()
        for axis in range(len(axes)):
            above = np.flip(np.flip(above, axis).cumsum(axis), axis)
        return cls(binning, n_points, above)

    def predict(self, df: DataFrame, output_col: str = "predicted_count") -> DataFrame:
        """Add the estimated number of fitted points that dominate each row."""
        grid_bc = df.sparkSession.sparkContext.broadcast(self.above)
        n_points = self.n_points

        def interpolate(positions: list[_BinPosition]) -> list[np.ndarray]:
            estimate = 0
            for corner in itertools.product((0, 1), repeat=len(positions)):
                sides = list(zip(positions, corner))
                weight = math.prod(
                    p.passed if upper else 1 - p.passed for p, upper in sides
                )
                estimate += (
                    weight * grid_bc.value[tuple(p.bins + upper for p, upper in sides)]
                )
            return [estimate.clip(0, n_points)]

        return self.binning.add_columns(df, {output_col: DoubleType()}, interpolate)

    def bounds(self, df: DataFrame) -> DataFrame:
        """Add lower (``surely_above``) and upper (``possibly_above``) dominance count bounds.

        The upper bound includes every point that dominates or equals the row. Both bounds are exact
        for a freshly fitted grid, and accurate to seven significant digits for a loaded one.
        """
        grid_bc = df.sparkSession.sparkContext.broadcast(self.above)

        def lookup_bounds(positions: list[_BinPosition]) -> list[np.ndarray]:
            return [
                grid_bc.value[tuple(p.bins + upper for p in positions)]
                for upper in (1, 0)
            ]

        columns = dict.fromkeys(["surely_above", "possibly_above"], LongType())
        return self.binning.add_columns(df, columns, lookup_bounds)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the grid as a single-row Parquet table, using at most four bytes per cell."""
        buffer = io.BytesIO()
        np.savez_compressed(buffer, above=self.above.astype(np.float32))
        steps = [axis_steps.to_bytes() for axis_steps in self.binning.steps]
        write_record(
            spark, path, steps=steps, n_points=self.n_points, grid=buffer.getvalue()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CountGrid":
        """Load a grid written by ``save``."""
        record = read_record(spark, path)
        above = np.load(io.BytesIO(record.grid))["above"].astype(np.int64)
        binning = _Binning(
            [Slabs.from_bytes(steps) for steps in record.steps], len(above) - 1
        )
        return cls(binning, record.n_points, above)
