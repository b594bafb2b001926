"""Helpers for validating the result of each built-in query against its input tables."""

import inspect
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from orthant.sources.generate import COARSE_BOUNDS_3D, DEFAULT_BOUNDS_2D
from tests import guarantees
from tests.brute_force import greedy_picks, strictest_cutoffs
from tests.guarantees import group_by_first_column
from tests.support import to_multiset

_NON_NULL_POINTS_2D = "points_2d WHERE x IS NOT NULL AND y IS NOT NULL"
_NOT_NULL_PREDICATE_3D = "x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL"


def get_reference_sql(query) -> str | None:
    """Return the reference SQL for a query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def assert_matches_reference(spark, query, input_dir: Path):
    """Validate a query against its reference SQL, falling back to the ``NonSqlChecks`` method of the same name."""
    result_df = query(spark, str(input_dir))
    with duckdb.connect() as database:
        for table_path in input_dir.glob("*.parquet"):
            database.read_parquet(str(table_path)).create_view(table_path.stem)
        if sql := get_reference_sql(query):
            _assert_tables_equal(
                result_df.toArrow(), database.sql(sql).to_arrow_table()
            )
        else:
            getattr(NonSqlChecks(database), query.__name__)(result_df.collect())


def _assert_tables_equal(actual, expected):
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    sort_keys = [(name, "ascending") for name in actual.column_names]
    for actual_col, expected_col in zip(
        actual.sort_by(sort_keys).columns, expected.sort_by(sort_keys).columns
    ):
        if actual_col.type == "double":
            assert actual_col.is_null() == expected_col.is_null()
            expected_values = pytest.approx(
                expected_col.drop_null().to_pylist(), rel=1e-10, nan_ok=True
            )
            assert actual_col.drop_null().to_pylist() == expected_values
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist()


class NonSqlChecks:
    """Brute-force or error-bound checks, one for each query that has no reference SQL."""

    def __init__(self, database):
        self.database = database

    def _rows(self, sql):
        return self.database.sql(sql).fetchall()

    def _plane(self, columns="x, y"):
        return self._rows(f"SELECT {columns} FROM {_NON_NULL_POINTS_2D}")

    def _space(self, columns="x, y, z"):
        return self._rows(
            f"SELECT {columns} FROM points_3d WHERE {_NOT_NULL_PREDICATE_3D}"
        )

    def pareto_layers_2d(self, actual):
        guarantees.assert_layers(
            actual, group_by_first_column(self._plane("dataset_id, x, y"))
        )

    def longest_chain(self, actual):
        guarantees.assert_longest_chains(
            actual, group_by_first_column(self._plane("dataset_id, x, y"))
        )

    def cutoff_curves_2d(self, actual):
        assert to_multiset(actual) == to_multiset(
            strictest_cutoffs(self._plane(), [1, 10, 50, 90])
        )

    def approx_skyline_2d(self, actual):
        guarantees.assert_approx_skylines(
            actual, group_by_first_column(self._plane("dataset_id, x, y")), 200
        )

    def hypervolume_3d(self, actual):
        ranges = self._rows(
            "SELECT dataset_id, x_lo, x_hi, y_lo, y_hi, z_lo, z_hi FROM datasets "
            "WHERE x_lo < x_hi AND y_lo < y_hi AND z_lo < z_hi"
        )
        points_by_dataset = group_by_first_column(self._space("dataset_id, x, y, z"))
        guarantees.assert_hypervolumes(
            actual, points_by_dataset, {row[0]: row[1:] for row in ranges}
        )

    def representative_skyline(self, actual):
        assert to_multiset(actual) == to_multiset(greedy_picks(self._space(), 10))

    def approx_axis_quantiles(self, actual):
        guarantees.assert_percentiles(actual, self._plane())

    def approx_distinct_locations(self, actual):
        points_by_day = group_by_first_column(self._plane("recorded_at::DATE, x, y"))
        points_by_day.pop(None, None)
        guarantees.assert_location_growth(actual, points_by_day)

    def approx_count_bounds_2d(self, actual):
        guarantees.assert_bounds_within_one_percent(actual, self._plane())

    def approx_dominance_count_3d(self, actual):
        guarantees.assert_estimates_within_one_percent(actual, self._space())

    def learned_count_estimator_3d(self, actual):
        queries = self._rows(
            f"SELECT DISTINCT x, y, z FROM queries_3d WHERE {_NOT_NULL_PREDICATE_3D}"
        )
        points = self._space()
        guarantees.assert_predictions(
            actual, queries, points, mean_error=len(points) / 100
        )

    def monotone_classifier_3d(self, actual):
        rows = self._space("x, y, z, accepted")
        labeled_counts = Counter(row[:3] for row in rows if row[3] is not None)
        distinct_points = {row[:3] for row in rows}
        assert to_multiset(row[:4] for row in actual) == to_multiset(
            (*point, labeled_counts[point]) for point in distinct_points
        )
        guarantees.assert_monotone_and_no_worse_than_baseline(actual, rows)

    def generate_points_2d(self, actual):
        guarantees.assert_uniform_points(
            actual, len(self._rows("SELECT 1 FROM points_2d")), DEFAULT_BOUNDS_2D
        )

    def generate_points_3d(self, actual):
        n_points = len(self._rows("SELECT 1 FROM points_3d"))
        guarantees.assert_uniform_points(actual, n_points, COARSE_BOUNDS_3D)
