"""Tests for the error bounds of sketches and learned models, including on skewed and tied data."""

from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest

from orthant.models.approximate import count_bounds, count_estimates
from orthant.models.count_grid import CountGrid
from orthant.models.monotone import MonotoneClassifier
from orthant.operators.profiling import axis_percentiles, location_growth
from orthant.sources.generate import generate_points
from tests import guarantees
from tests.support import DISTRIBUTIONS, cloud, create_points_df

XY, XYZ = ["x", "y"], ["x", "y", "z"]
DISTRIBUTION_SIZE_CASES = [
    *[(shape, 4000) for shape in DISTRIBUTIONS],
    ("hot", 1),
    ("uniform", 60),
    ("hot", 60_000),
]


def create_points_df_with_nulls(spark, points):
    return create_points_df(spark, [*points, (None, *points[0][1:])])


@pytest.mark.parametrize(("shape", "n"), DISTRIBUTION_SIZE_CASES)
def test_count_bounds_are_tight_and_contain_exact_count(spark, shape, n):
    points = cloud(shape, n, 2)
    bounds = count_bounds(
        create_points_df_with_nulls(spark, points), XY, width=0.01
    ).collect()
    guarantees.assert_bounds_within_one_percent(bounds, points)


@pytest.mark.parametrize(("shape", "n"), DISTRIBUTION_SIZE_CASES)
def test_estimate_error_is_within_one_percent_of_row_count(spark, shape, n):
    points = cloud(shape, n, 3)
    estimates = count_estimates(
        create_points_df_with_nulls(spark, points), XYZ, error=0.01
    ).collect()
    guarantees.assert_estimates_within_one_percent(estimates, points)


@pytest.mark.parametrize(("shape", "n"), DISTRIBUTION_SIZE_CASES)
def test_saved_grid_predicts_held_out_points(spark, tmp_path, shape, n):
    points = cloud(shape, n, 3)
    held_out = cloud(shape, 500, 3, seed=1)
    CountGrid.fit(create_points_df_with_nulls(spark, points), XYZ, 48).save(
        spark, str(tmp_path / "model")
    )
    model = CountGrid.load(spark, str(tmp_path / "model"))
    predictions = model.predict(create_points_df_with_nulls(spark, held_out)).collect()
    guarantees.assert_predictions(predictions, held_out, points, mean_error=n / 100 + 1)


def test_saved_grid_is_under_one_megabyte(spark, tmp_path):
    points_df = generate_points(
        spark, 3_000_000, dict.fromkeys(XYZ, (-(2**31), 2**31)), seed=1
    )
    CountGrid.fit(points_df, XYZ, 48).save(spark, str(tmp_path / "model"))
    assert (
        sum(file.stat().st_size for file in (tmp_path / "model").iterdir()) < 1_000_000
    )


def test_rejects_grid_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="cells"):
        CountGrid.fit(create_points_df(spark, [], 3), XYZ, 1000)


@pytest.mark.parametrize(
    ("shape", "rule"),
    [
        ("uniform", lambda p, noise: sum(p) + 1500 * noise > 750),
        ("hot", lambda p, noise: p[1] >= 377),
        ("extremes", lambda p, noise: p[0] < 0),
        ("ties", lambda p, noise: noise > 0.5),
    ],
    ids=["noisy sum", "sharp threshold", "falling", "pure noise"],
)
def test_classifier_is_monotone_and_no_worse_than_any_threshold(
    spark, tmp_path, shape, rule
):
    noise = np.random.default_rng(0).random(3000)
    points = cloud(shape, 3000, 3)
    rows = [
        (*p, bool(rule(p, noise[i])) if i % 3 else None) for i, p in enumerate(points)
    ]
    df = spark.createDataFrame(
        [*rows, (None, 0, 0, True)], "x int, y int, z int, ok boolean"
    )
    MonotoneClassifier.fit(df, XYZ, "ok").save(spark, str(tmp_path / "model"))
    scored_df = MonotoneClassifier.load(spark, str(tmp_path / "model")).score(
        df.dropna(subset=XYZ)
    )
    guarantees.assert_monotone_and_no_worse_than_baseline(scored_df.collect(), rows)


def test_classifier_without_labels_returns_neutral_score(spark):
    df = spark.createDataFrame([(1, 2, 3, None)], "x int, y int, z int, ok boolean")
    assert MonotoneClassifier.fit(df, XYZ, "ok").score(df).first().score == 0.5


@pytest.mark.parametrize(
    ("shape", "n"), [("hot", 60_000), ("extremes", 60_000), ("uniform", 3)]
)
def test_percentiles_are_input_values_within_rank_tolerance(spark, shape, n):
    points = cloud(shape, n, 2)
    guarantees.assert_percentiles(
        axis_percentiles(create_points_df_with_nulls(spark, points), XY).collect(),
        points,
    )


def test_daily_and_cumulative_distinct_location_counts(spark):
    points = cloud("hot", 90_000, 2)
    times = [
        datetime(2025, 5, 1) + timedelta(hours=int(i**0.4)) for i in range(len(points))
    ]
    x, y = zip(*points, (None, 1), (1, 1))
    df = spark.createDataFrame(
        pa.table({"x": x, "y": y, "at": [*times, times[0], None]})
    )
    points_by_day = guarantees.group_by_first_column(
        (time.date(), *point) for time, point in zip(times, points)
    )
    guarantees.assert_location_growth(
        location_growth(df, XY, "at").collect(), points_by_day
    )
