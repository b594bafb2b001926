"""Shared test helpers for generating data, configuring sessions and comparing results."""

import random
from collections import Counter
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orthant import build_session, settings

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def start_session(base_dir, config=None) -> SparkSession:
    """Start a local session with its checkpoint and warehouse directories under ``base_dir``."""
    defaults = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
    }
    session = build_session("orthant-tests", "local[*]", defaults | (config or {}))
    session.sparkContext.setLogLevel("ERROR")
    return session


@contextmanager
def configured(spark, values):
    """Override session config within a ``with`` block and restore it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def override_size_limits(spark, task_rows, broadcast_rows):
    limits = {settings.TASK_ROWS: task_rows, settings.BROADCAST_ROWS: broadcast_rows}
    return configured(spark, limits)


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset of tuples for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the formatted physical plan as a string."""
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


DISTRIBUTIONS = ("uniform", "ties", "rising", "falling", "hot", "extremes")


def cloud(distribution: str, n: int, n_axes: int, seed: int = 0) -> list[tuple]:
    """Generate ``n`` integer points from one of the ``DISTRIBUTIONS``."""
    rng = random.Random(seed)

    def sample_point() -> tuple:
        coords = [rng.randrange(-1000, 1000) for _ in range(n_axes)]
        match distribution:
            case "ties":
                return tuple(value % 4 for value in coords)
            case "rising":
                return tuple(coords[0] + rng.randrange(30) for _ in coords)
            case "falling":
                return (*coords[1:], rng.randrange(30) - sum(coords[1:]))
            case "hot":
                return rng.choice([(0,) * n_axes, (0, *coords[1:]), tuple(coords)])
            case "extremes":
                return tuple(
                    rng.choice([INT_MIN, INT_MAX, v, v, v, v, v * 2**21])
                    for v in coords
                )
        return tuple(coords)

    return [sample_point() for _ in range(n)]


def create_points_df(spark, points, n_axes: int | None = None) -> DataFrame:
    """Create a DataFrame of points with integer columns x, y[, z]."""
    return _create_df(
        spark, points, dict.fromkeys("xyz"[: n_axes or len(points[0])], pa.int32())
    )


def create_point_clouds_df(spark, clouds: dict[str, list]) -> DataFrame:
    """Combine several point clouds into one DataFrame, labeled by the ``shape`` column."""
    rows = [
        (distribution, *point)
        for distribution, points in clouds.items()
        for point in points
    ]
    axis_types = dict.fromkeys("xyz"[: len(rows[0]) - 1], pa.int32())
    return _create_df(spark, rows, {"shape": pa.string(), **axis_types})


def _create_df(spark, rows, column_types: dict) -> DataFrame:
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def generate_all_distributions(n: int, n_axes: int) -> dict[str, list]:
    return {
        distribution: cloud(distribution, n, n_axes) for distribution in DISTRIBUTIONS
    }
