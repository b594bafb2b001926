"""Incremental batch updates to stored points and dominance counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orthant.axes import drop_missing_coordinates
from orthant.jobs.stores import CountStore, PointStore
from orthant.operators.changes import compute_change_impact, compute_net_changes
from orthant.plans.workspace import new_scratch_path
from orthant.queries.definitions import (
    DOMINATES_2D,
    DOMINATES_3D,
    MERGED_2D,
    POINTS_2D,
    POINTS_3D,
    XY,
    XYZ,
)
from orthant.sources.tables import read_table


def apply_point_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Store the 2D points and merge the change log into them."""
    points, changes = _load_points_and_changes(spark, folder)
    store = PointStore.open(new_scratch_path(spark, "points"), points, changes)
    store.merge("corrections", changes)
    return store.read()


APPLY_POINT_CHANGES_SQL = f"WITH {MERGED_2D} FROM merged"


def refresh_counts_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Store the 2D dominance counts per location, then update them from the change log."""
    points, changes = _load_points_and_changes(spark, folder)
    store = CountStore.open(new_scratch_path(spark, "counts"), points, XY)
    store.update("corrections", compute_net_changes(points, changes))
    return store.read().drop("added_count")


REFRESH_COUNTS_AFTER_CHANGES_SQL = f"""
WITH {MERGED_2D},
l AS (
    SELECT x, y, count(*) AS n_points FROM merged WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM merged d WHERE {DOMINATES_2D}) AS greater_count,
    if(EXISTS (FROM points_2d d WHERE d.x = q.x AND d.y = q.y),
        (SELECT count(*) FROM points_2d d WHERE {DOMINATES_2D}), NULL) AS old_count
FROM l q
"""


def compare_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each point ID's dominance count within its dataset before and after the changes."""
    return compute_change_impact(
        *_load_points_and_changes(spark, folder), XY, ["dataset_id"]
    )


_COUNT_PER_ID = f"""
    SELECT point_id,
        max((SELECT count(*) FROM {{0}} d WHERE d.dataset_id = q.dataset_id AND {DOMINATES_2D}))
    FROM {{0}} q WHERE point_id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL GROUP BY point_id
"""
COMPARE_COUNTS_SQL = f"""
WITH {MERGED_2D}, {POINTS_2D}
SELECT point_id, actual, expected,
    CASE WHEN actual IS NULL THEN 'missing' WHEN expected IS NULL THEN 'extra'
         WHEN actual = expected THEN 'match' ELSE 'differs' END AS status
FROM ({_COUNT_PER_ID.format("merged")}) a(point_id, actual)
FULL JOIN ({_COUNT_PER_ID.format("p")}) e(point_id, expected) USING (point_id)
"""


def _load_points_and_changes(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    points = read_table(spark, folder, "points_2d", "point_id", *XY, "dataset_id")
    return points, read_table(spark, folder, "point_changes")


def append_day_counts_3d(spark: SparkSession, folder: str) -> DataFrame:
    """Store the counts of the historical 3D points, then load the latest day incrementally."""
    points = drop_missing_coordinates(read_table(spark, folder, "points_3d"), XYZ)
    day = F.to_date("recorded_at")
    latest_day = points.agg(F.max(day)).first()[0]
    in_batch = F.coalesce(day == F.lit(latest_day), F.lit(False))
    store = CountStore.open(
        new_scratch_path(spark, "counts"), points.filter(~in_batch), XYZ
    )
    store.add(f"day-{latest_day}", points.filter(in_batch))
    is_new = F.col("old_count").isNull().alias("is_new")
    return store.read().select(*XYZ, is_new, "n_points", "added_count", "greater_count")


APPEND_DAY_COUNTS_3D_SQL = f"""
WITH {POINTS_3D},
marked AS (
    SELECT *, coalesce(recorded_at::DATE = max(recorded_at::DATE) OVER (), false) AS in_batch FROM p
),
l AS (SELECT x, y, z, bool_and(in_batch) AS is_new, count(*) AS n_points FROM marked GROUP BY ALL)
SELECT *, (SELECT count(*) FROM marked d WHERE in_batch AND {DOMINATES_3D}) AS added_count,
    (SELECT count(*) FROM p d WHERE {DOMINATES_3D}) AS greater_count
FROM l q
"""
