"""Range queries: points per box, boxes per point, neighbour counts and cumulative counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orthant.operators import grids, ranges
from orthant.operators.points import locations
from orthant.plans.workspace import checkpoint, new_scratch_path
from orthant.queries.definitions import LOCATIONS_2D, POINTS_2D, POINTS_3D, XY, XYZ
from orthant.sources.tables import read_table, write_table

# True when box b contains point d. Null bounds default to +/-3e9, outside the coordinate range.
_IN_RANGE_TEMPLATE = (
    "d.{0} >= coalesce(b.{0}_lo, -3e9) AND d.{0} < coalesce(b.{0}_hi, 3e9)"
)
_IN_BOX_2D = " AND ".join(map(_IN_RANGE_TEMPLATE.format, XY))
_IN_BOX_3D = " AND ".join(map(_IN_RANGE_TEMPLATE.format, XYZ))


def box_count_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points in each 2D box and sum their weights."""
    boxes, points = (
        read_table(spark, data_dir, table) for table in ("query_boxes", "points_2d")
    )
    measures = {"n_points": F.lit(1), "weight_sum": F.col("weight")}
    return ranges.box_totals(boxes, points, XY, measures)


BOX_COUNT_2D_SQL = f"""
WITH {POINTS_2D}
SELECT box_id, (SELECT count(*) FROM p d WHERE {_IN_BOX_2D}) AS n_points,
    (SELECT coalesce(sum(weight), 0)::BIGINT FROM p d WHERE {_IN_BOX_2D}) AS weight_sum
FROM query_boxes b
"""


def box_count_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points in each 3D box."""
    boxes, points = (
        read_table(spark, data_dir, table) for table in ("query_boxes", "points_3d")
    )
    return ranges.box_totals(boxes, points, XYZ, {"n_points": F.lit(1)})


BOX_COUNT_3D_SQL = f"""
WITH {POINTS_3D}
SELECT box_id, (SELECT count(*) FROM p d WHERE {_IN_BOX_3D}) AS n_points FROM query_boxes b
"""


def boxes_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the query boxes that contain each 2D location."""
    locations_df = checkpoint(
        locations(read_table(spark, data_dir, "points_2d"), XY).select(*XY)
    )
    return ranges.covering_count(
        locations_df, read_table(spark, data_dir, "query_boxes"), XY
    )


BOXES_PER_LOCATION_SQL = f"""
WITH {LOCATIONS_2D}
SELECT x, y, (SELECT count(*) FROM query_boxes b WHERE {_IN_BOX_2D}) AS n_boxes FROM l d
"""


def neighbour_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure local density by counting the other 2D points within 250 of each point on both axes."""
    return ranges.neighbour_count(
        read_table(spark, data_dir, "points_2d", "point_id", *XY), XY, 250
    )


NEIGHBOUR_COUNT_SQL = f"""
WITH {POINTS_2D}
SELECT point_id, x, y, (
    SELECT count(*) - 1 FROM p d
    WHERE d.x BETWEEN q.x::BIGINT - 250 AND q.x::BIGINT + 250
        AND d.y BETWEEN q.y::BIGINT - 250 AND q.y::BIGINT + 250
) AS n_neighbours
FROM p q
"""


def cumulative_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the joint cumulative distribution of the 2D points as a small lookup table."""
    points = read_table(spark, data_dir, "points_2d")
    grid = grids.cumulative_grid(points, *XY, range(-10000, 10001, 100))
    return write_table(grid, new_scratch_path(spark, "grid"))


CUMULATIVE_GRID_SQL = f"""
WITH {POINTS_2D}, nodes AS (SELECT range::INT FROM range(-10000, 10001, 100))
SELECT grid_x, grid_y,
    (SELECT count(*) FROM p WHERE x >= grid_x AND y >= grid_y) AS n_at_least,
    (SELECT count(*) FROM p WHERE x <= grid_x AND y <= grid_y) AS n_at_most
FROM nodes a(grid_x), nodes b(grid_y)
"""
