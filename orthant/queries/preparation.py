"""Preprocessing queries for dominance counts: cleaning, profiling, ranking and join keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orthant.axes import reverse_axes, drop_missing_coordinates
from orthant.functions.lines import SIZE_FORMAT
from orthant.operators import ordering, points, profiling
from orthant.operators.buckets import range_buckets
from orthant.queries.definitions import (
    LOCATIONS_2D,
    LOCATIONS_3D,
    POINTS_2D,
    POINTS_3D,
    XY,
    XYZ,
)
from orthant.sources.tables import read_table


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop 2D rows with a null in any column and return the remaining ids and coordinates."""
    complete_rows = points.drop_incomplete(read_table(spark, data_dir, "points_2d"))
    return points.as_points(complete_rows, "point_id", XY)


DROP_INCOMPLETE_SQL = (
    "SELECT point_id, x, y FROM points_2d WHERE COLUMNS(*) IS NOT NULL"
)


def as_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map orders to the standard point schema, with order date as x and total price as y."""
    orders = read_table(spark, data_dir, "orders")
    return points.as_points(orders, "o_orderkey", ["o_orderdate", "o_totalprice"])


AS_POINTS_SQL = (
    "SELECT o_orderkey AS point_id, o_orderdate AS x, o_totalprice AS y FROM orders"
)


def count_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the 2D points with non-null coordinates and add the report's header line."""
    count_df = points.count_points(read_table(spark, data_dir, "points_2d"), XY)
    return count_df.withColumn("summary", F.format_string(SIZE_FORMAT, "n_points"))


COUNT_POINTS_SQL = f"""
WITH {POINTS_2D} SELECT count(*) AS n_points, 'Number of elements: ' || count(*) AS summary FROM p
"""


def sum_per_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the weights of the 2D rows, grouped by point id and coordinates."""
    return points.sum_per_point(
        read_table(spark, data_dir, "points_2d"), ["point_id", *XY], "weight"
    )


SUM_PER_POINT_SQL = f"""
WITH {POINTS_2D}
SELECT point_id, x, y, count(*) AS n_parts, coalesce(sum(weight), 0)::BIGINT AS total
FROM p WHERE point_id IS NOT NULL GROUP BY ALL
"""


def tag_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the 2D query points and data points, tagging each row with its role."""
    queries = read_table(spark, data_dir, "queries_2d").select(
        F.col("query_id").alias("id"), *XY
    )
    points_df = read_table(spark, data_dir, "points_2d").select(
        F.col("point_id").alias("id"), *XY
    )
    return points.tag_roles(queries, points_df)


TAG_ROLES_SQL = """
SELECT 'Q' AS role, query_id AS id, x, y FROM queries_2d
UNION ALL SELECT 'D', point_id, x, y FROM points_2d
"""


def profile_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row counts, coordinate ranges and out-of-bounds count of each 2D dataset."""
    bound_cols = ("x_lo", "x_hi", "y_lo", "y_hi")
    datasets = read_table(
        spark, data_dir, "datasets", "dataset_id", "dataset_name", *bound_cols
    )
    points_df = read_table(spark, data_dir, "points_2d")
    return profiling.profile_groups(points_df, datasets, XY, "dataset_id").drop(
        *bound_cols
    )


PROFILE_DATASETS_SQL = """
SELECT dataset_id, dataset_name, count(*) AS n_rows, count(*) FILTER (usable) AS n_points,
    count(DISTINCT (x, y)) FILTER (usable) AS n_locations,
    min(x) FILTER (usable) AS x_min, max(x) FILTER (usable) AS x_max,
    min(y) FILTER (usable) AS y_min, max(y) FILTER (usable) AS y_max,
    count(*) FILTER (usable AND (x < x_lo OR x >= x_hi OR y < y_lo OR y >= y_hi)) AS n_outside
FROM (SELECT *, x IS NOT NULL AND y IS NOT NULL AS usable FROM points_2d)
LEFT JOIN datasets USING (dataset_id) GROUP BY ALL
"""


def id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that map to multiple 3D locations, which makes results keyed by id ambiguous."""
    return profiling.id_conflicts(
        read_table(spark, data_dir, "points_3d"), "point_id", XYZ
    )


ID_CONFLICTS_SQL = f"""
WITH {POINTS_3D}
SELECT point_id, x, y, z, count(*) AS n_rows, count(*) OVER (PARTITION BY point_id) AS n_locations
FROM p WHERE point_id IS NOT NULL GROUP BY point_id, x, y, z QUALIFY n_locations > 1
"""


def global_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each 2D point a zero-based global rank, ordered by x, y and id."""
    points_df = drop_missing_coordinates(
        read_table(spark, data_dir, "points_2d", "point_id", *XY), XY
    )
    ranked = ordering.global_rank(points_df, [*XY, F.asc_nulls_last("point_id")])
    return ranked.select("rank", *points_df.columns)


GLOBAL_RANK_SQL = f"""
WITH {POINTS_2D}
SELECT row_number() OVER (ORDER BY x, y, point_id NULLS LAST) - 1 AS rank, point_id, x, y FROM p
"""


def rank_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each 3D point under two sort orders: (x, y, z) and (y, z)."""
    points_df = drop_missing_coordinates(
        read_table(spark, data_dir, "points_3d", "point_id", *XYZ), XYZ
    )
    sort_orders = {
        "rank_xyz": [*XYZ, F.asc_nulls_last("point_id")],
        "rank_yz": ["y", "z", "rank_xyz"],
    }
    return ordering.rank_axes(points_df, sort_orders).select(
        *sort_orders, *points_df.columns
    )


RANK_AXES_SQL = f"""
WITH {POINTS_3D}
SELECT rank_xyz, row_number() OVER (ORDER BY y, z, rank_xyz) - 1 AS rank_yz, point_id, x, y, z
FROM (SELECT *, row_number() OVER (ORDER BY x, y, z, point_id NULLS LAST) - 1 AS rank_xyz FROM p)
"""


def dense_rank_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense-rank each 3D axis, which compresses the coordinates while preserving dominance."""
    return ordering.dense_rank_axes(
        read_table(spark, data_dir, "points_3d", "point_id", *XYZ), XYZ
    )


DENSE_RANK_AXES_SQL = f"""
WITH {POINTS_3D}
SELECT point_id, x, y, z, dense_rank() OVER (ORDER BY x) - 1 AS x_rank,
    dense_rank() OVER (ORDER BY y) - 1 AS y_rank, dense_rank() OVER (ORDER BY z) - 1 AS z_rank
FROM p
"""


def running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each 2D query's running point count and weight in its dataset, by (y, x) descending."""
    queries = read_table(spark, data_dir, "queries_2d", "query_id", "dataset_id", *XY)
    points_df = read_table(spark, data_dir, "points_2d")
    return ordering.running_count(
        queries, points_df, reverse_axes(["y", "x"]), "weight", ["dataset_id"]
    )


RUNNING_COUNT_SQL = f"""
WITH {POINTS_2D}
SELECT query_id, dataset_id, x, y, totals.* FROM queries_2d q, LATERAL (
    SELECT count(*) AS running_count, coalesce(sum(weight), 0)::BIGINT AS running_weight
    FROM p d WHERE d.dataset_id = q.dataset_id AND (d.y > q.y OR (d.y = q.y AND d.x >= q.x))
) totals
WHERE x IS NOT NULL AND y IS NOT NULL
"""


def range_buckets_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate equi-join keys for one rank inequality between 2D locations."""
    locations_df = points.locations(
        read_table(spark, data_dir, "points_2d"), XY
    ).select(*XY)
    return range_buckets(locations_df, {"": XY}).select(
        *XY, "level", "rank", "role", "bucket"
    )


RANGE_BUCKETS_1D_SQL = f"""
WITH {LOCATIONS_2D},
ranked AS (SELECT x, y, row_number() OVER (ORDER BY x, y) - 1 AS rank FROM l),
levels AS (SELECT unnest(range(length(bin(max(rank)))))::INT AS level FROM ranked)
SELECT x, y, level, rank, if((rank >> level) & 1 = 1, 'D', 'Q') AS role,
    rank >> (level + 1) AS bucket
FROM ranked, levels
"""


def range_buckets_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate equi-join keys for two simultaneous rank inequalities between 3D locations."""
    locations_df = points.locations(
        read_table(spark, data_dir, "points_3d"), XYZ
    ).select(*XYZ)
    return range_buckets(locations_df, {"_a": XYZ, "_b": ["y", "z", "x"]}).select(
        *XYZ, "level_a", "level_b", "rank_a", "rank_b", "role", "bucket_a", "bucket_b"
    )


RANGE_BUCKETS_2D_SQL = f"""
WITH {LOCATIONS_3D},
ranked AS (
    SELECT x, y, z, row_number() OVER (ORDER BY x, y, z) - 1 AS rank_a,
        row_number() OVER (ORDER BY y, z, x) - 1 AS rank_b
    FROM l
),
levels AS (SELECT unnest(range(length(bin(max(rank_a)))))::INT FROM ranked)
SELECT x, y, z, level_a, level_b, rank_a, rank_b, if((rank_a >> level_a) & 1 = 1, 'D', 'Q') AS role,
    rank_a >> (level_a + 1) AS bucket_a, rank_b >> (level_b + 1) AS bucket_b
FROM ranked, levels a(level_a), levels b(level_b)
WHERE (rank_a >> level_a) & 1 = (rank_b >> level_b) & 1
"""
