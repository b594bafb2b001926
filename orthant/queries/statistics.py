"""Rank statistics, sketches and learned models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orthant.axes import drop_missing_coordinates
from orthant.models.approximate import count_bounds, count_estimates
from orthant.models.count_grid import CountGrid
from orthant.models.monotone import MonotoneClassifier
from orthant.operators import correlation, profiling
from orthant.plans.workspace import new_scratch_path
from orthant.queries.definitions import POINTS_2D, POINTS_3D, XY, XYZ
from orthant.sources.tables import read_table

# 49^3 cells of four bytes keep a saved 3D grid well below 1 MB.
_MODEL_BINS = 48


def kendall_tau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kendall's tau-b between x and y over all pairs of points in each 2D dataset."""
    return correlation.kendall_tau(
        read_table(spark, data_dir, "points_2d"), *XY, ["dataset_id"]
    )


KENDALL_TAU_SQL = f"""
WITH {POINTS_2D},
numbered AS MATERIALIZED (SELECT dataset_id, x, y, row_number() OVER () AS i FROM p),
pairs AS (
    SELECT dataset_id, count(*) FILTER (a.i = b.i) AS n_points,
        count(*) FILTER (a.x > b.x AND a.y > b.y) AS concordant,
        count(*) FILTER (a.x > b.x AND a.y < b.y) AS discordant,
        count(*) FILTER (a.x = b.x AND a.i < b.i) AS tied_x,
        count(*) FILTER (a.y = b.y AND a.i < b.i) AS tied_y,
        count(*) FILTER (a.i < b.i)::DOUBLE AS n
    FROM numbered a JOIN numbered b USING (dataset_id) GROUP BY dataset_id
)
SELECT * EXCLUDE n,
    (concordant - discordant) / nullif(sqrt((n - tied_x) * (n - tied_y)), 0) AS tau_b
FROM pairs
"""


def spearman_rho(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman's rank correlation for each pair of axes of the 3D points."""
    return correlation.spearman_rho(read_table(spark, data_dir, "points_3d"), XYZ)


SPEARMAN_RHO_SQL = f"""
WITH {POINTS_3D},
ranks AS (
    SELECT (rank() OVER (ORDER BY x) + count(*) OVER (ORDER BY x)) / 2 AS rx,
        (rank() OVER (ORDER BY y) + count(*) OVER (ORDER BY y)) / 2 AS ry,
        (rank() OVER (ORDER BY z) + count(*) OVER (ORDER BY z)) / 2 AS rz
    FROM p
)
SELECT unnest(['xy', 'xz', 'yz']) AS axis_pair, count(*) AS n_points,
    nullif(unnest([corr(rx, ry), corr(rx, rz), corr(ry, rz)]), 'NaN') AS rho
FROM ranks
"""


def query_drift_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution drift between query points and data points in each 2D dataset."""
    points, queries = (
        read_table(spark, data_dir, table) for table in ("points_2d", "queries_2d")
    )
    return correlation.distribution_drift(points, queries, XY, ["dataset_id"])


QUERY_DRIFT_2D_SQL = """
WITH sides AS (
    FROM (
        SELECT dataset_id, x, y, true AS is_point FROM points_2d
        UNION ALL SELECT dataset_id, x, y, false FROM queries_2d
    )
    WHERE x IS NOT NULL AND y IS NOT NULL
),
shares AS (
    SELECT dataset_id, count(*) FILTER (is_point) AS n_points,
        count(*) FILTER (NOT is_point) AS n_queries,
        count(*) FILTER (is_point AND d.x >= q.x AND d.y >= q.y) AS points_above,
        count(*) FILTER (NOT is_point AND d.x >= q.x AND d.y >= q.y) AS queries_above
    FROM (SELECT DISTINCT dataset_id, x, y FROM sides) q JOIN sides d USING (dataset_id)
    GROUP BY dataset_id, q.x, q.y
)
SELECT dataset_id, n_points, n_queries,
    max(abs(points_above / n_points - queries_above / n_queries)) AS distance
FROM shares WHERE n_points > 0 AND n_queries > 0 GROUP BY ALL
"""


def approx_axis_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles for both axes of the 2D points."""
    return profiling.axis_percentiles(read_table(spark, data_dir, "points_2d"), XY)


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative number of distinct 2D locations by day."""
    return profiling.location_growth(
        read_table(spark, data_dir, "points_2d"), XY, "recorded_at"
    )


def approx_count_bounds_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bound each 2D location's dominance count by an interval no wider than 1% of the point count."""
    return count_bounds(read_table(spark, data_dir, "points_2d"), XY, width=0.01)


def approx_dominance_count_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each 3D location's dominance count to within 1% of the total point count."""
    return count_estimates(read_table(spark, data_dir, "points_3d"), XYZ, error=0.01)


def learned_count_estimator_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a small model of the 3D points, then reload it to predict the query counts."""
    model_path = new_scratch_path(spark, "count-model")
    CountGrid.fit(read_table(spark, data_dir, "points_3d"), XYZ, _MODEL_BINS).save(
        spark, model_path
    )
    query_locations = read_table(spark, data_dir, "queries_3d", *XYZ).distinct()
    return CountGrid.load(spark, model_path).predict(query_locations)


def monotone_classifier_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a monotone classifier, then score each 3D location's acceptance probability."""
    points = drop_missing_coordinates(read_table(spark, data_dir, "points_3d"), XYZ)
    model_path = new_scratch_path(spark, "classifier")
    MonotoneClassifier.fit(points, XYZ, "accepted").save(spark, model_path)
    locations_df = points.groupBy(*XYZ).agg(F.count("accepted").alias("n_labelled"))
    return MonotoneClassifier.load(spark, model_path).score(locations_df)
