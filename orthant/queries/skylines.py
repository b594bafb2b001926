"""Skyline (Pareto front) queries: variants, dominance relationships, metrics and summaries."""

from pyspark.sql import DataFrame, SparkSession

from orthant.operators import fronts, layers, representatives, skyline, temporal
from orthant.operators.best_matches import best_matches, reverse_matches
from orthant.operators.cutoffs import cutoff_curves
from orthant.operators.first_fronts import first_fronts
from orthant.operators.graph import dominance_graph
from orthant.operators.hypervolume import hypervolume
from orthant.queries.counts import DOMINANCE_COUNT_3D_SQL
from orthant.queries.definitions import (
    DOMINATES_2D,
    DOMINATES_3D,
    FRONTS_2D,
    LOCATIONS_2D,
    LOCATIONS_3D,
    POINTS_2D,
    POINTS_3D,
    XY,
    XYZ,
)
from orthant.sources.tables import read_table

_BY_DATASET = ("dataset_id",)


def skyline_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2D points that no other point beats."""
    points = read_table(spark, data_dir, "points_2d", "point_id", "dataset_id", *XY)
    return skyline.skyline(points, XY)


SKYLINE_2D_SQL = f"""
WITH {POINTS_2D}
SELECT point_id, dataset_id, x, y FROM p q WHERE NOT EXISTS (FROM p d WHERE {DOMINATES_2D})
"""


def skyline_per_dataset_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skyline of each 3D dataset."""
    return skyline.skyline_locations(
        read_table(spark, data_dir, "points_3d"), XYZ, _BY_DATASET
    )


SKYLINE_PER_DATASET_3D_SQL = f"""
WITH {POINTS_3D}
SELECT dataset_id, x, y, z, count(*) AS n_points FROM p q
WHERE NOT EXISTS (FROM p d WHERE d.dataset_id = q.dataset_id AND {DOMINATES_3D}) GROUP BY ALL
"""


def skyband_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 3D points with fewer than 10 dominators: the top-10 candidates for any monotone score."""
    return skyline.skyband(
        read_table(spark, data_dir, "points_3d", "point_id", *XYZ), XYZ, 10
    )


SKYBAND_3D_SQL = f"FROM ({DOMINANCE_COUNT_3D_SQL}) WHERE greater_count < 10"


def skyband_dominators(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dominators of each 2D location dominated by 1 to 9 points in its dataset."""
    return fronts.skyband_dominators(
        read_table(spark, data_dir, "points_2d"), *XY, 10, _BY_DATASET
    )


SKYBAND_DOMINATORS_SQL = f"""
WITH {POINTS_2D}, l AS (SELECT dataset_id, x, y, count(*) AS n_points FROM p GROUP BY ALL)
SELECT q.dataset_id, q.x, q.y, d.x AS by_x, d.y AS by_y, d.n_points AS by_points
FROM l q JOIN l d ON d.dataset_id = q.dataset_id AND {DOMINATES_2D}
QUALIFY sum(d.n_points) OVER (PARTITION BY q.dataset_id, q.x, q.y) < 10
"""


def subspace_skylines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the 3D locations that are non-dominated on each pair of axes and on all three."""
    return skyline.subspace_skylines(read_table(spark, data_dir, "points_3d"), XYZ)


SUBSPACE_SKYLINES_SQL = f"""
WITH {LOCATIONS_3D}
FROM (
    SELECT x, y, z,
        NOT EXISTS (FROM l d WHERE {DOMINATES_2D}) AS in_xy,
        NOT EXISTS (FROM l d WHERE d.x >= q.x AND d.z >= q.z AND (d.x > q.x OR d.z > q.z)) AS in_xz,
        NOT EXISTS (FROM l d WHERE d.y >= q.y AND d.z >= q.z AND (d.y > q.y OR d.z > q.z)) AS in_yz,
        NOT EXISTS (FROM l d WHERE {DOMINATES_3D}) AS in_xyz
    FROM l q
)
WHERE in_xy OR in_xz OR in_yz OR in_xyz
"""


def dynamic_skyline(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each probe, return the 2D locations that are non-dominated in per-axis distance to it."""
    probes, points = (
        read_table(spark, data_dir, table) for table in ("probe_points", "points_2d")
    )
    return best_matches(probes, points, XY, "probe_id")


DYNAMIC_SKYLINE_SQL = f"""
WITH {LOCATIONS_2D}
SELECT probe_id, l.x, l.y, abs(l.x::BIGINT - t.x) AS dx, abs(l.y::BIGINT - t.y) AS dy, n_points
FROM probe_points t, l WHERE t.x IS NOT NULL AND t.y IS NOT NULL
WINDOW closer AS (
    PARTITION BY probe_id ORDER BY dx RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY dy = min(dy) OVER (PARTITION BY probe_id, dx) AND coalesce(dy < min(dy) OVER closer, true)
"""


def reverse_skyline(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each probe, return the 2D locations whose dynamic skyline would include it."""
    probes, points = (
        read_table(spark, data_dir, table) for table in ("probe_points", "points_2d")
    )
    return reverse_matches(probes, points, *XY, "probe_id")


# The window is only a pre-filter: it prunes locations when another lies between them and the probe.
REVERSE_SKYLINE_SQL = f"""
WITH {LOCATIONS_2D},
pairs AS (
    SELECT probe_id, l.x, l.y, abs(l.x::BIGINT - t.x) AS dx, abs(l.y::BIGINT - t.y) AS dy, n_points
    FROM probe_points t, l WHERE t.x IS NOT NULL AND t.y IS NOT NULL
    QUALIFY dy = min(dy) OVER (PARTITION BY probe_id, l.x > t.x, l.y > t.y, dx + dy = 0 ORDER BY dx)
)
FROM pairs q WHERE NOT EXISTS (
    FROM l d WHERE abs(d.x::BIGINT - q.x) <= dx AND abs(d.y::BIGINT - q.y) <= dy
        AND abs(d.x::BIGINT - q.x) + abs(d.y::BIGINT - q.y) BETWEEN 1 AND dx + dy - 1
)
"""


def dominance_graph_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitive reduction of each 2D dataset's dominance graph."""
    return dominance_graph(read_table(spark, data_dir, "points_2d"), XY, _BY_DATASET)


DOMINANCE_GRAPH_2D_SQL = f"""
WITH {POINTS_2D}, l AS (SELECT DISTINCT dataset_id, x, y FROM p)
SELECT q.dataset_id, q.x, q.y, d.x AS by_x, d.y AS by_y
FROM l q JOIN l d ON d.dataset_id = q.dataset_id AND {DOMINATES_2D}
WINDOW earlier AS (
    PARTITION BY q.dataset_id, q.x, q.y ORDER BY d.x, d.y
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY coalesce(d.y < min(d.y) OVER earlier, true)
"""


def cutoff_curves_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tightest (x, y) lower bounds met by 1, 10, 50 and 90 percent of the 2D points."""
    return cutoff_curves(read_table(spark, data_dir, "points_2d"), *XY, [1, 10, 50, 90])


def skyline_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each location entered and left the skyline of its 2D dataset."""
    points = read_table(spark, data_dir, "points_2d")
    return temporal.skyline_history(points, XY, "recorded_at", _BY_DATASET)


SKYLINE_HISTORY_SQL = f"""
WITH {POINTS_2D},
l AS (
    SELECT dataset_id, x, y, min(recorded_at) AS joined_at FROM p
    WHERE recorded_at IS NOT NULL GROUP BY ALL
)
FROM (
    SELECT *,
        (SELECT min(joined_at) FROM l d WHERE d.dataset_id = q.dataset_id AND {DOMINATES_2D}) AS left_at
    FROM l q
)
WHERE left_at IS NULL OR left_at > joined_at
"""


def first_fronts_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations on the first 10 Pareto fronts of the whole 3D table."""
    return first_fronts(read_table(spark, data_dir, "points_3d"), XYZ, 10)


FIRST_FRONTS_3D_SQL = f"""
WITH RECURSIVE {LOCATIONS_3D},
remaining AS (
    SELECT *, 1 AS front FROM l
    UNION ALL
    SELECT x, y, z, n_points, front + 1 FROM remaining q
    WHERE front <= 10 AND EXISTS (FROM remaining d WHERE {DOMINATES_3D})
)
SELECT x, y, z, n_points, max(front) AS front FROM remaining GROUP BY ALL HAVING max(front) <= 10
"""


def pareto_layers_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each 2D dataset into successive Pareto fronts (full non-dominated sorting)."""
    return layers.pareto_layers(
        read_table(spark, data_dir, "points_2d"), XY, _BY_DATASET
    )


def longest_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a longest chain per 2D dataset in which each location dominates the previous one."""
    return layers.longest_chain(
        read_table(spark, data_dir, "points_2d"), XY, _BY_DATASET
    )


def hypervolume_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hypervolume dominated by each 3D dataset within its declared bounds."""
    points, datasets = (
        read_table(spark, data_dir, table) for table in ("points_3d", "datasets")
    )
    return hypervolume(points, datasets, XYZ, "dataset_id")


def dataset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of 2D datasets, compute the fraction of one's skyline that the other dominates."""
    return fronts.front_coverage(
        read_table(spark, data_dir, "points_2d"), *XY, "dataset_id"
    )


DATASET_COVERAGE_SQL = f"""
WITH {FRONTS_2D}
SELECT dataset_id, other_id, count(*) AS n_front, count(*) FILTER (beaten) AS n_beaten,
    count(*) FILTER (beaten) / count(*) AS coverage
FROM (
    SELECT rival.dataset_id, q.dataset_id AS other_id,
        EXISTS (FROM p d WHERE d.dataset_id = rival.dataset_id AND {DOMINATES_2D}) AS beaten
    FROM (SELECT DISTINCT dataset_id FROM p) rival JOIN f q ON rival.dataset_id != q.dataset_id
)
GROUP BY ALL
"""


def front_dependents_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points dominated by each location on a 2D dataset's skyline and by no other on it."""
    return fronts.front_dependents(
        read_table(spark, data_dir, "points_2d"), XY, _BY_DATASET
    )


FRONT_DEPENDENTS_2D_SQL = f"""
WITH {FRONTS_2D},
dependents AS (
    FROM p q WHERE (SELECT count(*) FROM f d WHERE d.dataset_id = q.dataset_id AND {DOMINATES_2D}) = 1
)
SELECT dataset_id, x, y, n_points,
    (SELECT count(*) FROM dependents q WHERE d.dataset_id = q.dataset_id AND {DOMINATES_2D})
        AS n_dependents
FROM f d
"""


def representative_skyline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 10 locations on the 3D skyline that together dominate the most points."""
    return representatives.representative_skyline(
        read_table(spark, data_dir, "points_3d"), XYZ, 10
    )


def approx_skyline_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each 2D dataset's skyline to representatives within an additive tolerance of 200."""
    return representatives.approx_skyline(
        read_table(spark, data_dir, "points_2d"), *XY, 200, _BY_DATASET
    )
