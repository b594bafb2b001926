"""Dominance count queries: within a table, against another table, per group and over time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orthant.axes import Axis
from orthant.functions.lines import check_line, report_line
from orthant.jobs.answering import answer_queries, audit_probes
from orthant.operators import counting, temporal
from orthant.plans.workspace import checkpoint, new_scratch_path
from orthant.queries.definitions import (
    DOMINATES_2D,
    DOMINATES_3D,
    LOCATIONS_2D,
    LOCATIONS_3D,
    POINTS_2D,
    POINTS_3D,
    XY,
    XYZ,
)
from orthant.sources.tables import read_table, table_path


def dominance_count_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points that dominate each 2D point."""
    return counting.dominance_count(
        read_table(spark, data_dir, "points_2d", "point_id", *XY), XY
    )


DOMINANCE_COUNT_2D_SQL = f"""
WITH {POINTS_2D}
SELECT point_id, x, y, (SELECT count(*) FROM p d WHERE {DOMINATES_2D}) AS greater_count FROM p q
"""


def dominance_count_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points that dominate each 3D point."""
    return counting.dominance_count(
        read_table(spark, data_dir, "points_3d", "point_id", *XYZ), XYZ
    )


DOMINANCE_COUNT_3D_SQL = f"""
WITH {POINTS_3D}
SELECT point_id, x, y, z, (SELECT count(*) FROM p d WHERE {DOMINATES_3D}) AS greater_count FROM p q
"""


def dominance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the 2D dominance counts as text report lines."""
    return dominance_count_2d(spark, data_dir).select(
        report_line("point_id", XY).alias("line")
    )


DOMINANCE_REPORT_SQL = f"""
SELECT printf('%s(%d, %d): %d greater elements.',
    coalesce(point_id::VARCHAR, 'null'), x, y, greater_count) AS line
FROM ({DOMINANCE_COUNT_2D_SQL})
"""


def dominance_count_against_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points that dominate each 2D query point and write the results."""
    return _run_answer_queries(spark, data_dir, "queries_2d", "points_2d", XY)


DOMINANCE_COUNT_AGAINST_2D_SQL = f"""
SELECT query_id, x, y, (SELECT count(*) FROM points_2d d WHERE {DOMINATES_2D}) AS greater_count
FROM queries_2d q WHERE x IS NOT NULL AND y IS NOT NULL
"""


def dominance_count_against_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points that dominate each 3D query point and write the results."""
    return _run_answer_queries(spark, data_dir, "queries_3d", "points_3d", XYZ)


DOMINANCE_COUNT_AGAINST_3D_SQL = f"""
SELECT query_id, x, y, z, (SELECT count(*) FROM points_3d d WHERE {DOMINATES_3D}) AS greater_count
FROM queries_3d q WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
"""


def _run_answer_queries(
    spark: SparkSession,
    data_dir: str,
    query_table: str,
    data_table: str,
    axes: tuple[str, ...],
) -> DataFrame:
    paths = (
        table_path(data_dir, query_table),
        table_path(data_dir, data_table),
        new_scratch_path(spark, "answers"),
    )
    return answer_queries(spark, *paths, axes, columns=["query_id", *axes])


def dominance_count_against(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points in the same dataset that dominate each 2D query point."""
    queries = read_table(spark, data_dir, "queries_2d", "query_id", "dataset_id", *XY)
    points = read_table(spark, data_dir, "points_2d")
    return counting.dominance_count(queries, XY, data=points, by=["dataset_id"])


DOMINANCE_COUNT_AGAINST_SQL = f"""
SELECT query_id, dataset_id, x, y,
    (SELECT count(*) FROM points_2d d WHERE d.dataset_id = q.dataset_id AND {DOMINATES_2D})
        AS greater_count
FROM queries_2d q WHERE x IS NOT NULL AND y IS NOT NULL
"""


def pairwise_count_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the 2D counts with a brute-force recount of the probes and write any mismatches."""
    return _run_audit(spark, data_dir, "points_2d", XY)


PAIRWISE_COUNT_2D_SQL = f"""
SELECT *, printf('%d, %d, %d has %d greater points.', probe_id, x, y, greater_count) AS check_line
FROM (
    SELECT probe_id, x, y, (SELECT count(*) FROM points_2d d WHERE {DOMINATES_2D}) AS greater_count
    FROM probe_points q WHERE x IS NOT NULL AND y IS NOT NULL
)
"""


def pairwise_count_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the 3D counts with a brute-force recount of the probes and write any mismatches."""
    return _run_audit(spark, data_dir, "points_3d", XYZ)


PAIRWISE_COUNT_3D_SQL = f"""
SELECT *,
    printf('%d, %d, %d, %d has %d greater points.', probe_id, x, y, z, greater_count) AS check_line
FROM (
    SELECT probe_id, x, y, z, (SELECT count(*) FROM points_3d d WHERE {DOMINATES_3D}) AS greater_count
    FROM probe_points q WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
)
"""


def _run_audit(
    spark: SparkSession, data_dir: str, data_table: str, axes: tuple[str, ...]
) -> DataFrame:
    probes = read_table(spark, data_dir, "probe_points", "probe_id", *axes)
    diff_path = new_scratch_path(spark, "differences")
    audit = audit_probes(
        probes, read_table(spark, data_dir, data_table), axes, "probe_id", diff_path
    )
    return audit.recounts.withColumn("check_line", check_line("probe_id", axes))


def dominance_count_per_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 3D dominance counts per dataset, both raw and normalized by dataset size."""
    points = read_table(spark, data_dir, "points_3d", "dataset_id", "point_id", *XYZ)
    return counting.dominance_share(points, XYZ, ["dataset_id"])


DOMINANCE_COUNT_PER_DATASET_SQL = f"""
WITH {POINTS_3D}
SELECT *, greater_count / count(*) OVER (PARTITION BY dataset_id) AS greater_share
FROM (
    SELECT dataset_id, point_id, x, y, z,
        (SELECT count(*) FROM p d WHERE d.dataset_id = q.dataset_id AND {DOMINATES_3D}) AS greater_count
    FROM p q
)
"""


def dominance_count_strict_weak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count strict (> on all axes) and weak (>= on all axes) dominators per 3D location."""
    return counting.strict_and_weak_counts(
        read_table(spark, data_dir, "points_3d"), XYZ
    )


DOMINANCE_COUNT_STRICT_WEAK_SQL = f"""
WITH {LOCATIONS_3D}
SELECT *,
    (SELECT count(*) FROM p d WHERE d.x > q.x AND d.y > q.y AND d.z > q.z) AS strict_count,
    (SELECT count(*) FROM p d WHERE d.x >= q.x AND d.y >= q.y AND d.z >= q.z) AS weak_count
FROM l q
"""


def dominance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dominating, dominated, equal and incomparable points per 2D location."""
    return counting.dominance_profile(read_table(spark, data_dir, "points_2d"), *XY)


DOMINANCE_PROFILE_SQL = f"""
WITH {LOCATIONS_2D}
SELECT x, y,
    (SELECT count(*) FROM p d WHERE {DOMINATES_2D}) AS greater_count,
    (SELECT count(*) FROM p d WHERE d.x <= q.x AND d.y <= q.y) - n_points AS smaller_count,
    n_points AS equal_count,
    (SELECT count(*) FROM p d WHERE d.x < q.x AND d.y > q.y) AS upper_left_count,
    (SELECT count(*) FROM p d WHERE d.x > q.x AND d.y < q.y) AS lower_right_count
FROM l q
"""


def dominator_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, minimum and maximum of the dominators' weights per 2D location."""
    return counting.dominator_weights(
        read_table(spark, data_dir, "points_2d"), XY, "weight"
    )


DOMINATOR_WEIGHTS_SQL = f"""
WITH {LOCATIONS_2D}
SELECT x, y, totals.* FROM l q, LATERAL (
    SELECT count(*) AS greater_count, coalesce(sum(weight), 0)::BIGINT AS weight_sum,
        min(weight) AS weight_min, max(weight) AS weight_max
    FROM p d WHERE {DOMINATES_2D}
) totals
"""


def nearest_dominator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest dominator of each 2D location by Manhattan distance."""
    return counting.nearest_dominator(read_table(spark, data_dir, "points_2d"), *XY)


NEAREST_DOMINATOR_SQL = f"""
WITH {LOCATIONS_2D},
gaps AS (
    SELECT x, y, (SELECT min(d.x::BIGINT + d.y) FROM l d WHERE {DOMINATES_2D}) AS total FROM l q
),
steps AS (
    SELECT *, (SELECT min(d.x) FROM l d WHERE d.x::BIGINT + d.y = total AND {DOMINATES_2D}) AS next_x
    FROM gaps q
)
SELECT x, y, next_x, (total - next_x)::INT AS next_y, total - x - y AS gap FROM steps
"""


def dominance_count_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each 2D query point's dominators in its dataset as of the query timestamp."""
    return temporal.dominance_count_as_of(
        read_table(spark, data_dir, "queries_2d"),
        read_table(spark, data_dir, "points_2d"),
        *XY,
        query_time="asked_at",
        data_time="recorded_at",
        by=["dataset_id"],
    )


DOMINANCE_COUNT_AS_OF_SQL = f"""
SELECT query_id, x, y, dataset_id, asked_at, (
    SELECT count(*) FROM points_2d d
    WHERE d.dataset_id = q.dataset_id AND d.recorded_at <= q.asked_at AND {DOMINATES_2D}
) AS greater_count
FROM queries_2d q WHERE x IS NOT NULL AND y IS NOT NULL AND asked_at IS NOT NULL
"""


def dominance_count_trailing_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each 2D point's dominators within a trailing seven-day window."""
    points = read_table(spark, data_dir, "points_2d", "point_id", *XY, "recorded_at")
    return temporal.dominance_count_trailing(
        points, *XY, "recorded_at", timedelta(days=7)
    )


DOMINANCE_COUNT_TRAILING_WEEK_SQL = f"""
WITH {POINTS_2D}
SELECT point_id, x, y, recorded_at, (
    SELECT count(*) FROM p d
    WHERE d.recorded_at <= q.recorded_at AND d.recorded_at > q.recorded_at - INTERVAL 168 HOURS
        AND {DOMINATES_2D}
) AS greater_count
FROM p q WHERE recorded_at IS NOT NULL
"""


def count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a log2 histogram of the 3D counts, with the number of dominating pairs per bin."""
    points = read_table(spark, data_dir, "points_3d", *XYZ)
    return counting.count_histogram(counting.dominance_count(points, XYZ))


COUNT_HISTOGRAM_SQL = f"""
SELECT if(greater_count = 0, 0, length(bin(greater_count)))::INT AS band, count(*) AS n_points,
    min(greater_count) AS min_count, max(greater_count) AS max_count,
    sum(greater_count)::BIGINT AS n_pairs
FROM ({DOMINANCE_COUNT_3D_SQL}) GROUP BY band
"""


def top_dominating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 3D locations by number of points dominated."""
    return counting.top_dominating(read_table(spark, data_dir, "points_3d"), XYZ, 100)


TOP_DOMINATING_SQL = f"""
WITH {LOCATIONS_3D}
SELECT row_number() OVER (ORDER BY smaller_count DESC, x DESC, y DESC, z DESC)::INT AS place, *
FROM (SELECT *, (SELECT count(*) FROM p q WHERE {DOMINATES_3D}) AS smaller_count FROM l d)
QUALIFY place <= 100
"""


def label_conflicts_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each labelled 3D point, count the points whose labels violate monotonicity with it."""
    points = read_table(spark, data_dir, "points_3d", "point_id", *XYZ, "accepted")
    return counting.label_conflicts(points, XYZ, "accepted")


LABEL_CONFLICTS_3D_SQL = f"""
WITH {POINTS_3D}
SELECT point_id, x, y, z, accepted, if(accepted,
    (SELECT count(*) FROM p d WHERE NOT d.accepted AND d.x >= q.x AND d.y >= q.y AND d.z >= q.z),
    (SELECT count(*) FROM p d WHERE d.accepted AND d.x <= q.x AND d.y <= q.y AND d.z <= q.z)
) AS n_conflicts
FROM p q WHERE accepted IS NOT NULL
"""


def orders_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that dominate each order on order date and total price."""
    orders = read_table(spark, data_dir, "orders").select(
        "o_orderkey", F.to_date("o_orderdate").alias("order_date"), "o_totalprice"
    )
    return counting.dominance_count(orders, ["order_date", "o_totalprice"])


ORDERS_DOMINANCE_SQL = f"""
WITH p AS (
    SELECT o_orderkey, o_orderdate::DATE AS x, o_totalprice AS y FROM orders
    WHERE o_orderdate IS NOT NULL AND NOT isnan(o_totalprice)
)
SELECT o_orderkey, x AS order_date, y AS o_totalprice,
    (SELECT count(*) FROM p d WHERE {DOMINATES_2D}) AS greater_count
FROM p q
"""


def parts_better_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each part's dominators of the same type, maximizing size and minimizing price."""
    parts = read_table(
        spark, data_dir, "part", "p_partkey", "p_type", "p_size", "p_retailprice"
    )
    axes = ["p_size", Axis("p_retailprice", minimize=True)]
    return counting.dominance_count(parts, axes, by=["p_type"], name="better_count")


PARTS_BETTER_OFFERS_SQL = f"""
WITH p AS (
    SELECT *, p_size AS x, -p_retailprice AS y FROM part
    WHERE p_size IS NOT NULL AND NOT isnan(p_retailprice)
)
SELECT p_partkey, p_type, p_size, p_retailprice,
    (SELECT count(*) FROM p d WHERE d.p_type IS NOT DISTINCT FROM q.p_type AND {DOMINATES_2D})
        AS better_count
FROM p q
"""


def customer_dominance_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by dominance count on recency, frequency and spend (RFM), without weights."""
    orders = read_table(spark, data_dir, "orders").dropna(
        subset=["o_custkey", "o_orderdate"]
    )
    customers = (
        orders.filter(F.abs("o_totalprice") < 1e12)
        .groupBy("o_custkey")
        .agg(
            F.max(F.to_date("o_orderdate")).alias("last_order_date"),
            F.count("*").alias("n_orders"),
            F.sum(F.round(F.col("o_totalprice") * 100).cast("bigint")).alias(
                "spend_cents"
            ),
        )
    )
    return counting.dominance_count(checkpoint(customers), customers.columns[1:])


CUSTOMER_DOMINANCE_3D_SQL = f"""
WITH p AS (
    SELECT o_custkey, max(o_orderdate::DATE) AS x, count(*) AS y,
        sum(round(o_totalprice * 100)::BIGINT)::BIGINT AS z
    FROM orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL AND abs(o_totalprice) < 1e12
    GROUP BY o_custkey
)
SELECT o_custkey, x AS last_order_date, y AS n_orders, z AS spend_cents,
    (SELECT count(*) FROM p d WHERE {DOMINATES_3D}) AS greater_count
FROM p q
"""
