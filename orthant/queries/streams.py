"""Backfills that replay stored history through each streaming job and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from orthant.jobs.index import DominanceIndex
from orthant.operators.points import locations
from orthant.plans.workspace import new_scratch_path
from orthant.queries.counts import DOMINANCE_COUNT_AGAINST_SQL
from orthant.queries.definitions import (
    DOMINATES_2D,
    DOMINATES_3D,
    FRONTS_2D,
    MERGED_2D,
    POINTS_2D,
    XY,
    XYZ,
    parsed_lines_sql,
)
from orthant.sources.csv_files import read_text_stream
from orthant.sources.tables import read_table, table_path
from orthant.streaming import counts, fronts
from orthant.streaming.replay import deliver_files, replay_parquet

_NUM_BATCHES = 3


def stream_ingest_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a stream of 3D CSV files and maintain point and file counts per location."""
    landing_dir = new_scratch_path(spark, "inbox")
    job = counts.ingest_csv(
        read_text_stream(spark, landing_dir), new_scratch_path(spark, "locations"), XYZ
    )
    for _ in deliver_files(
        read_table(spark, folder, "csv_lines_3d"), landing_dir, _NUM_BATCHES
    ):
        job.catch_up()
    return job.table.read()


STREAM_INGEST_CSV_SQL = f"""
WITH {parsed_lines_sql("csv_lines_3d", XYZ)}
SELECT x, y, z, count(*) AS n_points, count(DISTINCT file_name) AS n_files FROM p GROUP BY ALL
"""


def stream_answer_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the dominance count of each streamed 2D query against its dataset."""
    queries = _replay_as_stream(
        spark, folder, "queries_2d", "query_id", "dataset_id", *XY
    )
    points = read_table(spark, folder, "points_2d")
    index = DominanceIndex.build(
        new_scratch_path(spark, "index"), points, XY, ["dataset_id"]
    )
    return counts.answer_queries(
        queries, index, new_scratch_path(spark, "answers")
    ).catch_up()


STREAM_ANSWER_QUERIES_SQL = DOMINANCE_COUNT_AGAINST_SQL


def stream_probe_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily and cumulative dominance counts per probe over a stream of 3D points."""
    points = _replay_as_stream(spark, folder, "points_3d", *XYZ, "recorded_at")
    probes = read_table(spark, folder, "probe_points")
    output_path = new_scratch_path(spark, "probes")
    return counts.probe_counts(
        points, probes, output_path, XYZ, "recorded_at", "probe_id"
    ).catch_up()


STREAM_PROBE_COUNTS_SQL = f"""
SELECT probe_id, recorded_at::DATE AS day, count(*) AS day_count,
    sum(count(*)) OVER (PARTITION BY probe_id ORDER BY day)::BIGINT AS greater_count
FROM probe_points q JOIN points_3d d ON {DOMINATES_3D}
WHERE recorded_at IS NOT NULL GROUP BY probe_id, day
"""


def stream_daily_dominance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 2D dominance counts within each day of a stream, updating them for late data."""
    points = _replay_as_stream(spark, folder, "points_2d", *XY, "recorded_at")
    return counts.daily_dominance(
        points, new_scratch_path(spark, "days"), XY, "recorded_at"
    ).catch_up()


STREAM_DAILY_DOMINANCE_SQL = f"""
WITH {POINTS_2D},
l AS (
    SELECT recorded_at::DATE AS day, x, y, count(*) AS n_points FROM p
    WHERE recorded_at IS NOT NULL GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM p d WHERE recorded_at::DATE = day AND {DOMINATES_2D}) AS greater_count
FROM l q
"""


def stream_skyline(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the skyline (Pareto front) of each 2D dataset over a stream of points."""
    points = _replay_as_stream(
        spark, folder, "points_2d", "dataset_id", *XY, "recorded_at"
    )
    output_path = new_scratch_path(spark, "fronts")
    return fronts.maintain_skyline(
        points, output_path, XY, "recorded_at", ["dataset_id"]
    ).catch_up()


STREAM_SKYLINE_SQL = f"WITH {FRONTS_2D} FROM f"


def stream_skyband_with_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the 2D locations dominated by fewer than ten points over a change stream."""
    points = read_table(spark, folder, "points_2d", "point_id", *XY)
    changes = _replay_as_stream(spark, folder, "point_changes")
    output_path = new_scratch_path(spark, "shortlist")
    skyband = fronts.maintain_skyband(changes, points, output_path, XY, 10).catch_up()
    return locations(skyband, XY, ["greater_count"]).select(
        *XY, "n_points", "greater_count"
    )


STREAM_SKYBAND_WITH_CHANGES_SQL = f"""
WITH {MERGED_2D},
l AS (
    SELECT x, y, count(*) AS n_points FROM merged WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
)
FROM (SELECT *, (SELECT count(*) FROM merged d WHERE {DOMINATES_2D}) AS greater_count FROM l q)
WHERE greater_count < 10
"""


def _replay_as_stream(
    spark: SparkSession, folder: str, table_name: str, *columns: str
) -> DataFrame:
    df = read_table(spark, folder, table_name, *columns)
    return replay_parquet(df, table_path(folder, table_name), _NUM_BATCHES)
