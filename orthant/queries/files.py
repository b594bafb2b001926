"""CSV queries: dominance count jobs, validation, ingestion, export and data generation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orthant.jobs.csv_counts import count_csv, count_each_csv
from orthant.jobs.loading import load_lines
from orthant.operators.csv_lines import OK, infer_column_types, validate_files
from orthant.plans.joins import union_all
from orthant.plans.workspace import new_scratch_path
from orthant.queries.definitions import (
    DOMINATES_2D,
    DOMINATES_3D,
    XY,
    XYZ,
    parsed_lines_sql,
)
from orthant.sources import csv_files
from orthant.sources.generate import (
    COARSE_BOUNDS_3D,
    DEFAULT_BOUNDS_2D,
    generate_points,
)
from orthant.sources.tables import read_table

_LINES_2D = parsed_lines_sql("csv_lines_2d", XY)
_LINES_3D = parsed_lines_sql("csv_lines_3d", XYZ)


def csv_dominance_job_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 2D job end to end: read the CSV files, count dominators and write the report."""
    csv_dir = _restore_csv_files(spark, data_dir, "csv_lines_2d")
    return count_csv(spark, csv_dir, new_scratch_path(spark, "report"), XY).counts


CSV_DOMINANCE_JOB_2D_SQL = f"""
WITH {_LINES_2D}
SELECT *, printf('%d(%d, %d): %d greater elements.', point_id, x, y, greater_count) AS report_line
FROM (SELECT point_id, x, y, (SELECT count(*) FROM p d WHERE {DOMINATES_2D}) AS greater_count FROM p q)
"""


def csv_dominance_job_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 3D job end to end: read the CSV files, count dominators and write the report."""
    csv_dir = _restore_csv_files(spark, data_dir, "csv_lines_3d")
    return count_csv(spark, csv_dir, new_scratch_path(spark, "report"), XYZ).counts


CSV_DOMINANCE_JOB_3D_SQL = f"""
WITH {_LINES_3D}
SELECT *,
    printf('%d(%d, %d, %d): %d greater elements.', point_id, x, y, z, greater_count) AS report_line
FROM (
    SELECT point_id, x, y, z, (SELECT count(*) FROM p d WHERE {DOMINATES_3D}) AS greater_count FROM p q
)
"""


def csv_dominance_job_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 2D job on each CSV file separately and write the results per file."""
    csv_dir = _restore_csv_files(spark, data_dir, "csv_lines_2d")
    return count_each_csv(spark, csv_dir, new_scratch_path(spark, "results"), XY)


CSV_DOMINANCE_JOB_PER_FILE_SQL = f"""
WITH {_LINES_2D}
SELECT file_name, point_id, x, y, count(*) OVER (PARTITION BY file_name) AS n_points,
    (SELECT count(*) FROM p d WHERE d.file_name = q.file_name AND {DOMINATES_2D}) AS greater_count
FROM p q
"""


def _restore_csv_files(spark: SparkSession, data_dir: str, table: str) -> str:
    csv_dir = new_scratch_path(spark, "files")
    csv_files.write_line_files(read_table(spark, data_dir, table), csv_dir)
    return csv_dir


def read_points_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the 2D CSV lines into typed and quarantine tables and return each line's status."""
    load_result = load_lines(
        read_table(spark, data_dir, "csv_lines_2d"), new_scratch_path(spark, "load"), XY
    )
    line_statuses = union_all(
        [load_result.points.withColumn("status", F.lit(OK)), load_result.quarantine]
    )
    return line_statuses.select("file_name", "line_no", "status", "point_id", *XY)


READ_POINTS_CSV_SQL = f"WITH {_LINES_2D} FROM parsed"


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each 2D CSV file's column types to detect files that aren't integer point data."""
    return infer_column_types(read_table(spark, data_dir, "csv_lines_2d"))


INFER_CSV_SCHEMA_SQL = rf"""
WITH {_LINES_2D},
heads AS (
    SELECT file_name, generate_subscripts(names, 1)::INT AS position, unnest(names) AS column_name
    FROM headers
),
cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS position, unnest(fields) AS field
    FROM body WHERE len(fields) = len(names)
),
typed AS (
    SELECT *, regexp_extract(field, '^[+-]?[0-9]+$') AS digits, CASE
        WHEN field = '' THEN NULL
        WHEN try_cast(digits AS INT) IS NOT NULL THEN 1
        WHEN try_cast(digits AS BIGINT) IS NOT NULL THEN 2
        WHEN regexp_full_match(field, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 3
        ELSE 4 END AS width
    FROM cells
)
SELECT file_name, heads.position, column_name,
    ['int', 'bigint', 'double', 'string'][coalesce(max(width), 4)] AS inferred_type,
    count(width) AS n_values, count(field) - count(width) AS n_empty
FROM heads LEFT JOIN typed USING (file_name, position) GROUP BY ALL
"""


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header, rows and point ids of each 3D CSV file before a run."""
    return validate_files(read_table(spark, data_dir, "csv_lines_3d"), XYZ)


VALIDATE_CSV_FILES_SQL = f"""
WITH {_LINES_3D}
SELECT file_name, header_ok, count(line_no) AS n_lines, count(point_id) AS n_points,
    count(DISTINCT point_id) AS n_ids,
    header_ok AND range(1, count(line_no) + 1)
        = coalesce(list(point_id ORDER BY point_id) FILTER (status = 'ok'), []) AS file_ok
FROM headers LEFT JOIN parsed USING (file_name) GROUP BY file_name, header_ok
"""


def write_points_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each 2D dataset to its own directory of CSV files and read the output back."""
    output_dir = new_scratch_path(spark, "published")
    csv_files.publish_datasets(read_table(spark, data_dir, "points_2d"), output_dir, XY)
    exported_points = csv_files.read_exported_points(
        spark, output_dir, XY, key="dataset_id"
    )
    return exported_points.select("dataset_id", "point_id", *XY)


WRITE_POINTS_CSV_SQL = "SELECT dataset_id, point_id, x, y FROM points_2d"


def generate_points_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate random 2D load test data the size of ``points_2d``, round-tripped through CSV."""
    return _generate_and_read_back(
        spark, read_table(spark, data_dir, "points_2d").count(), DEFAULT_BOUNDS_2D
    )


def generate_points_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate random coarse-grid 3D data the size of ``points_3d``, round-tripped through CSV."""
    return _generate_and_read_back(
        spark, read_table(spark, data_dir, "points_3d").count(), COARSE_BOUNDS_3D
    )


def _generate_and_read_back(
    spark: SparkSession, n_points: int, bounds: dict[str, tuple[int, int]]
) -> DataFrame:
    output_dir = new_scratch_path(spark, "generated")
    csv_files.write_points_csv(
        generate_points(spark, n_points, bounds, seed=1), output_dir, list(bounds)
    )
    return csv_files.read_exported_points(spark, output_dir, list(bounds))
