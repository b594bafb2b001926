"""Plain Parquet table I/O. A data directory contains one ``<name>.parquet`` per table."""

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from orthant.sources.filesystem import escape_glob

# Write options that force a _SUCCESS marker, even if the cluster has disabled markers.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_BOUNDS_SCHEMA = "x_lo int, x_hi int, y_lo int, y_hi int, z_lo int, z_hi int"
_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"

SCHEMAS = {
    "points_2d": "point_id bigint, x int, y int, dataset_id bigint, weight int, "
    "recorded_at timestamp_ntz, remark string",
    "points_3d": "point_id bigint, x int, y int, z int, dataset_id bigint, "
    "recorded_at timestamp_ntz, accepted boolean",
    "queries_2d": "query_id bigint, x int, y int, dataset_id bigint, asked_at timestamp_ntz",
    "queries_3d": "query_id bigint, x int, y int, z int",
    "point_changes": "change_id bigint, point_id bigint, change_kind string, x int, y int, "
    "dataset_id bigint, changed_at timestamp_ntz",
    "probe_points": "probe_id bigint, x int, y int, z int",
    "query_boxes": f"box_id bigint, {_BOUNDS_SCHEMA}",
    "datasets": f"dataset_id bigint, dataset_name string, n_axes int, {_BOUNDS_SCHEMA}",
    "csv_lines_2d": _LINES_SCHEMA,
    "csv_lines_3d": _LINES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Read a table, or only the given ``columns``. The schema is inferred if not in ``SCHEMAS``."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    df = reader.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def read_path(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a table in any format Spark supports. CSV requires a header, and its types are inferred."""
    csv_options = {"header": True, "inferSchema": True, "enforceSchema": False}
    return spark.read.load(
        path, file_format, **(csv_options if file_format == "csv" else {})
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, which must not exist, and return the written table."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def write_record(spark: SparkSession, path: str, **fields) -> None:
    """Write a few small values, such as model parameters, as a single-row table."""
    record = spark.createDataFrame(pa.Table.from_pylist([fields]))
    record.coalesce(1).write.options(**SUCCESS_MARKER_OPTIONS).parquet(path)


def read_record(spark: SparkSession, path: str) -> Row:
    """Read the row written by ``write_record``."""
    return spark.read.parquet(escape_glob(path)).first()
