"""Readers and writers for CSV point files.

A *logical file* is either a single file or a directory of ``part-`` files that each start with the
header, which is how Spark writes large outputs. Large files are read in splits, like any text
input. A logical file is named by its path relative to the directory being read.
"""

import logging
import re
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orthant.operators.csv_lines import (
    ID_HEADER,
    OK,
    extract_headers,
    with_header_layout,
    with_parsed_points,
)
from orthant.plans.joins import join_lookup
from orthant.plans.slabs import repartition_by_range, target_slab_count
from orthant.plans.workspace import checkpoint, checkpoint_and_count
from orthant.sources import filesystem, staging

logger = logging.getLogger(__name__)

_FOLDER_PREFIX = "file_name="
_PART_SUFFIX = r"/part-\d{5}[^/]*\z"
_SCHEME_AND_HOST = r"^[^/]*:(//[^/]*)?"
_BYTE_ORDER_MARK = "﻿"


def read_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Recursively read the raw lines of all files in ``paths``, as input for ``parse_points``."""
    path_list = [paths] if isinstance(paths, str) else list(paths)
    return _with_file_metadata(spark.read.text(path_list, recursiveFileLookup=True))


def read_text_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files that arrive in ``folder`` like ``read_text``, creating it if needed.

    By default, a micro-batch includes all available files. Do not use ``files_per_batch`` with
    multi-part files, as it could spread the parts of one logical file across batches.
    """
    filesystem.make_dir(spark, folder)
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return _with_file_metadata(
        spark.readStream.options(**options).text(folder, recursiveFileLookup=True)
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "value AS line_text",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
    )


def parse_points(text_df: DataFrame, axes: Sequence[str], root: str = "/") -> DataFrame:
    """Parse each valid line of ``text_df`` into ``file_name``, ``point_id`` and the axis columns.

    Each file is parsed using its own header. Line numbers are not needed because a valid header
    line never parses as a point. File names are relative to the ``root`` directory.
    """
    first_splits = _summarize_splits(_with_row_index(text_df.filter("split = 0")))
    file_name = _file_name(text_df.sparkSession, F.col("path"), root)
    headers = first_splits.select("path", "header", file_name.alias("file_name"))
    parsed = with_parsed_points(
        join_lookup(text_df, with_header_layout(headers, axes), ["path"]), axes
    )
    return parsed.filter(F.col("status") == OK).select("file_name", "point_id", *axes)


def read_points_csv(spark: SparkSession, path: str, axes: Sequence[str]) -> DataFrame:
    """Recursively read the points from all CSV files in ``path``, dropping invalid lines."""
    return parse_points(read_text(spark, path), axes, path)


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Recursively read ``paths`` into a table of lines, keyed by path and 1-based line number.

    Line numbers continue across the parts of a logical file, and repeated headers are dropped.
    """
    text_df = checkpoint(_with_row_index(read_text(spark, paths)))
    file_window = Window.partitionBy("file_name").orderBy("path", "split")
    repeats_header = (
        (F.row_number().over(file_window) > 1)
        & F.expr("split = 0 AND header != ''")
        & (F.col("header") == F.first("header").over(file_window))
    )
    cumulative_lines = F.sum(F.expr("_size - _skipped")).over(file_window)
    splits = (
        _summarize_splits(text_df)
        .withColumn("file_name", _file_path(F.col("path")))
        .withColumn("_skipped", repeats_header.cast("int"))
        .withColumn("_shift", cumulative_lines - F.expr("_first + _size - 1"))
        .drop("header")
    )
    lines = join_lookup(text_df, splits, ["path", "split"]).filter(
        "_row >= _first + _skipped"
    )
    return lines.selectExpr("file_name", "_row + _shift AS line_no", "line_text")


def _with_row_index(text_df: DataFrame) -> DataFrame:
    """Add a ``_row`` index that is consecutive within each split."""
    return text_df.withColumn("_row", F.monotonically_increasing_id())


def _summarize_splits(text_df: DataFrame) -> DataFrame:
    """Return each split's line count (``_size``), ``_first`` row index and candidate ``header``.

    The candidate is the split's first line. Lines that don't contain the ID column name are
    blanked, so partial aggregation collapses nearly all of them before the shuffle.
    """
    line = F.col("line_text")
    header = F.when(line.contains(ID_HEADER), line).otherwise("").alias("header")
    header_groups = text_df.groupBy("path", "split", header).agg(
        F.count("*").alias("_lines"), F.min("_row").alias("_row")
    )
    return header_groups.groupBy("path", "split").agg(
        F.sum("_lines").alias("_size"),
        F.min("_row").alias("_first"),
        F.min_by("header", "_row").alias("header"),
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List ``file_name``, ``path`` and ``size`` of the files under ``folder`` without reading them."""
    listing = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    file_name = _file_name(spark, F.col("_metadata.file_path"), folder)
    return listing.select(
        file_name.alias("file_name"), "path", F.col("length").alias("size")
    )


def _file_path(uri: Column) -> Column:
    """Return the path of the logical file that a physical file belongs to."""
    return _percent_decode(F.regexp_replace(uri, _PART_SUFFIX, ""))


def _file_name(spark: SparkSession, uri: Column, root: str) -> Column:
    """Return a logical file's path relative to ``root``.

    Falls back to the base name if the file is ``root`` itself, or the full path if it is outside.
    """
    root = re.sub(_SCHEME_AND_HOST, "", filesystem.qualify_path(spark, root)).rstrip(
        "/"
    )
    path = F.regexp_replace(_file_path(uri), _SCHEME_AND_HOST, "")
    relative_path = F.when(
        path.startswith(f"{root}/"), F.substr(path, F.lit(len(root) + 2))
    )
    name = F.coalesce(
        relative_path, F.when(path == root, root.rpartition("/")[2]), path
    )
    partition_value = _percent_decode(F.substr(name, F.lit(len(_FOLDER_PREFIX) + 1)))
    return F.when(name.startswith(_FOLDER_PREFIX), partition_value).otherwise(name)


def _percent_decode(encoded: Column) -> Column:
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def write_line_files(
    lines: DataFrame, folder: str, partition_exprs: Mapping[str, Column] | None = None
) -> None:
    """Write a table of lines back to CSV files, one directory per ``file_name``.

    A large file is written by multiple tasks, as part files that each start with its header.
    ``partition_exprs`` adds parent partition columns, given as expressions on ``file_name``.
    """
    n_lines = lines.count()
    n_tasks = target_slab_count(lines.sparkSession, n_lines)
    chunk_id = F.floor(F.col("line_no") / (n_lines // (2 * n_tasks) + 1))
    task_id = F.pmod(F.hash("file_name") + chunk_id, F.lit(n_tasks)).cast("int")
    assigned = lines.select("file_name", "line_no", "line_text", task_id.alias("_task"))

    headers, n_files = checkpoint_and_count(extract_headers(lines))
    header_lines = headers.selectExpr("file_name", "header_no AS line_no")
    body = join_lookup(
        assigned, header_lines, ["file_name", "line_no"], "anti", at_most=n_files
    )
    # Readers strip a leading byte order mark (BOM), so prepend another if the header starts with one.
    bom = F.when(F.col("header").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK)
    part_headers = headers.join(
        assigned.select("file_name", "_task").distinct(), "file_name"
    ).select(
        "file_name",
        F.col("header_no").alias("line_no"),
        F.concat_ws("", bom, "header").alias("line_text"),
        "_task",
    )

    partition_cols = [*(partition_exprs or {}), "file_name"]
    (
        body.unionByName(part_headers)
        .repartitionById(n_tasks, "_task")
        .withColumns(dict(partition_exprs or {}))
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line_text")
        .write.partitionBy(*partition_cols)
        .text(folder)
    )


def write_points_csv(points: DataFrame, path: str, axes: Sequence[str]) -> bool:
    """Write points with the header ``index,<axes>``. Return False if ``path`` already exists.

    ``path`` is published only after all points are written, so an interrupted job can be rerun.
    """
    spark = points.sparkSession
    folder, _, name = filesystem.qualify_path(spark, path).rpartition("/")
    staging.check_no_incomplete_moves(spark, folder, filesystem.escape_glob(name))
    if filesystem.exists(spark, path):
        logger.warning("%s exists and is left untouched", path)
        return False
    writer = points.select(F.col("point_id").alias(ID_HEADER), *axes).write.option(
        "header", True
    )
    staging.publish(
        spark,
        folder,
        lambda tmp_dir: writer.csv(f"{tmp_dir}/{name}"),
        filesystem.escape_glob(name),
    )
    return True


def publish_datasets(
    points: DataFrame, folder: str, axes: Sequence[str], key: str = "dataset_id"
) -> list[str]:
    """Write each dataset to the partition ``folder/<key>=<value>``, skipping existing partitions.

    Returns the partition values that already existed. A large dataset is split across tasks and
    files. A partition is published only once it is complete, so an interrupted job can be rerun.
    """
    spark = points.sparkSession
    staging.check_no_incomplete_moves(spark, folder, f"{key}=*")
    partition_dirs = filesystem.matching(spark, folder, f"{key}=*")
    existing_values = [unquote(name.partition("=")[2]) for name in partition_dirs]
    if existing_values:
        logger.warning(
            "%d data sets exist in %s and are left untouched",
            len(existing_values),
            folder,
        )
        existing_df = spark.createDataFrame(pa.table({"_name": existing_values}))
        keyed_points = points.withColumn("_name", F.col(key).cast("string"))
        points = join_lookup(
            keyed_points, existing_df, ["_name"], "anti", at_most=len(existing_values)
        )
    output_df = points.select(key, F.col("point_id").alias(ID_HEADER), *axes)
    writer = (
        repartition_by_range(output_df, output_df.columns)
        .write.partitionBy(key)
        .option("header", True)
    )
    staging.publish(spark, folder, writer.csv, f"{key}=*")
    return existing_values


def read_exported_points(
    spark: SparkSession, path: str, axes: Sequence[str], key: str | None = None
) -> DataFrame:
    """Read the output of ``write_points_csv`` or ``publish_datasets``, preserving nulls.

    For ``publish_datasets`` output, ``key`` is the name of the partition column.
    """
    columns = [f"{ID_HEADER} bigint", *[f"{axis} int" for axis in axes]]
    schema = ", ".join(columns if key is None else [*columns, f"{key} bigint"])
    df = spark.read.csv(path, schema, header=True, enforceSchema=False, mode="FAILFAST")
    return df.withColumnRenamed(ID_HEADER, "point_id")
