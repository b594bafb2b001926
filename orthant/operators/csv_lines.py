"""Parse CSV lines into points and report why invalid lines were rejected.

A *lines* DataFrame has ``file_name``, ``line_no`` and ``line_text``. Each file's first line is its
header. A valid header contains ``index`` and every axis exactly once, in any order; extra columns
are allowed. Headers are joined to the lines, so no file is ever collected into a single task.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orthant.functions.csv_fields import (
    FIELD_TYPES,
    infer_type_index,
    split_fields,
    to_integer,
)
from orthant.plans.joins import join_lookup
from orthant.plans.workspace import checkpoint_and_count

ID_HEADER = "index"
OK = "ok"


def extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``header`` and its line number, ``header_no``."""
    first_line_nos_df = lines_df.groupBy("file_name").agg(
        F.min("line_no").alias("start")
    )
    # This is 1 unless a file is missing its leading lines, so very little text is aggregated below.
    max_header_no = first_line_nos_df.agg(F.max("start")).first()[0]
    return (
        lines_df.filter(F.col("line_no") <= F.lit(max_header_no))
        .groupBy("file_name")
        .agg(
            F.min("line_no").alias("header_no"),
            F.min_by("line_text", "line_no").alias("header"),
        )
    )


def with_header_layout(headers_df: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Replace ``header`` with ``header_ok`` and the layout columns ``with_parsed_points`` needs."""
    fields = F.col("_names")
    required_names = [ID_HEADER, *axes]
    appears_once = [
        F.size(fields) - F.size(F.array_remove(fields, name)) == 1
        for name in required_names
    ]
    layout_cols = {
        "header_ok": reduce(and_, appears_once),
        "_width": F.size(fields),
        **{
            f"_at_{name}": F.array_position(fields, name).cast("int") - 1
            for name in required_names
        },
    }
    split_df = headers_df.withColumn("_names", split_fields(F.col("header")))
    return split_df.withColumns(layout_cols).drop("header", "_names")


def with_parsed_points(lines_df: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Parse lines joined with their header layout into ``status``, ``point_id`` and the axes.

    The status is the first match among ``bad_header``, ``field_count``, ``incomplete`` (an empty
    field), ``not_integer`` and ``ok``. The ID and axes are null unless the status is ``ok``.
    """
    fields = F.col("_fields")
    value_cols = {
        "point_id": to_integer(F.get(fields, F.col(f"_at_{ID_HEADER}")), "bigint"),
        **{
            axis: to_integer(F.get(fields, F.col(f"_at_{axis}")), "int")
            for axis in axes
        },
    }
    status = (
        F.when(~F.col("header_ok"), "bad_header")
        .when(F.size(fields) != F.col("_width"), "field_count")
        .when(F.array_contains(fields, ""), "incomplete")
        .when(reduce(or_, [F.col(name).isNull() for name in value_cols]), "not_integer")
        .otherwise(OK)
    )
    parsed_df = lines_df.withColumn(
        "_fields", split_fields(F.col("line_text"))
    ).withColumns(value_cols)
    return (
        parsed_df.withColumn("status", _block_filter_pushdown(status))
        .withColumns(
            {name: F.when(F.col("status") == OK, F.col(name)) for name in value_cols}
        )
        .drop("_fields", "_width", *[f"_at_{name}" for name in (ID_HEADER, *axes)])
    )


def _block_filter_pushdown(value: Column) -> Column:
    """Block predicate pushdown, which would duplicate the parsing expressions in later filters."""
    return F.explode(F.array(value))


def _parse_all(lines_df: DataFrame, axes: Sequence[str]) -> DataFrame:
    layouts_df = with_header_layout(extract_headers(lines_df), axes)
    return with_parsed_points(join_lookup(lines_df, layouts_df, ["file_name"]), axes)


def parse_lines(lines_df: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Return all non-header lines with the columns added by ``with_parsed_points``."""
    data_lines_df = _parse_all(lines_df, axes).filter("line_no > header_no")
    return data_lines_df.drop("header_no", "header_ok")


def validate_files(lines_df: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Return ``header_ok``, ``n_lines``, ``n_points``, ``n_ids`` and ``file_ok`` for each file.

    A file is valid if its header is valid, every data line parses as a point, and the IDs are
    exactly 1 to ``n_lines`` in any order.
    """
    id_counts_df = (
        _parse_all(lines_df, axes)
        .groupBy("file_name", "header_ok", "point_id")
        .agg(F.count_if(F.col("line_no") > F.col("header_no")).alias("_lines"))
    )
    file_stats_df = id_counts_df.groupBy("file_name", "header_ok").agg(
        F.sum("_lines").alias("n_lines"),
        F.expr("sum(if(point_id IS NULL, 0, _lines))").alias("n_points"),
        F.count("point_id").alias("n_ids"),
        F.expr("min(point_id) = 1 AND max(point_id) = count(point_id)").alias(
            "_no_gaps"
        ),
    )
    is_valid = F.expr("header_ok AND n_ids = n_lines AND (n_lines = 0 OR _no_gaps)")
    return file_stats_df.withColumn("file_ok", is_valid).drop("_no_gaps")


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file.

    Lines whose field count differs from the header's are ignored. The result has ``position``
    (1-based), ``column_name``, ``inferred_type``, ``n_values`` and ``n_empty``.
    """
    headers_df, n_files = checkpoint_and_count(extract_headers(lines_df))
    header_fields = split_fields(F.col("header"))
    column_names_df = headers_df.select(
        "file_name", F.posexplode(header_fields).alias("_at", "column_name")
    )
    widths_df = headers_df.select(
        "file_name", "header_no", F.size(header_fields).alias("_width")
    )
    column_key = ["file_name", "_at"]
    column_stats_df = (
        join_lookup(lines_df, widths_df, ["file_name"], at_most=n_files)
        .withColumn("_fields", _block_filter_pushdown(split_fields(F.col("line_text"))))
        .filter("line_no > header_no AND size(_fields) = _width")
        .select("file_name", F.posexplode("_fields").alias("_at", "_field"))
        .groupBy(*column_key)
        .agg(
            F.max(infer_type_index(F.col("_field"))).alias("_type"),
            F.count_if(F.col("_field") != "").alias("n_values"),
            F.count_if(F.col("_field") == "").alias("n_empty"),
        )
    )
    type_name = F.lit(list(FIELD_TYPES))[
        F.coalesce("_type", F.lit(FIELD_TYPES.index("string")))
    ]
    return column_names_df.join(column_stats_df, column_key, "left").select(
        "file_name",
        (F.col("_at") + 1).alias("position"),
        "column_name",
        type_name.alias("inferred_type"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in ("n_values", "n_empty")],
    )
