"""Validate a stored text report against its source points."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orthant.functions.lines import parse_report_line, parse_size_line
from orthant.operators.counting import dominance_count
from orthant.operators.points import drop_incomplete
from orthant.plans.joins import union_all
from orthant.plans.workspace import checkpoint, checkpoint_and_count
from orthant.sources.csv_files import read_points_csv
from orthant.sources.tables import read_path, write_record, write_table


@dataclass(frozen=True)
class ReportAudit:
    """Result of ``audit_report``: one comparison row per id and location, plus error counts."""

    comparison: DataFrame
    n_differences: int
    n_unreadable: int
    size_is_right: bool

    @property
    def passed(self) -> bool:
        return self.size_is_right and not self.n_differences and not self.n_unreadable


def audit_report(
    spark: SparkSession,
    points_path: str,
    report_path: str,
    output_path: str,
    axes: Sequence[str],
    input_format: str = "parquet",
) -> ReportAudit:
    """Find incorrect, missing and extra lines in a report, and validate its declared size.

    Neither input is modified. The tables ``differences``, ``unreadable`` and, last, ``verdict``
    are written to the new directory ``output_path``. In the comparison, ``n_points`` and
    ``n_lines`` are each side's row counts per id and location, ``expected`` is the recomputed
    dominance count and ``actual`` is the largest reported one. ``status`` is ``missing``,
    ``extra``, ``differs`` or ``match``.
    """
    key_cols = ["point_id", *axes]
    if input_format == "csv":
        points = read_points_csv(spark, points_path, axes)
    else:
        points = read_path(spark, points_path, input_format)
    points, n_points = checkpoint_and_count(drop_incomplete(points.select(*key_cols)))

    text = spark.read.text(report_path).selectExpr(
        "value AS line", "_metadata.file_path AS path"
    )
    lines = text.withColumns(
        parse_report_line("line", axes) | {"_size": parse_size_line("line")}
    )
    is_result = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in [*key_cols, "greater_count"])
    )
    is_unreadable = ~is_result & F.col("_size").isNull()
    # Parse the report once: checkpoint the parsed values, with raw text only for malformed lines.
    lines = lines.withColumns(
        {name: F.when(is_unreadable, F.col(name)) for name in text.columns}
    )
    size_metrics = Observation()
    lines = lines.observe(
        size_metrics, F.count("_size").alias("n"), F.max("_size").alias("size")
    )
    lines, n_unreadable = checkpoint_and_count(lines, is_unreadable)
    unreadable = lines.filter(is_unreadable).select("path", "line")
    _write_mismatches(unreadable, n_unreadable, f"{output_path}/unreadable")

    is_difference = F.col("status") != "match"
    comparison = _reconcile_report(
        dominance_count(points, axes), lines.filter(is_result), key_cols
    )
    comparison, n_differences = checkpoint_and_count(comparison, is_difference)
    _write_mismatches(
        comparison.filter(is_difference), n_differences, f"{output_path}/differences"
    )
    summary = {
        "n_differences": n_differences,
        "n_unreadable": n_unreadable,
        "size_is_right": size_metrics.get == {"n": 1, "size": n_points},
    }
    audit = ReportAudit(comparison, **summary)
    write_record(spark, f"{output_path}/verdict", passed=audit.passed, **summary)
    return audit


def _write_mismatches(mismatches: DataFrame, n_mismatches: int, path: str) -> None:
    """Write ``mismatches`` as a table, skipping the scan if it is known to be empty."""
    write_table(mismatches if n_mismatches else mismatches.limit(0), path)


def _reconcile_report(
    points: DataFrame, lines: DataFrame, key_cols: list[str]
) -> DataFrame:
    sides = [
        df.select(*key_cols, F.col("greater_count").alias(name))
        for name, df in (("_true", points), ("_stated", lines))
    ]
    n_points = F.count("_true")
    n_lines = F.count("_stated")
    expected = F.max("_true")
    status = (
        F.when(n_lines < n_points, "missing")
        .when(n_lines > n_points, "extra")
        .when(
            (F.min("_stated") != expected) | (F.max("_stated") != expected), "differs"
        )
        .otherwise("match")
    )
    return (
        union_all(sides)
        .groupBy(*key_cols)
        .agg(
            n_points.alias("n_points"),
            n_lines.alias("n_lines"),
            expected.alias("expected"),
            F.max("_stated").alias("actual"),
            status.alias("status"),
        )
    )
