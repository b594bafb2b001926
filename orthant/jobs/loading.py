"""Load CSV lines into a typed table, quarantining rejected lines for inspection."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orthant.operators.csv_lines import OK, parse_lines
from orthant.plans.workspace import checkpoint
from orthant.sources.tables import write_table


@dataclass(frozen=True)
class LoadResult:
    """The two tables written by ``load_lines``."""

    points: DataFrame
    quarantine: DataFrame


def load_lines(lines: DataFrame, target: str, axes: Sequence[str]) -> LoadResult:
    """Write valid lines to ``target/points`` and all others to ``target/quarantine``.

    Both tables include the file name and line number. The quarantine table also includes the raw
    text and the rejection reason.
    """
    is_valid = F.col("status") == OK
    rejected_text = F.when(~is_valid, F.col("line_text"))
    parsed = checkpoint(parse_lines(lines, axes).withColumn("line_text", rejected_text))
    points = parsed.filter(is_valid).select("file_name", "line_no", "point_id", *axes)
    rejected = parsed.filter(~is_valid).select(
        "file_name", "line_no", "line_text", "status"
    )
    return LoadResult(
        write_table(points, f"{target}/points"),
        write_table(rejected, f"{target}/quarantine"),
    )
