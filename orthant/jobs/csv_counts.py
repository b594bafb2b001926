"""End-to-end jobs that read CSV files and write the dominance count of every point."""

import logging
import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orthant.functions.lines import SIZE_FORMAT, report_line
from orthant.operators.counting import dominance_count, dominance_count_and_size
from orthant.plans.workspace import checkpoint, checkpoint_and_count
from orthant.sources import filesystem
from orthant.sources.csv_files import (
    list_files,
    parse_points,
    read_points_csv,
    read_text,
)
from orthant.sources.versioned import AppendTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """The result of ``count_csv``: the number of valid points and the dominance count of each."""

    n_points: int
    counts: DataFrame

    @property
    def summary(self) -> str:
        return SIZE_FORMAT % self.n_points


def count_csv(
    spark: SparkSession, source: str, target: str, axes: Sequence[str]
) -> Report:
    """Compute the dominance count of every point in ``source``, and write a report to ``target``.

    All files are treated as one dataset. Incomplete and malformed lines are dropped before
    counting. ``target`` must not exist yet; see ``write_report``.
    """
    if filesystem.exists(spark, target):
        raise FileExistsError(f"{target} exists already")
    points, n_points = checkpoint_and_count(
        read_points_csv(spark, source, axes).drop("file_name")
    )
    counts = checkpoint(dominance_count(points, axes))
    counts = counts.withColumn("report_line", report_line("point_id", axes))
    write_report(counts.select("report_line"), n_points, target)
    return Report(n_points, counts)


def write_report(lines: DataFrame, n_points: int, target: str) -> None:
    """Write the lines as a folder of text files, then ``size.txt`` with the number of points."""
    lines.write.text(target)
    filesystem.write_line(
        lines.sparkSession, f"{target}/size.txt", SIZE_FORMAT % n_points
    )


def count_each_csv(
    spark: SparkSession,
    source: str,
    target: str,
    axes: Sequence[str],
    files_per_commit: int = 10_000,
    bytes_per_commit: int = 2**39,
) -> DataFrame:
    """Compute dominance counts within each file in ``source``, and store them by file in ``target``.

    Files are processed and committed in batches. The job is incremental: a rerun after an
    interruption, or after new files arrive, processes only files with no committed result. Files
    are identified by their path relative to ``source``. Returns all stored results.
    """
    columns = ["file_name string", "point_id bigint", *[f"{axis} int" for axis in axes]]
    schema = StructType.fromDDL(
        ", ".join([*columns, "n_points bigint", "greater_count bigint"])
    )
    results = AppendTable(spark, target, schema, ["file_name"])

    pending = list_files(spark, source)
    if labels := results.labels():
        manifests = [
            filesystem.escape_glob(_manifest_path(target, label)) for label in labels
        ]
        pending = pending.join(spark.read.parquet(*manifests), "file_name", "anti")
    for batch in _batch_files(checkpoint(pending), files_per_commit, bytes_per_commit):
        # Write the manifest first. It is ignored until results are committed under the same label.
        label = uuid.uuid4().hex
        spark.createDataFrame(batch).coalesce(1).write.parquet(
            _manifest_path(target, label)
        )
        paths = [filesystem.escape_glob(path) for path in batch["path"].to_pylist()]
        results.commit(label, partial(_count_files, spark, paths, axes, source))
    return results.read()


def _manifest_path(target: str, label: str) -> str:
    """Return the path of the manifest of a commit's input files, including those with no points."""
    return f"{target}/_files/{label}"


def _batch_files(
    files: DataFrame, max_files: int, max_bytes: int
) -> Iterator[pa.Table]:
    """Hash ``files`` into batches of roughly the given size, keeping a file's parts together."""
    n_files, n_bytes = files.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
    ).first()
    logger.info("%d files with %d bytes have no result yet", n_files, n_bytes)
    n_batches = math.ceil(max(n_files / max_files, n_bytes / max_bytes))
    for batch_id in range(n_batches):
        batch = files.filter(
            F.pmod(F.xxhash64("file_name"), F.lit(n_batches)) == batch_id
        ).toArrow()
        if batch.num_rows:
            yield batch


def _count_files(
    spark: SparkSession, paths: list[str], axes: Sequence[str], root: str
) -> DataFrame:
    points = checkpoint(parse_points(read_text(spark, paths), axes, root))
    return dominance_count_and_size(points, axes, ["file_name"])
