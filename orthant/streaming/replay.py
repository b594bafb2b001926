"""Replay stored data as a stream to backfill a streaming job."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orthant.plans.workspace import new_scratch_path
from orthant.sources import filesystem
from orthant.sources.csv_files import write_line_files


def replay_table(df: DataFrame, n_batches: int) -> DataFrame:
    """Replay ``df`` as a file stream with the same schema, in about ``n_batches`` micro-batches."""
    path = new_scratch_path(df.sparkSession, "replay")
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
        path
    )
    n_files = len(filesystem.matching(df.sparkSession, path, "part-*"))
    return _file_stream(df, path, n_files, n_batches)


def replay_parquet(df: DataFrame, path: str, n_batches: int) -> DataFrame:
    """Replay ``df``, a projection of the Parquet table at ``path``, without a copy if possible."""
    n_files = len(df.inputFiles())
    if n_files < max(n_batches, 2):
        return replay_table(df, n_batches)
    return _file_stream(df, path, n_files, n_batches)


def _file_stream(
    template_df: DataFrame, path: str, n_files: int, n_batches: int
) -> DataFrame:
    reader = template_df.sparkSession.readStream.schema(template_df.schema)
    files_per_batch = max(1, math.ceil(n_files / n_batches))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def deliver_files(
    lines: DataFrame, landing_dir: str, n_deliveries: int
) -> Iterator[str]:
    """Write ``lines`` as CSV files and move one batch of them into ``landing_dir`` per iteration.

    Yields each delivery's directory after it is moved. All parts of a file share one delivery.
    """
    spark = lines.sparkSession
    staging_dir = new_scratch_path(spark, "outbox")
    delivery_id = F.pmod(F.xxhash64("file_name"), F.lit(n_deliveries))
    write_line_files(lines, staging_dir, {"delivery": delivery_id})
    for partition_dir in filesystem.matching(spark, staging_dir, "delivery=*"):
        filesystem.move(
            spark, f"{staging_dir}/{partition_dir}", f"{landing_dir}/{partition_dir}"
        )
        yield f"{landing_dir}/{partition_dir}"
