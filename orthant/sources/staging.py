"""Atomic publishing of output directories through a staging directory."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from orthant.sources import filesystem

# Spark's readers skip names that start with an underscore.
_STAGING_PREFIX = "_staging-"
_MOVING_MARKER = "_moving"


def check_no_incomplete_moves(spark: SparkSession, folder: str, pattern: str) -> None:
    """Raise an error if a job was interrupted while moving a matching entry into ``folder``.

    On storage without atomic directory renames, such as object stores, the entry may be incomplete.
    """
    if markers := filesystem.matching(
        spark, folder, f"{_STAGING_PREFIX}*/{_MOVING_MARKER}/{pattern}"
    ):
        staging_name, _, name = markers[0].split("/")
        raise OSError(
            f"{folder}/{name} is unfinished; remove it and {folder}/{staging_name}, and retry"
        )


def publish(
    spark: SparkSession, folder: str, write_fn: Callable[[str], None], pattern: str
) -> None:
    """Run ``write_fn`` on a hidden staging directory, then move matching entries to ``folder``."""
    staging_dir = f"{folder}/{_STAGING_PREFIX}{uuid.uuid4().hex}"
    data_dir = f"{staging_dir}/written"
    try:
        write_fn(data_dir)
    except Exception:
        filesystem.delete_owned_dir(spark, staging_dir)
        raise
    for name in filesystem.matching(spark, data_dir, pattern):
        marker = f"{staging_dir}/{_MOVING_MARKER}/{name}"
        filesystem.make_dir(spark, marker)
        filesystem.move(spark, f"{data_dir}/{name}", f"{folder}/{name}")
        filesystem.delete_owned_dir(spark, marker)
    filesystem.delete_owned_dir(spark, staging_dir)
