"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orthant.session import is_local_mode

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``.

    Where the setting is absent, a single-machine session gets a temporary folder. A cluster
    session is refused, because its executors could not all reach such a folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root = spark.conf.get(CHECKPOINT_DIR, None)
        if root is None and not is_local_mode(sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(root or _create_temp_dir())
    return sc.getCheckpointDir()


def _create_temp_dir() -> str:
    """Create a local temporary directory that is deleted when this process exits."""
    temp_dir = tempfile.mkdtemp(prefix="orthant-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to reliable storage and truncate its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and, in the same pass, count all rows or those matching ``condition``."""
    observation = Observation()
    count = F.count("*") if condition is None else F.count_if(condition)
    checkpointed_df = checkpoint(df.observe(observation, count.alias("rows")))
    return checkpointed_df, observation.get["rows"]
