"""Tests that results are unchanged when shuffle output is lost, as after an executor failure."""

import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orthant import dominance_count, location_counts, running_total
from orthant.plans.joins import join_lookup
from tests.support import to_multiset, configured, override_size_limits, start_session

XYZ = ["x", "y", "z"]

JOBS = {
    "rows": lambda df: dominance_count(df, XYZ),
    "locations": lambda df: location_counts(df, XYZ),
    "running total": lambda df: running_total(df, XYZ, {"total": F.col("id")}),
    "salted join": lambda df: join_lookup(df, df.groupBy("x").count(), ["x"]),
}


def run_before_and_after_a_loss(job: str, folder: Path):
    """Return results before and after shuffle loss, and the deleted and rewritten file counts."""
    shuffle_dir = folder / "shuffles"
    # This variable overrides ``spark.local.dir``, and this process has not started its JVM yet.
    os.environ["SPARK_LOCAL_DIRS"] = str(shuffle_dir)
    # Allow more stage attempts: missing files are detected one at a time here, not per executor.
    spark = start_session(folder, {"spark.stage.maxConsecutiveAttempts": "30"})

    def list_shuffle_files():
        return set(shuffle_dir.rglob("shuffle_*.data"))

    # A third of the rows share one location, and the input is itself the output of a shuffle.
    points_df = spark.range(0, 3000, 1, 4).repartition(4, "id")
    points_df = points_df.withColumns(
        {a: F.expr(f"if(id % 3 = 0, 0, hash(id, '{a}'))") for a in XYZ}
    )
    no_auto_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": -1}
    with override_size_limits(spark, 1000, 1000), configured(
        spark, no_auto_broadcast_conf
    ):
        result_df = JOBS[job](points_df)
        preexisting_files = list_shuffle_files()
        before = to_multiset(result_df)

    written_files = list_shuffle_files()
    lost_files = sorted(written_files - preexisting_files, key=lambda file: file.name)[
        ::2
    ]
    for file in lost_files:
        file.unlink()
    return (
        before,
        to_multiset(result_df),
        len(lost_files),
        len(list_shuffle_files() - written_files),
    )


@pytest.fixture(scope="module")
def run_apart(tmp_path_factory):
    """Run jobs in a subprocess, as a local session cannot recover from losing its only executor."""
    folder = tmp_path_factory.mktemp("failures")
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        yield lambda job: pool.submit(run_before_and_after_a_loss, job, folder).result()


@pytest.mark.parametrize("job", JOBS)
def test_recomputing_lost_shuffle_output_gives_same_result(run_apart, job):
    before, after, n_lost, n_rewritten = run_apart(job)
    assert after == before
    assert n_lost > 0
    assert n_rewritten > 0
