"""Test that each streaming job produces the same table regardless of batching and restarts."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from orthant.jobs.index import DominanceIndex
from orthant.jobs.stores import PointStore
from orthant.sources.csv_files import read_text_stream
from orthant.sources.tables import SCHEMAS
from orthant.sources.versioned import INITIAL_LOAD_LABEL
from orthant.streaming import counts, fronts
from orthant.streaming.job import StreamJob
from orthant.streaming.replay import replay_parquet
from tests.awkward_tables import make_edge_case_tables
from tests.support import to_multiset

XY, XYZ = ["x", "y"], ["x", "y", "z"]
EDGE_CASE_TABLES = make_edge_case_tables(n=100)


def table(spark, name, rows=None):
    return spark.createDataFrame(
        EDGE_CASE_TABLES[name] if rows is None else rows, SCHEMAS[name]
    )


def answering(spark, stream, path):
    index = DominanceIndex.build(
        f"{path}-index", table(spark, "points_2d"), XY, ["dataset_id"]
    )
    return counts.answer_queries(stream, index, path)


def daily(_, stream, path):
    return counts.daily_dominance(stream, path, XY, "recorded_at")


def probing(spark, stream, path):
    probes_df = table(spark, "probe_points")
    return counts.probe_counts(stream, probes_df, path, XYZ, "recorded_at", "probe_id")


def front(_, stream, path):
    return fronts.maintain_skyline(stream, path, XY, "recorded_at", ["dataset_id"])


def shortlist(spark, stream, path):
    points_df = table(spark, "points_2d").select("point_id", *XY)
    return fronts.maintain_skyband(stream, points_df, path, XY, 5)


class FailAfterCommit(StreamJob):
    """Job that fails after committing a batch to the table, before Spark checkpoints it."""

    def process(self, batch, batch_id):
        super().process(batch, batch_id)
        raise RuntimeError("stopped")


def fail_before_commit(job):
    def failing_update(batch, label):
        job.update(batch, label)
        raise RuntimeError("stopped")

    return replace(job, update=failing_update)


class StreamInputDir:
    """Streaming source directory that test rows are appended to, one Parquet file at a time."""

    def __init__(self, spark, folder, name):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.name = name
        self.stream = spark.readStream.schema(SCHEMAS[name]).parquet(self.folder)

    def deliver(self, rows):
        table(self.spark, self.name, rows).repartition(1).write.parquet(
            self.folder, mode="append"
        )


@pytest.mark.parametrize(
    ("build", "source"),
    [
        (answering, "queries_2d"),
        (daily, "points_2d"),
        (probing, "points_3d"),
        (front, "points_2d"),
        (shortlist, "point_changes"),
    ],
)
def test_result_is_independent_of_batching_order_and_restarts(
    spark, tmp_path, build, source
):
    single_batch_dir = StreamInputDir(spark, tmp_path / "all", source)
    single_batch_dir.deliver(EDGE_CASE_TABLES[source])
    expected = to_multiset(
        build(spark, single_batch_dir.stream, str(tmp_path / "expected")).catch_up()
    )

    input_dir = StreamInputDir(spark, tmp_path / "pieces", source)
    rows = EDGE_CASE_TABLES[source][::-1]

    def create_job():
        return build(spark, input_dir.stream, str(tmp_path / "actual"))

    input_dir.deliver(rows[0::3])
    with pytest.raises(StreamingQueryException, match="stopped"):
        FailAfterCommit(**vars(create_job())).catch_up()
    create_job().catch_up()
    input_dir.deliver(rows[1::3])
    with pytest.raises(StreamingQueryException, match="stopped"):
        fail_before_commit(create_job()).catch_up()
    input_dir.deliver(rows[2::3])

    job = create_job()
    assert to_multiset(job.catch_up()) == expected != {}
    initial_labels = [INITIAL_LOAD_LABEL] if build is shortlist else []
    assert job.table.labels() == [*initial_labels, "batch-0", "batch-1", "batch-2"]


def test_skyband_rescans_only_when_reserve_is_exhausted(spark, tmp_path, monkeypatch):
    full_scans, original_read = [], PointStore.read
    monkeypatch.setattr(
        PointStore,
        "read",
        lambda store: full_scans.append(store) or original_read(store),
    )
    points_df = spark.createDataFrame(
        [(i, i, i) for i in range(1, 6)], "point_id long, x int, y int"
    )
    input_dir = StreamInputDir(spark, tmp_path / "inbox", "point_changes")
    job = fronts.maintain_skyband(
        input_dir.stream, points_df, str(tmp_path / "out"), XY, 2, reserve=1
    )
    full_scans.clear()

    def apply_change(change_id, point_id, operation, coord):
        input_dir.deliver(
            [(change_id, point_id, operation, coord, coord, 1, datetime(2025, 6, 1))]
        )
        return to_multiset(job.catch_up().select("point_id", "greater_count")), len(
            full_scans
        )

    assert apply_change(10, 1, "upsert", 9) == (to_multiset([(1, 0), (5, 1)]), 0)
    assert apply_change(12, 3, "delete", None) == (to_multiset([(1, 0), (5, 1)]), 0)
    assert apply_change(11, 3, "upsert", 20) == (to_multiset([(1, 0), (5, 1)]), 0)
    assert apply_change(13, 1, "delete", None) == (to_multiset([(5, 0), (4, 1)]), 0)
    assert apply_change(14, 5, "delete", None) == (to_multiset([(4, 0), (2, 1)]), 1)


def test_csv_ingest_processes_only_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def create_job():
        return counts.ingest_csv(
            read_text_stream(spark, str(input_dir), 1), str(tmp_path / "table"), XY
        )

    (input_dir / "a.csv").write_text("index,x,y\n1,1,2\n1,1,2\n2,,2\n")
    with pytest.raises(StreamingQueryException, match="stopped"):
        FailAfterCommit(**vars(create_job())).catch_up()
    (input_dir / "b.csv").write_text("y,x,index\n2,1,1\n7,7,2\n")
    (input_dir / "c.csv").write_text("id,x,y\n1,1,2\n")
    assert to_multiset(create_job().catch_up()) == to_multiset(
        [(1, 2, 3, 2), (7, 7, 1, 1)]
    )


def test_late_point_rewrites_only_its_day_partition(spark, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path / "inbox", "points_2d")
    job = daily(spark, input_dir.stream, str(tmp_path / "days"))
    input_dir.deliver(EDGE_CASE_TABLES["points_2d"])
    job.catch_up()
    late_row = next(row for row in EDGE_CASE_TABLES["points_2d"] if None not in row)
    input_dir.deliver([late_row])
    job.catch_up()
    assert [p.name for p in tmp_path.glob("days/*batch-1/day=*")] == [
        f"day={late_row[5].date()}"
    ]


@pytest.mark.parametrize("n_files", [1, 6])
def test_replay_emits_each_row_exactly_once_across_batches(spark, tmp_path, n_files):
    batches, path = [], str(tmp_path / "table")
    spark.range(0, 100, 1, n_files).selectExpr("-id AS other", "id").write.parquet(path)
    stream = replay_parquet(spark.read.parquet(path).select("id"), path, 3)
    writer = stream.writeStream.foreachBatch(
        lambda batch, _: batches.append(batch.collect())
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert len(batches) == 3
    assert sorted(row.id for batch in batches for row in batch) == list(range(100))
