"""Tests for batch jobs and their tables, covering output and recovery from partial failures."""

from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orthant import location_counts
from orthant.jobs import answering, csv_counts
from orthant.jobs.stores import CountStore, PointStore
from orthant.operators.changes import update_counts
from orthant.sources import filesystem
from orthant.sources.tables import SCHEMAS
from orthant.sources.versioned import (
    AppendTable,
    PartitionedTable,
    SnapshotTable,
    UpsertTable,
)
from tests.brute_force import greater_count
from tests.support import to_multiset, cloud, get_physical_plan, create_points_df

XY = ["x", "y"]


def inject_failure(df, condition):
    """Return ``df`` with a filter that fails the job on any row matching ``condition``."""
    return df.filter(F.assert_true(~F.expr(condition), "stopped").isNull())


def add_up(stored, added):
    totals_df = (
        stored.unionByName(added).groupBy("part").agg(F.sum("n").cast("int").alias("n"))
    )
    return totals_df.select("n", "part")


@pytest.mark.parametrize(
    ("open_table", "expected", "n_superseded"),
    [
        (AppendTable, [(1, "a"), (2, "b [1]=%"), (3, "a")], 0),
        (SnapshotTable, [(3, "a")], 1),
        (lambda *args: PartitionedTable(*args, "part"), [(2, "b [1]=%"), (3, "a")], 1),
        (lambda *args: UpsertTable(*args, add_up), [(4, "a"), (2, "b [1]=%")], 0),
    ],
    ids=["append", "snapshot", "partitioned", "upsert"],
)
def test_commit_is_atomic_and_idempotent(
    spark, tmp_path, open_table, expected, n_superseded
):
    first_df = spark.createDataFrame([(1, "a"), (2, "b [1]=%")], "n int, part string")
    second_df = spark.createDataFrame([(3, "a")], first_df.schema)
    table = open_table(spark, str(tmp_path / "table"), first_df.schema)
    assert table.read().collect() == []
    assert table.commit("first", lambda: first_df)
    with pytest.raises(PySparkException, match="stopped"):
        table.commit(
            "second", lambda: inject_failure(first_df.union(second_df), "n = 3")
        )
    assert to_multiset(table.read()) == to_multiset(first_df)

    reopened = open_table(spark, table.path, first_df.schema)
    assert not reopened.commit("first", lambda: second_df)
    assert reopened.commit("second", lambda: second_df)
    assert to_multiset(reopened.read()) == to_multiset(expected)
    assert reopened.labels() == ["first", "second"]

    assert len(reopened.superseded()) == n_superseded
    for folder in reopened.superseded():
        for file in Path(folder).glob("*.parquet"):
            file.unlink()
    assert to_multiset(reopened.read()) == to_multiset(expected)


def test_table_discovers_new_commits_incrementally(spark, tmp_path, monkeypatch):
    df = spark.range(1)
    writer, reader = (AppendTable(spark, str(tmp_path), df.schema) for _ in range(2))
    for label in "ab":
        writer.commit(label, lambda: df)
    assert reader.labels() == list("ab")
    for label in "cd":
        writer.commit(label, lambda: df)

    listed_markers = []
    original_matching = filesystem.matching

    def record_matches(*args):
        listed_markers.extend(matches := original_matching(*args))
        return matches

    monkeypatch.setattr(filesystem, "matching", record_matches)
    assert reader.labels() == list("abcd")
    assert reader.read().count() == 4
    assert len(listed_markers) == 2


def test_upsert_table_defers_compaction_until_deltas_accumulate(spark, tmp_path):
    def create_batch(n_keys):
        return spark.range(0, n_keys, 1, 1).selectExpr(
            "1 AS n", "md5(string(id)) AS part"
        )

    table = UpsertTable(spark, str(tmp_path), create_batch(0).schema, add_up)
    rewrite_counts = []
    for batch_id, n_keys in enumerate([10_000, 1, 1, 5000, 1]):
        table.commit(f"batch-{batch_id}", partial(create_batch, n_keys))
        rewrite_counts.append(len(list(tmp_path.glob("*.all.*"))))
    assert rewrite_counts == [1, 1, 1, 1, 2]
    assert to_multiset(table.read().select("n")) == {(5,): 1, (2,): 4999, (1,): 5000}


def test_table_ignores_files_without_success_marker(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "n int, part string")
    table = PartitionedTable(spark, str(tmp_path), df.schema, "part")
    no_marker_writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.partitionBy("part").parquet(
        f"{tmp_path}/commit=000000000.0.part.interrupted"
    )
    assert (table.labels(), table.superseded(), table.read().collect()) == ([], [], [])


def test_commit_rejects_label_that_is_not_path_safe(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        AppendTable(spark, str(tmp_path), spark.range(1).schema).commit(
            "../up", spark.range
        )


def test_count_each_csv_resumes_after_failure(spark, tmp_path, monkeypatch):
    clouds = {f"set [{i}] 5%.csv": cloud("ties", 10, 2, seed=i) for i in range(6)}
    clouds["header only.csv"] = []
    source = tmp_path / "in"
    target = str(tmp_path / "out")
    source.mkdir()
    for name, points in clouds.items():
        (source / name).write_text(
            "index,x,y\n" + "".join(f"7,{x},{y}\n" for x, y in points)
        )

    original_count_files = csv_counts._count_files
    batches = []

    def fail_on_second_batch(spark, paths, *args):
        batches.append(paths)
        counts_df = original_count_files(spark, paths, *args)
        failing_df = inject_failure(spark.range(1), "id = 0")
        return (
            counts_df.unionByName(failing_df, allowMissingColumns=True)
            if len(batches) == 2
            else counts_df
        )

    monkeypatch.setattr(csv_counts, "_count_files", fail_on_second_batch)
    with pytest.raises(PySparkException, match="stopped"):
        csv_counts.count_each_csv(spark, str(source), target, XY, files_per_commit=2)
    result_df = csv_counts.count_each_csv(spark, str(source), target, XY)

    assert len(batches[0]) + len(batches[2]) == len({*batches[0], *batches[2]}) == 7
    assert to_multiset(result_df) == to_multiset(
        (name, 7, *q, 10, greater_count(q, pts))
        for name, pts in clouds.items()
        for q in pts
    )
    assert to_multiset(
        csv_counts.count_each_csv(spark, str(source), target, XY)
    ) == to_multiset(result_df)
    assert len(batches) == 3


def test_same_named_files_in_different_folders_are_counted_separately(spark, tmp_path):
    source = tmp_path / "in"
    target = str(tmp_path / "out")

    def add_file_and_count(day, x):
        (source / day).mkdir(parents=True)
        (source / day / "points.csv").write_text(f"index,x,y\n1,{x},{x}\n")
        return to_multiset(csv_counts.count_each_csv(spark, str(source), target, XY))

    first_result = add_file_and_count("mon", 1)
    assert first_result == {("mon/points.csv", 1, 1, 1, 1, 0): 1}
    assert add_file_and_count("tue", 2) == first_result + to_multiset(
        [("tue/points.csv", 1, 2, 2, 1, 0)]
    )


def test_audit_writes_all_mismatched_counts(spark, tmp_path, monkeypatch, caplog):
    data_df = create_points_df(spark, [(1, 1), (2, 2)])
    probe_rows = [(99, 2, 2), *[(i, 0, -i) for i in range(25)]]
    probes_df = spark.createDataFrame(probe_rows, "id int, x int, y int")
    assert not answering.audit_probes(
        probes_df, data_df, XY, "id", str(tmp_path / "right")
    ).n_differences

    def return_zero_counts(df, *_, **__):
        return df.withColumn("greater_count", F.lit(0))

    monkeypatch.setattr(answering, "dominance_count", return_zero_counts)
    answering.audit_probes(probes_df, data_df, XY, "id", str(tmp_path / "wrong"))
    mismatches_df = spark.read.parquet(str(tmp_path / "wrong"))
    assert to_multiset(mismatches_df) == to_multiset(
        (i, 0, 2, "differs") for i in range(25)
    )
    assert "25 probes differ" in caplog.text


def test_point_store_ignores_duplicate_and_stale_changes(spark, tmp_path):
    def create_changes_df(*changes):
        rows = [(*change, 1, datetime(2025, 6, day)) for *change, day in changes]
        return spark.createDataFrame(rows, SCHEMAS["point_changes"])

    rows = [(1, 0, 0), (1, 9, 9), (2, 0, 0), (None, 5, 5), (3, None, 3)]
    points_df = spark.createDataFrame(rows, "point_id long, x int, y int")
    newer_df = create_changes_df(
        (10, 1, "upsert", 4, None, 5), (11, 2, "delete", None, None, 5)
    )
    older_df = create_changes_df(
        (12, 1, "delete", None, None, 4),
        (13, 2, "upsert", 8, 8, 4),
        (14, 3, "DELETE", 0, 0, 9),
    )
    store = PointStore.open(str(tmp_path), points_df, newer_df)
    with pytest.raises(PySparkException, match="stopped"):
        store.merge("newer", inject_failure(newer_df, "point_id = 2"))
    assert to_multiset(store.read().drop("change_id")) == to_multiset(rows)

    for label, changes_df in [
        ("newer", newer_df),
        ("older", older_df),
        ("again", newer_df),
    ]:
        PointStore.open(str(tmp_path), points_df, changes_df).merge(label, changes_df)
        assert to_multiset(store.read()) == to_multiset(
            [(1, 4, None, 10), (None, 5, 5, None), (3, None, 3, None)]
        )


def test_count_store_matches_full_recompute_and_is_idempotent(spark, tmp_path):
    first_df, second_df = (
        create_points_df(spark, cloud("hot", 80, 2, seed)) for seed in (0, 1)
    )
    store = CountStore.open(str(tmp_path), first_df, XY)
    assert store.add("monday", second_df)
    assert not CountStore.open(str(tmp_path), first_df, XY).add("monday", second_df)
    columns = ["x", "y", "n_points", "greater_count"]
    assert to_multiset(store.read().select(columns)) == to_multiset(
        location_counts(first_df.union(second_df), XY)
    )

    assert store.update("withdrawal", first_df.withColumn("delta", F.lit(-1)))
    assert to_multiset(store.read().select(columns)) == to_multiset(
        location_counts(second_df, XY)
    )


def test_small_batch_does_not_shuffle_stored_counts(spark, tmp_path, capsys):
    old_points = cloud("hot", 500, 2)
    added = [(0, 0), (0, 7), (5, 5), (5, 5), (2000, 2000)]
    removed = old_points[:6]
    store = CountStore.open(str(tmp_path), create_points_df(spark, old_points), XY)
    deltas = [(*p, 1) for p in added] + [(*p, -1) for p in removed] + [(None, 1, 1)]
    batch_df = spark.createDataFrame(deltas, "x int, y int, delta int")
    updated_df = update_counts(store.read(), batch_df, XY)
    assert ") Exchange" not in get_physical_plan(updated_df, capsys)
    new_points = old_points[6:] + added
    assert to_multiset(updated_df) == to_multiset(
        (
            *q,
            new_points.count(q),
            after,
            before if q in old_points else None,
            after - before,
        )
        for q in set(new_points)
        for before, after in [
            (greater_count(q, old_points), greater_count(q, new_points))
        ]
    )
