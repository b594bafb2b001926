"""Tests for slab partitioning, skew-safe joins, batching and the shared checkpoint directory."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from orthant import settings
from orthant.axes import Axis, normalize_axes
from orthant.plans.joins import join_lookup
from orthant.plans.portions import BatchedRows
from orthant.plans.slabs import (
    MAX_SLABS,
    Slabs,
    compute_slabs,
    target_slab_count,
    min_slab_count,
    with_slabs,
)
from orthant.plans.workspace import (
    CHECKPOINT_DIR,
    checkpoint_and_count,
    new_scratch_path,
    get_shared_dir,
)
from tests.support import (
    to_multiset,
    configured,
    get_physical_plan,
    override_size_limits,
)


def test_slabs_are_ordered_balanced_and_isolate_hot_key(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 < 2, 0, id) AS x", "if(id % 3 < 1, 0, hash(id)) AS y"
    )
    (slabs,) = compute_slabs(df, [normalize_axes(["x", "y"])], 30_000, 30)
    key = F.struct("x", "y")
    slab_stats = sorted(
        with_slabs(df, {"slab": slabs})
        .groupBy("slab")
        .agg(
            F.min(key).alias("low"),
            F.max(key).alias("high"),
            F.count("*").alias("size"),
        )
        .collect()
    )
    assert all(prev.high < curr.low for prev, curr in zip(slab_stats, slab_stats[1:]))
    hot_slabs = [
        (tuple(s.low), tuple(s.high), s.size)
        for s in slab_stats
        if s.slab in slabs.crowded
    ]
    assert hot_slabs == [((0, 0), (0, 0), 10_000)]
    assert max(s.size for s in slab_stats if s.slab not in slabs.crowded) < 1500


def test_deserialized_slabs_match_spark_sort_order_for_strings_nulls_and_nan(spark):
    numbers = [None, float("nan"), float("inf"), 1.5, 0.0, -0.0, float("-inf")]
    keys = [(name, x) for name in ("é", "b", "B", "", None) for x in numbers] * 4
    df = spark.createDataFrame(keys, "name string, x double")
    (slabs,) = compute_slabs(
        df, [[Axis("name"), Axis("x", minimize=True)]], len(keys), 100
    )
    with_slabs_df = with_slabs(df, {"slab": Slabs.from_bytes(slabs.to_bytes())})
    sorted_rows = (
        with_slabs_df.distinct().orderBy("name", F.desc_nulls_first("x")).collect()
    )
    assert [row.slab for row in sorted_rows] == slabs.crowded


def test_slab_count_scales_with_row_count(spark):
    assert target_slab_count(spark, 0) == 1
    assert target_slab_count(spark, 10**10) == 10**10 // settings.task_rows(spark)
    assert min_slab_count(spark, 10**15) == 10**15 // settings.task_rows(spark)
    assert target_slab_count(spark, 10**15) == MAX_SLABS


def test_limits_must_be_positive(spark):
    with override_size_limits(spark, 0, 1), pytest.raises(
        ValueError, match="at least 1"
    ):
        settings.task_rows(spark)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_null_safe_join(spark, any_limits, how):
    keys = [1] * 100 + [None] * 100 + [2] * 100 + list(range(40))
    names = {1: "hot", None: "null", 5: "cold", 99: "unused"}
    df = spark.createDataFrame([(key,) for key in keys], "key int")
    lookup_df = spark.createDataFrame(list(names.items()), "key int, name string")
    expected = {
        "left": [(key, names.get(key)) for key in keys],
        "inner": [(key, names[key]) for key in keys if key in names],
        "semi": [(key,) for key in keys if key in names],
        "anti": [(key,) for key in keys if key not in names],
    }
    assert to_multiset(join_lookup(df, lookup_df, ["key"], how)) == to_multiset(
        expected[how]
    )


def test_large_lookup_is_not_broadcast_and_hot_key_spans_partitions(spark, capsys):
    df = spark.range(0, 30_000, 1, 20).selectExpr("if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(30_000).selectExpr("id AS key", "-id AS value")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": 30,
    }
    with override_size_limits(spark, 1000, 1000), configured(spark, shuffle_join_conf):
        joined_df = join_lookup(df, lookup_df, ["key"])
        assert "SortMergeJoin" in get_physical_plan(joined_df, capsys)
        partition_sizes = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("value").alias("n"))
            .collect()
        )
    assert sum(row.n for row in partition_sizes) == 30_000
    assert max(row.n for row in partition_sizes) < 5000


@pytest.mark.parametrize(("n", "n_portions"), [(0, 1), (20, 1), (50, 3)])
def test_rows_are_processed_in_batches(spark, n, n_portions):
    batch_sizes = []

    def process_batch(batch):
        batch_sizes.append(batch.num_rows)
        return spark.range(100).filter(F.col("id").isin(batch["id"].to_pylist()))

    assert to_multiset(
        BatchedRows(spark.range(n), 20).map(process_batch)
    ) == to_multiset(spark.range(n))
    assert len(batch_sizes) == n_portions


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_DIR) in new_scratch_path(spark, "trial")
    assert new_scratch_path(spark, "trial") != new_scratch_path(spark, "trial")
    checkpointed_df, row_count = checkpoint_and_count(spark.range(7))
    assert (checkpointed_df.count(), row_count) == (7, 7)


def _make_fake_session(master, conf):
    context = Mock(master=master, getCheckpointDir=Mock(return_value=None))
    return SimpleNamespace(sparkContext=context, conf=conf)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_dir(_make_fake_session(master, {}))


def test_uses_checkpoint_dir_configured_after_session_start():
    session = _make_fake_session("yarn", {CHECKPOINT_DIR: "hdfs:///shared"})
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
