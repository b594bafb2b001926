"""Streaming jobs that incrementally maintain skylines and k-skybands."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orthant.axes import Axes, axis_names
from orthant.jobs.stores import PointStore
from orthant.operators.changes import changed_ids
from orthant.operators.counting import dominance_count
from orthant.operators.skyline import prune_dominated, skyband
from orthant.plans.joins import join_lookup, union_all
from orthant.plans.workspace import checkpoint, checkpoint_and_count
from orthant.sources.versioned import INITIAL_LOAD_LABEL, SnapshotTable
from orthant.streaming.job import StreamJob


def maintain_skyline(
    points: DataFrame, path: str, axes: Axes, time_col: str, by: Sequence[str] = ()
) -> StreamJob:
    """Maintain each group's skyline, with ``n_points`` and ``first_seen`` for each location.

    On an append-only stream a dominated location stays dominated, so only the skyline is stored.
    """
    keys = [*by, *axis_names(axes)]
    source = points.select(
        *keys,
        F.lit(1).cast("bigint").alias("n_points"),
        F.col(time_col).alias("first_seen"),
    )
    table = SnapshotTable(points.sparkSession, path, source.schema)

    def update(batch: DataFrame, _: str) -> DataFrame:
        candidates = (
            table.read()
            .unionByName(prune_dominated(batch, axes, by=by))
            .groupBy(*keys)
            .agg(
                F.sum("n_points").alias("n_points"),
                F.min("first_seen").alias("first_seen"),
            )
        )
        return dominance_count(checkpoint(candidates), axes, by=by).filter(
            "greater_count = 0"
        )

    return StreamJob(source, table, update)


def maintain_skyband(
    changes: DataFrame,
    points: DataFrame,
    path: str,
    axes: Axes,
    k: int,
    reserve: int = 100,
) -> StreamJob:
    """Maintain the k-skyband (points with fewer than ``k`` dominators) from a change stream.

    The result, with each point's ``greater_count``, is written to ``path/shortlist``. It is
    filtered from a skyband of depth ``k + reserve``. A point outside a skyband of depth d has at
    least d dominators inside it, so each updated or deleted member reduces the valid depth by at
    most one. A full recompute from ``path/points``, which is initialized from ``points``, is only
    needed once the reserve is exhausted.
    """
    spark = points.sparkSession
    store = PointStore.open(f"{path}/points", points, changes)
    schema = StructType(list(points.schema)).add("greater_count", "long")
    shortlist = SnapshotTable(spark, f"{path}/shortlist", schema)
    band = SnapshotTable(
        spark, f"{path}/band", StructType(list(schema)).add("_depth", "long")
    )

    def compute_band(candidates: DataFrame, depth: int) -> DataFrame:
        members = skyband(candidates.select(*points.columns), axes, depth)
        return members.withColumn("_depth", F.lit(depth))

    def apply_changes(batch: DataFrame) -> DataFrame:
        batch_ids, n_ids = checkpoint_and_count(
            changed_ids(batch).withColumn("_lost", F.lit(True))
        )
        members = join_lookup(band.read(), batch_ids, ["point_id"], at_most=n_ids)
        depth = members.agg(F.max("_depth") - F.count("_lost")).first()[0]
        if depth is None or depth < k:
            return compute_band(store.read(), k + reserve)
        changed = store.read_changed()
        upserted = join_lookup(changed, batch_ids, ["point_id"], "semi", at_most=n_ids)
        return compute_band(
            union_all([members.filter("_lost IS NULL"), upserted]), depth
        )

    def compute_shortlist() -> DataFrame:
        return band.read().filter(F.col("greater_count") < k)

    def update(batch: DataFrame, label: str) -> DataFrame:
        store.record(label, batch)
        band.commit(label, lambda: apply_changes(batch))
        return compute_shortlist()

    band.commit(INITIAL_LOAD_LABEL, lambda: compute_band(store.read(), k + reserve))
    shortlist.commit(INITIAL_LOAD_LABEL, compute_shortlist)
    return StreamJob(changes, shortlist, update)
