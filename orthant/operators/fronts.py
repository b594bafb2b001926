"""Compare and analyse Pareto fronts of any size."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orthant.axes import Axes, axis_names, require_int_axes
from orthant.kernels.fronts import count_dominated_by_fronts
from orthant.kernels.ranks import dense_ranks, to_dense_codes
from orthant.operators.dominance import aggregate_dominators, max_of, min_of
from orthant.operators.ordering import global_rank, running_total
from orthant.operators.skyline import skyband_locations, skyline_locations
from orthant.plans.joins import join_lookup
from orthant.plans.ranking import rank_and_count
from orthant.plans.slabs import target_slab_count, min_slab_count
from orthant.plans.tasks import flat_map_groups
from orthant.plans.workspace import checkpoint


def front_coverage(df: DataFrame, x: str, y: str, key: str) -> DataFrame:
    """Compute how much of group ``other_id``'s front is dominated by group ``key``.

    The result has one row per ordered pair of groups, with ``n_front``, ``n_beaten`` and their
    ratio ``coverage``. The fronts are partitioned into slabs once. Each slab needs only one extra
    row per group, holding its maximum ``y`` in later slabs, and returns only counts.
    """
    require_int_axes(df, [x, y])
    spark = df.sparkSession
    fronts_df = checkpoint(skyline_locations(df, [x, y], [key]))
    fronts_df, n_locations = rank_and_count(fronts_df, [x, y], "_rank")
    n_slabs = max(
        target_slab_count(spark, n_locations), min_slab_count(spark, n_locations)
    )
    # Groups don't dominate each other at a shared location, so keep its rows in the same slab.
    min_rank = F.min("_rank").over(Window.partitionBy(x, y))
    fronts_df = fronts_df.select(
        key, min_rank.alias("_x"), F.col(y).cast("bigint").alias("_y")
    )
    fronts_df = checkpoint(
        fronts_df.withColumn("_slab", F.expr(f"_x DIV {n_locations // n_slabs + 1}"))
    )

    def count_dominated(table: pa.Table) -> Iterator[pa.Table]:
        group_codes = to_dense_codes(dense_ranks(table[key]))
        group_keys = table[key].take(np.unique(group_codes, return_index=True)[1])
        x_ranks = table["_x"].to_numpy()
        y_values = table["_y"].to_numpy()
        front_sizes = np.bincount(
            group_codes[x_ranks < n_locations], minlength=len(group_keys)
        )
        for group_code, dominated_counts in enumerate(
            count_dominated_by_fronts(
                group_codes, x_ranks, y_values, x_ranks < n_locations
            )
        ):
            other_codes = np.setdiff1d(np.flatnonzero(front_sizes), group_code)
            pair_keys = [
                group_keys.take(np.full(len(other_codes), group_code)),
                group_keys.take(other_codes),
            ]
            yield pa.table(
                [*pair_keys, front_sizes[other_codes], dominated_counts[other_codes]],
                schema.names,
            )

    schema = fronts_df.selectExpr(
        key, f"{key} AS other_id", "0L AS n_front", "0L AS n_beaten"
    ).schema
    suffix_max_df = _max_y_in_later_slabs(fronts_df, key, n_slabs).withColumn(
        "_x", F.lit(n_locations)
    )
    return (
        flat_map_groups(
            fronts_df.unionByName(suffix_max_df), ["_slab"], count_dominated, schema
        )
        .groupBy(key, "other_id")
        .agg(F.sum("n_front").alias("n_front"), F.sum("n_beaten").alias("n_beaten"))
        .withColumn("coverage", F.col("n_beaten") / F.col("n_front"))
    )


def _max_y_in_later_slabs(fronts_df: DataFrame, key: str, n_slabs: int) -> DataFrame:
    """Return the maximum ``_y`` in later slabs per group and ``_slab``, or a low sentinel value."""
    slab_max_df = fronts_df.groupBy(key, "_slab").agg(F.max("_y").alias("_y"))
    sentinels_df = fronts_df.selectExpr(
        key, f"{n_slabs}L AS _slab", f"{-(2**62)} AS _y"
    ).distinct()
    previous_slab = F.lag("_slab", default=0).over(
        Window.partitionBy(key).orderBy("_slab")
    )
    # Along a front, y decreases as x increases, so each slab's maximum can be backfilled as far as
    # the group's previous non-empty slab.
    spans_df = (
        slab_max_df.unionByName(sentinels_df)
        .withColumn("_previous", previous_slab)
        .filter("_previous < _slab")
    )
    return spans_df.selectExpr(
        key, "_y", "explode(sequence(_previous, _slab - 1)) AS _slab"
    )


def front_dependents(df: DataFrame, axes: Axes, by: Sequence[str] = ()) -> DataFrame:
    """Return each front location with its ``n_points`` and ``n_dependents``.

    A dependent is a point dominated by this location and by no other on the front. Front locations
    get unique ranks, so a point is a dependent when its dominators' min and max ranks are equal.
    """
    location_key = [*by, *axis_names(axes)]
    front_df = global_rank(
        checkpoint(skyline_locations(df, axes, by)), location_key, "_number"
    )
    rank_bounds = {"_number": min_of("_number"), "_highest": max_of("_number")}
    dependents_df = (
        aggregate_dominators(
            df.select(*location_key), axes, rank_bounds, data=front_df, by=by
        )
        .filter("_number = _highest")
        .groupBy("_number")
        .agg(F.count("*").alias("n_dependents"))
    )
    return (
        front_df.join(dependents_df, "_number", "left")
        .fillna(0, ["n_dependents"])
        .drop("_number")
    )


def skyband_dominators(
    df: DataFrame, x: str, y: str, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Pair each location dominated by 1 to ``k - 1`` rows with each of its dominating locations.

    The dominator is returned as ``by_<x>``, ``by_<y>`` and ``by_points``. Locations with the same
    dominance count never dominate each other, so they form a staircase. On each staircase, a
    location's dominators are consecutive steps, starting at the first step whose x is at least its
    own. These few steps are looked up by index, which avoids a range self-join on the skyband.
    """
    skyband_df = checkpoint(skyband_locations(df, [x, y], k, by))
    steps_df = skyband_df.withColumns(
        {"_stair": F.col("greater_count"), "_is_step": F.lit(1)}
    )
    probes_df = skyband_df.filter("greater_count > 0").withColumns(
        {
            "_stair": F.expr("explode(sequence(0L, greater_count - 1))"),
            "_is_step": F.lit(0),
        }
    )
    staircase_key = [*by, "_stair"]
    indexed_df = checkpoint(
        running_total(
            steps_df.unionByName(probes_df),
            [x, "_is_step"],
            {"_step": F.col("_is_step")},
            staircase_key,
        )
    )
    # A step on staircase s has s dominators of its own, so at most greater_count - s steps of that
    # staircase can dominate the location.
    candidates_df = indexed_df.filter("_is_step = 0").withColumn(
        "_step", F.expr("explode(sequence(_step + 1, _step + greater_count - _stair))")
    )
    step_lookup_df = indexed_df.filter("_is_step = 1").select(
        *staircase_key,
        "_step",
        F.col(x).alias(f"by_{x}"),
        F.col(y).alias(f"by_{y}"),
        F.col("n_points").alias("by_points"),
    )
    pairs_df = join_lookup(
        candidates_df, step_lookup_df, [*staircase_key, "_step"], "inner"
    )
    return pairs_df.filter(F.col(f"by_{y}") >= F.col(y)).select(
        *by, x, y, f"by_{x}", f"by_{y}", "by_points"
    )
