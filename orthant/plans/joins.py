"""Join helpers that keep partitions balanced when the join keys are skewed."""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orthant import settings
from orthant.functions.keys import quoted
from orthant.plans.workspace import checkpoint, checkpoint_and_count

# Only the hottest keys are salted. The rest are joined normally, and Spark's adaptive skew join
# handling splits their partitions if needed.
_MAX_HOT_KEYS = 1000
_HOT_KEY_SAMPLE_ROWS = 200_000


class KeySample(NamedTuple):
    """A random ``fraction`` of a table with ``n_rows`` rows, large enough to detect hot keys."""

    rows: DataFrame
    fraction: float
    n_rows: int

    @classmethod
    def of(cls, df: DataFrame, n_rows: int) -> "KeySample":
        """Sample a DataFrame with a known row count. No job runs until the sample is used."""
        n_rows = max(n_rows, 1)
        fraction = min(1.0, _HOT_KEY_SAMPLE_ROWS / n_rows)
        return cls(df.sample(fraction, seed=settings.SAMPLE_SEED), fraction, n_rows)


def null_safe_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named key columns, treating nulls as equal, as ``groupBy`` does."""
    key_aliases = {key: f"_other_{i}" for i, key in enumerate(keys)}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return rows.join(
        other_df.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    ).drop(*key_aliases.values())


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    at_most: int | None = None,
    sample_from: DataFrame | KeySample | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table that has one row per key. Null keys match.

    A small lookup table is broadcast to avoid shuffling ``rows``. A large one uses a shuffle join,
    with the hot keys of ``rows`` salted.

    :param how: ``"left"``, ``"inner"``, ``"semi"`` or ``"anti"``.
    :param at_most: a guaranteed upper bound on the row count of ``lookup_df``. If it is omitted or
        exceeds the broadcast limit, ``lookup_df`` is counted.
    :param sample_from: an alternative source for detecting hot keys, if ``rows`` is expensive to
        compute.
    """
    broadcast_limit = settings.broadcast_rows(rows.sparkSession)
    if at_most is None or at_most > broadcast_limit:
        lookup_df, at_most = checkpoint_and_count(lookup_df)
    if at_most <= broadcast_limit:
        return null_safe_join(rows, F.broadcast(lookup_df), keys, how)

    sample = rows if sample_from is None else sample_from
    if not isinstance(sample, KeySample):
        sample = KeySample.of(sample, sample.count())
    hot_keys_df = F.broadcast(_find_hot_keys(sample, keys))
    n_salts = F.coalesce("_salts", F.lit(1))
    # Salting by source partition spreads even exact duplicates, and is stable across task retries.
    salted_df = null_safe_join(rows, hot_keys_df, keys, "left").withColumn(
        "_salt", F.spark_partition_id() % n_salts
    )
    replicated_df = null_safe_join(lookup_df, hot_keys_df, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    joined_df = null_safe_join(
        salted_df.drop("_salts"), replicated_df.drop("_salts"), [*keys, "_salt"], how
    )
    return joined_df.drop("_salt")


def _find_hot_keys(sample: KeySample, keys: Sequence[str]) -> DataFrame:
    """Return the most frequent keys that would overload a task, with a salt count for each."""
    spark = sample.rows.sparkSession
    rows_per_core = math.ceil(sample.n_rows / spark.sparkContext.defaultParallelism)
    sampled_rows_per_task = (
        min(rows_per_core, settings.task_rows(spark)) * sample.fraction
    )
    return checkpoint(
        sample.rows.groupBy(*keys)
        .agg(F.count("*").alias("_seen"))
        .filter(F.col("_seen") > max(1.0, sampled_rows_per_task))
        .orderBy(F.desc("_seen"))
        .limit(_MAX_HOT_KEYS)
        .select(
            *keys,
            F.ceil(F.col("_seen") / sampled_rows_per_task).cast("int").alias("_salts"),
        )
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
