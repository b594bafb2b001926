"""Prefix sums over a globally ordered table, using only DataFrame operations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orthant.plans.workspace import checkpoint


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a column for each entry in ``amounts`` with its sum over all preceding rows.

    Rows are range-partitioned and each partition is summed independently, so only the partition
    totals go through a single task. ``df`` is read twice, first to sample the range boundaries.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = checkpoint(partitioned_df)
    totals_df = partitioned_df.groupBy("_range").agg(
        *(F.sum(v).alias(k) for k, v in amounts.items())
    )
    preceding_ranges = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = totals_df.select(
        "_range",
        *(
            F.zeroifnull(F.sum(name).over(preceding_ranges)).alias(name)
            for name in amounts
        )
    )
    preceding_rows = preceding_ranges.partitionBy("_range").orderBy(*order_by)
    prefix_sums = {
        name: F.col(name) + F.zeroifnull(F.sum(amount).over(preceding_rows))
        for name, amount in amounts.items()
    }
    return (
        partitioned_df.join(F.broadcast(offsets_df), "_range")
        .withColumns(prefix_sums)
        .drop("_range")
    )
