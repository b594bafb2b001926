"""Assign global row numbers in a sort order. Sorting stays in the JVM, where it can spill."""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orthant.functions.keys import quoted
from orthant.plans.slabs import SortKey, repartition_by_range
from orthant.plans.workspace import checkpoint

# monotonically_increasing_id() stores the row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33

OrderBy = Sequence[Column | str]


def rank_and_count(
    df: DataFrame, order_by: OrderBy, rank_col: str = "rank"
) -> tuple[DataFrame, int]:
    """Return ``df`` with zero-based row numbers in the given order, and its row count."""
    # Checkpointing fixes the range partitions, so their sizes stay valid when rows are read back.
    sorted_df = checkpoint(
        repartition_by_range(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_row", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_row", _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    ordered_sizes = [
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0) + 1)
    ]
    offsets = list(itertools.accumulate(ordered_sizes, initial=0))
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[partition_id]
    ranked_df = sorted_df.withColumn(
        rank_col, offset + F.col("_row") % 2**_ROW_OFFSET_BITS
    ).drop("_row")
    return ranked_df, offsets[-1]


def with_ranks(df: DataFrame, keys: Mapping[str, SortKey]) -> DataFrame:
    """Add a zero-based row number column for each sort key, named by its key in ``keys``."""
    for name, key in keys.items():
        order_by = [
            (F.desc_nulls_first if a.minimize else F.asc)(quoted(a.name)) for a in key
        ]
        df, _ = rank_and_count(df, order_by, name)
    return df
