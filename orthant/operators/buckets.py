"""Join keys that express rank comparisons as equality, so an equi-join can replace a theta-join.

Two distinct ranks share a binary prefix, followed by a bit that is 1 in the larger rank and 0 in
the smaller. The position of that bit is the ``level``, and the common prefix is the ``bucket``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orthant.plans.ranking import OrderBy, rank_and_count
from orthant.operators.points import DATA, QUERY
from orthant.plans.slabs import target_slab_count


def range_buckets(df: DataFrame, orders: Mapping[str, OrderBy]) -> DataFrame:
    """Rank the rows by each sort order and explode them into join keys.

    ``orders`` maps a column suffix to a sort order. Each adds ``rank<suffix>``, ``level<suffix>``
    and ``bucket<suffix>``. A row has ``role`` ``Q`` at the levels where all its ranks have a 0 bit,
    and ``D`` where all have a 1 bit. The ``Q`` keys of one row match the ``D`` keys of another
    exactly once if the second row ranks higher in every order, and never otherwise.
    """
    if not orders:
        raise ValueError("need at least one order")
    for suffix, order_by in orders.items():
        df, n_rows = rank_and_count(df, order_by, f"rank{suffix}")
    n_levels = max(n_rows - 1, 1).bit_length()

    # Size the partitions for the exploded output, which is far larger than the ranked input.
    n_keys = 2 * n_rows * n_levels ** len(orders) // 2 ** len(orders)
    n_partitions = target_slab_count(df.sparkSession, n_keys)
    # Range-partition on the last rank to preserve the existing row order. Consecutive ranks share
    # most of their buckets, which makes the keys cheaper to encode and smaller to store.
    relative_rank = F.col(f"rank{list(orders)[-1]}") / max(n_rows, 1)
    df = df.repartitionById(n_partitions, (relative_rank * n_partitions).cast("int"))
    for i, suffix in enumerate(orders):
        rank = F.col(f"rank{suffix}")
        level = F.col(f"level{suffix}")
        df = df.withColumn(
            f"level{suffix}", F.explode(F.sequence(F.lit(0), F.lit(n_levels - 1)))
        ).withColumn(f"bucket{suffix}", F.call_function("shiftright", rank, level + 1))
        if i == 0:
            role_bit = F.getbit(rank, level)
            df = df.withColumn("role", F.when(role_bit == 1, DATA).otherwise(QUERY))
        else:
            df = df.filter(F.getbit(rank, level) == role_bit)
    return df
