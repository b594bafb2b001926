"""Slabs: contiguous range partitions of a sort order with similar row counts.

Slab boundaries come from a bounded sample and are fixed before the plan runs. Unlike with
``repartitionByRange``, every branch of a plan and every task retry therefore assigns a row to the
same slab. The sample only affects load balancing, never the results.

Sort keys are composite, so a skewed value shared by a third of all rows is split by the next
column. A hot key (a frequent value of the whole sort key) gets a dedicated *crowded* slab. Its rows
are all equal, so operators do not need to co-locate them.

An order that needs more than ``MAX_SLABS`` slabs is partitioned by rank instead, which requires a
sort but neither a sample nor a list of boundaries.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from orthant import settings
from orthant.axes import Axis, axis_names
from orthant.functions.keys import is_in_integers, quoted
from orthant.kernels.ranks import sort_codes
from orthant.plans.tasks import CHUNK_ROWS, map_tables

# Limits on the boundaries shipped to every task and on the sample collected to the driver.
MAX_SLABS = 2**16
MAX_SAMPLE_ROWS = 4_000_000

SAMPLE_ROWS_PER_SLAB = 256
_SMALLEST_USEFUL_SLAB = 4096
# Beyond this size, a sweep slows down because its arrays no longer fit in the CPU cache.
_PREFERRED_SLAB = 150_000
# Beyond this number, small slabs cost more in the shuffle than they save in the sweep.
_MAX_PREFERRED_SLABS_PER_CORE = 8

# A sort order: each column ascending, or descending if it is minimized, with nulls first.
SortKey = Sequence[Axis]


@dataclass(frozen=True)
class Slabs:
    """A sort order partitioned into slabs with ascending, zero-based IDs.

    ``cuts`` holds the boundaries: the first key of each slab after slab 0. A key that is listed
    twice is a hot key with its own crowded slab, and the next slab starts just above it. ``shares``
    is the fraction of the sample in each slab.
    """

    key: SortKey
    cuts: pa.Table
    crowded: Sequence[int] = ()
    shares: Sequence[float] = ()

    @classmethod
    def single(cls, key: SortKey) -> "Slabs":
        """Create a single slab that covers the whole sort order."""
        return cls(key, pa.table({}), shares=[1.0])

    @classmethod
    def from_sample(cls, sample: pa.Table, key: SortKey, n_slabs: int) -> "Slabs":
        """Create about ``n_slabs`` slabs that split ``sample`` evenly."""
        sample_size = sample.num_rows
        if sample_size == 0:
            return cls.single(key)
        (codes,) = sort_codes(sample, [key])
        _, first_indices, counts = np.unique(
            codes, return_index=True, return_counts=True
        )
        offsets = np.cumsum(counts) - counts
        is_hot_key = (counts > 1) & (counts >= sample_size / n_slabs / 2)
        is_boundary = np.diff(offsets * n_slabs // sample_size, prepend=0) > 0
        is_boundary[1:] &= ~is_hot_key[:-1]

        boundary_indices = []
        crowded = []
        slab_offsets = [0]
        for i in np.flatnonzero(is_boundary | is_hot_key):
            boundary_indices.append(first_indices[i])
            slab_offsets.append(offsets[i])
            if is_hot_key[i]:
                crowded.append(len(boundary_indices))
                boundary_indices.append(first_indices[i])
                slab_offsets.append(offsets[i] + counts[i])
        boundaries = sample.select(axis_names(key)).take(
            np.array(boundary_indices, np.int64)
        )
        return cls(
            key,
            boundaries,
            crowded,
            (np.diff([*slab_offsets, sample_size]) / sample_size).tolist(),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "Slabs":
        """Deserialize slabs written by ``to_bytes``."""
        boundaries = pa.ipc.open_stream(data).read_all()
        key, crowded, shares = json.loads(boundaries.schema.metadata[b"slabs"])
        return cls([Axis(**axis) for axis in key], boundaries, crowded, shares)

    def to_bytes(self) -> bytes:
        """Serialize the slabs as an Arrow IPC stream."""
        metadata = json.dumps(
            [[asdict(axis) for axis in self.key], self.crowded, self.shares]
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, self.cuts.schema.with_metadata({"slabs": metadata})
        ) as writer:
            writer.write_table(self.cuts)
        return sink.getvalue().to_pybytes()

    @property
    def count(self) -> int:
        return self.cuts.num_rows + 1

    def is_crowded(self, slab_col: str) -> Column:
        """Return a predicate for whether ``slab_col`` holds the ID of a crowded (hot-key) slab."""
        return is_in_integers(slab_col, self.crowded)


@dataclass(frozen=True)
class RankSlabs:
    """An order of distinct keys, partitioned into ranges of ``width`` ranks on column ``rank``."""

    key: SortKey
    rank: str
    width: int
    count: int


def can_sample(n_slabs: int) -> bool:
    """Return whether the boundaries of ``n_slabs`` slabs can be computed from a sample."""
    return n_slabs <= MAX_SLABS


def min_slab_count(spark: SparkSession, n_rows: int) -> int:
    """Return the minimum number of slabs needed for each one to fit in a task."""
    return max(math.ceil(n_rows / settings.task_rows(spark)), 1)


def target_slab_count(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that keeps all cores busy, provided there are enough rows.

    The count is capped at ``MAX_SLABS``, beyond which partitions may not fit in a task's memory.
    Steps that cannot spill must therefore use ``min_slab_count``.
    """
    cores = spark.sparkContext.defaultParallelism
    slabs_per_core = min(
        math.ceil(n_rows / (cores * _PREFERRED_SLAB)), _MAX_PREFERRED_SLABS_PER_CORE
    )
    preferred_count = min(
        cores * slabs_per_core, math.ceil(n_rows / _SMALLEST_USEFUL_SLAB)
    )
    return min(max(preferred_count, min_slab_count(spark, n_rows)), MAX_SLABS)


def repartition_by_range(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition ``rows`` into slab-sized partitions. Evaluate the result only once."""
    spark = rows.sparkSession
    n_partitions = max(
        target_slab_count(spark, rows.count()), spark.sparkContext.defaultParallelism
    )
    # Salt with the source partition ID, so that even exact duplicates span several partitions.
    salted_df = rows.withColumn("_source", F.spark_partition_id())
    return salted_df.repartitionByRange(n_partitions, *order_by, "_source").drop(
        "_source"
    )


def sample_keys(
    rows: DataFrame, keys: Sequence[SortKey], n_rows: int, size: int
) -> pa.Table:
    """Collect the key columns of about ``size`` random rows out of the ``n_rows`` in ``rows``."""
    fraction = min(size, MAX_SAMPLE_ROWS, n_rows) / max(n_rows, 1)
    keys_df = rows.selectExpr(*map(quoted, _key_columns(keys)))
    return keys_df.sample(fraction, seed=settings.SAMPLE_SEED).toArrow()


def compute_slabs(
    rows: DataFrame, keys: Sequence[SortKey], n_rows: int, n_slabs: int
) -> list[Slabs]:
    """Compute about ``n_slabs`` slabs of ``rows`` for each sort key. Runs one Spark job."""
    if n_slabs == 1:
        return [Slabs.single(key) for key in keys]
    sample = sample_keys(rows, keys, n_rows, n_slabs * SAMPLE_ROWS_PER_SLAB)
    return [Slabs.from_sample(sample, key, n_slabs) for key in keys]


def with_slabs(rows: DataFrame, orders: Mapping[str, Slabs]) -> DataFrame:
    """Add a slab ID column for each sort order, named by its key in ``orders``.

    Spark can't prune columns through this step, so pass only those that are needed.
    """
    if all(slabs.count == 1 for slabs in orders.values()):
        return rows.withColumns(dict.fromkeys(orders, F.lit(0)))

    assign_slabs = partial(append_slabs, orders=orders)
    schema = StructType(
        [*rows.schema, *[StructField(n, IntegerType()) for n in orders]]
    )
    n_boundaries = sum(slabs.count for slabs in orders.values())
    return map_tables(
        rows, assign_slabs, schema, chunk_rows=max(CHUNK_ROWS, 2 * n_boundaries)
    )


def append_slabs(table: pa.Table, orders: Mapping[str, Slabs]) -> pa.Table:
    """Append slab ID columns to an in-memory Arrow table, like ``with_slabs``."""
    for name, slab_ids in zip(orders, slab_numbers(table, list(orders.values()))):
        table = table.append_column(name, pa.array(slab_ids, pa.int32()))
    return table


def filter_crowded_rows(rows: DataFrame, orders: Mapping[str, Slabs]) -> DataFrame:
    """Return the rows in crowded (hot-key) slabs, with their slab ID columns added."""
    slab_col, slabs = next(iter(orders.items()))
    if not slabs.crowded:
        return with_slabs(rows, orders).limit(0)
    # A coarse pre-filter on the integer columns lets the scan skip most other rows.
    hot_keys = slabs.cuts.take([slab_id - 1 for slab_id in slabs.crowded])
    for name, values in zip(hot_keys.column_names, hot_keys.columns):
        if pa.types.is_integer(values.type) and not values.null_count:
            rows = rows.filter(is_in_integers(name, values.unique().to_pylist()))
    return with_slabs(rows, orders).filter(slabs.is_crowded(slab_col))


def slab_numbers(table: pa.Table, orders: Sequence[Slabs]) -> list[np.ndarray]:
    """Return each row's slab ID in each of ``orders``, which must all sort by the same columns."""
    keys = [slabs.key for slabs in orders]
    key_schema = pa.schema([(name, table[name].type) for name in _key_columns(keys)])
    parts = [table, *[slabs.cuts for slabs in orders if slabs.count > 1]]
    # Encode rows and boundaries together, so that keys of any type can be compared as integers.
    combined = pa.concat_tables(
        [part.select(key_schema.names).cast(key_schema) for part in parts]
    )
    offsets = np.cumsum([table.num_rows, *[slabs.count - 1 for slabs in orders]])
    slab_ids = []
    for codes, start, end in zip(sort_codes(combined, keys), offsets, offsets[1:]):
        boundary_codes = codes[start:end]
        is_duplicate = np.diff(boundary_codes, prepend=-1) == 0
        slab_ids.append(
            np.searchsorted(
                boundary_codes + is_duplicate, codes[: table.num_rows], "right"
            )
        )
    return slab_ids


def _key_columns(keys: Sequence[SortKey]) -> list[str]:
    return list(dict.fromkeys(axis.name for key in keys for axis in key))
