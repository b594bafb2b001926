"""Run NumPy kernels on bounded-size partitions, chunks or groups of a DataFrame."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle kernels by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])

# Chunk size for row-wise kernels: large enough to vectorize, small enough for the CPU cache.
CHUNK_ROWS = 50_000

_OUTPUT_BATCH_ROWS = 10_000

Kernel = Callable[[pa.Table], pa.Table]


def map_tables(
    df: DataFrame, kernel: Kernel, schema: StructType, chunk_rows: int | None = None
) -> DataFrame:
    """Apply ``kernel`` to each non-empty partition of ``df`` as one Arrow table.

    With ``chunk_rows``, each partition is processed in chunks of about that many rows instead.
    Omit it only when the partitioning already bounds the partition size.
    """
    column_names = df.columns

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _chunk_batches(batches, chunk_rows):
            yield from kernel(table.rename_columns(column_names)).to_batches(
                _OUTPUT_BATCH_ROWS
            )

    return _sanitize_column_names(df).mapInArrow(apply_kernel, schema.toNullable())


def map_groups(
    df: DataFrame, keys: Sequence[str], kernel: Kernel, schema: StructType
) -> DataFrame:
    """Apply ``kernel`` to each group of ``df``. The caller must bound the group size."""
    return flat_map_groups(df, keys, lambda table: [kernel(table)], schema)


def flat_map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table], Iterable[pa.Table]],
    schema: StructType,
) -> DataFrame:
    """Like ``map_groups``, but ``kernel`` returns an iterable of tables for each group."""
    column_names = df.columns
    arrow_schema = _to_arrow_schema(df.sparkSession, schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _chunk_batches(batches, None):
            for chunk in kernel(table.rename_columns(column_names)):
                yield from chunk.cast(arrow_schema).to_batches(_OUTPUT_BATCH_ROWS)

    return (
        _sanitize_column_names(df)
        .groupBy(*keys)
        .applyInArrow(apply_kernel, schema.toNullable())
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``kernel`` to each cogroup of ``left`` and ``right``. Either side may be empty."""
    # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
    left = left.toDF(*left.columns)
    right = right.toDF(*right.columns)
    cogrouped = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    arrow_schema = _to_arrow_schema(left.sparkSession, schema)
    return cogrouped.applyInArrow(
        lambda a, b: kernel(a, b).cast(arrow_schema), schema.toNullable()
    )


def _to_arrow_schema(spark: SparkSession, schema: StructType) -> pa.Schema:
    """Return the exact output schema of a grouped kernel, including time zone and nullability."""
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return to_arrow_schema(schema.toNullable(), prefers_large_types=use_large_types)


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_rows: int | None
) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if chunk_rows is not None and n_rows >= chunk_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _sanitize_column_names(df: DataFrame) -> DataFrame:
    """Rename columns containing dots, which Arrow functions would parse as struct field access."""
    renames = {name: f"_dotted_{i}" for i, name in enumerate(df.columns) if "." in name}
    return df.withColumnsRenamed(renames) if renames else df
