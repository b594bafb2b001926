"""Run NumPy kernels over text columns in chunks of bounded byte size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orthant.session import ARROW_BATCH_BYTES

# Kernels use tens of bytes of memory per byte of text. An oversized text gets its own chunk.
CHUNK_BYTES = 1 << 20
_ROW_BYTES = 128
_BATCH_BYTES = 7 * CHUNK_BYTES


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to a few chunks each, restoring the session's setting on exit.

    The JVM and the Python worker each hold multiple copies of a batch, all of them off-heap.
    """
    previous_limit = spark.conf.get(ARROW_BATCH_BYTES, None)
    spark.conf.set(ARROW_BATCH_BYTES, str(_BATCH_BYTES))
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(ARROW_BATCH_BYTES)
        else:
            spark.conf.set(ARROW_BATCH_BYTES, previous_limit)


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks with about ``chunk_bytes`` in the ``text`` column."""
    for batch in batches:
        for chunk_slice in _chunk_slices(batch["text"], chunk_bytes):
            yield batch[chunk_slice]


def add_kernel_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    kernel: Callable[..., Sequence],
    schema: str,
) -> DataFrame:
    """Add the columns of ``schema`` to ``df``, replacing existing columns with the same names.

    ``kernel`` receives a chunk of each input, the first of which must be text, and returns the
    values of each new column. Only the inputs are serialised to Python, and there is no shuffle.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def apply_kernel(*arrays):
        results = [pa.array([], pa.struct(fields))]
        for chunk_slice in _chunk_slices(arrays[0], CHUNK_BYTES):
            values = kernel(*(array[chunk_slice] for array in arrays))
            columns = [
                pa.array(value, field.type) for value, field in zip(values, fields)
            ]
            results.append(pa.StructArray.from_arrays(columns, fields=fields))
        return pa.concat_arrays(results)

    result = F.arrow_udf(apply_kernel, result_type)(*inputs)
    return df.withColumns({name: result[name] for name in result_type.names})


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model with its code, so executors don't need it installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Unpickles as the wrapped object. Uses cloudpickle, as pickle stores classes by reference."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def _chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    ends = np.cumsum(sizes)
    start = 0
    while start < len(texts):
        limit = ends[start] - sizes[start] + chunk_bytes
        stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield slice(start, stop)
        start = stop
