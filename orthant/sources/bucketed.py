"""Path-based bucketed Parquet tables that can be joined without a shuffle.

Spark keeps bucketing metadata only in its catalog, so a table is registered there temporarily
while it is written or opened. The table is external, so dropping it does not delete the files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orthant.functions.keys import quoted

# Spark's default for spark.sql.sources.bucketing.maxBuckets.
MAX_BUCKETS = 100_000


def write_bucketed(df: DataFrame, path: str, bucket_col: str, n_buckets: int) -> None:
    """Write ``df`` to a new ``path``, bucketed and sorted by ``bucket_col``, one file per bucket."""
    writer = (
        df.repartition(n_buckets, bucket_col)
        .write.bucketBy(n_buckets, bucket_col)
        .sortBy(bucket_col)
    )
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=path)


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, bucket_col: str, n_buckets: int
) -> DataFrame:
    """Read a table written by ``write_bucketed`` with the same ``bucket_col`` and ``n_buckets``."""
    quoted_col = quoted(bucket_col)
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({quoted_col}) SORTED BY ({quoted_col}) INTO {n_buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"orthant_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
