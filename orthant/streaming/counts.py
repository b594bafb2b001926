"""Streaming jobs that incrementally maintain counts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orthant.axes import Axes, axis_names, drop_missing_coordinates
from orthant.jobs.index import DominanceIndex
from orthant.operators.audit import Probes
from orthant.operators.counting import location_counts
from orthant.operators.points import locations
from orthant.sources.csv_files import parse_points
from orthant.sources.versioned import (
    AppendTable,
    PartitionedTable,
    SnapshotTable,
    UpsertTable,
)
from orthant.streaming.job import StreamJob


def location_table(spark: SparkSession, path: str, axes: Sequence[str]) -> UpsertTable:
    """Return the output table of ``ingest_csv``, with ``n_points`` and ``n_files`` per location."""
    axes_ddl = ", ".join(f"{axis} int" for axis in axes)
    schema = StructType.fromDDL(f"{axes_ddl}, n_points bigint, n_files bigint")
    return UpsertTable(spark, path, schema, merge=partial(_sum_by_key, keys=axes))


def ingest_csv(text_stream: DataFrame, path: str, axes: Sequence[str]) -> StreamJob:
    """Maintain a ``location_table`` from a stream of CSV files (see ``read_text_stream``).

    Each file arrives in a single micro-batch, so file counts can be summed across batches.
    """

    def process_batch(batch_df: DataFrame, _: str) -> DataFrame:
        per_file_counts = locations(parse_points(batch_df, axes), axes, ["file_name"])
        return per_file_counts.withColumn("n_files", F.lit(1))

    return StreamJob(
        text_stream, location_table(text_stream.sparkSession, path, axes), process_batch
    )


def answer_queries(queries: DataFrame, index: DominanceIndex, path: str) -> StreamJob:
    """Append each streamed query to a table, with its ``greater_count`` from ``index``."""
    table = AppendTable(queries.sparkSession, path, _with_count_field(queries.schema))
    return StreamJob(queries, table, lambda batch_df, _: index.count(batch_df))


def daily_dominance(
    points: DataFrame, path: str, axes: Axes, time_col: str
) -> StreamJob:
    """Maintain dominance counts within each ``day``, in a table partitioned by day.

    A micro-batch recomputes only the days it contains, so a late row updates only its own partition.
    """
    dated_points = _with_day(points, axes, time_col)
    schema = _with_count_field(locations(dated_points, axes, ["day"]).schema)
    table = PartitionedTable(points.sparkSession, path, schema, "day")

    def process_batch(batch_df: DataFrame, _: str) -> DataFrame:
        days = [row.day for row in batch_df.select("day").distinct().collect()]
        stored = table.read().filter(F.col("day").isin(days)).drop("greater_count")
        combined = stored.unionByName(batch_df.withColumn("n_points", F.lit(1)))
        return location_counts(combined, axes, ["day"], weight="n_points")

    return StreamJob(dated_points, table, process_batch)


def probe_counts(
    points: DataFrame,
    probes: DataFrame,
    path: str,
    axes: Axes,
    time_col: str,
    probe_id_col: str,
) -> StreamJob:
    """Maintain daily and cumulative counts of dominating points per probe and ``day``.

    ``day_count`` is the daily count and ``greater_count`` is the running total. Points are not
    stored, so the table grows only with probes times days. ``probe_id_col`` must be unique.
    """
    dated_points = _with_day(points, axes, time_col)
    valid_probes = drop_missing_coordinates(probes, axes).select(
        probe_id_col, *axis_names(axes)
    )
    probe_locations = Probes(valid_probes, axes)
    schema = (
        StructType([probes.schema[probe_id_col]])
        .add("day", "date")
        .add("day_count", "long")
    )
    table = SnapshotTable(points.sparkSession, path, _with_count_field(schema))

    def process_batch(batch_df: DataFrame, _: str) -> DataFrame:
        batch_counts = probe_locations.count_in(batch_df, split_by=["day"]).join(
            valid_probes, axis_names(axes)
        )
        increments = batch_counts.select(
            probe_id_col, "day", F.col("greater_count").alias("day_count")
        )
        daily_counts = _sum_by_key(
            table.read().drop("greater_count"), increments, [probe_id_col, "day"]
        )
        running_window = Window.partitionBy(probe_id_col).orderBy("day")
        return daily_counts.withColumn(
            "greater_count", F.sum("day_count").over(running_window)
        )

    return StreamJob(dated_points, table, process_batch)


def _with_day(points: DataFrame, axes: Axes, time_col: str) -> DataFrame:
    return drop_missing_coordinates(points, [*axes, time_col]).select(
        F.to_date(time_col).alias("day"), *axis_names(axes)
    )


def _with_count_field(schema: StructType) -> StructType:
    return StructType(list(schema)).add("greater_count", "long")


def _sum_by_key(stored: DataFrame, added: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union both DataFrames and sum every non-key column, grouped by ``keys``."""
    sum_exprs = [F.sum(name).alias(name) for name in stored.columns if name not in keys]
    return stored.unionByName(added).groupBy(*keys).agg(*sum_exprs)
