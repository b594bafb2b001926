"""Compute dominance aggregates for a query table (``asking``) against a data table (``counted``).

Tables of similar size are unioned and go through the passes together. If one of them is small, it
is broadcast instead, which avoids shuffling the other.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orthant import settings
from orthant.plans.joins import join_lookup, union_all
from orthant.plans.passes import solve
from orthant.plans.question import Question
from orthant.plans.tasks import map_tables

# The broadcast table is swept again with every chunk of the large one, so it must be far smaller.
_MIN_SIZE_RATIO = 10


def broadcast_row_threshold(spark: SparkSession, n_rows: int) -> int:
    """Return the maximum row count of the broadcast side, given ``n_rows`` across both tables."""
    chunk_rows = min(n_rows, settings.task_rows(spark))
    return min(settings.broadcast_rows(spark), chunk_rows // _MIN_SIZE_RATIO)


def aggregate_dominators_against(
    asking: DataFrame, counted: DataFrame, question: Question, allow_broadcast: bool
) -> DataFrame:
    """Add ``total`` columns to ``asking`` that aggregate each row's dominators in ``counted``."""
    # The union also coerces the columns shared by both tables to a common type.
    combined_df = union_all(
        [asking.withColumn("_asks", F.lit(True)), counted.select(*question.columns)]
    )
    n_rows, n_queries = combined_df.selectExpr("count(*)", "count(_asks)").first()

    spark = combined_df.sparkSession
    chunk_rows = settings.task_rows(spark)
    threshold = broadcast_row_threshold(spark, n_rows)
    if allow_broadcast and min(n_queries, n_rows - n_queries) <= threshold:
        broadcast_fn = _broadcast_queries if n_queries <= threshold else _broadcast_data
        sides = combined_df.filter("_asks"), combined_df.filter("_asks IS NULL").select(
            *question.columns
        )
        result_df = question.merge_found(broadcast_fn(*sides, question, chunk_rows))
    else:
        result_df = solve(combined_df, question, n_rows, asks="_asks").filter("_asks")
    original_type_casts = {
        name: F.col(name).cast(asking.schema[name].dataType)
        for name in question.location
    }
    return result_df.withColumns(original_type_casts)


def _broadcast_data(
    asking: DataFrame, counted: DataFrame, question: Question, chunk_rows: int
) -> DataFrame:
    """Broadcast the small table ``counted`` and evaluate each chunk of ``asking`` against it."""
    kernel = partial(question.answer_against, counted=counted.toArrow())
    return map_tables(
        asking, kernel, question.answer_schema(asking, counted), chunk_rows
    )


def _broadcast_queries(
    asking: DataFrame, counted: DataFrame, question: Question, chunk_rows: int
) -> DataFrame:
    """Broadcast the small table ``asking`` and merge its results from each chunk of ``counted``."""
    location_cols = question.location
    locations_df = asking.select(*location_cols).distinct()
    broadcast_table = locations_df.toArrow()
    kernel = partial(question.answer_against, broadcast_table)
    aggregates_df = (
        map_tables(
            counted, kernel, question.answer_schema(locations_df, counted), chunk_rows
        )
        .groupBy(*location_cols)
        .agg(*[measure.aggregated(measure.found) for measure in question.measures])
    )
    return join_lookup(
        asking, aggregates_df, location_cols, at_most=broadcast_table.num_rows
    )
