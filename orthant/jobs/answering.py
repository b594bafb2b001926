"""Dominance counts for a table of query points against a separate table of data points."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orthant.axes import Axes
from orthant.operators.audit import compare_counts, pairwise_count
from orthant.operators.counting import dominance_count
from orthant.plans.workspace import checkpoint
from orthant.sources.tables import read_path, write_table

logger = logging.getLogger(__name__)


def answer_queries(
    spark: SparkSession,
    queries_path: str,
    data_path: str,
    target: str,
    axes: Axes,
    *,
    by: Sequence[str] = (),
    columns: Sequence[str] = ("*",),
    input_format: str = "parquet",
) -> DataFrame:
    """Write each query, with its ``greater_count`` against the data, to a new Parquet table.

    Only the given ``columns`` of the queries are read, shuffled and written.
    """
    queries = read_path(spark, queries_path, input_format).select(*columns)
    data = read_path(spark, data_path, input_format)
    return write_table(dominance_count(queries, axes, data=data, by=by), target)


@dataclass(frozen=True)
class ProbeAudit:
    """The brute-force count of each probe, and the probes where ``dominance_count`` differs."""

    recounts: DataFrame
    differences: DataFrame
    n_differences: int


def audit_probes(
    probes: DataFrame, data: DataFrame, axes: Axes, id_column: str, target: str
) -> ProbeAudit:
    """Validate ``dominance_count`` against a brute-force count for a small set of probes.

    Broadcasting is disabled so that the audit exercises the same passes as a full table would.
    All mismatches are written to a new table at ``target``.
    """
    expected = checkpoint(pairwise_count(probes, axes, data))
    actual = dominance_count(probes, axes, data=data, may_broadcast=False)
    comparison = compare_counts(actual, expected, id_column)
    differences = write_table(comparison.filter("status != 'match'"), target)
    if n_differences := differences.count():
        logger.error(
            "The counts of %d probes differ; %s lists them", n_differences, target
        )
    else:
        logger.info("The counts of all probes match")
    return ProbeAudit(expected, differences, n_differences)
