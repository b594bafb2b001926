"""Dominance analytics on Spark: find and count the rows that are at least as good on every axis.

The most common operators are re-exported here; the rest are in ``orthant.operators``.
"""

from orthant.axes import Axis
from orthant.operators.counting import dominance_count, location_counts
from orthant.operators.dominance import (
    aggregate_dominators,
    aggregate_locations,
    count_of,
    max_of,
    min_of,
    sum_of,
)
from orthant.operators.layers import pareto_layers
from orthant.operators.ordering import global_rank, running_total
from orthant.operators.ranges import box_totals
from orthant.operators.skyline import skyband, skyline
from orthant.session import build_session

__all__ = [
    "Axis",
    "aggregate_dominators",
    "aggregate_locations",
    "box_totals",
    "build_session",
    "count_of",
    "dominance_count",
    "global_rank",
    "location_counts",
    "max_of",
    "min_of",
    "pareto_layers",
    "running_total",
    "skyband",
    "skyline",
    "sum_of",
]
