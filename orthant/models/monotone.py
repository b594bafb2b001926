"""A monotone classifier, which never scores a point lower than a point it dominates.

The score is a non-decreasing step function of one feature: a single axis or the sum of all axes.
Each feature is fitted by isotonic regression, and the one with the lowest squared error is used.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from orthant.axes import drop_missing_coordinates, require_columns, require_int_axes
from orthant.operators.ordering import running_total
from orthant.plans.tasks import CHUNK_ROWS, map_tables
from orthant.plans.workspace import checkpoint
from orthant.sources.tables import read_record, write_record

_QUANTILES = 128


class _Knot(NamedTuple):
    """A feature value with the cumulative counts of labelled and positive rows at or below it."""

    seen: int
    positive: int
    value: int | None


@dataclass(frozen=True)
class MonotoneClassifier:
    """Predicts ``scores[i]`` when the sum of the ``terms`` columns exceeds exactly ``i`` thresholds."""

    terms: list[str]
    thresholds: list[int]
    scores: list[float]

    @classmethod
    def fit(
        cls, df: DataFrame, axes: Sequence[str], label_col: str
    ) -> "MonotoneClassifier":
        """Fit on rows with a non-null boolean ``label_col``. If there are none, the score is 0.5.

        The fit is at least as good as the best single threshold on any of the features.
        """
        require_int_axes(df, axes)
        require_columns(df, [label_col])
        labelled_df = drop_missing_coordinates(df, axes).filter(
            F.col(label_col).isNotNull()
        )
        n_labelled, n_positive = labelled_df.agg(
            F.count("*"), F.count_if(F.col(label_col))
        ).first()
        if n_labelled == 0:
            return cls(list(axes), [], [0.5])

        features = [*[[axis] for axis in axes], list(axes)]
        knots = _candidate_knots(
            labelled_df, features, label_col, n_labelled, n_positive
        )
        hulls = [_lower_hull(feature_knots) for feature_knots in knots]
        terms, hull = max(
            zip(features, hulls), key=lambda fit: _explained_sum_of_squares(fit[1])
        )
        scores = [
            (b.positive - a.positive) / (b.seen - a.seen) for a, b in pairwise(hull)
        ]
        return cls(terms, [knot.value for knot in hull[1:-1]], scores)

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a score between 0 and 1 to each row."""
        terms = self.terms
        thresholds = np.array(self.thresholds)
        scores = np.array(self.scores)

        def add_score(table: pa.Table) -> pa.Table:
            feature = sum(table[term].to_numpy().astype(np.int64) for term in terms)
            return table.append_column(
                output_col, pa.array(scores[np.searchsorted(thresholds, feature)])
            )

        schema = StructType([*df.schema, StructField(output_col, DoubleType())])
        return map_tables(
            drop_missing_coordinates(df, terms), add_score, schema, CHUNK_ROWS
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table."""
        write_record(spark, path, model=json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MonotoneClassifier":
        """Load a model written by ``save``."""
        return cls(**json.loads(read_record(spark, path).model))


def _candidate_knots(
    labelled_df: DataFrame,
    features: list[list[str]],
    label_col: str,
    n_labelled: int,
    n_positive: int,
) -> list[list[_Knot]]:
    """Return the last value and the best threshold in each quantile bin, per feature.

    Every distinct value is evaluated as a threshold on the executors; only the selected knots are
    collected to the driver.
    """
    all_features = F.array(
        *[sum(F.col(t).cast("bigint") for t in terms) for terms in features]
    )
    value_counts_df = (
        labelled_df.select(
            F.posexplode(all_features).alias("feature", "value"), label_col
        )
        .groupBy("feature", "value")
        .agg(
            F.count("*").alias("_rows"), F.count_if(F.col(label_col)).alias("_positive")
        )
    )
    sum_cols = {"seen": F.col("_rows"), "positive": F.col("_positive")}
    cumulative_df = running_total(
        checkpoint(value_counts_df), ["value"], sum_cols, by=["feature"]
    )

    cum_count = F.col("seen").cast("double")
    positive_deficit = F.greatest(
        cum_count * (n_positive / n_labelled) - F.col("positive"), F.lit(0)
    )
    gain = F.coalesce(
        F.try_divide(positive_deficit**2, cum_count * (n_labelled - cum_count)),
        F.lit(0),
    )
    knot = F.struct(*_Knot._fields)
    knots_df = cumulative_df.groupBy(
        "feature", F.floor(cum_count * _QUANTILES / n_labelled)
    ).agg(F.max(knot).alias("last"), F.max_by(knot, gain).alias("best"))
    knots = [set() for _ in features]
    for row in knots_df.collect():
        knots[row.feature] |= {_Knot(*row.last), _Knot(*row.best)}
    return [sorted(feature_knots) for feature_knots in knots]


def _lower_hull(knots: list[_Knot]) -> list[_Knot]:
    """The lower convex hull of the running totals; its slopes are the isotonic regression."""
    hull = [_Knot(0, 0, None)]
    for knot in knots:
        while len(hull) > 1 and _positive_rate(hull[-2], hull[-1]) >= _positive_rate(
            hull[-1], knot
        ):
            hull.pop()
        hull.append(knot)
    return hull


def _positive_rate(start: _Knot, end: _Knot) -> Fraction:
    return Fraction(end.positive - start.positive, end.seen - start.seen)


def _explained_sum_of_squares(hull: list[_Knot]) -> Fraction:
    """Return the sum of squared predictions. The squared error is the positive count minus this."""
    return sum(
        _positive_rate(a, b) * (b.positive - a.positive) for a, b in pairwise(hull)
    )
