import math
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from orthant.llm.top_k import quantize, top_k
from tests.llm.support import table, with_conflicting_columns
from tests.support import to_multiset

INTEGER_VECTOR_SCHEMA = "vec_id long, embedding array<long>"
FLOAT_VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        other_candidates = [(i, vector) for i, vector in candidates if i != query_id]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in other_candidates
        )
        for rank, (negated_score, i) in enumerate(scored[:k], 1):
            yield query_id, rank, i, -negated_score


def make_vectors(n, dim, max_abs):
    rng = random.Random(0)
    repeated_vector = [rng.randint(-max_abs, max_abs) for _ in range(dim)]
    return [
        (
            i,
            (
                [rng.randint(-max_abs, max_abs) for _ in repeated_vector]
                if i % 3
                else repeated_vector
            ),
        )
        for i in range(n)
    ]


@pytest.mark.parametrize(
    ("rows", "block_values"),
    [
        (make_vectors(1500, 24, 200), 10**6),
        (make_vectors(300, 24, 200), 500),
        (make_vectors(300, 3, 1), 10**6),
        (make_vectors(300, 8, 10**9), 10**6),
    ],
    ids=["pruned", "many blocks", "ties", "beyond doubles"],
)
def test_top_k_matches_brute_force(spark, rows, block_values):
    queries = table(spark, rows[::7], INTEGER_VECTOR_SCHEMA)
    candidates = table(spark, rows, INTEGER_VECTOR_SCHEMA)
    result_df = top_k(queries, candidates, 5, block_values=block_values)
    assert to_multiset(result_df) == to_multiset(brute_force_top_k(rows[::7], rows, 5))


def test_handles_ragged_duplicate_and_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, -0.5]),
        (2, [0.25]),
        (3, []),
        (4, [-1.0, 2.0, 8.0]),
        (5, [0.0, 0.0]),
    ]
    invalid_rows = [
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [9.0]),
    ]
    df = with_conflicting_columns(
        table(spark, valid_rows + valid_rows[:1] + invalid_rows, FLOAT_VECTOR_SCHEMA),
        "id cell score rank",
    )
    assert to_multiset(top_k(df, df, 9)) == to_multiset(
        brute_force_top_k(valid_rows, valid_rows + valid_rows[:1], 9)
    )


def test_self_match_can_be_enabled_and_empty_input_returns_no_rows(spark):
    df = table(spark, [(1, [2])], INTEGER_VECTOR_SCHEMA)
    empty_df = table(spark, [], INTEGER_VECTOR_SCHEMA)
    assert to_multiset(top_k(df, df, 2, skip_own_id=False)) == to_multiset(
        [(1, 1, 1, 4)]
    )
    assert top_k(df, empty_df, 2).collect() == top_k(empty_df, df, 2).collect() == []


def test_raises_on_int64_score_overflow(spark):
    df = table(spark, [(1, [2**40]), (2, [2**40])], INTEGER_VECTOR_SCHEMA)
    with pytest.raises(PythonException, match="exceed 64 bits"):
        top_k(df, df, 1).collect()


def test_quantize_rounds_down(spark):
    df = table(
        spark, [(1, [0.999, -0.001, math.nan, math.inf, None])], FLOAT_VECTOR_SCHEMA
    )
    assert df.select(quantize(F.col("embedding"), 256)).first()[0] == [
        255,
        -1,
        None,
        None,
        None,
    ]
