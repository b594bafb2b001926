"""Exact top-k inner product search, using branch and bound over dimension-major vectors.

Queries and candidates are each split into task-sized blocks, and every pair of blocks is searched
independently. Within a task, scores are accumulated a few dimensions at a time. The remainder of a
score is bounded by the product of the two residual norms, so pairs that can no longer beat the
query's k-th best score are pruned, and the rest are compacted before the next dimensions are read.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from orthant.llm.arrays import find_run_bounds, concat_ranges
from orthant.llm.columns import column

_STEPS = 8
_TILE_QUERIES = 64
_TILE_CANDIDATES = 4096
# Above this fraction of unpruned pairs, a dense matrix multiply is cheaper than gathering them.
_COMPACTION_THRESHOLD = 0.05
# Relative tolerance so that floating-point rounding never makes an upper bound too low.
_TOLERANCE = 1e-9


def quantize(vector: Column, scale: float) -> Column:
    """Apply ``floor(scale * x)`` to each component. Non-finite components become null."""
    return F.transform(
        vector, lambda x: F.when(_is_finite(x), F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    block_values: int = 2_000_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties are broken by the smaller id, and a query with fewer than ``k`` candidates gets all of
    them. If both inputs hold integers, scores are exact longs and a possible overflow raises an
    error. Otherwise scores are doubles.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Duplicate candidates are ranked separately, and queries with the same
    id share one ranking. Other columns are ignored. If either input is empty, so is the result.

    :param block_values: the approximate number of vector components per task from each input.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    valid_dfs = [
        _filter_valid_vectors(df, id_col, vector_col) for df in (queries, candidates)
    ]
    element_types = [df.schema["vector"].dataType.elementType for df in valid_dfs]
    score_type = (
        "bigint"
        if all(isinstance(t, IntegralType) for t in element_types)
        else "double"
    )
    queries, candidates = (
        df.withColumn("vector", F.col("vector").cast(f"array<{score_type}>"))
        for df in valid_dfs
    )
    cells = _replicate_to_cells(queries.distinct(), candidates, block_values)
    id_type = cells.schema["id"].dataType.simpleString()
    local_top_k = cells.groupBy("cell").applyInArrow(
        lambda cell: _search_cell(cell, k, skip_own_id),
        f"query_id {id_type}, vec_id {id_type}, score {score_type}",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _is_finite(value: Column) -> Column:
    return F.coalesce(F.abs(value.cast("double")) < math.inf, F.lit(False))


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(column(id_col).alias("id"), column(vector_col).alias("vector"))
    return df.filter(F.col("id").isNotNull() & F.forall("vector", _is_finite))


def _replicate_to_cells(
    queries: DataFrame, candidates: DataFrame, block_values: int
) -> DataFrame:
    """Replicate both inputs over a grid so each query-candidate pair is in exactly one ``cell``."""

    def count_blocks(df: DataFrame) -> int:
        n_rows, n_dims = df.agg(F.count("*"), F.max(F.size("vector"))).first()
        return max(1, math.ceil(n_rows * (n_dims or 1) / block_values))

    height = count_blocks(queries)
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    width = max(count_blocks(candidates), n_cores // height)
    # Salting with the source partition id spreads duplicate candidates and is stable on retries.
    grid_col = F.pmod(F.xxhash64("id", F.spark_partition_id()), F.lit(width)).cast(
        "int"
    )
    grid_row = F.pmod(F.xxhash64("id"), F.lit(height)).cast("int")
    query_df = queries.withColumns({"asks": F.lit(True), "down": grid_row})
    query_df = query_df.withColumn(
        "across", F.explode(F.sequence(F.lit(0), F.lit(width - 1)))
    )
    candidate_df = candidates.withColumns({"asks": F.lit(False), "across": grid_col})
    candidate_df = candidate_df.withColumn(
        "down", F.explode(F.sequence(F.lit(0), F.lit(height - 1)))
    )
    cell = (F.col("down") * width + F.col("across")).alias("cell")
    cells = query_df.unionByName(candidate_df).select(cell, "asks", "id", "vector")
    n_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Cells are small but CPU-heavy, so assign them round-robin instead of coalescing by size.
    return cells.repartitionById(
        min(height * width, max(n_partitions, n_cores)), "cell"
    )


class _Vertical(NamedTuple):
    """Vectors stored with one row per dimension, and their residual norms at each step's start."""

    values: np.ndarray
    remaining: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, step_bounds: np.ndarray) -> "_Vertical":
        squared_norms = np.add.reduceat(
            np.square(values, dtype=np.float64), step_bounds[:-1]
        )
        return cls(values, np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1]))

    def part(self, vector_slice: slice) -> "_Vertical":
        return _Vertical(self.values[:, vector_slice], self.remaining[:, vector_slice])


class _Pairs(NamedTuple):
    query: np.ndarray
    candidate: np.ndarray
    score: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Pairs":
        return _Pairs(*(values[indexer] for values in self))

    def followed_by(self, *others: "_Pairs") -> "_Pairs":
        return _Pairs(*map(np.concatenate, zip(self, *others)))


def _search_cell(cell: pa.Table, k: int, skip_own_id: bool) -> pa.Table:
    cell = cell.sort_by([("asks", "descending"), ("id", "ascending")])
    n_queries = pc.sum(cell["asks"]).as_py()
    values = _transpose_by_mass(cell["vector"].combine_chunks())
    step_bounds = np.unique(np.linspace(0, len(values), _STEPS + 1).astype(int))
    vectors = _Vertical.of(values, step_bounds)
    norms = vectors.remaining[0]
    score_bound = norms[:n_queries].max(initial=0) * norms[n_queries:].max(initial=0)
    if values.dtype.kind == "i" and score_bound * (1 + _TOLERANCE) >= 2**63:
        raise OverflowError("an inner product may exceed 64 bits")
    if score_bound < 2**52:
        vectors = vectors._replace(values=values.astype(np.float64, copy=False))

    ids = cell["id"].combine_chunks()
    id_codes = (
        ids.dictionary_encode().indices.to_numpy()
        if skip_own_id
        else np.arange(len(ids))
    )
    pairs = _empty_pairs(vectors).followed_by(
        *(
            _search(vectors, query_slice, n_queries, id_codes, step_bounds, k)
            for query_slice in _tile_slices(0, n_queries, _TILE_QUERIES, _TILE_QUERIES)
        )
    )
    columns = [
        ids.take(pairs.query),
        ids.take(pairs.candidate),
        pairs.score.astype(values.dtype),
    ]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def _transpose_by_mass(vectors: pa.ListArray) -> np.ndarray:
    """Transpose to one row per dimension, by descending sum of squares to tighten bounds sooner."""
    lengths = pc.list_value_length(vectors).to_numpy()
    flat = vectors.flatten().to_numpy()
    padded = np.zeros((len(vectors), max(1, lengths.max())), flat.dtype)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = flat
    sum_squares = np.square(padded, dtype=np.float64).sum(axis=0)
    return np.ascontiguousarray(padded.T[np.argsort(-sum_squares)])


def _empty_pairs(vectors: _Vertical) -> _Pairs:
    return _Pairs(np.zeros(0, int), np.zeros(0, int), np.zeros(0, vectors.values.dtype))


def _tile_slices(start: int, stop: int, size: int, max_size: int) -> Iterator[slice]:
    while start < stop:
        yield slice(start, min(start + size, stop))
        start = start + size
        size = min(2 * size, max_size)


def _search(
    vectors: _Vertical,
    queries: slice,
    offset: int,
    id_codes: np.ndarray,
    step_bounds: np.ndarray,
    k: int,
) -> _Pairs:
    """Return the top ``k`` pairs for each of ``queries``. Candidates start at index ``offset``."""
    best = _empty_pairs(vectors)
    thresholds = np.full(queries.stop - queries.start, -np.inf)
    # Start with small tiles to establish pruning thresholds before doing most of the work.
    for tile in _tile_slices(offset, len(id_codes), 2 * k, _TILE_CANDIDATES):
        pairs = _prune_tile_pairs(
            vectors.part(queries), vectors.part(tile), step_bounds, thresholds
        )
        pairs = _Pairs(
            pairs.query + queries.start, pairs.candidate + tile.start, pairs.score
        )
        best = best.followed_by(
            pairs.take(id_codes[pairs.query] != id_codes[pairs.candidate])
        )
        best = best.take(np.lexsort((best.candidate, -best.score, best.query)))
        counts = np.diff(find_run_bounds(best.query))
        rank = concat_ranges(np.ones_like(counts), counts)
        thresholds[best.query[rank == k] - queries.start] = best.score[rank == k]
        best = best.take(rank <= k)
    return best


def _prune_tile_pairs(
    queries: _Vertical,
    candidates: _Vertical,
    step_bounds: np.ndarray,
    thresholds: np.ndarray,
) -> _Pairs:
    """Return the pairs in a tile whose full score meets their query's threshold."""
    thresholds = (
        thresholds - _TOLERANCE * queries.remaining[0] * candidates.remaining[0].max()
    )
    steps = [slice(start, stop) for start, stop in zip(step_bounds, step_bounds[1:])]
    scores = queries.values[steps[0]].T @ candidates.values[steps[0]]
    for step in range(1, len(steps)):
        upper_bounds = scores + np.outer(
            queries.remaining[step], candidates.remaining[step]
        )
        is_active = upper_bounds >= thresholds[:, None]
        if np.count_nonzero(is_active) < _COMPACTION_THRESHOLD * is_active.size:
            break
        scores += queries.values[steps[step]].T @ candidates.values[steps[step]]
    else:
        step = len(steps)
        is_active = scores >= thresholds[:, None]

    pairs = _Pairs(*np.nonzero(is_active), scores[is_active])
    for step in range(step, len(steps)):
        max_residual = (
            queries.remaining[step, pairs.query]
            * candidates.remaining[step, pairs.candidate]
        )
        pairs = pairs.take(pairs.score + max_residual >= thresholds[pairs.query])
        left = queries.values[steps[step], pairs.query]
        right = candidates.values[steps[step], pairs.candidate]
        pairs = pairs._replace(score=pairs.score + np.einsum("dp,dp->p", left, right))
    return pairs.take(pairs.score >= thresholds[pairs.query])
