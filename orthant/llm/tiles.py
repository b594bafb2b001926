"""Verify candidate pairs in tiles: bounded groups of documents compared within a single task.

Each text is shuffled once per tile rather than once per pair. Documents already in the same
connected component are never compared, and a tile emits only a spanning forest of its matches.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from orthant.llm.arrays import find_run_bounds, bounds_to_run_ids
from orthant.llm.batches import chunk_text_batches
from orthant.llm.partenum import JaccardSimilarity
from orthant.llm.shingles import ShingleSets
from orthant.plans.workspace import checkpoint

_SKETCH_BITS_PER_SHINGLE = 4
_OVERLAP_ONE_IN = 8
# Minimum fraction of block_weight, since smaller blocks replicate each text to more tiles.
_SMALLEST_BLOCK = 1 / 16


class Neighbourhoods:
    """Document groups, one per ``pivot`` component, that cover all unresolved candidate pairs.

    :param members: a DataFrame with the columns ``pivot``, ``doc``, ``component`` and ``weight``.
    :param block_weight: the target weight of the blocks that each neighbourhood is split into.
        Smaller blocks are used if this would leave shuffle partitions idle.
    """

    def __init__(self, members: DataFrame, block_weight: int):
        in_pivot = F.col("component") == F.col("pivot")
        self.members = checkpoint(members.withColumn("inside", in_pivot))
        inner, outer = (
            F.sum(F.when(cond, F.col("weight"))) for cond in (in_pivot, ~in_pivot)
        )
        weights_df = self.members.groupBy("pivot").agg(
            inner.alias("inner"), outer.alias("outer")
        )
        observation = Observation()
        total_weight = F.zeroifnull(F.sum(F.col("inner") + F.col("outer"))).alias(
            "weight"
        )
        self._extents = checkpoint(weights_df.observe(observation, total_weight))
        partition_weight = observation.get["weight"] / _get_shuffle_partitions(members)
        self._block_weight = min(
            block_weight, max(partition_weight, _SMALLEST_BLOCK * block_weight)
        )
        n_inner = self._n_blocks("inner")
        n_outer = self._n_blocks("outer")
        shuffled = (
            F.col("outer") * 1.0 * (n_outer + n_inner - 1)
            + F.col("inner") * 1.0 * n_outer
        )
        self.complete_weight = self._extents.agg(F.sum(shuffled)).first()[0] or 0

    def complete_tiles(self) -> DataFrame:
        """Build two-block tiles that cover every pair except those within the pivot component.

        The total weight of these tiles is ``complete_weight``.
        """
        n_inner = self._n_blocks("inner")
        n_outer = self._n_blocks("outer")
        in_pivot = F.col("inside")
        salt = F.xxhash64("doc", "pivot")
        block = F.when(in_pivot, n_outer + F.pmod(salt, n_inner)).otherwise(
            F.pmod(salt, n_outer)
        )
        last_partner = F.when(in_pivot, n_outer).otherwise(n_outer + n_inner) - 1
        tile = F.xxhash64(
            "pivot", F.least("block", "partner"), F.greatest("block", "partner")
        )
        return (
            self.members.join(self._extents, "pivot")
            .withColumn("block", block)
            .withColumn("partner", F.explode(F.sequence(F.lit(0), last_partner)))
            .filter("partner != block")
            .select(tile.alias("tile"), "doc", "component")
        )

    def sparse_tiles(self) -> DataFrame:
        """Build tiles that hold each document about once but still connect most near-duplicates.

        Each document is assigned to one block of one neighbourhood other than its own. A sample of
        each block is also replicated to its parent in a binary tree of blocks.
        """
        assigned = self.members.groupBy("doc", "component", "weight", "inside")
        assigned = assigned.agg(F.min("pivot").alias("pivot"))
        weights_df = checkpoint(
            assigned.groupBy("pivot").agg(F.sum("weight").alias("total"))
        )
        block = F.pmod(F.xxhash64("doc", "pivot"), self._n_blocks("total"))
        is_replicated = (
            F.pmod(F.xxhash64("pivot", "doc", "weight"), F.lit(_OVERLAP_ONE_IN)) == 0
        )
        replica_block = F.when(is_replicated, F.floor(block / 2)).otherwise(block)
        return (
            assigned.join(weights_df, "pivot")
            .withColumn(
                "block", F.explode(F.array_distinct(F.array(block, replica_block)))
            )
            .select(F.xxhash64("pivot", "block").alias("tile"), "doc", "component")
        )

    def _n_blocks(self, weight_col: str) -> Column:
        return F.ceil(F.col(weight_col) / self._block_weight)


def find_tile_edges(
    tiles: DataFrame, texts: DataFrame, similarity: JaccardSimilarity, n_blocks: float
) -> DataFrame:
    """Return ``node`` and ``parent`` edges between components that match within a tile.

    :param n_blocks: the estimated total size of the tiles, in full blocks. Small tiles are batched
        into a single UDF call.
    """
    n_calls = max(math.ceil(n_blocks), 4 * _get_shuffle_partitions(tiles))
    return (
        tiles.join(texts, "doc")
        .withColumn("call", F.pmod("tile", F.lit(n_calls)))
        .groupBy("call")
        .applyInArrow(
            lambda table: _link_similar_components(table, similarity),
            "node long, parent long",
        )
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _link_similar_components(
    table: pa.Table, similarity: JaccardSimilarity
) -> pa.Table:
    table = table.sort_by("tile")
    chunks = chunk_text_batches(table.to_batches())
    sets = ShingleSets.stack(
        [ShingleSets.of(chunk["text"], similarity.n_words) for chunk in chunks]
    )
    original = table["component"].to_numpy()
    merged = original.copy()
    tile_bounds = find_run_bounds(table["tile"].to_numpy())
    for start, stop in zip(tile_bounds, tile_bounds[1:]):
        _merge_similar(sets.between(start, stop), merged[start:stop], similarity)
    nodes, parents = np.unique(
        np.stack([original, merged])[:, original != merged], axis=1
    )
    return pa.table([nodes, parents], ["node", "parent"])


def _merge_similar(
    sets: ShingleSets, labels: np.ndarray, similarity: JaccardSimilarity
) -> None:
    """Merge the components of similar sets in place, keeping the smallest label of each."""
    sizes = sets.sizes
    sketches = _parity_sketches(sets)
    for i in range(len(labels) - 1):
        candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
        min_distance = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        for j in candidates[
            similarity.allows(min_distance, sizes[candidates] + sizes[i])
        ]:
            if labels[j] == labels[i]:
                continue
            total_size = sizes[i] + sizes[j]
            n_common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if similarity.allows(total_size - 2 * n_common, total_size):
                min_label, max_label = sorted(labels[[i, j]])
                labels[labels == max_label] = min_label


def _parity_sketches(sets: ShingleSets) -> np.ndarray:
    """Build parity bitmaps whose Hamming distance is a lower bound on that of their sets."""
    n_sets = len(sets.sizes)
    width = math.ceil(_SKETCH_BITS_PER_SHINGLE * len(sets.hashes) / n_sets / 64)
    word_index = ((sets.hashes >> np.uint64(6)) % np.uint64(width)).view(np.int64)
    sketches = np.zeros(n_sets * width, np.uint64)
    bit_masks = np.uint64(1) << (sets.hashes & np.uint64(63))
    np.bitwise_xor.at(
        sketches, bounds_to_run_ids(sets.bounds) * width + word_index, bit_masks
    )
    return sketches.reshape(n_sets, width)
