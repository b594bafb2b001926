"""Group documents that share a PartEnum signature into candidate buckets.

Nearly all signatures are unique, so they are shuffled in packed binary rows (about eight bytes per
signature after compression) and only shared ones are expanded into individual rows. When there are
so many shards that a task has very few postings for each, a two-stage shuffle routes them to a
range of shards first, which keeps the packed rows full.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orthant import settings
from orthant.llm.arrays import find_run_bounds, look_up, run_sums, splitmix64
from orthant.llm.batches import broadcast_model, chunk_text_batches
from orthant.llm.partenum import JaccardSimilarity
from orthant.llm.shingles import ShingleSets

# The low 32 bits of a signature suffice within a shard: a collision only adds a candidate.
_POSTING = {"signature": np.uint32, "doc": np.int64, "plan": np.int32}
_RELAYED_POSTING = {"target": np.uint32, **_POSTING}
# A task buffers postings until it can fill a packed row per shard or reaches the buffer limit.
_FULL_PACK = 4000
_MAX_PENDING = 1_500_000
# With more shards, a packed row would hold fewer than about twenty postings.
_MAX_DIRECT_SHARDS = 1 << 16
# Expected sample count of a signature that is frequent enough to fill a task on its own.
_SIGHTINGS = 64
# Caps the broadcast size. Hot signatures beyond this limit only make their shards larger.
_MAX_HOT = 1_000_000


def find_candidate_buckets(
    texts: DataFrame, n_shingles: int, similarity: JaccardSimilarity
) -> DataFrame:
    """Return each candidate ``doc`` with its ``buckets``. Similar documents share a bucket.

    :param texts: a DataFrame with the columns ``doc`` and ``text``.
    :param n_shingles: the approximate total number of shingles in ``texts``.
    """
    spark = texts.sparkSession
    task_rows = settings.task_rows(spark)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_postings = n_shingles * similarity.signatures_per_shingle()
    n_shards = max(4 * n_partitions, math.ceil(n_postings / task_rows))
    hot = broadcast_model(spark, _find_hot_signatures(texts, similarity, task_rows))
    packed_df = _pack_postings(
        texts,
        lambda batches: _generate_postings(batches, similarity, n_shards, *hot.value),
        n_shards,
    )
    postings_df = packed_df.groupBy("shard").applyInArrow(
        lambda shard: _find_shared_postings(shard, *hot.value),
        "doc long, plan int, bucket long, frequency long",
    )
    frequency_window = Window.partitionBy("doc", "plan").orderBy(
        F.desc("frequency"), "bucket"
    )
    return (
        postings_df.repartition("doc")
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter("rank > plan DIV 2")
        .groupBy("doc")
        .agg(F.collect_set("bucket").alias("buckets"))
    )


def _find_hot_signatures(
    texts: DataFrame, similarity: JaccardSimilarity, task_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted signatures that would skew a shard, and their estimated frequencies."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            signatures = similarity.signatures(
                ShingleSets.of(chunk["text"], similarity.n_words)
            )
            yield pa.record_batch(
                [signatures.values.astype(np.uint32).astype(np.int64)], ["signature"]
            )

    sample_modulus = max(1, task_rows // _SIGHTINGS)
    hot = (
        texts.filter(F.pmod(F.xxhash64("doc"), F.lit(sample_modulus)) == 0)
        .mapInArrow(compute_signatures, "signature long")
        .groupBy("signature")
        .agg((F.count("*") * sample_modulus).alias("frequency"))
        .filter(F.col("frequency") > task_rows / 4)
        .orderBy(F.desc("frequency"), "signature")
        .limit(_MAX_HOT)
        .toArrow()
        .sort_by("signature")
    )
    return hot["signature"].to_numpy().astype(np.uint32), hot["frequency"].to_numpy()


def _generate_postings(
    batches: Iterator[pa.RecordBatch],
    similarity: JaccardSimilarity,
    n_shards: int,
    hot: np.ndarray,
    hot_frequencies: np.ndarray,
) -> Iterator[list[np.ndarray]]:
    """Yield batches of shard ids and postings. Hot signatures are salted across all shards."""
    pending, n_pending = [], 0
    for chunk in chunk_text_batches(batches):
        signatures = similarity.signatures(
            ShingleSets.of(chunk["text"], similarity.n_words)
        )
        signature = signatures.values.astype(np.uint32)
        doc = chunk["doc"].to_numpy()[signatures.owner]
        shard_key = signatures.values >> np.uint64(32)
        is_hot = look_up(hot, hot_frequencies, signature) > 0
        shard_key[is_hot] += splitmix64(doc[is_hot])
        shard = (shard_key % np.uint64(n_shards)).astype(np.min_scalar_type(n_shards))
        pending.append((shard, signature, doc, signatures.plan))
        n_pending += len(shard)
        if n_pending >= min(_FULL_PACK * n_shards, _MAX_PENDING):
            yield list(map(np.concatenate, zip(*pending)))
            pending, n_pending = [], 0
    if n_pending:
        yield list(map(np.concatenate, zip(*pending)))


def _pack_postings(texts: DataFrame, postings_fn: Callable, n_shards: int) -> DataFrame:
    """Pack postings into binary rows, each holding many postings for a single ``shard``."""

    def pack_for_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return starmap(partial(_pack_by_shard, _POSTING), postings_fn(batches))

    if n_shards <= _MAX_DIRECT_SHARDS:
        return texts.mapInArrow(pack_for_shards, _packed_schema(_POSTING))

    shards_per_range = math.isqrt(n_shards)

    def pack_for_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, *posting in postings_fn(batches):
            yield _pack_by_shard(
                _RELAYED_POSTING,
                shard // shards_per_range,
                shard.astype(np.uint32),
                *posting,
            )

    def repack_for_shards(packed: pa.Table) -> pa.Table:
        return pa.table(
            _pack_by_shard(_POSTING, *_unpack_postings(packed, _RELAYED_POSTING))
        )

    # Salt each range with as many ``lane`` values as it has shards, so each group is shard-sized.
    # Use the source partition id: unlike the contents of a packed row, it is stable across retries.
    return (
        texts.mapInArrow(pack_for_ranges, _packed_schema(_RELAYED_POSTING))
        .withColumn("lane", F.spark_partition_id() % shards_per_range)
        .groupBy("shard", "lane")
        .applyInArrow(repack_for_shards, _packed_schema(_POSTING))
    )


def _packed_schema(fields: Mapping[str, type]) -> str:
    return "shard long, " + ", ".join(f"{name} binary" for name in fields)


def _unpack_postings(packed: pa.Table, fields: Mapping[str, type]) -> list[np.ndarray]:
    return [
        np.frombuffer(b"".join(packed[name].to_pylist()), dtype)
        for name, dtype in fields.items()
    ]


def _pack_by_shard(
    fields: Mapping[str, type], shard: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(shard, kind="stable")
    bounds = find_run_bounds(shard[order])
    packed = [shard[order[bounds[:-1]]].astype(np.int64)]
    for values in columns:
        offsets = (bounds * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values[order])]
        packed.append(pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers))
    return pa.record_batch(packed, ["shard", *fields])


def _find_shared_postings(
    shard: pa.Table, hot: np.ndarray, hot_frequencies: np.ndarray
) -> pa.Table:
    """Return the postings whose signature is not unique.

    A bucket id is a hash of its documents, so signatures shared by the same documents collapse into
    one bucket. A shard sees only some postings of a hot signature, so the signature itself is used
    as the bucket id.
    """
    signature, doc, plan = _unpack_postings(shard, _POSTING)
    # Sorting signatures with their indices packed into the low bits is much faster than ``argsort``.
    order = np.sort(signature.astype(np.int64) << 32 | np.arange(len(doc))).astype(
        np.uint32
    )
    signature = signature[order]
    doc = doc[order]
    plan = plan[order]
    bounds = find_run_bounds(signature)
    distinct = signature[bounds[:-1]]
    counts = np.diff(bounds)
    hot_frequency = look_up(hot, hot_frequencies, distinct)
    bucket = np.where(
        hot_frequency > 0, distinct, run_sums(splitmix64(~doc), bounds)
    ).view(np.int64)
    frequency = np.where(hot_frequency > 0, hot_frequency + 1, counts)
    is_shared = frequency > 1
    posting_mask = np.repeat(is_shared, counts)
    bucket_columns = (
        np.repeat(values[is_shared], counts[is_shared])
        for values in (bucket, frequency)
    )
    return pa.table(
        [doc[posting_mask], plan[posting_mask], *bucket_columns],
        ["doc", "plan", "bucket", "frequency"],
    )
