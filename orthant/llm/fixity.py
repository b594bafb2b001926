"""Fixity audits of archive replicas using Merkle trees.

The leaves of a replica's tree are the byte ranges of its records, ordered by file and offset, plus
one range per file for any trailing bytes after the last record. Each internal node hashes a group
of consecutive children. Matching root hashes mean that two replicas are identical; otherwise only
the mismatched subtrees are traversed. A persisted tree can serve as the reference even when the
original archive is no longer available.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orthant.functions.keys import is_in_integers
from orthant.llm import task_files
from orthant.llm.arrays import find_run_bounds
from orthant.llm.prefix_sums import with_prefix_sums
from orthant.plans.joins import join_lookup
from orthant.plans.workspace import checkpoint, checkpoint_and_count
from orthant.sources.filesystem import escape_glob, qualify_path
from orthant.sources.tables import read_record, write_record, write_table

_TASK_BYTES = 1 << 30
_READ_BYTES = 1 << 22
_MAX_LISTED_PARENTS = 1000
# Domain separation prefixes prevent a leaf from being interpreted as an internal node (RFC 6962).
_LEAF, _NODE = b"\x00", b"\x01"


@dataclass(frozen=True)
class MerkleTree:
    """A persisted Merkle tree. Each of its ``levels``, leaves first, has a ``digest`` per ``node``."""

    levels: list[DataFrame]
    fan_out: int
    n_leaves: int
    root: str | None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MerkleTree":
        """Load the tree that ``build_tree`` wrote to ``path``."""
        metadata = read_record(spark, f"{path}/head")
        levels = [
            spark.read.parquet(f"{escape_glob(path)}/level-{n}")
            for n in range(metadata.height)
        ]
        return cls(levels, metadata.fan_out, metadata.n_leaves, metadata.root or None)


def leaf_ranges(catalog: DataFrame) -> DataFrame:
    """Return the byte ranges to audit, numbered sequentially in a ``node`` column.

    The result contains the rows of ``catalog`` with all their columns (an existing ``node`` is
    replaced), plus an open-ended range with a null ``length`` after each file's last record. Rows
    with a null ``file``, ``offset`` or ``length`` are dropped, and ranges are deduplicated.
    """
    range_key = ["file", "offset", "length"]
    records = catalog.drop("node").dropna(subset=range_key).dropDuplicates(range_key)
    tails = records.groupBy("file").agg(
        F.max(F.col("offset") + F.col("length")).alias("offset")
    )
    ranges = records.unionByName(tails, allowMissingColumns=True)
    return checkpoint(with_prefix_sums(ranges, range_key, {"node": F.lit(1)}))


def build_tree(
    ranges: DataFrame, replica: str, path: str, fan_out: int = 64
) -> MerkleTree:
    """Hash the ``leaf_ranges`` in the ``replica`` directory and write their tree to ``path``.

    Records are hashed as raw bytes, so a corrupt record never prevents reading later ones. Ranges
    are partitioned independently of file boundaries, so even one huge file is hashed in parallel.
    """
    if fan_out < 2:
        raise ValueError(f"fan_out must be at least 2, got {fan_out}")
    spark = ranges.sparkSession
    replica_uri = qualify_path(spark, replica)
    n_leaves, n_bytes = ranges.agg(F.count("*"), F.zeroifnull(F.sum("length"))).first()
    n_tasks = max(spark.sparkContext.defaultParallelism, n_bytes // _TASK_BYTES)
    leaves = (
        ranges.select("node", "file", "offset", "length")
        .repartitionByRange(n_tasks, "node")
        .sortWithinPartitions("node")
        .mapInArrow(
            lambda batches: _hash_ranges(batches, replica_uri),
            "node long, digest binary, found long",
        )
    )

    def write_level(level: DataFrame, height: int) -> DataFrame:
        parent = F.expr(f"node DIV {fan_out}")
        return write_table(level.withColumn("parent", parent), f"{path}/level-{height}")

    levels = [write_level(leaves, 0)]
    while fan_out ** (len(levels) - 1) < n_leaves:
        levels.append(write_level(_build_parent_level(levels[-1]), len(levels)))
    root = levels[-1].first().digest.hex() if n_leaves else None
    metadata = {"height": len(levels), "fan_out": fan_out, "n_leaves": n_leaves}
    write_record(spark, f"{path}/head", root=root or "", **metadata)
    return MerkleTree(levels, fan_out, n_leaves, root)


def find_corrupt_ranges(
    ranges: DataFrame, trusted: MerkleTree, audited: MerkleTree
) -> DataFrame:
    """Return the ``ranges`` whose bytes differ between the audited and trusted replicas.

    Adds or replaces a ``status`` column: ``missing`` if the whole range is absent, ``truncated`` if
    part of it is, ``surplus`` for extra bytes after a file's last record, and ``corrupt`` otherwise.
    The result is empty if the replicas are identical or the archive has no records.
    """
    if (trusted.fan_out, trusted.n_leaves) != (audited.fan_out, audited.n_leaves):
        raise ValueError(
            "the trees were not built over the same ranges with the same fan-out"
        )
    ranges = ranges.drop("status")
    if trusted.root == audited.root:
        return ranges.limit(0).withColumn("status", F.lit(None).cast("string"))

    mismatches, n_mismatches = ranges.sparkSession.range(1).toDF("node"), 1
    for level_pair in zip(reversed(trusted.levels), reversed(audited.levels)):
        expected, actual = (
            _select_children(level, mismatches, n_mismatches) for level in level_pair
        )
        expected = expected.select("node", F.struct("*").alias("expected"))
        level_diff = actual.join(expected, "node").filter("digest != expected.digest")
        mismatches, n_mismatches = checkpoint_and_count(level_diff)

    status = (
        F.when(F.col("found") > F.col("expected.found"), "surplus")
        .when(F.col("found") == 0, "missing")
        .when(F.col("found") < F.col("expected.found"), "truncated")
        .otherwise("corrupt")
    )
    statuses = mismatches.select("node", status.alias("status"))
    return join_lookup(ranges, statuses, ["node"], "inner", at_most=n_mismatches)


def _build_parent_level(level: DataFrame) -> DataFrame:
    child_digests = F.sort_array(F.collect_list(F.struct("node", "digest")))["digest"]
    payload = F.aggregate(child_digests, F.lit(_NODE), lambda acc, x: F.concat(acc, x))
    digest = F.unhex(F.sha2(payload, 256)).alias("digest")
    parents = level.repartitionByRange("parent").groupBy("parent").agg(digest)
    return parents.withColumnRenamed("parent", "node").sortWithinPartitions("node")


def _select_children(level: DataFrame, parents: DataFrame, n_parents: int) -> DataFrame:
    """Return the rows of ``level`` that are children of ``parents``.

    Levels are written in sorted order, so filtering on a few parents avoids a full scan.
    """
    parents = parents.select(F.col("node").alias("parent"))
    if n_parents <= _MAX_LISTED_PARENTS:
        return level.filter(
            is_in_integers("parent", (row.parent for row in parents.collect()))
        )
    return join_lookup(level, parents, ["parent"], "semi", at_most=n_parents)


def _hash_ranges(
    batches: Iterator[pa.RecordBatch], replica_uri: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bounds = find_run_bounds(batch["file"].dictionary_encode().indices.to_numpy())
        for file_batch in (batch[start:end] for start, end in zip(bounds, bounds[1:])):
            file_name = file_batch["file"][0].as_py()
            spans = zip(
                file_batch["offset"].to_pylist(), file_batch["length"].to_pylist()
            )
            with _open_or_empty(f"{replica_uri}/{file_name}") as source:
                digests, bytes_read = zip(
                    *(_hash_range(source, file_name, *span) for span in spans)
                )
            columns = [file_batch["node"], pa.array(digests), pa.array(bytes_read)]
            yield pa.record_batch(columns, ["node", "digest", "found"])


def _open_or_empty(uri: str) -> pa.NativeFile:
    try:
        return task_files.open_file(uri)
    except FileNotFoundError:
        return pa.BufferReader(b"")


def _hash_range(
    source: pa.NativeFile, file_name: str, offset: int, length: int | None
) -> tuple[bytes, int]:
    """Return the digest of a range's location and contents, and the number of bytes read."""
    digest = hashlib.sha256(_LEAF + f"{file_name}\0{offset}\0{length}\0".encode())
    end = source.size() if length is None else min(source.size(), offset + length)
    for start in range(offset, end, _READ_BYTES):
        digest.update(source.read_at(min(_READ_BYTES, end - start), start))
    return digest.digest(), max(0, end - offset)
