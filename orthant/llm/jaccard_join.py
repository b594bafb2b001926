"""Near-duplicate detection with an exact Jaccard self-join on PartEnum signatures.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that share a signature are grouped into a bucket (``signature_buckets``).
3. Buckets that span several known components are grouped by their largest component and verified
   in tiles (``tiles``). While full verification would be expensive, e.g. for a huge cluster of
   near-duplicates, sparse passes that shuffle each text only once merge most components first. The
   final pass checks every unresolved pair, so no edge is missed.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit fingerprints. Tables joined on a
potentially hot key are checkpointed first, because Spark's skew join optimization applies only when
both sides are plain shuffles.
"""

import math
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orthant import settings
from orthant.llm.batches import add_kernel_columns, small_batches
from orthant.llm.columns import column, text_or_empty
from orthant.llm.components import connected_components
from orthant.llm.partenum import JaccardSimilarity
from orthant.llm.shingles import ShingleSets
from orthant.llm.signature_buckets import find_candidate_buckets
from orthant.llm.tiles import Neighbourhoods, find_tile_edges
from orthant.plans.joins import join_lookup
from orthant.plans.workspace import checkpoint

_FINGERPRINT = ["n_shingles", "low", "high"]
# Sets a minimum weight for short texts (block weight / this value), bounding the pairs per tile.
_MAX_BLOCK_DOCUMENTS = 2000


def near_duplicate_groups(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the integer ``doc_id``, ``n_shingles`` and ``component_id`` of each row.

    Two documents share an edge if the Jaccard similarity of their word shingle sets is at least
    ``threshold``, and ``component_id`` is the smallest id in the connected component. Words are
    split on ASCII whitespace with A-Z lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle.

    A text that is null or has no words matches nothing. A row with a null id is excluded from
    matching and gets a null component. Rows that share an id are treated as one document with the
    edges of all its texts. Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words at least 1"
        )
    similarity = JaccardSimilarity(
        Fraction(threshold).limit_denominator(10_000), shingle_words
    )
    texts = docs.select(column(id_col).cast("long"), text_or_empty(text_col)).toDF(
        "doc", "text"
    )
    with small_batches(docs.sparkSession):
        fingerprints = checkpoint(_fingerprint_texts(texts, shingle_words))
        components = connected_components(
            _build_duplicate_edges(texts, fingerprints, similarity)
        )
    return fingerprints.join(
        components, F.col("doc") == F.col("node"), "left"
    ).selectExpr("doc AS doc_id", "n_shingles", "coalesce(parent, doc) AS component_id")


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Keep the row with the smallest id in each of the ``near_duplicate_groups``, with all columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are
    always kept.
    """
    groups = near_duplicate_groups(docs, id_col=id_col, text_col=text_col, **options)
    duplicate_ids = groups.filter("doc_id != component_id").select("doc_id").distinct()
    keyed = docs.select(
        column(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
        F.struct("*").alias("document"),
    )
    deduplicated = join_lookup(keyed, duplicate_ids, ["doc_id"], "anti")
    if _has_duplicates(keyed, "doc_id"):
        by_id = deduplicated.filter("doc_id IS NOT NULL").groupBy("doc_id")
        by_id = by_id.agg(F.min_by("document", "text").alias("document"))
        deduplicated = (
            deduplicated.filter("doc_id IS NULL").drop("text").unionByName(by_id)
        )
    return deduplicated.select("document.*")


def _fingerprint_texts(texts: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_chunk(chunk: pa.Array) -> list:
        sets = ShingleSets.of(chunk, shingle_words)
        return [sets.sizes, *sets.fingerprints()]

    schema = ", ".join(f"{name} long" for name in _FINGERPRINT)
    return add_kernel_columns(texts, [F.col("text")], fingerprint_chunk, schema).drop(
        "text"
    )


def _has_duplicates(df: DataFrame, key: str) -> bool:
    return df.agg(F.count(key) > F.count_distinct(key)).first()[0]


def _build_duplicate_edges(
    texts: DataFrame, fingerprints: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Build edges from exact duplicates to their representatives, and between representatives."""
    eligible = fingerprints.filter("doc IS NOT NULL AND n_shingles > 0")
    representatives = checkpoint(
        eligible.groupBy(*_FINGERPRINT).agg(F.min("doc").alias("parent"))
    )
    assignments = checkpoint(
        eligible.join(representatives, _FINGERPRINT).drop("low", "high")
    )
    duplicates = assignments.filter("doc != parent")
    sizes = assignments.filter("doc = parent")
    duplicate_ids = duplicates.select("doc")
    if _has_duplicates(fingerprints, "doc"):
        texts = texts.distinct()
        duplicate_ids = duplicate_ids.subtract(sizes.select("doc"))
        sizes = (
            sizes.distinct().groupBy("doc").agg(F.sum("n_shingles").alias("n_shingles"))
        )

    texts = join_lookup(texts.filter("doc IS NOT NULL"), duplicate_ids, ["doc"], "anti")
    return _build_spanning_edges(texts, sizes, similarity).union(
        duplicates.select("doc", "parent")
    )


def _build_spanning_edges(
    texts: DataFrame, sizes: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Build enough edges between distinct ``texts`` to put every similar pair in one component."""
    spark = texts.sparkSession
    block_weight = max(1, settings.task_rows(spark) // 2)
    min_weight = F.lit(block_weight // _MAX_BLOCK_DOCUMENTS)
    weights = sizes.select("doc", F.greatest("n_shingles", min_weight).alias("weight"))
    corpus_weight = weights.agg(F.sum("weight")).first()[0] or 0
    candidates = checkpoint(
        find_candidate_buckets(texts, corpus_weight, similarity).join(weights, "doc")
    )

    components = spark.range(0).selectExpr("id AS node", "id AS parent").filter("false")
    neighbourhoods = Neighbourhoods(
        _unresolved_bucket_members(candidates, components), block_weight
    )
    texts = checkpoint(
        join_lookup(
            texts, neighbourhoods.members.select("doc").distinct(), ["doc"], "semi"
        )
    )
    previous_weight = math.inf
    while corpus_weight / 2 < neighbourhoods.complete_weight < previous_weight / 2:
        previous_weight = neighbourhoods.complete_weight
        edges = find_tile_edges(
            neighbourhoods.sparse_tiles(),
            texts,
            similarity,
            corpus_weight / block_weight,
        )
        components = connected_components(components.union(edges))
        neighbourhoods = Neighbourhoods(
            _unresolved_bucket_members(candidates, components), block_weight
        )
    n_blocks = neighbourhoods.complete_weight / block_weight
    return components.union(
        find_tile_edges(neighbourhoods.complete_tiles(), texts, similarity, n_blocks)
    )


def _unresolved_bucket_members(
    candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the documents in multi-component buckets, with the largest component as ``pivot``."""
    postings = candidates.join(
        components, F.col("doc") == F.col("node"), "left"
    ).select(
        "doc",
        F.coalesce("parent", "doc").alias("component"),
        "weight",
        F.explode("buckets").alias("bucket"),
    )
    largest_component = F.min(F.struct(-F.col("count"), "component"))["component"]
    pivots = checkpoint(
        postings.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(largest_component.alias("pivot"), F.count("*").alias("n_components"))
        .filter("n_components > 1")
    )
    return (
        postings.join(pivots, "bucket")
        .select("pivot", "doc", "component", "weight")
        .distinct()
    )
