"""Source mixing to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of its documents in pseudorandom order, repeated when exhausted. A document's
virtual finish time is its source's cumulative word count through that document, divided by the
source's target. Sorting by finish time interleaves the sources so that every prefix of the mix has
the target proportions, and the mix is truncated at the word budget.

Texts are scanned once to compute their sizes. All sorts use range partitioning, so a very large
source does not become a hot key.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orthant.llm.columns import column, text_or_empty
from orthant.llm.prefix_sums import with_prefix_sums
from orthant.plans.joins import join_lookup, null_safe_join
from orthant.plans.workspace import checkpoint

_WORD = r"[^\x20\x09-\x0D]+"
_DOCUMENT_KEY = ["doc_id", "source", "content"]


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan. ``sized`` has one row per input row, and ``queue`` one per sampled copy."""

    docs: DataFrame
    identity: list[Column]
    sized: DataFrame
    queue: DataFrame

    def shares(self) -> DataFrame:
        """Return each input row's contribution to the mix.

        The columns are ``doc_id``, ``size`` (in words), ``source_size``, the source's ``target``,
        ``taken`` (words sampled, including repeats), ``source`` and the number of ``copies``.
        """
        counts = self.queue.groupBy("row").agg(F.count("*").alias("copies"))
        copies = F.zeroifnull("copies")
        return self.sized.join(counts, "row", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).alias("taken"),
            "source",
            copies.alias("copies"),
        )

    def documents(self, position_col: str | None = None) -> DataFrame:
        """Return the input rows, each repeated as many times as it is sampled.

        :param position_col: optional output column for each copy's word offset in the mix. Sort by
            it to get the interleaved order.
        """
        # A single struct key is null-safe and lets the deduplication and the join share a shuffle.
        keyed = self.docs.select(F.struct(*self.identity), F.struct("*")).toDF(
            "key", "document"
        )
        copies = self.queue.select(F.struct(*_DOCUMENT_KEY).alias("key"), "position")
        sampled = copies.join(keyed.dropDuplicates(["key"]), "key")
        document = F.col("document")
        if position_col is not None:
            document = document.withField(position_col, F.col("position"))
        return sampled.select(document.alias("document")).select("document.*")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the total word count, split by source ``weights``.

    Each document is sampled at most ``max_repeats`` times, and any resulting shortfall from a small
    source is redistributed to the others by weight. Documents are never split, so each source ends
    within one of its documents of its target. The mix is deterministic for the same rows and
    ``seed``, regardless of partitioning.

    Words are split on ASCII whitespace. Null and empty texts have size 0 and are never sampled.
    Null sources and ids are treated as ordinary values, duplicate rows count separately, and other
    columns are ignored. Empty input produces an empty mix.

    :param weights: a DataFrame with ``source`` and ``weight`` columns. Weights are summed per
        source, and sources without a positive weight are excluded from the mix.
    """
    if budget_share < 0 or max_repeats < 1:
        raise ValueError("budget_share must be at least 0 and max_repeats at least 1")
    key_columns = [
        column(id_col).alias("doc_id"),
        column(source_col).alias("source"),
        F.xxhash64(column(text_col)).alias("content"),
    ]
    word_count = F.regexp_count(text_or_empty(text_col), F.lit(_WORD)).cast("long")
    doc_sizes = checkpoint(docs.select(*key_columns, word_count.alias("size")))
    targets, budget = _compute_source_targets(
        doc_sizes, weights, budget_share, max_repeats
    )

    sort_keys = ["source", F.xxhash64(F.lit(seed), "doc_id", "content")]
    sized_docs = with_prefix_sums(
        doc_sizes, sort_keys, {"row": F.lit(1), "before": F.col("size")}
    )
    sized_docs = checkpoint(
        join_lookup(sized_docs, targets, ["source"], sample_from=doc_sizes)
    )
    queue = with_prefix_sums(
        _schedule_copies(sized_docs), ["finish", "row"], {"position": F.col("size")}
    )
    within_budget = F.col("position") + F.col("size") / 2 <= budget
    return MixPlan(docs, key_columns, sized_docs, queue.filter(within_budget))


def round_robin_weights(
    docs: DataFrame, pattern: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign weights by cycling ``pattern`` over the sources, sorted by code point, nulls last."""
    sources = checkpoint(docs.select(column(source_col).alias("source")).distinct())
    ranked = with_prefix_sums(sources, [F.asc_nulls_last("source")], {"rank": F.lit(1)})
    pattern_array = F.array(*(F.lit(float(weight)) for weight in pattern))
    index = (F.col("rank") % len(pattern)).cast("int")
    return ranked.select("source", F.get(pattern_array, index).alias("weight"))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_repeats: int
) -> tuple[DataFrame, float]:
    """Return ``source_size``, ``source_start`` and ``target`` per source, and the total budget."""
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    sources = checkpoint(
        null_safe_join(sources, weights, ["source"], "left").withColumn(
            "weight", weight
        )
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    budget = budget_share * (total_words or 0)

    # Water-filling: sources saturate in order of capacity / weight. Assuming all earlier sources are
    # saturated gives a lower bound on words per unit of weight, and the largest bound is exact.
    capacity = F.col("source_size") * max_repeats
    cumulative = with_prefix_sums(
        sources.filter("weight > 0"),
        [capacity / F.col("weight"), "source"],
        {"full_words": capacity, "full_weight": F.col("weight")},
    )
    lower_bound = F.try_divide(
        budget - F.col("full_words"), (total_weight or 0) - F.col("full_weight")
    )
    words_per_weight = cumulative.agg(F.max(lower_bound)).first()[0] or 0.0

    with_offsets = with_prefix_sums(
        sources, ["source"], {"source_start": F.col("source_size")}
    )
    target = F.least(capacity.cast("double"), F.col("weight") * words_per_weight)
    return (
        with_offsets.select(
            "source", "source_size", "source_start", target.alias("target")
        ),
        budget,
    )


def _schedule_copies(sized_docs: DataFrame) -> DataFrame:
    """Return each copy that starts before its source reaches its target, with its ``finish`` time."""
    n_epochs = F.ceil(F.col("target") / F.col("source_size"))
    words_before = (
        F.col("round") * F.col("source_size") + F.col("before") - F.col("source_start")
    )
    finish_time = (words_before + F.col("size")) / F.col("target")
    return (
        sized_docs.filter("size > 0 AND target > 0")
        .withColumn("round", F.explode(F.sequence(F.lit(0), n_epochs - 1)))
        .filter(words_before < F.col("target"))
        .select(*_DOCUMENT_KEY, "row", "size", finish_time.alias("finish"))
    )
